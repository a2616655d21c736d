"""Filter semantics on the small frames of the dashboard's own tests."""

from __future__ import annotations

import pytest

from benchmart.operators import filters
from benchmart.operators.filters import Selection, apply_filters, as_range, as_values, filter_in

COLS = ("library string, environment string, operation string, environment_type string, processor string, "
        "operating_system string, crypto_type string, response_ms double")
FRAME_A = [("OQS", "AWS", "keygen", "cloud", "x86_64", "Linux", "pqc", 5.0),
           ("Botan", "AWS", "keygen", "cloud", "x86_64", "Linux", "classic", 50.0),
           ("OQS", "GCP", "sign", "cloud", "arm64", "Linux", "pqc", 8.0),
           ("OpenSSL", "GCP", "verify", "cloud", "x86_64", "Linux", "classic", 20.0)]
FRAME_B = [("OQS", "AWS", "keygen", "cloud", "x86_64", "Linux", "pqc", 1.0),
           ("Botan", "GCP", "sign", "cloud", "arm64", "Linux", "classic", 500.0),
           ("OpenSSL", "Azure", "verify", "cloud", "x86_64", "Windows", "classic", 250.0),
           ("OQS", "AWS", "encap", "vps", "x86_64", "Linux", "pqc", 900.0)]


@pytest.fixture(scope="module")
def frame_a(spark):
    return spark.createDataFrame(FRAME_A, COLS)


@pytest.fixture(scope="module")
def frame_b(spark):
    return spark.createDataFrame(FRAME_B, COLS)


@pytest.mark.parametrize("sel,n", [
    (Selection.of(), 4), (Selection.of(environments=["AWS"]), 2), (Selection.of(libraries=["OQS"]), 2),
    (Selection.of(latency_range=(0, 10)), 2), (Selection.of(environments=["AWS"], libraries=["OQS"]), 1),
    (Selection.of(crypto_types=["PQC"]), 2),
])
def test_frame_a(frame_a, sel, n):
    assert apply_filters(frame_a, sel).count() == n


def test_category_filter_keeps_only_pqc(frame_a):
    out = apply_filters(frame_a, Selection.of(crypto_types=["PQC"])).select("crypto_type").distinct().collect()
    assert [r[0] for r in out] == ["pqc"]


@pytest.mark.parametrize("sel,n", [
    (Selection.of(crypto_types=["quantum"]), 0), (Selection.of(latency_range=(-100, -1)), 0),
    (Selection.of(latency_range=(0, 0)), 0), (Selection.of(latency_range=(0, 9999)), 4),
    (Selection.of(operating_systems=["Windows"]), 1), (Selection.of(processors=["arm64"]), 1),
    (Selection.of(environment_types=["vps"]), 1), (Selection.of(operations=["keygen"]), 1),
    (Selection.of(latency_range=(10, 1)), 0),
])
def test_frame_b(frame_b, sel, n):
    assert apply_filters(frame_b, sel).count() == n


def test_empty_input_stays_empty(spark):
    empty = spark.createDataFrame([], COLS)
    assert apply_filters(empty, Selection.of(environments=["AWS"], latency_range=(0, 1))).count() == 0


@pytest.fixture(scope="module")
def membership(spark):
    return spark.createDataFrame([("AWS", 10.0), ("GCP", 20.0), ("Azure", 30.0)],
                                 "environment string, response_ms double")


@pytest.mark.parametrize("column,values,n", [
    ("environment", [], 3), ("environment", None, 3), ("environment", "", 3), ("missing", ["x"], 3),
    ("environment", ["AWS", "GCP"], 2), ("response_ms", [10, 30], 2), ("response_ms", ["10", "30.0"], 2),
    ("environment", "AWS", 1), ("environment", ["aws"], 0),
])
def test_filter_in(membership, column, values, n):
    assert filter_in(membership, column, values).count() == n


def test_argument_normalisation():
    assert as_values(None) == [] and as_values([]) == [] and as_values("") == []
    assert as_values("AWS") == ["AWS"] and as_values(5) == [5]
    assert as_range(None) == (0.0, 1000.0) and as_range([]) == (0.0, 1000.0) and as_range([3]) == (0.0, 1000.0)
    assert as_range(["1.5", "20"]) == (1.5, 20.0)


def test_null_values_never_match(spark):
    df = spark.createDataFrame([(None, 1.0), ("AWS", None)], "environment string, response_ms double")
    assert filter_in(df, "environment", ["AWS"]).count() == 1
    assert filters.filter_latency_range(df, (0, 10)).count() == 1
    assert filters.filter_latency_range(df, None).count() == 2


def test_detail_page(spark):
    rows = [(i, "ML-KEM-512", "encap", float(i % 7), "L1", "Local") for i in range(25)]
    detail = spark.createDataFrame(rows, "row_order bigint, library string, operation string, response_ms double, "
                                         "security_level string, environment string")
    page = filters.detail_page(detail, 2).collect()
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))[10:20]
    assert [(r.position, r.row_order) for r in page] == [(i + 1, r[0]) for i, r in enumerate(ordered)]
    assert filters.detail_page(detail, 4).count() == 0
