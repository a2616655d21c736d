"""Saved dashboard requests answered in bulk, against filtering all measurements once per request."""

from __future__ import annotations

import math
import random

import pytest

from benchmart.plans import report

FLAT = ("library string, operation string, environment string, environment_type string, processor string, "
        "operating_system string, crypto_type string, security_level string, response_ms double, row_order long")
REQUESTS = ("request_id long, preset string, environments array<string>, libraries array<string>, operations array<string>, "
            "environment_types array<string>, processors array<string>, operating_systems array<string>, "
            "crypto_types array<string>, latency_range array<double>")
LIBRARIES = ["ML-KEM-512", "X25519+ML-KEM-768", "ML-DSA-44", "RSA-2048", "Ed25519"]
OPERATIONS = ["encap", "sign", "verify", "keygen"]
PLACES = ["cloud", "local", None]  # environments and types share names, so that NULLs can trade places


def measurements(pick):
    latencies = [lambda: float(pick.randrange(-2, 6)), lambda: pick.gauss(3, 2), lambda: pick.choice([None, math.nan, 1e6, -0.0])]
    return [(pick.choice(LIBRARIES), pick.choice(OPERATIONS), pick.choice(PLACES), pick.choice(PLACES), "cpu", None, "PQC",
             pick.choice(["L1", "L5", "other", None]), pick.choice(latencies)(), k) for k in pick.sample(range(9000), 2000)]


def saved(pick):
    def some(values):
        return pick.choice([None, [], pick.choices(values, k=2)])
    ranges = [None, [1.0], [2.0, 2.0], [5.0, 1.0], [-math.inf, math.inf], [7e6, 8e6]]
    return [(k, None, some(["cloud", "local"]), some([*LIBRARIES, "unknown"]), some(OPERATIONS), some(["cloud", "Local"]), None,
             [], some(["pqc", "classic"]), pick.choice([*ranges, sorted([pick.gauss(3, 2), pick.gauss(3, 2)])])) for k in range(150)]


def answer(rows, request):
    _, _, environments, libraries, operations, types, _, _, categories, span = request
    low, high = span if span and len(span) == 2 else (0.0, 1000.0)
    lists = [(1, operations), (0, libraries), (2, environments), (3, types)]
    kept = [r for r in rows if r[8] is not None and low <= r[8] <= high and all(not x or r[k] in x for k, x in lists)
            and (not categories or "pqc" in categories)]
    kem = [r for r in kept if "ML-KEM" in r[0] and r[1] == "encap"]
    signed = {(r[0], r[1]) for r in kept if r[1] in ("sign", "verify") and r[0] in ("ML-DSA-44", "RSA-2048")}
    sizes = {"kem_ranking": len({r[0] for r in kem}), "rsa_vs_mlkem": 1, "signature_comparison": len(signed),
             "security_vs_speed": len({(r[0], r[7]) for r in kept if r[7] in ("L1", "L5")}),
             **{f"{place}_latency": len({r[0] for r in kept if r[3] == place}) for place in ("cloud", "local")}}
    best = min(kem, key=lambda r: (r[8], r[9]))[0] if kem else "--"
    return {(panel, n, len(kept), best) for panel, n in sizes.items()}


@pytest.mark.parametrize("latencies, ends", [(250_000, 20_000), (100, 7)])
def test_requests_in_bulk_equal_filtering_for_each(spark, monkeypatch, latencies, ends):
    monkeypatch.setattr(report, "SLICE_LATENCIES", latencies)  # few: many slices, each given to several tasks
    monkeypatch.setattr(report, "SLICE_ENDS", ends)
    pick = random.Random(5)
    rows, requests = measurements(pick), saved(pick)
    found = report.batch_dashboard_requests(spark.createDataFrame(rows, FLAT), spark.createDataFrame(requests, REQUESTS)).collect()
    assert len(found) == 6 * len(requests)
    got = {}
    for r in found:
        got.setdefault(r["request_id"], set()).add((r["panel"], r["n_rows"], r["n_filtered"], r["best_kem"]))
    assert got == {r[0]: answer(rows, r) for r in requests}


def test_no_measurements(spark):
    request = (1, None, *[None] * 8)
    found = report.batch_dashboard_requests(spark.createDataFrame([], FLAT), spark.createDataFrame([request], REQUESTS)).collect()
    assert {(r["visible"], r["n_filtered"], r["best_kem"]) for r in found} == {(False, 0, "--")} and len(found) == 6
