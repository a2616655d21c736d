"""Scalar rules: categories, families, classifiers, number parsing, labels and the t value."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from benchmart.functions import categories as C
from benchmart.functions import formatting as fmt
from benchmart.functions.stats import ci95, t975
from benchmart.functions.text import strip, to_num


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()[0]


@pytest.mark.parametrize("text,expected", [
    ("Classic", "classic"), ("CLASSICO", "classic"), ("  classic\t", "classic"),
    ("PQC", "pqc"), ("post-quantum", "pqc"), ("Pos-Quantico", "pqc"), ("post_quantum", "pqc"),
    ("Hybrid", "hybrid"), ("HIBRIDO", "hybrid"), ("   ", "na"), ("", "na"), (None, "na"),
    ("Quantum", "quantum"), ("pós-quântico", "pós-quântico"),
])
def test_normalize_category(spark, text, expected):
    assert one(spark, C.normalize_category("v"), text) == expected


@pytest.mark.parametrize("name,category,expected", [
    ("ML-KEM-512", "pqc", "ML-KEM"), ("ML-DSA-44", "pqc", "ML-DSA"), ("SLH-DSA-SHA2-128s", "pqc", "SLH-DSA"),
    ("Falcon", "pqc", "Other"), ("RSA-2048", "classic", "RSA"), ("ECDSA-P256", "classic", "ECDSA"),
    ("P256", "classic", "ECDSA"), ("Hybrid-ML-KEM-768", "hybrid", "Hybrid-KEM"),
    ("Hybrid-ML-DSA-44", "HIBRIDO", "Hybrid-Sign"), ("X25519+Foo", "hybrid", "Hybrid"), (None, None, "Other"),
    ("ml-kem-512", "pqc", "Other"),
])
def test_extract_family(spark, name, category, expected):
    df = spark.createDataFrame([(name, category)], "n string, c string")
    assert df.select(C.extract_family("n", "c")).first()[0] == expected


@pytest.mark.parametrize("name,canonical,ranking,tradeoff", [
    ("P256+ML-KEM-512", "hybrid", "hybrid", "pqc"), ("Hybrid-ML-KEM-1024", "hybrid", "pqc", "pqc"),
    ("ML-DSA-65", "pqc", "pqc", "pqc"), ("SPHINCS+-128f", "hybrid", "hybrid", "hybrid"),
    ("RSA-2048", "classic", "classic", "classic"), ("X25519", "classic", "classic", "classic"),
    ("Ed25519", "classic", "classic", "classic"), (None, "classic", "classic", "classic"),
])
def test_algorithm_classifiers(spark, name, canonical, ranking, tradeoff):
    df = spark.createDataFrame([(name,)], "n string")
    r = df.select(C.infer_crypto_type("n"), C.ranking_category("n"), C.tradeoff_category("n")).first()
    assert tuple(r) == (canonical, ranking, tradeoff)


@pytest.mark.parametrize("provider,expected", [
    ("Local", "local"), ("  my LOCAL box", "local"), ("Hostinger VPS", "vps"), ("Nimbus vps", "vps"),
    ("AWS EC2", "cloud"), (None, "cloud"),
])
def test_infer_environment_type(spark, provider, expected):
    assert one(spark, C.infer_environment_type("v"), provider) == expected


@pytest.mark.parametrize("level,expected", [
    ("Clássico", 0), ("L1", 1), ("L2", 2), ("L3", 3), ("L5", 5), ("L4", None), ("Classico", None),
    ("l1", None), (" L1", None), (None, None),
])
def test_security_ordinal(spark, level, expected):
    assert one(spark, C.security_ordinal("v"), level) == expected


@pytest.mark.parametrize("k,expected", [(None, 8.0), (0, 10.0), (-5, 10.0), (16, 8.0), (100, 25.0), (1000, 60.0)])
def test_key_size_weight(spark, k, expected):
    assert one(spark, C.key_size_weight("v"), k, "v int") == expected


@pytest.mark.parametrize("op,expected", [("encrypt", "encap"), ("decrypt", "decap"), ("Encrypt", "Encrypt"),
                                         ("sign", "sign"), (None, None)])
def test_functional_operation(spark, op, expected):
    assert one(spark, C.functional_operation("v"), op) == expected


@pytest.mark.parametrize("text,expected", [
    ("1.5", 1.5), (" 2 ", 2.0), ("\t-3.25 ", -3.25), ("1e3", 1000.0), ("+.5", 0.5), ("7.", 7.0),
    ("bad", None), ("NaN", None), ("", None), ("1,5", None), ("1.5d", None), ("1.5f", None), (None, None),
    ("inf", None), ("--1", None),
])
def test_to_num(spark, text, expected):
    assert one(spark, to_num("v"), text) == expected


def test_strip_removes_unicode_space(spark):
    assert one(spark, strip("v"), "\t  ML-KEM-512 　\n") == "ML-KEM-512"


@pytest.mark.parametrize("value,ms,pct,n", [
    (1234.5678, "1.234,568 ms", "1.234,6%", "1.235"), (-2.5, "-2,500 ms", "-2,5%", "-2"), (None, "--", "--", "--"),
    (0.0, "0,000 ms", "0,0%", "0"),
])
def test_brazilian_labels(spark, value, ms, pct, n):
    df = spark.createDataFrame([(value,)], "v double")
    r = df.select(fmt.human_ms("v"), fmt.human_pct("v"), fmt.human_n("v")).first()
    assert tuple(r) == (ms, pct, n)


def test_two_decimal_label_rounds_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (4821.369,), (0.0,), (None,), (-1.005,)], "v double")
    got = [r[0] for r in df.select(fmt.plain_ms_label("v", zero_is_missing=True)).collect()]
    assert got == [f"{2.675:.2f} ms", "4821.37 ms", "--", "--", f"{-1.005:.2f} ms"]


@pytest.mark.parametrize("df,expected", [
    (1, 12.706204736), (2, 4.302652730), (3, 3.182446305), (10, 2.228138852), (30, 2.042272456),
    (100, 1.983971519), (101, 1.983731003), (1000, 1.962339081),
])
def test_t975(spark, df, expected):
    assert math.isclose(one(spark, t975("v"), df, "v int"), expected, abs_tol=2e-9)


def test_ci95_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = df.agg(F.stddev_samp("v").alias("s"), F.count("v").alias("n")).select(ci95("s", "n")).first()[0]
    assert math.isclose(r, 6.496141, abs_tol=1e-6)
    single = spark.createDataFrame([(5.0,)], "v double").agg(F.stddev_samp("v").alias("s"), F.count("v").alias("n"))
    assert single.select(ci95("s", "n")).first()[0] == 0.0


def test_dataset_version_laws(spark):
    from benchmart.operators.kpis import dataset_version
    schema = "library string, operation string, response_ms double"
    rows = [("A", "sign", 1.0), ("B", None, 2.0), ("", "x", None)]

    def version(rs, parts=1):
        return dataset_version(spark.createDataFrame(rs, schema).repartition(parts)).first()
    base = version(rows)
    assert base.n_rows == 3 and base.version.startswith("3:")
    assert version(list(reversed(rows)), 3).version == base.version
    assert version([("A", "sign", 1.0), ("B", "", 2.0), ("", "x", None)]).version != base.version
    assert version([("A", "sign", 1.0), ("B", None, 2.0), (None, "x", None)]).version != base.version
    assert version(rows[:2]).version != base.version
    assert version([]).version == "empty:0" and version([]).n_rows == 0
