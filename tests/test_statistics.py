"""Worked statistics, and exact quantiles against those of Spark's own aggregates."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from benchmart.operators.extended import latency_percentiles
from benchmart.operators.kpis import default_latency_range
from benchmart.operators.panels import latency_distribution
from benchmart.operators.quantiles import grouped_quantiles
from benchmart.operators.warehouse import lower_median_by_algorithm

Q = {"q25": ("v", 0.25), "q50": ("v", 0.5), "q75": ("v", 0.75), "q95": ("v", 0.95), "q99": ("v", 0.99)}


def test_worked_values(spark):
    flat = spark.createDataFrame([("A", "sign", x, "cloud") for x in (1.0, 2.0, 3.0, 10.0)],
                                 "library string, operation string, response_ms double, environment_type string")
    p = latency_percentiles(flat).first()
    assert (p.n, p.p50_ms, p.max_ms) == (4, 2.5, 10.0)
    assert math.isclose(p.p95_ms, 8.95)
    box = latency_distribution(flat, "cloud").first()
    assert (box.q1_ms, box.q3_ms, box.whisker_lo_ms, box.whisker_hi_ms, box.n_outliers) == (1.75, 4.75, 1.0, 3.0, 1)
    assert box.mean_ms == 4.0 and box.rank == 1


def test_lower_median(spark):
    fact = spark.createDataFrame([(1, v) for v in (10.0, 1.0, 3.0, 2.0)] + [(2, 7.0)],
                                 "sk_algorithm int, latencia_ms double")
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "sk_algorithm int, algorithm_name string")
    got = {r.algorithm_name: (r.lower_median_ms, r.n) for r in lower_median_by_algorithm(fact, dim).collect()}
    assert got == {"A": (2.0, 4), "B": (7.0, 1)}


def _rows(df, names):
    return {r["g"]: tuple(r[n] for n in names) for r in df.collect()}


def test_quantiles_match_percentile(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.choice([rnd.random(), float(rnd.randint(0, 20))])) for _ in range(5000)]
    rows += [("cold", rnd.gauss(5, 2)) for _ in range(300)] + [(None, 1.0), (None, 3.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    fast = df.groupBy("g").agg(F.count("v").alias("n"), *[F.percentile("v", p).alias(q) for q, (_, p) in Q.items()])
    slow = grouped_quantiles(df, ["g"], Q, aggs=[F.count("v").alias("n")])
    names = ["n", *Q]
    a, b = _rows(fast, names), _rows(slow, names)
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12), (k, a[k], b[k])


def test_equal_values_and_no_rows(spark):
    same = spark.range(3000).select(F.lit("a").alias("g"), F.lit(4.0).alias("v"))
    assert grouped_quantiles(same, ["g"], Q).first()[1:] == (4.0,) * 5
    assert [tuple(r) for r in grouped_quantiles(same.limit(0), [], {"m": ("v", 0.5)}).collect()] == [(None,)]
    assert grouped_quantiles(same.limit(0), ["g"], Q).count() == 0
    none = default_latency_range(spark.createDataFrame([], "response_ms double"))
    assert [tuple(r) for r in none.collect()] == [(0.0, 1000.0)]


def test_quantiles_lower_mode(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([("a", float(rnd.randint(0, 50))) for _ in range(3001)], "g string, v double")
    fast = grouped_quantiles(df, ["g"], {"m": ("v", 0.5)}, lower=True).first()["m"]
    slow = grouped_quantiles(df, ["g"], {"m": ("v", 0.5)}, lower=True).first()["m"]
    values = sorted(r.v for r in df.collect())
    assert fast == slow == values[(len(values) + 1) // 2 - 1]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=400),
       st.sampled_from([0.0, 0.1, 0.5, 0.95, 0.99, 1.0]))
def test_quantile_property(spark, values, p):
    df = spark.createDataFrame([("x", v) for v in values], "g string, v double")
    got = grouped_quantiles(df, ["g"], {"q": ("v", p)}).first()["q"]
    s = sorted(values)
    h = p * (len(s) - 1)
    lo = math.floor(h)
    hi = min(lo + 1, len(s) - 1)
    want = s[lo] if h == lo else (lo + 1 - h) * s[lo] + (h - lo) * s[hi]
    assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("p", [0.5, 0.95, 0.99])
def test_approximate_percentiles_within_rank_error(spark, p):
    from benchmart.operators.extended import latency_percentiles_approx
    rnd = random.Random(11)
    values = [rnd.expovariate(1.0) for _ in range(4000)]
    flat = spark.createDataFrame([("A", "encap", v) for v in values],
                                 "library string, operation string, response_ms double")
    r = latency_percentiles_approx(flat).first()
    got = {0.5: r.p50_ms, 0.95: r.p95_ms, 0.99: r.p99_ms}[p]
    s = sorted(values)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    assert ranks and min(abs(k - math.ceil(p * len(s))) for k in ranks) <= 0.01 * len(s)


def test_panels_do_not_depend_on_partitioning(spark):
    from benchmart.operators.panels import kem_ranking
    rnd = random.Random(5)
    rows = [(f"ML-KEM-{rnd.choice([512, 768])}", "encap", rnd.random(), -i) for i in range(500)]
    flat = spark.createDataFrame(rows, "library string, operation string, response_ms double, row_order bigint")
    one = sorted(tuple(r) for r in kem_ranking(flat.coalesce(1)).collect())
    many = sorted(tuple(r) for r in kem_ranking(flat.repartition(7)).collect())
    assert len(one) == len(many) == 2
    for a, b in zip(one, many):
        assert a[:3] == b[:3] and all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a[3:7], b[3:7]))
