"""Quantiles, box plots and numbering from counts, against plain computations over all values."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from benchmart.operators import quantiles
from benchmart.operators.boxes import grouped_boxes
from benchmart.operators.ordering import number_rows, running_total


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    odd = [None, 0.0, -0.0, 1e-300, -5.0, 1e300]
    values = [lambda: pick.choice(odd), lambda: pick.gauss(0, 1), lambda: 1e9 + pick.random() * 1e-3, lambda: float(pick.randrange(4))]
    out = [(pick.choice(["a", "b", None]), pick.choice(values)(), pick.randrange(5)) for _ in range(3000)]
    return [*out, ("empty", None, None), ("one", 3.5, 1)]


@pytest.mark.parametrize("sorted_values", [5_000_000, 1])
def test_quantiles_equal_sorting_everything(spark, rows, monkeypatch, sorted_values):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", sorted_values)  # 1 cuts ranges until they hold a single value
    df = spark.createDataFrame(rows, "k string, v double, w int")
    wanted = {"half": ("v", 0.5), "tail": ("v", 0.99), "least": ("v", 0.0), "most": ("v", 1.0), "other": ("w", 0.25)}
    got = {r["k"]: r for r in quantiles.grouped_quantiles(df, ["k"], wanted, aggs=[F.count("*").alias("n")]).collect()}
    assert set(got) == {"a", "b", None, "empty", "one"}
    for key, found in got.items():
        own = [r for r in rows if r[0] == key]
        assert found["n"] == len(own)
        for name, (column, p) in wanted.items():
            values = [r[1 if column == "v" else 2] for r in own if r[1 if column == "v" else 2] is not None]
            assert found[name] == (pytest.approx(np.quantile(values, p), rel=1e-12) if values else None)


def test_boxes_equal_a_plain_computation(spark):
    pick = random.Random(4)
    rows = [(key, pick.lognormvariate(3, 1) if pick.random() < 0.98 else -50.0) for key in "abc" for _ in range(700)]
    rows += [("same", 2.0)] * 9 + [("one", 7.0), ("none", None), (None, 1.0)]
    got = {r["k"]: r for r in grouped_boxes(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()}
    assert set(got) == {"a", "b", "c", "same", "one"}
    for key, found in got.items():
        values = np.array([v for k, v in rows if k == key])
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inside = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
        expected = [len(values), values.min(), values.max(), values.mean(), q1, median, q3, inside.min(), inside.max(),
                    len(values) - len(inside)]
        assert [found[c] for c in ("n", "low", "high", "mean", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")] \
            == pytest.approx(expected)


def test_numbers_and_totals_follow_the_order(spark):
    df = spark.range(20_000).select(F.xxhash64("id").alias("k"), (F.col("id") % 7).alias("v"))
    numbers = [r["n"] for r in sorted(number_rows(df, ["k"], "n").collect())]
    assert numbers == list(range(20_000))
    before = 0
    for r in sorted(running_total(df, ["k"], "v", "n").collect()):
        assert r["n"] == before
        before += r["v"]
    assert number_rows(df.limit(0), ["k"], "n").count() == 0
