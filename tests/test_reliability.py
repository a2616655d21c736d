"""Disturbed runs, missing measurements, certainty of rankings and merged members, on worked rows."""

from __future__ import annotations

import itertools

import pytest

from benchmart.operators import reliability
from benchmart.plans.members import merge_duplicate_members
from benchmart.plans.store import Warehouse

FACT = "sk_benchmark long, sk_algorithm int, sk_operation int, sk_hardware int, payload_kb double, latencia_ms double"


def facts(spark, groups):
    """Facts of operation 1 from {(algorithm, machine): latencies}."""
    rows = [(a, 1, h, None, v) for (a, h), values in groups.items() for v in values]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], FACT)


def test_outliers_lie_beyond_the_limits(spark):
    fact = facts(spark, {(1, 1): [1.0, 2.0, 3.0, 4.0, 100.0, float("nan"), -1.0], (2, 1): [5.0] * 3})
    found = reliability.with_outlier_flag(fact).where("is_outlier").collect()
    assert [(r.latencia_ms, r.n, r.median_ms, r.lower_ms, r.upper_ms) for r in found] == [(100.0, 5, 3.0, -4.0, 10.0)]


def test_measurements_still_missing(spark):
    fact = facts(spark, {(1, 1): [9.0, 10.0, 11.0], (2, 1): [4.0, 4.0, 4.0], (3, 1): [7.0]})
    machines = spark.createDataFrame([(1,), (2,)], "sk_hardware int")
    plan = {(r.sk_algorithm, r.sk_hardware): (r.n, r.needed_n, r.missing_n)
            for r in reliability.measurement_plan(fact, machines).collect()}
    assert plan == {(1, 1): (3, 18, 15), (2, 1): (3, 2, 0), (3, 1): (1, 2, 1), **{(a, 2): (0, 2, 2) for a in (1, 2, 3)}}


def lowest_mean(groups):
    """The exact probabilities, from every possible draw."""
    draws = [[sum(d) / len(g) for d in itertools.product(g, repeat=len(g))] for g in groups]
    wins = [0] * len(groups)
    for means in itertools.product(*draws):
        wins[min(range(len(groups)), key=lambda i: (means[i], i))] += 1
    return [w / sum(wins) for w in wins]


@pytest.mark.parametrize("groups", [
    [[1.0, 2.0], [1.0, 2.0]], [[1.0, 2.0, 900.0], [3.0, 3.0], [2.0, 2.5, 4.0]], [[0.0, 0.0], [0.0, 0.0, 0.0]],
    [[0.1, 0.1], [0.1, 0.1, 0.1]]])
def test_certainty_of_first_place(spark, groups):
    fact = facts(spark, {(i, 1): g for i, g in enumerate(groups)})
    names = spark.createDataFrame([(i, f"A{i}") for i in range(len(groups))], "sk_algorithm int, algorithm_name string")
    found = sorted(reliability.ranking_confidence(fact, names).collect(), key=lambda r: r.algorithm_name)
    assert [r.p_fastest for r in found] == pytest.approx(lowest_mean(groups), abs=0.05)
    means = [round(sum(g) / len(g), 9) for g in groups]
    assert [r["rank"] for r in found] == [sorted(zip(means, range(9))).index((m, i)) + 1 for i, m in enumerate(means)]


def test_large_groups_are_drawn_from_ranges(spark):
    groups = {(0, 1): [1 + i % 7 / 10 for i in range(3000)], (1, 1): [1.001 + i % 7 / 10 for i in range(3000)]}
    names = spark.createDataFrame([(0, "A"), (1, "B")], "sk_algorithm int, algorithm_name string")
    found = {r.algorithm_name: r.p_fastest for r in reliability.ranking_confidence(facts(spark, groups), names).collect()}
    # the means differ by 0.001, with a standard error of 0.2 * sqrt(2 / 3000)
    assert found["A"] == pytest.approx(0.577, abs=0.05) and found["A"] + found["B"] == pytest.approx(1)


def test_merged_members(spark, tmp_path):
    dims = {"dim_algorithm": spark.createDataFrame([(1, "A "), (2, "a"), (7, "A")], "sk_algorithm int, algorithm_name string"),
            "dim_operation": spark.createDataFrame([(1, "Sign"), (2, "sign ")], "sk_operation int, operation_name string"),
            "dim_hardware": spark.createDataFrame([(1, "P", None), (2, "P", None), (3, "P", "C")],
                                                  "sk_hardware int, provider string, cpu_model string")}
    merged = merge_duplicate_members(facts(spark, {(1, 1): [1.0, 1.0], (2, 2): [2.0], (9, 3): [3.0]}), dims)
    version = Warehouse(spark, str(tmp_path)).write_together("star", merged)
    tables = {name: spark.read.parquet(f"{version}/{name}") for name in merged}
    assert sorted(tuple(r)[1:4] for r in tables["fact_benchmark"].collect()) == [(2, 2, 2), (7, 2, 1), (7, 2, 1), (9, 2, 3)]
    assert sorted(r.sk_algorithm for r in tables["dim_algorithm"].collect()) == [2, 7]
    assert sorted(tuple(r) for r in tables["merged_keys"].collect()) == [("algorithm", 1, 7), ("operation", 1, 2)]
    again = merge_duplicate_members(tables["fact_benchmark"], {n: tables[n] for n in dims})
    assert again["merged_keys"].count() == 0
