"""Latency trends, estimates, replacements, histories, repairs and increments on small worked inputs."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from benchmart.operators.history import fact_history
from benchmart.operators.migration import migration_plan
from benchmart.operators.repairs import lenient_number, plain_algorithm
from benchmart.operators.trends import latency_estimates, latency_regressions
from benchmart.plans.increment import load_increment, loaded_facts
from benchmart.plans.store import Warehouse
from benchmart.sources.tables import Tables

FACT = "sk_algorithm int, sk_operation int, sk_hardware int, latencia_ms double"


def test_estimates_follow_common_work(spark):
    rows = [(1, 1, 1, 2.0), (1, 1, 2, 4.0), (2, 1, 1, 3.0), (3, 1, 9, 5.0), (2, 1, 1, -1.0)]
    got = {(r.sk_algorithm, r.sk_hardware): (r.n, r.estimate_ms) for r in latency_estimates(
        spark.createDataFrame(rows, FACT)).collect()}
    assert len(got) == 9
    assert got[2, 2] == (0, pytest.approx(6.0)) and got[1, 2] == (1, pytest.approx(4.0))
    assert got[3, 1] == (0, None) and got[1, 9] == (0, None) and got[3, 9] == (1, pytest.approx(5.0))


def test_estimates_are_the_least_squares_fit(spark):
    rng = np.random.default_rng(3)
    rows = [(int(a), 1, int(h), float(ms)) for a, h, ms in zip(
        rng.integers(0, 6, 80), rng.integers(0, 5, 80), rng.lognormal(0, 1, 80))]
    design = np.zeros((80, 11))
    for i, (a, _, h, _) in enumerate(rows):
        design[i, a] = design[i, 6 + h] = 1
    fit = np.linalg.lstsq(design, np.log([r[3] for r in rows]), rcond=None)[0]
    for r in latency_estimates(spark.createDataFrame(rows, FACT)).collect():
        assert r.estimate_ms == pytest.approx(np.exp(fit[r.sk_algorithm] + fit[6 + r.sk_hardware]))


def test_estimates_of_no_facts(spark):
    assert latency_estimates(spark.createDataFrame([], FACT)).count() == 0


def test_regressions_compare_with_the_latest_month_that_counts(spark):
    files = spark.createDataFrame([("jan", dt.datetime(2026, 1, 5)), ("feb", dt.datetime(2026, 2, 5)),
                                   ("mar", dt.datetime(2026, 3, 31))], "path string, modified_at timestamp_ntz")
    rows = [("jan", 1.0), ("jan", 1.0), ("feb", 9.0), ("mar", 3.0), ("mar", 3.0), ("mar", -1.0)]
    accepted = spark.createDataFrame([(1, 1, 1, ms, f) for f, ms in rows], FACT + ", source_file string")
    first, last = latency_regressions(accepted, files).orderBy("month").collect()
    assert (first.status, first.previous_month, first.change_pct) == ("first", None, None)
    assert (last.status, last.previous_month, last.n) == ("slower", dt.date(2026, 1, 1), 2)
    assert last.change_pct == pytest.approx(200.0)


def test_replacement_needs_all_operations_and_the_level(spark):
    algorithms = spark.createDataFrame([(1, "RSA-2048", "RSA", None), (2, "B", "ML-KEM", "L1"), (3, "A", "ML-KEM", "L1"),
                                        (4, "C", "ML-KEM", "L3"), (5, "D", "ML-KEM", "L5")],
                                       "sk_algorithm int, algorithm_name string, algorithm_family string, security_level string")
    operations = spark.createDataFrame([(1, "keygen"), (2, "encrypt"), (3, "decap")], "sk_operation int, operation_name string")
    cost = {1: 4.0, 2: 1.0, 3: 1.0, 4: 8.0}
    rows = [(a, o, 1, ms) for a, ms in cost.items() for o in (1, 2, 3)] + [(5, 1, 1, 0.1)]
    got = {r.min_level: r for r in migration_plan(spark.createDataFrame(rows, FACT), algorithms, operations).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert (got[1].replacement, got[1].replacement_ms, got[1].change_pct, got[1].within_budget) == ("A", 3.0, -75.0, True)
    assert (got[2].replacement, got[2].within_budget) == ("C", False)
    assert got[5].replacement is None and got[5].within_budget is None and got[5].current_ms == 12.0


def test_history_of_changed_and_returned_facts(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    sheets = ["fact_benchmark"]
    files = spark.createDataFrame([(f"w{i}", "star", day[i], sheets) for i in range(5)] + [("x", "star", day[2], ["other"])],
                                  "path string, kind string, modified_at timestamp_ntz, sheets array<string>")
    held = [("w0", 1, None), ("w1", 1, None), ("w2", 1, 2.0), ("w4", 1, 2.0), ("w4", 1, 2.0), ("w0", 2, 1.0)]
    facts = spark.createDataFrame(held, "source_file string, sk_benchmark bigint, payload_kb double")
    got = [tuple(r)[:7] for r in fact_history(facts, files).orderBy("sk_benchmark", "version").collect()]
    assert got == [(1, 1, "new", "w0", day[0], day[2], False), (1, 2, "changed", "w2", day[2], day[3], False),
                   (1, 3, "returned", "w4", day[4], None, True), (2, 1, "new", "w0", day[0], day[1], False)]


def test_lenient_names_and_numbers(spark):
    rows = [(" Kyber768 ", "0,031"), ("ML‑KEM−512", "1,2,3"), (None, "1.000,5"), ("x", "2.5")]
    got = spark.createDataFrame(rows, "name string, ms string").select(plain_algorithm("name"), lenient_number("ms")).collect()
    assert [tuple(r) for r in got] == [("ml-kem-768", 0.031), ("ml-kem-512", None), (None, None), ("x", 2.5)]


def test_increments_add_up_to_one_load(spark, small_root):
    t = Tables(spark, small_root)
    raw, files = t.table("bench_raw"), t.table("bench_files")
    dims = {n: t.table(n) for n in ("dim_algorithm", "dim_operation", "dim_hardware")}

    def load(*deliveries):
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="benchmart-test-wh-"))
        new = [load_increment(spark, wh, raw, delivery, dims) for delivery in deliveries]
        return new, sorted(tuple(r) for r in loaded_facts(spark, wh).collect())

    cut = files.where("kind = 'raw'").select(F.median(F.unix_micros(F.col("arrived_at").cast("timestamp")))).first()[0]
    early = files.where(F.unix_micros(F.col("arrived_at").cast("timestamp")) <= cut)
    (whole,), expected = load(files)
    parts, rows = load(early, files, files)
    assert rows == expected and len(rows) == whole > 0
    assert sum(parts) == whole and parts[0] > 0 and parts[2] == 0
