"""The full load: partition of the input, reruns, empty reloads, bootstrap and dimension upserts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from benchmart.functions.text import strip
from benchmart.plans import dimensions, etl
from benchmart.plans.store import Warehouse
from benchmart.schemas import FACT_BENCHMARK, RAW_ROWS
from benchmart.sources.tables import Tables
from benchmart.sources.workbooks import scan_raw_workbooks

from .conftest import scale_dir


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, scale_dir("sf0.001"))


def dims_of(t):
    return {n: t.table(n) for n in ("dim_algorithm", "dim_operation", "dim_hardware")}


def new_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="benchmart-test-wh-"))


def test_loaded_and_rejected_partition_the_input(spark, tables):
    wh = new_warehouse(spark)
    res = etl.run_etl(spark, wh, tables.table("bench_raw"), tables.table("bench_files"), dims_of(tables))
    assert res.status == "ok" and res.rows_loaded > 0
    facts, rejects = wh.read("fact_benchmark"), wh.read("raw_rejects")
    scanned = tables.table("bench_raw").join(
        tables.table("bench_files").where(F.array_contains("sheets", "Dados Brutos") & (F.col("kind") == "raw"))
        .select(F.col("path").alias("source_file")), "source_file", "left_semi").select(
        "source_file", "row_index").distinct()
    assert facts.count() + rejects.count() == scanned.count() == res.rows_read
    keys = [r.sk_benchmark for r in facts.select("sk_benchmark").orderBy("sk_benchmark").collect()]
    assert keys == list(range(1, len(keys) + 1))
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= set(etl.REJECT_REASONS)
    assert facts.schema == FACT_BENCHMARK or [f.name for f in facts.schema] == FACT_BENCHMARK.fieldNames()
    log = wh.read_log("etl_log", etl.ETL_LOG)
    assert {r.stage_name for r in log.collect()} == {"extract", "lookup", "transform", "load", "report"}


def test_rerun_gives_the_same_rows(spark, tables):
    wh = new_warehouse(spark)
    args = (tables.table("bench_raw"), tables.table("bench_files"), dims_of(tables))
    etl.run_etl(spark, wh, *args)
    first = sorted(tuple(r) for r in wh.read("fact_benchmark").collect())
    etl.run_etl(spark, wh, *args)
    assert sorted(tuple(r) for r in wh.read("fact_benchmark").collect()) == first


def test_empty_reload_keeps_old_facts(spark, tables):
    wh = new_warehouse(spark)
    etl.run_etl(spark, wh, tables.table("bench_raw"), tables.table("bench_files"), dims_of(tables))
    before = wh.read("fact_benchmark").count()
    empty_rows = spark.createDataFrame([], RAW_ROWS)
    res = etl.run_etl(spark, wh, empty_rows, tables.table("bench_files"), dims_of(tables))
    assert res.status == "ok" and res.rows_loaded == 0
    assert wh.read("fact_benchmark").count() == before


def test_failure_is_reported_not_raised(spark, tables):
    wh = new_warehouse(spark)
    broken = tables.table("bench_raw").drop("source_file")
    res = etl.run_etl(spark, wh, broken, tables.table("bench_files"), dims_of(tables))
    assert res.status == "error" and res.rows_loaded == 0 and res.message


def test_seed_is_rerunnable(spark):
    wh = new_warehouse(spark)
    first = {r.table_name: (r.n_rows, r.n_seeded) for r in etl.seed_dimensions(spark, wh).collect()}
    assert first["dim_algorithm"] == (23, 23) and first["dim_operation"] == (7, 7) and first["dim_hardware"] == (11, 11)
    again = {r.table_name: (r.n_rows, r.n_seeded) for r in etl.seed_dimensions(spark, wh).collect()}
    assert again["dim_algorithm"] == (23, 0) and again["fact_benchmark"] == (0, 0)


def test_bootstrap(spark, tables):
    raw, files = tables.table("bench_raw"), tables.table("bench_files")
    keep = etl.bootstrap_if_empty(spark, new_warehouse(spark), tables.path("fact_benchmark"), raw, files,
                                  dims_of(tables))
    assert keep.count() == tables.fact.count()
    wh = new_warehouse(spark)
    loaded = etl.bootstrap_if_empty(spark, wh, None, raw, files, dims_of(tables))
    n = loaded.count()
    assert n > 0
    again = etl.bootstrap_if_empty(spark, wh, None, raw, files, dims_of(tables))
    assert again.count() == n
    no_raw = files.where(F.col("kind") == "star")
    assert etl.bootstrap_if_empty(spark, new_warehouse(spark), None, raw, no_raw).count() == 0


def test_upsert_is_idempotent(spark, tables):
    out = dimensions.upsert_dimensions(tables.table("bench_raw"), tables.table("dim_algorithm"),
                                       tables.table("dim_operation"), tables.table("dim_hardware"))
    new = out["report"].where("is_new")
    assert new.count() > 0
    again = dimensions.upsert_dimensions(tables.table("bench_raw"), out["dim_algorithm"], out["dim_operation"],
                                         out["dim_hardware"])
    assert again["report"].where("is_new").count() == 0
    keys = [r.sk for r in out["report"].where("dimension = 'algorithm'").collect()]
    assert len(keys) == len(set(keys))


def test_validate_facts(spark):
    fact = spark.createDataFrame([(1, -1.0), (2, 0.0), (3, None), (4, 2.0), (5, 2.0)],
                                 "sk_benchmark bigint, latencia_ms double")
    got = {r.sk_benchmark: r.reject_reason for r in etl.validate_facts(fact).collect()}
    assert got == {1: "negative_latency", 2: None, 3: "null_latency", 4: None, 5: None}


def test_etl_audit_counts_repeated_lines_once(spark):
    # made-up stage log lines for the test
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1, 10, 0, 0)
    lines = [("s1", "extract", "ok", 10, 1.0, t0, t0), ("s1", "load", "ok", 8, 2.0, t0, t0),
             ("s1", "load", "ok", 8, 2.0, t0, t0), ("s2", "extract", "error", None, None, t0, t0)]
    log = spark.createDataFrame(lines, etl.ETL_LOG)
    got = {r.session_id: r for r in etl.etl_audit(log).collect()}
    assert got["s1"].duration_seconds == 3.0 and got["s1"].records_loaded == 8 and got["s1"].stages == 2
    assert got["s2"].status == "error" and got["s2"].duration_seconds is None
    assert sorted(r.rank for r in got.values()) == [1, 2]


def test_resolved_and_unresolved_partition_the_rows(spark, tables):
    from benchmart.operators.keys import resolve_surrogate_keys, unresolved_rows
    from benchmart.sources.workbooks import scan_raw_workbooks
    scanned = scan_raw_workbooks(tables.table("bench_raw"), tables.table("bench_files"))
    args = (tables.table("dim_algorithm"), tables.table("dim_operation"), tables.table("dim_hardware"))
    ok = resolve_surrogate_keys(scanned, *args).select("source_file", "row_index")
    bad = unresolved_rows(scanned, *args).select("source_file", "row_index")
    assert ok.count() + bad.count() == scanned.count()
    assert ok.intersect(bad).count() == 0


def test_upserted_dimensions_resolve_every_named_row(spark, tables):
    out = dimensions.upsert_dimensions(tables.table("bench_raw"), tables.table("dim_algorithm"),
                                       tables.table("dim_operation"), tables.table("dim_hardware"))
    dims = {n: out[n] for n in ("dim_algorithm", "dim_operation", "dim_hardware")}
    wh = new_warehouse(spark)
    res = etl.run_etl(spark, wh, tables.table("bench_raw"), tables.table("bench_files"), dims)
    assert res.status == "ok"
    # rows still unresolved are exactly those whose key text is missing or blank
    unresolved = wh.read("raw_rejects").where(F.col("reason").startswith("unresolved")).select("source_file", "row_index")
    names = [F.coalesce(strip(c), F.lit("")) for c in ("algoritmo", "operacao", "Provedor", "processador")]
    scanned = scan_raw_workbooks(tables.table("bench_raw"), tables.table("bench_files"))
    blank = scanned.where(F.array_contains(F.array(*names), "")).select("source_file", "row_index")
    assert unresolved.exceptAll(blank).count() == 0 and blank.exceptAll(unresolved).count() == 0
    before = etl.run_etl(spark, new_warehouse(spark), tables.table("bench_raw"), tables.table("bench_files"),
                         dims_of(tables))
    assert res.rows_loaded >= before.rows_loaded


def test_failed_start_up_load_gives_a_warning(spark, tables):
    broken = tables.table("bench_raw").drop("source_file")
    with pytest.warns(RuntimeWarning, match="start-up load failed"):
        assert etl.bootstrap_if_empty(spark, new_warehouse(spark), None, broken, tables.table("bench_files"),
                                      dims_of(tables)).count() == 0


def test_the_load_parses_each_measure_once(tables):
    classified = etl.classify_raw(tables.table("bench_raw"), tables.table("bench_files"), dims_of(tables))
    assert classified._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 6
