"""Exports round trip; plans keep dimensions broadcast, filters pushed down and Python out."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from benchmart import jobs
from benchmart.plans import etl, export
from benchmart.sources.tables import DIMENSIONS, Tables

from .conftest import scale_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_star_round_trip(spark):
    root = scale_dir("sf0.001")
    t = jobs.Tables(spark, root)
    extra = t.table("dim_operation").withColumn("note", F.lit("x"))
    tables = {"dim_algorithm": t.table("dim_algorithm"), "dim_operation": extra,
              "dim_hardware": t.table("dim_hardware"), "fact_benchmark": t.fact}
    out = tempfile.mkdtemp(prefix="benchmart-test-export-")
    manifest = {r.table_name: r for r in export.export_star(spark, tables, out, "snap").collect()}
    assert [manifest[n].position for n in export.EXPORT_ORDER] == [1, 2, 3, 4]
    assert manifest["dim_operation"].columns == ["sk_operation", "operation_name", "note"]
    back = spark.read.parquet(f"{out}/snap/fact_benchmark")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, t.fact.collect()))


def test_csv_round_trip(spark):
    # made-up rows with awkward text for the test
    rows = [("A,B", "sign", 1.5, None, 'say "hi"'), ("multi\nline", "verify", None, "L1", "Local "), ("", " x", 2.0, "", "")]
    df = spark.createDataFrame(rows, "library string, operation string, response_ms double, "
                                     "security_level string, environment string")
    path = tempfile.mkdtemp(prefix="benchmart-test-csv-") + "/out.csv"
    export.export_csv(df, path, single_file=True)
    back = {tuple(r) for r in export.read_csv_text(spark, path, df.columns).collect()}
    assert back == {(a, b, None if c is None else str(c), d, e) for a, b, c, d, e in rows}


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.01")


def test_flat_table_broadcasts_dimensions(spark, root):
    p = plan_text(jobs.warehouse_flat(spark, root))
    assert p.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in p


def test_latency_filter_reaches_the_scan(spark, root):
    df = jobs.filter_latency_range_job(spark, root)
    p = plan_text(df)
    assert "PushedFilters: [IsNotNull(latencia_ms), GreaterThanOrEqual(latencia_ms" in p


def test_scans_read_only_needed_columns(spark, root):
    p = plan_text(jobs.kpi_algorithm_count_job(spark, root))
    fact_scan = [line for line in p.split("\n") if "fact_benchmark.parquet" in line]
    assert fact_scan and "latencia_ms" not in fact_scan[0].split("ReadSchema")[-1]


@pytest.mark.parametrize("name", ["kem_ranking_job", "apply_filters_job", "batch_dashboard_requests_job",
                                  "load_flat_job", "cloud_cost_job"])
def test_no_python_in_plans(spark, root, name):
    p = plan_text(getattr(jobs, name)(spark, root))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p


def test_no_python_in_the_load(spark, root):
    """The load's result is a finished table, so its steps are looked at before they are written."""
    t = Tables(spark, root)
    classified = etl.classify_raw(t.table("bench_raw"), t.table("bench_files"), {n: t.table(n) for n in DIMENSIONS})
    p = plan_text(classified)
    assert "bench_raw" in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p
