"""The flat loader picks its source in order and never falls back from a named one."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from benchmart.plans.load import load_flat
from benchmart.schemas import FLAT_COLUMNS

from .conftest import scale_dir


def copy_tables(spark, names, files_filter=None):
    src, dst = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="benchmart-test-load-")
    for n in names:
        df = spark.read.parquet(f"{src}/{n}.parquet")
        if n == "bench_files" and files_filter is not None:
            df = df.where(files_filter)
        df.write.parquet(f"{dst}/{n}.parquet")
    return dst


def test_auto_prefers_raw(spark):
    got = load_flat(spark, scale_dir("sf0.001"))
    assert got.source == "raw" and got.df.columns == FLAT_COLUMNS
    orders = [r.row_order for r in got.df.select("row_order").orderBy("row_order").collect()]
    assert orders == list(range(1, len(orders) + 1))


def test_named_sources(spark):
    root = scale_dir("sf0.001")
    wh = load_flat(spark, root, "mysql")
    assert wh.source == "mysql" and wh.df.count() == spark.read.parquet(f"{root}/fact_benchmark.parquet").count()
    star = load_flat(spark, root, "excel")
    assert star.source == "excel" and star.df.count() > 0
    assert star.df.where(F.col("iterations").isNotNull()).count() == 0
    assert load_flat(spark, root, "raw-xlsx").source == "raw"
    bad = load_flat(spark, root, "nonsense")
    assert bad.source == "none" and bad.df.count() == 0 and bad.df.columns == FLAT_COLUMNS


def test_fallbacks(spark):
    star_only = copy_tables(spark, ["bench_files", "sheet_facts", "dim_algorithm", "dim_operation", "dim_hardware"],
                            F.col("kind") == "star")
    assert load_flat(spark, star_only).source == "excel"
    assert load_flat(spark, star_only, "raw").source == "none"
    wh_only = copy_tables(spark, ["fact_benchmark", "dim_algorithm", "dim_operation", "dim_hardware"])
    assert load_flat(spark, wh_only).source == "mysql"
    nothing = tempfile.mkdtemp(prefix="benchmart-test-empty-")
    got = load_flat(spark, nothing)
    assert got.source == "none" and got.df.count() == 0
