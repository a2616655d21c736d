"""The clean flat measurement table from the first available source.

Sources, in the order tried: raw workbooks (any raw file with the measurement sheet),
the warehouse (a readable fact table), the latest star workbook. A named source never
falls back; an unusable one gives a typed empty table. The choice is made once per call
and reported with the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flatten import star_flatten_inner
from ..operators.ordering import number_in_file_order
from ..operators.raw import (alias_sources, canonicalize_raw, drop_incomplete, infer_missing_columns, normalize_flat,
                             raw_stages_sql)
from ..operators.star import star_flatten_left, workbook_rename_fill
from ..schemas import FLAT, FLAT_COLUMNS
from ..session import materialize
from ..sources.tables import Tables
from ..sources.workbooks import latest_snapshot_file, raw_workbook_files, scan_raw_workbooks

SOURCE_ALIASES = {"auto": "auto", "raw": "raw", "raw_excel": "raw", "raw-xlsx": "raw", "mysql": "mysql",
                  "warehouse": "mysql", "excel": "excel", "star": "excel"}


@dataclass
class FlatLoad:
    df: DataFrame
    source: str


def raw_flat(rows: DataFrame, files: DataFrame, with_lineage: bool = False) -> DataFrame:
    """Flat rows of the raw workbooks; row_order is the position in (file, row) order.

    The sheets are read once: the test for absent columns, the numbering and the result all use the
    stored rows.
    """
    scanned = scan_raw_workbooks(rows, files, columns=alias_sources(rows.columns))
    stored = materialize(canonicalize_raw(scanned), "sheet-rows")
    flat = drop_incomplete(normalize_flat(infer_missing_columns(stored)))
    if with_lineage:
        return flat
    numbered = number_in_file_order(flat, "source_file", "row_index", "row_order")
    return numbered.select(*FLAT_COLUMNS)


def warehouse_flat_clean(t: Tables) -> DataFrame:
    flat = star_flatten_inner(t.fact, t.dim_algorithm, t.dim_operation, t.dim_hardware, keep_key=False)
    return drop_incomplete(normalize_flat(flat)).select(*FLAT_COLUMNS)


def star_flat(t: Tables) -> DataFrame:
    left = star_flatten_left(t.table("sheet_facts"), t.table("bench_files"), t.table("dim_algorithm"),
                             t.table("dim_operation"), t.table("dim_hardware"))
    wide = workbook_rename_fill(left)
    flat = drop_incomplete(normalize_flat(wide)).withColumns({
        "iterations": F.lit(None).cast("double"), "row_order": F.col("sk_benchmark").cast("bigint")})
    return flat.select(*FLAT_COLUMNS)


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def load_flat(spark: SparkSession, root: str, source: str = "auto") -> FlatLoad:
    t = Tables(spark, root)
    choice = SOURCE_ALIASES.get(source.strip().lower() if source else "auto")
    empty = spark.createDataFrame([], FLAT)
    if choice is None:
        return FlatLoad(empty, "none")

    def raw_ok() -> bool:
        return (_readable(spark, t.path("bench_files")) and _readable(spark, t.path("bench_raw"))
                and raw_workbook_files(t.table("bench_files")).limit(1).count() > 0)

    def wh_ok() -> bool:
        return all(_readable(spark, t.path(n)) for n in ("fact_benchmark", "dim_algorithm", "dim_operation",
                                                          "dim_hardware"))

    def star_ok() -> bool:
        return (_readable(spark, t.path("bench_files")) and _readable(spark, t.path("sheet_facts"))
                and latest_snapshot_file(t.table("bench_files")).limit(1).count() > 0)

    available = {"raw": raw_ok, "mysql": wh_ok, "excel": star_ok}
    if choice == "auto":
        choice = next((name for name in ("raw", "mysql", "excel") if available[name]()), "none")
    elif not available[choice]():
        choice = "none"
    if choice == "raw":
        return FlatLoad(raw_flat(t.table("bench_raw"), t.table("bench_files")), "raw")
    if choice == "mysql":
        return FlatLoad(warehouse_flat_clean(t), "mysql")
    if choice == "excel":
        return FlatLoad(star_flat(t), "excel")
    return FlatLoad(empty, "none")


# ---- reference SQL: the raw source, which the tables make the automatic choice ----------

LOAD_FLAT_RAW_SQL = raw_stages_sql("""
SELECT n.library, n.crypto_type, n.security_level, n.operation, n.environment, n.environment_type, n.processor,
       n.ram_gb, n.operating_system, n.vcpu, n.response_ms, n.payload_kb, n.key_size_bytes, n.iterations,
       n.vs_classic_pct, n.hybrid_overhead_pct,
       CAST(row_number() OVER (ORDER BY n.source_file, n.row_index) AS BIGINT) AS row_order
FROM normalized n WHERE n.library IS NOT NULL AND n.operation IS NOT NULL
""")
