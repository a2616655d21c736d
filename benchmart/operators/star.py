"""Star-workbook snapshots: flattening with left joins, renaming with zero fill, resource use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sql import lower_strip_sql
from ..functions.text import lower_strip
from ..schemas import SHEET_FACT_COLUMNS
from ..session import broadcast_if_small
from ..sources.workbooks import star_sheet_flags

STAR_LEFT_COLUMNS = [
    "sk_benchmark", "sk_algorithm", "sk_operation", "sk_hardware", "algorithm_name", "algorithm_family",
    "security_level", "operation_name", "provider", "cpu_model", "vcpu", "ram_gb", "os", "environment_type",
    "payload_kb", "key_size_bytes", "execution_time_ms", "memory_usage_mb", "cpu_usage_percent",
    "variation_pct", "overhead_pct",
]


def star_flatten_left(sheet_facts: DataFrame, files: DataFrame, dim_algorithm: DataFrame,
                      dim_operation: DataFrame, dim_hardware: DataFrame) -> DataFrame:
    """Left-join the latest workbook's fact sheet to each dimension sheet it contains.

    The sheet list decides per dimension whether it takes part: the flag rides on the
    facts (from a one-row broadcast of the workbook) into the join condition, so an
    absent dimension yields NULL columns without any driver-side branching. Orphan and
    NULL keys keep NULL dimension columns; duplicate dimension keys multiply the fact.
    """
    flags = star_sheet_flags(files).where(F.col("_has_fact_benchmark"))
    rows = sheet_facts.join(F.broadcast(flags), sheet_facts["source_file"] == flags["_p"])
    known = [F.col(c).cast(t).alias(c) if c in sheet_facts.columns else F.lit(None).cast(t).alias(c)
             for c, t in SHEET_FACT_COLUMNS]
    rows = rows.select(*known, "_has_dim_algorithm", "_has_dim_operation", "_has_dim_hardware")
    a = broadcast_if_small(dim_algorithm.select(F.col("sk_algorithm").cast("bigint").alias("_ka"),
                                                "algorithm_name", "algorithm_family", "security_level"))
    o = broadcast_if_small(dim_operation.select(F.col("sk_operation").cast("bigint").alias("_ko"),
                                                "operation_name"))
    h = broadcast_if_small(dim_hardware.select(F.col("sk_hardware").cast("bigint").alias("_kh"), "provider",
                                               "cpu_model", F.col("vcpu").cast("double").alias("vcpu"),
                                               F.col("ram_gb").cast("double").alias("ram_gb"), "os",
                                               "environment_type"))
    j = (rows.join(a, (rows["sk_algorithm"] == a["_ka"]) & rows["_has_dim_algorithm"], "left")
         .join(o, (rows["sk_operation"] == o["_ko"]) & rows["_has_dim_operation"], "left")
         .join(h, (rows["sk_hardware"] == h["_kh"]) & rows["_has_dim_hardware"], "left"))
    return j.select(*STAR_LEFT_COLUMNS)


# Workbook column -> flat column.
WORKBOOK_RENAMES = {
    "algorithm_name": "library", "algorithm_family": "crypto_type", "operation_name": "operation",
    "provider": "environment", "cpu_model": "processor", "os": "operating_system",
    "execution_time_ms": "response_ms", "overhead_pct": "hybrid_overhead_pct", "variation_pct": "vs_classic_pct",
}
ZERO_FILLED = ["response_ms", "payload_kb", "key_size_bytes", "ram_gb", "hybrid_overhead_pct", "vs_classic_pct",
               "vcpu", "memory_usage_mb", "cpu_usage_percent"]
WORKBOOK_FLAT_COLUMNS = [
    "sk_benchmark", "library", "crypto_type", "security_level", "operation", "environment", "environment_type",
    "processor", "operating_system", "ram_gb", "vcpu", "response_ms", "payload_kb", "key_size_bytes",
    "vs_classic_pct", "hybrid_overhead_pct", "memory_usage_mb", "cpu_usage_percent",
]


def workbook_rename_fill(star_left: DataFrame, fill_zero: bool = True) -> DataFrame:
    """Flat names for workbook columns; missing numbers become 0 (switchable); category lower-cased."""
    df = star_left.withColumnsRenamed(WORKBOOK_RENAMES)
    changes = {"crypto_type": F.coalesce(lower_strip("crypto_type"), F.lit("nan"))}
    if fill_zero:
        changes.update({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ZERO_FILLED})
    return df.withColumns(changes).select(*WORKBOOK_FLAT_COLUMNS)


def resource_usage(star_left: DataFrame) -> DataFrame:
    """Memory and CPU use per execution, averaged and maximised per algorithm (NULLs kept)."""
    mem, cpu = F.col("memory_usage_mb"), F.col("cpu_usage_percent")
    return star_left.groupBy("algorithm_name").agg(
        F.avg(mem).alias("mean_memory_mb"), F.max(mem).alias("max_memory_mb"), F.count(mem).alias("n_memory"),
        F.avg(cpu).alias("mean_cpu_pct"), F.max(cpu).alias("max_cpu_pct"), F.count(cpu).alias("n_cpu"))


# The latest star workbook in DuckDB SQL: its listing row and its flattened facts.
LATEST_STAR_SQL = """
SELECT path, modified_at, sheets FROM bench_files
WHERE kind = 'star' ORDER BY modified_at DESC, path LIMIT 1
"""
STAR_FLATTEN_LEFT_SQL = f"""
WITH l AS ({LATEST_STAR_SQL}),
rows AS (SELECT s.*, list_contains(l.sheets, 'dim_algorithm') AS ha, list_contains(l.sheets, 'dim_operation') AS ho,
                list_contains(l.sheets, 'dim_hardware') AS hh
         FROM sheet_facts s JOIN l ON s.source_file = l.path WHERE list_contains(l.sheets, 'fact_benchmark'))
SELECT r.sk_benchmark, r.sk_algorithm, r.sk_operation, r.sk_hardware, a.algorithm_name, a.algorithm_family,
       a.security_level, o.operation_name, h.provider, h.cpu_model, CAST(h.vcpu AS DOUBLE) AS vcpu,
       CAST(h.ram_gb AS DOUBLE) AS ram_gb, h.os, h.environment_type, r.payload_kb, r.key_size_bytes,
       r.execution_time_ms, r.memory_usage_mb, r.cpu_usage_percent, r.variation_pct, r.overhead_pct
FROM rows r
LEFT JOIN dim_algorithm a ON r.sk_algorithm = a.sk_algorithm AND r.ha
LEFT JOIN dim_operation o ON r.sk_operation = o.sk_operation AND r.ho
LEFT JOIN dim_hardware h ON r.sk_hardware = h.sk_hardware AND r.hh
"""
WORKBOOK_RENAME_FILL_SQL = f"""
WITH j AS ({STAR_FLATTEN_LEFT_SQL})
SELECT sk_benchmark, algorithm_name AS library,
       coalesce({lower_strip_sql('algorithm_family')}, 'nan') AS crypto_type, security_level,
       operation_name AS operation, provider AS environment, environment_type, cpu_model AS processor,
       os AS operating_system, coalesce(ram_gb, 0.0) AS ram_gb, coalesce(vcpu, 0.0) AS vcpu,
       coalesce(execution_time_ms, 0.0) AS response_ms, coalesce(payload_kb, 0.0) AS payload_kb,
       coalesce(key_size_bytes, 0.0) AS key_size_bytes, coalesce(variation_pct, 0.0) AS vs_classic_pct,
       coalesce(overhead_pct, 0.0) AS hybrid_overhead_pct, coalesce(memory_usage_mb, 0.0) AS memory_usage_mb,
       coalesce(cpu_usage_percent, 0.0) AS cpu_usage_percent
FROM j
"""
RESOURCE_USAGE_SQL = f"""
WITH j AS ({STAR_FLATTEN_LEFT_SQL})
SELECT algorithm_name, avg(memory_usage_mb) AS mean_memory_mb, max(memory_usage_mb) AS max_memory_mb,
       count(memory_usage_mb) AS n_memory, avg(cpu_usage_percent) AS mean_cpu_pct,
       max(cpu_usage_percent) AS max_cpu_pct, count(cpu_usage_percent) AS n_cpu
FROM j GROUP BY algorithm_name
"""
