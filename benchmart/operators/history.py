"""History of the warehouse facts across delivered star workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small
from ..sources.workbooks import has_sheet


def fact_history(sheet_facts: DataFrame, files: DataFrame) -> DataFrame:
    """Which values every fact held from when to when, and whether it was withdrawn.

    Every star workbook with a fact sheet is a snapshot of the whole fact table; snapshots
    are ordered by modification time, equal times by descending path. A version is a run of
    consecutive snapshots that hold the fact with the same values. A fact has as many rows
    as there are snapshots at most, so its window stays small; the listing is numbered apart.
    """
    listing = files.where((F.col("kind") == "star") & has_sheet("fact_benchmark"))
    order = Window.orderBy("modified_at", F.col("path").desc())
    snapshots = broadcast_if_small(listing.select(
        F.col("path").alias("source_file"), "modified_at", F.row_number().over(order).alias("_at"),
        F.lead("modified_at").over(order).alias("_next")))
    values = [c for c in sheet_facts.columns if c not in ("source_file", "sk_benchmark")]
    held = sheet_facts.select("source_file", "sk_benchmark", F.struct(*values).alias("_values")).join(
        snapshots, "source_file")
    by_fact = Window.partitionBy("sk_benchmark").orderBy("_at")
    gap = F.col("_at") - F.lag("_at").over(by_fact)
    change = (F.when(gap.isNull(), "new").when(gap > 1, "returned")
              .when(~F.col("_values").eqNullSafe(F.lag("_values").over(by_fact)), "changed"))
    versions = held.withColumn("change", change).withColumn("version", F.count("change").over(by_fact))
    return versions.groupBy("sk_benchmark", F.col("version").cast("int").alias("version")).agg(
        F.max("change").alias("change"), F.min_by("source_file", "_at").alias("first_file"),
        F.min_by("modified_at", "_at").alias("valid_from"), F.max_by("_next", "_at").alias("valid_to"),
        F.min_by("_values", "_at").alias("_values"),
    ).select("sk_benchmark", "version", "change", "first_file", "valid_from", "valid_to",
             F.col("valid_to").isNull().alias("is_current"), "_values.*")


FACT_HISTORY_SQL = """
WITH s AS (SELECT path, modified_at, row_number() OVER w AS pos, lead(modified_at) OVER w AS next_at
           FROM bench_files WHERE kind = 'star' AND list_contains(sheets, 'fact_benchmark')
           WINDOW w AS (ORDER BY modified_at, path DESC)),
h AS (SELECT DISTINCT f.*, s.modified_at, s.pos, s.next_at, hash(f.sk_algorithm, f.sk_operation, f.sk_hardware, f.payload_kb,
             f.key_size_bytes, f.execution_time_ms, f.memory_usage_mb, f.cpu_usage_percent, f.variation_pct, f.overhead_pct,
             f.anotacao) AS v
      FROM sheet_facts f JOIN s ON s.path = f.source_file),
c AS (SELECT *, lag(pos) OVER w AS before, lag(v) OVER w AS old FROM h WINDOW w AS (PARTITION BY sk_benchmark ORDER BY pos)),
n AS (SELECT *, CASE WHEN before IS NULL THEN 'new' WHEN pos > before + 1 THEN 'returned' WHEN v <> old THEN 'changed' END
             AS change FROM c),
r AS (SELECT *, count(change) OVER (PARTITION BY sk_benchmark ORDER BY pos) AS version FROM n),
e AS (SELECT sk_benchmark, version, max(pos) AS last_at FROM r GROUP BY ALL)
SELECT r.sk_benchmark, CAST(r.version AS INTEGER) AS version, r.change, r.source_file AS first_file,
       r.modified_at AS valid_from, s.next_at AS valid_to, s.next_at IS NULL AS is_current, r.sk_algorithm, r.sk_operation,
       r.sk_hardware, r.payload_kb, r.key_size_bytes, r.execution_time_ms, r.memory_usage_mb, r.cpu_usage_percent,
       r.variation_pct, r.overhead_pct, r.anotacao
FROM r JOIN e ON e.sk_benchmark = r.sk_benchmark AND e.version = r.version JOIN s ON s.pos = e.last_at
WHERE r.change IS NOT NULL
"""
