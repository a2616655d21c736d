"""Data quality of delivered raw workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workbooks import has_sheet

THRESHOLD = 0.05
UNRESOLVED = ["unresolved_algorithm", "unresolved_operation", "unresolved_hardware"]


def quality_metrics(raw_rows: DataFrame, files: DataFrame, classified: DataFrame,
                    threshold: float = THRESHOLD) -> DataFrame:
    """Five metrics for every delivered raw workbook, each against ``threshold``.

    'repeated' is the share of delivered rows that repeat another; the others are shares of
    the distinct rows: refused for an unknown name, for an unreadable latency or for a measure
    out of range, and accepted with a negative latency. A workbook without the measurement
    sheet or without rows has NULL metrics and the status 'error'.
    """
    delivered = raw_rows.groupBy("source_file").agg(F.count("*").alias("delivered"))
    reason, rows = F.col("reason"), F.count("*")
    shares = classified.groupBy("source_file").agg(
        rows.alias("rows"),
        (F.count_if(reason.isin(UNRESOLVED)) / rows).alias("unresolved"),
        (F.count_if(reason == "null_latency") / rows).alias("unreadable"),
        (F.count_if(reason == "out_of_range") / rows).alias("out_of_range"),
        (F.count_if(reason.isNull() & (F.col("latencia_ms") < 0)) / rows).alias("negative"))
    listing = files.where("kind = 'raw'").select(F.col("path").alias("source_file"), has_sheet().alias("_sheet"))
    per_file = (listing.join(delivered, "source_file", "left").join(shares, "source_file", "left")
                .withColumn("repeated", (F.col("delivered") - F.col("rows")) / F.col("delivered")))
    names = ["repeated", "unresolved", "unreadable", "out_of_range", "negative"]
    long = per_file.select("source_file", F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric_name"), F.when(F.col("_sheet"), F.col(n)).alias("metric_value")) for n in names])))
    status = (F.when(F.col("metric_value").isNull(), "error").when(F.col("metric_value") <= threshold, "ok")
              .otherwise("warning"))
    return long.select("*", F.lit(float(threshold)).alias("threshold"), status.alias("status"))


# Over the classified raw rows ``c``.
QUALITY_METRICS_BODY_SQL = f"""
, d AS (SELECT source_file, count(*) AS d, count(DISTINCT row_index) AS n FROM bench_raw GROUP BY 1)
, q AS (SELECT source_file, count(*) FILTER (WHERE reason LIKE 'unresolved%') AS unresolved,
               count(*) FILTER (WHERE reason = 'null_latency') AS unreadable,
               count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range,
               count(*) FILTER (WHERE reason IS NULL AND latencia_ms < 0) AS negative FROM c GROUP BY 1)
, w AS (SELECT f.path AS source_file, k.name AS metric_name,
               CASE k.name WHEN 'repeated' THEN (d.d - d.n) / d.d WHEN 'unresolved' THEN q.unresolved / d.n
                           WHEN 'unreadable' THEN q.unreadable / d.n WHEN 'out_of_range' THEN q.out_of_range / d.n
                           ELSE q.negative / d.n END AS v, list_contains(f.sheets, 'Dados Brutos') AS ok
        FROM bench_files f
        CROSS JOIN (SELECT unnest(['repeated', 'unresolved', 'unreadable', 'out_of_range', 'negative']) AS name) k
        LEFT JOIN d ON d.source_file = f.path LEFT JOIN q ON q.source_file = f.path WHERE f.kind = 'raw')
SELECT source_file, metric_name, CASE WHEN ok THEN v END AS metric_value, CAST({THRESHOLD} AS DOUBLE) AS threshold,
       CASE WHEN NOT coalesce(ok, false) OR v IS NULL THEN 'error' WHEN v <= {THRESHOLD} THEN 'ok' ELSE 'warning' END AS status
FROM w
"""
