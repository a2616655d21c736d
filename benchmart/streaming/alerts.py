"""Latency alerts while workbooks arrive: per day, algorithm and operation.

Every batch stores its new rows and their counts under its own number, so a batch that is run again
replaces them instead of adding to them. A workbook that comes again is compared with its stored rows. The current table is the sum over all batches.
An alert is written by the batch in which it first becomes true, and never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import to_num
from ..operators.keys import LINEAGE, lookup_keys
from ..schemas import RAW_ROWS, RAW_SHEET_NAME
from ..session import broadcast_if_small, exists, materialize, release
from ..session import checkpoint as cut_lineage
from ..sources.workbooks import raw_workbook_files

# Slowest accepted latency; more than one slower measurement in this many gives an alert.
LIMIT_MS = 500.0
ONE_IN = 100
SERIES = ["sk_algorithm", "sk_operation"]


def known_latencies(rows: DataFrame, dims: dict[str, DataFrame], limit_ms: float) -> DataFrame:
    """Every row, once, whose algorithm, operation and machine are known: is its latency valid, is it slow.

    A latency that is missing, unreadable or negative is a failed measurement.
    """
    keys = lookup_keys(rows, dims["dim_algorithm"], dims["dim_operation"], dims["dim_hardware"], keep=["latencia_ms"])
    known = keys.where("sk_algorithm is not null and sk_operation is not null and sk_hardware is not null")
    ms = to_num("latencia_ms")
    valid = F.coalesce(ms >= 0, F.lit(False))
    return known.select(*LINEAGE, *SERIES, valid.alias("valid"), (valid & (ms > limit_ms)).alias("slow")).dropDuplicates(LINEAGE)


def count_latencies(latencies: DataFrame) -> DataFrame:
    """Per workbook, algorithm and operation: measurements, slow ones and failed ones."""
    return latencies.groupBy("source_file", *SERIES).agg(
        F.count_if("valid").alias("n"), F.count_if("slow").alias("n_slow"), F.count_if(~F.col("valid")).alias("n_failed"))


def not_counted_yet(latencies: DataFrame, output: str, batch_id: int) -> DataFrame:
    """``latencies`` without the rows of earlier batches; these are read only if a workbook comes again."""
    spark = latencies.sparkSession
    if not exists(spark, f"{output}/counts"):
        return latencies
    earlier = F.col("batch") < batch_id
    workbooks = cut_lineage(latencies.select("source_file").distinct().join(
        spark.read.parquet(f"{output}/counts").where(earlier), "source_file", "left_semi"))
    if workbooks.isEmpty():
        return latencies
    counted = spark.read.parquet(f"{output}/rows").where(earlier).join(broadcast_if_small(workbooks), "source_file", "left_semi")
    return latencies.join(counted.select(*LINEAGE), LINEAGE, "left_anti")


def daily_alerts(counts: DataFrame, files: DataFrame, sheet: str = RAW_SHEET_NAME) -> DataFrame:
    """Counts and alert per day of the workbooks' last change, algorithm and operation."""
    days = raw_workbook_files(files, sheet).select(F.col("path").alias("source_file"), F.to_date("modified_at").alias("day"))
    totals = counts.join(broadcast_if_small(days), "source_file").groupBy("day", *SERIES).agg(
        *[F.sum(c).alias(c) for c in ("n", "n_slow", "n_failed")])
    return totals.select("day", *[F.col(c).cast("int") for c in SERIES], "n", "n_slow", "n_failed",
                         (F.col("n_slow") * ONE_IN > F.col("n")).alias("alert"))


def latency_alerts_stream(spark: SparkSession, landing: str, files_path: str, dims: dict[str, DataFrame], output: str,
                          checkpoint: str, limit_ms: float = LIMIT_MS, files_per_batch: int = 1, available_now: bool = True):
    """Start watching raw rows that arrive in ``landing``; returns the running query.

    The listing of workbooks in ``files_path`` is read again for every batch; rows of a workbook that is
    not listed yet count from the batch after it is. Rows repeated exactly (same file and row
    index) count once, across restarts. See :func:`read_alerts` and :func:`written_alerts`.
    """
    stream = (spark.readStream.schema(RAW_ROWS).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "3650d").parquet(landing).select("source_file", "row_index", "algoritmo", "operacao", "Provedor",
                                                                     "processador", "latencia_ms"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = f"{output}/rows/batch={batch_id}"
        latencies = materialize(known_latencies(batch, dims, limit_ms), "latencies")
        not_counted_yet(latencies, output, batch_id).write.mode("overwrite").parquet(rows)
        release(latencies)
        count_latencies(spark.read.parquet(rows)).write.mode("overwrite").parquet(f"{output}/counts/batch={batch_id}")
        new = read_alerts(spark, output, files_path, batch_id).where("alert").drop("alert")
        if exists(spark, f"{output}/alerts"):
            before = spark.read.parquet(f"{output}/alerts").where(F.col("batch") < batch_id)
            new = new.join(before.select("day", *SERIES), ["day", *SERIES], "left_anti")
        cut_lineage(new).write.mode("overwrite").parquet(f"{output}/alerts/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, output: str, files_path: str, up_to: int | None = None) -> DataFrame:
    """The current table: counts and alert of every day, algorithm and operation seen so far."""
    counts = spark.read.parquet(f"{output}/counts")
    if up_to is not None:
        counts = counts.where(F.col("batch") <= up_to)
    return daily_alerts(counts, spark.read.parquet(files_path))


def written_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Every alert with its counts at the time it first became true, and the batch that wrote it."""
    return spark.read.parquet(f"{output}/alerts")
