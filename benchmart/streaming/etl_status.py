"""A current status row per load run, kept from the stage log read as a stream.

Repeated log lines are dropped by the stream's de-duplication state; each batch's new
lines are reduced to per-run partial aggregates (min start, max end, stage set, worst
status, largest load count, duration sum), which merge associatively with the stored
status rows. The merged table is written as a new version tagged with the batch id, so
a re-run batch is recognised and not applied twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.etl import ETL_LOG
from ..plans.store import Warehouse

STATUS_TABLE = "etl_run_status"
STATUS_COLUMNS = ["session_id", "started_at", "ended_at", "stages", "status", "records_loaded", "duration_seconds"]


def _partials(lines: DataFrame) -> DataFrame:
    sev = F.when(F.col("status") == "error", 2).when(F.col("status") == "warning", 1).otherwise(0)
    return lines.groupBy("session_id").agg(
        F.min("started_at").alias("started_at"), F.max("logged_at").alias("ended_at"),
        F.collect_set("stage_name").alias("stage_set"), F.max(sev).alias("severity"),
        F.max(F.when(F.col("stage_name") == "load", F.col("records_processed"))).alias("records_loaded"),
        F.sum("duration_seconds").alias("duration_seconds"))


def _either(a: Column, b: Column, f) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(f(a, b))


def merge_status(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine stored partial aggregates with those of new lines, per run."""
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, F.col("o.session_id") == F.col("n.session_id"), "full_outer")

    def c(name: str) -> tuple[Column, Column]:
        return F.col(f"o.{name}"), F.col(f"n.{name}")
    return j.select(
        F.coalesce(F.col("o.session_id"), F.col("n.session_id")).alias("session_id"),
        _either(*c("started_at"), F.least).alias("started_at"),
        _either(*c("ended_at"), F.greatest).alias("ended_at"),
        _either(*c("stage_set"), F.array_union).alias("stage_set"),
        _either(*c("severity"), F.greatest).alias("severity"),
        _either(*c("records_loaded"), F.greatest).alias("records_loaded"),
        _either(*c("duration_seconds"), lambda a, b: a + b).alias("duration_seconds"))


def status_view(stored: DataFrame) -> DataFrame:
    status = (F.when(F.col("severity") == 2, F.lit("error")).when(F.col("severity") == 1, F.lit("warning"))
              .otherwise(F.lit("ok")))
    return stored.select("session_id", "started_at", "ended_at", F.size("stage_set").cast("int").alias("stages"),
                         status.alias("status"), "records_loaded", "duration_seconds")


def etl_run_status_stream(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                          files_per_batch: int = 1, available_now: bool = True):
    """Start keeping the run status table from log files arriving in ``landing``."""
    wh = Warehouse(spark, warehouse)
    stream = (spark.readStream.schema(ETL_LOG).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "3650d").parquet(landing))
    unique = stream.dropDuplicates()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if wh.exists(STATUS_TABLE):
            stored = wh.read(STATUS_TABLE)
            last = stored.agg(F.max("_batch")).first()[0]
            if last is not None and last >= batch_id:
                return
            old = stored.drop("_batch")
        else:
            old = None
        new = _partials(batch)
        merged = new if old is None else merge_status(old, new)
        wh.write(STATUS_TABLE, merged.withColumn("_batch", F.lit(batch_id).cast("bigint")))

    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_status(spark: SparkSession, warehouse: str) -> DataFrame:
    return status_view(Warehouse(spark, warehouse).read(STATUS_TABLE))
