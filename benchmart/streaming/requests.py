"""Continuous answering of saved dashboard requests."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..plans.report import answer_requests, index_latencies

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampNTZType(), False),
    T.StructField("preset", T.StringType()),
    *[T.StructField(c, T.ArrayType(T.StringType())) for c in
      ("environments", "libraries", "operations", "environment_types", "processors", "operating_systems",
       "crypto_types")],
    T.StructField("latency_range", T.ArrayType(T.DoubleType())),
])


def serve_requests_stream(spark: SparkSession, landing: str, flat: DataFrame, output: str, checkpoint: str,
                          files_per_batch: int = 1, available_now: bool = True):
    """Start answering requests that arrive in ``landing``; returns the running query.

    ``flat`` (the measurements) is static during the run, so its latencies are indexed once, for
    the first batch. Every batch of requests is answered by the bulk evaluation and written to
    ``output/batch=<id>``, overwritten if the batch is re-run, so each request is answered exactly
    once across restarts.
    """
    stream = (spark.readStream.schema(REQUESTS).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "3650d").parquet(landing))
    index = cache(lambda: index_latencies(flat))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        answer_requests(index(), batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("request_id", "panel", "visible", "n_rows", "n_filtered", "best_kem")
