"""Incremental load: new workbooks are appended, and facts keep their keys.

Each run writes its facts and refused rows into a folder of its own. The run counts once its
workbooks are recorded, which is the last step; what a failed run wrote is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordering import number_in_file_order
from ..schemas import FACT_BENCHMARK
from ..session import broadcast_if_small, materialize, release
from .etl import classify_raw, raw_rejects
from .store import Warehouse

LOADED_WORKBOOKS = T.StructType([
    T.StructField("run", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType())])
INCREMENT_FACTS = T.StructType([FACT_BENCHMARK["sk_benchmark"], T.StructField("source_file", T.StringType()),
                                T.StructField("row_index", T.LongType()), *FACT_BENCHMARK.fields[1:]])


def loaded_facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The facts of all recorded runs."""
    runs = [r["run"] for r in wh.read_log("loaded_workbooks", LOADED_WORKBOOKS).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], INCREMENT_FACTS)
    return spark.read.schema(INCREMENT_FACTS).parquet(*[f"{wh.root}/fact_increment/{run}" for run in sorted(runs)])


def load_increment(spark: SparkSession, wh: Warehouse, raw_rows: DataFrame, files: DataFrame,
                   dims: dict[str, DataFrame]) -> int:
    """Load the raw workbooks of ``files`` that no earlier run loaded; return the number of new facts.

    New facts are numbered after the existing ones, in order of arrival, path and row.
    ``files`` lists what has arrived so far: a workbook listed later must have arrived later.
    """
    done = wh.read_log("loaded_workbooks", LOADED_WORKBOOKS)
    new = materialize(files.where("kind = 'raw'").join(done.select("path"), "path", "left_anti"), "new-workbooks")
    classified = None
    try:
        if not new.limit(1).count():
            return 0
        classified = materialize(classify_raw(raw_rows, new, dims), "classified")
        existing = loaded_facts(spark, wh).count()
        run = uuid.uuid4().hex
        arrival = broadcast_if_small(new.select(F.col("path").alias("source_file"), "arrived_at"))
        accepted = classified.where("reason is null").join(arrival, "source_file").withColumn(
            "_delivery", F.struct("arrived_at", "source_file"))
        facts = number_in_file_order(accepted, "_delivery", "row_index", "sk_benchmark", start=existing + 1)
        path = f"{wh.root}/fact_increment/{run}"
        facts.select(*[F.col(f.name).cast(f.dataType) for f in INCREMENT_FACTS.fields]).write.parquet(path)
        raw_rejects(classified).write.parquet(f"{wh.root}/increment_rejects/{run}")
        # one file, so that a run is recorded as a whole or not at all
        wh.append("loaded_workbooks", new.select(F.lit(run).alias("run"), "path", "arrived_at").coalesce(1))
        return spark.read.parquet(path).count()
    finally:
        release(new)
        if classified is not None:
            release(classified)


# Over the classified raw rows ``c``.
LOAD_INCREMENT_BODY_SQL = """
SELECT row_number() OVER (ORDER BY f.arrived_at, c.source_file, c.row_index) AS sk_benchmark, c.source_file, c.row_index,
       CAST(c.sk_algorithm AS INTEGER) AS sk_algorithm, CAST(c.sk_operation AS INTEGER) AS sk_operation,
       CAST(c.sk_hardware AS INTEGER) AS sk_hardware, c.payload_kb, c.key_size_bytes, c.latencia_ms, c.iterations,
       c.vt_classico_pct, c.overhead_hibrido_pct
FROM c JOIN bench_files f ON f.path = c.source_file WHERE c.reason IS NULL
"""
