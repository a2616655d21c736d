"""The warehouse over JDBC: partitioned reads of the star tables and batched overwrites.

The fact table is read in parallel, split on ``sk_benchmark`` between its minimum and
maximum; dimensions are single reads (they are small and broadcast afterwards).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flatten import star_flatten_inner
from ..session import broadcast_if_small

FACT_TABLE = "fact_benchmark"
STRING_COLUMN_TYPES = {
    "dim_algorithm": "algorithm_name VARCHAR(255), algorithm_family VARCHAR(255), security_level VARCHAR(50)",
    "dim_operation": "operation_name VARCHAR(255)",
    "dim_hardware": "provider VARCHAR(100), cpu_model VARCHAR(255), os VARCHAR(100), environment_type VARCHAR(50)",
}


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def read_facts(spark: SparkSession, url: str, properties: dict | None = None, partitions: int = 64) -> DataFrame:
    """The fact table read with ``partitions`` parallel range queries on its key."""
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN(sk_benchmark) AS lo, MAX(sk_benchmark) AS hi FROM {FACT_TABLE}) b",
                             properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, FACT_TABLE, properties=props)
    return spark.read.jdbc(url, FACT_TABLE, column="sk_benchmark", lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=partitions, properties=props)


def scan_jdbc_star(spark: SparkSession, url: str, properties: dict | None = None,
                   partitions: int = 64, latest: int | None = None) -> DataFrame:
    """The flat table of a JDBC warehouse, newest facts first (optionally only the latest N).

    An empty fact table keeps its columns.
    """
    fact = read_facts(spark, url, properties, partitions)
    dims = {n: broadcast_if_small(read_table(spark, url, n, properties))
            for n in ("dim_algorithm", "dim_operation", "dim_hardware")}
    flat = star_flatten_inner(fact, dims["dim_algorithm"], dims["dim_operation"], dims["dim_hardware"])
    ordered = flat.orderBy(F.col("sk_benchmark").desc())
    return ordered.limit(latest) if latest else ordered


def overwrite_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                    batch_size: int = 500) -> None:
    """Replace a table's rows in batches, keeping its definition (truncate, then insert)."""
    writer = (df.write.mode("overwrite").option("truncate", True).option("batchsize", batch_size))
    if table in STRING_COLUMN_TYPES:
        writer = writer.option("createTableColumnTypes", STRING_COLUMN_TYPES[table])
    writer.jdbc(url, table, properties=properties or {})
