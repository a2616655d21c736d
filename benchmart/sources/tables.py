"""Access to the tables of one warehouse folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import STAR_TABLES
from ..session import broadcast_if_small

DIMENSIONS = ("dim_algorithm", "dim_operation", "dim_hardware")


class Tables:
    """Named tables stored as ``<root>/<name>.parquet``.

    Dimensions are returned marked for broadcast once their row count is checked to be
    small; facts and raw rows are plain scans so filters and projections reach Parquet.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """A plain scan; the star tables have a fixed schema, so no job is needed to infer it."""
        reader = self.spark.read.schema(STAR_TABLES[name]) if name in STAR_TABLES else self.spark.read
        return reader.parquet(self.path(name))

    def dimension(self, name: str) -> DataFrame:
        return broadcast_if_small(self.table(name), key=self.path(name))

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_benchmark")

    @property
    def dim_algorithm(self) -> DataFrame:
        return self.dimension("dim_algorithm")

    @property
    def dim_operation(self) -> DataFrame:
        return self.dimension("dim_operation")

    @property
    def dim_hardware(self) -> DataFrame:
        return self.dimension("dim_hardware")
