"""A folder of versioned Parquet tables with atomic replacement.

Each table is ``<root>/<table>/v_<time>_<id>/``. A version is written with Spark's file
commit protocol, which creates ``_SUCCESS`` only when every task has committed; readers
take the newest committed version. Replacing a table is therefore writing a new
version: a reader sees the old rows or the new rows, never a partial load. Old versions
stay in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[str]:
        p = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            vname = st.getPath().getName()
            if st.isDirectory() and vname.startswith("v_") and self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                out.append(vname)
        return sorted(out)

    def path(self, name: str) -> str | None:
        v = self._versions(name)
        return f"{self.root}/{name}/{v[-1]}" if v else None

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        p = self.path(name)
        if p is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} does not exist in {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(p)

    def new_version_path(self, name: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        return f"{self.root}/{name}/v_{stamp}_{uuid.uuid4().hex[:8]}"

    def staging_path(self, name: str) -> str:
        """A folder beside the versions that readers ignore until it is promoted."""
        return f"{self.root}/{name}/_staging_{uuid.uuid4().hex}"

    def promote(self, staging: str, name: str) -> str:
        """Make a fully written staging folder the current version, with one rename."""
        target = self.new_version_path(name)
        if not self._fs.rename(self._Path(staging), self._Path(target)):
            raise OSError(f"could not promote {staging} to {target}")
        return target

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the new current version of ``name`` and return its path."""
        p = self.new_version_path(name)
        df.write.mode("errorifexists").parquet(p)
        return p

    def write_together(self, name: str, tables: dict[str, DataFrame]) -> str:
        """Write several tables as one version of ``name``: readers see all of them replaced or none.

        They lie in folders of the version, named as in ``tables``; :meth:`path` gives the version.
        """
        staging = self.staging_path(name)
        for table, df in tables.items():
            df.write.parquet(f"{staging}/{table}")
        self._fs.create(self._Path(staging, "_SUCCESS")).close()
        return self.promote(staging, name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only table (a log), one committed file set per call."""
        df.write.mode("append").parquet(f"{self.root}/{name}/log")

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        p = f"{self.root}/{name}/log"
        if not self._fs.exists(self._Path(p)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(p)
