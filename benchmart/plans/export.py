"""Exports: a dated star-schema snapshot and CSV files of detail tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import STAR_TABLES

EXPORT_ORDER = ["dim_algorithm", "dim_operation", "dim_hardware", "fact_benchmark"]


def snapshot_name(now: dt.datetime | None = None) -> str:
    """The default snapshot folder name: local time as YYYYMMDD_HHMMSS."""
    return (now or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def known_first(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Known columns first in schema order (present ones only), then extra columns as they come."""
    known = [f.name for f in schema.fields if f.name in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def export_star(spark: SparkSession, tables: dict[str, DataFrame], directory: str,
                name: str | None = None) -> DataFrame:
    """Write dimensions, then facts, under ``<directory>/<name>``; return the manifest.

    The manifest has one row per written table with its position, name, column list and
    row count, counted from the written files.
    """
    folder = f"{directory.rstrip('/')}/{name or snapshot_name()}"
    manifest = None
    for i, t in enumerate([t for t in EXPORT_ORDER if t in tables], start=1):
        out = known_first(tables[t], STAR_TABLES[t])
        path = f"{folder}/{t}"
        out.write.mode("errorifexists").parquet(path)
        back = spark.read.parquet(path)
        row = back.agg(F.count("*").alias("n_rows")).select(
            F.lit(i).alias("position"), F.lit(t).alias("table_name"),
            F.array(*[F.lit(c) for c in back.columns]).alias("columns"), "n_rows")
        manifest = row if manifest is None else manifest.unionByName(row)
    return manifest


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header line; NULL becomes an empty field, empty text a quoted one.

    Spaces stay, and quotes within a value are doubled, as other CSV readers expect.

    By default every task writes its own part file (each with its header), so the export
    scales with the table; ``single_file`` gathers small tables into one file.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").options(header=True, nullValue="", emptyValue='""', escape='"',
                                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV back as text columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.options(header=True, multiLine=True, escape='"', nullValue="\u0000", emptyValue="")
            .schema(schema).csv(path))


EXPORT_STAR_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{t}' AS table_name, "
    f"[{', '.join(repr(f.name) for f in STAR_TABLES[t].fields)}] AS columns, "
    f"(SELECT count(*) FROM {t}) AS n_rows"
    for i, t in enumerate(EXPORT_ORDER, start=1))
