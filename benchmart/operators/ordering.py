"""Row numbers and running totals over a whole table, without a window that holds all of it.

A window without partitions moves every row into one task. Here the rows are sorted into
slices, which one task each can hold (the sampled boundaries split even a file that holds a
third of all rows), and totals are taken in two levels: within the slices, then over the
slices, a table of one row per task. The slices are fixed with a reliable checkpoint, so that
both levels see the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint

# Rows of one worksheet at most (the spreadsheet format's limit): row indexes of a file
# fall into one bucket of this size, so a (file, bucket) group is bounded.
SHEET_MAX_ROWS = 1_048_576


# monotonically_increasing_id() holds the task's number above this bit and the row's below it.
SLICE_BITS = 33


def _slices(df: DataFrame, order: Sequence[str | Column], value: str | Column) -> tuple[DataFrame, DataFrame]:
    """``df`` sorted into slices, and for each slice the total of ``value`` in those before it."""
    at = F.monotonically_increasing_id()
    rows = checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"_at": at, "_slice": F.shiftright(at, SLICE_BITS)}))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("_slice").agg(F.sum(value).alias("_total")).select(
        "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    return rows, F.broadcast(slices)  # one row per task


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """``df`` with dense numbers from 0 in the given order; equal rows come in any order."""
    rows, slices = _slices(df, order, F.lit(1))
    inside = F.col("_at") - F.shiftleft("_slice", SLICE_BITS)
    return rows.join(slices, "_slice").withColumn(name, F.col("_base") + inside).drop("_at", "_slice", "_base")


def running_total(df: DataFrame, order: Sequence[str | Column], value: str, name: str) -> DataFrame:
    """``df`` with the total of ``value`` over all rows before each one, in the given order."""
    rows, slices = _slices(df, order, value)
    inside = Window.partitionBy("_slice").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(slices, "_slice")
            .withColumn(name, F.col("_base") + F.col("_inside")).drop("_at", "_slice", "_base", "_inside"))


def number_in_file_order(df: DataFrame, file_col: str = "source_file", index_col: str = "row_index",
                         name: str = "row_number", start: int = 1, bucket_rows: int = SHEET_MAX_ROWS) -> DataFrame:
    """Dense numbers in (file, row index) order.

    Rows are grouped by file and a bucket of ``bucket_rows`` consecutive row indexes, so
    even a file holding a third of all rows is split into bounded groups, and numbered within
    them. Each group starts after the :func:`running_total` of the groups before it. Only
    the counts of the groups are sorted, never the rows.
    """
    tagged = df.withColumn("_bucket", F.floor(F.col(index_col) / bucket_rows).cast("bigint"))
    counts = tagged.groupBy(file_col, "_bucket").agg(F.count("*").alias("_cnt"))
    offsets = running_total(counts, [file_col, "_bucket"], "_cnt", "_off").drop("_cnt")
    within = Window.partitionBy(file_col, "_bucket").orderBy(index_col)
    return (tagged.withColumn("_row", F.row_number().over(within)).join(offsets, [file_col, "_bucket"])
            .withColumn(name, (F.col("_off") + F.col("_row") + (start - 1)).cast("bigint"))
            .drop("_bucket", "_off", "_row"))
