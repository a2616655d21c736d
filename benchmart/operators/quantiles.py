"""Exact grouped quantiles for groups of any size.

A first pass over the rows counts the values of each group in ranges of equal relative width, so
a few numbers per group tell in which range each wanted rank lies. A second pass keeps only the
values of these ranges and sorts them. A range that holds too many different values to be sorted
by one task is cut into finer ones first, as often as needed.

Linear quantiles interpolate at position ``p * (n - 1)`` of the sorted values (as Spark's
``percentile`` and pandas do); lower quantiles take the value at 1-based rank
``ceil(p * n)`` (the lower median for p = 0.5).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import BROADCAST_MAX_ROWS, checkpoint

# Value ranges per power of two: each spans about 1 % of its values' size.
RANGES = 64
# Values of one range that a task may sort, and the parts that a larger range is cut into.
SORTED_VALUES = 5_000_000
CUTS = 1024

# A range within the one that begins after _before values.
RANGE = ["_group", "_column", "_before", "_range"]


def value_range(v: Column) -> Column:
    """The number of a value's range; ranges ascend with their values. NaN comes last, as in sorting."""
    size = F.coalesce(F.least(F.log2(F.abs(v)), F.lit(1025.0)), F.lit(-1100.0)) + 1100  # from the least double on
    return F.when(F.isnan(v), F.lit(1 << 40)).otherwise((F.signum(v) * F.floor(size * RANGES)).cast("bigint"))


def wanted_ranks(p: float, lower: bool) -> list[str]:
    """The ranks, from 0, of the values that a quantile of ``_n`` values needs."""
    if lower:
        return [f"greatest(ceil({p!r}D * _n) - 1, 0)"]
    return [f"floor({p!r}D * (_n - 1))", f"floor({p!r}D * (_n - 1)) + 1"]


def holding_wanted_ranks(cells: DataFrame, wanted: Sequence[tuple[int, float]], lower: bool) -> DataFrame:
    """The ranges that hold a wanted rank, with ``_start``, the number of smaller values in the group.

    Rows without a range stay.
    """
    smaller = Window.partitionBy(*RANGE[:-1]).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumn("_start", F.col("_before") + F.coalesce(F.sum("_count").over(smaller), F.lit(0)))
    held = [f"(_column = {column} and {rank} >= _start and {rank} < _start + _count)"
            for column, p in wanted for rank in wanted_ranks(p, lower)]
    return checkpoint(placed.where(" or ".join(["_range is null", *held])))


def measured(held: DataFrame) -> tuple[DataFrame, bool]:
    """``held``, to be broadcast if it is small, and whether a range has too many values to be sorted."""
    rows, largest = held.selectExpr("count(*)", "max(if(_low < _high, _count, 0))").first()
    return F.broadcast(held) if rows <= BROADCAST_MAX_ROWS else held, (largest or 0) > SORTED_VALUES


def grouped_quantiles(df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, tuple[str, float]],
                      aggs: Sequence[Column] = (), lower: bool = False) -> DataFrame:
    """One row per group of ``keys`` (NULL keys form groups) with ``aggs`` and quantiles.

    ``quantiles`` maps each output name to ``(value column, probability)``. NULL values
    are ignored; a group without values gets NULL quantiles. With no keys there is one
    group, also for an empty input.
    """
    columns = list(dict.fromkeys(column for column, _ in quantiles.values()))
    wanted = [(columns.index(column), float(p)) for column, p in quantiles.values()]
    names = [(k, f"_value_{k}", f"_range_{k}") for k in range(len(columns))]
    rows = df.withColumns({"_group": F.struct(*[F.col(k) for k in keys] or [F.lit(0)]),
                           **{v: F.col(columns[k]).cast("double") for k, v, _ in names}})
    rows = rows.withColumns({r: value_range(F.col(v)) for _, v, r in names})

    # first pass: the aggregates of every group and the counts of its value ranges
    counted = rows.groupingSets([["_group"], *[["_group", r] for _, _, r in names]], "_group", *[r for _, _, r in names]).agg(
        *aggs, F.coalesce(*[F.when(F.grouping(r) == 0, F.struct(
            F.lit(k).alias("_column"), F.col(r).alias("_range"), F.count(v).alias("_count"), F.min(v).alias("_low"),
            F.max(v).alias("_high"))) for k, v, r in names]).alias("_cell"))
    others = [c for c in counted.columns if c not in ("_group", "_cell", *[r for _, _, r in names])]
    cells = counted.select("_group", *others, "_cell.*").where("_column is null or _count > 0").withColumns({
        "_n": F.sum("_count").over(Window.partitionBy("_group", "_column")), "_before": F.lit(0).cast("bigint")})
    found = holding_wanted_ranks(cells, wanted, lower)
    held, too_large = measured(found.where("_range is not null").drop(*others))

    # second pass: the values of these ranges
    cell = ",".join(f"struct({k} as _column, {r} as _range, {v} as _v)" for k, v, r in names)
    values = rows.selectExpr("_group", "0L as _before", f"inline(array({cell}))")
    values = values.join(held, RANGE)
    while too_large:
        part = f"if(_low < _high, floor((_v - _low) / (_high - _low) * {CUTS}), 0L)"
        values = values.selectExpr("_group", "_column", "_n", "_start as _before", "_v", f"{part} as _range")
        held, too_large = measured(holding_wanted_ranks(values.groupBy(*RANGE, "_n").agg(
            F.count("*").alias("_count"), F.min("_v").alias("_low"), F.max("_v").alias("_high")), wanted, lower))
        values = values.drop("_n").join(held, RANGE)
    up_to = Window.partitionBy("_group", "_column", "_start").orderBy("_v")
    ranked = values.groupBy("_group", "_column", "_start", "_n", "_v").agg(F.count("*").alias("_times")).withColumn(
        "_end", F.col("_start") + F.sum("_times").over(up_to))

    def quantile(column: int, p: float) -> Column:
        low, *high = [f"max(_v) filter (where _column = {column} and {rank} < _end and {rank} >= _end - _times)"
                      for rank in wanted_ranks(p, lower)]
        if lower:
            return F.expr(low)
        part = f"max({p!r}D * (_n - 1) - floor({p!r}D * (_n - 1))) filter (where _column = {column})"
        return F.expr(f"if({part} = 0 or {high[0]} is null, {low}, (1 - {part}) * {low} + {part} * {high[0]})")

    result = ranked.groupBy("_group").agg(*[quantile(column, p).alias(name) for name, (column, p) in zip(quantiles, wanted)])
    if keys:
        base = found.where("_range is null").select("_group", *others)
    else:
        base = df.agg(F.count("*").alias("_rows"), *aggs).withColumn("_group", F.struct(F.lit(0)))
    return base.join(result, "_group", "left").select(*[F.col("_group")[k].alias(k) for k in keys], *others, *quantiles)
