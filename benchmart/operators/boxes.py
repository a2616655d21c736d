"""Box-plot statistics of groups of any size, from counts of their values.

One pass counts the values of each group in ranges of equal relative width. The counts tell in
which ranges the quartiles lie, and so between which values the whiskers must end. A second
pass counts the single values of just these ranges. All figures follow from the two tables of
counts: ranges that lie wholly inside or outside the whiskers' limits are never looked into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import BROADCAST_MAX_ROWS, checkpoint
from .quantiles import value_range, wanted_ranks

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# How far the whiskers may reach beyond the quartiles, in interquartile ranges.
REACH = 1.5


def grouped_boxes(df: DataFrame, key: str, column: str) -> DataFrame:
    """One row per ``key`` that is not NULL: n, low, high, mean, q1, median, q3, whisker_lo, whisker_hi, n_outliers.

    Quartiles interpolate linearly. Whiskers end at the most extreme values within ``REACH``
    interquartile ranges of the quartiles. NULL values are ignored; groups without values are left out.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(column).isNotNull()).select(key, F.col(column).cast("double").alias("_v"))
    rows = rows.withColumn("_range", value_range(F.col("_v")))
    group = Window.partitionBy(key)
    ranges = rows.groupBy(key, "_range").agg(F.count("*").alias("_count"), F.min("_v").alias("_low"), F.max("_v").alias("_high"),
                                             F.sum("_v").alias("_sum"))
    ranges = ranges.withColumns({
        "_n": F.sum("_count").over(group),
        "_start": F.sum("_count").over(group.orderBy("_range")) - F.col("_count")})
    holds = {name: " or ".join(f"({rank} >= _start and {rank} < _start + _count)" for rank in wanted_ranks(p, False))
             for name, p in QUARTILES.items()}
    # every quartile lies between the least and the largest value of the ranges that hold its ranks
    ranges = ranges.withColumns({f"_{name}_{end}": F.expr(f"{pick}(if({holds[name]}, _{end}, null))").over(group)
                                 for name in ("q1", "q3") for end, pick in (("low", "min"), ("high", "max"))})
    cut = [f"(_high >= {q} and _low <= {r})" for q, r in (
        (f"_q1_low - {REACH} * (_q3_high - _q1_low)", f"_q1_high - {REACH} * (_q3_low - _q1_high)"),
        (f"_q3_low + {REACH} * (_q3_low - _q1_high)", f"_q3_high + {REACH} * (_q3_high - _q1_low)"))]
    ranges = checkpoint(ranges.withColumn("_open", F.expr(" or ".join([*holds.values(), *cut]))))
    opened = ranges.where("_open").select(key, "_range", "_start", "_n")
    small = ranges.count() <= BROADCAST_MAX_ROWS
    values = rows.join(F.broadcast(opened) if small else opened, [key, "_range"])
    values = values.groupBy(key, "_range", "_start", "_n", "_v").agg(F.count("*").alias("_count"))

    up_to = Window.partitionBy(key, "_range").orderBy("_v")
    ranked = values.withColumn("_end", F.col("_start") + F.sum("_count").over(up_to))
    picks = {}
    for name, p in QUARTILES.items():
        low, high = [f"max(_v) filter (where {rank} < _end and {rank} >= _end - _count)" for rank in wanted_ranks(p, False)]
        part = f"max({p} * (_n - 1) - floor({p} * (_n - 1)))"
        picks[name] = F.expr(f"if({part} = 0, {low}, (1 - {part}) * {low} + {part} * {high})").alias(name)
    quartiles = ranked.groupBy(key).agg(*picks.values()).withColumns({
        "_from": F.expr(f"q1 - {REACH} * (q3 - q1)"), "_to": F.expr(f"q3 + {REACH} * (q3 - q1)")})

    pieces = ranges.where("not _open").select(key, "_low", "_high", "_count", "_sum").unionByName(
        values.select(key, F.col("_v").alias("_low"), F.col("_v").alias("_high"), "_count", (F.col("_v") * F.col("_count")).alias("_sum")))
    inside = "_low >= _from and _high <= _to"
    return pieces.join(F.broadcast(quartiles) if small else quartiles, key).groupBy(key, *QUARTILES).agg(
        F.sum("_count").alias("n"), F.min("_low").alias("low"), F.max("_high").alias("high"),
        F.expr("sum(_sum) / sum(_count)").alias("mean"), F.expr(f"min(_low) filter (where {inside})").alias("whisker_lo"),
        F.expr(f"max(_high) filter (where {inside})").alias("whisker_hi"),
        F.expr(f"coalesce(sum(_count) filter (where not ({inside})), 0L)").alias("n_outliers"))
