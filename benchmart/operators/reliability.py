"""How far measurements can be trusted: disturbed runs, measurements still missing, certainty of rankings.

All functions take warehouse facts and use those with a finite latency of 0 or more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import Z975, ci95, t975, t975_sql
from ..session import broadcast_if_small, checkpoint
from .quantiles import grouped_quantiles, value_range

MS = "latencia_ms"
EQUAL_WORK = ["sk_algorithm", "sk_operation", "sk_hardware", "payload_kb"]
COMBINATION = ["sk_algorithm", "sk_operation", "sk_hardware"]
# Differences up to this share of a value are rounding.
ROUNDING = 1e-9
# Draws per machine and operation; a probability of a half then has a standard error of 0.011.
DRAWS = 2000
# Groups up to this size are drawn from value by value, larger ones from ranges of values.
SINGLE_VALUES = 1000


def usable(fact: DataFrame) -> DataFrame:
    """Facts whose latency is a finite number of 0 or more."""
    return fact.where((F.col(MS) >= 0) & (F.col(MS) < float("inf")))


USABLE_SQL = "usable AS (SELECT * FROM fact_benchmark WHERE latencia_ms >= 0 AND isfinite(latencia_ms))"


def latency_limits(fact: DataFrame, k: float = 3.0) -> DataFrame:
    """Per group of equal work: n, median_ms, and limits ``k`` interquartile ranges beyond the quartiles."""
    quartiles = grouped_quantiles(usable(fact), EQUAL_WORK, {"q1": (MS, 0.25), "median_ms": (MS, 0.5), "q3": (MS, 0.75)},
                                  aggs=[F.count("*").alias("n")])
    reach = k * (F.col("q3") - F.col("q1"))
    return quartiles.select(*EQUAL_WORK, "n", "median_ms", (F.col("q1") - reach).alias("lower_ms"),
                            (F.col("q3") + reach).alias("upper_ms"))


def with_outlier_flag(fact: DataFrame, k: float = 3.0) -> DataFrame:
    """Usable facts with the limits of their group and ``is_outlier``.

    The same algorithm, operation, machine and payload make a group; an unknown payload is a
    payload of its own. Facts are only joined to the limits, never gathered by group.
    """
    limits = broadcast_if_small(checkpoint(latency_limits(fact, k)))
    rows = usable(fact).alias("f").join(limits.alias("g"), [F.col(f"f.{c}").eqNullSafe(F.col(f"g.{c}")) for c in EQUAL_WORK])

    def outside(distance: str, limit: str):
        return F.expr(f"{distance} > {ROUNDING} * greatest(abs({limit}), {MS})")

    return rows.select("f.*", "n", "median_ms", "lower_ms", "upper_ms", (
        outside(f"lower_ms - {MS}", "lower_ms") | outside(f"{MS} - upper_ms", "upper_ms")).alias("is_outlier"))


SCREEN_OUTLIERS_SQL = f"""
WITH {USABLE_SQL},
q AS (SELECT sk_algorithm, sk_operation, sk_hardware, payload_kb, count(*) AS n, quantile_cont(latencia_ms, 0.25) AS q1,
             quantile_cont(latencia_ms, 0.5) AS median_ms, quantile_cont(latencia_ms, 0.75) AS q3
      FROM usable GROUP BY ALL),
j AS (SELECT u.sk_benchmark, u.latencia_ms, q.n, q.median_ms, q1 - 3 * (q3 - q1) AS lower_ms, q3 + 3 * (q3 - q1) AS upper_ms
      FROM usable u JOIN q ON u.sk_algorithm = q.sk_algorithm AND u.sk_operation = q.sk_operation
       AND u.sk_hardware = q.sk_hardware AND u.payload_kb IS NOT DISTINCT FROM q.payload_kb)
SELECT * FROM j WHERE lower_ms - latencia_ms > 1e-9 * greatest(abs(lower_ms), latencia_ms)
                   OR latencia_ms - upper_ms > 1e-9 * greatest(abs(upper_ms), latencia_ms)
"""


def measurement_plan(fact: DataFrame, dim_hardware: DataFrame, precision: float = 0.05) -> DataFrame:
    """How many more measurements each algorithm, operation and machine needs.

    A mean is known well enough when the half-width of its 95% interval is at most
    ``precision`` times the mean. Every measured pair of algorithm and operation is planned on
    every machine. Facts are aggregated first, so the pairing is bounded by the dimensions.
    """
    measured = usable(fact).groupBy(*COMBINATION).agg(F.count("*").alias("n"), F.avg(MS).alias("mean_ms"),
                                                      F.stddev_samp(MS).alias("_s"))
    measured = checkpoint(measured)
    machines = dim_hardware.select("sk_hardware").distinct()
    plan = measured.select("sk_algorithm", "sk_operation").distinct().crossJoin(broadcast_if_small(machines))
    plan = plan.join(measured, COMBINATION, "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
    # Student's t exceeds the normal quantile so little that the answer is at most 3 above this start
    spread = F.col("_s") / (precision * F.col("mean_ms"))
    start = F.greatest(F.ceil(F.pow(Z975 * spread, 2)), F.lit(2)).cast("bigint")
    enough = F.filter(F.sequence(start, start + 4), lambda n: t975(n - 1) * spread <= F.sqrt(n.cast("double")))
    needed = F.when((F.col("n") >= 2) & (F.col("_s") > 0), F.element_at(enough, 1)).otherwise(F.lit(2)).cast("bigint")
    return plan.withColumn("needed_n", needed).select(
        *COMBINATION, "n", "mean_ms", ci95("_s", "n").alias("ci95"), "needed_n",
        F.greatest(F.col("needed_n") - F.col("n"), F.lit(0)).cast("bigint").alias("missing_n"))


MEASUREMENT_PLAN_SQL = f"""
WITH {USABLE_SQL},
m AS (SELECT sk_algorithm, sk_operation, sk_hardware, count(*) AS n, avg(latencia_ms) AS mean_ms, stddev_samp(latencia_ms) AS s
      FROM usable GROUP BY ALL),
p AS (SELECT a.sk_algorithm, a.sk_operation, h.sk_hardware, coalesce(m.n, 0) AS n, m.mean_ms, m.s
      FROM (SELECT DISTINCT sk_algorithm, sk_operation FROM m) a CROSS JOIN (SELECT DISTINCT sk_hardware FROM dim_hardware) h
      LEFT JOIN m USING (sk_algorithm, sk_operation, sk_hardware)),
tried AS (SELECT *, unnest(range(greatest(2, CAST(floor(3.84 * pow(s / (0.05 * mean_ms), 2)) AS BIGINT) - 1),
                                 CAST(floor(3.85 * pow(s / (0.05 * mean_ms), 2)) AS BIGINT) + 6)) AS k FROM p WHERE n >= 2 AND s > 0),
found AS (SELECT sk_algorithm, sk_operation, sk_hardware, min(k) AS k FROM tried
          WHERE {t975_sql('(k - 1)')} * s / sqrt(k) <= 0.05 * mean_ms GROUP BY ALL)
SELECT sk_algorithm, sk_operation, sk_hardware, n, mean_ms,
       CASE WHEN n < 2 THEN 0.0 ELSE s / sqrt(n) * {t975_sql('(n - 1)')} END AS ci95,
       coalesce(k, 2) AS needed_n, greatest(coalesce(k, 2) - n, 0) AS missing_n
FROM p LEFT JOIN found USING (sk_algorithm, sk_operation, sk_hardware)
"""


def chance_of_lowest_mean(groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]], seed: int) -> np.ndarray:
    """How often each group has the lowest mean when every group is drawn anew from itself.

    A group is (counts, means, deviations) of its ranges of values. How many draws fall in each
    range is multinomial; their sum within the range is close to normal, and exact for a range
    of one value. Of equal means the first group's counts.
    """
    random, best, winner = np.random.default_rng(seed), np.full(DRAWS, np.inf), np.zeros(DRAWS, np.int64)
    for number, (counts, means, deviations) in enumerate(groups):
        n = counts.sum()
        drawn = random.multinomial(n, counts / n, DRAWS)
        mean = (drawn @ means + np.sqrt(drawn @ deviations ** 2) * random.standard_normal(DRAWS)) / n
        lower = mean < best * (1 - 1e-12) if number else np.ones(DRAWS, bool)
        best[lower], winner[lower] = mean[lower], number
    return np.bincount(winner, minlength=len(groups)) / DRAWS


def ranking_confidence(fact: DataFrame, dim_algorithm: DataFrame) -> DataFrame:
    """Rank algorithms by mean latency per machine and operation, and say how sure the first place is.

    ``p_fastest`` is the probability that the algorithm has the lowest mean when all
    measurements are drawn again, with replacement, from those at hand. Algorithms measured
    fewer than twice are left out. Facts are first counted by value (in large groups, by range
    of values of about 1 % width), so a task receives a bounded table per machine and operation.
    """
    group = ["sk_hardware", "sk_operation", "algorithm_name"]
    names = broadcast_if_small(dim_algorithm.select("sk_algorithm", "algorithm_name").distinct())
    rows = usable(fact).join(names, "sk_algorithm").select(*group, F.col(MS).alias("v"))
    sizes = checkpoint(rows.groupBy(*group).agg(F.count("*").alias("n")).where("n >= 2 and algorithm_name is not null"))
    cell = F.when(F.col("n") > SINGLE_VALUES, F.struct(value_range(F.col("v")).alias("range"), F.lit(0.0).alias("value"))) \
        .otherwise(F.struct(F.lit(0).cast("bigint").alias("range"), F.col("v").alias("value")))
    cells = rows.join(broadcast_if_small(sizes), group).groupBy(*group, cell.alias("cell")).agg(
        F.count("*").alias("count"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("deviation"))

    def rank(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["algorithm_name", "mean"])
        parts = {name: tuple(t[c].to_numpy() for c in ("count", "mean", "deviation"))
                 for name, t in table.groupby("algorithm_name", sort=True)}
        out = pd.DataFrame({"sk_hardware": key[0], "sk_operation": key[1], "algorithm_name": list(parts),
                            "n": [int(c.sum()) for c, _, _ in parts.values()],
                            "mean_ms": [float(c @ m / c.sum()) for c, m, _ in parts.values()],
                            "p_fastest": chance_of_lowest_mean(list(parts.values()), seed=0)})
        order = sorted(range(len(out)), key=lambda i: (float(f"{out.mean_ms[i]:.12e}"), out.algorithm_name[i]))
        out.loc[order, "rank"] = range(1, len(out) + 1)
        return out.astype({"rank": "int32"})[["sk_hardware", "sk_operation", "algorithm_name", "n", "mean_ms", "rank", "p_fastest"]]

    return cells.drop("cell").groupBy("sk_hardware", "sk_operation").applyInPandas(
        rank, "sk_hardware int, sk_operation int, algorithm_name string, n bigint, mean_ms double, rank int, p_fastest double")
