"""Latency over time and across machines: monthly regressions, and estimates for unmeasured machines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import ci95, ci95_sql
from ..session import broadcast_if_small, checkpoint

SERIES = ["sk_algorithm", "sk_operation", "sk_hardware"]
TASK = SERIES[:2]
# Machines whose effects are solved together: their matrix has the square of this many cells.
MACHINES_MAX = 5_000


def latency_regressions(accepted: DataFrame, files: DataFrame) -> DataFrame:
    """Each month's mean latency per algorithm, operation and machine against the month before.

    ``accepted`` holds measured rows with their workbook; a row belongs to the month its
    workbook was modified in. Months with one row are left out, so the previous month is the
    latest earlier one with two rows or more. A change counts as slower or faster only where
    the 95% intervals of the two means do not meet.
    """
    months = broadcast_if_small(files.select(
        F.col("path").alias("source_file"), F.trunc("modified_at", "month").alias("month")))
    monthly = (accepted.where("latencia_ms >= 0").join(months, "source_file").groupBy(*SERIES, "month")
               .agg(F.count("*").alias("n"), F.avg("latencia_ms").alias("mean_ms"),
                    F.stddev_samp("latencia_ms").alias("_s"))
               .where("n >= 2").withColumn("ci95", ci95("_s", "n")))
    w = Window.partitionBy(*SERIES).orderBy("month")
    mean, half = F.col("mean_ms"), F.col("ci95")
    before, before_half = F.col("_mean"), F.col("_ci95")
    status = (F.when(F.col("previous_month").isNull(), "first").when(mean - half > before + before_half, "slower")
              .when(mean + half < before - before_half, "faster").otherwise("same"))
    return monthly.withColumns({
        "previous_month": F.lag("month").over(w), "_mean": F.lag("mean_ms").over(w), "_ci95": F.lag("ci95").over(w),
    }).select(*SERIES, "month", "n", "mean_ms", "ci95", "previous_month",
              F.when(before != 0, 100 * (mean / before - 1)).alias("change_pct"), status.alias("status"))


def latency_estimates(facts: DataFrame) -> DataFrame:
    """Expected latency of every task (algorithm and operation) on every machine.

    The logarithm of a latency is modelled as one number for the task plus one for the
    machine, fitted by least squares over all positive latencies. The tasks' numbers are
    eliminated from the normal equations, so only a matrix of machines by machines, at most
    ``MACHINES_MAX`` squared, is solved on the driver. Machines that no chain of common tasks
    joins can't be compared; their estimates are NULL.
    """
    cells = checkpoint(facts.where((F.col("latencia_ms") > 0) & (F.col("latencia_ms") < float("inf")))
                       .groupBy(*SERIES).agg(F.count("*").alias("n"), F.sum(F.log("latencia_ms")).alias("total")))
    machines = [row[0] for row in cells.select("sk_hardware").distinct().orderBy("sk_hardware")
                .limit(MACHINES_MAX + 1).collect()]
    if len(machines) > MACHINES_MAX:
        raise ValueError(f"more than {MACHINES_MAX} machines can't be fitted together")
    tasks = cells.groupBy(*TASK).agg(F.sum("n").alias("task_n"), F.sum("total").alias("task_total"))
    known = cells.join(tasks, TASK)
    other = cells.select(*TASK, F.col("sk_hardware").alias("other"), F.col("n").alias("other_n"))
    shared = known.join(other, TASK).groupBy("sk_hardware", "other").agg(
        F.sum(F.col("n") * F.col("other_n") / F.col("task_n")).alias("weight")).collect()
    sides = known.groupBy("sk_hardware").agg(
        F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("task_total") / F.col("task_n")).alias("excess"))
    effects = _machine_effects(machines, shared, sides.collect())
    effect = F.broadcast(facts.sparkSession.createDataFrame(effects, "sk_hardware int, part int, effect double"))
    fitted = cells.join(effect, "sk_hardware").groupBy(*TASK).agg(
        ((F.sum("total") - F.sum(F.col("n") * F.col("effect"))) / F.sum("n")).alias("task_effect"),
        F.first("part").alias("task_part"))
    estimate = F.when(F.col("part") == F.col("task_part"), F.exp(F.col("task_effect") + F.col("effect")))
    # the result is every task on every machine; the machines are the few fitted above
    return fitted.crossJoin(effect).join(cells.select(*SERIES, "n"), SERIES, "left").select(
        *SERIES, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), estimate.alias("estimate_ms"))


def _machine_effects(machines: list[int], shared: list, sides: list) -> list[tuple[int, int, float]]:
    """(machine, part, effect) from the reduced normal equations; machines of one part are comparable."""
    place = {machine: i for i, machine in enumerate(machines)}
    matrix, right = np.zeros((len(machines), len(machines))), np.zeros(len(machines))
    for row in shared:
        matrix[place[row["sk_hardware"]], place[row["other"]]] -= row["weight"]
    linked = matrix != 0
    for row in sides:
        i = place[row["sk_hardware"]]
        matrix[i, i] += row["n"]
        right[i] = row["excess"]
    found, part = [], np.full(len(machines), -1)
    for start in range(len(machines)):
        if part[start] >= 0:
            continue
        members = reached = np.arange(len(machines)) == start
        while reached.any():
            reached = linked[reached].any(0) & ~members
            members = members | reached
        part[members] = start
        inside = np.flatnonzero(members)
        # the first machine is the part's zero point, which leaves a regular system
        effect = np.zeros(len(inside))
        effect[1:] = np.linalg.solve(matrix[np.ix_(inside[1:], inside[1:])], right[inside[1:]])
        found += [(machines[i], start, float(e)) for i, e in zip(inside, effect)]
    return found


# ---- reference SQL over the classified raw rows ``c`` ----------------------------------------

LATENCY_REGRESSIONS_BODY_SQL = f"""
, g AS (SELECT c.sk_algorithm, c.sk_operation, c.sk_hardware, CAST(date_trunc('month', f.modified_at) AS DATE) AS month,
               count(*) AS n, avg(c.latencia_ms) AS mean_ms, stddev_samp(c.latencia_ms) AS s
        FROM c JOIN bench_files f ON f.path = c.source_file WHERE c.reason IS NULL AND c.latencia_ms >= 0
        GROUP BY ALL HAVING count(*) >= 2)
, i AS (SELECT * EXCLUDE (s), {ci95_sql('s', 'n')} AS ci95 FROM g)
, p AS (SELECT *, lag(month) OVER w AS previous_month, lag(mean_ms) OVER w AS pm, lag(ci95) OVER w AS pc FROM i
        WINDOW w AS (PARTITION BY sk_algorithm, sk_operation, sk_hardware ORDER BY month))
SELECT CAST(sk_algorithm AS INTEGER) AS sk_algorithm, CAST(sk_operation AS INTEGER) AS sk_operation,
       CAST(sk_hardware AS INTEGER) AS sk_hardware, month, n, mean_ms, ci95, previous_month,
       CASE WHEN pm <> 0 THEN 100 * (mean_ms / pm - 1) END AS change_pct,
       CASE WHEN previous_month IS NULL THEN 'first' WHEN mean_ms - ci95 > pm + pc THEN 'slower'
            WHEN mean_ms + ci95 < pm - pc THEN 'faster' ELSE 'same' END AS status
FROM p
"""
