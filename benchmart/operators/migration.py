"""Replacements for classical algorithms: the fastest candidate of sufficient level on each machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.categories import functional_operation, security_ordinal
from ..functions.sql import functional_operation_sql, security_ordinal_sql
from ..session import broadcast_if_small
from .quantiles import grouped_quantiles

# The operations that one key exchange and one signature take.
USES = {"key_exchange": ["keygen", "encap", "decap"], "signature": ["keygen", "sign", "verify"]}
CLASSICAL_FAMILIES = ["RSA", "ECC"]
LEVELS = [1, 2, 3, 5]


def migration_plan(fact: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame,
                   budget_ms: float = 10.0) -> DataFrame:
    """For each machine, use, classical algorithm and least level: the fastest replacement and its cost.

    A use takes three operations; its total is the sum of their median latencies and exists
    only where all three were measured. Ties go to the smallest name.
    """
    names = dim_algorithm.select("sk_algorithm", F.col("algorithm_name").alias("algorithm"))
    operations = dim_operation.select("sk_operation", functional_operation("operation_name").alias("operation"))
    needed = sorted({operation for use in USES.values() for operation in use})
    rows = (fact.where("latencia_ms >= 0").join(broadcast_if_small(names), "sk_algorithm")
            .join(broadcast_if_small(operations.where(F.col("operation").isin(needed))), "sk_operation"))
    medians = grouped_quantiles(rows, ["sk_hardware", "algorithm", "operation"], {"median_ms": ("latencia_ms", 0.5)})
    by_operation = medians.groupBy("sk_hardware", "algorithm").agg(
        *[F.max(F.when(F.col("operation") == o, F.col("median_ms"))).alias(o) for o in needed])
    # a sum with a missing operation is NULL
    totals = F.array(*[F.struct(F.lit(use).alias("use"), (F.col(a) + F.col(b) + F.col(c)).alias("total_ms"))
                       for use, (a, b, c) in USES.items()])
    kinds = dim_algorithm.groupBy(F.col("algorithm_name").alias("algorithm")).agg(
        F.coalesce(F.max(F.col("algorithm_family").isin(CLASSICAL_FAMILIES)), F.lit(False)).alias("classical"),
        F.max(security_ordinal("security_level")).alias("level"))
    total = (by_operation.select("sk_hardware", "algorithm", F.inline(totals)).where("total_ms is not null")
             .join(broadcast_if_small(kinds), "algorithm"))
    levels = F.explode(F.array(*[F.lit(level) for level in LEVELS])).alias("min_level")
    best = (total.where("not classical").select("*", levels).where("level >= min_level")
            .groupBy("sk_hardware", "use", "min_level").agg(F.min(F.struct("total_ms", "algorithm")).alias("best")))
    now, then = F.col("current_ms"), F.col("best.total_ms")
    return (total.where("classical").select("sk_hardware", "use", "algorithm", F.col("total_ms").alias("current_ms"), levels)
            .join(best, ["sk_hardware", "use", "min_level"], "left")
            .select("sk_hardware", "use", "algorithm", "min_level", "current_ms", F.col("best.algorithm").alias("replacement"),
                    then.alias("replacement_ms"), F.when(now != 0, 100 * (then / now - 1)).alias("change_pct"),
                    (then < budget_ms).alias("within_budget")))


MIGRATION_PLAN_SQL = f"""
WITH m AS (SELECT f.sk_hardware, a.algorithm_name AS algorithm, {functional_operation_sql('o.operation_name')} AS operation,
                  quantile_cont(f.latencia_ms, 0.5) AS ms
           FROM fact_benchmark f JOIN dim_algorithm a ON a.sk_algorithm = f.sk_algorithm
           JOIN dim_operation o ON o.sk_operation = f.sk_operation WHERE f.latencia_ms >= 0 GROUP BY ALL),
u AS (SELECT * FROM (VALUES ('key_exchange', 'keygen', 'encap', 'decap'), ('signature', 'keygen', 'sign', 'verify'))
             AS t("use", a, b, c)),
k AS (SELECT algorithm_name AS algorithm, coalesce(bool_or(algorithm_family IN ('RSA', 'ECC')), false) AS classical,
             max({security_ordinal_sql('security_level')}) AS level FROM dim_algorithm GROUP BY 1),
t AS (SELECT x.sk_hardware, u."use", x.algorithm, x.ms + y.ms + z.ms AS total_ms, k.classical, k.level
      FROM u JOIN m x ON x.operation = u.a
      JOIN m y ON y.operation = u.b AND y.sk_hardware = x.sk_hardware AND y.algorithm = x.algorithm
      JOIN m z ON z.operation = u.c AND z.sk_hardware = x.sk_hardware AND z.algorithm = x.algorithm
      JOIN k ON k.algorithm = x.algorithm),
l AS (SELECT unnest([1, 2, 3, 5]) AS min_level),
b AS (SELECT sk_hardware, "use", min_level, first(algorithm ORDER BY total_ms, algorithm) AS algorithm, min(total_ms) AS ms
      FROM t, l WHERE NOT classical AND level >= min_level GROUP BY ALL)
SELECT t.sk_hardware, t."use", t.algorithm, l.min_level, t.total_ms AS current_ms, b.algorithm AS replacement,
       b.ms AS replacement_ms, CASE WHEN t.total_ms <> 0 THEN 100 * (b.ms / t.total_ms - 1) END AS change_pct,
       b.ms < 10 AS within_budget
FROM t CROSS JOIN l LEFT JOIN b ON b.sk_hardware = t.sk_hardware AND b."use" = t."use" AND b.min_level = l.min_level
WHERE t.classical
"""
