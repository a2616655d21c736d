"""Queries over the warehouse star tables: per-algorithm and per-provider statistics.

They read the fact table joined to the (broadcast) dimensions they need, so unlike the
flat table they see NULL measures as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sql import quote
from .quantiles import grouped_quantiles


def mean_latency_by_algorithm(fact: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame) -> DataFrame:
    """Mean, population standard deviation and row count per algorithm, family and operation."""
    j = fact.join(dim_algorithm, "sk_algorithm").join(dim_operation, "sk_operation")
    return j.groupBy("algorithm_name", "algorithm_family", "operation_name").agg(
        F.avg("latencia_ms").alias("mean_latency_ms"), F.stddev_pop("latencia_ms").alias("stddev_latency_ms"),
        F.count("*").alias("n_rows"))


MEAN_LATENCY_BY_ALGORITHM_SQL = """
SELECT a.algorithm_name, a.algorithm_family, o.operation_name, avg(f.latencia_ms) AS mean_latency_ms,
       stddev_pop(f.latencia_ms) AS stddev_latency_ms, count(*) AS n_rows
FROM fact_benchmark f JOIN dim_algorithm a ON f.sk_algorithm = a.sk_algorithm
JOIN dim_operation o ON f.sk_operation = o.sk_operation
GROUP BY a.algorithm_name, a.algorithm_family, o.operation_name
"""


def hybrid_overhead_by_algorithm(fact: DataFrame, dim_algorithm: DataFrame) -> DataFrame:
    """Mean and count of recorded hybrid overhead per algorithm; NULL is never read as 0."""
    rec = fact.where(F.col("overhead_hibrido_pct").isNotNull()).join(dim_algorithm, "sk_algorithm")
    return rec.groupBy("algorithm_name").agg(
        F.avg(F.col("overhead_hibrido_pct").cast("double")).alias("mean_overhead_pct"),
        F.count("*").alias("n"))


HYBRID_OVERHEAD_BY_ALGORITHM_SQL = """
SELECT a.algorithm_name, avg(CAST(f.overhead_hibrido_pct AS DOUBLE)) AS mean_overhead_pct, count(*) AS n
FROM fact_benchmark f JOIN dim_algorithm a ON f.sk_algorithm = a.sk_algorithm
WHERE f.overhead_hibrido_pct IS NOT NULL
GROUP BY a.algorithm_name
"""


def latency_by_provider(fact: DataFrame, dim_hardware: DataFrame) -> DataFrame:
    """Mean latency and rows per provider and environment type, ranked from fastest."""
    g = fact.join(dim_hardware, "sk_hardware").groupBy("provider", "environment_type").agg(
        F.avg("latencia_ms").alias("mean_latency_ms"), F.count("*").alias("n_rows"))
    w = Window.orderBy(F.col("mean_latency_ms").asc_nulls_last(), F.col("provider").asc_nulls_last(),
                       F.col("environment_type").asc_nulls_last())
    return g.select(F.row_number().over(w).cast("int").alias("rank"), "provider", "environment_type",
                    "mean_latency_ms", "n_rows")


LATENCY_BY_PROVIDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_latency_ms NULLS LAST, provider NULLS LAST,
                                        environment_type NULLS LAST) AS INTEGER) AS rank,
       provider, environment_type, mean_latency_ms, n_rows
FROM (SELECT h.provider, h.environment_type, avg(f.latencia_ms) AS mean_latency_ms, count(*) AS n_rows
      FROM fact_benchmark f JOIN dim_hardware h ON f.sk_hardware = h.sk_hardware
      GROUP BY h.provider, h.environment_type)
"""


def lower_median_by_algorithm(fact: DataFrame, dim_algorithm: DataFrame) -> DataFrame:
    """The latency at 1-based position floor((n+1)/2) per algorithm name (the lower median)."""
    j = fact.join(dim_algorithm, "sk_algorithm")
    return grouped_quantiles(j, ["algorithm_name"], {"lower_median_ms": ("latencia_ms", 0.5)},
                             aggs=[F.count("*").alias("n")], lower=True).select(
        "algorithm_name", "lower_median_ms", "n")


LOWER_MEDIAN_BY_ALGORITHM_SQL = """
SELECT algorithm_name, max(CASE WHEN rn = (n + 1) // 2 THEN latencia_ms END) AS lower_median_ms, max(n) AS n
FROM (SELECT a.algorithm_name, f.latencia_ms,
             row_number() OVER (PARTITION BY a.algorithm_name ORDER BY f.latencia_ms) AS rn,
             count(*) OVER (PARTITION BY a.algorithm_name) AS n
      FROM fact_benchmark f JOIN dim_algorithm a ON f.sk_algorithm = a.sk_algorithm)
GROUP BY algorithm_name
"""


def latest_facts(flat_with_key: DataFrame, n: int = 10_000) -> DataFrame:
    """The ``n`` flattened facts with the highest ``sk_benchmark``; rank 1 is the newest.

    A top-k: each partition keeps its best ``n`` before the merge, so no full sort.
    """
    top = flat_with_key.orderBy(F.col("sk_benchmark").desc()).limit(n)
    w = Window.orderBy(F.col("sk_benchmark").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sk_benchmark", "library",
                      "operation", "environment", "response_ms")


def latest_facts_sql(n: int = 10_000) -> str:
    from .flatten import with_flat
    return with_flat(f"""
SELECT CAST(row_number() OVER (ORDER BY sk_benchmark DESC) AS INTEGER) AS rank, sk_benchmark, library,
       operation, environment, response_ms
FROM flat ORDER BY sk_benchmark DESC LIMIT {int(n)}
""")


LATEST_FACTS_SQL = latest_facts_sql()


def fastest_n(fact: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame,
              operations: Sequence[str] = ("encap",), n: int = 5) -> DataFrame:
    """The ``n`` algorithms with the lowest mean latency over the given operations."""
    ops = dim_operation.where(F.col("operation_name").isin(list(operations))).select("sk_operation")
    g = (fact.join(ops, "sk_operation", "left_semi").join(dim_algorithm, "sk_algorithm")
         .groupBy("algorithm_name").agg(F.avg("latencia_ms").alias("mean_latency_ms"),
                                        F.count("*").alias("n_rows")))
    w = Window.orderBy(F.col("mean_latency_ms").asc_nulls_last(), "algorithm_name")
    return (g.orderBy(F.col("mean_latency_ms").asc_nulls_last(), "algorithm_name").limit(n)
            .select(F.row_number().over(w).cast("int").alias("rank"), "algorithm_name", "mean_latency_ms",
                    "n_rows"))


def fastest_n_sql(operations: Sequence[str] = ("encap",), n: int = 5) -> str:
    ops = ", ".join(quote(o) for o in operations)
    return f"""
SELECT CAST(row_number() OVER (ORDER BY mean_latency_ms NULLS LAST, algorithm_name) AS INTEGER) AS rank,
       algorithm_name, mean_latency_ms, n_rows
FROM (SELECT a.algorithm_name, avg(f.latencia_ms) AS mean_latency_ms, count(*) AS n_rows
      FROM fact_benchmark f JOIN dim_algorithm a ON f.sk_algorithm = a.sk_algorithm
      JOIN dim_operation o ON f.sk_operation = o.sk_operation
      WHERE o.operation_name IN ({ops})
      GROUP BY a.algorithm_name)
ORDER BY mean_latency_ms NULLS LAST, algorithm_name LIMIT {int(n)}
"""


FASTEST_N_SQL = fastest_n_sql()


def fastest_encap_algorithm(fact: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame) -> DataFrame:
    """The single algorithm with the lowest mean 'encap' latency (ties: smallest name)."""
    return fastest_n(fact, dim_algorithm, dim_operation, ["encap"], 1).select(
        "algorithm_name", "mean_latency_ms", "n_rows")


FASTEST_ENCAP_ALGORITHM_SQL = f"""
SELECT algorithm_name, mean_latency_ms, n_rows FROM ({fastest_n_sql(['encap'], 1)})
"""
