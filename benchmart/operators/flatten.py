"""Flattening the star schema into the sixteen-column measurement table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_flatten_inner(fact: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame,
                       dim_hardware: DataFrame, keep_key: bool = True) -> DataFrame:
    """Inner-join every fact to its three dimensions and project the flat columns.

    The dimensions are small and broadcast (see :class:`Tables`), so the fact scan is
    never shuffled. Both percentages read 0 when not recorded; ``row_order`` is
    ``-sk_benchmark`` so that the newest fact comes first.
    """
    a = dim_algorithm.select("sk_algorithm", "algorithm_name", "algorithm_family", "security_level")
    o = dim_operation.select("sk_operation", "operation_name")
    h = dim_hardware.select("sk_hardware", "provider", "cpu_model", "vcpu", "ram_gb", "os",
                            "environment_type")
    j = fact.join(a, "sk_algorithm").join(o, "sk_operation").join(h, "sk_hardware")
    cols = [
        F.col("algorithm_name").alias("library"),
        F.col("algorithm_family").alias("crypto_type"),
        F.col("security_level"),
        F.col("operation_name").alias("operation"),
        F.col("provider").alias("environment"),
        F.col("environment_type"),
        F.col("cpu_model").alias("processor"),
        F.col("ram_gb").cast("double").alias("ram_gb"),
        F.col("os").alias("operating_system"),
        F.col("vcpu").cast("double").alias("vcpu"),
        F.col("latencia_ms").cast("double").alias("response_ms"),
        F.col("payload_kb").cast("double").alias("payload_kb"),
        F.col("key_size_bytes").cast("double").alias("key_size_bytes"),
        F.col("iterations").cast("double").alias("iterations"),
        F.coalesce(F.col("vt_classico_pct").cast("double"), F.lit(0.0)).alias("vs_classic_pct"),
        F.coalesce(F.col("overhead_hibrido_pct").cast("double"), F.lit(0.0)).alias("hybrid_overhead_pct"),
        (-F.col("sk_benchmark")).cast("bigint").alias("row_order"),
    ]
    if keep_key:
        cols = [F.col("sk_benchmark")] + cols
    return j.select(*cols)


# The flat table in DuckDB SQL over views named after the star tables.
STAR_FLATTEN_INNER_SQL = """
SELECT f.sk_benchmark,
       a.algorithm_name AS library, a.algorithm_family AS crypto_type, a.security_level,
       o.operation_name AS operation, h.provider AS environment, h.environment_type,
       h.cpu_model AS processor, CAST(h.ram_gb AS DOUBLE) AS ram_gb, h.os AS operating_system,
       CAST(h.vcpu AS DOUBLE) AS vcpu, CAST(f.latencia_ms AS DOUBLE) AS response_ms,
       CAST(f.payload_kb AS DOUBLE) AS payload_kb, CAST(f.key_size_bytes AS DOUBLE) AS key_size_bytes,
       CAST(f.iterations AS DOUBLE) AS iterations,
       COALESCE(CAST(f.vt_classico_pct AS DOUBLE), 0.0) AS vs_classic_pct,
       COALESCE(CAST(f.overhead_hibrido_pct AS DOUBLE), 0.0) AS hybrid_overhead_pct,
       CAST(-f.sk_benchmark AS BIGINT) AS row_order
FROM fact_benchmark f
JOIN dim_algorithm a ON f.sk_algorithm = a.sk_algorithm
JOIN dim_operation o ON f.sk_operation = o.sk_operation
JOIN dim_hardware h ON f.sk_hardware = h.sk_hardware
"""


def with_flat(sql_body: str) -> str:
    """Prefix a DuckDB query with the flat table as CTE ``flat``."""
    return f"WITH flat AS ({STAR_FLATTEN_INNER_SQL})\n{sql_body}"
