"""Merge dimension members that were entered twice, and point the facts at the member that stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sql import lower_strip_sql, strip_sql
from ..session import broadcast_if_small, checkpoint
from .dimensions import NATURAL_KEYS


def merged_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Which key each merged member's key became: (dimension, old_key, new_key).

    Members are duplicates if their normalised names are equal; the highest key stays. A member
    with an unknown name has no duplicates.
    """
    pairs = []
    for dimension, (key, normalise, names, _) in NATURAL_KEYS.items():
        columns = [f"_{i}" for i in range(len(names))]
        named = dims[f"dim_{dimension}"].select(F.col(key).alias("old_key"), *[normalise(n).alias(c) for n, c in zip(names, columns)])
        pairs.append(named.dropna(subset=columns).withColumn("new_key", F.max("old_key").over(Window.partitionBy(*columns)))
                     .select(F.lit(dimension).alias("dimension"), "old_key", "new_key"))
    return reduce(DataFrame.unionByName, pairs).where("old_key < new_key").distinct()


def merge_duplicate_members(fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star schema without duplicate members, and ``merged_keys``.

    ``dims`` maps dim_algorithm, dim_operation and dim_hardware to their tables. Every fact
    stays, with its keys replaced; keys without a dimension row stay as they are. A second run
    finds nothing to merge.
    """
    merged = checkpoint(merged_keys(dims))
    tables, facts = {}, fact
    for dimension, (key, *_) in NATURAL_KEYS.items():
        own = merged.where(F.col("dimension") == dimension).select(F.col("old_key").alias(key), "new_key")
        tables[f"dim_{dimension}"] = dims[f"dim_{dimension}"].join(own, key, "left_anti")
        facts = facts.join(broadcast_if_small(own), key, "left").withColumn(key, F.coalesce("new_key", key)).drop("new_key")
    return {**tables, "merged_keys": merged, "fact_benchmark": facts.select(*fact.columns)}


MERGE_DUPLICATE_MEMBERS_SQL = f"""
WITH a AS (SELECT sk_algorithm AS k, max(sk_algorithm) OVER (PARTITION BY {strip_sql('algorithm_name')}) AS s FROM dim_algorithm),
o AS (SELECT sk_operation AS k, max(sk_operation) OVER (PARTITION BY {lower_strip_sql('operation_name')}) AS s FROM dim_operation),
h AS (SELECT sk_hardware AS k, max(sk_hardware) OVER (PARTITION BY {strip_sql('provider')}, {strip_sql('cpu_model')}) AS s
      FROM dim_hardware WHERE provider IS NOT NULL AND cpu_model IS NOT NULL)
SELECT sk_benchmark, coalesce(a.s, sk_algorithm) AS sk_algorithm, coalesce(o.s, sk_operation) AS sk_operation,
       coalesce(h.s, sk_hardware) AS sk_hardware, payload_kb, key_size_bytes, latencia_ms, iterations, vt_classico_pct,
       overhead_hibrido_pct
FROM fact_benchmark LEFT JOIN a ON sk_algorithm = a.k LEFT JOIN o ON sk_operation = o.k LEFT JOIN h ON sk_hardware = h.k
"""
