"""Release a freshly loaded fact table only if it covers what production covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sql import strip_sql
from ..functions.text import strip
from ..session import broadcast_if_small, checkpoint
from .etl import RUN_ETL_SQL
from .store import Warehouse

PAIR = ["algorithm_name", "provider", "cpu_model"]


def lost_pairs(old_facts: DataFrame, new_facts: DataFrame, dim_algorithm: DataFrame, dim_hardware: DataFrame) -> DataFrame:
    """Algorithms that were measured on a machine and no longer are, with ``old_n``, the facts lost.

    Algorithms and machines are compared by name, without white space around it; unknown names
    are equal. Facts whose keys have no dimension row count for no pair. Facts are counted by key
    before names are joined.
    """
    keys = ["sk_algorithm", "sk_hardware"]
    counts = old_facts.groupBy(*keys).agg(F.count("*").alias("old_n")).withColumn("new_n", F.lit(0)).unionByName(
        new_facts.groupBy(*keys).agg(F.count("*").alias("new_n")).withColumn("old_n", F.lit(0)))
    algorithms = dim_algorithm.select("sk_algorithm", strip("algorithm_name").alias("algorithm_name"))
    machines = dim_hardware.select("sk_hardware", strip("provider").alias("provider"), strip("cpu_model").alias("cpu_model"))
    named = counts.join(broadcast_if_small(algorithms), "sk_algorithm").join(broadcast_if_small(machines), "sk_hardware")
    return named.groupBy(*PAIR).agg(F.sum("old_n").alias("old_n"), F.sum("new_n").alias("new_n")).where(
        "old_n > 0 and new_n = 0").drop("new_n")


def release_facts(production: Warehouse, candidate: DataFrame, dim_algorithm: DataFrame, dim_hardware: DataFrame) -> bool:
    """Make ``candidate`` the current facts of ``production`` if it has rows and loses no pair.

    Tells whether it did. The lost pairs are written to table ``lost_pairs``. The candidate is
    copied beside the current version, which readers see until one rename replaces it and which
    stays for a rollback.
    """
    lost = checkpoint(lost_pairs(production.read("fact_benchmark"), candidate, dim_algorithm, dim_hardware))
    production.write("lost_pairs", lost)
    if not lost.isEmpty() or candidate.isEmpty():
        return False
    staging = production.staging_path("fact_benchmark")
    candidate.write.parquet(staging)
    production.promote(staging, "fact_benchmark")
    return True


RELEASE_FACTS_SQL = f"""
WITH candidate AS ({RUN_ETL_SQL}),
a AS (SELECT sk_algorithm, {strip_sql('algorithm_name')} AS a FROM dim_algorithm),
h AS (SELECT sk_hardware, {strip_sql('provider')} AS p, {strip_sql('cpu_model')} AS c FROM dim_hardware),
lost AS (SELECT a, p, c FROM fact_benchmark JOIN a USING (sk_algorithm) JOIN h USING (sk_hardware)
         EXCEPT SELECT a, p, c FROM candidate JOIN a USING (sk_algorithm) JOIN h USING (sk_hardware)),
kept AS (SELECT EXISTS (SELECT 1 FROM lost) OR NOT EXISTS (SELECT 1 FROM candidate) AS kept)
SELECT f.* FROM fact_benchmark f, kept WHERE kept UNION ALL SELECT c.* FROM candidate c, kept WHERE NOT kept
"""
