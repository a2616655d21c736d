"""Surrogate-key resolution of raw rows against the dimensions, and its rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sql import lower_strip_sql, strip_sql
from ..functions.text import lower_strip, strip
from ..session import broadcast_if_small
from ..sources.workbooks import with_scan
from .ordering import number_in_file_order

LINEAGE = ["source_file", "row_index"]


def natural_keys(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The normalised natural keys of each raw row, with the columns of ``keep``."""
    return raw.select(*LINEAGE, *keep, strip("algoritmo").alias("algorithm"), lower_strip("operacao").alias("operation"),
                      strip("Provedor").alias("provider"), strip("processador").alias("cpu"))


def dimension_lookups(dim_algorithm: DataFrame, dim_operation: DataFrame, dim_hardware: DataFrame):
    """One row per natural key; a key held under several surrogate keys resolves to the highest."""
    alg = dim_algorithm.groupBy(strip("algorithm_name").alias("_a")).agg(F.max("sk_algorithm").alias("sk_algorithm"))
    op = dim_operation.groupBy(lower_strip("operation_name").alias("_o")).agg(
        F.max("sk_operation").alias("sk_operation"))
    hw = dim_hardware.groupBy(strip("provider").alias("_p"), strip("cpu_model").alias("_c")).agg(
        F.max("sk_hardware").alias("sk_hardware"))
    return broadcast_if_small(alg), broadcast_if_small(op), broadcast_if_small(hw)


def lookup_keys(raw: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame,
                dim_hardware: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every raw row with its three keys (NULL where the lookup failed) and natural keys.

    Three left joins against broadcast, de-duplicated lookups: no shuffle of the rows and
    no row multiplication. NULL natural keys never match.
    """
    alg, op, hw = dimension_lookups(dim_algorithm, dim_operation, dim_hardware)
    k = natural_keys(raw, keep)
    j = (k.join(alg, k["algorithm"] == alg["_a"], "left")
          .join(op, k["operation"] == op["_o"], "left")
          .join(hw, (k["provider"] == hw["_p"]) & (k["cpu"] == hw["_c"]), "left"))
    return j.drop("_a", "_o", "_p", "_c")


def resolve_surrogate_keys(raw: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame,
                           dim_hardware: DataFrame) -> DataFrame:
    """Rows whose algorithm, operation and machine all resolve, with their surrogate keys."""
    j = lookup_keys(raw, dim_algorithm, dim_operation, dim_hardware)
    return j.where(F.col("sk_algorithm").isNotNull() & F.col("sk_operation").isNotNull()
                   & F.col("sk_hardware").isNotNull()).select(
        *LINEAGE, F.col("sk_algorithm").cast("int"), F.col("sk_operation").cast("int"),
        F.col("sk_hardware").cast("int"))


def unresolved_rows(raw: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame,
                    dim_hardware: DataFrame) -> DataFrame:
    """Rows where at least one lookup failed, with normalised keys and which lookups failed."""
    j = lookup_keys(raw, dim_algorithm, dim_operation, dim_hardware)
    fa, fo, fh = (F.col("sk_algorithm").isNull(), F.col("sk_operation").isNull(), F.col("sk_hardware").isNull())
    return j.where(fa | fo | fh).select(*LINEAGE, "algorithm", "operation", "provider", "cpu",
                                        fa.alias("failed_algorithm"), fo.alias("failed_operation"),
                                        fh.alias("failed_hardware"))


def top_unresolved_hardware(unresolved: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent provider/CPU pairs among rejected rows, with the reject total.

    Ties go to the pair seen first in (file, row) order: the minimum of that key per pair.
    Grouping by pair is a partial aggregate; only the grouped pairs are ranked.
    """
    pair = F.concat(F.coalesce("provider", F.lit("nan")), F.lit("/"), F.coalesce("cpu", F.lit("nan")))
    g = unresolved.groupBy(pair.alias("hardware")).agg(
        F.count("*").alias("n"), F.min(F.struct(*LINEAGE)).alias("_first"))
    total = g.agg(F.sum("n").alias("total_rejected"))  # one row
    top = g.orderBy(F.col("n").desc(), "_first").limit(n).crossJoin(F.broadcast(total))
    w = Window.orderBy(F.col("n").desc(), "_first")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hardware", "n", "total_rejected")


def assign_fact_keys(accepted: DataFrame) -> DataFrame:
    """sk_benchmark = 1 + the number of accepted rows before each in (file, row) order."""
    return number_in_file_order(accepted, "source_file", "row_index", "sk_benchmark")


# ---- reference SQL -------------------------------------------------------------------

LOOKUP_SELECT_SQL = f"""
SELECT s.source_file, s.row_index, {strip_sql('s.algoritmo')} AS algorithm,
       {lower_strip_sql('s.operacao')} AS operation, {strip_sql('s.Provedor')} AS provider,
       {strip_sql('s.processador')} AS cpu, a.sk AS sk_algorithm, o.sk AS sk_operation, h.sk AS sk_hardware
FROM scan s
LEFT JOIN (SELECT {strip_sql('algorithm_name')} AS k, max(sk_algorithm) AS sk FROM dim_algorithm GROUP BY 1) a
       ON {strip_sql('s.algoritmo')} = a.k
LEFT JOIN (SELECT {lower_strip_sql('operation_name')} AS k, max(sk_operation) AS sk FROM dim_operation GROUP BY 1) o
       ON {lower_strip_sql('s.operacao')} = o.k
LEFT JOIN (SELECT {strip_sql('provider')} AS p, {strip_sql('cpu_model')} AS c, max(sk_hardware) AS sk
           FROM dim_hardware GROUP BY 1, 2) h
       ON {strip_sql('s.Provedor')} = h.p AND {strip_sql('s.processador')} = h.c
"""


def with_lookups(body: str) -> str:
    return with_scan(f", lk AS ({LOOKUP_SELECT_SQL})\n{body}")


RESOLVE_SURROGATE_KEYS_SQL = with_lookups("""
SELECT source_file, row_index, CAST(sk_algorithm AS INTEGER) AS sk_algorithm,
       CAST(sk_operation AS INTEGER) AS sk_operation, CAST(sk_hardware AS INTEGER) AS sk_hardware
FROM lk WHERE sk_algorithm IS NOT NULL AND sk_operation IS NOT NULL AND sk_hardware IS NOT NULL
""")
UNRESOLVED_ROWS_SQL = with_lookups("""
SELECT source_file, row_index, algorithm, operation, provider, cpu, sk_algorithm IS NULL AS failed_algorithm,
       sk_operation IS NULL AS failed_operation, sk_hardware IS NULL AS failed_hardware
FROM lk WHERE sk_algorithm IS NULL OR sk_operation IS NULL OR sk_hardware IS NULL
""")
TOP_UNRESOLVED_HARDWARE_SQL = with_lookups("""
, u AS (SELECT coalesce(provider, 'nan') || '/' || coalesce(cpu, 'nan') AS hardware,
               row_number() OVER (ORDER BY source_file, row_index) AS pos
        FROM lk WHERE sk_algorithm IS NULL OR sk_operation IS NULL OR sk_hardware IS NULL)
, g AS (SELECT hardware, count(*) AS n, min(pos) AS first_pos FROM u GROUP BY hardware)
SELECT CAST(row_number() OVER (ORDER BY n DESC, first_pos) AS INTEGER) AS rank, hardware, n,
       (SELECT count(*) FROM u) AS total_rejected
FROM g ORDER BY n DESC, first_pos LIMIT 10
""")
