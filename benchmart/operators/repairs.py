"""A second pass over refused raw rows: names and latencies that are only spelt differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sql import strip_sql, to_num_sql
from ..functions.text import col_of, lower_strip, to_num
from ..session import broadcast_if_small

# Unicode hyphens, dashes and the minus sign, all read as '-'.
DASHES = "‐‑‒–—―−"
# Names of algorithms before their standardisation, in lower case.
FORMER_NAMES = {"kyber512": "ml-kem-512", "kyber768": "ml-kem-768", "kyber1024": "ml-kem-1024",
                "dilithium2": "ml-dsa-44", "dilithium3": "ml-dsa-65", "dilithium5": "ml-dsa-87"}


def plain_name(name: Column | str) -> Column:
    """A name without surrounding space, in lower case and with plain hyphens."""
    return F.translate(lower_strip(name), DASHES, "-" * len(DASHES))


def plain_algorithm(name: Column | str) -> Column:
    """A plain name, with former names of algorithms replaced by the standard ones."""
    former = F.create_map(*[F.lit(x) for pair in FORMER_NAMES.items() for x in pair])
    return F.coalesce(F.try_element_at(former, plain_name(name)), plain_name(name))


def lenient_number(text: Column | str) -> Column:
    """Like ``to_num``, but a single comma in a text without a point is a decimal comma."""
    c = col_of(text)
    return F.coalesce(to_num(c), F.when(c.rlike(r"^[^,.]*,[^,.]*$"), to_num(F.translate(c, ",", "."))))


def repair_rejects(classified: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Look refused rows up again by plain names and read decimal commas.

    Takes rows of ``classify_raw`` with names. Returns every refused row with the keys and
    latency found, its measures, and the first reason that still stands (NULL if none).
    """
    algorithms = dims["dim_algorithm"].groupBy(plain_algorithm("algorithm_name").alias("_a")).agg(
        F.max("sk_algorithm").alias("_sk_a"))
    operations = dims["dim_operation"].groupBy(plain_name("operation_name").alias("_o")).agg(
        F.max("sk_operation").alias("_sk_o"))
    machines = dims["dim_hardware"].groupBy(plain_name("provider").alias("_p"), plain_name("cpu_model").alias("_c")).agg(
        F.max("sk_hardware").alias("_sk_h"))
    rows = classified.where("reason is not null")
    found = (rows.join(broadcast_if_small(algorithms), plain_algorithm("_alg") == F.col("_a"), "left")
             .join(broadcast_if_small(operations), plain_name("_op") == F.col("_o"), "left")
             .join(broadcast_if_small(machines), (plain_name("_prov") == F.col("_p")) & (plain_name("_cpu") == F.col("_c")),
                   "left")
             .withColumns({"sk_algorithm": F.coalesce("sk_algorithm", "_sk_a"),
                           "sk_operation": F.coalesce("sk_operation", "_sk_o"),
                           "sk_hardware": F.coalesce("sk_hardware", "_sk_h"),
                           "latencia_ms": lenient_number("_latency_text")}))
    remaining = (F.when(F.col("sk_algorithm").isNull(), "unresolved_algorithm")
                 .when(F.col("sk_operation").isNull(), "unresolved_operation")
                 .when(F.col("sk_hardware").isNull(), "unresolved_hardware")
                 .when(F.col("latencia_ms").isNull(), "null_latency")
                 .when(F.col("_out_of_range"), "out_of_range"))
    return found.withColumn("remaining_reason", remaining).withColumn("repaired", F.col("remaining_reason").isNull()).drop(
        "_a", "_o", "_p", "_c", "_sk_a", "_sk_o", "_sk_h", "_alg", "_op", "_prov", "_cpu", "_out_of_range")


def _plain_sql(e: str) -> str:
    return f"translate(lower({strip_sql(e)}), '{DASHES}', '{'-' * len(DASHES)}')"


def _algorithm_sql(e: str) -> str:
    cases = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in FORMER_NAMES.items())
    return f"(CASE {_plain_sql(e)} {cases} ELSE {_plain_sql(e)} END)"


# Over the classified rows ``c``, the lookups ``lk`` and the scanned rows ``s``.
REPAIR_REJECTS_BODY_SQL = f"""
, x AS (SELECT c.source_file, c.row_index, c.reason, c.out_of_range,
               coalesce(c.sk_algorithm, (SELECT max(sk_algorithm) FROM dim_algorithm
                                         WHERE {_algorithm_sql('algorithm_name')} = {_algorithm_sql('lk.algorithm')})) AS a,
               coalesce(c.sk_operation, (SELECT max(sk_operation) FROM dim_operation
                                         WHERE {_plain_sql('operation_name')} = {_plain_sql('lk.operation')})) AS o,
               coalesce(c.sk_hardware, (SELECT max(sk_hardware) FROM dim_hardware
                                        WHERE {_plain_sql('provider')} = {_plain_sql('lk.provider')}
                                          AND {_plain_sql('cpu_model')} = {_plain_sql('lk.cpu')})) AS h,
               coalesce({to_num_sql('c.latency_text')},
                        CASE WHEN regexp_full_match(c.latency_text, '[^,.]*,[^,.]*')
                             THEN {to_num_sql("replace(c.latency_text, ',', '.')")} END) AS ms
        FROM c JOIN lk ON lk.source_file = c.source_file AND lk.row_index = c.row_index WHERE c.reason IS NOT NULL)
, y AS (SELECT *, CASE WHEN a IS NULL THEN 'unresolved_algorithm' WHEN o IS NULL THEN 'unresolved_operation'
                       WHEN h IS NULL THEN 'unresolved_hardware' WHEN ms IS NULL THEN 'null_latency'
                       WHEN out_of_range THEN 'out_of_range' END AS remaining FROM x)
SELECT source_file, row_index, reason, remaining IS NULL AS repaired, remaining AS remaining_reason,
       CAST(a AS INTEGER) AS sk_algorithm, CAST(o AS INTEGER) AS sk_operation, CAST(h AS INTEGER) AS sk_hardware,
       ms AS latencia_ms
FROM y
"""
