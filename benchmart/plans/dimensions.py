"""Idempotent upsert of natural keys seen in raw rows into the three dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import lower_strip, strip
from ..operators.ordering import number_rows
from ..schemas import DIM_ALGORITHM, DIM_HARDWARE, DIM_OPERATION

UPSERT_COLUMNS = ["dimension", "sk", "name_1", "name_2", "is_new"]


# Per dimension: its key, how names are normalised, and the names' columns in the dimension and on the raw sheet.
NATURAL_KEYS = {
    "algorithm": ("sk_algorithm", strip, ["algorithm_name"], ["algoritmo"]),
    "operation": ("sk_operation", lower_strip, ["operation_name"], ["operacao"]),
    "hardware": ("sk_hardware", strip, ["provider", "cpu_model"], ["Provedor", "processador"]),
}


def _name(dimension: str, columns: list[str]) -> Column:
    """One natural key; a dimension named by one column has an empty second one."""
    names = [NATURAL_KEYS[dimension][1](c) for c in columns] + [F.lit("")]
    return F.struct(F.lit(dimension).alias("dimension"), names[0].alias("n1"), names[1].alias("n2"))


def new_names(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Names on the raw sheet that no dimension has, numbered after its largest key: (dimension, n1, n2, sk).

    All three dimensions are gathered in one pass over the raw rows. The distinct new names are
    numbered in slices, so no task needs all of them.
    """
    seen = raw.select(F.explode(F.array(*[_name(d, columns) for d, (*_, columns) in NATURAL_KEYS.items()])).alias("k"))
    seen = seen.select("k.*").where("n1 <> '' and n2 is not null and (n2 <> '' or dimension <> 'hardware')").distinct()
    known = reduce(DataFrame.unionByName, [
        dims[d].select(_name(d, columns).alias("k"), F.col(key).alias("sk")).select("k.*", "sk")
        for d, (key, _, columns, _) in NATURAL_KEYS.items()])
    keys = ["dimension", "n1", "n2"]
    numbered = number_rows(seen.join(known, keys, "left_anti"), keys, "number")
    first = numbered.groupBy("dimension").agg(F.min("number").alias("first"))
    last = known.groupBy("dimension").agg(F.max("sk").alias("last"))
    start = first.join(last, "dimension", "left").select("dimension", (F.coalesce("last", F.lit(0)) + 1 - F.col("first")).alias("start"))
    return numbered.join(F.broadcast(start), "dimension").select(  # a row per dimension
        *keys, (F.col("number") + F.col("start")).cast("int").alias("sk"))


def upsert_dimensions(raw: DataFrame, dim_algorithm: DataFrame, dim_operation: DataFrame,
                      dim_hardware: DataFrame) -> dict[str, DataFrame]:
    """New dimension rows for unseen natural keys, numbered after each dimension's maximum key.

    Natural keys are normalised like the key lookups (stripped; operations lower-cased);
    NULL or blank keys are ignored. New keys follow the code-point order of the new names.
    Returns the three dimensions after the upsert and a long ``report`` of every row with ``is_new``.
    """
    old = {"algorithm": dim_algorithm, "operation": dim_operation, "hardware": dim_hardware}
    new = new_names(raw, old)
    schemas = {"algorithm": DIM_ALGORITHM, "operation": DIM_OPERATION, "hardware": DIM_HARDWARE}
    dims, report = {}, []
    for dimension, (key, _, names, _) in NATURAL_KEYS.items():
        schema = schemas[dimension]
        added = new.where(F.col("dimension") == dimension)
        values = {key: F.col("sk"), **dict(zip(names, (F.col("n1"), F.col("n2"))))}
        dims[f"dim_{dimension}"] = old[dimension].select(*schema.fieldNames()).unionByName(added.select(
            *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]))
        for rows, sk, *own, is_new in ((old[dimension], key, *names, False), (added, "sk", *["n1", "n2"][:len(names)], True)):
            second = F.col(own[1]) if len(own) == 2 else F.lit(None).cast("string")
            report.append(rows.select(F.lit(dimension).alias("dimension"), F.col(sk).cast("int").alias("sk"),
                                      F.col(own[0]).alias("name_1"), second.alias("name_2"), F.lit(is_new).alias("is_new")))
    return {**dims, "report": reduce(DataFrame.unionByName, report)}


def _upsert_sql() -> str:
    from ..functions.sql import lower_strip_sql, strip_sql
    a, o = strip_sql("algoritmo"), lower_strip_sql("operacao")
    p, c = strip_sql("Provedor"), strip_sql("processador")
    return f"""
WITH na AS (SELECT DISTINCT {a} AS n FROM bench_raw WHERE {a} IS NOT NULL AND {a} <> ''
            EXCEPT SELECT {strip_sql('algorithm_name')} FROM dim_algorithm),
no AS (SELECT DISTINCT {o} AS n FROM bench_raw WHERE {o} IS NOT NULL AND {o} <> ''
       EXCEPT SELECT {lower_strip_sql('operation_name')} FROM dim_operation),
nh AS (SELECT DISTINCT {p} AS p, {c} AS c FROM bench_raw
       WHERE {p} IS NOT NULL AND {p} <> '' AND {c} IS NOT NULL AND {c} <> ''
       EXCEPT SELECT {strip_sql('provider')}, {strip_sql('cpu_model')} FROM dim_hardware)
SELECT 'algorithm' AS dimension, sk_algorithm AS sk, algorithm_name AS name_1, NULL::VARCHAR AS name_2,
       false AS is_new FROM dim_algorithm
UNION ALL SELECT 'algorithm', CAST((SELECT max(sk_algorithm) FROM dim_algorithm) + row_number() OVER (ORDER BY n)
                                   AS INTEGER), n, NULL, true FROM na
UNION ALL SELECT 'operation', sk_operation, operation_name, NULL, false FROM dim_operation
UNION ALL SELECT 'operation', CAST((SELECT max(sk_operation) FROM dim_operation) + row_number() OVER (ORDER BY n)
                                   AS INTEGER), n, NULL, true FROM no
UNION ALL SELECT 'hardware', sk_hardware, provider, cpu_model, false FROM dim_hardware
UNION ALL SELECT 'hardware', CAST((SELECT max(sk_hardware) FROM dim_hardware) + row_number() OVER (ORDER BY p, c)
                                  AS INTEGER), p, c, true FROM nh
"""


UPSERT_DIMENSIONS_SQL = _upsert_sql()
