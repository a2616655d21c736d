"""Raw measurement rows to flat and fact columns: headers, inference, numbers, completeness."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.categories import infer_crypto_type, infer_environment_type
from ..functions.sql import infer_crypto_type_sql, infer_environment_type_sql, lower_strip_sql, to_num_sql
from ..functions.text import lower_strip, nan_to_null, to_num
from ..schemas import FLAT_NUMERIC
from ..session import BROADCAST_MAX_ROWS, checkpoint
from ..sources.workbooks import SCAN_RAW_WORKBOOKS_SQL

LINEAGE = ["source_file", "row_index"]

# Flat column -> normalised raw header spellings, the first present wins; and the value
# used when no spelling is present.
FLAT_ALIASES: list[tuple[str, list[str], str | None]] = [
    ("library", ["algoritmo", "algorithm", "library"], "unknown"),
    ("crypto_type", ["crypto_type", "tipo_cripto", "categoria"], None),
    ("security_level", ["security_level", "nivel_seguranca", "nivel_nist"], None),
    ("operation", ["operacao", "operation"], "unknown"),
    ("environment", ["provedor", "provider", "environment"], "unknown"),
    ("environment_type", ["environment_type", "tipo_ambiente", "ambiente_tipo"], None),
    ("processor", ["processador", "cpu_model", "processor"], "unknown"),
    ("ram_gb", ["ram_gb", "ram", "memoria_gb"], None),
    ("operating_system", ["os", "operating_system", "sistema_operacional"], "unknown"),
    ("vcpu", ["vcpu", "vcpus", "cpu"], None),
    ("response_ms", ["latencia_ms", "latency_ms", "execution_time_ms", "response_ms"], None),
    ("payload_kb", ["payload_kb", "payload"], None),
    ("key_size_bytes", ["tamanho_chave_bytes", "key_size_bytes", "key_size"], None),
    ("iterations", ["iteracoes", "iterations"], None),
    ("vs_classic_pct", ["vs_classico_pct", "vt_classico_pct", "vs_classic_pct"], None),
    ("hybrid_overhead_pct", ["overhead_hibrido_pct", "hybrid_overhead_pct"], None),
]
CANONICAL_COLUMNS = LINEAGE + [name for name, _, _ in FLAT_ALIASES]

# Raw header -> (fact column, fact type) of the warehouse load; headers must match exactly.
FACT_MEASURES = [
    ("payload_kb", "payload_kb", "decimal(6,2)"),
    ("tamanho_chave_bytes", "key_size_bytes", "int"),
    ("latencia_ms", "latencia_ms", "double"),
    ("iteracoes", "iterations", "int"),
    ("vs_classico_pct", "vt_classico_pct", "float"),
    ("overhead_hibrido_pct", "overhead_hibrido_pct", "float"),
]
# Parts of a file when the flags of its columns are joined to its rows without a broadcast.
SPLITS = 32
FLOAT_MAX = 3.4028234663852886e38
INT_MIN, INT_MAX = -2 ** 31, 2 ** 31 - 1


def normalize_header(name: str) -> str:
    """Lower-case; runs outside a-z0-9 become '_'; no leading or trailing '_' (no accent folding)."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def alias_sources(columns: list[str]) -> list[str]:
    """The raw headers that :func:`canonicalize_raw` reads from a sheet with these headers."""
    by_norm: dict[str, str] = {}
    for c in columns:
        if c not in LINEAGE:
            by_norm[normalize_header(c)] = c
    used = []
    for _, aliases, _ in FLAT_ALIASES:
        src = next((by_norm[a] for a in aliases if a in by_norm), None)
        if src is not None and src not in used:
            used.append(src)
    return used


def canonicalize_raw(rows: DataFrame) -> DataFrame:
    """Map raw headers to flat names through the alias lists; cell text is unchanged.

    When two headers normalise alike, the later one wins. Absent columns get their
    default text ('unknown') or NULL; NULL cells stay NULL. Resolved on the schema, so
    this is a single projection.
    """
    by_norm: dict[str, str] = {}
    for c in rows.columns:
        if c in LINEAGE:
            continue
        by_norm[normalize_header(c)] = c
    cols = [F.col(c) for c in LINEAGE if c in rows.columns]
    for name, aliases, default in FLAT_ALIASES:
        src = next((by_norm[a] for a in aliases if a in by_norm), None)
        if src is not None:
            cols.append(F.col(f"`{src}`").cast("string").alias(name))
        else:
            cols.append(F.lit(default).cast("string").alias(name))
    return rows.select(*cols)


def infer_missing_columns(canonical: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Infer crypto_type and environment_type for files that lack the column entirely.

    The whole-column test is one partial aggregate per file. Its result, a row per file, is
    broadcast if it is small. Otherwise every file is split into ``SPLITS`` parts for the join, so
    that a huge file never ends up in one task. Rows of files with any value keep theirs
    exactly, NULLs included.
    """
    flags = checkpoint(canonical.groupBy(file_column).agg(
        (F.count("crypto_type") == 0).alias("_no_crypto"),
        (F.count("environment_type") == 0).alias("_no_env")))
    if flags.count() <= BROADCAST_MAX_ROWS:
        j = canonical.join(F.broadcast(flags), file_column, "left")
    else:
        part = F.pmod(F.xxhash64("library", "response_ms", "payload_kb"), F.lit(SPLITS)).cast("int")
        parts = flags.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
        j = canonical.withColumn("_part", part).join(parts, [file_column, "_part"], "left").drop("_part")
    return j.withColumns({
        "crypto_type": F.when(F.col("_no_crypto"), infer_crypto_type("library")).otherwise(F.col("crypto_type")),
        "environment_type": F.when(F.col("_no_env"), infer_environment_type("environment"))
        .otherwise(F.col("environment_type")),
    }).drop("_no_crypto", "_no_env")


def normalize_flat(df: DataFrame) -> DataFrame:
    """Numbers from text (bad text becomes NULL, never 0); crypto_type stripped and lower-cased.

    Columns that are already numeric are only widened to double, with NaN as NULL.
    """
    present = {}
    for c in FLAT_NUMERIC:
        if c not in df.columns:
            continue
        if isinstance(df.schema[c].dataType, T.NumericType):
            present[c] = nan_to_null(F.col(c).cast("double"))
        else:
            present[c] = to_num(c)
    if "crypto_type" in df.columns:
        present["crypto_type"] = lower_strip("crypto_type")
    return df.withColumns(present)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows whose library or operation is NULL; empty text counts as present."""
    return df.dropna(subset=[c for c in ("library", "operation") if c in df.columns])


def _fits(x, sql_type: str):
    if sql_type == "decimal(6,2)":
        r = F.round(x, 2)
        return F.when(F.abs(r) < 10000, r.try_cast("decimal(6,2)"))
    if sql_type == "int":
        return F.when((x > INT_MIN - 1) & (x < INT_MAX + 1), x.try_cast("int"))
    if sql_type == "float":
        return F.when(F.abs(x) <= FLOAT_MAX, x.cast("float"))
    return x


def measure_columns(raw: DataFrame, parse: Callable[[str], Column] = to_num):
    """(fact column, parsed double, typed value) for the six measures of the load.

    ``parse`` is ``F.col`` for columns that :func:`to_num` has parsed already.
    """
    out = []
    for header, fact_col, sql_type in FACT_MEASURES:
        parsed = parse(header) if header in raw.columns else F.lit(None).cast("double")
        out.append((fact_col, parsed, _fits(parsed, sql_type)))
    return out


def fact_measures(raw: DataFrame) -> DataFrame:
    """The six measures coerced to the fact types; bad or out-of-range values become NULL.

    Integers are parsed as numbers and truncated toward zero; payload is rounded half-up
    to two decimals and must stay below 10000 in magnitude.
    """
    return raw.select(*LINEAGE, *[typed.alias(name) for name, _, typed in measure_columns(raw)])


# ---- reference SQL -------------------------------------------------------------------

CANONICAL_SELECT_SQL = """
SELECT source_file, row_index, algoritmo AS library, tipo_cripto AS crypto_type, nivel_seguranca AS security_level,
       operacao AS operation, Provedor AS environment, tipo_ambiente AS environment_type, processador AS processor,
       ram_gb, sistema_operacional AS operating_system, vcpu, latencia_ms AS response_ms, payload_kb,
       tamanho_chave_bytes AS key_size_bytes, iteracoes AS iterations, vs_classico_pct AS vs_classic_pct,
       overhead_hibrido_pct AS hybrid_overhead_pct
FROM scan
"""
INFERRED_SELECT_SQL = f"""
SELECT c.* REPLACE (
         CASE WHEN f.no_crypto THEN {infer_crypto_type_sql('c.library')} ELSE c.crypto_type END AS crypto_type,
         CASE WHEN f.no_env THEN {infer_environment_type_sql('c.environment')} ELSE c.environment_type END
           AS environment_type)
FROM canonical c JOIN (SELECT source_file, count(crypto_type) = 0 AS no_crypto,
                              count(environment_type) = 0 AS no_env
                       FROM canonical GROUP BY source_file) f ON c.source_file = f.source_file
"""
NUMERIC_FLAT = ["response_ms", "payload_kb", "key_size_bytes", "iterations", "vs_classic_pct",
                "hybrid_overhead_pct", "ram_gb", "vcpu"]
NORMALIZED_SELECT_SQL = ("SELECT * REPLACE (" + f"{lower_strip_sql('crypto_type')} AS crypto_type, "
                         + ", ".join(f"{to_num_sql(c)} AS {c}" for c in NUMERIC_FLAT) + ") FROM inferred")


def raw_stages_sql(body: str) -> str:
    """CTEs scan, canonical, inferred and normalized, then ``body``."""
    return (f"WITH scan AS ({SCAN_RAW_WORKBOOKS_SQL}),\ncanonical AS ({CANONICAL_SELECT_SQL}),\n"
            f"inferred AS ({INFERRED_SELECT_SQL}),\nnormalized AS ({NORMALIZED_SELECT_SQL})\n{body}")


CANONICALIZE_RAW_SQL = raw_stages_sql("SELECT * FROM canonical")
INFER_MISSING_COLUMNS_SQL = raw_stages_sql("SELECT source_file, row_index, crypto_type, environment_type FROM inferred")
NORMALIZE_FLAT_SQL = raw_stages_sql(
    "SELECT source_file, row_index, crypto_type, " + ", ".join(NUMERIC_FLAT) + " FROM normalized")
DROP_INCOMPLETE_SQL = raw_stages_sql(
    "SELECT source_file, row_index, library, operation FROM canonical WHERE library IS NOT NULL AND operation IS NOT NULL")


def fact_measures_select_sql(src: str = "scan") -> str:
    def num(h):
        return to_num_sql(h)
    pay = f"round({num('payload_kb')}, 2)"

    def integer(h):
        x = num(h)
        return f"CASE WHEN {x} > -2147483649 AND {x} < 2147483648 THEN CAST(trunc({x}) AS INTEGER) END"

    def flt(h):
        x = num(h)
        return f"CASE WHEN abs({x}) <= 3.4028234663852886e38 THEN CAST({x} AS FLOAT) END"
    return f"""
SELECT source_file, row_index,
       CASE WHEN abs({pay}) < 10000 THEN CAST({pay} AS DECIMAL(6,2)) END AS payload_kb,
       {integer('tamanho_chave_bytes')} AS key_size_bytes, {num('latencia_ms')} AS latencia_ms,
       {integer('iteracoes')} AS iterations, {flt('vs_classico_pct')} AS vt_classico_pct,
       {flt('overhead_hibrido_pct')} AS overhead_hibrido_pct,
       ({num('payload_kb')} IS NOT NULL AND NOT abs({pay}) < 10000)
       OR ({num('tamanho_chave_bytes')} IS NOT NULL AND NOT ({num('tamanho_chave_bytes')} > -2147483649
                                                               AND {num('tamanho_chave_bytes')} < 2147483648))
       OR ({num('iteracoes')} IS NOT NULL AND NOT ({num('iteracoes')} > -2147483649 AND {num('iteracoes')} < 2147483648))
       OR ({num('vs_classico_pct')} IS NOT NULL AND NOT abs({num('vs_classico_pct')}) <= 3.4028234663852886e38)
       OR ({num('overhead_hibrido_pct')} IS NOT NULL
           AND NOT abs({num('overhead_hibrido_pct')}) <= 3.4028234663852886e38) AS out_of_range
FROM {src}
"""


FACT_MEASURES_SQL = f"""
WITH scan AS ({SCAN_RAW_WORKBOOKS_SQL}), m AS ({fact_measures_select_sql()})
SELECT source_file, row_index, payload_kb, key_size_bytes, latencia_ms, iterations, vt_classico_pct,
       overhead_hibrido_pct FROM m
"""
