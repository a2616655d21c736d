"""Row filters of the dashboard: membership, category, latency range, presets, detail tables.

A :class:`Selection` is turned into one predicate; empty lists add nothing, so Catalyst
sees only real conditions and pushes them to the scans (dimension columns to the
dimension side of the broadcast joins, latency to the fact scan).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.categories import contains_any_ci, normalize_category
from ..functions.sql import contains_any_ci_sql, normalize_category_sql, quote
from .flatten import with_flat

MS = "response_ms"
DEFAULT_RANGE = (0.0, 1000.0)
DEFAULT_MARKERS = ["ML-KEM", "ML-DSA", "SLH-DSA", "ECDSA", "RSA"]
PAGE_SIZE = 10


def as_values(values) -> list:
    """Normalise a filter argument: NULL, empty list or empty string mean no values."""
    if values is None:
        return []
    if isinstance(values, str):
        return [] if values == "" else [values]
    if isinstance(values, (int, float)):
        return [values]
    return [v for v in values]


def as_range(value) -> tuple[float, float]:
    """A saved range: two items parsed as numbers, else the default (0, 1000)."""
    if value is None or isinstance(value, (str, bytes)) or len(value) != 2:
        return DEFAULT_RANGE
    try:
        return float(value[0]), float(value[1])
    except (TypeError, ValueError):
        return DEFAULT_RANGE


def membership(df: DataFrame, column: str, values) -> Column | None:
    """``column IN values`` or None when there is nothing to test.

    Numeric columns compare as doubles; text columns compare case-sensitively with the
    values turned into text. The literals are cast, never the column, to keep pushdown.
    """
    vals = as_values(values)
    if not vals or column not in df.columns:
        return None
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.NumericType):
        nums = []
        for v in vals:
            try:
                nums.append(float(v))
            except (TypeError, ValueError):
                continue
        return F.col(column).cast("double").isin(nums) if nums else F.lit(False)
    return F.col(column).isin([str(v) for v in vals])


def filter_in(df: DataFrame, column: str, values) -> DataFrame:
    cond = membership(df, column, values)
    return df if cond is None else df.where(cond)


def category_condition(values, column: str = "crypto_type") -> Column | None:
    vals = as_values(values)
    if not vals:
        return None
    wanted = sorted({_normalize_category_text(str(v)) for v in vals})
    return normalize_category(column).isin(wanted)


def _normalize_category_text(v: str) -> str:
    from ..functions.categories import CATEGORY_SYNONYMS
    from ..functions.text import WHITESPACE
    t = v.strip(WHITESPACE).lower()
    if t == "":
        return "na"
    return CATEGORY_SYNONYMS.get(t, t)


def filter_crypto_type(df: DataFrame, values) -> DataFrame:
    """Rows whose normalised category is among the normalised requested ones."""
    cond = category_condition(values)
    out = df if cond is None else df.where(cond)
    return out.withColumn("crypto_type", normalize_category("crypto_type"))


def range_condition(latency_range) -> Column | None:
    if latency_range is None:
        return None
    lo, hi = latency_range
    return F.col(MS).between(float(lo), float(hi))


def filter_latency_range(df: DataFrame, latency_range) -> DataFrame:
    """Inclusive range; NULL latency is dropped when a range is given, lo > hi keeps nothing."""
    cond = range_condition(latency_range)
    return df if cond is None else df.where(cond)


@dataclass(frozen=True)
class Selection:
    """A dashboard selection: seven value lists and an optional inclusive latency range."""

    environments: tuple = ()
    libraries: tuple = ()
    operations: tuple = ()
    environment_types: tuple = ()
    processors: tuple = ()
    operating_systems: tuple = ()
    crypto_types: tuple = ()
    latency_range: tuple | None = field(default=None)

    @staticmethod
    def of(environments=None, libraries=None, operations=None, environment_types=None,
           processors=None, operating_systems=None, crypto_types=None, latency_range=None) -> "Selection":
        return Selection(tuple(as_values(environments)), tuple(as_values(libraries)),
                         tuple(as_values(operations)), tuple(as_values(environment_types)),
                         tuple(as_values(processors)), tuple(as_values(operating_systems)),
                         tuple(as_values(crypto_types)),
                         None if latency_range is None else tuple(float(x) for x in latency_range))

    def columns(self) -> list[tuple[str, tuple]]:
        return [("environment", self.environments), ("library", self.libraries),
                ("operation", self.operations), ("environment_type", self.environment_types),
                ("processor", self.processors), ("operating_system", self.operating_systems)]

    def predicate(self, df: DataFrame) -> Column | None:
        conds = [membership(df, c, v) for c, v in self.columns()]
        conds.append(category_condition(self.crypto_types))
        conds.append(range_condition(self.latency_range))
        out = None
        for c in conds:
            if c is not None:
                out = c if out is None else (out & c)
        return out


PAYMENTS = Selection.of(libraries=["ML-KEM-512"], operations=["encap", "decap", "keygen"])
CONTRACTS = Selection.of(libraries=["ML-DSA-44", "ML-DSA-65", "ML-DSA-87"],
                         operations=["sign", "verify", "keygen"])
CLEAR = Selection()


def apply_filters(df: DataFrame, selection: Selection) -> DataFrame:
    """AND of all conditions of the selection; ``crypto_type`` comes out normalised."""
    cond = selection.predicate(df)
    out = df if cond is None else df.where(cond)
    return out.withColumn("crypto_type", normalize_category("crypto_type"))


APPLY_FILTERS_COLUMNS = ["row_order", "library", "operation", "environment", "environment_type",
                         "processor", "operating_system", "crypto_type", MS]


def filter_contains_any(df: DataFrame, column: str = "library",
                        markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """Rows whose text contains any marker, ignoring case; markers are literal text."""
    return df.where(contains_any_ci(column, markers))


def preset_payments(df: DataFrame) -> DataFrame:
    return df.where(PAYMENTS.predicate(df))


def preset_contracts(df: DataFrame) -> DataFrame:
    return df.where(CONTRACTS.predicate(df))


# Detail tables: (predicate, columns) over the flat table.
def _detail_condition(section: str) -> Column | None:
    op = F.col("operation")
    return {
        "kem": F.lower(op) == "encap",
        "security": F.col("security_level").isNotNull(),
        "signature": op.isin("sign", "verify"),
        "cloud": F.coalesce(F.lower("environment").contains("cloud"), F.lit(False)),
        "local": F.coalesce(F.lower("environment").contains("local"), F.lit(False)),
        "rsa_mlkem": contains_any_ci("library", ["RSA", "ML-KEM"]),
    }.get(section)


DETAIL_COLUMNS = {
    "kem": ["row_order", "library", "operation", MS, "security_level", "environment"],
    "security": ["row_order", "library", "security_level", MS, "key_size_bytes", "environment"],
    "signature": ["row_order", "library", "operation", MS, "security_level", "environment"],
    "cloud": ["row_order", "library", "operation", MS, "environment"],
    "local": ["row_order", "library", "operation", MS, "environment"],
    "rsa_mlkem": ["row_order", "library", "operation", MS, "security_level", "environment"],
}


def detail_table(df: DataFrame, section: str) -> DataFrame:
    """A detail table; absent columns are skipped and an unknown section returns everything."""
    cond = _detail_condition(section)
    if cond is None:
        return df
    cols = [c for c in DETAIL_COLUMNS[section] if c in df.columns]
    return df.where(cond).select(*cols)


def detail_page(detail: DataFrame, page: int = 1, sort_column: str = MS, ascending: bool = True,
                page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of a detail table: sorted (NULLs last), ties by ``row_order``; 1-based positions.

    ``orderBy`` + ``offset`` + ``limit`` plans as a top-k (no full sort of the table).
    """
    key = F.col(sort_column).asc_nulls_last() if ascending else F.col(sort_column).desc_nulls_last()
    start = (max(int(page), 1) - 1) * page_size
    rows = detail.orderBy(key, F.col("row_order").asc()).offset(start).limit(page_size)
    w = Window.orderBy(key, F.col("row_order").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("position"), *detail.columns)


# ---- reference SQL -------------------------------------------------------------------

def _detail_sql(section: str) -> str:
    where = {
        "kem": "lower(operation) = 'encap'",
        "security": "security_level IS NOT NULL",
        "signature": "operation IN ('sign', 'verify')",
        "cloud": "coalesce(contains(lower(environment), 'cloud'), false)",
        "local": "coalesce(contains(lower(environment), 'local'), false)",
        "rsa_mlkem": contains_any_ci_sql("library", ["RSA", "ML-KEM"]),
    }[section]
    return with_flat(f"SELECT {', '.join(DETAIL_COLUMNS[section])} FROM flat WHERE {where}")


DETAIL_KEM_SQL = _detail_sql("kem")
DETAIL_SECURITY_SQL = _detail_sql("security")
DETAIL_SIGNATURE_SQL = _detail_sql("signature")
DETAIL_CLOUD_SQL = _detail_sql("cloud")
DETAIL_LOCAL_SQL = _detail_sql("local")
DETAIL_RSA_MLKEM_SQL = _detail_sql("rsa_mlkem")

PRESET_PAYMENTS_SQL = with_flat("""
SELECT row_order, library, operation, response_ms FROM flat
WHERE library = 'ML-KEM-512' AND operation IN ('encap', 'decap', 'keygen')
""")
PRESET_CONTRACTS_SQL = with_flat("""
SELECT row_order, library, operation, response_ms FROM flat
WHERE library IN ('ML-DSA-44', 'ML-DSA-65', 'ML-DSA-87') AND operation IN ('sign', 'verify', 'keygen')
""")
FILTER_CONTAINS_ANY_SQL = with_flat(f"""
SELECT row_order, library AS value FROM flat WHERE {contains_any_ci_sql('library', DEFAULT_MARKERS)}
""")
FILTER_ENV_TYPE_CLOUD_SQL = with_flat("""
SELECT row_order, library, environment, environment_type, response_ms FROM flat
WHERE lower(environment_type) = 'cloud'
""")


def in_list_sql(values: Iterable[str]) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def apply_filters_sql(selection: Selection) -> str:
    return with_flat(apply_filters_body_sql(selection))


def apply_filters_body_sql(selection: Selection, extra_columns: str = "") -> str:
    """SELECT of the filtered flat rows (over CTE ``flat``)."""
    conds = []
    for c, vals in selection.columns():
        if vals:
            conds.append(f"{c} IN {in_list_sql(str(v) for v in vals)}")
    if selection.crypto_types:
        wanted = sorted({_normalize_category_text(str(v)) for v in selection.crypto_types})
        conds.append(f"{normalize_category_sql('crypto_type')} IN {in_list_sql(wanted)}")
    if selection.latency_range is not None:
        lo, hi = selection.latency_range
        conds.append(f"response_ms BETWEEN {float(lo)!r} AND {float(hi)!r}")
    where = " AND ".join(conds) if conds else "true"
    cols = ", ".join(c if c != "crypto_type" else f"{normalize_category_sql('crypto_type')} AS crypto_type"
                     for c in APPLY_FILTERS_COLUMNS)
    return f"SELECT {extra_columns}{cols} FROM flat WHERE {where}"
