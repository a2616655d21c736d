"""The classifiers and cleaners of this package as DuckDB SQL text.

They render the same rule lists as the Spark expressions, so reference queries written
in SQL state the same semantics independently of the DataFrame plans.
"""

from __future__ import annotations

from . import categories as C
from .text import WHITESPACE


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _ws_literal() -> str:
    parts = []
    for ch in WHITESPACE:
        parts.append(f"chr({ord(ch)})")
    return " || ".join(parts)


def strip_sql(e: str) -> str:
    return f"trim({e}, {_ws_literal()})"


def lower_strip_sql(e: str) -> str:
    return f"lower({strip_sql(e)})"


def to_num_sql(e: str) -> str:
    s = strip_sql(f"CAST({e} AS VARCHAR)")
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
            f" THEN TRY_CAST({s} AS DOUBLE) END)")


def _contains_any_sql(v: str, needles) -> str:
    return "(" + " OR ".join(f"contains({v}, {quote(n)})" for n in needles) + ")"


def classify_sql(e: str, rules, default: str, null_text: str | None = None) -> str:
    v = f"lower({e})" if null_text is None else f"coalesce(lower({e}), {quote(null_text)})"
    whens = " ".join(f"WHEN {_contains_any_sql(v, needles)} THEN {quote(label)}" for label, needles in rules)
    return f"(CASE {whens} ELSE {quote(default)} END)"


def infer_crypto_type_sql(e: str) -> str:
    return classify_sql(e, C.CRYPTO_TYPE_RULES, "classic", null_text="none")


def ranking_category_sql(e: str) -> str:
    return classify_sql(e, C.RANKING_RULES, "classic")


def tradeoff_category_sql(e: str) -> str:
    return classify_sql(e, C.TRADEOFF_RULES, "classic")


def infer_environment_type_sql(e: str) -> str:
    return classify_sql(e, C.ENVIRONMENT_RULES, "cloud")


def normalize_category_sql(e: str) -> str:
    v = lower_strip_sql(e)
    whens = []
    for canon in ("classic", "pqc", "hybrid"):
        spellings = ", ".join(quote(k) for k, t in C.CATEGORY_SYNONYMS.items() if t == canon)
        whens.append(f"WHEN {v} IN ({spellings}) THEN {quote(canon)}")
    return f"(CASE WHEN {v} IS NULL OR {v} = '' THEN 'na' {' '.join(whens)} ELSE {v} END)"


def security_ordinal_sql(e: str, mapping=None) -> str:
    mapping = mapping or C.SECURITY_ORDINAL
    whens = " ".join(f"WHEN {e} = {quote(k)} THEN {v}" for k, v in mapping.items())
    return f"CAST((CASE {whens} END) AS INTEGER)"


def key_size_weight_sql(e: str) -> str:
    k = f"CAST({e} AS DOUBLE)"
    return f"(CASE WHEN {k} IS NULL THEN 8.0 WHEN {k} <= 0 THEN 10.0 ELSE least(greatest({k} / 4.0, 8.0), 60.0) END)"


def functional_operation_sql(e: str) -> str:
    whens = " ".join(f"WHEN {e} = {quote(k)} THEN {quote(v)}" for k, v in C.FUNCTIONAL_OPERATIONS.items())
    return f"(CASE {whens} ELSE {e} END)"


def contains_any_ci_sql(e: str, markers) -> str:
    return "coalesce(" + _contains_any_sql(f"lower({e})", [m.lower() for m in markers]) + ", false)"
