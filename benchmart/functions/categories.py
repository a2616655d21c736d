"""Classifiers over algorithm, provider, category and level labels.

Each rule list is plain data, tested in the order given, so the three algorithm
classifiers (canonical, ranking colour and trade-off) share one builder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, lower_strip

# Free-text category spellings and the canonical category they mean.
CATEGORY_SYNONYMS = {
    "classic": "classic", "classico": "classic",
    "pqc": "pqc", "post-quantum": "pqc", "pos-quantico": "pqc", "post_quantum": "pqc",
    "hybrid": "hybrid", "hibrido": "hybrid",
}

# (category, substrings of the lower-cased algorithm name) in test order.
CRYPTO_TYPE_RULES = [
    ("hybrid", ["hybrid", "+"]),
    ("pqc", ["ml-kem", "ml-dsa", "slh-dsa", "sphincs", "pqc"]),
]
RANKING_RULES = [
    ("hybrid", ["+"]),
    ("pqc", ["kem", "ml-dsa", "slh-dsa", "sphincs"]),
]
TRADEOFF_RULES = [
    ("pqc", ["ml", "kem", "slh"]),
    ("hybrid", ["+"]),
]
ENVIRONMENT_RULES = [
    ("local", ["local"]),
    ("vps", ["vps", "hostinger"]),
]

# Family markers, case-sensitive, in test order; the last pair maps ECDSA and P256 to ECDSA.
FAMILY_MARKERS = ["ML-KEM", "ML-DSA", "SLH-DSA", "RSA"]
ECDSA_MARKERS = ["ECDSA", "P256"]

# Security level label -> position on the NIST scale (exact text).
SECURITY_ORDINAL = {"Clássico": 0, "L1": 1, "L2": 2, "L3": 3, "L5": 5}
# The same scale also accepting the unaccented spelling of the classical level.
SECURITY_ORDINAL_LENIENT = {**SECURITY_ORDINAL, "Classico": 0}

# Operations with a functional equivalent.
FUNCTIONAL_OPERATIONS = {"encrypt": "encap", "decrypt": "decap"}


def normalize_category(c: Column | str) -> Column:
    """Strip, lower-case and map category spellings to classic, pqc or hybrid; blank and NULL give na."""
    v = lower_strip(c)
    out = F.when(v.isNull() | (v == ""), F.lit("na"))
    for canon in ("classic", "pqc", "hybrid"):
        spellings = [k for k, t in CATEGORY_SYNONYMS.items() if t == canon]
        out = out.when(v.isin(spellings), F.lit(canon))
    return out.otherwise(v)


def _contains_any(c: Column, needles: Sequence[str]) -> Column:
    cond = None
    for n in needles:
        t = c.contains(n)
        cond = t if cond is None else (cond | t)
    return cond


def classify(c: Column | str, rules, default: str, null_text: str | None = None) -> Column:
    """First matching rule on the lower-cased text wins; else ``default``."""
    v = F.lower(col_of(c))
    if null_text is not None:
        v = F.coalesce(v, F.lit(null_text))
    out = None
    for label, needles in rules:
        cond = _contains_any(v, needles)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def infer_crypto_type(name: Column | str) -> Column:
    """Canonical three-way category of an algorithm name; NULL reads as 'none'."""
    return classify(name, CRYPTO_TYPE_RULES, "classic", null_text="none")


def ranking_category(name: Column | str) -> Column:
    """Colour category of the key-encapsulation ranking."""
    return classify(name, RANKING_RULES, "classic")


def tradeoff_category(name: Column | str) -> Column:
    """Category of the security-versus-speed panel (its own rule order)."""
    return classify(name, TRADEOFF_RULES, "classic")


def infer_environment_type(provider: Column | str) -> Column:
    """local, vps or cloud from a provider name; NULL is cloud."""
    return classify(provider, ENVIRONMENT_RULES, "cloud")


def extract_family(name: Column | str, category: Column | str) -> Column:
    """Family label from the algorithm name (case-sensitive) and its normalised category."""
    n = F.coalesce(col_of(name), F.lit("None"))
    cat = normalize_category(category)
    hybrid = (F.when(n.contains("ML-KEM"), F.lit("Hybrid-KEM"))
              .when(n.contains("ML-DSA"), F.lit("Hybrid-Sign"))
              .otherwise(F.lit("Hybrid")))
    plain = None
    for m in FAMILY_MARKERS:
        plain = F.when(n.contains(m), F.lit(m)) if plain is None else plain.when(n.contains(m), F.lit(m))
    plain = plain.when(_contains_any(n, ECDSA_MARKERS), F.lit("ECDSA")).otherwise(F.lit("Other"))
    return F.when(cat == "hybrid", hybrid).otherwise(plain)


def security_ordinal(level: Column | str, mapping: dict[str, int] | None = None) -> Column:
    """Exact label lookup; unknown labels and NULL give NULL."""
    mapping = mapping or SECURITY_ORDINAL
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_of(level)).cast("int")


def key_size_weight(key_bytes: Column | str) -> Column:
    """Marker size: 8 if missing, 10 if not positive, else bytes / 4 clamped to 8..60."""
    k = col_of(key_bytes).cast("double")
    return (F.when(k.isNull(), F.lit(8.0))
            .when(k <= 0, F.lit(10.0))
            .otherwise(F.least(F.greatest(k / 4.0, F.lit(8.0)), F.lit(60.0))))


def functional_operation(op: Column | str) -> Column:
    """encrypt -> encap, decrypt -> decap, anything else unchanged."""
    c = col_of(op)
    out = None
    for k, v in FUNCTIONAL_OPERATIONS.items():
        out = F.when(c == k, F.lit(v)) if out is None else out.when(c == k, F.lit(v))
    return out.otherwise(c)


def contains_any_ci(c: Column | str, markers: Sequence[str]) -> Column:
    """Case-insensitive literal substring test for any marker; NULL never matches."""
    v = F.lower(col_of(c))
    cond = _contains_any(v, [m.lower() for m in markers])
    return F.coalesce(cond, F.lit(False))
