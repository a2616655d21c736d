"""Display labels: Brazilian-style numbers and plain two-decimal latencies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

MISSING_LABEL = "--"


def brazilian_number(c: Column | str, decimals: int) -> Column:
    """Correctly rounded, '.' grouping thousands and ',' as decimal mark."""
    return F.translate(F.format_number(col_of(c).cast("double"), decimals), ",.", ".,")


def human_ms(c: Column | str) -> Column:
    return F.coalesce(F.concat(brazilian_number(c, 3), F.lit(" ms")), F.lit(MISSING_LABEL))


def human_pct(c: Column | str) -> Column:
    return F.coalesce(F.concat(brazilian_number(c, 1), F.lit("%")), F.lit(MISSING_LABEL))


def human_n(c: Column | str, suffix: str = "") -> Column:
    return F.coalesce(F.concat(brazilian_number(c, 0), F.lit(suffix)), F.lit(MISSING_LABEL))


def plain_ms_label(c: Column | str, zero_is_missing: bool = False) -> Column:
    """Two decimals, '.' decimal point, no grouping, then ' ms'; '--' when missing."""
    v = col_of(c).cast("double")
    label = F.concat(F.regexp_replace(F.format_number(v, 2), ",", ""), F.lit(" ms"))
    missing = v.isNull() | (v == 0) if zero_is_missing else v.isNull()
    return F.when(missing, F.lit(MISSING_LABEL)).otherwise(label)
