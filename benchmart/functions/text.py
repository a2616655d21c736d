"""Text cleaning and lenient number parsing as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping text: ASCII white space, the
# information separators and the Unicode space characters (what ``str.strip`` removes).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def lower_strip(c: Column | str) -> Column:
    return F.lower(strip(c))


def to_num(c: Column | str) -> Column:
    """Parse text as a double; anything that is not a plain decimal number becomes NULL.

    Rejects decimal commas, ``NaN``, suffixes such as ``1.5d`` and empty text; never 0.
    Numeric input is passed through, with NaN turned into NULL.
    """
    text = strip(col_of(c).cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))
