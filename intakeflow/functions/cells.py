"""Column expressions over raw text cells.

All of these are built-in Spark expressions, so they stay inside whole-stage
codegen. Raw cells arrive as strings; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..presets import clinical

# White space as Python's str.strip() sees it: ASCII blanks and controls, the
# Unicode space separators, and the line and paragraph separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")

# A decimal number with optional sign and optional fraction; group 1 is the integer part.
DECIMAL_RE = "^([+-]?[0-9]+)(\\.[0-9]*)?$"


def strip_ws(c: Column) -> Column:
    """Trim white space (including tabs and non-breaking spaces) from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_missing(c: Column) -> Column:
    """Missing for validation: null, empty, or one of the exact missing tokens."""
    return c.isNull() | (c == "") | c.isin(*clinical.MISSING_TOKENS)


def is_null_like(c: Column) -> Column:
    """Null-like for model coercion: null, or after trimming empty/nan/none/null/<na>."""
    return c.isNull() | F.lower(strip_ws(c)).isin(*clinical.NULL_LIKE_TOKENS)


def is_decimal(c: Column) -> Column:
    """True when the trimmed cell is a decimal number with optional sign and fraction."""
    return F.coalesce(strip_ws(c).rlike(DECIMAL_RE), F.lit(False))


def integer_part(c: Column) -> Column:
    """Integer part of a decimal cell as text (truncation toward zero), else null.

    One regex evaluation: the integer group is non-empty exactly when the
    trimmed cell is a decimal number.
    """
    part = F.regexp_extract(strip_ws(c), DECIMAL_RE, 1)
    return F.when(part != "", part)


def truncated_double(c: Column) -> Column:
    """The cell truncated toward zero, as a double (exact for any integer part)."""
    return integer_part(c).cast("double")


def truncated_int(c: Column) -> Column:
    """The cell truncated toward zero as an int; null when missing, not a number or out of range."""
    d = truncated_double(c)
    return F.when((d >= -2147483648.0) & (d <= 2147483647.0), d.cast("int"))


def hour_utc(ts: Column) -> Column:
    """Hour of day of a timestamp, in the session time zone (jobs pin it to UTC)."""
    return F.hour(ts)
