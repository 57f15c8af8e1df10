"""Column expressions that read the identifiers of the raw exports.

Artist ids arrive as free text ('2510', '2510.0', ' 2510 ', 'NaN', 'unknown'),
and so do notification ids in CSV exports.
Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (space, tab, line breaks, form feed).
_EDGE_WHITESPACE = r"^\s+|\s+$"

# A number with an exponent ('1e3', '2.51E+3').
_EXPONENT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"

# A number in plain decimal notation: optional sign, digits, optional
# fractional part ('2510', '-3', '2510.0', '2510.', '.0').
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip_whitespace(c: Column | str) -> Column:
    """Remove white space around a text value (Spark's trim only drops spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def parse_id(c: Column | str) -> Column:
    """Read id text as a 64-bit id, or null when the text is not valid.

    Valid text, once trimmed, is a finite decimal number whose value is whole
    and fits in 64 bits: '2510', '2510.0', ' 2510 ' and '2.51e3' all read as 2510.
    Null, empty, 'NaN', 'unknown', '2510.5' and any other text read as null.
    """
    t = strip_whitespace(c)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    whole = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    fraction = F.regexp_extract(t, r"\.([0-9]*)$", 1)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    value = F.concat(sign, digits).try_cast("bigint")
    ok = t.rlike(_DECIMAL_TEXT) & fraction.rlike("^0*$")
    exact = t.try_cast("decimal(38,18)")
    # A tiny fraction rounds to a whole decimal, but not as a double.
    scaled = F.when((exact == F.floor(exact)) & (exact.cast("double") == t.try_cast("double")), exact.try_cast("bigint"))
    return F.when(ok, value).when(t.rlike(_EXPONENT_TEXT), scaled)


def artist_text_is_valid(c: Column | str) -> Column:
    """True when the artist text parses to an id, false otherwise (also for null)."""
    return F.coalesce(parse_id(c).isNotNull(), F.lit(False))


def normalized_user_id(c: Column | str) -> Column:
    """User id trimmed of surrounding white space and lower-cased, for near matches."""
    return F.lower(strip_whitespace(c))
