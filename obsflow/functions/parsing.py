"""Text parsing as column expressions: ISO dates, plain decimals, CSV lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE_TYPE = T.DecimalType(5, 2)
# Null tokens of staged observation files: a dot, an empty field, NULL and NONE.
NULL_TOKENS = (".", "", "NULL", "NONE")
# A plain decimal: optional sign, digits with an optional fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Splits on commas that are outside double quotes.  Possessive quantifiers never step back,
# so a line with any number of quotes needs no recursion.
CSV_SPLIT_PATTERN = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
MAX_ABS_VALUE = "999.99"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(s) -> Column:
    """A ``yyyy-MM-dd`` calendar date, or NULL for anything else (``2024-02-30`` too)."""
    s = _col(s)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def parse_value(s, null_tokens: Sequence[str] = NULL_TOKENS) -> tuple[Column, Column]:
    """Parse a value token.  Returns ``(value, ok)``: the DECIMAL(5,2) value, rounded
    half up to two places (NULL for a null token), and whether the token is valid.  A
    token is valid when, trimmed, it is a null token or a plain decimal whose rounded
    value lies within +-999.99."""
    t = F.trim(_col(s))
    is_null_token = t.isin(*null_tokens)
    exact = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(T.DecimalType(38, 18)))
    rounded = F.round(exact, 2)
    in_range = F.abs(rounded) <= F.lit(MAX_ABS_VALUE).cast(T.DecimalType(5, 2))
    ok = is_null_token | F.coalesce(in_range, F.lit(False))
    value = F.when(~is_null_token & ok, rounded.cast(VALUE_TYPE))
    return value, ok


def strip_bom(s) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(_col(s), "^\\uFEFF", "")


def split_csv_fields(line) -> Column:
    """Fields of one CSV line, split on commas outside double quotes (quotes kept)."""
    return F.split(_col(line), CSV_SPLIT_PATTERN, -1)


def unquote(field) -> Column:
    """Remove enclosing double quotes and undo doubled quotes."""
    inner = F.regexp_replace(_col(field), r'^"(.*)"$', "$1")
    return F.regexp_replace(inner, '""', '"')
