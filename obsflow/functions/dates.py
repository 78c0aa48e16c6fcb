"""Calendar arithmetic as column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday used as the origin of weekday counting.
_MONDAY = "1970-01-05"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_lit(d) -> Column:
    """A DATE literal from a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(d, Column):
        return d
    if isinstance(d, (_dt.date, _dt.datetime)):
        d = d.strftime("%Y-%m-%d")
    return F.to_date(F.lit(d))


def as_timestamp_lit(t) -> Column:
    if isinstance(t, Column):
        return t
    if isinstance(t, _dt.datetime):
        t = t.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(t))


def week_start(d) -> Column:
    """Monday of the date's week (``DATE_TRUNC('WEEK', d)`` as a DATE)."""
    return F.trunc(_col(d), "week")


def month_abbrev(d) -> Column:
    """English three-letter month name: ``Jan`` .. ``Dec``."""
    return F.date_format(_col(d), "MMM")


def is_weekday(d) -> Column:
    """True Monday to Friday."""
    return F.dayofweek(_col(d)).between(2, 6)


def _weekdays_before(d) -> Column:
    n = F.datediff(_col(d), F.to_date(F.lit(_MONDAY)))
    return F.floor(n / 7).cast("long") * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5)).cast("long")


def date_arg(x) -> Column:
    """A column from a Column, a ``datetime.date``, ``yyyy-MM-dd`` text or a column name."""
    if isinstance(x, Column):
        return x
    if isinstance(x, (_dt.date, _dt.datetime)) or _looks_like_date(x):
        return as_date_lit(x)
    return F.col(x)


def count_weekdays(start, end) -> Column:
    """Number of Monday-to-Friday dates in ``[start, end)``, with no holiday list
    (``numpy.busday_count``).  0 when ``end <= start``."""
    count = _weekdays_before(date_arg(end)) - _weekdays_before(date_arg(start))
    return F.greatest(count, F.lit(0).cast("long"))


def _looks_like_date(x) -> bool:
    return isinstance(x, str) and len(x) == 10 and x[4] == "-" and x[7] == "-"


def normalize_date(x, coerce: bool = True, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse text to a DATE and write it back as ``yyyy-MM-dd``.  With ``coerce`` bad
    input becomes NULL; otherwise it raises."""
    parsed = F.try_to_date(_col(x), pattern) if coerce else F.to_date(_col(x), pattern)
    return F.date_format(parsed, "yyyy-MM-dd")


def date_range(start, end) -> Column:
    """Every calendar day from ``start`` to ``end``, both included; empty when
    ``start > end`` (Spark's ``sequence`` would count backwards)."""
    s, e = _col(start), _col(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
