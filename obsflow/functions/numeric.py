"""Exact decimal arithmetic for values stored as DECIMAL(5,2).

Truncation toward zero turns a last-bit floating-point error into a visible cent, so
means and percent changes are computed on decimals with integer division (SQL ``div``),
which truncates toward zero exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE_TYPE = T.DecimalType(5, 2)


def _cent() -> Column:
    return F.lit(0.01).cast(T.DecimalType(2, 2))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``); NULL when ``b`` is NULL."""
    return F.call_function("div", _col(a), _col(b))


def trunc_number(x, scale: int = 2) -> Column:
    """Truncate toward zero to ``scale`` decimals (SQL ``TRUNC(x, scale)``)."""
    x = _col(x)
    return F.when(x >= 0, F.floor(x, scale)).otherwise(F.ceil(x, scale))


def null_default(x, default=0) -> Column:
    """``NVL(x, default)``."""
    return F.coalesce(_col(x), F.lit(default))


def truncated_mean(value, out_type: T.DataType = VALUE_TYPE) -> Column:
    """Aggregate: exact mean of the non-NULL values, truncated toward zero to two decimals.

    ``sum * 100 div count`` is an exact whole number of hundredths.  NULL when every
    value is NULL.  (``avg`` would first round to six places, which can lift a mean over
    a cent boundary before truncation.)  Partial aggregation applies, so a hot group is
    combined map-side before the shuffle.
    """
    v = _col(value)
    return mean_of_total(F.sum(v), F.count(v), out_type)


def mean_of_total(total, n, out_type: T.DataType = VALUE_TYPE) -> Column:
    """The same mean from the values' sum and number."""
    n = _col(n)
    hundredths = int_div(_col(total) * F.lit(100), F.when(n > 0, n))
    return (hundredths.cast(T.DecimalType(20, 0)) * _cent()).cast(out_type)


def rounded_mean(value) -> Column:
    """Aggregate: mean of the non-NULL DECIMAL(5,2) values rounded half up to six decimals.

    Spark's decimal ``avg`` divides exactly and rounds half up into DECIMAL(9,6).
    """
    return F.avg(_col(value)).cast(T.DecimalType(9, 6))


def percent_change(curr, prev) -> Column:
    """Day-over-day percent change, exact, truncated toward zero to two decimals.

    100 when ``prev`` is 0 (even when ``curr`` is NULL), NULL when ``curr`` is NULL,
    otherwise ``(curr - prev) / prev * 100``; the divisor keeps its sign.  DECIMAL(12,2).
    """
    c, p = _col(curr), _col(prev)
    hundredths = int_div((c - p) * F.lit(10000), p)
    exact = hundredths.cast(T.DecimalType(20, 0)) * _cent()
    return (F.when(p == 0, F.lit(100))
            .when(c.isNull(), F.lit(None))
            .otherwise(exact)).cast(T.DecimalType(12, 2))


def percent_change_float(curr, prev) -> Column:
    """The same change in double precision, then truncated to two decimals, as a
    floating-point SQL function computes it.  It may differ from :func:`percent_change`
    by 0.01 (0.10 to 0.12 can give 19.99).  Truncation reads the double through its
    15-decimal form (Spark's double-to-decimal conversion)."""
    c, p = _col(curr).cast("double"), _col(prev).cast("double")
    raw = (c - p) / p * F.lit(100.0)
    truncated = F.when(raw >= 0, F.floor(raw, 2)).otherwise(F.ceil(raw, 2)).cast("double")
    return (F.when(p == 0, F.lit(100.0))
            .when(c.isNull(), F.lit(None).cast("double"))
            .otherwise(truncated))


def percent_change_strict(initial, final, check: bool = True) -> Column:
    """Untruncated ``(final - initial) / initial * 100`` as a double, with the legacy
    argument order (initial first).  With ``check`` it raises on a NULL argument or a
    zero ``initial``."""
    i, f = _col(initial).cast("double"), _col(final).cast("double")
    pct = (f - i) / i * F.lit(100.0)
    if not check:
        return pct
    bad = i.isNull() | f.isNull() | (i == 0)
    message = F.lit("percent change needs a non-NULL, non-zero initial value and a final value")
    return F.when(bad, F.raise_error(message).cast("double")).otherwise(pct)


def percent_label(pct) -> Column:
    """``'<pct> %'`` without trailing zeros, trailing point or exponent: ``6.45 %``,
    ``100 %``, ``-0.5 %``.  NULL stays NULL."""
    x = _col(pct).cast(T.DecimalType(20, 2))
    return F.concat(F.call_function("format_number", x, F.lit("0.##")), F.lit(" %"))
