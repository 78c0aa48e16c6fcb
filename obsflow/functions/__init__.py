"""Column expressions: exact truncation, percent changes, labels, calendar arithmetic and
text parsing.  All are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation, never as Python UDFs."""

from obsflow.functions.numeric import (
    trunc_number, truncated_mean, rounded_mean, percent_change, percent_change_float,
    percent_change_strict, percent_label, null_default,
)
from obsflow.functions.dates import (
    week_start, month_abbrev, count_weekdays, is_weekday, normalize_date, date_range,
)
