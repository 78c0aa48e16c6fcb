"""SQL functions for analysts: the percent functions registered in the session so that
SQL text can call them.  They are SQL-bodied functions, inlined by the optimizer."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Day-over-day percent change (current, previous): 100 when previous is 0, NULL when
# current is NULL, else the change truncated toward zero to two decimals.
PERCENT_PROFIT_LOSS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION calculate_percent_profit_loss(curr DOUBLE, prev DOUBLE)
RETURNS DOUBLE
RETURN CASE WHEN prev = 0 THEN 100.0
            WHEN curr IS NULL THEN NULL
            ELSE CAST(CAST((CAST(curr AS DECIMAL(24, 10)) - CAST(prev AS DECIMAL(24, 10))) * 10000
                           div CAST(prev AS DECIMAL(24, 10)) AS DECIMAL(20, 0)) * 0.01 AS DOUBLE) END
"""

# Untruncated change from an initial to a final value; raises on a NULL argument or a
# zero initial value.
PERCENT_CHANGE_STRICT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION percent_change_strict(initial DOUBLE, final DOUBLE)
RETURNS DOUBLE
RETURN CASE WHEN initial IS NULL OR final IS NULL OR initial = 0
            THEN CAST(raise_error('percent change needs a non-NULL, non-zero initial value and a final value') AS DOUBLE)
            ELSE (final - initial) / initial * 100 END
"""


def register_sql_functions(spark: SparkSession) -> None:
    spark.sql(PERCENT_PROFIT_LOSS_SQL)
    spark.sql(PERCENT_CHANGE_STRICT_SQL)
