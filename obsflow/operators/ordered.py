"""Order-dependent window columns.

A series of the harmonized table has a bounded number of dated rows, one for each calendar
day and rarely a repeat, so its rows fit one window partition.  All columns of a call share
one window: the table is read, shuffled and sorted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts and groups at a time.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Partition rows by ``cols`` into as many parts as their number needs, so that a task's memory
    stays the same for a larger table.  Later groups and windows by these columns and more need no
    further shuffle.  The rows are counted first, which for a stored table reads no column."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
    return df.repartition(parts, *cols)


def with_neighbours(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], prev: Sequence[str] = (),
                    nxt: Sequence[str] = (), ffill: Sequence[str] = ()) -> DataFrame:
    """Add, in ``keys`` partitions ordered by ``order_by``:

    * ``prev_<c>`` for ``c`` in ``prev``: the column's value on the preceding row;
    * ``next_<c>`` for ``c`` in ``nxt``: its value on the following row;
    * ``ffill_<c>`` for ``c`` in ``ffill``: the last non-NULL value up to this row.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in prev],
                     *[F.lead(c).over(w).alias(f"next_{c}") for c in nxt],
                     *[F.last(c, ignorenulls=True).over(so_far).alias(f"ffill_{c}") for c in ffill])


def observation_order(value_col: str = "value", date_col: str = "data_date",
                      created_col: str | None = "created_date") -> list[Column]:
    """The row order of a series: date, then value ascending with NULL first, then the
    write time."""
    order = [F.col(date_col).asc(), F.col(value_col).asc_nulls_first()]
    if created_col:
        order.append(F.col(created_col).asc())
    return order
