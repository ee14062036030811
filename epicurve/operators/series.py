"""Operators on keyed daily series.

A *series* is the rows of one key (for example one county of one state)
ordered by an order column.  All frames are trailing: ROWS frames count
reports, not days, so a missing day is silently spanned; RANGE frames over
an integer day number count calendar days.

Every function takes the series key columns and the order column as
arguments, so the same operators serve county, state and statewide series.
Window expressions that share one (partition, order) spec are evaluated by
Spark in a single Window operator over one sort, so callers should use the
same ``series``/``order`` for all windows of one job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epicurve.functions.metrics import relative_change


def series_window(series: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*series).orderBy(order)


def lag_or_zero(col: str, w: WindowSpec) -> Column:
    """Previous row's value; 0 when there is no previous row or it is NULL."""
    return F.coalesce(F.lag(col).over(w), F.lit(0))


def increments(
    df: DataFrame,
    series: Sequence[str],
    order: str,
    measures: Sequence[str] = ("cases", "deaths"),
    suffix: str = "_new",
) -> DataFrame:
    """Cumulative counts to per-report increments.

    ``x_new = x - previous x``, with a missing or NULL previous value read as
    0, so the first increment is the whole cumulative value; a NULL ``x``
    gives a NULL increment.  Downward corrections stay as negative values.
    """
    w = series_window(series, order)
    return df.withColumns({m + suffix: F.col(m) - lag_or_zero(m, w) for m in measures})


def rolling(fn: Callable[[Column], Column], col: str, n: int, w: WindowSpec) -> Column:
    """``fn`` over this row and the ``n - 1`` previous rows of the series.

    NULL unless all ``n`` rows exist and hold a value: a frame that is still
    short (the first ``n - 1`` rows) or that holds a NULL gives NULL.
    """
    frame = w.rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(col).over(frame) == n, fn(F.col(col)).over(frame))


def rolling_mean(col: str, n: int, w: WindowSpec) -> Column:
    return rolling(F.avg, col, n, w)


def rolling_sum(col: str, n: int, w: WindowSpec) -> Column:
    return rolling(F.sum, col, n, w)


def previous_change(df: DataFrame, series: Sequence[str], order: str, col: str) -> DataFrame:
    """Adds ``col_shifted`` (previous row, 0 if none) and ``col_delta``.

    ``col_delta = (col - shifted) / shifted``; NULL when ``shifted`` is 0, so
    it is always NULL on a series' first row.
    """
    w = series_window(series, order)
    shifted = lag_or_zero(col, w)
    return df.withColumns(
        {f"{col}_shifted": shifted, f"{col}_delta": relative_change(F.col(col), shifted)}
    )


def days_back_sum(col: str, w_day: WindowSpec, first: int, last: int) -> tuple[Column, Column]:
    """Sum and row count of ``col`` over the calendar days ``[d - first, d - last]``.

    ``w_day`` must order by an integer day number.  Returns (sum, count);
    the count tells an empty period (no rows) from a period that sums to 0.
    """
    frame = w_day.rangeBetween(-first, -last)
    return F.sum(col).over(frame), F.count(F.lit(1)).over(frame)


def gaps(df: DataFrame, series: Sequence[str], date_col: str = "date") -> DataFrame:
    """Missing days between consecutive rows of each series.

    One row per pair of consecutive dates more than one day apart:
    ``gap_start``, ``gap_end`` (first and last missing day) and ``days``.
    """
    w = series_window(series, date_col)
    prev = F.lag(date_col).over(w)
    with_prev = df.select(*series, F.col(date_col), prev.alias("_prev"))
    return with_prev.filter(F.datediff(F.col(date_col), F.col("_prev")) > 1).select(
        *series,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub(F.col(date_col), 1).alias("gap_end"),
        (F.datediff(F.col(date_col), F.col("_prev")) - 1).cast("int").alias("days"),
    )
