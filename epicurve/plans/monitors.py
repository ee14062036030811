"""Case-load and bed-capacity monitors, their snapshots and backfills.

Every monitor value is a window over one county's series evaluated at one
row: the 14-report load, the 12-report sum, the 5/7/14-report means and the
two calendar weeks before the row's date (RANGE frames over the day
number).  Computing them at *every* row in one pass gives the whole history
at once: the snapshot is the rows dated on the anchor, and a backfill is all
rows, each row's own date taken as its anchor.  No anchor is joined to the
table and no series is scanned once per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicurve.functions.metrics import free_bed_fraction, per_capita, relative_change
from epicurve.operators.series import (
    days_back_sum,
    previous_change,
    rolling_mean,
    rolling_sum,
    series_window,
)
from epicurve.plans.county_day import ORDER, SERIES

SNAPSHOT_FLOOR = 100_000
PERIOD_DAYS = 7
CHANGE_BOUND = 3.0
FREE_BED_FLOOR = -10.0


def _w(series=SERIES):
    return series_window(series, ORDER)


def with_weekly_change(df: DataFrame, period: int = PERIOD_DAYS, series: Sequence[str] = SERIES) -> DataFrame:
    """Adds ``last_wk_cases``, ``two_wks_ago_cases`` and ``wkly_diff`` at every row.

    For a row dated D the weeks are ``[D - period, D)`` and
    ``[D - 2 period, D - period)``; D itself is excluded.  When either week
    has no rows both totals and the change are NULL.
    """
    w = _w(series)
    last, last_n = days_back_sum("cases_new", w, period, 1)
    prior, prior_n = days_back_sum("cases_new", w, 2 * period, period + 1)
    both = (last_n > 0) & (prior_n > 0)
    df = df.withColumns(
        {"last_wk_cases": F.when(both, last), "two_wks_ago_cases": F.when(both, prior)}
    )
    return df.withColumn("wkly_diff", relative_change("last_wk_cases", "two_wks_ago_cases"))


def with_load(df: DataFrame) -> DataFrame:
    """Adds the 14-report case load, raw (``cases_new_sum14``) and per 1,000.

    The per-1,000 load divides the integer sum once, so counts that cancel
    give exactly 0.
    """
    s14 = rolling_sum("cases_new", 14, _w())
    return df.withColumn("cases_new_sum14", s14).withColumn(
        "cases_new_per1k_sum14", per_capita("cases_new_sum14", "tot_pop")
    )


def with_rolling_means(df: DataFrame) -> DataFrame:
    """5-report means of new cases and deaths, raw and per 1,000."""
    w = _w()
    return df.withColumns(
        {
            "cases_new_ma": rolling_mean("cases_new", 5, w),
            "cases_new_per1k_ma": rolling_mean("cases_new_per1k", 5, w),
            "deaths_new_ma": rolling_mean("deaths_new", 5, w),
            "deaths_new_per1k_ma": rolling_mean("deaths_new_per1k", 5, w),
        }
    )


def with_sum7_per1k(df: DataFrame) -> DataFrame:
    """7-report sum of new cases per 1,000 (integer sum divided once)."""
    s7 = rolling_sum("cases_new", 7, _w())
    return df.withColumn("cases_new_per1k_sum7", per_capita(s7, "tot_pop"))


def with_sum12(df: DataFrame) -> DataFrame:
    """12-report sum of new cases, the stay length behind the free-bed estimate."""
    return df.withColumn("cases_new_sum12", rolling_sum("cases_new", 12, _w()))


def with_changes(df: DataFrame) -> DataFrame:
    """Day-over-day change of new cases and deaths, then its 7/14-report means."""
    df = previous_change(df, SERIES, ORDER, "cases_new")
    df = previous_change(df, SERIES, ORDER, "deaths_new")
    w = _w()
    return df.withColumns(
        {
            "cases_new_delta_ma7": rolling_mean("cases_new_delta", 7, w),
            "cases_new_delta_ma14": rolling_mean("cases_new_delta", 14, w),
        }
    )


def case_load_frame(rates_df: DataFrame) -> DataFrame:
    """Every window the case-load monitor reports, at every county-day row."""
    return with_weekly_change(with_load(rates_df))


def on_dashboard(monitor: DataFrame) -> DataFrame:
    """Monitor rows shown on the scatter: a plausible change and a positive load (NULL fails)."""
    return monitor.filter(change_is_plausible() & F.coalesce(F.col("cases_new_per1k_sum14") > 0, F.lit(False)))


def signal_backtest(frame: DataFrame, period: int = PERIOD_DAYS) -> DataFrame:
    """How well the weekly change foretold that of the next week, per anchor date.

    ``frame`` holds the monitor at every county-day row.  The value a week later is
    one more window frame over the same sorted series, so pairing needs no join.  A
    pair counts if both changes are plausible.  The correlation is NULL for fewer than two
    pairs and where one side has the same value throughout.
    """
    later = F.max("wkly_diff").over(_w().rangeBetween(period, period))
    now, then = F.col("wkly_diff"), F.col("next_wkly_diff")
    pairs = frame.withColumn("next_wkly_diff", later).filter(change_is_plausible() & change_is_plausible("next_wkly_diff"))
    varied = (F.min(now) < F.max(now)) & (F.min(then) < F.max(then))
    return pairs.groupBy(F.col("date").alias("anchor")).agg(
        F.count("*").alias("counties"),
        # corr() itself fails where a side does not vary.
        F.when(varied, F.try_divide(F.covar_pop(now, then), F.stddev_pop(now) * F.stddev_pop(then))).alias("correlation"),
        F.avg(((now > 0) == (then > 0)).cast("double")).alias("same_direction"),
    )


def at_anchor(df: DataFrame, anchor: Column, floor: int = SNAPSHOT_FLOOR) -> DataFrame:
    """Rows dated exactly on the anchor with population strictly above ``floor``."""
    return df.filter((F.col("date") == anchor) & (F.col("tot_pop") > floor))


def change_is_plausible(col: str = "wkly_diff", bound: float = CHANGE_BOUND) -> Column:
    """Strictly between -bound and bound; NULL fails."""
    return F.coalesce((F.col(col) > -bound) & (F.col(col) < bound), F.lit(False))


def capacity_frame(rates_df: DataFrame, period: int = PERIOD_DAYS) -> DataFrame:
    """Every window the capacity monitor reports, at every county-day row."""
    df = with_changes(rates_df)
    df = with_rolling_means(df)
    df = with_sum7_per1k(df)
    df = with_sum12(df)
    return with_weekly_change(df, period)


def with_beds(df: DataFrame, beds: DataFrame) -> DataFrame:
    """Left join of bed totals on (county_key, state) and the free-bed estimate.

    Bed totals are one row per county and code; their size follows the
    hospital list, so the join strategy is left to Spark's size checks.
    """
    # A state can have two codes (an outdated one too); its counties still count once.
    per_county = beds.groupBy("county_key", "state").agg(F.min("state_abbrev").alias("state_abbrev"), F.sum("beds").alias("beds"))
    joined = df.join(per_county, ["county_key", "state"], "left")
    return joined.withColumn("free_bed_perc", free_bed_fraction("beds", "cases_new_sum12"))


def trim_capacity(df: DataFrame) -> DataFrame:
    """Keeps plausible weekly change and free beds above -10 (NULL fails)."""
    return df.filter(change_is_plausible() & F.coalesce(F.col("free_bed_perc") > FREE_BED_FLOOR, F.lit(False)))


def weekly_totals(rates_df: DataFrame, anchor: Column, period: int = PERIOD_DAYS) -> DataFrame:
    """Week totals before the anchor for every county, whatever its population.

    One conditional aggregate per series (grouped by the window's own
    partition columns, so it reuses their shuffle).
    """
    d = F.col("date")
    last_in = (d >= F.date_sub(anchor, period)) & (d < anchor)
    prior_in = (d >= F.date_sub(anchor, 2 * period)) & (d < F.date_sub(anchor, period))
    g = rates_df.groupBy(*SERIES, "county_label").agg(
        F.sum(F.when(last_in, F.col("cases_new"))).alias("last"),
        F.count(F.when(last_in, F.lit(1))).alias("last_n"),
        F.sum(F.when(prior_in, F.col("cases_new"))).alias("prior"),
        F.count(F.when(prior_in, F.lit(1))).alias("prior_n"),
    )
    both = (F.col("last_n") > 0) & (F.col("prior_n") > 0)
    out = g.select(
        "county_label",
        F.when(both, F.col("last")).alias("last_wk_cases"),
        F.when(both, F.col("prior")).alias("two_wks_ago_cases"),
    )
    return out.withColumn("wkly_diff", relative_change("last_wk_cases", "two_wks_ago_cases"))
