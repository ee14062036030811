"""The shared county-day table and the anchor date.

Plan shape
----------
The valid feed lines are first reduced to one current line per (county,
state, date) by an aggregate (``current_lines``).  It takes a struct
maximum and so sorts its lines.  They are dealt out before that, to tasks whose number
grows with the feed (``task_count``), as the memory of a sort follows the lines of its task.
They are dealt by the day as well as the county: a
county that sends a third of all lines still spreads over many tasks.

Only then does each line get its join key and meet county population
(a small aggregate of the census; Spark broadcasts it when its measured
size allows and sort-merge joins it otherwise).  All series windows
partition by ``SERIES = (state, county_key, county)`` and order by the
integer day number, so one sort serves the increments and every ROWS or
RANGE frame.  A window partition is one county's de-duplicated series,
at most one row per calendar day, so no partition grows with the volume
of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicurve.functions.dates import day_number
from epicurve.functions.metrics import per_capita
from epicurve.functions.text import county_label, report_county_key
from epicurve.operators.relational import dealt_out, task_count
from epicurve.operators.reports import KEY, current_lines
from epicurve.operators.series import increments

SERIES = ["state", "county_key", "county"]
ORDER = "day"
MEASURES = ["cases", "deaths"]
DEFAULT_LAG_DAYS = 3

RATES_COLUMNS = [
    "county_label",
    "county_key",
    "county",
    "state",
    "date",
    "cases",
    "deaths",
    "cases_new",
    "deaths_new",
    "tot_pop",
    "cases_per1k",
    "deaths_per1k",
    "cases_new_per1k",
    "deaths_new_per1k",
]


def keyed(valid: DataFrame) -> DataFrame:
    """Valid lines with the county join key of their feed name."""
    return valid.withColumn("county_key", report_county_key("county"))


def matched(valid: DataFrame, population: DataFrame) -> DataFrame:
    """Valid lines of counties that have a population row (inner join).

    The key is never NULL here (a name that is NULL gets a key that no county has).  Spark would
    otherwise test it for NULL below the aggregates and so run the name patterns on every raw line.
    """
    key = F.coalesce(report_county_key("county"), F.lit("\0"))
    return valid.withColumn("county_key", key).join(population, ["county_key", "state"], "inner")


def rates(valid: DataFrame, population: DataFrame) -> DataFrame:
    """The county-day table with increments and per-1,000 rates.

    Columns are ``RATES_COLUMNS`` plus ``day`` (the integer order key) and any
    extra population columns (such as ``region``).  NULL counts and
    increments become 0 after the increments are taken.
    """
    tasks = task_count(valid)
    lines = dealt_out(valid, tasks, *KEY)
    return current_rates(current_lines(lines, MEASURES), population, tasks)


def current_rates(current: DataFrame, population: DataFrame, tasks: int | None = None) -> DataFrame:
    """:func:`rates` of lines that are known to be one per county and day, such as a stored clean table.

    ``tasks`` is the number of tasks for the series, by default the :func:`task_count` of the lines.
    """
    tasks = tasks or task_count(current)
    # Where the population is too large to broadcast, the lines join it in as many tasks as it is dealt out to.
    people = dealt_out(population, tasks, "county_key", "state")
    current = dealt_out(matched(current, people), tasks, *SERIES).withColumn(ORDER, day_number("date"))
    inc = increments(current, SERIES, ORDER, MEASURES)
    zeroed = inc.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ["cases", "deaths", "cases_new", "deaths_new"]}
    )
    return zeroed.withColumns(
        {
            "cases_per1k": per_capita("cases", "tot_pop"),
            "deaths_per1k": per_capita("deaths", "tot_pop"),
            "cases_new_per1k": per_capita("cases_new", "tot_pop"),
            "deaths_new_per1k": per_capita("deaths_new", "tot_pop"),
            "county_label": county_label("county", "state"),
        }
    )


def latest_per_series(valid: DataFrame, population: DataFrame) -> DataFrame:
    """Newest report date of each (county, state) series that matches the census.

    The dates are reduced per series first (a partial aggregate on the map
    side), so the join key is computed once per series, not once per line.
    De-duplication keeps every (county, state, date) key, so these are the
    newest dates of the county-day table.
    """
    newest = valid.groupBy("county", "state").agg(F.max("date").alias("latest_date"))
    # Population has one row per key, so this keeps one row per series.
    return matched(newest, population.select("county_key", "state"))


def latest_date(valid: DataFrame, population: DataFrame) -> Column:
    """Newest report date among lines that match the census, as a scalar subquery."""
    return latest_per_series(valid, population).select(F.max("latest_date")).scalar()


def anchor_date(valid: DataFrame, population: DataFrame, lag_days: int = DEFAULT_LAG_DAYS) -> Column:
    """The snapshot date: newest date minus ``lag_days``."""
    return F.date_sub(latest_date(valid, population), lag_days)
