"""Ready-made jobs over a folder of input tables.

Each job takes a SparkSession and the folder that holds the Parquet tables
(``case_reports``, ``census_estimates``, ``hospital_features``,
``web_pages``, ``workbook_rows``) and returns a lazy DataFrame.  Jobs that
store a table write it below :func:`epicurve.settings.job_dir` and return
the stored table read back.  Parameters of the monitors (lag, floors,
bounds) are keyword arguments with the published defaults.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicurve import sinks
from epicurve.functions.dates import date_stamp
from epicurve.functions import metrics as met
from epicurve.functions.metrics import per_capita
from epicurve.functions import text as txt
from epicurve.operators.relational import sorted_output, task_count
from epicurve.operators import census as census_ops
from epicurve.operators import hospitals as hosp
from epicurve.operators import lookups
from epicurve.operators import reports as rep
from epicurve.operators.ranking import global_rank
from epicurve.operators.series import gaps, increments, rolling_mean, series_window
from epicurve.operators.udfs import rolling_mean_transform, transform_groups
from epicurve.plans import county_day as cd
from epicurve.plans import monitors as mon
from epicurve.schemas import CLEAN_REPORTS, QUARANTINE
from epicurve.settings import job_dir
from epicurve.sources import html as html_src
from epicurve.sources import tables

# ---------------------------------------------------------------- the feed


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.valid_lines(tables.case_reports(spark, base_dir))


def clean_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines, one current line per (county, state, date) (not stored)."""
    return rep.current_lines(_valid(spark, base_dir)).select(*rep.CLEAN_COLUMNS)


def ingest_case_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the raw feed, store bad lines in a quarantine table and the clean
    county-day lines in a clean table (both replaced on rerun); return the clean table."""
    raw = tables.case_reports(spark, base_dir)
    out = job_dir(spark, "ingest_case_reports", base_dir)
    # One scan of the feed serves both tables: the triaged lines (one row per
    # county-day plus the bad lines) are stored once and both tables read them.
    sinks.write_table(rep.triage(raw), f"{out}/triaged")
    triaged = spark.read.parquet(f"{out}/triaged")
    sinks.write_table(rep.quarantine_of(triaged).select(*QUARANTINE.fieldNames()), f"{out}/quarantine")
    sinks.write_table(rep.clean_of(triaged).select(*rep.CLEAN_COLUMNS), f"{out}/clean")
    return spark.read.schema(CLEAN_REPORTS).parquet(f"{out}/clean")


def case_reports_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines whose date is unreadable, stored for follow-up with the supplier."""
    out = job_dir(spark, "case_reports_quarantine", base_dir)
    bad = rep.quarantine_lines(tables.case_reports(spark, base_dir)).select(*QUARANTINE.fieldNames())
    sinks.write_table(bad, out)
    return spark.read.schema(QUARANTINE).parquet(out)


def as_of_county_day(spark: SparkSession, base_dir: str, moment: str = "2020-12-01 00:00:00") -> DataFrame:
    """The clean county-day lines as known at ``moment`` (lines received by then)."""
    raw = rep.known_at(tables.case_reports(spark, base_dir), moment)
    return rep.current_lines(rep.valid_lines(raw)).select(*rep.CLEAN_COLUMNS)


def report_revision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """County-days sent as several lines: how the final counts differ from the first."""
    return rep.revision_audit(_valid(spark, base_dir))


def reporting_delay_profile(spark: SparkSession, base_dir: str, max_lag: int = 30) -> DataFrame:
    """How complete each state's reports are a number of days after the day they report, to choose
    how far behind the newest date the monitors should read."""
    return rep.arrival_profile(_valid(spark, base_dir), max_lag)


def daily_increments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative counts to daily new cases and deaths per (county, state)."""
    series = ["county", "state"]
    return increments(clean_reports(spark, base_dir), series, "date").select(
        "county", "state", "date", "cases", "deaths", "cases_new", "deaths_new"
    )


def report_county_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join key of every (county, state) of the clean feed."""
    pairs = _valid(spark, base_dir).select("county", "state").distinct()
    return pairs.withColumn("county_key", txt.report_county_key("county"))


def negative_increment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counties whose cumulative cases went down: how often, by how much, when."""
    neg = daily_increments(spark, base_dir).filter(F.col("cases_new") < 0)
    return neg.groupBy("county", "state").agg(
        F.count("*").alias("corrections"),
        (-F.sum("cases_new")).alias("total_removed"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def reporting_gap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing days inside each county's series.

    The (county, state, date) keys are made distinct by an aggregate first,
    so repeated lines collapse map-side and the window sees one row per day.
    """
    keys = _valid(spark, base_dir).select("county", "state", "date").distinct()
    return gaps(keys, ["county", "state"], "date")


def distinct_reporting_counties(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counties and exact clean-report count per state and month.

    The distinct (county, state, date) keys are the clean reports; the
    per-month HyperLogLog sketches combine map-side, so a large state does
    not become one hot task.
    """
    keys = _valid(spark, base_dir).select("county", "state", "date").distinct()
    return keys.groupBy("state", F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("county", rsd).alias("approx_counties"),
        F.count("*").alias("rows"),
    )


# ------------------------------------------------------------- population


def _census(spark, base_dir):
    return tables.census_estimates(spark, base_dir)


def census_slice(spark: SparkSession, base_dir: str, year: int = 10, agegrp: int = 0) -> DataFrame:
    """The population rows every job uses: one estimate (default mid-2017) for all ages."""
    return census_ops.census_slice(_census(spark, base_dir), year, agegrp)


def census_county_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join key of each census area, spelled as the feed's county names."""
    return census_ops.area_keys(_census(spark, base_dir))


def census_code_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and readable labels of each census (year, age) code pair."""
    return census_ops.code_labels(_census(spark, base_dir))


def census_age_total_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census areas and years whose all-ages row disagrees with their age rows."""
    return census_ops.age_total_check(_census(spark, base_dir))


def county_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population per (state, county_key); the five boroughs add up to New York City."""
    return census_ops.county_population(_census(spark, base_dir))


def _pages(spark, base_dir):
    return tables.web_pages(spark, base_dir)


def division_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divisions and their member states from the newest divisions page."""
    return lookups.division_membership(_pages(spark, base_dir))


def division_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """State to census division, from the newest divisions page."""
    return lookups.division_lookup(_pages(spark, base_dir))


def state_abbrev_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-letter state code to state name, from the newest codes page."""
    return lookups.state_abbrev_lookup(_pages(spark, base_dir))


def county_population_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """County population with the division of its state; states without one drop out."""
    return census_ops.with_region(county_population(spark, base_dir), division_lookup(spark, base_dir))


CENSUS_DIMENSION_COLUMNS = [
    "census_id", "sumlev", "state_code", "county_code", "stname", "ctyname", "year", "agegrp",
    "tot_pop", "tot_male", "tot_female", "county_key", "year_descr", "agegrp_descr", "region",
]


def census_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed, decoded census table with divisions, stored partitioned by year."""
    out = job_dir(spark, "census_dimension", base_dir)
    dim = census_ops.dimension(_census(spark, base_dir), division_lookup(spark, base_dir))
    sinks.write_table(dim.select(*CENSUS_DIMENSION_COLUMNS), out, partition_by=["year"])
    stored = spark.read.parquet(out)
    return stored.select(*[F.col(c) for c in CENSUS_DIMENSION_COLUMNS]).withColumn("year", F.col("year").cast("int"))


# -------------------------------------------------------- county-day table


def _rates(spark, base_dir, population=None) -> DataFrame:
    pop = population if population is not None else county_population(spark, base_dir)
    return cd.rates(_valid(spark, base_dir), pop)


def county_day_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Increments, population and per-1,000 rates of every matched county-day."""
    return _rates(spark, base_dir).select(*cd.RATES_COLUMNS)


def large_county_series(spark: SparkSession, base_dir: str, floor: int = 1_000_000) -> DataFrame:
    """County-day rows of counties above ``floor`` people (the floor is applied to
    the population before the join, so small counties never reach the windows)."""
    pop = county_population(spark, base_dir).filter(F.col("tot_pop") > floor)
    return _rates(spark, base_dir, pop).select(*cd.RATES_COLUMNS)


def day_over_day_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative change of daily new cases and deaths from one report to the next."""
    df = mon.with_changes(_rates(spark, base_dir))
    return df.select(
        "county_label", "date", "cases_new", "cases_new_shifted", "cases_new_delta",
        "deaths_new", "deaths_new_shifted", "deaths_new_delta",
    )


def rolling_mean_5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-report moving averages of new cases and deaths, raw and per 1,000."""
    df = mon.with_rolling_means(_rates(spark, base_dir))
    return df.select(
        "county_label", "date", "cases_new_ma", "cases_new_per1k_ma", "deaths_new_ma", "deaths_new_per1k_ma"
    )


def rolling_sum_7_per1k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-report sum of new cases per 1,000: a proxy for people currently ill."""
    return mon.with_sum7_per1k(_rates(spark, base_dir)).select("county_label", "date", "cases_new_per1k_sum7")


def rolling_sum_12(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-report sum of new cases: the stay length behind the free-bed estimate."""
    return mon.with_sum12(_rates(spark, base_dir)).select("county_label", "date", "cases_new_sum12")


def rolling_sum_14(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourteen-report case load, raw and per 1,000."""
    return mon.with_load(_rates(spark, base_dir)).select(
        "county_label", "date", "cases_new_sum14", "cases_new_per1k_sum14"
    )


def rolling_change_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change of new cases smoothed over 7 and 14 reports."""
    return mon.with_changes(_rates(spark, base_dir)).select(
        "county_label", "date", "cases_new_delta_ma7", "cases_new_delta_ma14"
    )


def _anchor(spark, base_dir, population=None, lag_days: int = cd.DEFAULT_LAG_DAYS):
    pop = population if population is not None else county_population(spark, base_dir)
    return cd.anchor_date(_valid(spark, base_dir), pop, lag_days)


def anchor_date(spark: SparkSession, base_dir: str, lag_days: int = cd.DEFAULT_LAG_DAYS) -> DataFrame:
    """The snapshot date (newest matched date minus the lag) and its two week starts."""
    series = cd.latest_per_series(_valid(spark, base_dir), county_population(spark, base_dir))
    latest = series.agg(F.max("latest_date").alias("latest_date"))
    a = F.date_sub("latest_date", lag_days)
    return latest.select(
        "latest_date",
        a.alias("anchor"),
        F.date_sub(a, mon.PERIOD_DAYS).alias("last_week_start"),
        F.date_sub(a, 2 * mon.PERIOD_DAYS).alias("prior_week_start"),
    )


def anchor_snapshot(
    spark: SparkSession, base_dir: str, lag_days: int = cd.DEFAULT_LAG_DAYS, floor: int = mon.SNAPSHOT_FLOOR
) -> DataFrame:
    """County-day rows on the anchor date for counties above ``floor`` people."""
    pop = county_population(spark, base_dir)
    anchor = _anchor(spark, base_dir, pop, lag_days)
    snap = mon.at_anchor(_rates(spark, base_dir, pop.filter(F.col("tot_pop") > floor)), anchor, floor)
    return snap.select(
        "county_label", "county_key", "state", "date", "cases", "cases_new", "tot_pop", "cases_per1k", "cases_new_per1k"
    )


def weekly_totals_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases in the two calendar weeks before the anchor, per county, and their change."""
    pop = county_population(spark, base_dir)
    return mon.weekly_totals(_rates(spark, base_dir, pop), _anchor(spark, base_dir, pop))


# ------------------------------------------------------------ the monitors

CASE_LOAD_COLUMNS = [
    "County", "county_key", "state", "date", "region", "Population", "cases", "deaths", "cases_new",
    "deaths_new", "cases_per1k", "deaths_per1k", "cases_new_per1k", "deaths_new_per1k",
    "cases_new_per1k_sum14", "current_cases", "last_wk_cases", "two_wks_ago_cases", "wkly_diff",
]


def _case_load_frame(spark, base_dir, floor: int, valid: DataFrame | None = None):
    """(population with region, per-row monitor frame of counties above ``floor``)."""
    pop = county_population_region(spark, base_dir)
    valid = valid if valid is not None else _valid(spark, base_dir)
    return pop, mon.case_load_frame(cd.rates(valid, pop.filter(F.col("tot_pop") > floor)))


# Output name of each internal column of the case-load monitor.  Spark resolves
# names without regard to case, so ``County`` may only appear once ``county``
# is gone: the renaming happens in the final projection.
CASE_LOAD_RENAMES = {"County": "county_label", "Population": "tot_pop", "current_cases": "cases_new_sum14"}


def case_load_output(frame: DataFrame, columns: list[str]) -> DataFrame:
    return frame.select(*[F.col(CASE_LOAD_RENAMES.get(c, c)).alias(c) for c in columns])


def case_load_monitor(
    spark: SparkSession, base_dir: str, lag_days: int = cd.DEFAULT_LAG_DAYS, floor: int = mon.SNAPSHOT_FLOOR
) -> DataFrame:
    """Current 14-report load and week-over-week change per county above ``floor``,
    ``lag_days`` behind the newest data (counties of states with a division)."""
    return case_load_monitor_from_lines(spark, base_dir, _valid(spark, base_dir), lag_days, floor)


def case_load_monitor_from_lines(
    spark: SparkSession,
    base_dir: str,
    valid: DataFrame,
    lag_days: int = cd.DEFAULT_LAG_DAYS,
    floor: int = mon.SNAPSHOT_FLOOR,
) -> DataFrame:
    """The case-load monitor over given valid feed lines (for example a stored
    clean table); census and pages are read from ``base_dir``."""
    pop, frame = _case_load_frame(spark, base_dir, floor, valid)
    anchor = cd.anchor_date(valid, pop, lag_days)
    snap = frame.filter((F.col("date") == anchor) & (F.col("tot_pop") > floor))
    return case_load_output(snap, CASE_LOAD_COLUMNS)


def monitor_backfill(spark: SparkSession, base_dir: str, floor: int = mon.SNAPSHOT_FLOOR) -> DataFrame:
    """The case-load monitor as it reads with every date of the history as anchor."""
    _, frame = _case_load_frame(spark, base_dir, floor)
    rows = frame.filter(F.col("tot_pop") > floor).withColumnRenamed("date", "anchor")
    return case_load_output(
        rows,
        ["anchor", "County", "Population", "current_cases", "cases_new_per1k_sum14",
         "last_wk_cases", "two_wks_ago_cases", "wkly_diff"],
    )


def signal_backtest(spark: SparkSession, base_dir: str, floor: int = mon.SNAPSHOT_FLOOR) -> DataFrame:
    """How well a county's weekly change foretold the next week's, per anchor date: the number of
    counties, the correlation and the share that kept their direction."""
    _, frame = _case_load_frame(spark, base_dir, floor)
    return mon.signal_backtest(frame)


DASHBOARD_COLUMNS = ["County", "region", "Population", "current_cases", "wkly_diff", "cases_new_per1k_sum14"]


def dashboard_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitor rows shown on the scatter: plausible change and a positive load."""
    return mon.on_dashboard(case_load_monitor(spark, base_dir)).select(*DASHBOARD_COLUMNS)


def dashboard_highlight(spark: SparkSession, base_dir: str, label: str = "Saint Albrecht, Washington") -> DataFrame:
    """The one highlighted county, from the untrimmed monitor."""
    return case_load_monitor(spark, base_dir).filter(F.col("County") == label).select(*DASHBOARD_COLUMNS)


def dashboard_brush_selection(
    spark: SparkSession,
    base_dir: str,
    x0: float | None = None,
    x1: float | None = None,
    y0: float | None = None,
    y1: float | None = None,
) -> DataFrame:
    """Points inside a rectangle of weekly change (x) and load (y), ranked by load.

    Bounds are inclusive.  With any bound missing nothing is selected, as an
    empty brush selects nothing on the dashboard; that is also the default.
    """
    pts = dashboard_points(spark, base_dir)
    if None in (x0, x1, y0, y1):
        inside = F.lit(False)
    else:
        inside = F.col("wkly_diff").between(x0, x1) & F.col("cases_new_per1k_sum14").between(y0, y1)
    chosen = pts.filter(inside)
    ranked = global_rank(chosen, [F.col("cases_new_per1k_sum14").desc(), F.col("County").asc()])
    return ranked.select("rank", *DASHBOARD_COLUMNS)


def dashboard_update_date(spark: SparkSession, base_dir: str, lag_days: int = cd.DEFAULT_LAG_DAYS) -> DataFrame:
    """The dashboard's 'data updated' stamp: the anchor date and its text."""
    series = cd.latest_per_series(_valid(spark, base_dir), county_population_region(spark, base_dir))
    a = series.agg(F.date_sub(F.max("latest_date"), lag_days).alias("anchor_date"))
    return a.select("anchor_date", date_stamp("anchor_date").alias("label"))


def prevalence_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitored counties ranked by current load per 1,000, highest first."""
    m = case_load_monitor(spark, base_dir).filter(F.col("cases_new_per1k_sum14").isNotNull())
    ranked = global_rank(m, [F.col("cases_new_per1k_sum14").desc(), F.col("County").asc()])
    return ranked.select("County", "region", "cases_new_per1k_sum14", "rank")


def wkly_diff_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of weekly change per division (rank error about 1/accuracy)."""
    m = case_load_monitor(spark, base_dir).filter(F.col("wkly_diff").isNotNull())
    q = F.percentile_approx("wkly_diff", [0.25, 0.5, 0.75], accuracy)
    g = m.groupBy("region").agg(F.count("*").alias("counties"), q.alias("q"))
    return g.select("region", "counties", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


# ------------------------------------------------------------------ beds


def hospital_feature_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row of properties per hospital feature."""
    return hosp.properties(tables.hospital_features(spark, base_dir))


def acute_hospitals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospitals whose beds count as available: general acute care and critical access."""
    props = hospital_feature_properties(spark, base_dir)
    return hosp.acute(props).select("feature_id", "name", "state_abbrev", "county", "type", "beds")


def hospital_bed_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acute and critical-access beds per county and state, keyed to join the case data."""
    acute = hosp.acute(hospital_feature_properties(spark, base_dir))
    return hosp.bed_totals(acute, state_abbrev_lookup(spark, base_dir))


def unmatched_hospital_beds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bed totals whose (county_key, state) has no county-day row."""
    matched = cd.matched(_valid(spark, base_dir).select("county", "state", "date"), county_population(spark, base_dir))
    keys = matched.select("county_key", "state").distinct()
    return hospital_bed_totals(spark, base_dir).join(keys, ["county_key", "state"], "left_anti")


def unmatched_report_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed counties with no census population: their report count and last cases."""
    clean = cd.keyed(rep.current_lines(_valid(spark, base_dir)))
    pop_keys = county_population(spark, base_dir).select("county_key", "state")
    missing = clean.join(pop_keys, ["county_key", "state"], "left_anti")
    return missing.groupBy("county", "state", "county_key").agg(
        F.count("*").alias("rows"), F.max_by("cases", "date").alias("last_cases")
    )


CAPACITY_COLUMNS = [
    "county_label", "county_key", "state", "date", "region", "tot_pop", "cases", "cases_new", "deaths_new",
    "cases_new_per1k", "cases_new_delta", "deaths_new_delta", "cases_new_ma", "deaths_new_ma",
    "cases_new_per1k_ma", "deaths_new_per1k_ma", "cases_new_per1k_sum7", "cases_new_sum12",
    "cases_new_delta_ma7", "cases_new_delta_ma14", "last_wk_cases", "two_wks_ago_cases", "wkly_diff",
    "state_abbrev", "beds", "free_bed_perc",
]


def _capacity_rows(spark, base_dir, floor, anchored: bool, lag_days: int = cd.DEFAULT_LAG_DAYS):
    pop = county_population(spark, base_dir)
    frame = mon.capacity_frame(_rates(spark, base_dir, pop.filter(F.col("tot_pop") > floor)))
    if anchored:
        frame = mon.at_anchor(frame, cd.anchor_date(_valid(spark, base_dir), pop, lag_days), floor)
    else:
        frame = frame.filter(F.col("tot_pop") > floor)
    regions = division_lookup(spark, base_dir).select("state", F.col("division").alias("region"))
    frame = frame.join(regions, "state", "left")
    return mon.with_beds(frame, hospital_bed_totals(spark, base_dir))


def bed_capacity_monitor(
    spark: SparkSession, base_dir: str, lag_days: int = cd.DEFAULT_LAG_DAYS, floor: int = mon.SNAPSHOT_FLOOR
) -> DataFrame:
    """Free-bed estimate against weekly change per county above ``floor``, trimmed."""
    rows = _capacity_rows(spark, base_dir, floor, anchored=True, lag_days=lag_days)
    return mon.trim_capacity(rows).select(*CAPACITY_COLUMNS)


def free_bed_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free-bed estimate per snapshot county before any trimming."""
    pop = county_population(spark, base_dir)
    frame = mon.with_sum12(_rates(spark, base_dir, pop.filter(F.col("tot_pop") > mon.SNAPSHOT_FLOOR)))
    snap = mon.at_anchor(frame, cd.anchor_date(_valid(spark, base_dir), pop))
    beds = hospital_bed_totals(spark, base_dir).select("county_key", "state", "beds")
    joined = snap.join(beds, ["county_key", "state"], "left")
    return joined.select(
        "county_label", "beds", "cases_new_sum12", met.free_bed_fraction("beds", "cases_new_sum12").alias("free_bed_perc")
    )


def capacity_backfill(spark: SparkSession, base_dir: str, floor: int = mon.SNAPSHOT_FLOOR) -> DataFrame:
    """The capacity monitor as it reads with every date of the history as anchor."""
    rows = mon.trim_capacity(_capacity_rows(spark, base_dir, floor, anchored=False))
    return rows.select(
        F.col("date").alias("anchor"), "county_label", "tot_pop", "beds", "cases_new_sum12", "wkly_diff", "free_bed_perc"
    )


# -------------------------------------------------------------- roll-ups


def state_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily new cases and deaths per state, per 1,000, with a 7-report mean."""
    r = _rates(spark, base_dir)
    g = r.groupBy("state", "date").agg(
        F.sum("cases_new").alias("cases_new"), F.sum("deaths_new").alias("deaths_new"), F.sum("tot_pop").alias("pop")
    )
    w = series_window(["state"], "date")
    return g.withColumns(
        {"cases_new_per1k": per_capita("cases_new", "pop"), "cases_new_ma7": rolling_mean("cases_new", 7, w)}
    ).select("state", "date", "cases_new", "deaths_new", "pop", "cases_new_per1k", "cases_new_ma7")


def division_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily new cases, reporting counties and their population per division."""
    r = _rates(spark, base_dir, county_population_region(spark, base_dir))
    return r.groupBy(F.col("region").alias("division"), "date").agg(
        F.sum("cases_new").alias("cases_new"),
        F.count_distinct("county_label").alias("counties"),
        F.sum("tot_pop").alias("pop"),
    )


# --------------------------------------------------------------- exports

PER_CAPITA_COLUMNS = [
    "county_label", "county_key", "county", "state", "date", "cases", "deaths", "cases_new", "cases_shifted",
    "tot_pop", "cases_new_per1k", "cases_per10k", "cases_new_per1k_ma",
]


def per_capita_rows(rates: DataFrame) -> DataFrame:
    """The exported columns of every county-day row."""
    w = series_window(cd.SERIES, cd.ORDER)
    return rates.withColumns(
        {
            "cases_shifted": F.coalesce(F.lag("cases").over(w), F.lit(0).cast("long")),
            "cases_per10k": per_capita("cases", "tot_pop", 10_000),
            "cases_new_per1k_ma": rolling_mean("cases_new_per1k", 5, w),
        }
    ).select(*PER_CAPITA_COLUMNS)


def per_capita_series(
    spark: SparkSession, base_dir: str, floor: int = 1_000_000, run_time: _dt.datetime | None = None
) -> DataFrame:
    """Full per-capita history of counties above ``floor``, exported as JSON records
    under a run-time stamped name; returns the exported records."""
    pop = county_population(spark, base_dir).filter(F.col("tot_pop") > floor)
    r = _rates(spark, base_dir, pop)
    df = per_capita_rows(r)
    out = f"{job_dir(spark, 'per_capita_series', base_dir)}/{sinks.stamped_name('cases_percap', run_time)}"
    sinks.write_json_records(sorted_output(df, tasks=task_count(_valid(spark, base_dir))), out)
    schema = T.StructType(
        [T.StructField(f.name, T.LongType() if f.name == "date" else f.dataType) for f in df.schema.fields]
    )
    back = sinks.read_json_records(spark, out, schema)
    return back.withColumn("date", F.date_from_unix_date((F.col("date") / F.lit(86_400_000)).cast("int")))


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("county_label", T.StringType()),
        T.StructField("date", T.LongType()),
        T.StructField("cases", T.LongType()),
        T.StructField("cases_new", T.LongType()),
        T.StructField("tot_pop", T.LongType()),
        T.StructField("cases_new_per1k", T.DoubleType()),
        T.StructField("cases_new_ma", T.DoubleType()),
        T.StructField("cases_new_sum14", T.LongType()),
    ]
)


def county_series_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every county's enriched daily series as JSON records (dates in epoch ms)."""
    r = mon.with_load(mon.with_rolling_means(_rates(spark, base_dir)))
    df = r.select(*[f.name for f in EXPORT_SCHEMA.fields])
    out = job_dir(spark, "county_series_export", base_dir)
    sinks.write_json_records(sorted_output(df, tasks=task_count(_valid(spark, base_dir))), out)
    return sinks.read_json_records(spark, out, EXPORT_SCHEMA)


# -------------------------------------------------------------- workbook


def _newest_workbook(rows: DataFrame) -> DataFrame:
    newest = rows.select(F.max("workbook")).scalar()
    return rows.filter(F.col("workbook") == newest)


SHEET_SERIES = {"Cases": ("cases", "new_pos_all"), "Deaths": ("deaths", "deaths")}


def _sheet_values(rows: DataFrame) -> DataFrame:
    series = F.when(F.col("sheet") == "Cases", F.lit("cases")).when(F.col("sheet") == "Deaths", F.lit("deaths"))
    value = F.when(F.col("sheet") == "Cases", F.col("new_pos_all")).when(F.col("sheet") == "Deaths", F.col("deaths"))
    return rows.filter(F.col("sheet").isin(list(SHEET_SERIES))).withColumns({"series": series, "value": value})


def workbook_sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed daily rows of the newest workbook's two sheets, repeats kept."""
    rows = _sheet_values(_newest_workbook(tables.workbook_rows(spark, base_dir)))
    return rows.select("row_id", "sheet", "county", "day", "value")


def source_reconciliation(spark: SparkSession, base_dir: str, state: str = "Washington") -> DataFrame:
    """Weekly cases and deaths per county in the state's own workbook against the feed.

    Weeks start on Monday.  Weeks and counties that only one source has stay, with NULL on
    the other side.  Both sources are brought to the same columns and summed by one
    aggregate, which combines before its shuffle and needs no join.
    """
    feed = daily_increments(spark, base_dir).filter(F.col("state") == state)
    workbook = workbook_sheet_rows(spark, base_dir).filter(F.col("day").isNotNull())
    week = lambda day: F.trunc(day, "week").alias("week")
    none = F.lit(None).cast("long")
    known = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long"))
    on = lambda sheet: F.when(F.col("sheet") == sheet, known("value"))
    names = ["feed_cases", "workbook_cases", "feed_deaths", "workbook_deaths"]
    lines = feed.select("county", week("date"), known("cases_new"), none, known("deaths_new"), none).union(
        workbook.select("county", week("day"), none, on("Cases"), none, on("Deaths"))
    )
    sums = lines.toDF("county", "week", *names).groupBy("county", "week").agg(*[F.sum(c).alias(c) for c in names])
    return sums.select(
        "county",
        "week",
        "feed_cases",
        "workbook_cases",
        (F.col("workbook_cases") - F.col("feed_cases")).alias("cases_diff"),
        "feed_deaths",
        "workbook_deaths",
        (F.col("workbook_deaths") - F.col("feed_deaths")).alias("deaths_diff"),
    )


def statewide_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statewide total per sheet series and day (NULL values count as 0)."""
    rows = _sheet_values(_newest_workbook(tables.workbook_rows(spark, base_dir))).filter(F.col("day").isNotNull())
    return rows.groupBy("series", "day").agg(F.sum(F.coalesce(F.col("value"), F.lit(0).cast("long"))).alias("total"))


def statewide_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statewide daily totals with a 5-report moving average per series."""
    totals = statewide_daily_totals(spark, base_dir)
    # Two series of at most one row per day: each window partition is small.
    w = series_window(["series"], "day")
    return totals.withColumn("total_ma5", rolling_mean("total", 5, w)).select("series", "day", "total", "total_ma5")


def preview_rows(spark: SparkSession, base_dir: str, workbook: str | None = None, sheet: str = "Cases") -> DataFrame:
    """The first five rows of one sheet, ordered by day, county and row id."""
    rows = tables.workbook_rows(spark, base_dir)
    rows = _newest_workbook(rows) if workbook is None else rows.filter(F.col("workbook") == workbook)
    return (
        rows.filter(F.col("sheet") == sheet)
        .orderBy(F.col("day").asc_nulls_last(), F.col("county"), F.col("row_id"))
        .limit(5)
    )


# ------------------------------------------------------------- callbacks


def html_element_select(spark: SparkSession, base_dir: str, predicate=html_src.is_division_item) -> DataFrame:
    """One row per element of each stored page that satisfies ``predicate``
    (by default: list items that open a census division)."""
    return html_src.select_elements(_pages(spark, base_dir), predicate)


def group_transform(spark: SparkSession, base_dir: str, fn=None, col: str = "cases_new", out: str = "value") -> DataFrame:
    """A caller's length-preserving function over each county series in date order
    (by default the 5-report mean of daily new cases)."""
    inc = daily_increments(spark, base_dir)
    return transform_groups(inc, ["county", "state"], "date", col, fn or rolling_mean_transform(5), out)
