"""Analyses on top of the monitors: bed shortages, the delay between cases and deaths, a weekly
forecast, restated publications, and help with mending names and hospital lists.

Each job takes a SparkSession and the folder of input tables, as those in :mod:`epicurve.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicurve.functions.dates import day_number
from epicurve.functions.metrics import relative_change
from epicurve.functions.text import bare_name, county_label, without_last_word
from epicurve.operators import reports as rep
from epicurve.operators.series import series_window
from epicurve.plans import county_day as cd
from epicurve.plans import jobs
from epicurve.plans import monitors as mon
from epicurve.sources import landed, tables

#: What a county's series is known by, and its name in results.
LABELLED = [*cd.SERIES, "county_label"]


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.valid_lines(tables.case_reports(spark, base_dir))


# ------------------------------------------------------------------ beds


def bed_shortage_episodes(spark: SparkSession, base_dir: str, floor: int = mon.SNAPSHOT_FLOOR) -> DataFrame:
    """When, how long and how badly each county's estimated patients exceeded its available beds.

    An episode is a run of reports that are all short of beds; days without a report do not end it.
    Counties without beds are dropped with their population, before any series is built.
    """
    beds = jobs.hospital_bed_totals(spark, base_dir).groupBy("county_key", "state").agg(F.sum("beds").alias("beds"))
    people = jobs.county_population(spark, base_dir).where(F.col("tot_pop") > floor)
    rates = cd.rates(_valid(spark, base_dir), people.join(beds.where("beds > 0"), ["county_key", "state"]))
    return shortages(mon.with_sum12(rates))


def shortages(rows: DataFrame) -> DataFrame:
    """Episodes in county-day rows with ``beds`` and ``cases_new_sum12``.

    Patients and free beds are compared as hundredths in whole numbers, so a county that
    exactly fills its beds is not short of any.
    """
    w = series_window(cd.SERIES, cd.ORDER)
    spare = 39 * F.col("beds") - 20 * F.col("cases_new_sum12")
    short = F.coalesce(spare < 0, F.lit(False))
    marked = rows.withColumns({"short": short, "newest": F.lead("date").over(w).isNull()})
    # Reports that are not short split the series: all of a run have as many of them before.
    marked = marked.withColumn("run", F.count_if(~F.col("short")).over(w))
    worst = F.max(F.struct("cases_new_sum12", (-F.col(cd.ORDER)).alias("earliest"), "date", "beds")).alias("worst")
    runs = marked.where("short").groupBy(*LABELLED, "run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("reports"),
        F.max("newest").alias("ongoing"),
        worst,
    )
    available = 39 * F.col("worst.beds")
    return runs.select(
        "county_label",
        "first_date",
        "last_date",
        "reports",
        "worst.beds",
        F.col("worst.date").alias("worst_date"),
        ((available - 20 * F.col("worst.cases_new_sum12")) / available).alias("free_bed_perc"),
        "ongoing",
    )


# ------------------------------------------------------ cases and deaths


def case_death_lag(spark: SparkSession, base_dir: str, max_lag: int = 30) -> DataFrame:
    """How many days deaths follow cases in each state, and deaths per case at that distance."""
    return lagged_deaths(jobs.state_daily_rollup(spark, base_dir), max_lag)


def lagged_deaths(daily: DataFrame, max_lag: int, period: int = mon.PERIOD_DAYS) -> DataFrame:
    """Pair each state's week of cases with its weeks of deaths up to ``max_lag`` days later.

    Later weeks come from a window frame over the same sorted series, so no join is needed.  The
    correlation is NULL for fewer than two pairs and where one side has the same value throughout.
    """
    w = series_window(["state"], cd.ORDER)
    week = w.rangeBetween(1 - period, 0)
    weekly = daily.withColumn(cd.ORDER, day_number("date")).select(
        "state", cd.ORDER, F.sum("cases_new").over(week).alias("cases"), F.sum("deaths_new").over(week).alias("deaths")
    )
    later = F.collect_list(F.struct(cd.ORDER, "deaths")).over(w.rangeBetween(0, max_lag))
    pairs = weekly.withColumn("later", later).select("state", cd.ORDER, "cases", F.explode("later").alias("then"))
    pairs = pairs.select("state", (F.col("then.day") - F.col("day")).cast("int").alias("lag"), "cases", "then.deaths")
    varied = (F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))
    spread = F.stddev_pop("cases") * F.stddev_pop("deaths")
    return pairs.groupBy("state", "lag").agg(
        F.count("*").alias("pairs"),
        F.when(varied, F.try_divide(F.covar_pop("cases", "deaths"), spread)).alias("correlation"),
        F.try_divide(F.sum("deaths").cast("double"), F.sum("cases")).alias("deaths_per_case"),
    )


# -------------------------------------------------------------- forecast

#: Weeks before the current one for which the forecast is tried too.
TRIED_WEEKS = 4
#: How much of the latest change in growth is expected to go on.
MOMENTUM = 0.5


def case_load_forecast(
    spark: SparkSession, base_dir: str, lag_days: int = cd.DEFAULT_LAG_DAYS, floor: int = mon.SNAPSHOT_FLOOR
) -> DataFrame:
    """Expected new cases per county in the week from the anchor date on, with the same forecast tried
    on the four weeks before."""
    people = jobs.county_population(spark, base_dir)
    anchor = cd.anchor_date(_valid(spark, base_dir), people, lag_days)
    return forecast(cd.rates(_valid(spark, base_dir), people.where(F.col("tot_pop") > floor)), anchor)


def forecast(rates: DataFrame, anchor: Column, period: int = mon.PERIOD_DAYS) -> DataFrame:
    """A county's usual day of the week before, carried on by the growth that all counties share.

    The usual day is the median, which corrections and days that report twice do not move.  A
    single county's growth is mostly noise, so the growth from week to week is the median over all
    counties, and half of its own latest change is expected to repeat.  Every figure of a week
    comes from rows before it.  Returns a row per county with a report on the anchor date and week.
    """
    first = -(TRIED_WEEKS + 3)
    day = F.datediff("date", anchor)
    recent = rates.where((day >= first * period) & (day <= 0)).withColumn("number", F.floor(day / period).cast("int"))
    weekly = recent.groupBy(*LABELLED, "number").agg(
        F.greatest(F.median("cases_new"), F.lit(0.0)).alias("usual"), F.sum("cases_new").alias("total")
    )
    # A county has at most one entry for each of these few weeks; week 0 holds the anchor date only.
    entries = F.sort_array(F.collect_list(F.struct("number", "usual", "total")))
    counties = weekly.groupBy(*LABELLED).agg(entries.alias("weeks"))
    each = counties.withColumn("number", F.explode(F.sequence(F.lit(-TRIED_WEEKS), F.lit(0))))

    number = F.col("number")
    ratio = lambda back: F.try_divide(_in_week(number - back, "usual"), _in_week(number - back - 1, "usual"))
    shared = lambda value: F.coalesce(F.percentile_approx(F.when(value > 0, value), 0.5), F.lit(1.0))
    growth = each.groupBy("number").agg(shared(ratio(1)).alias("growth"), shared(ratio(2)).alias("earlier"))

    known = F.filter("weeks", lambda x: x["number"] < number)
    usual = F.coalesce(F.get(known, F.size(known) - 1)["usual"], F.lit(0.0))
    carried = F.col("growth") * F.pow(F.col("growth") / F.col("earlier"), F.lit(MOMENTUM))
    reporting = each.where(F.exists("weeks", lambda x: x["number"] == 0))
    return reporting.join(growth, "number").select(
        "county_label",
        F.date_add(anchor, number * period).alias("week"),
        (period * usual * carried).alias("expected_cases"),
        F.when(number < 0, F.coalesce(_in_week(number, "total"), F.lit(0).cast("long"))).alias("actual_cases"),
    )


def _in_week(number: Column, value: str) -> Column:
    """A value of one of a county's ``weeks``; NULL without reports in that week."""
    return F.get(F.filter("weeks", lambda x: x["number"] == number), F.lit(0))[value]


# ----------------------------------------------------------------- names


#: Parts into which a state's areas are dealt, so that many tasks share the comparisons of a large state.
NAME_PARTS = 64


def county_match_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each feed county that finds no population, the most similarly spelt census areas of its state."""
    missing = jobs.unmatched_report_counties(spark, base_dir).select("county", "state")
    areas = jobs.census_slice(spark, base_dir).select(F.col("stname").alias("state"), F.array("ctyname").alias("areas"))
    return nearest_names(missing, areas)


def nearest_names(counties: DataFrame, areas: DataFrame) -> DataFrame:
    """The areas whose name, with or without its last word, takes the fewest edits from each county's.

    ``areas`` holds lists of a state's area names, any number of them for each state.  A county meets the
    areas part by part.  Each part keeps its nearest names only, so pairs are neither stored nor shuffled.
    """
    names = areas.select("state", F.explode("areas").alias("ctyname")).distinct()
    names = names.withColumn("part", F.pmod(F.xxhash64("ctyname"), F.lit(NAME_PARTS)).cast("int")).withColumn("name", bare_name("ctyname"))
    parts = names.groupBy("state", "part").agg(
        F.collect_list(F.struct("ctyname", "name", without_last_word("name").alias("short"))).alias("areas")
    )
    wanted = counties.select("county", "state", bare_name("county").alias("wanted"))
    wanted = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(NAME_PARTS - 1))))

    def measured(area: Column) -> Column:
        near = F.least(F.levenshtein("wanted", area["name"]), F.levenshtein("wanted", area["short"]))
        return F.struct(near.alias("distance"), area["ctyname"].alias("ctyname"))

    def nearer(best: Column, area: Column) -> Column:
        least = F.get(best, F.lit(0))["distance"]
        closer = least.isNull() | (area["distance"] < least)
        return F.when(closer, F.array(area)).when(area["distance"] == least, F.array_append(best, area)).otherwise(best)

    none = F.array().cast("array<struct<distance:int,ctyname:string>>")
    nearest = F.aggregate(F.transform("areas", measured), none, nearer)
    found = wanted.join(parts, ["state", "part"]).select("county", "state", F.explode(nearest).alias("area"))
    ranked = found.withColumn("place", F.rank().over(Window.partitionBy("county", "state").orderBy("area.distance")))
    return ranked.where("place = 1").select("county", "state", "area.ctyname", "area.distance")


# ------------------------------------------------------------- hospitals


def hospital_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which hospitals appeared, vanished or changed from one landed document to the next of its name."""
    return feature_changes(landed.landed_files(spark, base_dir, "hospitals"))


def feature_changes(files: DataFrame) -> DataFrame:
    """Compare every GeoJSON document with the one of the same name that landed before it.

    Landings are numbered by name.  A feature's rows in that order show where it is new, differs or
    is gone: one sort of the features, and no document is joined to another.
    """
    order = Window.partitionBy("name").orderBy("landed_at", "file_id")
    landings = files.select(
        "file_id",
        F.col("name").alias("document"),
        F.row_number().over(order).alias("turn"),
        F.lead("file_id").over(order).alias("next_file"),
    )
    values = ["name", "state_abbrev", "county", "type", "beds", "status"]
    features = landed.document_features(files)
    # If a document repeats an id, its last feature counts.
    last = features.groupBy("file_id", "feature_id").agg(F.max_by(F.struct(*values), "place").alias("now"))
    seen = last.join(landings, "file_id")
    w = Window.partitionBy("document", "feature_id").orderBy("turn")
    seen = seen.withColumns(
        {
            "before": F.when(F.lag("turn").over(w) == F.col("turn") - 1, F.lag("now").over(w)),
            "stays": F.coalesce(F.lead("turn").over(w) == F.col("turn") + 1, F.lit(False)),
        }
    )
    change = lambda file, kind, before, after: F.struct(
        F.col(file).alias("file_id"), F.lit(kind).alias("change"), before.alias("beds_before"), after.alias("beds_after")
    )
    none, now, then = F.lit(None).cast("long"), F.col("now.beds"), F.col("before.beds")
    added = F.when((F.col("turn") > 1) & F.col("before").isNull(), change("file_id", "added", none, now))
    changed = F.when(F.col("before").isNotNull() & ~F.col("now").eqNullSafe(F.col("before")), change("file_id", "changed", then, now))
    removed = F.when(F.col("next_file").isNotNull() & ~F.col("stays"), change("next_file", "removed", now, none))
    rows = seen.select("feature_id", F.explode(F.array_compact(F.array(added, changed, removed))).alias("c"))
    return rows.select("c.file_id", "feature_id", "c.change", "c.beds_before", "c.beds_after")


# ---------------------------------------------------------- publications

#: Reports up to the anchor date on which a row of the monitor depends: 14 for the load and the weeks
#: before, one for the anchor date itself, and one from which the oldest increment is taken.
MONITOR_REPORTS = 16


def published_restatements(
    spark: SparkSession, base_dir: str, lag_days: int = cd.DEFAULT_LAG_DAYS, floor: int = mon.SNAPSHOT_FLOOR
) -> DataFrame:
    """How far each day's published case load and weekly change per county moved later, once late and
    revised lines had arrived."""
    valid = _valid(spark, base_dir)
    people = jobs.county_population_region(spark, base_dir)
    large = people.where(F.col("tot_pop") > floor)
    return as_published(valid, publications(valid, people, lag_days), large).select(
        "published",
        F.col("county_label").alias("County"),
        "anchor",
        "published_cases",
        "final_cases",
        "published_wkly_diff",
        "final_wkly_diff",
    )


def publications(valid: DataFrame, population: DataFrame, lag_days: int) -> Column:
    """Every day on which lines were received, with the anchor date of that day's monitor.

    A scalar subquery: one array of ``published, anchor`` in order, as long as the feed has days.
    """
    received = valid.groupBy("county", "state", F.to_date("received_at").alias("published")).agg(F.max("date").alias("date"))
    found = cd.matched(received, population.select("county_key", "state"))
    newest = found.select("published", "date").union(received.select("published", F.lit(None).cast("date")))
    by_day = newest.groupBy("published").agg(F.max("date").alias("date"))
    days = by_day.agg(F.sort_array(F.collect_list(F.struct("published", "date"))).alias("days"))
    so_far = lambda d: F.array_max(F.transform(F.filter("days", lambda e: e["published"] <= d["published"]), lambda e: e["date"]))
    anchored = F.transform("days", lambda d: F.struct(d["published"].alias("published"), F.date_sub(so_far(d), lag_days).alias("anchor")))
    return days.select(anchored).scalar()


def as_published(valid: DataFrame, calendar: Column, population: DataFrame) -> DataFrame:
    """The monitor's load and weekly change per county as each publication of ``calendar`` gave them, and
    as all lines give them for the same anchor date.

    A county's series is one row: the versions that a day of arrivals ended with, newest date first, so it
    is as long as the feed has days.  Each publication reads the few reports it depends on from that row,
    and no report is copied, sorted or shuffled for the publications that use it.
    """
    day_end = valid.groupBy("county", "state", "date", F.to_date("received_at").alias("since")).agg(
        F.max(F.struct("received_at", "report_id", "cases")).alias("line")
    )
    version = F.struct("date", "since", F.col("line.cases").alias("cases"))
    series = day_end.groupBy("county", "state").agg(F.sort_array(F.collect_list(version), asc=False).alias("versions"))
    series = cd.matched(series, population).withColumn("versions", _with_ends("versions"))
    series = series.withColumns({"dates": F.col("versions.date"), "calendar": calendar})
    placed = F.transform("calendar", lambda p: p.withField("first", F.array_position("dates", p["anchor"]).cast("int")))
    series = series.withColumn("calendar", F.filter(placed, lambda p: p["first"] > 0))
    # A short stretch nearly always holds enough reports; the rest of the series is read where it does not.
    series = series.withColumn("read", F.transform("calendar", lambda p: _last_reports(p, F.lit(3 * MONITOR_REPORTS))))
    few = lambda p: F.least(F.size(p["then"]), F.size(p["now"])) < MONITOR_REPORTS
    whole = F.transform("read", lambda p: F.when(few(p), _last_reports(p, F.size("versions"))).otherwise(p))
    rows = series.select(*cd.SERIES, F.explode(whole).alias("p")).select(*cd.SERIES, "p.published", "p.anchor", "p.then", "p.now")
    # A county is published once its report of the anchor date is known.
    rows = rows.where(F.get("then", F.lit(0))["date"] == F.col("anchor"))
    rows = rows.withColumns({c: _steps(c) for c in ("then", "now")})
    return rows.select(
        *cd.SERIES,
        county_label("county", "state").alias("county_label"),
        "published",
        "anchor",
        _load("then").alias("published_cases"),
        _load("now").alias("final_cases"),
        _weekly_change("then").alias("published_wkly_diff"),
        _weekly_change("now").alias("final_wkly_diff"),
    )


def _with_ends(versions: str) -> Column:
    """Versions, newest first, with the day (``until``) on which the next version of the same date replaced each."""
    newer = lambda i: F.get(F.col(versions), i - 1)
    return F.transform(versions, lambda v, i: v.withField("until", F.when(newer(i)["date"] == v["date"], newer(i)["since"])))


def _last_reports(p: Column, length: Column) -> Column:
    """The newest ``MONITOR_REPORTS`` of a series up to a publication's anchor date, newest first: as known
    ``then`` and as known ``now``.  They are looked for among ``length`` versions."""
    stretch = F.slice("versions", p["first"], length)
    known = lambda v: (v["since"] <= p["published"]) & (v["until"].isNull() | (v["until"] > p["published"]))
    return F.struct(
        p["published"].alias("published"),
        p["anchor"].alias("anchor"),
        p["first"].alias("first"),
        F.slice(F.filter(stretch, known), 1, MONITOR_REPORTS).alias("then"),
        F.slice(F.filter(stretch, lambda v: v["until"].isNull()), 1, MONITOR_REPORTS).alias("now"),
    )


def _steps(reports: str) -> Column:
    """New cases of each report, newest first, and how many days before the anchor date it lies."""
    before = lambda i: F.coalesce(F.get(F.col(reports), i + 1)["cases"], F.lit(0).cast("long"))
    return F.transform(
        reports,
        lambda r, i: F.struct(
            F.datediff("anchor", r["date"]).alias("back"), F.coalesce(r["cases"] - before(i), F.lit(0).cast("long")).alias("cases_new")
        ),
    )


def _total(steps: Column) -> Column:
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s["cases_new"])


def _load(steps: str, reports: int = 14) -> Column:
    return F.when(F.size(steps) >= reports, _total(F.slice(steps, 1, reports)))


def _weekly_change(steps: str, period: int = mon.PERIOD_DAYS) -> Column:
    """Change between the two weeks before the anchor date; NULL if one has no reports."""
    last = F.filter(steps, lambda s: s["back"].between(1, period))
    prior = F.filter(steps, lambda s: s["back"].between(period + 1, 2 * period))
    return F.when((F.size(last) > 0) & (F.size(prior) > 0), relative_change(_total(last), _total(prior)))
