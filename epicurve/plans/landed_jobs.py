"""Jobs that read source files as they landed, the daily refresh of everything published from
them, and the tooltip labels of populations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicurve import sinks
from epicurve.functions.dates import parse_iso_date
from epicurve.operators import census as census_ops
from epicurve.operators.relational import sorted_output, task_count
from epicurve.operators.udfs import apply_scalar
from epicurve.plans import county_day as cd
from epicurve.plans import jobs
from epicurve.plans import monitors as mon
from epicurve.schemas import SHEET_COLUMNS
from epicurve.settings import job_dir
from epicurve.sinks.releases import Releases
from epicurve.sources import landed, tables, workbooks

CENSUS_CODES = {"STATE": "state_code", "COUNTY": "county_code"}
CENSUS_NUMBERS = {"SUMLEV": "int", "STATE": "int", "COUNTY": "int", "YEAR": "int", "AGEGRP": "int",
                  "TOT_POP": "bigint", "TOT_MALE": "bigint", "TOT_FEMALE": "bigint"}
CENSUS_ORDER = ["SUMLEV", "STATE", "COUNTY", "STNAME", "CTYNAME", "YEAR", "AGEGRP", "TOT_POP", "TOT_MALE", "TOT_FEMALE"]


def feed_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the cumulative feed from landed CSV files and keep one current line per county and day.

    Lines without a valid date go to a quarantine table with the file they came from.  Of
    several lines for a day the one that landed last counts.  Both tables are stored.
    """
    return store_feed(spark, base_dir, job_dir(spark, "feed_file_ingest", base_dir))


def store_feed(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Parse the landed feed files once and store their lines, the bad ones and the current ones
    below ``out``; returns the current lines."""
    columns = ["date", "county", "state", "fips", "cases", "deaths"]
    landed.csv_lines(landed.landed_files(spark, base_dir, "reports"), columns).write.mode("overwrite").parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    day = parse_iso_date("date")
    lines.where(day.isNull()).select("file_id", *columns).write.mode("overwrite").parquet(f"{out}/quarantine")
    typed = lines.where(day.isNotNull()).select(
        "county", "state", day.alias("date"), F.col("landed_at").alias("received_at"), "file_id",
        landed.whole_number("cases").alias("cases"), landed.whole_number("deaths").alias("deaths"),
        landed.whole_number("fips", "int").alias("fips"),
    )
    line = F.max(F.struct("received_at", "file_id", "cases", "deaths", "fips")).alias("line")
    current = typed.groupBy("county", "state", "date").agg(line).select(
        "date", "county", "state", "line.fips", "line.cases", "line.deaths", "line.received_at", "line.file_id"
    )
    current.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def census_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the population estimates from the newest landed Latin-1 CSV file of each name."""
    files = landed.last_landed(landed.landed_files(spark, base_dir, "population"))
    lines = landed.csv_lines(files, CENSUS_ORDER, "latin-1")
    typed = {c: landed.whole_number(c, CENSUS_NUMBERS[c]) if c in CENSUS_NUMBERS else F.col(c) for c in CENSUS_ORDER}
    return lines.select(*[value.alias(CENSUS_CODES.get(c, c.lower())) for c, value in typed.items()])


def hospital_geojson_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read hospital properties from the newest landed GeoJSON document of each name."""
    return landed.hospital_properties(landed.last_landed(landed.landed_files(spark, base_dir, "hospitals")))


def workbook_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the case and death sheets of the newest landed workbook of each name into typed
    daily rows per county.  Rows without a readable day stay, with NULL."""
    files = landed.last_landed(landed.landed_files(spark, base_dir, "workbook"))
    names = {sheet: [header for header, _ in columns] for sheet, columns in SHEET_COLUMNS.items()}
    return workbooks.sheet_rows(files, "file_id", names)


def published_refresh(
    spark: SparkSession,
    base_dir: str,
    lag_days: int = cd.DEFAULT_LAG_DAYS,
    floor: int = mon.SNAPSHOT_FLOOR,
    export_floor: int = 1_000_000,
) -> DataFrame:
    """Refresh everything the dashboard publishes from the landed files, in one run.

    Writes, and then releases together: the feed lines (``lines``, ``quarantine``, ``clean``),
    the population table with keys and divisions (``population``), the full history of large
    counties as JSON records (``series``), and the rows of the dashboard (``dashboard``), which
    are returned with the day they stand for.

    Every run reads all landed files, so neither the order of deliveries nor the number
    of runs between them changes the result.  A run that stops early releases nothing.
    """
    releases = Releases(spark, job_dir(spark, "published_refresh", base_dir))
    out = releases.next()
    clean = store_feed(spark, base_dir, out)
    dimension = census_ops.dimension(census_file_ingest(spark, base_dir), jobs.division_lookup(spark, base_dir))
    sinks.write_table(dimension, f"{out}/population", partition_by=["year"])

    people = census_ops.keyed_population(spark.read.parquet(f"{out}/population"))
    everyone, grouped = people.drop("region"), people.where(F.col("region").isNotNull())
    large = cd.current_rates(clean, everyone.where(F.col("tot_pop") > export_floor))
    sinks.write_json_records(sorted_output(jobs.per_capita_rows(large), tasks=task_count(clean)), f"{out}/series")

    frame = mon.case_load_frame(cd.current_rates(clean, grouped.where(F.col("tot_pop") > floor)))
    monitor = mon.at_anchor(frame, cd.anchor_date(clean, grouped, lag_days), floor)
    columns = [*jobs.DASHBOARD_COLUMNS, "date"]
    rows = jobs.case_load_output(mon.on_dashboard(monitor), columns).withColumnRenamed("date", "updated")
    sinks.write_table(rows, f"{out}/dashboard")
    releases.release()
    return releases.read("dashboard")


def value_transform(spark: SparkSession, base_dir: str, fn: Callable[[int], str] = "{:,}".format) -> DataFrame:
    """Label each population with a caller's function, by default with commas between thousands."""
    census = tables.census_estimates(spark, base_dir).select("census_id", "tot_pop")
    return apply_scalar(census, "tot_pop", fn, T.StringType(), "label")
