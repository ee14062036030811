"""How rows are dealt out to tasks: the memory of a task and the shuffles of a merge."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from epicurve import sinks
from epicurve.operators import census, reports as rep
from epicurve.operators.relational import sorted_output, task_count
from epicurve.plans import county_day as cd, jobs
from epicurve.sources import tables
from tests.tables import census_row, report, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _valid(spark):
    lines = [report(n, f"2020-06-{n + 1:02d}", "Allen", "Ohio", 10 * n) for n in range(20)]
    return rep.valid_lines(tables.case_reports(spark, write_tables(spark, {"case_reports": lines})))


def test_series_are_dealt_to_a_fixed_number_of_tasks(spark):
    people = spark.createDataFrame([("Ohio", "allen", 200_000)], "state string, county_key string, tot_pop long")
    assert "REPARTITION_BY_NUM" in _plan(cd.rates(_valid(spark), people))


def _dealt(plan: str, how: str) -> set[int]:
    """Numbers of tasks that rows are dealt out to by ``how``."""
    return {int(n) for n in re.findall(how + r"partitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)}


@pytest.fixture
def long_feed(spark):
    """A folder whose feed as many tasks read as a large one, and the number of tasks that sort it."""
    lines = [report(n, f"2020-06-{n % 30 + 1:02d}", f"County{n}", "Ohio", n) for n in range(2000)]
    people = [census_row(n, "Ohio", f"County{n} County", 5) for n in range(9)]
    folder = write_tables(spark, {"case_reports": lines, "census_estimates": people})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    tasks = task_count(tables.case_reports(spark, folder))
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    yield folder, tasks
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("job", [jobs.rolling_sum_14, jobs.rolling_sum_7_per1k, jobs.county_day_rates, jobs.rolling_mean_5])
def test_the_tasks_of_series_grow_with_the_feed(spark, long_feed, job):
    folder, tasks = long_feed
    assert _dealt(_plan(job(spark, folder)), "hash") == {tasks}


def test_the_tasks_of_an_export_grow_with_the_feed(spark, long_feed, monkeypatch):
    folder, tasks = long_feed
    exported = []
    monkeypatch.setattr(sinks, "write_json_records", lambda df, path: exported.append(_plan(df)))
    monkeypatch.setattr(sinks, "read_json_records", lambda *args: None)
    jobs.county_series_export(spark, folder)
    assert _dealt(exported[0], "hash") == _dealt(exported[0], "range") == {tasks}


def test_lines_are_sorted_once_per_step_and_never_in_the_tasks_that_read_them(spark):
    people = spark.createDataFrame([("Ohio", "allen", 200_000)], "state string, county_key string, tot_pop long")
    plan = _plan(cd.rates(_valid(spark), people)).splitlines()
    sorts = [n for n, line in enumerate(plan) if "- Sort [" in line]
    assert len(sorts) == 2  # for the current line of a day, and for the windows
    assert any("Exchange" in line for line in plan[sorts[-1] :])


def test_exports_are_sorted_range_by_range(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("county_label"), F.col("id").alias("date"))
    out = sorted_output(df)
    assert "REPARTITION_BY_NUM" in _plan(out)
    assert [r.county_label for r in out.collect()] == list(range(1000))


def test_a_merge_shuffles_each_line_once(spark):
    clean = rep.current_lines(_valid(spark)).localCheckpoint()
    merged = rep.merge_current(clean, clean, {"bucket": F.length("county")})
    assert _plan(merged).count("Exchange") == 1
    assert merged.count() == 20 and set(merged.select("bucket").distinct().collect()) == {(5,)}


def test_the_census_dimension_is_in_order_of_year(spark):
    folder = write_tables(spark, {"census_estimates": [census_row(n, "Ohio", f"A{n} County", 5) for n in range(5)]})
    rows = tables.census_estimates(spark, folder).withColumn("year", (10 - F.col("census_id")).cast("int")).coalesce(1)
    divisions = spark.createDataFrame([("Ohio", "East")], "state string, division string")
    assert [r.year for r in census.dimension(rows, divisions).collect()] == [6, 7, 8, 9, 10]
