"""Plan shape: filters reach the scan, hot paths stay in the JVM, windows share one shuffle."""

from __future__ import annotations

from epicurve.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_census_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.census_slice(spark, small_dir))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(agegrp), EqualTo(year,10), EqualTo(agegrp,0)]" in plan
    assert "ReadSchema: struct<census_id:bigint,stname:string,ctyname:string,year:int,agegrp:int,tot_pop:bigint>" in plan


def test_county_day_table_runs_without_python(spark, small_dir):
    plan = _plan(jobs.county_day_rates(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_case_load_windows_share_one_shuffle_of_the_feed(spark, small_dir):
    plan = _plan(jobs.case_load_monitor(spark, small_dir))
    lines = plan.splitlines()
    # The de-duplicated series are hashed once, on their series key; every window reuses that shuffle.
    series_shuffles = [
        ln for ln in lines if "Exchange hashpartitioning(state#" in ln and "county_key#" in ln and "county#" in ln
    ]
    assert len(series_shuffles) == 1
    # Python runs only to parse the divisions page (for the table and for the anchor).
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("MapInPandas") <= 2


def test_feed_lines_collapse_map_side_before_the_series_windows(spark, small_dir):
    """Repeats and revisions are reduced by a partial aggregate keyed by the day,
    so a county with a large share of the lines never lands whole in one task."""
    plan = _plan(jobs.county_day_rates(spark, small_dir))
    lines = plan.splitlines()
    day_keyed = [ln for ln in lines if "Exchange hashpartitioning(county#" in ln and "date#" in ln]
    assert len(day_keyed) == 1
    window_at = max(i for i, ln in enumerate(lines) if "Window " in ln)
    dedup_at = lines.index(day_keyed[0])
    assert dedup_at > window_at  # the printed plan lists the shuffle below (before) the windows
    assert "partial_max(" in plan


def test_name_patterns_and_unused_columns_stay_off_the_raw_lines(spark, small_dir):
    """County names get their key after repeated lines have collapsed."""
    for job in (jobs.case_load_monitor, jobs.county_day_rates):
        lines = _plan(job(spark, small_dir)).splitlines()
        for at in (i for i, ln in enumerate(lines) if "case_reports.parquet" in ln):
            shuffle = max(i for i in range(at) if "Exchange" in lines[i])
            assert not any("city" in ln or "fips" in ln for ln in lines[shuffle : at + 1])


def test_feed_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.report_county_key(spark, small_dir))
    assert "ReadSchema: struct<date:string,county:string,state:string>" in plan


def test_triage_reads_the_feed_once_and_combines_map_side(spark, small_dir):
    """Ingestion gets both the clean and the quarantined lines from one scan."""
    from epicurve.operators.reports import triage
    from epicurve.sources import tables

    plan = _plan(triage(tables.case_reports(spark, small_dir)))
    assert plan.count("case_reports.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max(" in plan
