"""The analyses against plain Python and pandas versions of what they state."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epicurve.operators import reports as rep
from epicurve.plans import analysis, jobs
from epicurve.sources import tables
from tests.compare import assert_same_rows
from tests.tables import census_row, report, write_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_shortages_brute_force(spark, folder):
    beds = jobs.hospital_bed_totals(spark, folder).toPandas().groupby(["county_key", "state"], as_index=False)["beds"].sum()
    rows = jobs.county_day_rates(spark, folder).toPandas().sort_values(["county_label", "date"])
    rows = rows[rows.tot_pop > 100_000].merge(beds[beds.beds > 0], on=["county_key", "state"])
    want = []
    for label, g in rows.groupby("county_label"):
        g = g.sort_values("date")
        sums, run = g.cases_new.rolling(12).sum().tolist(), []
        days, n = g.date.tolist(), int(g.beds.iloc[0])
        for i, total in enumerate([*sums, None]):
            if total is not None and total == total and 20 * int(total) > 39 * n:
                run.append((-int(total), days[i]))
            elif run:
                least, worst = min(run)
                want.append((label, run[0][1], run[-1][1], len(run), n, worst, (39 * n + 20 * least) / (39 * n), run[-1][1] == days[-1]))
                run = []
    got = analysis.bed_shortage_episodes(spark, folder)
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_exactly_filled_beds_are_no_shortage(spark):
    days = [dt.date(2020, 5, d) for d in range(1, 7)]
    sums = [None, 40, 39, 41, 41, 50]
    rows = [("S", "k", "C", "C, S", d, i, 20, s) for i, (d, s) in enumerate(zip(days, sums, strict=True))]
    df = spark.createDataFrame(rows, "state string, county_key string, county string, county_label string, date date, day int, beds long, cases_new_sum12 long")
    got = sorted((r.first_date.day, r.last_date.day, r.reports, r.worst_date.day, r.ongoing) for r in analysis.shortages(df).collect())
    assert got == [(2, 2, 1, 2, False), (4, 6, 3, 6, True)]


def test_death_lag_brute_force(spark, folder):
    daily = jobs.state_daily_rollup(spark, folder).toPandas()
    want = []
    for state, g in daily.groupby("state"):
        rows = {r.date: r for r in g.itertuples()}
        week = lambda day, c: sum(getattr(rows[d], c) for k in range(7) if (d := day - dt.timedelta(k)) in rows)
        for lag in range(31):
            pairs = [(week(d, "cases_new"), week(then, "deaths_new")) for d in rows if (then := d + dt.timedelta(lag)) in rows]
            if pairs:
                x, y = map(pd.Series, zip(*pairs, strict=True))
                corr = x.astype(float).corr(y.astype(float)) if x.nunique() > 1 and y.nunique() > 1 else None
                want.append((state, lag, len(pairs), corr, float(y.sum()) / x.sum() if x.sum() else None))
    got = analysis.case_death_lag(spark, folder)
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns), rel=1e-6)


def test_forecast_beats_repeating_last_week(spark, medium_dir):
    got = analysis.case_load_forecast(spark, medium_dir).toPandas()
    snapshot = jobs.anchor_snapshot(spark, medium_dir).toPandas()
    anchor = snapshot.date.iloc[0]
    assert sorted(got.week.unique()) == [anchor - dt.timedelta(7 * k) for k in (4, 3, 2, 1, 0)]
    assert len(got) == 5 * len(snapshot) and not got.duplicated(["county_label", "week"]).any()
    assert (got.expected_cases >= 0).all() and got[got.week == anchor].actual_cases.isna().all()

    rates = jobs.county_day_rates(spark, medium_dir).toPandas()
    by_day = {(r.county_label, r.date): r.cases_new for r in rates.itertuples()}
    total = lambda label, first: sum(by_day.get((label, first + dt.timedelta(k)), 0) for k in range(7))
    past = got[got.week < anchor]
    assert [total(r.county_label, r.week) for r in past.itertuples()] == past.actual_cases.tolist()
    some = past[past.actual_cases > 0]
    repeated = pd.Series([total(r.county_label, r.week - dt.timedelta(7)) for r in some.itertuples()], some.index)
    error = lambda guess: ((guess - some.actual_cases).abs() / some.actual_cases).median()
    assert error(some.expected_cases) <= 0.8 * error(repeated)


def test_forecast_ignores_later_counts(spark, small_dir):
    rates = jobs.county_day_rates(spark, small_dir).where("tot_pop > 100000")
    anchor = dt.date(2020, 12, 28)
    week = anchor - dt.timedelta(14)
    other = rates.withColumn("cases_new", F.when(F.col("date") >= F.lit(week), F.col("cases_new") * 3 + 50).otherwise(F.col("cases_new")))
    forecasts = lambda rows: {tuple(r)[:3] for r in analysis.forecast(rows, F.lit(anchor)).where(F.col("week") <= F.lit(week)).collect()}
    assert forecasts(rates) == forecasts(other) != set()


def test_forecast_of_a_new_series(spark):
    day = dt.date(2020, 12, 28)
    schema = "state string, county_key string, county string, county_label string, date date, cases_new long"
    got = analysis.forecast(spark.createDataFrame([("S", "k", "C", "C, S", day, 5)], schema), F.lit(day)).collect()
    assert [(r.expected_cases, r.actual_cases) for r in sorted(got, key=lambda r: r.week)] == [(0.0, 0)] * 4 + [(0.0, None)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_brute_force(spark, folder):
    bare = lambda name: "".join(" " if c.isspace() else c for c in name.lower()).strip()
    areas = {(r.stname, r.ctyname) for r in jobs.census_slice(spark, folder).collect()}
    want = []
    for r in jobs.unmatched_report_counties(spark, folder).collect():
        near = {}
        for state, name in areas:
            if state == r.state:
                spelt = bare(name)
                near[name] = min(_edits(bare(r.county), s) for s in {spelt, spelt.rpartition(" ")[0].strip() or spelt})
        want += [(r.county, r.state, name, n) for name, n in near.items() if n == min(near.values())]
    got = analysis.county_match_suggestions(spark, folder)
    assert want
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_nearest_names_of_odd_spellings(spark):
    counties = spark.createDataFrame([("Doña Ana", "N"), ("Dona Ana", "N"), (" KING ", "W"), ("", "W"), ("X", "none")], "county string, state string")
    areas = spark.createDataFrame([("N", ["Doña Ana County"]), ("W", ["King County", "Kong", "Ming Parish"])], "state string, areas array<string>")
    got = {tuple(r) for r in analysis.nearest_names(counties, areas).collect()}
    assert got == {
        ("Doña Ana", "N", "Doña Ana County", 0), ("Dona Ana", "N", "Doña Ana County", 1), (" KING ", "W", "King County", 0),
        ("", "W", "King County", 4), ("", "W", "Kong", 4), ("", "W", "Ming Parish", 4),
    }


def test_nearest_names_in_a_large_state_take_time_in_step_with_the_pairs(spark):
    # Made-up names: each county differs from one area by a letter and from the others by more.
    area = lambda i: "".join(chr(97 + i // 15**k % 15) * 3 for k in range(4))
    names = [f"{area(i)} County" for i in range(8000)]
    wanted = {(f"{area(i)}z", "S", f"{area(i)} County", 1) for i in range(0, 8000, 100)}
    counties = spark.createDataFrame([w[:2] for w in wanted], "county string, state string")
    began = time.monotonic()
    got = analysis.nearest_names(counties, spark.createDataFrame([("S", names)], "state string, areas array<string>")).collect()
    assert {tuple(r) for r in got} == wanted
    assert time.monotonic() - began < 60


def _changes(files):
    """Each document against the one before it, with the json module."""
    names, last, want = ("NAME", "STATE", "COUNTY", "TYPE", "BEDS", "STATUS"), {}, []
    for f in sorted(files, key=lambda f: (f["landed_at"], f["file_id"])):
        now = {x["id"]: [x["properties"].get(n) for n in names] for x in json.loads(f["content"].decode("utf-8-sig"))["features"]}
        if (before := last.get(f["name"])) is not None:
            for i in now.keys() | before.keys():
                a, b = before.get(i), now.get(i)
                if a != b:
                    kind = "added" if a is None else "removed" if b is None else "changed"
                    want.append((f["file_id"], i, kind, a and a[4], b and b[4]))
        last[f["name"]] = now
    return want


def test_hospital_changes(spark, folder):
    files = [f for f in pq.read_table(f"{folder}/landed_files.parquet").to_pylist() if f["kind"] == "hospitals"]
    got = [tuple(r) for r in analysis.hospital_change_log(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(_changes(files), key=str)


def test_hospital_changes_over_empty_and_repeated_documents(spark):
    # Made-up documents: 7 comes, changes, goes with an empty document, and comes back.
    feature = lambda i, beds, **more: {"type": "Feature", "id": i, "properties": {"NAME": "H", "BEDS": beds, **more}}
    documents = [[feature(7, 5)], [feature(7, 1), feature(7, 5, WEBSITE="x")], [feature(7, None), feature(8, -999)], [], [feature(7, None)]]
    at = dt.datetime(2020, 5, 1)
    files = [
        {"file_id": 9 - i, "kind": "hospitals", "name": "a", "landed_at": at + dt.timedelta(i), "content": json.dumps({"features": f}).encode()}
        for i, f in enumerate(documents)
    ]
    df = spark.createDataFrame([tuple(f.values()) for f in files], "file_id long, kind string, name string, landed_at timestamp_ntz, content binary")
    got = sorted((tuple(r) for r in analysis.feature_changes(df).collect()), key=str)
    assert got == sorted(_changes(files), key=str)
    assert [r[2] for r in got] == ["added", "removed", "removed", "changed", "added"]


def test_restatements_equal_reruns_on_what_was_known(spark, folder):
    got = analysis.published_restatements(spark, folder).toPandas()
    valid = rep.valid_lines(tables.case_reports(spark, folder))
    days = sorted(r[0] for r in valid.select(F.to_date("received_at")).distinct().collect())
    assert set(got.published) <= set(days)
    for day in (days[40], days[150], days[-20], days[-1]):
        known = valid.where(F.to_date("received_at") <= F.lit(day))
        want = jobs.case_load_monitor_from_lines(spark, folder, known).select("County", F.col("date").alias("anchor"), "current_cases", "wkly_diff")
        mine = got[got.published == day][["County", "anchor", "published_cases", "published_wkly_diff"]]
        assert_same_rows(want, mine.set_axis(["County", "anchor", "current_cases", "wkly_diff"], axis=1))
    last = got[got.published == days[-1]].fillna(-1)
    assert (last.published_cases == last.final_cases).all() and (last.published_wkly_diff == last.final_wkly_diff).all()


def test_reports_are_found_behind_many_later_versions(spark):
    # Made-up lines: the newest dates were revised every day, so that their versions outnumber the reports needed.
    day = lambda n: dt.date(2020, 6, 1) + dt.timedelta(n)
    sent = lambda n, k: report(100 * n + k, day(n).isoformat(), "Allen", "Ohio", 10 * (n + 1) + k, received=dt.datetime.combine(day(n + k), dt.time(9)))
    valid = rep.valid_lines(tables.case_reports(spark, write_tables(spark, {"case_reports": [sent(n, k) for n in range(40) for k in range(10)]})))
    people = spark.createDataFrame([("Ohio", "allen", "East", 200_000)], "state string, county_key string, region string, tot_pop long")
    got = {r.published: r for r in analysis.as_published(valid, analysis.publications(valid, people, 3), people).collect()}
    # On day 30 the report of day 27 has its fourth version and that of day 13 its last.
    row = got[day(30)]
    assert (row.anchor, row.published_cases, row.final_cases) == (day(27), 140 + 3 - 9, 140)


def test_a_revision_shows_from_the_day_it_arrives(spark):
    day = lambda n: dt.date(2020, 6, 1) + dt.timedelta(n)
    lines = [report(n, day(n).isoformat(), "Allen", "Ohio", 10 * (n + 1)) for n in range(30)]
    late = report(99, day(20).isoformat(), "Allen", "Ohio", 214, received=dt.datetime.combine(day(27), dt.time(9)))
    people = spark.createDataFrame([("Ohio", "allen", "East", 200_000)], "state string, county_key string, region string, tot_pop long")
    valid = rep.valid_lines(tables.case_reports(spark, write_tables(spark, {"case_reports": [*lines, late, late]})))
    load = lambda lag: {
        r.published: r.published_cases for r in analysis.as_published(valid, analysis.publications(valid, people, lag), people).collect()
    }
    week_behind = load(7)
    assert len(week_behind) == 23 and week_behind[day(19)] is None
    assert [week_behind[day(n)] for n in (20, 26, 27, 28)] == [140, 140, 144, 140]
    assert load(6)[day(26)] == 140
