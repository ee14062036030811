"""One hand-worked county series through the monitors, the export and the lookups."""

from __future__ import annotations

import datetime as dt

import pytest

from epicurve.plans import jobs
from tests.tables import census_row, report, write_tables

D0 = dt.date(2020, 3, 1)
DAYS = 20

# Made-up reference pages: a divisions list and a codes table.
DIVISIONS_PAGE = (
    "<html><body><ul><li>Region 4: West<ul>"
    '<li>Division 9: <a href="/p" title="Pacific States (not yet started)">Pacific</a>'
    "<ul><li>Washington</li><li>Oregon</li><li><b>Alaska</b></li></ul></li>"
    "</ul></li></ul><ul><li>Division 1: <a title='Elsewhere'>x</a><ul><li>Texas</li></ul></li></ul></body></html>"
)
CODES_PAGE = (
    "<html><body><table><tbody>"
    "<tr><td><b>Washington</b></td><td>WA</td></tr><tr><td>Oregon</td><td>OR</td></tr><tr><td>short</td></tr>"
    "</tbody></table><table><tbody><tr><td>Texas</td><td>TX</td></tr></tbody></table></body></html>"
)


def _day(i):
    return (D0 + dt.timedelta(days=i)).isoformat()


@pytest.fixture(scope="module")
def folder(spark):
    lines, rid = [], 0
    for i in range(DAYS):
        for county in ["Big", "Small", "Gap"]:
            if county == "Gap" and i == DAYS - 4:
                continue
            rid += 1
            lines.append(report(rid, _day(i), county, "Washington", 10 * (i + 1), i))
    census = [
        census_row(1, "Washington", "Big County", 200_000),
        census_row(2, "Washington", "Small County", 50_000),
        census_row(3, "Washington", "Gap County", 300_000),
        census_row(4, "Washington", "Big County", 7, agegrp=3),
    ]
    props = lambda name, county, typ, beds: {
        "NAME": name, "STATE": "WA", "COUNTY": county, "TYPE": typ, "BEDS": beds, "STATUS": "OPEN"
    }
    geo = {"type": "Point", "coordinates": [-122.0, 47.0]}
    hospitals = [
        (1, props("A", "BIG", "GENERAL ACUTE CARE", 100), geo),
        (2, props("B", "BIG", "CRITICAL ACCESS", -999), geo),
        (3, props("C", "BIG", "CRITICAL ACCESS", None), geo),
        (4, props("D", "BIG", "PSYCHIATRIC", 500), geo),
    ]
    fetched = dt.datetime(2020, 11, 1)
    pages = [
        (1, "divisions", "https://example.test/d", fetched, DIVISIONS_PAGE),
        (2, "abbreviations", "https://example.test/a", fetched, CODES_PAGE),
        (3, "divisions", "https://example.test/d", fetched + dt.timedelta(days=1), None),
    ]
    return write_tables(
        spark,
        {"case_reports": lines, "census_estimates": census, "hospital_features": hospitals, "web_pages": pages},
    )


def test_case_load_monitor(spark, folder):
    rows = jobs.case_load_monitor(spark, folder).collect()
    assert [r["County"] for r in rows] == ["Big, Washington"]
    r = rows[0]
    assert r["date"] == D0 + dt.timedelta(days=DAYS - 4)
    assert (r["Population"], r["current_cases"], r["last_wk_cases"], r["two_wks_ago_cases"]) == (200_000, 140, 70, 70)
    assert r["cases_new_per1k_sum14"] == pytest.approx(0.7)
    assert r["wkly_diff"] == 0.0
    assert r["region"] == "Pacific States"


def test_dashboard_tables(spark, folder):
    assert [r["County"] for r in jobs.dashboard_points(spark, folder).collect()] == ["Big, Washington"]
    assert jobs.dashboard_brush_selection(spark, folder, None, None, None, None).count() == 0
    picked = jobs.dashboard_brush_selection(spark, folder, -1.0, 1.0, 0.0, 1.0).collect()
    assert [(r["rank"], r["County"]) for r in picked] == [(1, "Big, Washington")]
    stamp = jobs.dashboard_update_date(spark, folder).first()
    assert stamp["label"] == (D0 + dt.timedelta(days=DAYS - 4)).isoformat()


def test_lookups(spark, folder):
    divisions = {r["state"]: r["division"] for r in jobs.division_lookup(spark, folder).collect()}
    assert divisions == {"Washington": "Pacific States", "Oregon": "Pacific States"}
    codes = {r["abbrev"]: r["state"] for r in jobs.state_abbrev_lookup(spark, folder).collect()}
    assert codes == {"WA": "Washington", "OR": "Oregon"}


def test_beds_and_capacity(spark, folder):
    beds = jobs.hospital_bed_totals(spark, folder).collect()
    assert [(r["county_key"], r["state"], r["state_abbrev"], r["beds"]) for r in beds] == [
        ("big", "Washington", "WA", 100)
    ]
    cap = jobs.bed_capacity_monitor(spark, folder).collect()
    assert [r["county_label"] for r in cap] == ["Big, Washington"]
    r = cap[0]
    assert r["cases_new_sum12"] == 120
    assert r["free_bed_perc"] == pytest.approx((100 * 0.39 - 120 * 0.2) / (100 * 0.39))
    assert r["cases_new_delta_ma7"] == 0.0 and r["cases_new_delta_ma14"] == 0.0
    free = {r["county_label"]: r["free_bed_perc"] for r in jobs.free_bed_fraction(spark, folder).collect()}
    assert set(free) == {"Big, Washington"}


def test_backfill_matches_the_snapshot_on_its_anchor(spark, folder):
    anchor = D0 + dt.timedelta(days=DAYS - 4)
    back = [r for r in jobs.monitor_backfill(spark, folder).collect() if r["anchor"] == anchor]
    snap = jobs.case_load_monitor(spark, folder).collect()
    assert [(r["County"], r["current_cases"], r["wkly_diff"]) for r in back] == [
        (r["County"], r["current_cases"], r["wkly_diff"]) for r in snap
    ]


def test_per_capita_export_round_trip(spark, folder):
    rows = jobs.per_capita_series(spark, folder, floor=100_000).orderBy("county_label", "date").collect()
    big = [r for r in rows if r["county_label"] == "Big, Washington"]
    assert len(big) == DAYS
    assert big[0]["cases_shifted"] == 0 and big[1]["cases_shifted"] == 10
    assert big[3]["cases_new_per1k_ma"] is None
    assert big[4]["cases_new_per1k_ma"] == pytest.approx(0.05)
    assert {r["county_label"] for r in rows} == {"Big, Washington", "Gap, Washington"}
