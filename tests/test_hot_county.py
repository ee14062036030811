"""A county that sends most of the feed's lines: results stay whole and exact.

The tables are made up for the test.  One county sends every day many
exact copies and several revisions of its line; the county-day table, the
increments and the gap audit must equal a brute-force pandas computation
over the same lines.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

from epicurve.plans import jobs
from tests.tables import census_row, report, write_tables

HOT = ("Hotspot", "Washington")
QUIET = [("Calm", "Washington"), ("Still", "Oregon")]


def _feed():
    rows = []
    rid = 0
    start = dt.date(2020, 3, 1)
    for d in range(40):
        day = start + dt.timedelta(days=d)
        text = day.isoformat()
        # The hot county: three revisions a day, each sent in many exact copies.
        for rev in range(3):
            rid += 1
            received = dt.datetime.combine(day, dt.time(18 + rev, 0))
            line = report(rid, text, *HOT, cases=100 * d + 7 * rev, deaths=d + rev, received=received)
            rows.extend([line] * 12)
        # Quiet counties: one line a day, with a gap of three days.
        if d in (10, 11, 12):
            continue
        for i, (county, state) in enumerate(QUIET):
            rid += 1
            rows.append(report(rid, text, county, state, cases=5 * d + i, deaths=0))
    return rows


def _census():
    return [
        census_row(1, "Washington", "Hotspot County", 500_000),
        census_row(2, "Washington", "Calm County", 150_000),
        census_row(3, "Oregon", "Still County", 120_000),
    ]


def _brute_force(rows):
    df = pd.DataFrame(rows, columns=["report_id", "date", "county", "state", "fips", "cases", "deaths", "received_at"])
    current = (
        df.sort_values(["received_at", "report_id"]).groupby(["county", "state", "date"], as_index=False).last()
    )
    current = current.sort_values(["county", "state", "date"])
    for m in ["cases", "deaths"]:
        prev = current.groupby(["county", "state"])[m].shift(1).fillna(0)
        current[m + "_new"] = (current[m] - prev).astype("int64")
    current["date"] = pd.to_datetime(current["date"]).dt.date
    return current


def test_hot_county_gives_exact_county_day_rows(spark):
    rows = _feed()
    hot_share = sum(1 for r in rows if (r[2], r[3]) == HOT) / len(rows)
    assert hot_share > 1 / 3
    folder = write_tables(spark, {"case_reports": rows, "census_estimates": _census()})
    want = _brute_force(rows)

    got = jobs.daily_increments(spark, folder).toPandas().sort_values(["county", "state", "date"])
    assert len(got) == len(want)
    for c in ["county", "state", "date", "cases", "deaths", "cases_new", "deaths_new"]:
        assert got[c].tolist() == want[c].tolist(), c

    rates = jobs.county_day_rates(spark, folder).toPandas().sort_values(["county", "state", "date"])
    assert rates.cases_new.astype("int64").tolist() == want.cases_new.tolist()
    hot = rates[rates.county == HOT[0]]
    assert len(hot) == 40
    assert hot.cases_new_per1k.round(9).tolist() == (hot.cases_new * 1000 / 500_000).round(9).tolist()


def test_hot_county_gap_audit_and_revisions(spark):
    rows = _feed()
    folder = write_tables(spark, {"case_reports": rows, "census_estimates": _census()})
    gaps = jobs.reporting_gap_audit(spark, folder).toPandas().sort_values("county")
    assert gaps.county.tolist() == ["Calm", "Still"]
    assert gaps.days.tolist() == [3, 3]
    audit = jobs.report_revision_audit(spark, folder).toPandas()
    assert set(audit.county) == {HOT[0]}
    assert len(audit) == 40
    assert set(audit.versions) == {3}
    assert set(audit.cases_change) == {14}


def test_a_bad_line_sent_many_times_is_quarantined_once(spark):
    rows = _feed()
    # A made-up bad line that makes up most of the feed by itself.
    bad = report(999_999, "2020-13-45", *HOT, cases=1)
    rows = rows + [bad] * (2 * len(rows))
    folder = write_tables(spark, {"case_reports": rows, "census_estimates": _census()})
    quarantined = jobs.case_reports_quarantine(spark, folder).collect()
    assert [(r["report_id"], r["raw_date"]) for r in quarantined] == [(999_999, "2020-13-45")]
    clean = jobs.ingest_case_reports(spark, folder)
    assert clean.count() == len(_brute_force(_feed()))
