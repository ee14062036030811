"""Feed validation, the current line per county-day, audits and upserts."""

from __future__ import annotations

import datetime as dt

from epicurve.operators import reports as rep
from epicurve.plans import jobs
from epicurve.schemas import CASE_REPORTS
from epicurve.streaming.feed import read_clean_store, upsert_batch
from tests.tables import report, write_tables

T0 = dt.datetime(2020, 3, 2, 8, 0)

# A made-up feed: a repeat, a revision, a late line and bad dates.
LINES = [
    report(1, "2020-03-01", "King", "Washington", 5),
    report(1, "2020-03-01", "King", "Washington", 5),
    report(2, "2020-03-02", "King", "Washington", 9),
    report(3, "2020-03-02", "King", "Washington", 8, received=T0 + dt.timedelta(days=3)),
    report(4, "2020-03-01", "king", "Washington", 1),
    report(5, "bad", "King", "Washington", 1),
    report(6, "2020-02-30", "King", "Washington", 1),
    report(7, "", "King", "Washington", 1),
    report(8, "2020-03-03", "King", "Washington", None, received=T0 + dt.timedelta(days=20)),
]


def test_current_lines_pick_latest_version(spark):
    raw = spark.createDataFrame(LINES, CASE_REPORTS)
    got = {(r["county"], str(r["date"])): (r["report_id"], r["cases"]) for r in rep.current_lines(rep.valid_lines(raw)).collect()}
    assert got == {
        ("King", "2020-03-01"): (1, 5),
        ("King", "2020-03-02"): (3, 8),
        ("king", "2020-03-01"): (4, 1),
        ("King", "2020-03-03"): (8, None),
    }


def test_tie_on_received_at_goes_to_greater_report_id(spark):
    same = dt.datetime(2020, 3, 5)
    lines = [report(10, "2020-03-01", "A", "S", 1, received=same), report(11, "2020-03-01", "A", "S", 2, received=same)]
    raw = spark.createDataFrame(lines, CASE_REPORTS)
    assert rep.current_lines(rep.valid_lines(raw)).first()["cases"] == 2


def test_quarantine_lists_each_bad_line_once(spark):
    raw = spark.createDataFrame(LINES + [LINES[5]], CASE_REPORTS)
    got = sorted((r["report_id"], r["raw_date"], r["reason"]) for r in rep.quarantine_lines(raw).collect())
    assert got == [(5, "bad", "bad_date"), (6, "2020-02-30", "bad_date"), (7, "", "bad_date")]


def test_ingest_writes_both_tables_and_reruns_the_same(spark):
    folder = write_tables(spark, {"case_reports": LINES})
    first = sorted(jobs.ingest_case_reports(spark, folder).collect())
    second = sorted(jobs.ingest_case_reports(spark, folder).collect())
    assert first == second and len(first) == 4
    bad = jobs.case_reports_quarantine(spark, folder)
    assert sorted(r["report_id"] for r in bad.collect()) == [5, 6, 7]


def test_revision_audit(spark):
    raw = spark.createDataFrame(LINES, CASE_REPORTS)
    rows = rep.revision_audit(rep.valid_lines(raw)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["versions"], r["first_cases"], r["final_cases"], r["cases_change"], r["lag_days"]) == (2, 9, 8, -1, 2)


def test_as_of_uses_lines_known_by_then(spark):
    raw = spark.createDataFrame(LINES, CASE_REPORTS)
    known = rep.current_lines(rep.valid_lines(rep.known_at(raw, "2020-03-03 00:00:00")))
    got = {(r["county"], str(r["date"])): r["cases"] for r in known.collect()}
    assert got == {("King", "2020-03-01"): 5, ("King", "2020-03-02"): 9, ("king", "2020-03-01"): 1}


def test_upsert_in_any_batching_equals_ingest(spark, tmp_path):
    raw = spark.createDataFrame(LINES, CASE_REPORTS)
    expected = sorted(rep.current_lines(rep.valid_lines(raw)).select(*rep.CLEAN_COLUMNS).collect())
    late_first = [LINES[3], LINES[8]], [LINES[0], LINES[2], LINES[5]], LINES
    store = str(tmp_path / "store")
    for batch in late_first:
        upsert_batch(spark.createDataFrame(batch, CASE_REPORTS), store, buckets=4)
    upsert_batch(spark.createDataFrame(late_first[0], CASE_REPORTS), store, buckets=4)
    assert sorted(read_clean_store(spark, store).collect()) == expected


def test_one_pass_triage_gives_the_clean_and_quarantined_lines(spark, data_root):
    """The single aggregate behind the ingest job equals the two separate steps,
    on the made-up feed and on the odd-rows copy of the feed table."""
    import os

    feeds = [spark.createDataFrame(LINES + [LINES[5]], CASE_REPORTS)]
    odd = os.path.join(data_root, "odd", "case_reports.parquet")
    if os.path.isdir(odd) or os.path.isfile(odd):
        feeds.append(spark.read.schema(CASE_REPORTS).parquet(odd))
    for raw in feeds:
        triaged = rep.triage(raw)
        clean = rep.current_lines(rep.valid_lines(raw)).select(*rep.CLEAN_COLUMNS)
        assert sorted(rep.clean_of(triaged).collect()) == sorted(clean.collect())
        bad = rep.quarantine_lines(raw).select("report_id", "raw_date", "county", "state", "received_at", "reason")
        assert sorted(rep.quarantine_of(triaged).collect()) == sorted(bad.collect())
