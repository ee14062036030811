"""Jobs that judge the feed and the published signal, against plain Python and pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from epicurve.operators import reports as rep
from epicurve.plans import jobs
from epicurve.schemas import CASE_REPORTS
from tests.tables import census_row, report, write_tables


def _at(text):
    return dt.datetime.fromisoformat(text)


def test_delays_of_a_worked_feed(spark):
    # Made-up lines: one early, one revised twice, one beyond the greatest lag.
    lines = [
        report(1, "2020-03-10", "King", "Washington", 5, received=_at("2020-03-08 10:00")),
        report(2, "2020-03-11", "King", "Washington", 6, received=_at("2020-03-11 23:59")),
        report(3, "2020-03-11", "King", "Washington", 7, received=_at("2020-03-12 00:00")),
        report(4, "2020-03-11", "King", "Washington", 8, received=_at("2020-03-14 09:00")),
        report(5, "2020-03-12", "King", "Washington", 9, received=_at("2020-04-30 09:00")),
        report(6, "bad", "King", "Washington", 9),
    ]
    for feed in (lines, lines + lines[:4]):
        valid = rep.valid_lines(spark.createDataFrame(feed, CASE_REPORTS))
        rows = sorted(rep.arrival_profile(valid, 4).collect(), key=lambda r: r.lag)
        assert [(r.lag, r.keys, r.arrived, r.settled) for r in rows] == [
            (0, 3, 2, 1), (1, 3, 2, 1), (2, 3, 2, 1), (3, 3, 2, 2), (4, 3, 2, 2)
        ]
        assert rows[0].arrived_share == pytest.approx(2 / 3) and rows[4].settled_share == pytest.approx(2 / 3)


def test_delay_laws(spark, small_dir):
    table = jobs.reporting_delay_profile(spark, small_dir).toPandas().sort_values(["state", "lag"])
    assert (table.settled <= table.arrived).all() and (table.arrived <= table["keys"]).all()
    steps = table.groupby("state")[["arrived", "settled"]].diff().dropna()
    assert (steps >= 0).all().all() and (table.groupby("state").lag.count() == 31).all()


def _expected_backtest(history: pd.DataFrame) -> dict:
    changes = {(r.County, r.anchor): r.wkly_diff for r in history.itertuples() if -3 < r.wkly_diff < 3}
    pairs: dict = {}
    for (county, day), now in changes.items():
        then = changes.get((county, day + dt.timedelta(days=7)))
        if then is not None:
            pairs.setdefault(day, []).append((now, then))
    out = {}
    for day, found in pairs.items():
        now, then = (pd.Series(side) for side in zip(*found))
        varied = now.nunique() > 1 and then.nunique() > 1
        same = sum((a > 0) == (b > 0) for a, b in found) / len(found)
        out[day] = (len(found), now.corr(then) if varied else None, same)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_backtest_equals_pandas(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = _expected_backtest(jobs.monitor_backfill(spark, folder).toPandas())
    got = {r.anchor: (r.counties, r.correlation, r.same_direction) for r in jobs.signal_backtest(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    for day, values in want.items():
        for value, expected in zip(got[day], values, strict=True):
            assert value == (expected if expected is None else pytest.approx(expected, rel=1e-9, abs=1e-9)), day


def test_backtest_of_equal_and_single_counties(spark):
    """Two counties with the same steady growth have no correlation, nor has a single one."""
    start = dt.date(2020, 3, 1)
    rows = []
    for county, days in (("King", 40), ("Lane", 35)):
        for i in range(days):
            rows.append(report(len(rows), str(start + dt.timedelta(days=i)), county, "Washington", 10 * (i + 1)))
    page = (
        "<ul><li>West<ul><li>Division 9: <a title='Pacific'>Pacific</a><ul><li>Washington</li></ul></li></ul></li></ul>"
    )
    folder = write_tables(
        spark,
        {
            "case_reports": rows,
            "census_estimates": [census_row(i, "Washington", f"{c} County", 200_000) for i, c in enumerate(["King", "Lane"])],
            "web_pages": [(1, "divisions", "made-up", dt.datetime(2020, 1, 1), page)],
        },
    )
    got = {r.anchor: r for r in jobs.signal_backtest(spark, folder).collect()}
    assert {r.counties for r in got.values()} == {1, 2}
    assert all(r.correlation is None for r in got.values())
    assert got[max(got)].same_direction == 1.0  # both weeks unchanged


def test_weeks_of_one_source_only_stay(spark):
    # Made-up counts; 2020-03-02 is a Monday.
    folder = write_tables(
        spark,
        {
            "case_reports": [
                report(1, "2020-03-02", "King", "Washington", 5, 1),
                report(2, "2020-03-08", "King", "Washington", 9, 1),
                report(3, "2020-03-09", "King", "Washington", None, None),
                report(4, "2020-03-02", "Lane", "Oregon", 3),
            ],
            "workbook_rows": [
                (1, "w-2020-03-20", "Cases", "King", dt.date(2020, 3, 3), 6, None),
                (2, "w-2020-03-20", "Cases", "King", dt.date(2020, 3, 3), 6, None),
                (3, "w-2020-03-20", "Cases", "King", dt.date(2020, 3, 16), None, None),
                (4, "w-2020-03-20", "Deaths", "Unassigned", dt.date(2020, 3, 8), None, 2),
                (5, "w-2020-03-20", "Cases", "King", None, 50, None),
                (6, "w-2020-03-01", "Cases", "King", dt.date(2020, 3, 3), 70, None),
            ],
        },
    )
    got = {(r[0], str(r[1])): tuple(r[2:]) for r in jobs.source_reconciliation(spark, folder).collect()}
    assert got == {
        ("King", "2020-03-02"): (9, 12, 3, 1, None, None),
        ("King", "2020-03-09"): (0, None, None, 0, None, None),
        ("King", "2020-03-16"): (None, 0, None, None, None, None),
        ("Unassigned", "2020-03-02"): (None, None, None, None, 2, None),
    }
