"""The monitors against a brute-force pandas computation over the county-day table.

The county-day table itself is checked against SQL elsewhere; here its
rows are pulled into pandas and every monitor value is recomputed series by
series with pandas' own rolling windows.  Each check runs on the sf0.01
tables and on the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from epicurve.plans import jobs


def _weekly(frame: pd.DataFrame) -> pd.DataFrame:
    """Per row: week totals over [D-7, D) and [D-14, D-7) of the row's county."""
    out = []
    for _, g in frame.groupby("county_label"):
        s = g.set_index(pd.to_datetime(g["date"]))["cases_new"].astype("float64")
        last = s.rolling("7D", closed="left").sum()
        last_n = s.rolling("7D", closed="left").count()
        both = s.rolling("14D", closed="left").sum()
        both_n = s.rolling("14D", closed="left").count()
        prior, prior_n = both - last.fillna(0), both_n - last_n.fillna(0)
        ok = (last_n > 0) & (prior_n > 0)
        w = pd.DataFrame(
            {
                "county_label": g["county_label"].values,
                "date": g["date"].values,
                "last_wk_cases": last.where(ok).values,
                "two_wks_ago_cases": prior.where(ok).values,
            }
        )
        out.append(w)
    w = pd.concat(out)
    w["wkly_diff"] = (w.last_wk_cases - w.two_wks_ago_cases) / w.two_wks_ago_cases.where(w.two_wks_ago_cases != 0)
    return w


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def base(spark, folder):
    rates = jobs.county_day_rates(spark, folder).toPandas().sort_values(["county_label", "date"])
    g = rates.groupby("county_label")
    rates["sum14"] = g.cases_new.transform(lambda x: x.rolling(14).sum())
    rates["sum12"] = g.cases_new.transform(lambda x: x.rolling(12).sum())
    return rates.merge(_weekly(rates), on=["county_label", "date"])


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_case_load_monitor_brute_force(spark, folder, base):
    regions = jobs.county_population_region(spark, folder).toPandas()[["state", "county_key", "region"]]
    b = base.merge(regions, on=["state", "county_key"])
    anchor = b.date.max() - pd.Timedelta(days=3)
    want = b[(b.date == anchor) & (b.tot_pop > 100_000)].set_index("county_label")
    got = jobs.case_load_monitor(spark, folder).toPandas().set_index("County")
    assert sorted(got.index) == sorted(want.index) and len(got) > 0
    for label, row in got.iterrows():
        w = want.loc[label]
        assert row.region == w.region
        assert _same(row.current_cases, w.sum14)
        assert _same(row.cases_new_per1k_sum14, None if pd.isna(w.sum14) else w.sum14 / w.tot_pop * 1000)
        for c in ["last_wk_cases", "two_wks_ago_cases", "wkly_diff"]:
            assert _same(None if pd.isna(row[c]) else float(row[c]), None if pd.isna(w[c]) else float(w[c])), (label, c)


def test_monitor_backfill_brute_force(spark, folder, base):
    regions = jobs.county_population_region(spark, folder).toPandas()[["state", "county_key", "region"]]
    b = base.merge(regions, on=["state", "county_key"])
    want = b[b.tot_pop > 100_000].set_index(["date", "county_label"]).sort_index()
    got = jobs.monitor_backfill(spark, folder).toPandas().set_index(["anchor", "County"]).sort_index()
    assert len(got) == len(want)
    assert list(got.index) == list(want.index)
    for c, wc in [("current_cases", "sum14"), ("wkly_diff", "wkly_diff"), ("last_wk_cases", "last_wk_cases")]:
        g, w = got[c].astype("float64").to_numpy(), want[wc].astype("float64").to_numpy()
        assert all(_same(None if pd.isna(x) else x, None if pd.isna(y) else y) for x, y in zip(g, w)), c


def test_bed_capacity_monitor_brute_force(spark, folder, base):
    beds = jobs.hospital_bed_totals(spark, folder).toPandas()[["county_key", "state", "beds"]]
    anchor = base.date.max() - pd.Timedelta(days=3)
    snap = base[(base.date == anchor) & (base.tot_pop > 100_000)].merge(beds, on=["county_key", "state"], how="left")
    avail = snap.beds * 0.39
    snap["free_bed_perc"] = (avail - snap.sum12 * 0.2) / avail.where(avail != 0)
    keep = (snap.wkly_diff > -3) & (snap.wkly_diff < 3) & (snap.free_bed_perc > -10)
    want = snap[keep].set_index("county_label")
    got = jobs.bed_capacity_monitor(spark, folder).toPandas().set_index("county_label")
    assert sorted(got.index) == sorted(want.index)
    for label, row in got.iterrows():
        assert _same(row.free_bed_perc, want.loc[label].free_bed_perc)
        assert _same(float(row.cases_new_sum12), float(want.loc[label].sum12))


def test_capacity_backfill_brute_force(spark, folder, base):
    """Every date as anchor: the trimmed free-bed rows, one per (anchor, county)."""
    beds = jobs.hospital_bed_totals(spark, folder).toPandas()[["county_key", "state", "beds"]]
    rows = base[base.tot_pop > 100_000].merge(beds, on=["county_key", "state"], how="left")
    avail = rows.beds * 0.39
    rows["free_bed_perc"] = (avail - rows.sum12 * 0.2) / avail.where(avail != 0)
    keep = (rows.wkly_diff > -3) & (rows.wkly_diff < 3) & (rows.free_bed_perc > -10)
    want = rows[keep].set_index(["date", "county_label"]).sort_index()
    got = jobs.capacity_backfill(spark, folder).toPandas().set_index(["anchor", "county_label"]).sort_index()
    assert list(got.index) == list(want.index)
    for c, wc in [("free_bed_perc", "free_bed_perc"), ("cases_new_sum12", "sum12"), ("wkly_diff", "wkly_diff")]:
        g, w = got[c].astype("float64").to_numpy(), want[wc].astype("float64").to_numpy()
        assert all(_same(None if pd.isna(x) else x, None if pd.isna(y) else y) for x, y in zip(g, w)), c


def test_free_bed_fraction_brute_force(spark, folder, base):
    """Untrimmed free-bed estimate of every snapshot county (no division needed)."""
    beds = jobs.hospital_bed_totals(spark, folder).toPandas()[["county_key", "state", "beds"]]
    anchor = base.date.max() - pd.Timedelta(days=3)
    snap = base[(base.date == anchor) & (base.tot_pop > 100_000)].merge(beds, on=["county_key", "state"], how="left")
    avail = snap.beds * 0.39
    snap["free_bed_perc"] = (avail - snap.sum12 * 0.2) / avail.where(avail != 0)
    want = snap.set_index("county_label").sort_index()
    got = jobs.free_bed_fraction(spark, folder).toPandas().set_index("county_label").sort_index()
    assert list(got.index) == list(want.index)
    for c, wc in [("free_bed_perc", "free_bed_perc"), ("cases_new_sum12", "sum12"), ("beds", "beds")]:
        g, w = got[c].astype("float64").to_numpy(), want[wc].astype("float64").to_numpy()
        assert all(_same(None if pd.isna(x) else x, None if pd.isna(y) else y) for x, y in zip(g, w)), c


def test_dashboard_points_and_update_date(spark, folder):
    monitor = jobs.case_load_monitor(spark, folder).toPandas()
    keep = (monitor.wkly_diff > -3) & (monitor.wkly_diff < 3) & (monitor.cases_new_per1k_sum14 > 0)
    want = sorted(monitor[keep].County)
    got = jobs.dashboard_points(spark, folder).toPandas()
    assert sorted(got.County) == want
    rates = jobs.county_day_rates(spark, folder).toPandas()
    regions = jobs.county_population_region(spark, folder).toPandas()[["state", "county_key"]]
    dates = rates.merge(regions, on=["state", "county_key"]).date
    stamp = jobs.dashboard_update_date(spark, folder).collect()
    assert len(stamp) == 1
    expected = dates.max() - pd.Timedelta(days=3)
    assert stamp[0]["anchor_date"] == expected
    assert stamp[0]["label"] == expected.isoformat()


def test_unmatched_hospital_beds_brute_force(spark, folder):
    beds = jobs.hospital_bed_totals(spark, folder).toPandas()
    keys = jobs.county_day_rates(spark, folder).toPandas()[["county_key", "state"]].drop_duplicates()
    merged = beds.merge(keys, on=["county_key", "state"], how="left", indicator=True)
    want = sorted(map(tuple, merged[merged._merge == "left_only"][["county_key", "state", "state_abbrev"]].values))
    got = jobs.unmatched_hospital_beds(spark, folder).toPandas()
    assert sorted(map(tuple, got[["county_key", "state", "state_abbrev"]].values)) == want


def test_brush_selection_ranks_points_inside_the_rectangle(spark, folder):
    assert jobs.dashboard_brush_selection(spark, folder).count() == 0
    points = jobs.dashboard_points(spark, folder).toPandas()
    inside = points[points.wkly_diff.between(-0.5, 0.5) & points.cases_new_per1k_sum14.between(0.0, 5.0)]
    want = inside.sort_values(["cases_new_per1k_sum14", "County"], ascending=[False, True]).County.tolist()
    got = jobs.dashboard_brush_selection(spark, folder, -0.5, 0.5, 0.0, 5.0).toPandas().sort_values("rank")
    assert got.County.tolist() == want
    assert got["rank"].tolist() == list(range(1, len(want) + 1))
