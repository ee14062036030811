"""Roll-ups, rankings, quantiles, bed totals and the census dimension against pandas.

Each check runs on the sf0.01 tables and on the small copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from epicurve.functions.codes import AGEGRP_LABELS, YEAR_LABELS
from epicurve.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_division_daily_rollup(spark, folder):
    rates = jobs.county_day_rates(spark, folder).toPandas()
    div = jobs.division_lookup(spark, folder).toPandas()
    b = rates.merge(div, on="state")
    want = b.groupby(["division", "date"]).agg(
        cases_new=("cases_new", "sum"), counties=("county_label", "nunique"), pop=("tot_pop", "sum")
    )
    got = jobs.division_daily_rollup(spark, folder).toPandas().set_index(["division", "date"]).sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    for c in ["cases_new", "counties", "pop"]:
        assert got[c].astype("int64").tolist() == want[c].astype("int64").tolist(), c


def test_prevalence_ranking(spark, folder):
    mon = jobs.case_load_monitor(spark, folder).toPandas()
    mon = mon[mon.cases_new_per1k_sum14.notna()]
    want = mon.sort_values(["cases_new_per1k_sum14", "County"], ascending=[False, True]).County.tolist()
    got = jobs.prevalence_ranking(spark, folder).toPandas().sort_values("rank")
    assert got.County.tolist() == want
    assert got["rank"].tolist() == list(range(1, len(want) + 1))


def test_wkly_diff_quantiles_within_one_percent_of_rank(spark, folder):
    mon = jobs.case_load_monitor(spark, folder).toPandas()
    mon = mon[mon.wkly_diff.notna()]
    got = jobs.wkly_diff_quantiles(spark, folder).toPandas().set_index("region")
    assert sorted(got.index) == sorted(mon.region.unique())
    for region, g in mon.groupby("region"):
        values = sorted(g.wkly_diff)
        n = len(values)
        assert got.loc[region, "counties"] == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = got.loc[region, col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (region, col)
            assert min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n) + 1, (region, col)


def test_distinct_reporting_counties(spark, folder):
    clean = jobs.clean_reports(spark, folder).toPandas()
    clean["month"] = pd.to_datetime(clean.date).dt.to_period("M").dt.start_time.dt.date
    want = clean.groupby(["state", "month"]).agg(exact=("county", "nunique"), rows=("county", "size"))
    got = jobs.distinct_reporting_counties(spark, folder).toPandas().set_index(["state", "month"]).sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    assert got.rows.tolist() == want.rows.tolist()
    for a, e in zip(got.approx_counties, want.exact):
        assert abs(a - e) <= 0.05 * e + 1e-9


def test_hospital_bed_totals(spark, folder):
    props = jobs.hospital_feature_properties(spark, folder).toPandas()
    codes = jobs.state_abbrev_lookup(spark, folder).toPandas()
    acute = props[props.type.isin(["GENERAL ACUTE CARE", "CRITICAL ACCESS"]) & (props.beds.isna() | (props.beds != -999))]
    per = acute.groupby(["state_abbrev", "county"], dropna=True).beds.sum(min_count=0).reset_index()
    named = per.merge(codes.rename(columns={"abbrev": "state_abbrev"}), on="state_abbrev")
    named["county_key"] = named.county.str.lower()
    boroughs = "new york|kings|queens|bronx|richmond"
    nyc = (named.state == "New York") & named.county_key.str.contains(boroughs)
    named.loc[nyc, "county_key"] = "new york city"
    want = named.groupby(["county_key", "state", "state_abbrev"]).beds.sum().astype("int64").sort_index()
    got = jobs.hospital_bed_totals(spark, folder).toPandas().set_index(["county_key", "state", "state_abbrev"]).beds.sort_index()
    assert list(got.index) == list(want.index)
    assert got.astype("int64").tolist() == want.tolist()


def test_census_dimension(spark, folder):
    census = spark.read.parquet(f"{folder}/census_estimates.parquet").toPandas()
    keys = jobs.census_county_key(spark, folder).toPandas()
    div = jobs.division_lookup(spark, folder).toPandas().rename(columns={"state": "stname", "division": "region"})
    want = census.merge(keys, on=["stname", "ctyname"], how="left").merge(div, on="stname", how="left")
    want["year_descr"] = want.year.map(YEAR_LABELS)
    want["agegrp_descr"] = want.agegrp.map(AGEGRP_LABELS)
    want = want.set_index("census_id").sort_index()
    got = jobs.census_dimension(spark, folder).toPandas().set_index("census_id").sort_index()
    assert list(got.index) == list(want.index)
    for c in ["county_key", "year_descr", "agegrp_descr", "region", "tot_pop", "year"]:
        a = [None if (isinstance(x, float) and math.isnan(x)) or x is None else x for x in got[c].tolist()]
        b = [None if (isinstance(x, float) and math.isnan(x)) or x is None else x for x in want[c].tolist()]
        assert a == b, c


def test_county_population_region(spark, folder):
    pop = jobs.county_population(spark, folder).toPandas()
    div = jobs.division_lookup(spark, folder).toPandas().rename(columns={"division": "region"})
    want = sorted(map(tuple, pop.merge(div, on="state")[["state", "county_key", "region", "tot_pop"]].values))
    got = jobs.county_population_region(spark, folder).toPandas()
    assert sorted(map(tuple, got[["state", "county_key", "region", "tot_pop"]].values)) == want
    # Every state has at most one division, so the join never multiplies counties.
    assert not got.duplicated(["state", "county_key"]).any()
