"""Callbacks get exact values and whole pages, and their errors are not hidden."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from epicurve.functions.dates import parse_iso_date
from epicurve.operators.udfs import apply_scalar
from epicurve.plans.monitors import with_beds
from epicurve.sources import html

PAGES = "page_id bigint, html string"


def test_whole_numbers_stay_exact_beside_nulls(spark):
    df = spark.createDataFrame([(5,), (None,), (9007199254740993,)], "n bigint")
    found = apply_scalar(df, "n", lambda v: f"{v:,}", T.StringType(), "label").collect()
    assert [r.label for r in found] == ["5", None, "9,007,199,254,740,993"]


def test_pages_of_any_depth(spark):
    pages = spark.createDataFrame([(1, "<div>" * 5000 + "<b>deep</b>")], PAGES)
    found = html.select_elements(pages, lambda e: e.tag == "b").collect()
    assert [(r.page_id, r.pos, r.text) for r in found] == [(1, 1, "deep")]
    assert html.parse("<i>" * 5000 + "x").text == "x"


def test_a_faulty_predicate_fails_the_job(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>")], PAGES)
    with pytest.raises(Exception, match="atrs"):
        html.select_elements(pages, lambda e: e.atrs["id"] == "x").collect()


def test_a_date_followed_by_a_line_break_is_bad(spark):
    df = spark.createDataFrame([("2020-03-02",), ("2020-03-02\n",)], "d string")
    assert [r[0] is None for r in df.select(parse_iso_date("d")).collect()] == [False, True]


def test_two_codes_for_a_state_give_one_row_per_county(spark):
    days = spark.createDataFrame([("lancaster", "Nebraska", 10)], "county_key string, state string, cases_new_sum12 bigint")
    beds = spark.createDataFrame(
        [("lancaster", "Nebraska", "NE", 30), ("lancaster", "Nebraska", "NB", 12)],
        "county_key string, state string, state_abbrev string, beds bigint",
    )
    assert [(r.beds, r.state_abbrev) for r in with_beds(days, beds).collect()] == [(42, "NB")]
