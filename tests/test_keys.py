"""Place-name keys: census areas, feed counties, hospital counties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epicurve.functions import text

NBSP = " "


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("o")).first()["o"]


@pytest.mark.parametrize(
    "ctyname, key",
    [
        ("Autauga County", "Autauga"),
        ("Acadia Parish", "Acadia"),
        (f"Lake{NBSP}County", "Lake"),
        ("Doña Ana County", "a Ana"),
        ("Baltimore city", None),
        ("Area 51 County", ""),
        ("St. Mary's County", "St. Mary's"),
        ("Juneau Borough", None),
    ],
)
def test_census_area_key(spark, ctyname, key):
    assert _one(spark, text.census_area_key, ctyname) == key


def test_census_county_key_overrides(spark):
    rows = [
        ("New York", "Kings County"),
        ("New York", "Richmond County"),
        ("California", "Kings County"),
        ("District of Columbia", "District of Columbia"),
        ("New York", "Albany County"),
    ]
    df = spark.createDataFrame(rows, "stname string, ctyname string")
    got = [r["k"] for r in df.select(text.census_county_key("stname", "ctyname").alias("k")).collect()]
    assert got == ["new york city", "new york city", "kings", "district of columbia", "albany"]


@pytest.mark.parametrize(
    "county, key",
    [
        ("Baltimore city", "baltimore"),
        ("James City", "james"),
        ("A City City", "a city"),
        ("X Cityville", "xville"),
        ("New York City", "new york city"),
        (f"Fairfax{NBSP}city", "fairfax"),
        ("Unknown", "unknown"),
    ],
)
def test_report_county_key(spark, county, key):
    assert _one(spark, text.report_county_key, county) == key


def test_hospital_borough_merge_is_limited_to_new_york(spark):
    rows = [("New York", "kings"), ("California", "kings"), ("New York", "queens"), ("New York", "erie")]
    df = spark.createDataFrame(rows, "state string, county_key string")
    got = [r["k"] for r in df.select(text.merge_borough_keys("state", "county_key").alias("k")).collect()]
    assert got == ["new york city", "kings", "new york city", "erie"]


def test_county_label_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("King", "Washington"), (None, "Washington")], "c string, s string")
    got = [r["l"] for r in df.select(text.county_label("c", "s").alias("l")).collect()]
    assert got == ["King, Washington", None]


def test_division_title_remark_removed(spark):
    assert _one(spark, text.clean_division_title, f"Pacific States{NBSP}(not yet started)") == "Pacific States"
    assert _one(spark, text.clean_division_title, "Pacific States") == "Pacific States"


def test_codes_decode_unknown_to_null(spark):
    from epicurve.functions.codes import AGEGRP_LABELS, decode

    df = spark.createDataFrame([(8,), (0,), (19,)], "a int")
    got = [r["d"] for r in df.select(decode("a", AGEGRP_LABELS).alias("d")).collect()]
    assert got == ["35-38", "Total", None]


def test_fips_and_dates(spark):
    from epicurve.functions import dates

    df = spark.createDataFrame([("01234",), ("1234.0",), ("",), (None,), ("abc",)], "f string")
    got = [r["x"] for r in df.select(dates.fips_code("f").alias("x")).collect()]
    assert got == [1234, 1234, None, None, None]
    # Date texts from a made-up feed: only exact YYYY-MM-DD real days parse.
    texts = ["2020-03-14", "03/14/2020", "2020-02-30", "bad", "n/a", "", None, "2020-3-14", " 2020-03-14"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r["ok"] for r in df.select(dates.is_valid_date_text("d").alias("ok")).collect()]
    assert got == [True, False, False, False, False, False, False, False, False]
