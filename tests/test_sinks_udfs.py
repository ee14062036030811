"""JSON records round trip, callbacks, and HTML element selection."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import types as T

from epicurve import sinks
from epicurve.operators.udfs import apply_scalar, rolling_mean_transform, transform_groups
from epicurve.sources import html as html_src


def test_json_records_keep_nulls_and_write_dates_as_epoch_millis(spark, tmp_path):
    df = spark.createDataFrame([("a", dt.date(2020, 3, 1), None), ("b", dt.date(1970, 1, 2), 1.5)], "k string, d date, x double")
    out = str(tmp_path / "records")
    sinks.write_json_records(df, out)
    text = "".join(p.read_text() for p in (tmp_path / "records").glob("*.json"))
    assert '"x":null' in text
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("d", T.LongType()), T.StructField("x", T.DoubleType())])
    back = {r["k"]: (r["d"], r["x"]) for r in sinks.read_json_records(spark, out, schema).collect()}
    assert back == {"a": (1583020800000, None), "b": (86400000, 1.5)}


def test_stamped_name():
    assert sinks.stamped_name("cases_percap", dt.datetime(2020, 12, 31, 7, 5)) == "cases_percap_20201231_0705"


def test_apply_scalar_keeps_nulls(spark):
    df = spark.createDataFrame([("ab",), (None,)], "s string")
    got = [r["n"] for r in apply_scalar(df, "s", len, T.LongType(), "n").collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [2, None]


def test_transform_groups_sees_each_series_in_order(spark):
    rows = [("a", 3, 30.0), ("a", 1, 10.0), ("a", 2, 20.0), ("b", 1, 5.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double").repartition(3)
    out = transform_groups(df, ["k"], "t", "v", lambda s: s.cumsum(), "c")
    got = {(r["k"], r["t"]): r["c"] for r in out.collect()}
    assert got == {("a", 1): 10.0, ("a", 2): 30.0, ("a", 3): 60.0, ("b", 1): 5.0}
    ma = rolling_mean_transform(2)(pd.Series([1, 2, 4]))
    assert ma.isna().tolist() == [True, False, False] and ma.tolist()[1:] == [1.5, 3.0]


def test_select_elements_with_a_caller_predicate(spark):
    # A made-up page.
    page = "<html><body><p class='x'>one</p><div><p>two &amp; three</p></div><br></body></html>"
    pages = spark.createDataFrame([(1, page), (2, None)], "page_id long, html string")
    rows = html_src.select_elements(pages, lambda el: el.tag == "p").orderBy("pos").collect()
    assert [(r["pos"], r["text"]) for r in rows] == [(1, "one"), (2, "two & three")]
    assert rows[0]["attrs"] == {"class": "x"}


def test_division_entries_follow_the_first_list_only():
    # A made-up divisions page with a repeated division and a marked-up state.
    page = (
        "<ul><li>Region 1<ul>"
        "<li>Division 1: <a title='North (not yet started)'>N</a><ul><li>A</li><li><i>B</i></li></ul></li>"
        "<li>Division 2: <a title='South'>S</a><ul><li>C</li></ul></li>"
        "<li>Division 3: <a title='North'>N</a><ul><li>D</li></ul></li>"
        "</ul></li></ul><ul><li>x<ul><li>Division 9: <a title='Other'>o</a><ul><li>E</li></ul></li></ul></li></ul>"
    )
    assert html_src.division_entries(page) == [("North", ["A"]), ("South", ["C"]), ("North", ["D"])]


def test_table_entries_decode_entities_and_skip_short_rows():
    page = (
        "<table><tbody><tr><td><b>Texas</b></td><td>TX</td><td>9</td></tr><tr><td>short</td></tr>"
        "<tr><td>A &amp; B</td><td>AB</td></tr></tbody></table>"
    )
    assert html_src.table_entries(page) == [("Texas", "TX"), ("A & B", "AB")]
