"""Series operators: increments, rolling frames, changes, calendar weeks, gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epicurve.operators import series as ser
from epicurve.operators.ranking import global_rank

D0 = dt.date(2020, 3, 1)


def _series(spark, values, col="v", key="k"):
    rows = [("a", D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"{key} string, d date, {col} long")


def _ordered(df, col):
    return [r[col] for r in df.orderBy("d").collect()]


def test_increments_first_row_null_and_corrections(spark):
    df = ser.increments(_series(spark, [5, None, 12, 10], "c"), ["k"], "d", ["c"])
    assert _ordered(df, "c_new") == [5, None, 12, -2]


def test_rolling_needs_a_full_frame_without_nulls(spark):
    df = _series(spark, [1, 2, None, 4, 5, 6, 7])
    w = ser.series_window(["k"], "d")
    got = _ordered(df.withColumn("m", ser.rolling_mean("v", 3, w)), "m")
    assert got == [None, None, None, None, None, 5.0, 6.0]
    sums = _ordered(df.withColumn("s", ser.rolling_sum("v", 2, w)), "s")
    assert sums == [None, 3, None, None, 9, 11, 13]


def test_previous_change_example(spark):
    df = ser.previous_change(_series(spark, [3, 2, 0, -1, 6]), ["k"], "d", "v")
    assert _ordered(df, "v_shifted") == [0, 3, 2, 0, -1]
    got = _ordered(df, "v_delta")
    assert got[0] is None and got[3] is None
    assert got[1] == pytest.approx(-1 / 3) and got[2] == -1.0 and got[4] == -7.0


def test_days_back_sum_counts_calendar_days(spark):
    # Days 0..9 with day 5 missing: the frame [d-3, d-1] of day 6 holds days 3 and 4 only.
    rows = [("a", i, 1) for i in range(10) if i != 5]
    df = spark.createDataFrame(rows, "k string, day int, v long")
    w = ser.series_window(["k"], "day")
    s, n = ser.days_back_sum("v", w, 3, 1)
    got = {r["day"]: (r["s"], r["n"]) for r in df.select("day", s.alias("s"), n.alias("n")).collect()}
    assert got[6] == (2, 2)
    assert got[0] == (None, 0)
    assert got[9] == (3, 3)


def test_gaps(spark):
    dates = [D0, D0 + dt.timedelta(days=1), D0 + dt.timedelta(days=4), D0 + dt.timedelta(days=5)]
    df = spark.createDataFrame([("a", "s", d) for d in dates], "county string, state string, date date")
    rows = ser.gaps(df, ["county", "state"]).collect()
    assert [(r["gap_start"], r["gap_end"], r["days"]) for r in rows] == [
        (D0 + dt.timedelta(days=2), D0 + dt.timedelta(days=3), 2)
    ]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=40), st.integers(1, 6))
def test_increments_add_up_to_the_last_value(spark, values, parts):
    df = _series(spark, values, "c").repartition(parts)
    inc = ser.increments(df, ["k"], "d", ["c"])
    assert inc.agg(F.sum("c_new")).first()[0] == values[-1]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60), st.integers(1, 5))
def test_global_rank_is_the_sorted_position(spark, values, parts):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(parts)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()])
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    expected = {i: pos for pos, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1)}
    assert got == expected
