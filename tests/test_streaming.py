"""Streamed feed files: stop, add files, restart; the stored tables end as the batch jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epicurve.operators import reports as rep
from epicurve.operators.series import increments
from epicurve.schemas import CASE_REPORTS
from epicurve.streaming import feed
from tests.tables import report

LATE = dt.datetime(2020, 4, 1)

# A made-up feed in two deliveries; the second revises and back-fills earlier days.
FIRST = [
    report(1, "2020-03-01", "King", "Washington", 5),
    report(2, "2020-03-02", "King", "Washington", 9),
    report(3, "2020-03-01", "Pierce", "Washington", 2),
    report(4, "2020-03-03", "King", "Washington", 12),
    report(5, "bad", "King", "Washington", 1),
]
SECOND = [
    report(6, "2020-03-02", "King", "Washington", 7, received=LATE),
    report(7, "2020-03-02", "Pierce", "Washington", 4, received=LATE),
    report(1, "2020-03-01", "King", "Washington", 5),
    report(8, "2020-03-01", "Lane", "Oregon", 3, received=LATE),
]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, CASE_REPORTS).coalesce(1).write.parquet(f"{folder}/{name}")


def test_restarted_stream_equals_batch(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    sink = feed.FeedSink(store, ["state_totals"], buckets=4)
    progress = f"{store}/_progress"
    _land(spark, landing, "part1", FIRST)
    feed.run_until_caught_up(feed.feed_stream(spark, f"{landing}/*"), sink, progress)
    _land(spark, landing, "part2", SECOND)
    feed.run_until_caught_up(feed.feed_stream(spark, f"{landing}/*"), sink, progress)
    # A restart with no new files changes nothing.
    feed.run_until_caught_up(feed.feed_stream(spark, f"{landing}/*"), sink, progress)

    raw = spark.createDataFrame(FIRST + SECOND, CASE_REPORTS)
    clean = rep.current_lines(rep.valid_lines(raw)).select(*rep.CLEAN_COLUMNS)
    assert sorted(feed.read_clean_store(spark, store).collect()) == sorted(clean.collect())

    inc = increments(clean, ["county", "state"], "date").select(*feed.INCREMENT_COLUMNS)
    stored_inc = sink.read(spark, "increments")
    assert sorted(stored_inc.collect()) == sorted(inc.collect())

    totals = inc.groupBy("state", "date").agg(
        F.sum("cases_new").alias("cases_new"), F.sum("deaths_new").alias("deaths_new"), F.count("*").alias("counties")
    )
    stored_totals = sink.read(spark, "state_totals")
    assert sorted(stored_totals.collect()) == sorted(totals.collect())
    king_2 = [r for r in stored_inc.collect() if r["county"] == "King" and str(r["date"]) == "2020-03-02"][0]
    assert king_2["cases_new"] == 2


def _clean_of(spark, rows):
    return sorted(rep.current_lines(rep.valid_lines(spark.createDataFrame(rows, CASE_REPORTS))).select(*rep.CLEAN_COLUMNS).collect())


@pytest.mark.parametrize("step", range(4))
def test_a_stop_at_any_write_loses_nothing(spark, tmp_path, monkeypatch, step):
    """The second batch stops before one of its writes (the last is the switch), then is replayed."""
    store = str(tmp_path / "store")
    sink = feed.FeedSink(store, ["increments"], buckets=2)
    first, second = (spark.createDataFrame(rows, CASE_REPORTS) for rows in (FIRST, SECOND))
    sink(first, 0)
    before = sorted(feed.read_clean_store(spark, store).collect())
    done = []

    def stopping(real):
        def run(*args):
            if len(done) == step:
                raise RuntimeError("stopped")
            done.append(1)
            return real(*args)

        return run

    with monkeypatch.context() as m:
        for name in ("write", "switch"):
            m.setattr(feed.Versions, name, stopping(getattr(feed.Versions, name)))
        if step < 3:
            with pytest.raises(RuntimeError, match="stopped"):
                sink(second, 1)
            assert sorted(feed.read_clean_store(spark, store).collect()) == before
    sink(second, 1)
    sink(second, 1)
    assert sorted(feed.read_clean_store(spark, store).collect()) == _clean_of(spark, FIRST + SECOND)
    assert sink.read(spark, "increments").count() == len(_clean_of(spark, FIRST + SECOND))


def test_an_output_asked_for_later_covers_all_rows(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [report(i, "2020-03-01", f"County {i}", "Oregon", i) for i in range(20)]
    feed.FeedSink(store, [], buckets=8)(spark.createDataFrame(rows, CASE_REPORTS), 0)
    sink = feed.FeedSink(store, ["state_totals"], buckets=8)
    sink(spark.createDataFrame([report(50, "2020-03-02", "County 1", "Oregon", 4)], CASE_REPORTS), 1)
    assert sink.read(spark, "increments").count() == 21
    assert sorted(r.counties for r in sink.read(spark, "state_totals").collect()) == [1, 20]


def test_disk_use_stays_level(spark, tmp_path):
    """Many batches that revise all counties leave as many files as a few of them."""
    store, files = tmp_path / "store", []
    for i in range(16):
        rows = [report(100 * i + c, "2020-03-01", f"County {c}", "Oregon", i) for c in range(3)]
        late = [(*r[:7], LATE + dt.timedelta(days=i)) for r in rows]
        feed.upsert_batch(spark.createDataFrame(late, CASE_REPORTS).coalesce(1), str(store), buckets=2)
        files.append(sum(1 for p in store.rglob("*.parquet") if p.is_file()))
    assert max(files[4:]) == max(files[4:8])
    assert {r.cases for r in feed.read_clean_store(spark, str(store)).collect()} == {15}


def test_another_number_of_buckets_keeps_all_rows(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [report(i, "2020-03-01", f"County {i}", "Oregon", i) for i in range(40)]
    feed.upsert_batch(spark.createDataFrame(rows, CASE_REPORTS), store, buckets=4)
    more = [report(100 + i, "2020-03-02", f"County {i}", "Oregon", i + 1) for i in range(10)]
    for row in more:
        feed.upsert_batch(spark.createDataFrame([row], CASE_REPORTS), store, buckets=8)
    assert sorted(feed.read_clean_store(spark, store).collect()) == _clean_of(spark, rows + more)


def test_only_touched_buckets_are_scanned(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [report(i, "2020-03-01", f"County {i}", "Oregon", i) for i in range(40)]
    feed.upsert_batch(spark.createDataFrame(rows, CASE_REPORTS), store, buckets=4)
    some = feed.Versions(spark, store).read("clean", feed.CLEAN_REPORTS, [1])
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert 0 < some.count() < 40


def test_a_table_of_part_files_streams_like_a_single_file(spark, small_dir, tmp_path):
    from epicurve.plans import jobs
    from epicurve.sources import tables

    tables.case_reports(spark, small_dir).repartition(5).write.parquet(str(tmp_path / "case_reports.parquet"))
    got = feed.stream_county_day_latest(spark, str(tmp_path))
    assert sorted(got.collect()) == sorted(jobs.clean_reports(spark, small_dir).select(got.columns).collect())


def _monitor_rows(df):
    cols = ["County", "region", "Population", "current_cases", "cases_new_per1k_sum14", "wkly_diff"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_streamed_monitor_restarts_and_ends_as_the_batch_monitor(spark, small_dir, tmp_path):
    """The feed lands in two deliveries split by arrival time; after each run the
    streamed monitor equals the batch monitor over the lines landed so far."""
    from epicurve.plans import jobs
    from epicurve.sources import tables

    raw = tables.case_reports(spark, small_dir)
    cut = raw.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    landing = str(tmp_path / "landing")
    first = raw.filter(F.col("received_at") <= F.lit(cut))
    first.write.parquet(f"{landing}/part1")

    got = feed.stream_case_load_monitor(spark, small_dir, feed_folder=f"{landing}/*")
    want = _monitor_rows(jobs.case_load_monitor_from_lines(spark, small_dir, rep.valid_lines(first)))
    assert want and _monitor_rows(got) == want

    raw.filter(F.col("received_at") > F.lit(cut)).write.parquet(f"{landing}/part2")
    got = feed.stream_case_load_monitor(spark, small_dir, feed_folder=f"{landing}/*")
    want = _monitor_rows(jobs.case_load_monitor(spark, small_dir))
    assert want and _monitor_rows(got) == want
