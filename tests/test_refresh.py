"""The daily refresh: same result for any deliveries, nothing half-released, level disk use."""

from __future__ import annotations

import json
import os
import pathlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epicurve import sinks
from epicurve.plans import jobs, landed_jobs
from epicurve.settings import job_dir
from epicurve.sinks.releases import Releases


@pytest.fixture(scope="module")
def deliveries(small_dir):
    return pq.read_table(f"{small_dir}/landed_files.parquet")


def _folder(tmp_path, small_dir, files: pa.Table):
    """A table folder with the given landed files and the usual web pages."""
    pq.write_table(files, tmp_path / "landed_files.parquet")
    link = tmp_path / "web_pages.parquet"
    if not link.exists():
        os.symlink(f"{small_dir}/web_pages.parquet", link)
    return str(tmp_path)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def refreshed(spark, small_dir):
    return _rows(landed_jobs.published_refresh(spark, small_dir))


def test_refresh_equals_the_jobs_over_stored_tables(spark, small_dir, tmp_path, refreshed):
    clean = landed_jobs.feed_file_ingest(spark, small_dir)
    lines = clean.select(
        F.col("file_id").alias("report_id"), F.col("date").cast("string"), "county", "state",
        F.col("fips").cast("string"), "cases", "deaths", "received_at",
    )
    lines.write.parquet(str(tmp_path / "case_reports.parquet"))
    census = landed_jobs.census_file_ingest(spark, small_dir).withColumn("census_id", F.monotonically_increasing_id())
    census.write.parquet(str(tmp_path / "census_estimates.parquet"))
    os.symlink(f"{small_dir}/web_pages.parquet", tmp_path / "web_pages.parquet")
    day = jobs.dashboard_update_date(spark, str(tmp_path)).first().anchor_date
    want = sorted((*r, day) for r in jobs.dashboard_points(spark, str(tmp_path)).collect())
    assert want and refreshed == want

    out = Releases(spark, job_dir(spark, "published_refresh", small_dir)).current()
    records = [json.loads(x) for p in sorted(pathlib.Path(out, "series").glob("*.json")) for x in p.open()]
    series = jobs.per_capita_series(spark, str(tmp_path))
    assert len(records) == series.count() > 0
    assert [(r["county_label"], r["date"]) for r in records] == sorted((r["county_label"], r["date"]) for r in records)
    assert set(records[0]) == set(series.columns)
    assert spark.read.parquet(f"{out}/population").count() == census.count()


def test_order_and_number_of_refreshes_do_not_matter(spark, small_dir, tmp_path, deliveries, refreshed):
    order = list(range(len(deliveries)))
    random.Random(5).shuffle(order)
    for part in (order[: len(order) // 2], order):
        got = landed_jobs.published_refresh(spark, _folder(tmp_path, small_dir, deliveries.take(part)))
    assert _rows(got) == refreshed


def test_a_stopped_refresh_leaves_the_old_outputs(spark, small_dir, tmp_path, deliveries, monkeypatch):
    folder = _folder(tmp_path, small_dir, deliveries)
    first = _rows(landed_jobs.published_refresh(spark, folder))
    releases = Releases(spark, job_dir(spark, "published_refresh", folder))
    before = releases.current()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    _folder(tmp_path, small_dir, deliveries.slice(0, len(deliveries) - 10))
    for step in ("write_table", "write_json_records"):
        with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
            patched.setattr(sinks, step, stop)
            landed_jobs.published_refresh(spark, folder)
        assert releases.current() == before and _rows(releases.read("dashboard")) == first


def test_releases_take_turns(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "outputs"))
    with pytest.raises(FileNotFoundError):
        releases.current()
    files = []
    for i in range(6):
        spark.range(i + 1).coalesce(1).write.mode("overwrite").parquet(f"{releases.next()}/numbers")
        if i:
            assert releases.read("numbers").count() == i
        releases.release()
        assert releases.read("numbers").count() == i + 1
        files.append(sum(1 for p in tmp_path.rglob("*.parquet") if p.is_file()))
    assert files[2:] == [files[2]] * 4
