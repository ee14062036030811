"""Structured Streaming over the case-report feed.

New feed files are read as a stream; each micro-batch is merged into
stored tables by a ``foreachBatch`` sink.  Progress (which files were read)
lives in the stream's checkpoint folder, so a stopped job resumes where it
left off; every merge is idempotent (the line with the greatest
``(received_at, report_id)`` wins, and derived tables are recomputed from
the merged rows), so a micro-batch replayed after a failure changes nothing.
No line is dropped for lateness: a revision weeks later replaces the stored
line and corrects everything derived from its series.

Stored tables
-------------
``clean``        the current line per (county, state, date), in buckets by hash of
                 (county, state), so a bucket holds whole series.
``increments``   daily increments, same buckets.
``state_parts``  new cases and deaths per (bucket, state, date), same buckets.
``state_totals`` new cases and deaths per (state, date): the sum of the parts over
                 buckets (at most states x days rows, whatever the size of the feed).
``monitor``      the case-load monitor, replaced as a whole on each update (its
                 anchor moves with the newest date, so every row can change).

Versions
--------
A batch never changes the files in use.  Every bucket has two places that take turns: a batch
writes the buckets it touches to the place not in use, and then one small file
says where each bucket lies from now on.  That file appears in one step, so readers see all of
a batch or nothing, and a stop at any point leaves the state before it; the replayed batch
writes the same places again.  So disk use stays level however many batches arrive.  A
reader has until the second batch after its own start to finish.  The small file also
holds the number of buckets.  When a run asks for another number, its first batch deals all
series out anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicurve.operators import reports as rep
from epicurve.operators.series import increments
from epicurve.schemas import CASE_REPORTS, CLEAN_REPORTS
from epicurve.settings import job_dir, table_path
from epicurve.sinks.releases import State
from epicurve.sources import tables

DEFAULT_BUCKETS = 64
SERIES = ["county", "state"]

INCREMENT_COLUMNS = ["county", "state", "date", "cases", "deaths", "cases_new", "deaths_new"]
INCREMENTS = T.StructType(
    [
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("cases_new", T.LongType()),
        T.StructField("deaths_new", T.LongType()),
    ]
)
STATE_TOTALS = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("cases_new", T.LongType()),
        T.StructField("deaths_new", T.LongType()),
        T.StructField("counties", T.LongType()),
    ]
)


MONITOR = T.StructType(
    [
        T.StructField("County", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("Population", T.LongType()),
        T.StructField("current_cases", T.LongType()),
        T.StructField("cases_new_per1k_sum14", T.DoubleType()),
        T.StructField("wkly_diff", T.DoubleType()),
    ]
)
TABLES = {
    "clean": CLEAN_REPORTS,
    "increments": INCREMENTS,
    "state_parts": STATE_TOTALS,
    "state_totals": STATE_TOTALS,
    "monitor": MONITOR,
}

#: Where each bucket of each table lies: its place and the version that wrote it last.
CURRENT = "name string, bucket int, place int, version bigint, buckets int"
PLACES = 2


#: Tasks, and so files, over which the series of one bucket are dealt when it is merged.
BUCKET_PARTS = 4


def bucket_of(buckets: int):
    """Bucket number of a (county, state) series: a stable hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in SERIES]), F.lit(buckets)).cast("int")


class Versions:
    """Tables in buckets under one folder, each bucket in one of two places that take turns."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.state = State(spark, f"{self.folder}/current", CURRENT)
        self.buckets = self.state.rows[0].buckets if self.state.rows else None
        #: At most one entry per table and bucket.
        self.found: dict[str, dict[int, tuple[int, int]]] = {}
        for row in self.state.rows:
            self.found.setdefault(row.name, {})[row.bucket] = (row.place, row.version)

    def read(self, name: str, schema: T.StructType, only: Sequence[int] | None = None) -> DataFrame:
        """A table as of now, or some of its buckets; only their files are scanned."""
        found = self.found.get(name, {})
        wanted = {b: at for b, at in found.items() if only is None or b in only}
        return self._read(name, schema, wanted).drop("bucket")

    def written(self, name: str, schema: T.StructType, buckets: Sequence[int]) -> DataFrame:
        """Buckets that were written but are not in use yet, with their ``bucket``."""
        return self._read(name, schema, {b: (self._next_place(name, b), self.state.number + 1) for b in buckets})

    def _read(self, name: str, schema: T.StructType, places: dict[int, tuple[int, int]]) -> DataFrame:
        columns = [*schema.fieldNames(), "bucket"]
        own = {"version": T.LongType(), "place": T.IntegerType(), "bucket": T.IntegerType()}
        stored = T.StructType(schema.fields + [T.StructField(c, kind) for c, kind in own.items()])
        if not places:
            return self.spark.createDataFrame([], stored).select(*columns)
        place, version = (_by_bucket({b: at[i] for b, at in places.items()}) for i in range(2))
        # A bucket that lost all its rows keeps files of an older version, hence the second test.
        in_use = F.col("bucket").isin(list(places)) & (F.col("place") == place) & (F.col("version") == version)
        return self.spark.read.schema(stored).parquet(f"{self.folder}/{name}").where(in_use).select(*columns)

    def _next_place(self, name: str, bucket: int) -> int:
        place, _ = self.found.get(name, {}).get(bucket, (PLACES - 1, 0))
        return (place + 1) % PLACES

    def write(self, df: DataFrame, name: str, buckets: Sequence[int]) -> None:
        """Write buckets of the next version where they are not in use.  The rows are dealt out by bucket already."""
        place = _by_bucket({b: self._next_place(name, b) for b in buckets})
        placed = df.withColumns({"version": F.lit(self.state.number + 1).cast("long"), "place": place.cast("int")})
        (
            placed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("place", "bucket")
            .parquet(f"{self.folder}/{name}")
        )

    def switch(self, buckets: int, written: dict[str, Sequence[int]], keep: bool) -> None:
        """Make the written buckets the current ones, in one step, and ``keep`` the others or drop them."""
        version = self.state.number + 1
        found = {name: dict(own) for name, own in self.found.items()} if keep else {}
        for name, own in written.items():
            found.setdefault(name, {}).update({b: (self._next_place(name, b), version) for b in own})
        self.state.replace([(name, b, *at, buckets) for name, own in found.items() for b, at in own.items()])


def _by_bucket(values: dict[int, int]) -> Column:
    """The value of each row's bucket."""
    return F.lit([values.get(b, -1) for b in range(max(values) + 1)])[F.col("bucket")]


def _balanced(df: DataFrame) -> DataFrame:
    """Rows dealt out by bucket; large buckets are split over several tasks."""
    return df.hint("rebalance", "bucket")


class FeedSink:
    """``foreachBatch`` sink that keeps the stored feed tables current.

    ``outputs`` picks the derived tables to maintain besides ``clean``:
    any of ``increments``, ``state_totals`` and ``monitor``.  ``monitor``
    needs ``census_dir`` (the folder with ``census_estimates`` and
    ``web_pages``), which is read whole on each update.  With ``anew`` each batch
    replaces all that is stored.
    """

    def __init__(self, store: str, outputs: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS, census_dir: str | None = None,
                 anew: bool = False):
        self.store = store.rstrip("/")
        self.outputs = set(outputs)
        if "state_totals" in self.outputs:
            self.outputs.add("increments")
        self.buckets = buckets
        self.census_dir = census_dir
        self.anew = anew

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        store = Versions(spark, self.store)
        same = store.buckets in (None, self.buckets) and not self.anew
        incoming = rep.valid_lines(batch)
        if same:
            found = incoming.select(bucket_of(self.buckets).alias("bucket")).distinct().collect()
            touched = sorted({r.bucket for r in found} | self._not_derived(store))
            before = store.read("clean", CLEAN_REPORTS, touched)
        else:
            touched, before = list(range(self.buckets)), store.read("clean", CLEAN_REPORTS, [] if self.anew else None)
        if not touched:
            return
        # Stored and new lines meet where their bucket is written, so each line is shuffled once.
        part = F.pmod(F.xxhash64(F.lit("part"), *SERIES), F.lit(BUCKET_PARTS)).cast("int")
        merged = rep.merge_current(before, incoming, {"bucket": bucket_of(self.buckets), "part": part})
        store.write(merged.select(*CLEAN_REPORTS.fieldNames(), "bucket"), "clean", touched)
        written = {"clean": touched}
        new = store.written("clean", CLEAN_REPORTS, touched)
        rest = lambda name: [b for b in store.found.get(name, {}) if same and b not in touched]
        if "increments" in self.outputs:
            store.write(_balanced(increments(new, SERIES, "date").select(*INCREMENT_COLUMNS, "bucket")), "increments", touched)
            written["increments"] = touched
        if "state_totals" in self.outputs:
            store.write(_balanced(_state_parts(store.written("increments", INCREMENTS, touched))), "state_parts", touched)
            written["state_parts"] = touched
            parts = store.written("state_parts", STATE_TOTALS, touched).drop("bucket")
            every = parts.union(store.read("state_parts", STATE_TOTALS, rest("state_parts")))
            sums = [F.sum(c).cast("long").alias(c) for c in ["cases_new", "deaths_new", "counties"]]
            store.write(_balanced(every.groupBy("state", "date").agg(*sums).withColumn("bucket", F.lit(0))), "state_totals", [0])
            written["state_totals"] = [0]
        if "monitor" in self.outputs:
            from epicurve.plans import jobs

            clean = new.drop("bucket").union(store.read("clean", CLEAN_REPORTS, rest("clean")))
            monitor = jobs.case_load_monitor_from_lines(spark, self.census_dir, clean).select(*MONITOR.fieldNames())
            store.write(_balanced(monitor.withColumn("bucket", F.lit(0))), "monitor", [0])
            written["monitor"] = [0]
        store.switch(self.buckets, written, same)

    def _not_derived(self, store: Versions) -> set[int]:
        """Buckets that lack an output which was not asked for when they were written."""
        tables = {"increments": ["increments"], "state_totals": ["increments", "state_parts"]}
        needed = {table for output in self.outputs for table in tables.get(output, [])}
        stored = store.found.get("clean", {}).keys()
        return {b for table in needed for b in stored - store.found.get(table, {}).keys()}

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """One of the stored tables as of now."""
        return Versions(spark, self.store).read(name, TABLES[name])


def _state_parts(steps: DataFrame) -> DataFrame:
    sums = [
        F.sum(F.coalesce("cases_new", F.lit(0))).cast("long").alias("cases_new"),
        F.sum(F.coalesce("deaths_new", F.lit(0))).cast("long").alias("deaths_new"),
        F.count("*").alias("counties"),
    ]
    return steps.groupBy("bucket", "state", "date").agg(*sums)


def feed_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Raw feed lines of the Parquet files landing in ``folder`` as a stream.

    ``folder`` may be a glob such as ``landing/*`` when each delivery is its
    own sub-folder.
    """
    reader = spark.readStream.schema(CASE_REPORTS).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, sink: FeedSink, progress: str) -> None:
    """Process every file available now, then stop (resumable from ``progress``)."""
    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _run(
    spark: SparkSession, base_dir: str, job: str, outputs: Sequence[str], feed_folder: str | None = None
) -> FeedSink:
    """Catch the job's stored tables up with the feed.

    By default the feed is ``case_reports.parquet`` in ``base_dir``, a file or a folder of part files;
    ``feed_folder`` names a folder (or glob) where feed deliveries land as
    Parquet files instead, each picked up once.
    """
    source = feed_folder or base_dir
    store = job_dir(spark, job, source)
    sink = FeedSink(store, outputs, census_dir=base_dir)
    if feed_folder:
        stream = feed_stream(spark, feed_folder)
    else:
        table = table_path(base_dir, "case_reports")
        files = spark.read.schema(CASE_REPORTS).parquet(table).inputFiles()
        single = not files or files[0].endswith("/case_reports.parquet")
        stream = feed_stream(spark, base_dir, "case_reports.parquet") if single else feed_stream(spark, table)
    run_until_caught_up(stream, sink, f"{store}/_progress")
    return sink


def stream_county_day_latest(spark: SparkSession, base_dir: str, feed_folder: str | None = None) -> DataFrame:
    """Current line per county and day, kept up to date from the streamed feed."""
    sink = _run(spark, base_dir, "stream_county_day_latest", (), feed_folder)
    return sink.read(spark, "clean")


def stream_daily_increments(spark: SparkSession, base_dir: str, feed_folder: str | None = None) -> DataFrame:
    """Daily increments per county, corrected as late and revised lines stream in."""
    sink = _run(spark, base_dir, "stream_daily_increments", ("increments",), feed_folder)
    return sink.read(spark, "increments")


def stream_state_daily_totals(spark: SparkSession, base_dir: str, feed_folder: str | None = None) -> DataFrame:
    """Daily new cases and deaths per state, kept current from the streamed feed."""
    sink = _run(spark, base_dir, "stream_state_daily_totals", ("state_totals",), feed_folder)
    return sink.read(spark, "state_totals")


def stream_case_load_monitor(spark: SparkSession, base_dir: str, feed_folder: str | None = None) -> DataFrame:
    """The case-load monitor, replaced after each streamed update."""
    sink = _run(spark, base_dir, "stream_case_load_monitor", ("monitor",), feed_folder)
    return sink.read(spark, "monitor")


def case_reports_upsert(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Build the clean table by merging the stored feed in the batches in which it arrived.

    The batches cover equal spans of arrival time.  The first starts the table anew and each later one
    is merged into it, so the end result is that of one pass over the whole feed.
    """
    raw = tables.case_reports(spark, base_dir)
    store = job_dir(spark, "case_reports_upsert", base_dir)
    first, last = raw.agg(F.min("received_at"), F.max("received_at")).first()
    if first is None:
        return spark.createDataFrame([], CLEAN_REPORTS)
    bounds = [first + (last - first) * i / batches for i in range(batches)] + [last]
    for i, (after, until) in enumerate(zip(bounds, bounds[1:])):
        arrived = F.col("received_at") <= F.lit(until)
        upsert_batch(raw.where(arrived & (F.col("received_at") > F.lit(after)) if i else arrived), store, anew=i == 0)
    return read_clean_store(spark, store)


def upsert_batch(batch: DataFrame, store: str, buckets: int = DEFAULT_BUCKETS, anew: bool = False) -> None:
    """Merge one batch of raw feed lines into the clean table stored at ``store``, or start it ``anew``.

    The same merge the streaming sink runs: bad lines stay out, a line
    replaces the stored one only if its ``(received_at, report_id)`` is
    greater, and merging the same batch again changes nothing.
    """
    FeedSink(store, (), buckets, anew=anew)(batch, 0)


def read_clean_store(spark: SparkSession, store: str) -> DataFrame:
    """The clean table kept by :func:`upsert_batch` or a feed stream."""
    return Versions(spark, store).read("clean", CLEAN_REPORTS)
