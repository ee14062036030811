"""Helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
import gc
import os
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epicurve.settings import table_path, work_root

#: Documents handed to one vectorised step hold at most about this many bytes,
#: unless a single document is longer.
SLICE_BYTES = 2_000_000
#: Spark's setting to remove a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored ``documents`` table."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer definition, read where the job is planned.

    The text (a few MB) travels with the tasks, so executors need no copy of
    the file.  ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def once(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder, so that later
    steps neither repeat its work nor lose it with an executor.

    With the result stored, nothing needs the shuffle files behind it, so Spark removes them at once.
    """
    spark = df.sparkSession
    work_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # a new plan, which sees the setting
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before or "false")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(texts: list[str], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``most`` characters: (from, to) positions."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returned when this Python worker first asked for ``name``.

    Workers serve many tasks, but this package's code arrives anew with each one, so a
    module variable would not last.  Only for caches: a lost worker starts over.
    """
    home = worker_cache()
    if name not in home:
        home.clear()  # one job's cache at a time
        home[name] = make()
    return home[name]


def worker_cache() -> dict[str, object]:
    """What this Python worker keeps between tasks.  Tasks with other uses for the memory clear it."""
    return sys.modules.setdefault("epicurve_worker_cache", types.ModuleType("epicurve_worker_cache")).__dict__


def give_back_memory() -> None:
    """Return the memory that a finished task has freed to the system.

    Workers live on between tasks, and their allocators would keep it while the JVM beside them needs it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def map_batches(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` with one prepared function per task.

    ``make`` runs once in each task, so that models and caches are set up once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        # The steps hold many small strings and make no reference cycles, so looking
        # for cycles would only cost time.
        gc.disable()
        try:
            for batch in batches:
                out = step(batch)
                if out is not None and out.num_rows:
                    yield out
        finally:
            gc.enable()
            del step
            give_back_memory()

    return df.mapInArrow(run, schema)


def attach(rows: DataFrame, classes: DataFrame, key: str, size: str, salt: Column) -> DataFrame:
    """Left join of ``rows`` with one row per key, safe when one key holds most rows.

    ``size`` names the column of ``classes`` that counts the rows of its key.
    Keys with more rows than an even share of a shuffle partition are at most as
    many as there are partitions, so those few are broadcast.  Their rows then go
    through the second join under ``salt``, a value that spreads them, as do
    rows without a key, and every other row meets its class by its key.
    """
    total = classes.agg(F.sum(size)).first()[0] or 0
    share = max(total // partitions(rows.sparkSession), 1)
    values = [c for c in classes.columns if c != key]
    hot = classes.where(F.col(size) > share).select(
        F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot")
    )
    cold = classes.select(F.col(key).alias("_cold_key"), F.struct(*values).alias("_cold"))
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left").withColumn(
        "_join_key", F.when(F.col("_hot_key").isNotNull() | F.col(key).isNull(), salt).otherwise(F.col(key))
    )
    joined = marked.join(cold, F.col("_join_key") == F.col("_cold_key"), "left")
    found = F.when(F.col("_hot_key").isNotNull(), F.col("_hot")).otherwise(F.col("_cold"))
    return joined.select(*rows.columns, found.alias("_found")).select(
        *rows.columns, *[F.col(f"_found.{v}").alias(v) for v in values]
    )
