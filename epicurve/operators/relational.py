"""Grouped sums and lookups with the semantics the jobs need.

* Group keys that are NULL are dropped before grouping, so a row without a
  key never forms its own group.
* The sum of a group whose values are all NULL is 0 (``zero_if_empty``).
* Lookups keep the *last* entry per key, so joining to them never multiplies
  rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that sort rows, for each task that reads them.
TASKS_PER_READ = 4


def grouped_sum(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    zero_if_empty: bool = True,
) -> DataFrame:
    """Sum ``measures`` per ``keys``; rows with a NULL key are left out."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    kept = df.filter(cond) if cond is not None else df
    aggs = []
    for m in measures:
        s = F.sum(m)
        if zero_if_empty:
            s = F.coalesce(s, F.lit(0).cast("long"))
        aggs.append(s.alias(m))
    return kept.groupBy(*keys).agg(*aggs)


def last_per_key(df: DataFrame, key: str, value: str, pos: str) -> DataFrame:
    """One row per ``key``: the ``value`` of its greatest ``pos`` (last entry wins)."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(value, pos).alias(value))
    )


def newest_per_kind(pages: DataFrame, kind: str, stamp: str = "fetched_at") -> DataFrame:
    """The newest row of one kind that has content (greatest ``stamp``, then id).

    Written as an aggregate and a semi join, so nothing is collected.
    """
    candidates = pages.filter((F.col("kind") == kind) & F.col("html").isNotNull())
    newest = candidates.agg(F.max(F.struct(stamp, "page_id")).alias("m")).select(
        F.col("m.page_id").alias("page_id")
    )
    return candidates.join(newest, "page_id", "left_semi")


def task_count(lines: DataFrame) -> int:
    """How many tasks to deal the rows of ``lines`` out to, for work that sorts them.

    The number grows with the tables that ``lines`` reads, so the share of one task does not; it is never
    below ``spark.sql.shuffle.partitions``.  Rows take about ten times as much memory as in their
    files, so there are several tasks for each one that reads.  ``lines`` should be rows as read, with
    filters and columns only: Spark would run any join or aggregate in it to count its tasks.
    """
    least = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, TASKS_PER_READ * lines.rdd.getNumPartitions())


def dealt_out(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` to ``tasks`` tasks (see :func:`task_count`).

    Left to itself, Spark packs shuffled rows into few tasks by their compressed size.  Daily series
    compress so well that a task which sorts them would need many times that size in memory.
    """
    return df.repartition(tasks, *keys)


def sorted_output(df: DataFrame, keys: Sequence[str] = ("county_label", "date"), tasks: int | None = None) -> DataFrame:
    """Rows in ascending key order, for files that readers expect sorted.

    A global sort is a range-partitioned shuffle; use it on final outputs
    only, never between steps.  Each task sorts one range; there are ``tasks`` of them (see
    :func:`task_count`), by default as many as ``spark.sql.shuffle.partitions`` says.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
