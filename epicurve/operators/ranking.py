"""Global ranking without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key (Spark samples the
key to pick the bounds), each partition is sorted locally, and each row's
rank is its place in its partition plus the number of rows in all earlier
partitions.  The per-partition counts are one row per partition, so they
are the only thing that is gathered and broadcast.

The numbered rows are checkpointed (to the shared checkpoint folder) before
they are counted: the counts and the rows they offset then come from one
materialisation, so a recomputation after a lost executor cannot place rows
in other partitions than the counts saw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicurve.settings import work_root


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds ``name`` = 1-based position of each row under ``order``.

    ``order`` must be a total order (add a unique tie-break column), so the
    ranks are a permutation of 1..n and identical on every recomputation.
    """
    work_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    )
    ids = ids.checkpoint()
    counts = ids.groupBy("_pid").agg(F.count("*").alias("_n"))
    # One row per partition: a tiny, bounded table.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = ids.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int")).drop(
        "_mid", "_pid", "_local", "_offset"
    )
