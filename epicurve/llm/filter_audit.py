"""What each filter of a cleaning chain removes, in every order the filters can be applied.

A document is described by the set of filters that it fails, as bits of one number.  Filters that look
at one document are plain conditions.  The last one removes repeated texts and is an existential
self-join: a document fails it if any document with a smaller id has the same text, whether
or not that one is removed too.  The marks of both kinds are brought together per document and counted
per combination.  With n filters there are at most 2**n combinations a part, and these few
counts give the effect of every filter at every place of every order.

Defined results: a missing text is empty, a missing part an empty name.  Documents without an id count,
but make no other one a repeat and are none.  Repeated rows count each; rows with equal ids are no repeats
of each other.  Labels that repeat an id hold if one of them does.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicurve.llm.common import once, partitions

BLANKS = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions that reject a text: ``A`` it is short, ``B`` its words repeat, ``C`` it has many
    capitals, ``D`` it holds signs of markup or code."""
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text, hash`` and others) whose text a smaller id has as well.

    Only texts whose hash occurs twice are looked at again.  They are reduced to the smallest id
    of each text before the join, so copies collapse where they lie.  A text with more copies than an
    even share of a task gets several join keys; there are at most as many such texts as tasks.
    """
    counted = once(docs.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1"))
    total = counted.agg(F.sum("copies")).first()[0] or 0
    share = max(total // partitions(docs.sparkSession), 1)
    hot = counted.where(F.col("copies") > share).select("hash", F.ceil(F.col("copies") / share).alias("keys"))
    again = docs.join(counted.select("hash"), "hash", "left_semi").join(F.broadcast(hot), "hash", "left")
    again = again.withColumn("keys", F.coalesce("keys", F.lit(1)))
    first = again.groupBy("hash", "text", "keys").agg(F.min("doc_id").alias("first"))
    first = first.select("hash", F.col("text").alias("same"), "first", F.explode(F.sequence(F.lit(1), "keys")).alias("key"))
    spread = again.withColumn("key", F.pmod(F.xxhash64("doc_id"), "keys") + 1)
    smaller = [spread["hash"] == first["hash"], spread["key"] == first["key"], spread["text"] == first["same"], F.col("doc_id") > F.col("first")]
    return spread.join(first, smaller, "left_semi").select(docs.columns)


def combinations(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], repeat: str) -> DataFrame:
    """Documents per ``part`` and combination of failed filters: ``part, bits, n, good, toxic``.

    ``docs`` has ``doc_id, text`` and ``part``; ``labels`` has ``doc_id, quality`` and ``toxic``.
    Bit i stands for the i-th of ``filters``, the last one for ``repeat``.
    """
    bits = sum((F.coalesce(fails.cast("int"), F.lit(0)) * (1 << i) for i, fails in enumerate(filters.values())), F.lit(0))
    hashed = docs.select("doc_id", "part", "text", F.xxhash64("text").alias("hash"))
    # A row is told by its id and text: rows that agree in both fail the same filters.
    row = ["doc_id", "hash", "part"]
    alone = hashed.select(*row, bits.alias("bits"), F.lit(1).alias("rows"))
    repeated = repeats(hashed).select(*row, F.lit(1 << len(filters)).alias("bits"), F.lit(0).alias("rows"))
    marks = alone.union(repeated).groupBy(*row).agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows"))
    own = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    count = lambda weight: F.sum(F.col("rows") * F.coalesce(weight, F.lit(0))).cast("bigint")
    return marks.join(own, "doc_id", "left").groupBy("part", "bits").agg(
        count(F.lit(1)).alias("n"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic")
    )


def orders(counts: DataFrame, names: str) -> DataFrame:
    """The effect of each filter at each step of each order, from :func:`combinations`.

    One row per part, order and step.  ``shapley`` is what the step's filter removes in all orders together.
    """
    size, sets = len(names), np.arange(1 << len(names))
    steps = [(order, i, sum(1 << names.index(f) for f in order[:i]), 1 << names.index(order[i])) for order in map("".join, permutations(names)) for i in range(size)]
    before, own = (np.array([s[i] for s in steps])[:, None] for i in (2, 3))
    fails, gone = (sets & own) > 0, (sets & before) > 0
    effects = np.stack([(sets & (before | own)) == 0, fails & ~gone, fails & gone, np.broadcast_to(sets == own, fails.shape)]).astype(np.int64)
    # A document is removed by one of the filters it fails in as many orders as put that one first.
    failed = np.array([max(int(s).bit_count(), 1) for s in sets])
    shares = fails * (factorial(size) // failed)
    names_out = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                n, good, toxic = (np.zeros(len(sets), np.int64) for _ in range(3))
                for c in part["counts"]:
                    n[c["bits"]], good[c["bits"]], toxic[c["bits"]] = c["n"], c["good"], c["toxic"]
                values = [*(e @ n for e in effects), effects[1] @ good, effects[1] @ toxic, shares @ n]
                labels = [[part["part"]] * len(steps), [s[0] for s in steps], pa.array([s[1] + 1 for s in steps], pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in [*labels, *values]], ["part", "filter_order", "step", *names_out])

    # At most one entry per combination of filters.
    gathered = counts.groupBy("part").agg(F.collect_list(F.struct("bits", "n", "good", "toxic")).alias("counts"))
    return gathered.mapInArrow(spread, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in names_out))


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """The whole audit of ``docs`` (``doc_id, text`` and the column that tells its parts) with the
    filters of :func:`text_filters` and ``E``, repeated texts."""
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    filters = text_filters(F.col("text"))
    return orders(combinations(rows, labels, filters, "E"), "".join(filters) + "E")
