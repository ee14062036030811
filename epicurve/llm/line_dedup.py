"""Remove lines that many sites repeat: licence notices, menus, footers.

Each line is known by the hash of its trimmed text.  A HyperLogLog sketch per line
counts the distinct sites it appears on; sketches are built map-side and merged by the
aggregation, so a line on a million pages costs one small sketch per task.  Lines whose
estimate lies near the threshold get an exact distinct count.

A document that consists of nothing but such lines is a copy, not a page with
boilerplate around its own text.  It is left whole, for the de-duplication of documents.

Defined results: null and empty texts stay as they are, and blank lines are never removed.  A null
site counts as no site.  Repeated rows are treated alike.  Other columns pass through, whatever their
names; only one called ``removed_lines`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicurve.llm.common import attach, once

#: A line on at least this many sites is boilerplate.
MIN_SITES = 10
#: Sketch size (log2 of its registers) and the relative error beyond which no estimate strays.
SKETCH, DOUBT = 8, 0.25


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The keys of lines on at least ``min_sites`` sites, from rows of ``line, site``."""
    sketched = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH))).alias("sites"))
    likely = once(sketched.where(F.col("sites") >= min_sites * (1 - DOUBT)))
    certain = F.col("sites") > min_sites * (1 + DOUBT)
    near = likely.where(~certain).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().where("site is not null").groupBy("line").count()
    return likely.where(certain).select("line").union(exact.where(F.col("count") >= min_sites).select("line"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and their number in ``removed_lines``."""
    names = [c for c in docs.columns if c != "removed_lines"]
    # Plain names inside, so that no column can be taken for another.
    docs = docs.select(*[F.col(f"`{c}`").alias(c if c == "text" else f"column_{i}") for i, c in enumerate(names)])
    site = f"column_{names.index(site)}"
    key = F.xxhash64("text")
    split = docs.select(key.alias("key"), F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("content"))
    lines = split.where(F.trim("content") != "").select("key", "site", line_key(F.col("content")).alias("line"))
    common = once(boilerplate_lines(lines.select("line", "site"), min_sites))
    # Copies have the same key: their lines are combined map-side and listed once.
    hits = lines.join(common, "line").groupBy("key", "line").count()
    listed = once(hits.groupBy("key").agg(F.collect_list("line").alias("_lines"), F.max("count").alias("_copies")))

    marked = attach(docs.withColumn("_text_key", key), listed.withColumnRenamed("key", "_text_key"), "_text_key", "_copies", F.xxhash64(F.monotonically_increasing_id()))
    own = F.filter(F.split("text", "\n"), lambda x: (F.trim(x) == "") | ~F.array_contains("_lines", line_key(x)))
    cleaned = marked.withColumn("_own", F.when(F.col("_lines").isNotNull(), F.array_join(own, "\n")))
    worth = F.trim(F.replace("_own", F.lit("\n"))) != ""
    breaks = lambda column: F.length(column) - F.length(F.replace(column, F.lit("\n")))
    removed = F.when(worth, breaks(F.col("text")) - breaks(F.col("_own"))).otherwise(0)
    columns = [F.when(worth, F.col("_own")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return cleaned.select(*columns, removed.cast("bigint")).toDF(*names, "removed_lines")
