"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by the SHA-256 digest.  New documents are reduced to one row per
digest (combined map-side, so a text with millions of copies costs one row per
task), compared with the index by a sort-merge anti-join that leaves the index
where it lies, and what is new is appended.

Defined results: a null text counts as an empty one.  Of equal texts in one
batch the row with the largest ``doc_id`` is registered (null ids lose); a text
that the index already holds keeps its earlier row.  An empty batch adds
nothing.  Appending a batch again changes nothing, so a stopped run can be
repeated.  Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicurve.llm.common import attach, partitions, text_or_empty


def digest(column: str = "text") -> Column:
    """SHA-256 of the text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(text_or_empty(column), 256))


@dataclass(frozen=True)
class DigestIndex:
    """A digest index that lives under ``path`` and is known to the session as ``table``."""

    spark: SparkSession
    table: str
    buckets: int

    @staticmethod
    def open(spark: SparkSession, path: str, table: str, buckets: int | None = None) -> DigestIndex:
        """Open the index under ``path``, or start one.

        The number of buckets is fixed when the index is started and stored with
        it; a later ``buckets`` is ignored.
        """
        settings = spark.createDataFrame([(buckets or partitions(spark),)], "buckets int")
        settings.write.mode("ignore").parquet(f"{path}/settings")
        count = spark.read.parquet(f"{path}/settings").first()["buckets"]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {count} BUCKETS LOCATION '{path}/digests'"
        )
        return DigestIndex(spark, table, count)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> None:
        """Register the texts of ``docs`` that the index does not hold yet."""
        batch = docs.groupBy(digest().alias("digest")).agg(F.max("doc_id").alias("keep_id"))
        new = batch.join(self.rows().hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.mode("append").insertInto(self.table)

    def members(self, docs: DataFrame) -> DataFrame:
        """Each document of ``docs`` with the id that stays for its text.

        Returns ``doc_id, digest, keep_id, group_size``; ``keep_id`` is null for a
        text that was never added, ``group_size`` counts equal texts in ``docs``.
        """
        keyed = docs.select("doc_id", digest().alias("digest"))
        sizes = keyed.groupBy("digest").agg(F.count("*").alias("group_size"))
        classes = sizes.join(self.rows(), "digest", "left")
        spread = F.unhex(F.sha2(F.concat_ws("/", F.hex("digest"), "doc_id"), 256))
        return attach(keyed, classes, "digest", "group_size", spread)
