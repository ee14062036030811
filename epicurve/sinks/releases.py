"""Outputs that change all at once.

Two folders take turns.  A run writes the one that is not in use and then makes it the
current one by a single small file.  Readers see the old outputs or the new ones, never a
mix, a run that stops half-way leaves the old ones whole, and disk use stays level however
often a job runs.  A reader has until the second run after its own start to finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class State:
    """A small list of rows that is replaced as a whole (``columns`` is their schema)."""

    def __init__(self, spark: SparkSession, folder: str, columns: str):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), f"number bigint, {columns}"
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.folder)
        stored = spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(self.folder).persist()
        newest = stored.agg(F.max("number")).first()[0]
        self.number: int = newest or 0
        self.rows: list[Row] = stored.where(F.col("number") == self.number).collect()
        stored.unpersist()

    def replace(self, rows: list[tuple]) -> None:
        """Overwrite the state before the current one; the new one counts once its file is complete."""
        number = self.number + 1
        new = self.spark.createDataFrame([(number, *row) for row in rows], self.schema)
        new.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/{number % 2}")


class Releases:
    """The outputs of a job below one folder, released together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _state(self) -> State:
        return State(self.spark, f"{self.folder}/current", "outputs string")

    def next(self) -> str:
        """The folder that the next release writes its outputs to, each replacing what lies there."""
        return f"{self.folder}/{(self._state().number + 1) % 2}"

    def release(self) -> None:
        """Make the outputs written to :meth:`next` the current ones."""
        self._state().replace([(self.next(),)])

    def current(self) -> str:
        """The folder of the released outputs."""
        rows = self._state().rows
        if not rows:
            raise FileNotFoundError(f"nothing was released in {self.folder}")
        return rows[0].outputs

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.current()}/{name}")
