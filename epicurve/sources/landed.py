"""Source files kept as they landed, one row per file with its bytes in ``content``.

CSV columns are matched by name in each file, whatever their order; other columns are
ignored.  A file is parsed whole by one task, files spread over all tasks.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicurve.executors import ship_with_tasks
from epicurve.settings import table_path

LANDED = "file_id bigint, kind string, name string, landed_at timestamp_ntz, content binary"
FEATURES = (
    "features array<struct<id: bigint, properties: struct<"
    "NAME: string, STATE: string, COUNTY: string, TYPE: string, BEDS: bigint, STATUS: string>>>"
)


def landed_files(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(table_path(base_dir, "landed_files")).where(F.col("kind") == kind)


def last_landed(files: DataFrame) -> DataFrame:
    """Of files with the same name the one that landed last."""
    last = files.groupBy("name").agg(F.max(F.struct("landed_at", "file_id")).alias("last"))
    return files.join(last.select(F.col("last.file_id").alias("file_id")), "file_id", "left_semi")


def csv_lines(files: DataFrame, columns: Sequence[str], encoding: str = "utf-8-sig") -> DataFrame:
    """The lines of CSV files as text: ``file_id, landed_at`` and the named columns."""
    columns = list(columns)

    def parse(batches):
        csv.field_size_limit(2**31 - 1)
        for pdf in batches:
            for file_id, landed_at, content in zip(pdf["file_id"], pdf["landed_at"], pdf["content"], strict=True):
                reader = csv.DictReader(io.StringIO(bytes(content).decode(encoding), newline=""))
                lines = pd.DataFrame([[line.get(c) for c in columns] for line in reader], columns=columns, dtype=object)
                lines.insert(0, "landed_at", landed_at)
                lines.insert(0, "file_id", file_id)
                yield lines

    schema = "file_id bigint, landed_at timestamp_ntz, " + ", ".join(f"{c} string" for c in columns)
    return files.select("file_id", "landed_at", "content").mapInPandas(parse, schema)


def whole_number(column: str, kind: str = "bigint") -> Column:
    """A whole number from text such as ``123``, ``0123`` or ``123.0``; anything else is NULL."""
    return F.regexp_replace(F.trim(column), r"\.0*\z", "").try_cast(kind)


def hospital_properties(files: DataFrame) -> DataFrame:
    """One row per feature of GeoJSON feature collections: its id and properties."""
    return document_features(files).drop("file_id", "place")


def document_features(files: DataFrame) -> DataFrame:
    """:func:`hospital_properties` with the ``file_id`` of each feature and its ``place`` in the file."""
    text = F.ltrim(F.decode("content", "UTF-8"), F.lit("\ufeff"))
    feature = files.select("file_id", F.posexplode(F.from_json(text, FEATURES)["features"]).alias("place", "f"))
    names = {"NAME": "name", "STATE": "state_abbrev", "COUNTY": "county", "TYPE": "type", "BEDS": "beds", "STATUS": "status"}
    return feature.select("file_id", "place", F.col("f.id").alias("feature_id"), *[F.col(f"f.properties.{a}").alias(b) for a, b in names.items()])


ship_with_tasks(sys.modules[__name__])
