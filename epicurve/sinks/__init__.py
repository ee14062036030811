"""Writers: stored tables and JSON records."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicurve.functions.dates import epoch_millis


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store ``df`` as Parquet at ``path``, replacing what a previous run stored there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def json_ready(df: DataFrame) -> DataFrame:
    """DATE columns as epoch milliseconds (BIGINT), as chart libraries read them."""
    return df.withColumns(
        {f.name: epoch_millis(f.name) for f in df.schema.fields if isinstance(f.dataType, T.DateType)}
    )


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON Lines records with dates as epoch milliseconds and NULLs written as null."""
    json_ready(df).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def stamped_name(prefix: str, run_time: _dt.datetime | None = None) -> str:
    """``prefix_YYYYMMDD_HHMM`` for the given run time (now by default)."""
    run_time = run_time or _dt.datetime.now()
    return f"{prefix}_{run_time.strftime('%Y%m%d_%H%M')}"


def read_json_records(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read records written by :func:`write_json_records` with a declared schema."""
    return spark.read.schema(schema).json(path).select(*[F.col(f.name) for f in schema.fields])
