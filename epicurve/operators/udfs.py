"""Callbacks: a caller's Python function applied to values or to whole series.

The built-in operators never need these; they exist for functions that a
user brings.  Both run vectorised through Arrow: values arrive as pandas
Series, a series arrives as one pandas DataFrame.  A group is one key's
series (for county series at most one row per day), so no group grows with
the size of the input.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicurve.executors import ship_with_tasks


def apply_scalar(df: DataFrame, col: str, fn: Callable, return_type: T.DataType, out: str | None = None) -> DataFrame:
    """Adds ``out`` = ``fn(value)`` for each value of ``col`` (NULL stays NULL).

    Values arrive as plain Python values, so a whole number is exact even if others are NULL.
    """

    @F.udf(return_type, useArrow=True)
    def run(value):
        return None if value is None else fn(value)

    return df.withColumn(out or col, run(F.col(col)))


def transform_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    col: str,
    fn: Callable[[pd.Series], pd.Series],
    out: str,
    out_type: str = "double",
) -> DataFrame:
    """Adds ``out`` = ``fn(group[col])`` for each group of ``keys`` in ``order``.

    ``fn`` must return a Series of the same length (a transform, not an
    aggregate); it sees the group's values sorted by ``order``.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, T._parse_datatype_string(out_type))])

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        result = pd.Series(fn(pdf[col])).reset_index(drop=True)
        if len(result) != len(pdf):
            raise ValueError(f"transform returned {len(result)} values for {len(pdf)} rows")
        pdf[out] = result
        return pdf

    return df.groupBy(*keys).applyInPandas(per_group, schema)


def rolling_mean_transform(n: int) -> Callable[[pd.Series], pd.Series]:
    """A ready transform: mean of the last ``n`` values, NULL until ``n`` exist."""

    def fn(s: pd.Series) -> pd.Series:
        return s.astype("float64").rolling(n).mean()

    return fn


ship_with_tasks(sys.modules[__name__])
