"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

INPUT_TABLES = ["case_reports", "census_estimates", "hospital_features", "web_pages", "workbook_rows"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table registered as a view of its name."""
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = f"{folder}/{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(x):
    if x is None:
        return (2, 0.0, "")
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return (0, round(float(x), 6), "")
    return (1, 0.0, repr(x))


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r))


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    """Result of ``sql`` with DATE values as ``datetime.date``, as Spark returns them."""
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same number of rows and the same values row by row after sorting."""
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a, b = _rows(left), _rows(duck_df)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            raise AssertionError(f"row {i} differs:\n spark {ra}\n duck  {rb}")
