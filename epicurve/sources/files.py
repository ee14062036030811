"""Readers for landed source files: feed CSV, census CSV, hospital GeoJSON, workbooks.

Each reader returns a DataFrame shaped like the stored table of the same
data (see :mod:`epicurve.schemas`), so every job runs on either.

* CSV files are read with every column as text, matched by header name, and
  cast afterwards: a typed CSV read would apply types by position and turn
  bad values into NULL silently.  Missing-value tokens (``NA``, ``N/A``,
  ``NaN``, ``null`` ...) become NULL before the casts, and numbers written
  as ``53033.0`` are read through DOUBLE.
* GeoJSON documents are read with a declared schema (field names are case
  sensitive) and their features flattened with ``inline``.  One document is
  one task, so this source scales with the number of files.
* Workbooks (XLSX) are decoded by executor tasks (see :mod:`epicurve.sources.workbooks`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicurve.schemas import GEOJSON_DOCUMENT, SHEET_COLUMNS
from epicurve.sources import workbooks

# Text that pandas-style readers treat as a missing value.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

CASE_CSV_COLUMNS = ["date", "county", "state", "fips", "cases", "deaths"]
CENSUS_INT_COLUMNS = ["sumlev", "state_code", "county_code", "year", "agegrp"]
CENSUS_LONG_COLUMNS = ["tot_pop", "tot_male", "tot_female"]
CENSUS_HEADER = {"STATE": "state_code", "COUNTY": "county_code"}


def _text(c: str) -> Column:
    """The column's text, NULL for a missing-value token."""
    return F.when(~F.trim(F.col(c)).isin(MISSING_TOKENS), F.col(c))


def _number(c: str, dtype: str) -> Column:
    return _text(c).try_cast("double").try_cast(dtype)


def _read_text_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """CSV files with one common header.  A file with other columns, or the same in another
    order, raises an error; ``landed.csv_lines`` reads such files together."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_cases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cumulative feed lines from CSV files with a ``date,county,state,fips,cases,deaths`` header.

    The result has the feed table's columns.  ``received_at`` is the file's
    modification time, so a later delivery of a day replaces an earlier one;
    ``report_id`` is a hash of the file and the line, so a line repeated in
    one file counts once.
    """
    raw = _read_text_csv(spark, path)
    missing = [c for c in CASE_CSV_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"case CSV lacks columns {missing}")
    file_path = F.col("_metadata.file_path")
    line = [F.col(c) for c in CASE_CSV_COLUMNS]
    return raw.select(
        F.xxhash64(file_path, *line).alias("report_id"),
        _text("date").alias("date"),
        _text("county").alias("county"),
        _text("state").alias("state"),
        _text("fips").alias("fips"),
        _number("cases", "long").alias("cases"),
        _number("deaths", "long").alias("deaths"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
    )


def read_census_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Census estimates from Latin-1 CSV files with upper-case headers (``STNAME``, ``CTYNAME``,
    ``YEAR``, ``AGEGRP``, ``TOT_POP`` ...), shaped like the census table."""
    raw = _read_text_csv(spark, path, encoding)
    renamed = raw.toDF(*[CENSUS_HEADER.get(c, c.lower()) for c in raw.columns])
    cols = []
    for c in ["census_id"] + CENSUS_INT_COLUMNS + ["stname", "ctyname"] + CENSUS_LONG_COLUMNS:
        if c == "census_id":
            src = F.col("census_id").try_cast("long") if "census_id" in renamed.columns else F.xxhash64(
                F.col("_metadata.file_path"), *[F.col(x) for x in renamed.columns]
            )
            cols.append(src.alias(c))
        elif c not in renamed.columns:
            cols.append(F.lit(None).cast("long" if c in CENSUS_LONG_COLUMNS else "int").alias(c))
        elif c in ("stname", "ctyname"):
            cols.append(_text(c).alias(c))
        else:
            cols.append(_number(c, "long" if c in CENSUS_LONG_COLUMNS else "int").alias(c))
    order = ["census_id", "sumlev", "state_code", "county_code", "stname", "ctyname", "year", "agegrp",
             "tot_pop", "tot_male", "tot_female"]
    return renamed.select(*cols).select(*order)


def read_hospitals_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Hospital features from GeoJSON FeatureCollection documents (one per file)."""
    docs = spark.read.schema(GEOJSON_DOCUMENT).option("multiLine", True).json(path)
    flat = docs.select(F.inline("features"))
    return flat.select(F.col("id").alias("feature_id"), "properties", "geometry")


# ---------------------------------------------------------------- workbooks


def read_workbooks(spark: SparkSession, path: str, sheet_columns: dict = SHEET_COLUMNS) -> DataFrame:
    """Rows of the named sheets of every XLSX file under ``path``, shaped like the workbook table.

    ``sheet_columns`` gives each sheet's county, day and count columns (sheet ->
    [(header, type)]).  Cells that do not fit their type become NULL.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("workbook"), "content")
    names = {sheet: [header for header, _ in columns] for sheet, columns in sheet_columns.items()}
    return workbooks.sheet_rows(named, "workbook", names).select(
        F.xxhash64("workbook", "sheet", "row_no").alias("row_id"),
        "workbook",
        "sheet",
        "county",
        "day",
        F.when(F.col("sheet") == "Cases", F.col("value")).alias("new_pos_all"),
        F.when(F.col("sheet") == "Deaths", F.col("value")).alias("deaths"),
    )
