"""Read the stored input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epicurve.schemas import TABLES
from epicurve.settings import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the stored Parquet tables (``case_reports``, ``census_estimates``,
    ``hospital_features``, ``web_pages``, ``workbook_rows``), read with its
    declared schema so that column pruning and filter pushdown reach the scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def case_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "case_reports")


def census_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "census_estimates")


def hospital_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hospital_features")


def web_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_pages")


def workbook_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workbook_rows")


def stored_census_slice(spark: SparkSession, path: str, year: int = 10, agegrp: int = 0) -> DataFrame:
    """One estimate and age code of a stored census dimension (as written by
    ``census_dimension``), read with SQL over a temporary view.

    The dimension is partitioned by ``year``, so the year test prunes whole
    folders and the age test reaches the Parquet scan.
    """
    view = "census_dimension_stored"
    spark.read.parquet(path).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT census_id, stname, ctyname, county_key, region, tot_pop FROM {view} "
        "WHERE year = :year AND agegrp = :agegrp",
        args={"year": year, "agegrp": agegrp},
    )
