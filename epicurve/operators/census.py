"""Census population: slice, join key, code labels, county totals, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurve.functions.codes import AGEGRP_LABELS, YEAR_LABELS, decode
from epicurve.functions.text import census_county_key
from epicurve.operators.relational import grouped_sum

# The estimate every job uses: code 10 (mid-2017) for all ages (code 0).
DEFAULT_YEAR = 10
DEFAULT_AGEGRP = 0
AGE_CODES = range(1, 19)


def census_slice(census: DataFrame, year: int = DEFAULT_YEAR, agegrp: int = DEFAULT_AGEGRP) -> DataFrame:
    """Rows of one estimate and age code; both filters reach the Parquet scan."""
    return census.filter((F.col("year") == year) & (F.col("agegrp") == agegrp)).select(
        "census_id", "stname", "ctyname", "tot_pop"
    )


def with_county_key(census: DataFrame) -> DataFrame:
    """Census rows with the join key of their area."""
    return census.withColumn("county_key", census_county_key("stname", "ctyname"))


def area_keys(census: DataFrame) -> DataFrame:
    """One row per distinct (stname, ctyname) with its join key."""
    return with_county_key(census.select("stname", "ctyname").distinct())


def code_labels(census: DataFrame) -> DataFrame:
    """Row count and readable labels per (year, agegrp) code pair."""
    return (
        census.groupBy("year", "agegrp")
        .agg(F.count("*").alias("rows"))
        .select(
            "year",
            "agegrp",
            decode("year", YEAR_LABELS).alias("year_descr"),
            decode("agegrp", AGEGRP_LABELS).alias("agegrp_descr"),
            "rows",
        )
    )


def county_population(census: DataFrame, year: int = DEFAULT_YEAR, agegrp: int = DEFAULT_AGEGRP) -> DataFrame:
    """Population per (state, county_key); boroughs add up to New York City.

    Areas without a key are dropped; an all-NULL group sums to 0.
    """
    keyed = with_county_key(census_slice(census, year, agegrp)).withColumnRenamed("stname", "state")
    return grouped_sum(keyed, ["state", "county_key"], ["tot_pop"]).select("state", "county_key", "tot_pop")


def keyed_population(dimension: DataFrame, year: int = DEFAULT_YEAR, agegrp: int = DEFAULT_AGEGRP) -> DataFrame:
    """Population and division per (state, county_key) of a :func:`dimension`; the division is NULL
    in states that belong to none."""
    people = dimension.filter((F.col("year") == year) & (F.col("agegrp") == agegrp) & F.col("county_key").isNotNull())
    return people.groupBy(F.col("stname").alias("state"), "county_key").agg(
        F.max("region").alias("region"), F.coalesce(F.sum("tot_pop"), F.lit(0).cast("long")).alias("tot_pop")
    )


def with_region(population: DataFrame, divisions: DataFrame) -> DataFrame:
    """Population with the division of its state; states without one drop out.

    ``divisions`` has one row per state of one page.  No broadcast is forced:
    Spark broadcasts it when its measured size is under the broadcast
    threshold (adaptive execution measures it after its aggregate) and
    sort-merge joins it otherwise.
    """
    lookup = divisions.select("state", F.col("division").alias("region"))
    return population.join(lookup, "state", "inner").select("state", "county_key", "region", "tot_pop")


def age_total_check(census: DataFrame) -> DataFrame:
    """Areas and years whose all-ages row is missing, differs from the sum of
    the age rows, or whose age rows are incomplete."""
    is_age = F.col("agegrp").between(1, 18)
    g = census.groupBy("stname", "ctyname", "year").agg(
        F.max(F.when(F.col("agegrp") == 0, F.col("tot_pop"))).alias("total"),
        F.sum(F.when(is_age, F.col("tot_pop"))).alias("age_sum"),
        F.count_distinct(F.when(is_age, F.col("agegrp"))).alias("_present"),
        F.count(F.when(is_age & F.col("tot_pop").isNull(), F.lit(1))).alias("_nulls"),
    )
    missing = (F.lit(len(AGE_CODES)) - F.col("_present") + F.col("_nulls")).cast("long")
    return (
        g.withColumn("missing_ages", missing)
        .filter(
            F.col("total").isNull()
            | ~F.col("total").eqNullSafe(F.col("age_sum"))
            | (F.col("missing_ages") > 0)
        )
        .select("stname", "ctyname", "year", "total", "age_sum", "missing_ages")
    )


def dimension(census: DataFrame, divisions: DataFrame) -> DataFrame:
    """Every census row with its key, code labels and the division of its state.

    Rows are in order of year within each task, as a table partitioned by year is written.  They are
    sorted before labels and names make them twice as wide.
    """
    lookup = divisions.select(F.col("state").alias("stname"), F.col("division").alias("region"))
    by_year = census.join(lookup, "stname", "left").sortWithinPartitions("year")
    return with_county_key(by_year).withColumns(
        {
            "year_descr": decode("year", YEAR_LABELS),
            "agegrp_descr": decode("agegrp", AGEGRP_LABELS),
        }
    )
