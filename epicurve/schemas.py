"""Declared schemas of every input, so no reader infers types."""

from pyspark.sql import types as T

CASE_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("fips", T.StringType()),
        T.StructField("cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The clean county-day table: one current line per (county, state, date).
CLEAN_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("fips", T.IntegerType()),
        T.StructField("cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("raw_date", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

CENSUS_ESTIMATES = T.StructType(
    [
        T.StructField("census_id", T.LongType()),
        T.StructField("sumlev", T.IntegerType()),
        T.StructField("state_code", T.IntegerType()),
        T.StructField("county_code", T.IntegerType()),
        T.StructField("stname", T.StringType()),
        T.StructField("ctyname", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("agegrp", T.IntegerType()),
        T.StructField("tot_pop", T.LongType()),
        T.StructField("tot_male", T.LongType()),
        T.StructField("tot_female", T.LongType()),
    ]
)

HOSPITAL_PROPERTIES = T.StructType(
    [
        T.StructField("NAME", T.StringType()),
        T.StructField("STATE", T.StringType()),
        T.StructField("COUNTY", T.StringType()),
        T.StructField("TYPE", T.StringType()),
        T.StructField("BEDS", T.LongType()),
        T.StructField("STATUS", T.StringType()),
    ]
)

GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

HOSPITAL_FEATURES = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("properties", HOSPITAL_PROPERTIES),
        T.StructField("geometry", GEOMETRY),
    ]
)

# A GeoJSON FeatureCollection document as published by a hospital registry.
GEOJSON_DOCUMENT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("id", T.LongType()),
                        T.StructField("properties", HOSPITAL_PROPERTIES),
                        T.StructField("geometry", GEOMETRY),
                    ]
                )
            ),
        ),
    ]
)

WEB_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

WORKBOOK_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("new_pos_all", T.LongType()),
        T.StructField("deaths", T.LongType()),
    ]
)

# Declared column types of each sheet of the state workbook.
SHEET_COLUMNS = {
    "Cases": [("County", T.StringType()), ("Day", T.DateType()), ("NewPos_All", T.LongType())],
    "Deaths": [("County", T.StringType()), ("Day", T.DateType()), ("Deaths", T.LongType())],
}

TABLES = {
    "case_reports": CASE_REPORTS,
    "census_estimates": CENSUS_ESTIMATES,
    "hospital_features": HOSPITAL_FEATURES,
    "web_pages": WEB_PAGES,
    "workbook_rows": WORKBOOK_ROWS,
}
