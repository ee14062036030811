"""Column-level helpers: place keys, dates, rates and code labels."""

from epicurve.functions.codes import AGEGRP_LABELS, YEAR_LABELS, decode
from epicurve.functions.dates import (
    date_stamp,
    day_number,
    epoch_millis,
    fips_code,
    is_valid_date_text,
    parse_iso_date,
    run_stamp,
)
from epicurve.functions.metrics import free_bed_fraction, per_capita, relative_change
from epicurve.functions.text import (
    census_area_key,
    census_county_key,
    clean_division_title,
    county_label,
    merge_borough_keys,
    report_county_key,
    strip_city_suffix,
)

__all__ = [
    "AGEGRP_LABELS",
    "YEAR_LABELS",
    "census_area_key",
    "census_county_key",
    "clean_division_title",
    "county_label",
    "date_stamp",
    "day_number",
    "decode",
    "epoch_millis",
    "fips_code",
    "free_bed_fraction",
    "is_valid_date_text",
    "merge_borough_keys",
    "parse_iso_date",
    "per_capita",
    "relative_change",
    "report_county_key",
    "run_stamp",
    "strip_city_suffix",
]
