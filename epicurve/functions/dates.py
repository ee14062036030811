"""Date parsing and formatting for report dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report date must be written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text) -> Column:
    """DATE from text written exactly YYYY-MM-DD that names a real day, else NULL."""
    c = _col(text)
    # Behind the strict pattern the plain cast is exact (2020-02-30 gives NULL)
    # and cheaper than a formatted parse.
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def is_valid_date_text(text) -> Column:
    """True when the text is a real calendar date written YYYY-MM-DD (never NULL)."""
    return F.coalesce(parse_iso_date(text).isNotNull(), F.lit(False))


def day_number(date) -> Column:
    """Days since 1970-01-01; an integer order key usable in RANGE frames."""
    return F.unix_date(_col(date))


def epoch_millis(date) -> Column:
    """Midnight of a DATE as epoch milliseconds (BIGINT, no overflow)."""
    return F.unix_date(_col(date)).cast("long") * F.lit(MILLIS_PER_DAY)


def date_stamp(date) -> Column:
    """``YYYY-MM-DD`` text of a date, as printed on the dashboard."""
    return F.date_format(_col(date), "yyyy-MM-dd")


def run_stamp(ts) -> Column:
    """``YYYYMMDD_HHMM`` text of a run time, used in export file names."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmm")


def fips_code(text) -> Column:
    """Area code text to INT: ``01234`` and ``1234.0`` read as numbers; blank is NULL."""
    c = F.trim(_col(text))
    return F.when(c != "", c.try_cast("double").try_cast("int"))
