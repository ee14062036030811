"""Rates and ratios.  Undefined results (division by zero) are NULL, never inf/NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of beds assumed available for new patients, and share of new cases admitted.
AVAILABLE_BED_SHARE = 0.39
ADMISSION_RATE = 0.2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_capita(count, population, scale: float = 1000.0) -> Column:
    """``count / population * scale``; NULL when population is 0 or NULL."""
    return F.try_divide(_col(count).cast("double"), _col(population)) * F.lit(float(scale))


def relative_change(current, previous) -> Column:
    """``(current - previous) / previous``; NULL when previous is 0 or NULL."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide((cur - prev).cast("double"), prev)


def free_bed_fraction(beds, admissions_window_sum) -> Column:
    """Estimated free share of available beds: (0.39 b - 0.2 s) / (0.39 b).

    NULL when beds are NULL or 0, or the case sum is NULL.  Not clamped:
    more expected patients than available beds gives a negative value.
    """
    available = _col(beds).cast("double") * F.lit(AVAILABLE_BED_SHARE)
    needed = _col(admissions_window_sum).cast("double") * F.lit(ADMISSION_RATE)
    return F.try_divide(available - needed, available)
