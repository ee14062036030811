"""Place-name keys that let the case feed, the census and the hospital list join.

Each source spells places its own way: the feed writes ``Baltimore city`` and
``New York City``, the census ``Baltimore County`` and five borough counties,
the hospital list upper-case names without a suffix.  These helpers turn each
spelling into the same lower-case ``county_key``.  All of them are native
Column expressions, so they stay inside whole-stage code generation.

Whitespace follows Python's Unicode ``\\s`` (it includes U+00A0 and the other
Unicode spaces); the class below spells it out so that Java's and RE2's
regular expressions treat it alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's Unicode whitespace: ASCII spaces, the information separators,
# NEXT LINE, and every Unicode separator (categories Zs, Zl, Zp).
WS_CHARS = r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}"
WS = f"[{WS_CHARS}]"

# Letters, whitespace, dot, apostrophe and hyphen: the characters a county
# name may have before its suffix.  Accented letters and digits are not in it.
NAME_RUN = f"[A-Za-z{WS_CHARS}.'-]*"

# Census area name -> the name before " County" or " Parish" (first match).
CENSUS_KEY_PATTERN = f"({NAME_RUN}){WS}(?:County|Parish)"

# Feed county name: a " city" suffix, unless it follows "new york".
CITY_GUARD_PATTERN = f"(?<!new york){WS}city"
CITY_PATTERN = f"({NAME_RUN}){WS}city"

# The five borough counties that the feed reports as one area.
NYC_BOROUGHS = ["New York", "Kings", "Queens", "Bronx", "Richmond"]
NYC_STATE = "New York"
NYC_KEY = "New York City"
DC_NAME = "District of Columbia"

# A division title may end with this remark, which is not part of the name.
NOT_STARTED_PATTERN = f"{WS}\\(not yet started\\)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def census_area_key(ctyname) -> Column:
    """Name before the first " County"/" Parish"; NULL when there is none.

    ``Doña Ana County`` gives ``a Ana`` (the accent stops the name run) and
    ``Area 51 County`` gives the empty string, as the first match is empty.
    """
    c = _col(ctyname)
    return F.when(c.rlike(CENSUS_KEY_PATTERN), F.regexp_extract(c, CENSUS_KEY_PATTERN, 1))


def census_county_key(stname, ctyname) -> Column:
    """Lower-case join key of a census area, with borough and DC overrides."""
    st, ct = _col(stname), _col(ctyname)
    boroughs = "|".join(NYC_BOROUGHS)
    key = (
        F.when((st == NYC_STATE) & ct.rlike(boroughs), F.lit(NYC_KEY))
        .when(ct == DC_NAME, F.lit(DC_NAME))
        .otherwise(census_area_key(ct))
    )
    return F.lower(key)


def strip_city_suffix(name) -> Column:
    """Remove every " city" suffix run, except in "new york city"."""
    c = _col(name)
    return F.when(c.rlike(CITY_GUARD_PATTERN), F.regexp_replace(c, CITY_PATTERN, "$1")).otherwise(c)


def report_county_key(county) -> Column:
    """Join key of a feed county name: lower case, then the city rule."""
    return strip_city_suffix(F.lower(_col(county)))


def merge_borough_keys(state, county_key) -> Column:
    """Lower-case hospital keys: the five boroughs become ``new york city``."""
    st, key = _col(state), _col(county_key)
    boroughs = "|".join(b.lower() for b in NYC_BOROUGHS)
    return F.when((st == NYC_STATE) & key.rlike(boroughs), F.lit(NYC_KEY.lower())).otherwise(key)


def county_label(county, state) -> Column:
    """``County, State``; NULL if either part is NULL (unlike concat_ws)."""
    return F.concat(_col(county), F.lit(", "), _col(state))


def clean_division_title(title) -> Column:
    """Drop the " (not yet started)" remark from a division title."""
    return F.regexp_replace(_col(title), NOT_STARTED_PATTERN, "")


def bare_name(name) -> Column:
    """A name for comparing spellings: lower case, every white space a plain one and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(_col(name)), WS, " "))


def without_last_word(name) -> Column:
    """A bare name without its last word, if it has several."""
    return F.regexp_replace(_col(name), " +[^ ]+$", "")
