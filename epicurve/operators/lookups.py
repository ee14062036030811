"""State lookups read from fetched reference pages.

Both lookups come from the newest page of their kind.  Entries repeat on
real pages, so each lookup keeps the *last* entry per key; the result has
unique keys and can be joined without multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicurve.operators.relational import last_per_key, newest_per_kind
from epicurve.sources.html import division_lists, table_pairs

DIVISIONS_KIND = "divisions"
ABBREVIATIONS_KIND = "abbreviations"


def division_membership(pages: DataFrame) -> DataFrame:
    """(division, pos, states) per distinct division of the newest divisions page.

    ``pos`` is the division's place in page order by first appearance; when
    a division is listed again, its later member list replaces the earlier.
    """
    entries = division_lists(newest_per_kind(pages, DIVISIONS_KIND))
    firsts = entries.groupBy("page_id", "division").agg(
        F.min("pos").alias("first_pos"), F.max_by("states", "pos").alias("states")
    )
    # Numbered within each page, so the window never gathers more than one page's entries.
    in_page = Window.partitionBy("page_id").orderBy("first_pos")
    return firsts.select(
        "division",
        F.dense_rank().over(in_page).cast("int").alias("pos"),
        "states",
    )


def division_lookup(pages: DataFrame) -> DataFrame:
    """(state, division): each state's division; a state listed under several
    divisions takes the one that comes later in page order."""
    members = division_membership(pages).select(
        "division", "pos", F.explode("states").alias("state")
    )
    return last_per_key(members, "state", "division", "pos").select("state", "division")


def state_abbrev_lookup(pages: DataFrame) -> DataFrame:
    """(abbrev, state) from the newest codes page; a repeated code takes the later row."""
    rows = table_pairs(newest_per_kind(pages, ABBREVIATIONS_KIND)).select(
        "pos", F.col("first").alias("state"), F.col("second").alias("abbrev")
    )
    return last_per_key(rows, "abbrev", "state", "pos").select("abbrev", "state")
