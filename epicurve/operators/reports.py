"""Validation and de-duplication of the raw cumulative feed.

The feed delivers report lines that may repeat exactly, be revised later
(same county and day, later ``received_at``, new ``report_id``), arrive late,
or carry a date that is not a date.  The *clean reports* are the valid lines
with one current line per (county, state, date): the one with the greatest
``(received_at, report_id)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicurve.functions.dates import fips_code, is_valid_date_text, parse_iso_date

KEY = ["county", "state", "date"]
CLEAN_COLUMNS = ["report_id", "date", "county", "state", "fips", "cases", "deaths", "received_at"]
BAD_DATE = "bad_date"


def valid_lines(raw: DataFrame) -> DataFrame:
    """Lines whose date is a real day written YYYY-MM-DD, with typed date and fips.

    Exact repeats are still present; they are harmless to every later step
    because the current line per key is chosen by ``(received_at, report_id)``.
    """
    return raw.filter(is_valid_date_text("date")).select(
        "report_id",
        parse_iso_date("date").alias("date"),
        "county",
        "state",
        fips_code("fips").alias("fips"),
        "cases",
        "deaths",
        "received_at",
    )


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct report_id whose date text is not a valid date."""
    bad = raw.filter(~is_valid_date_text("date"))
    return (
        bad.groupBy("report_id")
        .agg(
            F.first("date").alias("raw_date"),
            F.first("county").alias("county"),
            F.first("state").alias("state"),
            F.first("received_at").alias("received_at"),
        )
        .withColumn("reason", F.lit(BAD_DATE))
    )


def triage(raw: DataFrame) -> DataFrame:
    """Both results of validation from one pass over the raw lines.

    One aggregate reduces valid lines to their current line per (county,
    state, date) and bad lines to one line per report_id (copies share a
    report_id).  ``_ok`` tells the two apart; :func:`clean_of` and
    :func:`quarantine_of` read them out.  The aggregate combines map-side,
    and its output is small next to the feed (one row per county-day plus
    the bad lines), so a job that needs both results can materialise it
    once instead of scanning the feed twice.
    """
    ok = is_valid_date_text("date")
    line = F.struct(
        "received_at", "report_id", fips_code("fips").alias("fips"), "cases", "deaths", F.when(~ok, F.col("date")).alias("raw_date")
    )
    keyed = raw.select(
        ok.alias("_ok"),
        "county",
        "state",
        parse_iso_date("date").alias("_day"),
        F.when(~ok, F.col("report_id")).alias("_rid"),
        line.alias("line"),
    )
    return keyed.groupBy("_ok", "county", "state", "_day", "_rid").agg(F.max("line").alias("line"))


def clean_of(triaged: DataFrame) -> DataFrame:
    """The clean reports (``CLEAN_COLUMNS``) out of :func:`triage`."""
    return triaged.filter(F.col("_ok")).select(
        F.col("line.report_id").alias("report_id"),
        F.col("_day").alias("date"),
        "county",
        "state",
        F.col("line.fips").alias("fips"),
        F.col("line.cases").alias("cases"),
        F.col("line.deaths").alias("deaths"),
        F.col("line.received_at").alias("received_at"),
    )


def quarantine_of(triaged: DataFrame) -> DataFrame:
    """The quarantined lines (as :func:`quarantine_lines`) out of :func:`triage`."""
    return triaged.filter(~F.col("_ok")).select(
        F.col("line.report_id").alias("report_id"),
        F.col("line.raw_date").alias("raw_date"),
        "county",
        "state",
        F.col("line.received_at").alias("received_at"),
        F.lit(BAD_DATE).alias("reason"),
    )


def current_lines(
    valid: DataFrame, values: Sequence[str] = ("fips", "cases", "deaths"), dealt_by: Sequence[str] = ()
) -> DataFrame:
    """The current line per (county, state, date), as one aggregate; ``values`` are the
    columns it keeps besides the key, ``report_id`` and ``received_at``.

    Lines that are already dealt out by columns which follow from the key stay where they are if
    ``dealt_by`` names these columns; the result keeps them.

    The greatest struct led by ``(received_at, report_id)`` is the current
    line; the rest of the struct only rides along, since one report_id is one
    line.  The aggregate combines partially before the shuffle, so repeats
    and revisions collapse map-side.
    """
    picked = valid.groupBy(*KEY, *dealt_by).agg(
        F.max(F.struct("received_at", "report_id", *values)).alias("line")
    )
    return picked.select(
        F.col("line.report_id").alias("report_id"),
        "date",
        "county",
        "state",
        *[F.col(f"line.{c}").alias(c) for c in values],
        F.col("line.received_at").alias("received_at"),
        *dealt_by,
    )


def arrival_profile(valid: DataFrame, max_lag: int) -> DataFrame:
    """How many of a state's county-days had arrived, and had their final version, a number of
    days after the day they report.

    A county-day arrives with its first line and settles with the one that is current in the end.
    The lags of both are found by one aggregate per county-day and counted per state, which
    leaves at most a few hundred rows a state; only these are summed up over the lags.
    Lines that came before the day they report count from lag 0.
    """
    days = valid.groupBy(*KEY).agg(F.min("received_at").alias("first"), F.max("received_at").alias("final"))
    lag = lambda moment: F.least(F.greatest(F.datediff(F.to_date(moment), "date"), F.lit(0)), F.lit(max_lag + 1))
    counted = days.groupBy("state", lag("first").alias("first"), lag("final").alias("final")).agg(F.count("*").alias("n"))
    at_lag = counted.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
    up_to = lambda moment: F.sum(F.when(F.col(moment) <= F.col("lag"), F.col("n")).otherwise(0))
    sums = at_lag.groupBy("state", "lag").agg(
        F.sum("n").alias("keys"), up_to("first").alias("arrived"), up_to("final").alias("settled")
    )
    return sums.withColumns({f"{c}_share": F.col(c) / F.col("keys") for c in ("arrived", "settled")})


def known_at(raw: DataFrame, moment) -> DataFrame:
    """Lines received at or before ``moment`` (a timestamp or its text)."""
    ts = F.lit(moment).cast("timestamp_ntz") if not isinstance(moment, F.Column) else moment
    return raw.filter(F.col("received_at") <= ts)


def revision_audit(valid: DataFrame) -> DataFrame:
    """Keys sent as at least two distinct lines: first versus final version.

    Exact repeats share a report_id, so they neither add a version nor move
    the first or final line (ordered by ``(received_at, report_id)``).
    """
    version = F.struct("received_at", "report_id", "cases", "deaths")
    g = valid.groupBy(*KEY).agg(
        F.count_distinct("report_id").alias("versions"),
        F.min(version).alias("first"),
        F.max(version).alias("final"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("first.received_at"), F.col("final.received_at"))
    return g.filter(F.col("versions") >= 2).select(
        *KEY,
        "versions",
        F.col("first.cases").alias("first_cases"),
        F.col("final.cases").alias("final_cases"),
        (F.col("final.cases") - F.col("first.cases")).alias("cases_change"),
        (F.col("final.deaths") - F.col("first.deaths")).alias("deaths_change"),
        F.floor(seconds / F.lit(86400)).cast("int").alias("lag_days"),
    )


def merge_current(stored: DataFrame, incoming: DataFrame, deal_by: Mapping[str, Column] | None = None) -> DataFrame:
    """Upsert: per key, the line with the greater ``(received_at, report_id)`` wins.

    Replaying a batch changes nothing, and the result does not depend on
    how lines were grouped into batches.  ``deal_by`` are columns that follow from the key: the
    lines are dealt out by them in the only shuffle of the merge, and the result keeps them.
    """
    lines = stored.select(*CLEAN_COLUMNS).unionByName(incoming.select(*CLEAN_COLUMNS))
    if not deal_by:
        return current_lines(lines)
    return current_lines(lines.withColumns(dict(deal_by)).repartition(*deal_by), dealt_by=list(deal_by))
