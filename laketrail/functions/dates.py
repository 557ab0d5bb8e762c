"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text accepted as an instant: a date YYYY-MM-DD (year 0001 or later), optionally
# followed by T and a time hh:mm[:ss[.fraction]] and a Z or numeric offset.
ISO_DATE_TIME = (
    r"^(?!0000)\d{4}-\d{2}-\d{2}"
    r"(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)


def iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; null for null, empty, malformed or impossible dates.

    Text without a zone is read as UTC, so the instant is the same in every session.
    """
    valid = text.rlike(ISO_DATE_TIME)
    has_time = F.instr(text, "T") > 0
    has_zone = text.rlike(r"T.*(Z|[+-]\d{2}(:?\d{2})?)$")
    with_seconds = F.regexp_replace(text, r"(T\d{2}:\d{2})(?=$|Z|[+-])", "$1:00")
    normalised = (
        F.when(~has_time, F.concat(text, F.lit("T00:00:00Z")))
        .when(~has_zone, F.concat(with_seconds, F.lit("Z")))
        .otherwise(with_seconds)
    )
    return F.when(valid, normalised.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_date_of_epoch(seconds: Column) -> Column:
    """The UTC calendar date of a count of seconds since the Unix epoch."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def listing_year(data_added: Column) -> Column:
    """Calendar year, in UTC, of the ISO text a coin was listed at (null when not valid)."""
    return F.year(utc_date(iso_instant(data_added))).cast("int")
