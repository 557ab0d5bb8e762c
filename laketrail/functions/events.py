"""Expressions over app events: the two-part envelope, JSON form, epoch seconds and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laketrail.schemas import EVENT_FIELDS, USER_FIELDS

# Flat column names: the user fields (id as user_id) then the event fields, in order.
FLAT_EVENT_COLUMNS = ["user_id"] + USER_FIELDS[1:] + EVENT_FIELDS


def event_envelope(flat_columns: list[str] = FLAT_EVENT_COLUMNS) -> list[Column]:
    """Nest sixteen flat columns into ``user`` and ``event`` structs."""
    user_cols, event_cols = flat_columns[:8], flat_columns[8:]
    user = F.struct(*[F.col(c).alias(n) for c, n in zip(user_cols, USER_FIELDS)]).alias("user")
    event = F.struct(*[F.col(c).alias(n) for c, n in zip(event_cols, EVENT_FIELDS)]).alias("event")
    return [user, event]


def flat_event_columns() -> list[Column]:
    """The user and event structs as sixteen flat columns (the inverse of the envelope)."""
    return [F.col(f"user.{f}").alias(n) for f, n in zip(USER_FIELDS, FLAT_EVENT_COLUMNS[:8])] + [
        F.col(f"event.{f}").alias(f) for f in EVENT_FIELDS
    ]


def event_json(user: Column, event: Column) -> Column:
    """One JSON object {user, event}; null fields are written as null, numbers as numbers."""
    return F.to_json(
        F.struct(user.alias("user"), event.alias("event")), {"ignoreNullFields": "false"}
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the Unix epoch, fractions dropped, independent of the time zone."""
    return F.unix_seconds(ts)


def object_name(sequence: Column, landed_at: Column) -> Column:
    """event_customers_mobile<i>_<dd_MM_yyyy_HH_mm_ss>.json (the time in the session zone)."""
    return F.concat(
        F.lit("event_customers_mobile"),
        sequence.cast("string"),
        F.lit("_"),
        F.date_format(landed_at, "dd_MM_yyyy_HH_mm_ss"),
        F.lit(".json"),
    )


def exact_amount(price: Column, quantity: Column) -> Column:
    """price x quantity with two decimals, halves rounded away from zero, as wide as it needs.

    The double price is read as the decimal it is written as, so the product is exact.
    """
    return F.round(price.try_cast("decimal(20,8)") * quantity, 2)


def line_amount(price: Column, quantity: Column) -> Column:
    """``exact_amount`` as the shop stores amounts; null where it does not fit."""
    return exact_amount(price, quantity).try_cast("decimal(10,2)")
