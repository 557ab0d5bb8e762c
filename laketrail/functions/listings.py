"""Expressions over saved listing responses (an array of coins, each with a quote map)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE_FIELDS = ["price", "volume_24h", "percent_change_1h", "percent_change_24h", "percent_change_7d"]


def quote_for(quote_map: Column, currency: str) -> Column:
    """The quote struct under ``currency`` (exact key); null when the key or the map is missing."""
    return quote_map.getItem(currency)


def has_quote(quote_map: Column, currency: str) -> Column:
    """True when the quote map holds ``currency``; false for a missing key or a null map."""
    return F.coalesce(F.map_contains_key(quote_map, F.lit(currency)), F.lit(False))


def element_count(data: Column) -> Column:
    """Number of coins in a response, 0 when data is null (whatever the size-of-null setting)."""
    return F.when(data.isNull(), F.lit(0)).otherwise(F.size(data)).cast("int")
