"""Drop most rows that can't match a join, before they are shuffled for it.

The keys of the other side set bits of a map of fixed size, so what is broadcast is bounded whatever
the number of keys. A key that is in the map always passes. One that isn't passes by chance, more
often the fuller the map is: the filter only saves work, and the join after it decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the map: 32 MB of bits, about 45 MB as the table that is broadcast.
BITS = 1 << 28
_WORDS = 16  # 64-bit words in a row of that table


def maybe_among(rows: DataFrame, column: str, keys: DataFrame, bits: int = BITS) -> DataFrame:
    """The rows whose ``column`` is in the same column of ``keys``, and a few others.

    ``bits`` must be a power of two. Null matches null. Repeated keys and rows are fine; without
    keys no row is left.
    """

    def place(of: DataFrame) -> Column:
        return F.xxhash64(of[column]).bitwiseAND(F.lit(bits - 1))

    def bit(at: Column) -> Column:
        return at.bitwiseAND(F.lit(63)).cast("int")

    words = (
        keys.select(place(keys).alias("at"))
        .groupBy(F.shiftright("at", 6).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("at")))).alias("set"))
    )
    held = F.map_from_entries(F.collect_list(F.struct(F.col("word") % _WORDS, "set")))
    table = words.groupBy(F.expr(f"word div {_WORDS}").alias("__part")).agg(held.alias("held")).select(
        "__part", F.expr(f"transform(sequence(0L, {_WORDS - 1}L), i -> coalesce(try_element_at(held, i), 0L))").alias("__words")
    )
    word = F.shiftright("__at", 6)
    found = F.call_function("shiftright", F.get("__words", (word % _WORDS).cast("int")), bit(F.col("__at")))
    return (
        rows.withColumn("__at", place(rows))
        .withColumn("__part", F.shiftright("__at", (64 * _WORDS).bit_length() - 1))
        .join(F.broadcast(table), "__part")
        .where(found.bitwiseAND(F.lit(1)) == 1)
        .select(*rows.columns)
    )
