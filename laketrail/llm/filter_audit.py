"""Audit how text filters interact: what each removes, in every order they could be applied in.

Five filters decide on whole texts: A too few words, B too repetitive, C too many capitals, D
symbols of markup or code, E the text of an earlier document. A document's failures fit in a mask of
five bits, and the outcome of any order follows from how many documents have each mask.

Duplicates are found with radix tries, which hold each distinct text once, common beginnings
shared, and at its end the smallest id that has it:

1. Every task puts its texts in a trie and settles all but the smallest id of each, so a text
   copied a million times leaves a task once.
2. What is left is dealt by ranges of texts. The ranges begin at prefixes that are as long as it
   takes to tell neighbouring texts of a sample apart; they only balance the work.
3. Each range is read in the order of its texts into tries of bounded size. Traversing one gives
   the texts' smallest ids; all others fail E.

From then on only ids and masks move, and soon only counts for each part of the table.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.batches import bound_text_batches
from laketrail.sources.tables import read_table
from laketrail.staging import Staging

FILTERS = "ABCDE"
_DUPLICATE = 1 << FILTERS.index("E")
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
_SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Bytes of distinct text in one trie, bytes of text in a range, and sampled texts for each range.
_TRIE_BYTES = 16_000_000
_RANGE_BYTES = 128_000_000
_SAMPLES = 4
_NO_ID = (1 << 63) - 1


def failures(text: bytes) -> int:
    """The mask of filters A to D that a UTF-8 text fails. Words are split at ASCII white space."""
    words = text.split()
    chars = len(text.decode("utf-8", "replace"))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS_PERCENT * chars) << 2
        | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3
    )


def common_prefix(a: bytes, b: bytes) -> int:
    """How many first bytes two texts share."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    step = 16
    while low + step < high and a[low : low + step] == b[low : low + step]:
        low, step = low + step, 2 * step
    high = min(high, low + step)
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low + (a[low : low + 1] == b[low : low + 1] and low < high)


class _Node:
    """An edge's label, the nodes below it by first byte, and the rows of the text that ends here."""

    __slots__ = ("label", "below", "rows")

    def __init__(self, label: bytes):
        self.label, self.below, self.rows = label, {}, None


class RadixTrie:
    """Distinct texts, each with the smallest id seen for it and that id's rows."""

    def __init__(self):
        self._root, self.size = _Node(b""), 0

    def _end(self, text: bytes) -> _Node:
        node, at = self._root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = _Node(text[at:])
                self.size += len(child.label)
                return child
            if not text.startswith(child.label, at):
                shared = common_prefix(child.label, text[at : at + len(child.label)])
                upper = node.below[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.below[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        return node

    def add(self, text: bytes, doc_id: int, row: tuple) -> list[tuple]:
        """Add a row and return those now known to repeat the text of a smaller id."""
        node = self._end(text)
        if node.rows is None or doc_id < node.rows[0]:
            settled, node.rows = (node.rows[1] if node.rows else []), (doc_id, [row])
            return settled
        if doc_id > node.rows[0]:
            return [row]
        node.rows[1].append(row)
        return []

    def traverse(self):
        """Every text with the rows of its smallest id."""
        stack = [(b"", self._root)]
        while stack:
            text, node = stack.pop()
            if node.rows:
                yield text, node.rows[1]
            stack += [(text + child.label, child) for child in node.below.values()]


_ROW = ["doc_id", "part", "mask"]
_FOUND = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("mask", pa.int32()), ("text", pa.binary()), ("range", pa.int32())])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FOUND)], schema=_FOUND)


def _tables(rows):
    """Batches of a few megabytes from rows that may hold whole texts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[3] or b"") + 50
        if size > 4_000_000:
            yield _table(held)
            held, size = [], 0
    if held:
        yield _table(held)


def _settle_in_task(batches, cuts: list[bytes]):
    """Rows with their masks; those that may still repeat a text elsewhere carry it and its range."""

    def rows():
        trie, n = RadixTrie(), 0
        for batch in batches:
            for doc_id, part, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "part", "text"))):
                row = (doc_id, part, failures(text))
                for i, p, mask in trie.add(text, _NO_ID if doc_id is None else doc_id, row):
                    n += 1  # settled rows go along anywhere
                    yield i, p, mask | _DUPLICATE, None, n % (len(cuts) + 1)
                if trie.size > _TRIE_BYTES:
                    yield from open_rows(trie)
                    trie = RadixTrie()
        yield from open_rows(trie)

    def open_rows(trie):
        for text, kept in trie.traverse():
            at = bisect_right(cuts, text)
            yield from ((*row, text, at) for row in kept)

    return _tables(rows())


def _settle_in_range(batches):
    """Final masks of rows that come in the order of their texts, rows without one first."""

    def rows():
        trie, last = RadixTrie(), None
        for batch in batches:
            for *row, text in zip(*(batch[c].to_pylist() for c in [*_ROW, "text"])):
                if text is None:
                    yield (*row, None, None)
                    continue
                if trie.size > _TRIE_BYTES and text != last:
                    yield from survivors(trie)
                    trie = RadixTrie()
                last = text
                for i, p, mask in trie.add(text, _NO_ID if row[0] is None else row[0], tuple(row)):
                    yield i, p, mask | _DUPLICATE, None, None
        yield from survivors(trie)

    def survivors(trie):
        return ((*row, None, None) for _, kept in trie.traverse() for row in kept)

    return (batch.select(_ROW) for batch in _tables(rows()))


def _shortest_prefixes(batches):
    """For texts in order, as much of each as tells it from the one before."""
    last = b""
    for batch in batches:
        found = []
        for text in batch["text"].to_pylist():
            if text != last:
                found.append(text[: common_prefix(last, text) + 1])
            last = text
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["prefix"])


def range_prefixes(texts: DataFrame, rows: int, ranges: int) -> list[bytes]:
    """Up to ``ranges`` - 1 prefixes that cut ``texts`` (``rows`` of a binary column text) in even ranges."""
    share = min(1.0, _SAMPLES * ranges / max(rows, 1))
    ordered = texts.sample(share, seed=1).repartitionByRange(min(ranges, 64), "text").sortWithinPartitions("text")
    found = sorted(r.prefix for r in ordered.mapInArrow(_shortest_prefixes, "prefix binary").collect())
    return sorted(set(found[len(found) * i // ranges] for i in range(1, ranges))) if found else []


def filter_masks(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """doc_id, part and mask of failed filters for every row of ``docs`` (doc_id, part, text).

    A null text counts as empty and a null part as the empty string. Rows without an id come after
    all others; rows that share an id don't repeat each other. ``ranges`` of texts are compared in
    tasks of their own, by default one for every 128 MB and at least the session's shuffle partitions.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    count, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // _RANGE_BYTES))
    cuts = spark.sparkContext.broadcast(range_prefixes(rows.select("text"), count, ranges))
    settled = rows.mapInArrow(
        lambda batches: _settle_in_task(batches, cuts.value), "doc_id long, part string, mask int, text binary, range int"
    )
    dealt = settled.repartitionById(ranges, F.col("range")).sortWithinPartitions("text")
    return dealt.select(*_ROW, "text").mapInArrow(_settle_in_range, "doc_id long, part string, mask int")


# ---------------------------------------------------------------- from masks to orders


def order_effects(counts: np.ndarray) -> list[tuple]:
    """For one part, what every filter does at its step of every order of the filters.

    ``counts`` has a row for each mask: documents, good ones, toxic ones. Returns filter_order, step,
    kept, removed, redundant, unique_fails, good_lost, toxic_lost and shapley.
    """
    masks, total = np.arange(len(counts)), int(counts[:, 0].sum())
    rows, over_orders = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        kept, earlier = total, 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            fails, gone = masks & bit != 0, masks & earlier != 0
            removed, good, toxic = counts[fails & ~gone].sum(axis=0).tolist()
            kept, earlier = kept - removed, earlier | bit
            over_orders[name] += removed
            redundant = int(counts[fails & gone, 0].sum())
            rows.append(("".join(order), step, kept, removed, redundant, int(counts[bit, 0]), good, toxic, name))
    return [(*row[:-1], over_orders[row[-1]]) for row in rows]


_EFFECTS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def _effects(batches):
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.zeros((1 << len(FILTERS), 3), dtype="int64")
            for c in row["counts"]:
                counts[c["mask"]] = c["n"], c["good"], c["toxic"]
            columns = [pa.array(c) for c in zip(*order_effects(counts))]
            part = pa.array([row["part"]] * len(columns[0]))
            columns[1] = columns[1].cast(pa.int32())
            yield pa.RecordBatch.from_arrays([part, *columns], [f.split()[0] for f in _EFFECTS.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame, ranges: int | None = None) -> DataFrame:
    """Effects of the five filters on ``docs`` (doc_id, part, text), for each part, order and step.

    kept counts the documents left after the step and removed those it takes; redundant ones fail
    its filter but went earlier; unique_fails fail no other filter. good_lost and toxic_lost are the
    removed ones that ``labels`` (doc_id, quality, toxic) marks so; shapley sums what the filter
    removes over all orders. Rows that fail nothing count as kept; an empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "filter-audit")
    masks = staging.store(filter_masks(docs, ranges), "masks")
    marks = labels.groupBy("doc_id").agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic")
    )
    counts = (
        masks.join(marks, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count(F.lit(1)).alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    )
    # A part has at most one row for each of the 32 masks here.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("counts"))
    return parts.mapInArrow(_effects, _EFFECTS)


def audit_filters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit over all documents, for each source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("source").alias("part"), "text")
    return audit_filters(docs, read_table(spark, tables_dir, "labels"))
