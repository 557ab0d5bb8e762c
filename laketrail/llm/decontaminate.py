"""Find training documents that contain benchmark items, also as edited or paraphrased copies.

Seeds are word n-grams of the items. An item is cut in short stretches and each gives its
rarest n-gram, by the number of training documents that hold it, so that seeds seldom hit by
chance and yet cover the whole item: a copy has to be changed everywhere to escape them. Seeds
are compared with each other only, never with a fixed limit, so an item that leaked into many
documents keeps its seeds. Wording that many items share ("which of the following") would lead
from every document that uses it to all of them; an item that it cannot reveal by itself takes all
of its other n-grams as seeds instead. Around every hit, Smith-Waterman alignment of the words scores how
much of the item the passage holds: +1 for an equal word, -1 for a changed, missing or added one.

Documents are only read, never shuffled. The benchmark is handled in slices of bounded size,
each of which is sent to all tasks.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.batches import bound_text_batches
from laketrail.llm.words import Words, chunks, runs
from laketrail.sources.tables import read_table

SEED_WORDS = 3
STRETCH = 2
MIN_WORDS = 8
# Wording in more items than this counts as shared.
MOST_ITEMS = 16
SLICE_CHARS = 8_000_000
_FOUND = "doc_id long, item_id long, score double, begin_word long, end_word long"


class Seeds:
    """Sorted seed hashes with the item and place each comes from, and the ``sizes`` of the n-grams."""

    def __init__(self, hashes: np.ndarray, item: np.ndarray, place: np.ndarray, sizes: list[int]):
        self.sizes = sizes
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        # A small table by leading bits turns almost all other n-grams away at once.
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.hashes >> np.uint64(44)] = True

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (index into ``grams``, index of a seed) with equal hashes."""
        at = np.flatnonzero(self._maybe[grams >> np.uint64(44)])
        low = np.searchsorted(self.hashes, grams[at], side="left")
        n = np.searchsorted(self.hashes, grams[at], side="right") - low
        begin = np.repeat(low - (np.cumsum(n) - n), n)
        return np.repeat(at, n), begin + np.arange(len(begin))


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of ``item`` in ``text``, and the end of its passage."""
    column = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, dtype="int64"), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1))
        # Skipping words of the text costs 1 each: a running maximum covers any number of them.
        row = np.maximum.accumulate(new + column) - column
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _scan(docs: DataFrame, seeds: Seeds, work, ddl: str) -> DataFrame:
    """Run ``work(doc ids, words, hashes, gram starts, seed indices)`` over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def scan(batches):
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for begin, end in chunks(texts):
                words = Words(texts[begin:end])
                hashes = words.hashes()
                grams, at = map(np.concatenate, zip(*(runs(hashes, words.first, n) for n in shared.value.sizes)))
                gram, seed = shared.value.hits(grams)
                if len(gram):
                    yield from work(ids[begin:end], words, hashes, at[gram], seed)

    return docs.mapInArrow(scan, ddl)


def _frequencies(docs: DataFrame, seeds: Seeds) -> np.ndarray:
    """In how many documents each seed occurs."""

    def count(ids, words, hashes, at, seed):
        doc = np.searchsorted(words.first, at, side="right")
        pairs = np.unique(np.stack([doc, seed]), axis=1)
        found, n = np.unique(pairs[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["seed", "n"])

    table = _scan(docs, seeds, count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(seeds.hashes), dtype="int64")
    out[table["seed"].to_numpy()] = table["n"].to_numpy()
    return out


def _items_of_each(group: np.ndarray, item: np.ndarray) -> np.ndarray:
    """How many different items each group holds."""
    return np.bincount(np.unique(np.stack([group, item]), axis=1)[0])


def _find_slice(docs: DataFrame, items: list, threshold: float) -> DataFrame | None:
    words = Words([r["text"] for r in items])
    hashes = words.hashes()
    # An item too short for a seed is one itself.
    size = np.minimum(np.diff(words.first), SEED_WORDS)
    sizes = np.unique(size[size > 0]).tolist()
    if not sizes:
        return None
    parts = []
    for n in sizes:
        grams, at = runs(hashes, words.first, n)
        item = np.searchsorted(words.first, at, side="right") - 1
        own = size[item] == n
        parts.append((grams[own], item[own], (at - words.first[item])[own]))
    every = Seeds(*map(np.concatenate, zip(*parts)), sizes)
    distinct, group = np.unique(every.hashes, return_inverse=True)
    none = np.zeros(len(distinct), dtype="int64")
    frequency = _frequencies(docs, Seeds(distinct, none, none, sizes))[group]
    order = np.lexsort((every.place, frequency, every.place // STRETCH, every.item))
    stretch = np.stack([every.item[order], every.place[order] // STRETCH])
    seeded = np.zeros(len(order), bool)
    seeded[order[np.concatenate([[True], (stretch[:, 1:] != stretch[:, :-1]).any(axis=0)])]] = True
    shared = _items_of_each(group, every.item)[group] > MOST_ITEMS
    share = np.bincount(every.item, shared) / np.maximum(np.bincount(every.item), 1)
    own_words_decide = (share > 0) & (share < threshold)
    chosen = np.where(own_words_decide[every.item], ~shared, seeded)
    seeds = Seeds(every.hashes[chosen], every.item[chosen], every.place[chosen], sizes)
    benchmark = docs.sparkSession.sparkContext.broadcast(
        ([r["item_id"] for r in items], [hashes[a:b] for a, b in zip(words.first, words.first[1:])])
    )
    places = docs.sparkSession.sparkContext.broadcast((seeds.item, seeds.place))

    def score(ids, words, hashes, at, seed):
        names, item_words = benchmark.value
        item, place = (x[seed] for x in places.value)
        doc = np.searchsorted(words.first, at, side="right") - 1
        order = np.lexsort((at - place, item, doc))
        found = {}
        last = None
        for d, i, begin in zip(doc[order].tolist(), item[order].tolist(), (at - place)[order].tolist()):
            wanted = item_words[i]
            n = len(wanted)
            least = threshold * n if n >= MIN_WORDS else n
            if (d, i) in found and found[d, i][0] == 1:
                continue
            # Room for added words; hits inside the passage just searched add nothing.
            if last and last[:2] == (d, i) and begin <= last[2]:
                continue
            last = (d, i, begin + n // 4)
            low, high = max(begin - n // 2, words.first[d]), min(begin + 2 * n, words.first[d + 1])
            text = hashes[low:high]
            if np.isin(text, wanted).sum() < least:
                continue
            best, end = align(wanted, text)
            if best >= least and best / n > found.get((d, i), (0,))[0]:
                start = end - align(wanted[::-1], text[:end][::-1])[1]
                found[d, i] = (best / n, int(low - words.first[d]) + start, int(low - words.first[d]) + end)
        if found:
            columns = zip(*((ids[d], names[i], *values) for (d, i), values in found.items()))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], [f.split()[0] for f in _FOUND.split(", ")]
            )

    return _scan(docs, seeds, score, _FOUND)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text) and item of ``benchmark`` (item_id,
    text) it contains: the score (1 for an unchanged copy) and the words of the best passage.

    An item counts as contained from an alignment score of ``threshold`` times its words. Parts
    of items of fewer than ``MIN_WORDS`` words occur by chance, so only an unchanged copy of the
    whole item counts for them. Null texts contain
    nothing; every row of a repeated document or item is treated as its own.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = math.ceil(size / SLICE_CHARS)
    found = []
    for k in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).collect()
        found.append(_find_slice(docs, rows, threshold))
    return reduce(DataFrame.unionByName, [f for f in found if f is not None] or [spark.createDataFrame([], _FOUND)])


def benchmark_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items contained in the documents."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
