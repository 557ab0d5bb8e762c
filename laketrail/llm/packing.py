"""Pack tokenized documents into as few fixed-size training sequences as possible.

Documents are tokenized where they lie; from then on only piece lengths matter. Lengths are
whole numbers up to the sequence size, so the packing instance is a histogram of at most
``capacity`` counts, whatever the number of documents. The packing is decided on that histogram:

1. Martello-Toth reduction: while the longest piece has a small companion set that dominates
   every other way of filling its sequence, that sequence is fixed and its pieces leave the
   instance. Equal sequences are fixed together.
2. Best-fit decreasing packs what remains, again in runs of equal sequences.

The result is a table of runs ("pieces of length w numbered a to b go to sequences s, s+1, ...
at offset o"), whose size is bounded by the sequence size too. Every piece finds its place from
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.llm.batches import bound_text_batches
from laketrail.sources.tables import read_table
from laketrail.staging import Staging

# A space between two other white-space characters, or at the end after one: there a text
# cannot be cut into words without changing how white space is tokenized.
_UNEVEN_SPACE = re.compile(r"\s \s|\s $")
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_WORDS = 500_000


class _WordCache(dict):
    """Ids of words that follow a space, as little-endian unsigned 32-bit numbers."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        found = self[word] = self._encode(" " + word)
        return found


class ByteBpeEncoder:
    """Ids of whole texts under a byte-level BPE ``tokenizer.json``, as 32-bit little-endian bytes.

    Gives exactly the ids of ``tokenizers`` with ``add_special_tokens=False``. Such a tokenizer
    never merges across the space before a word, so each distinct word is merged once and then
    looked up. Words are merged by tiktoken over the file's own vocabulary, several times faster
    than tokenizers; texts that spell out a special token go through tokenizers itself.
    """

    def __init__(self, spec: str):
        import json

        import tiktoken
        from tokenizers import Tokenizer

        self._full = Tokenizer.from_str(spec)
        parsed = json.loads(spec)
        self._special = [t["content"] for t in parsed["added_tokens"]]
        model, split = parsed["model"], parsed["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or parsed["normalizer"]:
            raise ValueError("the tokenizer file must describe a plain byte-level BPE tokenizer")
        # Byte-level vocabularies write each byte as a printable character: printable Latin-1
        # bytes as themselves, the others as the characters from U+0100 on, in order.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {
            bytes(to_byte[c] for c in token): i
            for token, i in model["vocab"].items()
            if token not in self._special
        }
        self._fast = tiktoken.Encoding("file", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._words = _WordCache(self._text)

    def _text(self, text: str) -> bytes:
        if any(s in text for s in self._special):
            return array("I", self._full.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self._fast.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if _UNEVEN_SPACE.search(text):
            return self._text(text)
        first, *words = text.split(" ")
        return self._text(first) + b"".join(map(self._words.__getitem__, words))


_PIECES = {
    "doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
    "ids_crc32": pa.int64(), "part": pa.int32(), "nth": pa.int64(),
}


def _ddl(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'int' if kind == pa.int32() else 'long'}" for name, kind in columns.items())


def tokenized_pieces(docs: DataFrame, tokenizer_spec: str, capacity: int, separator: int = 0) -> DataFrame:
    """One row per piece: its place in the document, its length and the checksum of its ids.

    A document is its text's ids followed by ``separator`` (a null text is empty). Longer ones
    are cut into pieces of ``capacity`` ids, the first taking the remainder. ``part`` and ``nth``
    number the pieces of equal length inside each task; they are only meaningful once stored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec)
    end = array("I", [separator]).tobytes()

    def cut(batches):
        encoder, part, seen = ByteBpeEncoder(spec.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    nth = seen.get(b - a, 0)
                    seen[b - a] = nth + 1
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), part, nth))
            columns = list(zip(*rows)) if rows else [()] * len(_PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECES.values())], list(_PIECES))

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(cut, _ddl(_PIECES))


# ---------------------------------------------------------------- packing on the histogram


class _Instance:
    """The pieces still to place: sorted distinct lengths and how many pieces have each."""

    def __init__(self, counts: dict[int, int]):
        self.count = {w: n for w, n in counts.items() if n > 0}
        self.sizes = sorted(self.count)

    def take(self, w: int, n: int) -> None:
        self.count[w] -= n
        if not self.count[w]:
            del self.count[w]
            self.sizes.pop(bisect_left(self.sizes, w))

    def largest_within(self, room: int, used: tuple[int, ...]) -> int:
        """The longest piece of at most ``room`` beyond those ``used``, or 0."""
        i = bisect_right(self.sizes, room) - 1
        while i >= 0 and self.count[self.sizes[i]] <= used.count(self.sizes[i]):
            i -= 1
        return self.sizes[i] if i >= 0 else 0

    def smallest(self, n: int, used: int) -> int:
        """Total length of the ``n`` shortest pieces beyond one of length ``used``; huge if fewer."""
        total = 0
        for w in self.sizes:
            here = min(n, self.count[w] - (w == used))
            total, n = total + here * w, n - here
            if not n:
                return total
        return 1 << 60


def _dominating_set(left: _Instance, capacity: int) -> tuple[int, ...] | None:
    """The longest piece with companions that dominate every other set containing it.

    One set dominates another if the other's pieces can be grouped so that each group fits
    in place of a piece of the first; an optimal packing then exists that uses the first.
    """
    top = left.sizes[-1]
    room = capacity - top
    best = left.largest_within(room, (top,))
    if not best:
        return (top,)
    # An exact fill, or no room for a second companion: the longest companion dominates.
    if best == room or left.smallest(2, top) > room:
        return (top, best)
    if left.smallest(3, top) > room:
        second = left.largest_within(room - best, (top, best))
        if second:
            # At most two companions fit. Any pair (x >= y) is dominated if y <= second.
            y = left.largest_within(room // 2, (top,))
            while y > second:
                x_room = room - y
                if left.largest_within(x_room, (top, y)) >= y:
                    return None
                i = bisect_left(left.sizes, y)
                y = left.sizes[i - 1] if i else 0
            return (top, best, second)
    return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Pack ``counts[w]`` pieces of each length ``w``; returns (contents, number of equal sequences).

    The contents of a sequence are (length, repeats) in order of place.
    """
    if any(w < 1 or w > capacity for w in counts):
        raise ValueError("piece lengths must be from 1 to the capacity")
    left, fixed = _Instance(counts), []
    while left.sizes and (found := _dominating_set(left, capacity)):
        # The choice depends on at most four pieces of a length, so it holds until fewer are left.
        times = max(1, min((left.count[w] - 4) // found.count(w) for w in set(found)))
        for w in set(found):
            left.take(w, times * found.count(w))
        fixed.append((tuple((w, 1) for w in found), times))
    # Best fit, longest first: each piece goes to the fullest sequence that still has room.
    open_by_room: dict[int, list] = {}
    rooms: list[int] = []

    def put(room: int, contents: tuple, times: int) -> None:
        if times:
            if room not in open_by_room:
                open_by_room[room] = []
                rooms.insert(bisect_left(rooms, room), room)
            open_by_room[room].append((contents, times))

    for w in reversed(left.sizes):
        todo = left.count[w]
        while todo:
            i = bisect_left(rooms, w)
            if i < len(rooms):
                room = rooms[i]
                contents, times = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room]
                    rooms.pop(i)
            else:
                room, contents, times = capacity, (), -(-todo // (capacity // w))
            # A sequence that was best stays best until the next piece no longer fits.
            each = room // w
            full = min(times, todo // each)
            put(room - each * w, (*contents, (w, each)), full)
            todo, times = todo - full * each, times - full
            if times and todo:
                put(room - todo * w, (*contents, (w, todo)), 1)
                todo, times = 0, times - 1
            put(room, contents, times if contents else 0)
    return fixed + [run for runs in open_by_room.values() for run in runs]


def _slots(plan, capacity: int):
    """Arrays sorted by (length, first number): where the pieces of a length go, run by run."""
    rows, next_number, sequence = [], {}, 0
    for contents, times in plan:
        offset = 0
        for w, each in contents:
            first = next_number.get(w, 0)
            rows.append((w, first, sequence, each, offset))
            next_number[w] = first + each * times
            offset += w * each
        sequence += times
    return np.array(sorted(rows), dtype="int64").reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_spec: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) in sequences of ``capacity`` ids.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, one row per piece;
    other columns of ``docs`` are ignored. A null or empty text is one piece holding only the
    separator; repeated rows and null ids are placed like any others; no rows give no rows.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    staging = Staging(spark, "packing")
    pieces = staging.store(tokenized_pieces(docs, tokenizer_spec, capacity, separator), "pieces")
    per_task = staging.store(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "counts")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(_slots(plan_packing(counts, capacity), capacity))
    before = per_task.select(
        "part", "length",
        (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"),
    )
    numbered = pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("number")
    )

    def place(batches):
        length, first, sequence, each, offset = slots.value.T
        keys = (length << 48) + first
        for batch in batches:
            w, number = (batch[c].to_numpy() for c in ("length", "number"))
            at = np.searchsorted(keys, (w << 48) + number, side="right") - 1
            nth = number - first[at]
            places = [sequence[at] + nth // each[at], offset[at] + nth % each[at] * w]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, places)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered.mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def tokenizer_spec(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_spec())
