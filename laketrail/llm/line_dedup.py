"""Remove lines that repeat an earlier line, exactly or up to one changed character or word.

Two lines are within one edit if deleting at most one character from each leaves the same text,
so lines are joined on hashes of their deletion variants. A line of n characters has n + 1 of
them; most lines need none: the line is first cut in blocks, and only where all but one block
equals that of another line does the edit have to be searched for, inside that block. Every
removal is verified on the two texts.

The same search runs over words in place of characters, and finds lines in which one word was
changed, added or left out. Case and punctuation do not count there. The word may take up at most
one in ``WORD_SHARE`` characters of its line, so that the lines still say nearly the same. This is
a property of each line and not of a pair, so comparing a line with the earliest line that has
the same variant misses none. Lines of a single word or mostly of punctuation are compared by
characters only.

Lines are compared without surrounding white space. The earliest line (by document id, then
position) stays; a line goes if any earlier line is equal or within one edit. Lines shorter
than ``MIN_CHARS`` go only if they are equal to an earlier one, since one edit can make another
word or number of them. Empty lines stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from laketrail.llm.batches import bound_text_batches
from laketrail.llm.membership import BITS, maybe_among
from laketrail.llm.words import RunningHash, Words, chunks, mix
from laketrail.sources.tables import read_table
from laketrail.staging import Staging

MIN_CHARS = 20
WORD_SHARE = 5
BLOCKS = 2
_CHUNK_CHARS = 250_000
# The place of a document: its id, or a number beyond all ids that follows from its text.
_PLACE_OF_DOCUMENT = "coalesce(doc_id, (xxhash64(text) & 4611686018427387903) | 4611686018427387904)"


class Parts:
    """Hashes of any part of many lines, each a run of ``length`` values."""

    def __init__(self, values: np.ndarray, length: np.ndarray):
        self.part = RunningHash(values).part
        self.length = length
        self.start = np.cumsum(self.length) - self.length

    def whole(self) -> np.ndarray:
        return mix(self.part(self.start, self.start + self.length, self.start) + self.length.astype("uint64"))

    def without_block(self, block: int, shorter: int) -> np.ndarray:
        """Hash of each line without one block, the blocks being those of a line ``shorter`` by 0 or 1.

        Two lines within one edit agree outside the block, of the shorter one, that holds the edit.
        """
        m = self.length - shorter
        a, b = m * block // BLOCKS, m * (block + 1) // BLOCKS
        s, e = self.start, self.start + self.length
        kept = mix(self.part(s, s + a, s)) + self.part(e - (m - b), e, e - (m - b))
        return mix(kept + mix((m * BLOCKS + block).astype("uint64")))

    def blocks(self) -> np.ndarray:
        """A row for each line: its hashes without each block, for both lengths of the other line."""
        return np.stack([self.without_block(b, shorter) for shorter in (0, 1) for b in range(BLOCKS)], axis=1)

    def places(self, line: int, begin: int, end: int) -> np.ndarray:
        """Which values of a line, from ``begin`` to ``end``, can be the edited one."""
        return np.arange(begin, min(end, self.length[line]))

    def deletions(self, line: int, places: np.ndarray) -> np.ndarray:
        """Hashes of a line without each one of its values at ``places``."""
        s, n = self.start[line], self.length[line]
        at = s + places
        rest = self.part(s, at, s) + self.part(at + 1, s + n, s + 1)
        return mix(rest + np.uint64(n - 1))


class Substrings(Parts):
    """Lines as runs of characters."""

    def __init__(self, lines: list[str]):
        codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        # Characters are spread first, so that parts of few distinct characters do not collide.
        super().__init__(mix(codes.astype("uint64") + np.uint64(1)), np.array([len(line) for line in lines], dtype="int64"))


class Phrases(Parts):
    """Lines as runs of words."""

    def __init__(self, lines: list[str]):
        words = Words(lines)
        # Mixed once more, so that words of one character differ from the character.
        super().__init__(mix(words.hashes()), np.diff(words.first))
        size = words.end - words.start
        chars = np.array([len(line) for line in lines], dtype="int64")
        self._small = size * WORD_SHARE <= np.repeat(chars, self.length)
        total = np.concatenate([[0], np.cumsum(size)])
        self._wordy = 2 * (total[words.first[1:]] - total[words.first[:-1]]) >= chars

    def compared(self) -> np.ndarray:
        """Which of ``blocks()`` to compare: the shorter line must have two words, both mostly words."""
        shorter = np.repeat([0, 1], BLOCKS)
        return self._wordy[:, None] & (self.length[:, None] - shorter >= 2)

    def places(self, line: int, begin: int, end: int) -> np.ndarray:
        places = super().places(line, begin, end)
        return places[self._small[self.start[line] + places]]


def _line_hashes(lines: list[str]) -> list[int]:
    return [h for a, b in chunks(lines, _CHUNK_CHARS) for h in Substrings(lines[a:b]).whole().view("int64").tolist()]


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view("int64"))


def _line_table(docs: DataFrame) -> DataFrame:
    """Every line that is not empty: its place, its hash and its hashes without a block.

    The blocks are those of its characters, then those of its words; short lines have none.
    """

    def split(batches):
        def table(places, lines):
            parts, phrases = Substrings(lines), Phrases(lines)
            compared = phrases.compared()
            compared = np.concatenate([np.ones_like(compared), compared], axis=1) & (parts.length >= MIN_CHARS)[:, None]
            blocks = np.concatenate([parts.blocks(), phrases.blocks()], axis=1)[compared]
            ends = np.concatenate([[0], np.cumsum(compared.sum(axis=1))]).astype("int32")
            doc, pos = zip(*places)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(doc, pa.int64()), pa.array(pos, pa.int32()), _signed(parts.whole()),
                    pa.ListArray.from_arrays(ends, _signed(blocks)),
                ],
                ["doc_id", "pos", "line", "blocks"],
            )

        places, lines, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for pos, line in enumerate((text or "").split("\n")):
                    line = line.strip()
                    if line:
                        places.append((doc_id, pos))
                        lines.append(line)
                        held += len(line)
                if held > _CHUNK_CHARS:
                    yield table(places, lines)
                    places, lines, held = [], [], 0
        if lines:
            yield table(places, lines)

    return docs.select("doc_id", "text").mapInArrow(split, "doc_id long, pos int, line long, blocks array<long>")


_PLACE = "struct(doc_id, pos, line)"


def _variants(texts: DataFrame) -> DataFrame:
    """Deletion variants of the lines in ``texts`` (doc_id, pos, line, text, blocks to search).

    Equal keys mean one edit apart: two ``same`` rows differ in one character or word, or have
    the same words; a ``cut`` row has one character or word more than a ``whole`` row.
    """

    def emit(batches):
        for batch in batches:
            for a, b in chunks(batch["text"].to_pylist(), _CHUNK_CHARS):
                yield from variants(batch.slice(a, b - a))

    def variants(batch):
        rows = batch.select(["text", "blocks", "line"]).to_pylist()
        texts = [r["text"] for r in rows]
        units = Substrings(texts), Phrases(texts)
        keys, roles, owners = [], [], []

        def add(found, role, i):
            keys.append(found)
            roles.append(np.full(len(found), role, dtype="int32"))
            owners.append(np.full(len(found), i))

        wholes = [parts.whole() for parts in units]
        lines = wholes[0].view("int64")
        for i, r in enumerate(rows):
            if lines[i] != r["line"]:
                continue  # another document with the same id
            for unit in sorted({block // (2 * BLOCKS) for block in r["blocks"]}):
                add(wholes[unit][i : i + 1], 0, i)
                if unit:
                    add(mix(wholes[unit][i : i + 1]), 2, i)
            for block in sorted(set(r["blocks"])):
                unit, block = divmod(block, 2 * BLOCKS)
                shorter, b = divmod(block, BLOCKS)
                parts = units[unit]
                m = int(parts.length[i]) - shorter
                places = parts.places(i, m * b // BLOCKS, m * (b + 1) // BLOCKS + shorter)
                found = parts.deletions(i, places)
                if shorter:
                    add(found, 1, i)
                else:
                    add(mix(found + places.astype("uint64") + np.uint64(1)), 2, i)
        if keys:
            owner = pa.array(np.concatenate(owners))
            yield pa.RecordBatch.from_arrays(
                [_signed(np.concatenate(keys)), pa.array(np.concatenate(roles)), *(batch[c].take(owner) for c in ("doc_id", "pos", "line"))],
                ["key", "role", "doc_id", "pos", "line"],
            )

    return texts.mapInArrow(emit, "key long, role int, doc_id long, pos int, line long")


def _near_lines(distinct: DataFrame, docs: DataFrame, staging: Staging, filter_bits: int) -> DataFrame:
    """Hashes of the distinct lines that have an earlier line within one edit.

    Few blocks are in several lines, and few documents hold such lines first. All others are left
    out before the shuffles that look for them.
    """
    keyed = distinct.select("doc_id", "pos", "line", F.posexplode("blocks").alias("block", "key"))
    shared = staging.store(keyed.groupBy("key").count().where("count > 1").select("key"), "shared")
    candidates = staging.store(
        maybe_among(keyed, "key", shared, filter_bits).join(shared, "key")
        .groupBy("line", "doc_id", "pos").agg(F.collect_set("block").alias("blocks")),
        "candidates",
    )
    # The texts of the candidates are read from their first occurrence.
    lines = maybe_among(docs, "doc_id", candidates, filter_bits).select(
        "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("pos", "text")
    )
    texts = staging.store(lines.join(candidates, ["doc_id", "pos"]), "texts")
    stripped = _stripped(texts)
    emitted = staging.store(_variants(stripped), "emitted")
    again = staging.store(emitted.groupBy("key").count().where("count > 1").select("key"), "again")
    variants = staging.store(maybe_among(emitted, "key", again, filter_bits), "variants")
    place = F.expr(_PLACE)
    first = [F.min(F.when(F.col("role") == role, place)).alias(name) for role, name in enumerate(("whole", "cut", "same"))]
    met = staging.store(
        variants.groupBy("key").agg(*first, F.count(F.lit(1)).alias("n"))
        .where("n > 1 and (same is not null or (whole is not null and cut is not null))").drop("n"),
        "met",
    )
    earlier = F.when(F.col("role") == 0, F.col("cut")).when(F.col("role") == 1, F.col("whole")).otherwise(F.col("same"))
    pairs = (
        variants.join(met, "key")
        .select("line", place.alias("place"), earlier.alias("earlier"))
        .where("earlier < place and earlier.line <> line")
        .select("line", F.col("earlier.line").alias("earlier"))
        .distinct()
    )
    text = stripped.select("line", "text").dropDuplicates(["line"])
    compared = (
        pairs.join(text, "line")
        .join(text.select(F.col("line").alias("earlier"), F.col("text").alias("earlier_text")), "earlier")
        .select("line", "text", "earlier_text", (F.levenshtein("text", "earlier_text", 1) >= 0).alias("near"))
    )
    return compared.mapInArrow(_verified, "line long").distinct()


def _word_lists(texts: list[str]) -> list[list[str]]:
    words, joined = Words(texts), "\0".join(text.lower() for text in texts)
    found = [joined[a:b] for a, b in zip(words.start.tolist(), words.end.tolist())]
    return [found[a:b] for a, b in zip(words.first.tolist(), words.first[1:].tolist())]


def _one_word_apart(a: list[str], b: list[str]) -> bool:
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def _verified(batches):
    """The lines that are ``near`` already or differ from the earlier text in one word at most."""
    for batch in batches:
        texts, earlier = batch["text"].to_pylist(), batch["earlier_text"].to_pylist()
        near = batch["near"].to_pylist()
        for a, b in chunks(texts, _CHUNK_CHARS):
            pairs = zip(near[a:b], _word_lists(texts[a:b]), _word_lists(earlier[a:b]))
            keep = [known or _one_word_apart(x, y) for known, x, y in pairs]
            yield batch.select(["line"]).slice(a, b - a).filter(pa.array(keep, pa.bool_()))


def _stripped(texts: DataFrame) -> DataFrame:
    """The texts without surrounding white space, as Python sees it when it hashes lines."""

    def strip(batches):
        for batch in batches:
            text = pa.array([t.strip() for t in batch["text"].to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", text)

    return texts.mapInArrow(strip, texts.schema)


def dedupe_lines(docs: DataFrame, filter_bits: int = BITS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without repeated lines, plus ``lines_removed``.

    Every row stays, with its other columns; a text whose lines all repeat earlier ones becomes
    empty, a null text stays null, and no rows give no rows. Rows that repeat a document id count as
    one document; documents without an id come last, equal ones counting as one. ``filter_bits`` is
    the size of the maps that keep lines without a match out of the shuffles (a power of two); it
    changes the work and never the result.
    """
    bound_text_batches(docs.sparkSession)
    staging = Staging(docs.sparkSession, "lines")
    docs = docs.drop("lines_removed").withColumn("text", F.col("text").cast("string"))
    placed = docs.select(F.expr(_PLACE_OF_DOCUMENT).alias("doc_id"), "text")
    lines = staging.store(_line_table(placed), "lines")
    distinct = staging.store(
        lines.groupBy("line")
        .agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.first("blocks").alias("blocks"), F.count(F.lit(1)).alias("n"))
        .select("line", "first.*", "blocks", "n"),
        "distinct",
    )
    near = _near_lines(distinct, placed, staging, filter_bits)
    touched = staging.store(
        distinct.join(near.withColumn("near", F.lit(True)), "line", "left")
        .where("n > 1 or near")
        .select("line", F.struct("doc_id", "pos").alias("first"), F.coalesce("near", F.lit(False)).alias("near")),
        "touched",
    )
    removed = staging.store(
        lines.select("line", "doc_id", "pos").join(touched, "line")
        .where("near or struct(doc_id, pos) <> first")
        .groupBy("doc_id").agg(F.collect_set(F.struct("pos", "line")).alias("__drop")),
        "removed",
    )
    staging.discard("lines", "distinct", "shared", "candidates", "texts", "emitted", "again", "variants", "met", "touched")
    joined = docs.withColumn("__id", F.expr(_PLACE_OF_DOCUMENT)).join(
        removed.withColumnRenamed("doc_id", "__id"), "__id", "left"
    )
    kept = docs.columns

    def apply(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            split, asked = {}, []
            for i, drop in enumerate(batch["__drop"].to_pylist()):
                if drop and texts[i] is not None:
                    lines = split[i] = texts[i].split("\n")
                    asked += [(i, d["pos"], d["line"], lines[d["pos"]].strip()) for d in drop if d["pos"] < len(lines)]
            # Rows may share an id: a line goes only if it is the one that was found to repeat.
            found = _line_hashes([line for *_, line in asked])
            counts = [0] * len(texts)
            for (i, pos, expected, _), line in zip(asked, found):
                if line == expected and split[i][pos] is not None:
                    split[i][pos] = None
                    counts[i] += 1
            for i, lines in split.items():
                texts[i] = "\n".join(line for line in lines if line is not None)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], [*kept, "lines_removed"])

    schema = StructType(docs.schema.fields + [StructField("lines_removed", IntegerType())])
    return joined.select(*kept, "__drop").mapInArrow(apply, schema)


def dedupe_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    return dedupe_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
