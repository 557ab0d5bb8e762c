"""Remove passages that repeat an earlier passage, within or across documents.

A passage is a run of consecutive sentences. From every sentence on, and up to every sentence,
the shortest run of at least ``SPAN_WORDS`` words is hashed, so every longer repeated passage is
covered from its first to its last whole sentence. Equal hashes meet in one aggregation; the
earliest run (by document id, then place) stays, and every sentence that lies in a later one
goes. Case, punctuation and white space do not count.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from laketrail.llm.batches import bound_text_batches
from laketrail.llm.words import RunningHash, Words, chunks, mix
from laketrail.sources.tables import read_table
from laketrail.staging import Staging

SPAN_WORDS = 25
# Where a sentence may end: punctuation before white space, a line break, or a full-width mark.
# Each run of punctuation is tried once, so that texts of nothing else take no longer.
_BREAK = re.compile(r"(?<![^\w\s])[^\w\s]++\s+|\n\s*|(?<=[。！？])")
_ENDS = re.compile(r"[.!?\n]|^$")
_LAST = (1 << 63) - 1  # the place of documents without an id


def sentences(text: str) -> list[str]:
    """The text cut after each sentence; joined again they are the text."""
    cuts = [m.end() for m in _BREAK.finditer(text) if _ENDS.search(m[0])]
    edges = [0, *(c for c in cuts if 0 < c < len(text)), len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:])]


def spans(split: list[list[str]]) -> tuple[np.ndarray, ...]:
    """Text, first sentence, sentence after the last, and hash of every span of split texts."""
    words = Words([s for text in split for s in text])
    count = np.diff(words.first)
    spoken = np.flatnonzero(count)  # sentences without a word belong to no span's edge
    texts = np.repeat(np.arange(len(split)), [len(t) for t in split])[spoken]
    upto = np.concatenate([[0], np.cumsum(count[spoken])])
    bounds = np.searchsorted(texts, np.arange(len(split) + 1))
    here = np.arange(len(spoken))
    begin = np.concatenate([here, np.searchsorted(upto, upto[1:] - SPAN_WORDS, side="right") - 1])
    end = np.concatenate([np.searchsorted(upto, upto[:-1] + SPAN_WORDS), here + 1])
    owner = np.concatenate([texts, texts])
    inside = (begin >= bounds[owner]) & (end <= bounds[owner + 1])
    begin, end = np.unique(np.stack([begin[inside], end[inside]]), axis=1)
    hashes = RunningHash(words.hashes()).part(upto[begin], upto[end], upto[begin])
    first = np.concatenate([[0], np.cumsum([len(t) for t in split])])[texts]
    return texts[begin], (spoken - first)[begin], (spoken - first)[end - 1] + 1, mix(hashes + (upto[end] - upto[begin]).astype("uint64"))


def _span_table(docs: DataFrame) -> DataFrame:
    def find(batches):
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"].to_pylist()
            for a, b in chunks(texts):
                text, begin, end, key = spans([sentences(t or "") for t in texts[a:b]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view("int64")), ids.take(pa.array(text + a)), pa.array(begin.astype("int32")), pa.array(end.astype("int32"))],
                    ["key", "doc_id", "first", "after"],
                )

    return docs.select("doc_id", "text").mapInArrow(find, "key long, doc_id long, first int, after int")


def dedupe_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without repeated passages, plus ``sentences_removed``.

    Every row stays, with its other columns; a text that only repeats earlier ones becomes
    empty, a null text stays null. Rows that repeat a document id count as one document, and
    documents without an id come last.
    """
    bound_text_batches(docs.sparkSession)
    staging = Staging(docs.sparkSession, "spans")
    docs = docs.drop("sentences_removed").withColumn("text", F.col("text").cast("string"))
    found = staging.store(_span_table(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(_LAST))), "spans")
    repeated = staging.store(
        found.groupBy("key").agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"),
        "repeated",
    )
    removed = staging.store(
        found.join(repeated, "key").where("struct(doc_id, first) <> earliest")
        .groupBy("doc_id").agg(F.collect_list(F.struct("first", "after", "key")).alias("__drop")),
        "removed",
    )
    staging.discard("spans", "repeated")
    kept = docs.columns
    joined = docs.withColumn("__id", F.coalesce("doc_id", F.lit(_LAST))).join(
        removed.withColumnRenamed("doc_id", "__id"), "__id", "left"
    )

    def apply(batches):
        for batch in batches:
            texts, drops = batch["text"].to_pylist(), batch["__drop"]
            counts = [0] * len(texts)
            for i in np.flatnonzero(drops.is_valid().to_numpy(zero_copy_only=False)).tolist():
                if texts[i] is None:
                    continue
                split = sentences(texts[i])
                # Rows may share an id: only spans that are really here count.
                _, begin, end, key = spans([split])
                own = set(zip(begin.tolist(), end.tolist(), key.view("int64").tolist()))
                gone = np.zeros(len(split), bool)
                for d in drops[i].as_py():
                    if (d["first"], d["after"], d["key"]) in own:
                        gone[d["first"] : d["after"]] = True
                counts[i] = int(gone.sum())
                texts[i] = "".join(s for s, out in zip(split, gone) if not out)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], [*kept, "sentences_removed"])

    schema = StructType(docs.schema.fields + [StructField("sentences_removed", IntegerType())])
    return joined.select(*kept, "__drop").mapInArrow(apply, schema)


def dedupe_spans_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated passages."""
    return dedupe_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
