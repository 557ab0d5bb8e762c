"""Cut documents into training sequences of power-of-two lengths, bucketed by length.

A document of n ids becomes one sequence for every binary digit of n, the longest first (and as
many of the longest allowed length as fit). No sequence holds more than one document, none needs
padding, and batches drawn from one bucket hold sequences of equal length. Documents are cut where
they lie: nothing is shuffled, so neither long documents nor frequent lengths gather in one task.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.batches import bound_text_batches
from laketrail.llm.packing import ByteBpeEncoder, tokenizer_spec
from laketrail.sources.tables import read_table
from laketrail.staging import Staging

_SEQUENCES = "doc_id long, start long, doc_tokens long, sequence_id long, ids binary, length int"


def binary_lengths(totals: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the pieces of documents of ``totals`` ids, in order, and the document of each."""
    levels = 1 << np.arange(longest.bit_length() - 1, -1, -1)
    counts = totals[:, None] // levels & 1
    counts[:, 0] = totals // longest
    pieces = np.repeat(np.tile(levels, len(totals)), counts.ravel())
    return pieces, np.repeat(np.arange(len(totals)), counts.sum(axis=1))


def decompose_documents(docs: DataFrame, tokenizer_spec: str, longest: int = 2048, separator: int = 1) -> DataFrame:
    """One row per sequence of ``docs`` (doc_id, text): doc_id, start (ids of the document before
    it), doc_tokens, sequence_id, ids (little-endian unsigned 32-bit numbers) and length.

    A document is the ids of its text followed by ``separator``; a null or empty text is the
    separator alone. Repeated rows and rows without an id are cut like any others, other columns are
    ignored, and no rows give no rows. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    bound_text_batches(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec)
    end = array("I", [separator]).tobytes()

    def cut(batches):
        # Numbers are unique across tasks: the task in the upper bits, a running number below.
        encoder, number = ByteBpeEncoder(spec.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            ids = [encoder.encode(text or "") + end for text in batch["text"].to_pylist()]
            totals = np.array([len(i) // 4 for i in ids], dtype="int64")
            length, owner = binary_lengths(totals, longest)
            # The pieces of a batch lie end to end in the ids of its documents.
            upto = np.concatenate([[0], np.cumsum(length)])
            start = upto[:-1] - (np.cumsum(totals) - totals)[owner]
            offsets = pa.py_buffer((upto * 4).astype("int32"))
            pieces = pa.Array.from_buffers(pa.binary(), len(length), [None, offsets, pa.py_buffer(b"".join(ids))])
            numbers = np.arange(number, number + len(length))
            number += len(length)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owner)), pa.array(start), pa.array(totals[owner]), pa.array(numbers), pieces,
                 pa.array(length.astype("int32"))],
                ["doc_id", "start", "doc_tokens", "sequence_id", "ids", "length"],
            )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(cut, _SEQUENCES)


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Store sequences in one folder for each length, and return them as read back."""
    sequences.write.option("compression", "zstd").partitionBy("length").parquet(path)
    return sequences.sparkSession.read.schema(_SEQUENCES).parquet(path)


def decompose_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as bucketed sequences of up to 2048 ids; the ids are returned as checksums."""
    sequences = decompose_documents(read_table(spark, tables_dir, "documents"), tokenizer_spec())
    stored = write_buckets(sequences, Staging(spark, "length-buckets").path("sequences"))
    return stored.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"),
    )
