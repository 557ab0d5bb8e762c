"""Reorder documents so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and rewritten with the middle last:
``<P>prefix<S>suffix<M>middle`` (form ``psm``) or ``<S>suffix<P>prefix<M>middle`` (``spm``). Where
the cuts fall, and which form a document takes, follows from a hash of its id, so a rerun gives
the same result. A share of documents stays ``plain``, as do empty texts and those that spell out
a marker, which could not be told from the real ones.

The texts of a batch are rearranged together as Arrow arrays: split into units (code points),
flattened beside the index of their text, numbered, filtered by role, and joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.batches import bound_text_batches
from laketrail.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = "<[PSM]>"
# Units handled at once; each takes some thirty bytes on the way.
_UNITS = 1_000_000


def split_units(texts: pa.StringArray) -> pa.ListArray:
    """Each text as the list of its code points; the arrays share the memory of ``texts``."""
    offsets = np.frombuffer(texts.buffers()[1], "int32")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")[: offsets[-1]]
    # Every byte but the continuation bytes of UTF-8 (10xxxxxx) starts a code point.
    starts = np.flatnonzero((data[offsets[0] :] & 0xC0) != 0x80).astype("int32") + offsets[0]
    edges = np.append(starts, offsets[-1]).astype("int32")
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), texts.buffers()[2] or pa.py_buffer(b""))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets).astype("int32")), units)


def _slices(text: str) -> list[str]:
    return [text[a : a + _UNITS] for a in range(0, len(text), _UNITS)] or [""]


def cut_texts(texts: list[str], first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut after its ``first`` and its ``second`` units.

    A very long text goes through in slices, whose parts are joined at the end.
    """
    slices = [_slices(t) for t in texts]
    owners = np.repeat(np.arange(len(texts)), [len(s) for s in slices])
    flat = [s for own in slices for s in own]
    parts: list[list[pa.Array]] = [[], [], []]
    begin = held = 0
    before = np.concatenate([np.arange(len(s)) * _UNITS for s in slices]) if slices else np.zeros(0, "int64")
    for i, text in enumerate(flat):
        held += len(text)
        if held >= _UNITS or i == len(flat) - 1:
            here = slice(begin, i + 1)
            found = _parts(flat[here], first[owners[here]] - before[here], second[owners[here]] - before[here])
            for part, values in zip(parts, found):
                part.append(values)
            begin, held = i + 1, 0
    edges = pa.array(np.searchsorted(owners, np.arange(len(texts) + 1)).astype("int32"))
    return [
        pc.binary_join(pa.ListArray.from_arrays(edges, pa.concat_arrays(part) if part else pa.array([], pa.string())), "")
        for part in parts
    ]


def _parts(texts: list[str], first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    units = split_units(pa.array(texts, pa.string()))
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    begins = units.offsets.slice(0, len(texts))
    ordinals = pc.subtract(pa.array(np.arange(len(flat))), pc.take(begins, parents).cast(pa.int64()))
    in_first = pc.less(ordinals, pc.take(pa.array(first), parents))
    in_both = pc.less(ordinals, pc.take(pa.array(second), parents))
    roles = [in_first, pc.and_not(in_both, in_first), pc.invert(in_both)]
    edges = np.arange(len(texts) + 1)
    return [
        pc.binary_join(
            pa.ListArray.from_arrays(
                pa.array(np.searchsorted(pc.filter(parents, role).to_numpy(), edges).astype("int32")), pc.filter(flat, role)
            ),
            "",
        )
        for role in roles
    ]


def _rewrite(batches):
    for batch in batches:
        texts = [t or "" for t in batch["text"].to_pylist()]
        form = batch["form"]
        moved = pc.not_equal(form, "plain")
        at = np.flatnonzero(moved.to_numpy(zero_copy_only=False))
        cuts = [batch[c].to_numpy()[at] for c in ("first", "second")]
        prefix, middle, suffix = cut_texts([texts[i] for i in at], *cuts)
        end = [MIDDLE, middle, ""]
        psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, *end)
        spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, *end)
        written = pc.if_else(pc.equal(form.filter(moved), "psm"), psm, spm)
        output = pc.replace_with_mask(pa.array(texts, pa.string()), moved, written)
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in _KEPT), output], [*_KEPT, "output"])


_KEPT = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: str = "1") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n (code points), form, prefix_chars,
    middle_chars (both null if plain) and output, the rewritten text.

    ``plain_percent`` of the documents stay as they are and ``spm_percent`` of the others start with
    the suffix. A null text counts as empty. Rows with equal ids are cut by the same hash, rows
    without an id like an empty id; other columns are ignored, and no rows give no rows.
    """
    bound_text_batches(docs.sparkSession)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.sha2(name, 256).alias("hash"),
    ).withColumn("n", F.length("text").cast("long"))
    h1, h2, h3, h4 = (F.conv(F.substring("hash", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    plain = (F.col("n") == 0) | F.col("text").rlike(_MARKERS) | (h3 % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(h4 % 100 < spm_percent, "spm").otherwise("psm")
    cuts = [h % (F.col("n") + 1) for h in (h1, h2)]
    placed = rows.select(
        "doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second")
    )
    moved = F.col("form") != "plain"
    return placed.select(
        "*", F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
    ).mapInArrow(_rewrite, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rewrote as ``output``."""
    parts = F.split(output, _MARKERS, -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite all documents; texts are returned as checksums of the output and of the text restored from it."""
    done = fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = restore(F.col("output"), F.col("form"))
    return done.select(*_KEPT, F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
