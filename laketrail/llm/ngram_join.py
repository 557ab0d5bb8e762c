"""Join documents whose sets of word n-grams are similar, and group them in classes.

1. Every document becomes its set of distinct word n-grams. Documents with equal sets are one
   text from here on, however many copies there are.
2. MinHash signatures are cut in bands; two sets of Jaccard similarity s share a band with
   probability 1 - (1 - s ** rows) ** bands. Rows and bands are chosen for the wanted recall at
   the threshold. Texts that share a band are connected through the band's smallest id, never
   pair by pair, and connected texts form a candidate group.
3. Inside a candidate group all pairs are verified on the full sets. Large groups are cut in
   blocks, and each pair of blocks is one task's matrix product, which returns a row per text
   (its number of links and a connecting edge), not a row per pair.

The verified links define the classes: connected components, named by their smallest id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.batches import bound_text_batches
from laketrail.llm.words import Words, chunks, mix, runs
from laketrail.operators.components import connected_components
from laketrail.sources.tables import read_table
from laketrail.staging import Staging

NGRAM = 5
THRESHOLD = 0.8
BLOCK_TEXTS = 256
BLOCK_NGRAMS = 1_000_000


def choose_bands(threshold: float, recall: float = 0.999, most_hashes: int = 64) -> tuple[int, int]:
    """(bands, rows): the most rows per band, so the fewest false candidates, that still reach
    ``recall`` for pairs at the threshold with at most ``most_hashes`` hash functions."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows <= most_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError("the recall needs more hash functions")
    return best


def ngram_sets(texts: list[str | None], n: int = NGRAM):
    """For each text the sorted hashes of its distinct word n-grams.

    A text of fewer than n words has one n-gram, all its words; one without words has none.
    """
    for begin, end in chunks(texts):
        words = Words(texts[begin:end])
        hashes = words.hashes()
        grams, at = runs(hashes, words.first, n)
        edges = np.searchsorted(at, words.first)
        for i in range(end - begin):
            found = np.unique(grams[edges[i] : edges[i + 1]])
            if not len(found) and words.first[i] < words.first[i + 1]:
                few = hashes[words.first[i] : words.first[i + 1]]
                found = mix(np.array([int(sum((j + 1) * int(h) for j, h in enumerate(few))) % (1 << 64)], dtype="uint64") + np.uint64(len(few)))
            yield found


def _set_hash(grams: np.ndarray) -> int:
    return int(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype="uint64").astype("int64")) if len(grams) else 0


def _fingerprints(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """doc_id, the size and hash of the n-gram set, and one hash per band."""
    factors = np.random.default_rng(20240101).integers(1, 1 << 63, size=bands * rows, dtype="uint64") * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in batches:
            sizes, hashes, signed = [], [], []
            for grams in ngram_sets(batch["text"].to_pylist(), n):
                sizes.append(len(grams))
                hashes.append(_set_hash(grams))
                if len(grams):
                    least = np.array([(grams * f).min() for f in factors]).reshape(bands, rows)
                    h = np.arange(bands, dtype="uint64")
                    for r in range(rows):
                        h = mix(h + least[:, r])
                    signed.append(h.view("int64"))
                else:
                    signed.append(np.zeros(bands, "int64"))
            flat = pa.array(np.concatenate(signed)) if signed else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(sizes, pa.int32()), pa.array(hashes, pa.int64()),
                    pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, bands, dtype="int32"), flat),
                ],
                ["doc_id", "size", "hash", "bands"],
            )

    return docs.mapInArrow(sign, "doc_id long, size int, hash long, bands array<long>")


def link_block(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which ``left`` and ``right`` members of ``sets`` are similar, as a Boolean matrix."""
    size = np.array([len(s) for s in sets])
    _, column, repeats = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = repeats[column] > 1
    owner = np.repeat(np.arange(len(sets)), size)[shared]
    column = np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), dtype="float32")
    width = 1 << 14
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        table = np.zeros((len(sets), width), dtype="float32")
        table[owner[a:b], column[a:b] - begin] = 1
        common += table[left] @ table[right].T
    union = size[left][:, None] + size[right][None, :] - common
    return common >= threshold * union - 1e-6


def _components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the smallest row it is connected to."""
    label = np.arange(len(linked))
    while True:
        nearest = np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, nearest)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verified(members: DataFrame, docs: DataFrame, n: int, threshold: float, broadcast_rows: int) -> DataFrame:
    """node, links (in one pair of blocks) and root, a node it is connected to.

    ``members`` has node, size, hash, component and the number of blocks of its component.
    """

    def spread(batches):
        for batch in batches:
            rows = batch.select(["node", "hash", "component", "blocks"]).to_pylist()
            out, held = [], 0
            for r, grams in zip(rows, ngram_sets(batch["text"].to_pylist(), n)):
                if _set_hash(grams) != r["hash"]:
                    continue  # another document with the same id
                own = int(mix(np.array([r["node"]], dtype="int64").view("uint64"))[0] % np.uint64(r["blocks"]))
                for other in range(r["blocks"]):
                    out.append((r["component"], min(own, other), max(own, other), own, r["node"], grams.tobytes()))
                    held += grams.nbytes
                    if held > 16_000_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)
                        out, held = [], 0
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    schema = pa.schema(
        [("component", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("own", pa.int32()), ("node", pa.int64()), ("grams", pa.binary())]
    )

    def compare(group: pa.Table) -> pa.Table:
        node, at = np.unique(group["node"].to_numpy(), return_index=True)
        grams = group["grams"].take(pa.array(at)).to_pylist()
        own, i, j = group["own"].to_numpy()[at], group["i"][0].as_py(), group["j"][0].as_py()
        linked = np.zeros((len(node), len(node)), bool)
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        if len(left) and len(right):
            linked[np.ix_(left, right)] = link_block([np.frombuffer(g, "uint64") for g in grams], left, right, threshold)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        return pa.table({"node": node, "links": linked.sum(axis=1), "root": node[_components(linked)]})

    small = members.count() <= broadcast_rows
    texts = docs.join(
        F.broadcast(members) if small else members, docs["doc_id"] == members["node"]
    ).select("text", "node", "hash", "component", "blocks")
    return (
        texts.mapInArrow(spread, "component long, i int, j int, own int, node long, grams binary")
        .groupBy("component", "i", "j")
        .applyInArrow(compare, "node long, links long, root long")
    )


def similar_documents(
    docs: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM, broadcast_rows: int = 1_000_000
) -> DataFrame:
    """doc_id, class_id, links and copies for every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id of the document's class, ``links`` the number of other
    texts at least ``threshold`` similar to it and ``copies`` the number of rows with its set of
    n-grams. A null text or one without words is alone in its class. A row without an id
    takes the class of its copies; if none has an id, its class is null. Up to
    ``broadcast_rows`` candidate texts are broadcast to the documents, beyond that both are shuffled.
    """
    bound_text_batches(docs.sparkSession)
    staging = Staging(docs.sparkSession, "similar")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bands, rows = choose_bands(threshold)
    prints = staging.store(_fingerprints(docs, n, bands, rows), "fingerprints")
    texts = staging.store(
        prints.where("size > 0").groupBy("hash", "size")
        .agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")),
        "texts",
    )
    banded = texts.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = staging.store(banded.groupBy("band").agg(F.min("node").alias("root"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared")
    edges = staging.store(banded.join(shared, "band").select(F.col("node").alias("src"), F.col("root").alias("dst")).where("src <> dst").distinct(), "edges")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    grouped = staging.store(
        connected_components(nodes, edges).join(texts.select("node", "hash", "size"), "node"), "candidates"
    )
    blocks = grouped.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_NGRAMS)).cast("int").alias("blocks")
    )
    members = staging.store(grouped.join(blocks, "component"), "members")
    verified = staging.store(_verified(members, docs, n, threshold, broadcast_rows), "verified")
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    joined = verified.where("node <> root").select(F.col("node").alias("src"), F.col("root").alias("dst"))
    classes = connected_components(links.where("links > 0"), joined)
    known = staging.store(
        texts.select("hash", "size", "node", "copies")
        .join(classes.join(links, "node"), "node", "left")
        .where("copies > 1 or links > 0 or node is null")
        .select("hash", "size", "copies", F.coalesce("component", "node").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")),
        "known",
    )
    staging.discard("texts", "shared", "edges", "candidates", "members", "verified")
    return prints.select("doc_id", "hash", "size").join(known, ["hash", "size"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
    )


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
