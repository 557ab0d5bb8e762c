"""Exact top-k search by inner product with M-trees.

The vectors are gathered around pivots, so that near ones share a tree, and indexed in trees of
bounded size. A query is first searched in the trees of its most promising pivot. The k-th score
found there rules out every tree whose centre and radius can't give a better one. A tree is a set of pages; each page belongs to
a routing vector and stores its entries' distances to it and, for inner pages, the covering
radius of every child. A search walks the pages from the most promising one on. By the triangle
inequality the stored distances bound an entry's distance to the query, so most entries are
passed over without computing anything.

M-trees need a metric. Adding one component, sqrt(M ** 2 - |x| ** 2) with M the largest norm of
the tree and 0 for a query q, makes |q - x| ** 2 = |q| ** 2 + M ** 2 - 2 q.x, so the nearest
vectors are those of the largest inner product. Bounds carry a margin for rounding; the scores
that decide are computed in whole numbers.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.sources.tables import read_table
from laketrail.staging import Staging

TREE_ROWS = 8192
PAGE_ENTRIES = 128
QUERY_BLOCK = 4096
# Vectors taken as pivots, at most. More trees than that share pivots.
MOST_PIVOTS = 1024


class MTree:
    """Pages over distinct integer vectors; ``ids[i]`` are the ids that share vector i, ascending."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, keep: int):
        distinct, at = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, at.ravel()))
        groups = np.split(ids[order], np.cumsum(np.bincount(at.ravel()))[:-1])
        # Equal vectors tie, and ties go to the smallest ids: later ones can never be returned.
        self.ids = [g[:keep] for g in groups]
        self.vectors = distinct
        norms = (distinct.astype(float) ** 2).sum(axis=1)
        self.top = float(norms.max())
        self._points = self._with_height()
        self.pages: list[dict] = []
        self.root = self._build(np.arange(len(distinct)), int(norms.argmax()))

    def _with_height(self) -> np.ndarray:
        """The vectors with the component that makes near ones those of large inner product."""
        norms = (self.vectors.astype(float) ** 2).sum(axis=1)
        return np.hstack([self.vectors.astype(float), np.sqrt(np.maximum(0.0, self.top - norms))[:, None]])

    def _build(self, members: np.ndarray, routing: int) -> int:
        """Add the page of ``members`` around the vector ``routing``, and those below it."""
        to_parent = np.linalg.norm(self._points[members] - self._points[routing], axis=1)
        page = len(self.pages)
        if len(members) <= PAGE_ENTRIES:
            self.pages.append({"entries": members, "to_parent": to_parent})
            return page
        self.pages.append({})
        # Spread the children's routing vectors: each next one is the farthest from the others.
        fan = min(16, -(-len(members) // (PAGE_ENTRIES // 2)))
        routes, nearest = [int(to_parent.argmax())], np.full(len(members), np.inf)
        distances = []
        while True:
            distances.append(np.linalg.norm(self._points[members] - self._points[members[routes[-1]]], axis=1))
            nearest = np.minimum(nearest, distances[-1])
            if len(routes) == fan:
                break
            routes.append(int(nearest.argmax()))
        owner = np.argmin(distances, axis=0)
        owner[routes] = np.arange(fan)  # no child is empty
        if np.bincount(owner).max() > len(members) - fan:
            owner = np.arange(len(members)) * fan // len(members)
            routes = np.searchsorted(owner, np.arange(fan)).tolist()
            distances = [np.linalg.norm(self._points[members] - self._points[members[r]], axis=1) for r in routes]
        children = [self._build(members[owner == i], int(members[routes[i]])) for i in range(fan)]
        self.pages[page] = {
            "entries": members[routes], "to_parent": to_parent[routes], "children": np.array(children),
            "radius": np.array([distances[i][owner == i].max() for i in range(fan)]),
        }
        return page

    def search(self, query: np.ndarray, query_id: int, k: int, least: float = -math.inf) -> list[tuple[int, int]]:
        """The k best (score, id), larger scores first, ties to the smaller id.

        Those below ``least`` are left out.
        """
        length = float((query.astype(float) ** 2).sum())
        point = np.append(query.astype(float), 0.0)
        margin = 1e-6 * (1 + math.sqrt(length + self.top))
        exact = np.abs(query).sum() * max(int(np.abs(self.vectors).max(initial=0)), 1) < 1 << 52
        best: list[tuple[int, int]] = []  # a heap of (score, -id)
        # No vector farther than this can be among the best.
        limit = math.sqrt(max(0.0, length + self.top - 2 * least)) + margin
        heap = [(0.0, self.root, None)]
        while heap:
            bound, number, to_routing = heapq.heappop(heap)
            if bound > limit:
                break
            page = self.pages[number]
            entries, radius = page["entries"], page.get("radius", 0.0)
            if to_routing is not None:
                near = np.abs(to_routing - page["to_parent"]) - radius <= limit
                entries = entries[near]
            if "children" in page:
                distance = np.linalg.norm(self._points[entries] - point, axis=1)
                chosen = slice(None) if to_routing is None else near
                for d, r, child in zip(distance, radius[chosen], page["children"][chosen]):
                    if max(0.0, d - r) <= limit:
                        heapq.heappush(heap, (max(0.0, d - r - margin), int(child), d))
                continue
            # The added component counts nothing here, since it is 0 for the query.
            scores = (self._points[entries] @ point).astype("int64") if exact else self.vectors[entries] @ query
            good = np.flatnonzero(scores >= (max(least, best[0][0]) if len(best) == k else least))
            order = good[np.argsort(-scores[good], kind="stable")]
            for i, score in zip(entries[order].tolist(), scores[order].tolist()):
                if len(best) == k and score < best[0][0]:
                    break
                for other in self.ids[i].tolist():
                    if other == query_id:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, (score, -other))
                    elif (score, -other) > best[0]:
                        heapq.heapreplace(best, (score, -other))
            if len(best) == k:
                limit = min(limit, math.sqrt(max(0.0, length + self.top - 2 * best[0][0])) + margin)
        return sorted(((s, -i) for s, i in best), key=lambda x: (-x[0], x[1]))

    def to_row(self) -> dict:
        """The tree as a row of the stored index (columns ``_TREE``)."""
        pages = [{k: v.tolist() for k, v in page.items()} for page in self.pages]
        centre = self.vectors.mean(axis=0)
        return {
            "centre": centre, "reach": float(np.linalg.norm(self.vectors - centre, axis=1).max()),
            "dim": self.vectors.shape[1], "top": self.top, "vectors": self.vectors.ravel(),
            "ids": [i.tolist() for i in self.ids], "pages": pages,
        }

    @classmethod
    def from_row(cls, row: dict) -> MTree:
        tree = cls.__new__(cls)
        tree.vectors = np.array(row["vectors"], dtype="int64").reshape(-1, row["dim"])
        tree.ids, tree.top, tree.root = [np.array(i) for i in row["ids"]], row["top"], 0
        tree._points = tree._with_height()
        tree.pages = [{k: np.array(v) for k, v in page.items() if v is not None} for page in row["pages"]]
        return tree


# One row per tree: its pivot, the mean of its vectors and the distance from there to the farthest
# one, then the tree itself. A page lists its entries (rows of ``vectors``) with their distances to the
# page's routing vector; an inner page also has each entry's child page and covering radius.
_TREE = (
    "pivot int, centre array<double>, reach double, dim int, top double, vectors array<long>, ids array<array<long>>, pages array<struct<entries: array<long>, "
    "to_parent: array<double>, children: array<long>, radius: array<double>>>"
)
_PAGE = pa.struct(
    [("entries", pa.list_(pa.int64())), ("to_parent", pa.list_(pa.float64())), ("children", pa.list_(pa.int64())), ("radius", pa.list_(pa.float64()))]
)
_TREE_ARROW = pa.schema(
    [
        ("pivot", pa.int32()), ("centre", pa.list_(pa.float64())), ("reach", pa.float64()),
        ("dim", pa.int32()), ("top", pa.float64()), ("vectors", pa.list_(pa.int64())), ("ids", pa.list_(pa.list_(pa.int64()))), ("pages", pa.list_(_PAGE)),
    ]
)


def whole_number_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and vector = floor(scale * x) of every row whose components are all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )


def _matrix(column) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _strongest(vectors: np.ndarray, pivots: list[np.ndarray], nearest: bool) -> np.ndarray:
    """For each vector the index of the nearest pivot, or of that with the largest inner product.

    Only pivots of the same dimension count; -1 if there is none.
    """
    at = np.array([i for i, p in enumerate(pivots) if len(p) == vectors.shape[1]], dtype="int32")
    if not len(at):
        return np.full(len(vectors), -1, dtype="int32")
    table = np.stack([pivots[i] for i in at]).astype(float)
    score = vectors.astype(float) @ table.T
    return at[(score - (table**2).sum(axis=1) / 2 if nearest else score).argmax(axis=1)]


def _dimensions(batch: pa.RecordBatch):
    """The rows of each dimension, with their vectors as a matrix."""
    dims = np.diff(batch["vector"].offsets.to_numpy())
    for dim in np.unique(dims).tolist():
        rows = batch.filter(pa.array(dims == dim))
        yield rows, _matrix(rows["vector"])


def gather_around(vectors: DataFrame, pivots: list[np.ndarray]) -> DataFrame:
    """``vectors`` in ranges of their nearest ``pivot``; a popular pivot takes several ranges."""

    def assign(batches):
        for batch in batches:
            for rows, matrix in _dimensions(batch):
                columns = [pa.array(_strongest(matrix, pivots, True)), rows["vec_id"], rows["vector"]]
                yield pa.RecordBatch.from_arrays(columns, ["pivot", "vec_id", "vector"])

    placed = vectors.select("vec_id", "vector").mapInArrow(assign, "pivot int, vec_id long, vector array<long>")
    return placed.repartitionByRange(max(1, len(pivots)), "pivot", "vec_id").sortWithinPartitions("pivot")


def build_trees(gathered: DataFrame, keep: int) -> DataFrame:
    """One row per M-tree (columns ``_TREE``) over at most TREE_ROWS vectors of a pivot."""

    def build(batches):
        held: dict[tuple[int, int], list] = {}

        def tree(pivot, dim):
            parts = held.pop((pivot, dim))
            made = MTree(np.concatenate([v for _, v in parts]), np.concatenate([i for i, _ in parts]), keep)
            return pa.RecordBatch.from_pylist([{"pivot": pivot, **made.to_row()}], _TREE_ARROW)

        for batch in batches:
            pivots = batch["pivot"].to_numpy()
            for pivot in np.unique(pivots).tolist():
                # Rows come in the order of their pivots, so earlier ones are complete.
                for done in [key for key in held if key[0] != pivot]:
                    yield tree(*done)
                for rows, matrix in _dimensions(batch.filter(pa.array(pivots == pivot))):
                    key, ids = (pivot, matrix.shape[1]), rows["vec_id"].to_numpy()
                    for at in range(0, len(ids), TREE_ROWS):
                        held.setdefault(key, []).append((ids[at : at + TREE_ROWS], matrix[at : at + TREE_ROWS]))
                        if sum(len(i) for i, _ in held[key]) >= TREE_ROWS:
                            yield tree(*key)
        for key in list(held):
            yield tree(*key)

    return gathered.mapInArrow(build, _TREE)


def can_match(queries: np.ndarray, least: np.ndarray, centre: np.ndarray, reach: float) -> np.ndarray:
    """Which queries can score ``least`` or more with a vector within ``reach`` of ``centre``."""
    length = np.linalg.norm(queries.astype(float), axis=1)
    rounding = 1e-6 * (1 + length * (np.linalg.norm(centre) + reach))
    return queries @ centre + length * reach + rounding >= least


_FOUND = "query_id long, vec_id long, score long"


def search_trees(trees: DataFrame, queries: list, pivots: list[np.ndarray], k: int, least: dict[int, int] | None = None) -> DataFrame:
    """The ``k`` best of every searched tree for each of ``queries`` (vec_id, vector).

    Without ``least`` a query is searched in the trees of its most promising pivot. With it, in
    those of all other pivots that can hold a score of ``least`` or more.
    """
    asked = {}
    for dim in {len(r.vector) for r in queries}:
        rows = [r for r in queries if len(r.vector) == dim]
        matrix = np.array([r.vector for r in rows], dtype="int64")
        bounds = np.array([(least or {}).get(r.vec_id, -math.inf) for r in rows], dtype=float)
        asked[dim] = ([r.vec_id for r in rows], matrix, _strongest(matrix, pivots, False), bounds)
    shared, first = trees.sparkSession.sparkContext.broadcast(asked), least is None

    def search(batches):
        for batch in batches:
            for i in range(len(batch)):
                head = {c: batch[c][i].as_py() for c in ("pivot", "centre", "reach", "dim")}
                if head["dim"] not in shared.value:
                    continue
                ids, matrix, pivot, bounds = shared.value[head["dim"]]
                wanted = pivot == head["pivot"]
                if not first:
                    wanted = ~wanted & can_match(matrix, bounds, np.array(head["centre"]), head["reach"])
                if not wanted.any():
                    continue
                tree = MTree.from_row(batch.slice(i, 1).to_pylist()[0])
                rows = [
                    (ids[q], other, score)
                    for q in np.flatnonzero(wanted).tolist()
                    for score, other in tree.search(matrix[q], ids[q], k, bounds[q])
                ]
                columns = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return trees.mapInArrow(search, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's ``k`` largest inner products.

    Both tables have vec_id and vector (whole numbers, no nulls). A query meets every vector of its
    dimension except those of its own id; ties go to the smaller vec_id. Fewer candidates give
    fewer rows, and no vectors or no queries none. Queries are sent to the trees in blocks of
    bounded size, one after the other.
    """
    spark = vectors.sparkSession
    staging = Staging(spark, "vectors")
    wanted = min(MOST_PIVOTS, math.ceil(vectors.count() / TREE_ROWS))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()
    pivots = [np.array(v, dtype="int64") for v in sorted({tuple(r.vector) for r in sample})]
    trees = staging.store(build_trees(gather_around(vectors, pivots), k + 1), "trees")
    queries = staging.store(queries.select("vec_id", "vector").dropDuplicates(["vec_id"]), "queries")
    blocks = math.ceil(queries.count() / QUERY_BLOCK)
    stored = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        near = staging.store(search_trees(trees, rows, pivots, k), f"near-{block}")
        least = {r.query_id: r.score for r in _best(near, k).where(F.col("rank") == k).collect()}
        staging.store(search_trees(trees, rows, pivots, k, least), f"far-{block}")
        stored += [staging.path(f"near-{block}"), staging.path(f"far-{block}")]
    found = spark.read.schema(_FOUND).parquet(*stored) if stored else spark.createDataFrame([], _FOUND)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every vector whose id is divisible by 100."""
    vectors = whole_number_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
