"""Toxicity scores learned from confirmed toxic examples plus unlabelled text.

Most text has no toxicity label, and text that nobody marked is not thereby clean. The
classifiers are therefore trained by non-negative positive-unlabelled learning (Kiryo et al.,
2017): the risk on clean text is estimated as the risk of calling unlabelled text toxic, less
the share that the toxic part of it contributes (the class prior), and that estimate is kept
from falling below zero, which is where overfitting would drive it.

A document is seen as the set of its words and of their first letters, so inflected forms of a
slur count together. Training uses a bounded sample; scoring covers every document in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.batches import bound_text_batches
from laketrail.llm.words import Words, chunks
from laketrail.sources.tables import read_table
from laketrail.staging import Staging

STEM = 4


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text index and feature number of every word: even for the word, odd for its beginning."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = words.hashes().astype("uint32") & np.uint32(0xFFFFFFFE)
    stem = words.prefix_hashes(STEM).astype("uint32") | np.uint32(1)
    return np.concatenate([text, text]), np.concatenate([whole, stem])


def document_features(texts: list[str | None]):
    """For each text its distinct feature numbers."""
    for begin, end in chunks(texts):
        text, number = _features(Words(texts[begin:end]))
        keys = np.unique(text.astype("uint64") << np.uint64(32) | number)
        edges = np.searchsorted(keys, np.arange(end - begin + 1, dtype="uint64") << np.uint64(32))
        yield from (keys[a:b].astype("uint32") for a, b in zip(edges, edges[1:]))


@dataclass
class ToxicityModel:
    """A logistic classifier over a few telling features (sorted numbers)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of being toxic for each text; null and empty texts have only the bias."""
        parts = [np.zeros(0)]
        for begin, end in chunks(texts):
            text, number = _features(Words(texts[begin:end]))
            at = np.searchsorted(self.features, number)
            known = np.flatnonzero(np.append(self.features, 0)[at] == number) if len(self.features) else []
            pairs = np.unique(np.stack([text[known], at[known]]), axis=1)
            parts.append(np.bincount(pairs[0], self.weights[pairs[1]], end - begin) + self.bias)
        return _sigmoid(np.concatenate(parts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray], least_z: float = 5.0) -> np.ndarray:
    """Features whose share of toxic documents differs from their share of unlabelled ones.

    A long document holds thousands of words that say nothing; their small random weights would
    add up and drown the few that matter, so only differences beyond chance take part.
    """
    n1, n0 = len(toxic), len(unlabelled)
    numbers, at = np.unique(np.concatenate(toxic + unlabelled), return_inverse=True)
    cut = sum(map(len, toxic))
    in_toxic = np.bincount(at[:cut], minlength=len(numbers))
    in_plain = np.bincount(at[cut:], minlength=len(numbers))
    share = (in_toxic + in_plain + 1) / (n1 + n0 + 2)
    z = (in_toxic / n1 - in_plain / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    return numbers[np.abs(z) >= least_z]


def train_nnpu(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int,
    rounds: int = 60, batch: int = 2048, rate: float = 0.5,
) -> np.ndarray:
    """Weights (the last is the bias) of a logistic classifier minimising the non-negative PU risk.

    The rows of ``toxic`` and ``unlabelled`` are documents, the columns features. With losses
    l+ (of a score for toxic) and l- (for clean), the risk is prior * E_toxic[l+] plus the clean
    part E_unlabelled[l-] - prior * E_toxic[l-]; when the clean part is negative, a step undoes it.
    """
    rng = np.random.default_rng(seed)
    weights, squares = np.zeros(toxic.shape[1]), np.full(toxic.shape[1], 1e-8)
    weights[-1] = np.log(prior / (1 - prior))
    for _ in range(rounds):
        order = rng.permutation(len(unlabelled))
        for at in range(0, len(order), batch):
            plain, marked = unlabelled[order[at : at + batch]], toxic[rng.integers(0, len(toxic), batch)]
            p, q = _sigmoid(plain @ weights), _sigmoid(marked @ weights)
            # Logistic losses l- = -log(1 - p) and l+ = -log p have the slopes p and p - 1.
            clean = -np.log1p(-p).mean() + prior * np.log1p(-q).mean()
            slope = plain.T @ p / len(p) - prior * (marked.T @ q) / len(q)
            slope = slope + prior * (marked.T @ (q - 1)) / len(q) if clean >= 0 else -slope
            squares += slope**2
            weights -= rate * slope / np.sqrt(squares)
    return weights


def best_cut(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The score from which calling a document toxic has the least estimated error rate.

    The error rate is estimated like the training risk: toxic documents missed, plus unlabelled
    ones called toxic beyond what the toxic part of them explains.
    """
    cuts = np.unique(np.concatenate([toxic, unlabelled]))
    found = 1 - np.searchsorted(np.sort(toxic), cuts) / len(toxic)
    called = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    i = int(np.argmin(prior * (1 - found) + np.maximum(0, called - prior * found)))
    return float(cuts[i] + cuts[max(i - 1, 0)]) / 2


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, classifiers: int = 3) -> ToxicityModel:
    """Train several classifiers from different random orders and average them."""
    if not toxic or not unlabelled or not 0 < prior < 1:
        bias = 30.0 if prior >= 1 else -30.0
        return ToxicityModel(np.zeros(0, "uint32"), np.zeros(0), bias)
    chosen = telling_features(toxic, unlabelled)

    def table(documents):
        rows = np.zeros((len(documents), len(chosen) + 1))
        rows[:, -1] = 1
        for row, numbers in zip(rows, documents):
            row[:-1] = np.isin(chosen, numbers, assume_unique=True)
        return rows

    marked, plain = table(toxic), table(unlabelled)
    weights = np.mean([train_nnpu(marked, plain, prior, seed) for seed in range(classifiers)], axis=0)
    cut = best_cut(marked @ weights, plain @ weights, prior)
    return ToxicityModel(chosen, weights[:-1], float(weights[-1] - cut))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_toxic: int = 4_000, most_unlabelled: int = 12_000
) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1).

    About ``most_toxic`` toxic and ``most_unlabelled`` other documents are drawn at random; the
    class prior is the toxic share of all labelled documents. Without a toxic label, every
    document scores near 0.
    """
    bound_text_batches(docs.sparkSession)
    staging = Staging(docs.sparkSession, "toxicity")
    marks = docs.select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id", "left")
    total, labelled, toxic = marks.agg(
        F.count(F.lit(1)), F.count("toxic"), F.coalesce(F.sum(F.expr("int(toxic = 1)")), F.lit(0))
    ).first()
    as_toxic = F.expr("coalesce(toxic = 1, false)") & (F.rand(1) < most_toxic / max(toxic, 1))
    as_plain = F.rand(2) < most_unlabelled / max(total, 1)
    chosen = staging.store(
        marks.select("doc_id", as_toxic.alias("as_toxic"), as_plain.alias("as_plain")).where("as_toxic or as_plain"),
        "sample",
    )

    def extract(batches):
        for batch in batches:
            found = [f.tobytes() for f in document_features(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["as_toxic"], batch["as_plain"], pa.array(found, pa.binary())], ["as_toxic", "as_plain", "features"])

    rows = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(chosen, "doc_id")
        .select("text", "as_toxic", "as_plain")
        .mapInArrow(extract, "as_toxic boolean, as_plain boolean, features binary")
        .collect()
    )
    staging.discard("sample")
    documents = [np.frombuffer(r.features, "uint32") for r in rows]
    return fit(
        [d for d, r in zip(documents, rows) if r.as_toxic],
        [d for d, r in zip(documents, rows) if r.as_plain],
        toxic / max(labelled, 1),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5) for every row of ``docs`` (doc_id, text)."""
    bound_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = shared.value.scores(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype("int32"))], ["doc_id", "score", "predicted"]
            )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(score, "doc_id long, score double, predicted int")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model that never saw the labels of fold 0 of 5."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(docs.where(fold("doc_id", 5) != 0), labels)
    scored = score_toxicity(docs, model)
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
