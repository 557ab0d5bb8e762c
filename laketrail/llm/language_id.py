"""Language identification for documents that may mix languages.

Each learned language is a distribution over character trigrams. A document is taken as a
mixture: every word comes from one of the languages, in unknown proportions. Expectation
maximisation estimates the proportions from the words' trigram likelihoods. Which languages
take part at all is decided by penalised likelihood: the weakest one is dropped as long as the
loss of likelihood stays below the penalty for keeping it.

The batch computation treats all words of many documents at once, so a document's length only
decides how many rows of an array it fills.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from laketrail.llm.batches import bound_text_batches
from laketrail.llm.toxicity import fold
from laketrail.llm.words import Words, chunks
from laketrail.sources.tables import read_table

BUCKETS = 1 << 16
UNKNOWN = "und"


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram around every letter (a separator beside a word counts), and the
    position of each word's first one."""
    codes = np.concatenate([[0], words.codes, [0]]).astype("uint32")
    length = words.end - words.start
    first = np.concatenate([[0], np.cumsum(length)])[:-1].astype("int64")
    at = np.repeat(words.start - first, length) + np.arange(int(length.sum()))
    edge = np.zeros(len(at), bool)
    edge[first] = True
    left = np.where(edge, 0, codes[at])
    edge = np.zeros(len(at), bool)
    edge[first + length - 1] = True
    right = np.where(edge, 0, codes[at + 2])
    h = (left * np.uint32(0x9E3779B1) ^ codes[at + 1]) * np.uint32(0x85EBCA77) ^ right
    h = h * np.uint32(0xC2B2AE3D)
    return (h >> np.uint32(16)).astype("int64"), first


@dataclass
class LanguageModel:
    """``log_likelihood[b, l]`` of trigram bucket b in language l."""

    languages: list[str]
    log_likelihood: np.ndarray

    def mixtures(self, texts: list[str | None], rounds: int = 8, penalty: float = 4.0) -> np.ndarray:
        """Language proportions of each text, by word (rows of zeros for texts without a letter).

        Keeping one more language costs ``penalty`` * log(number of words) in log-likelihood.
        """
        parts = [np.zeros((0, len(self.languages)))]
        for begin, end in chunks(texts):
            parts.append(self._mixtures(Words(texts[begin:end], digits=False), rounds, penalty))
        return np.concatenate(parts)

    def _mixtures(self, words: Words, rounds: int, penalty: float) -> np.ndarray:
        count = np.diff(words.first)
        shares = np.zeros((len(count), len(self.languages)))
        full = np.flatnonzero(count)
        if not len(full) or not self.languages:
            return shares
        bucket, first = _trigrams(words)
        # Sums over each word, less its best language, so that no word underflows.
        score = np.add.reduceat(self.log_likelihood[bucket], first, axis=0)
        fit = np.exp(score - score.max(axis=1, keepdims=True)) + np.float32(1e-9)
        begins, n = words.first[full], count[full]
        owner = np.repeat(np.arange(len(full)), n)

        def maximise(share):
            for _ in range(rounds):
                part = fit * share[owner]
                part /= part.sum(axis=1, keepdims=True)
                share = (np.add.reduceat(part, begins, axis=0, dtype="float64") / n[:, None]).astype("float32")
            return share, np.add.reduceat(np.log((fit * share[owner]).sum(axis=1)), begins, dtype="float64")

        share, value = maximise(np.full((len(full), len(self.languages)), 1 / len(self.languages), "float32"))
        cost = penalty * np.log(n + 1)
        open_ = np.ones(len(full), bool)
        for _ in range(len(self.languages) - 1):
            # Every document still open tries to do without its weakest language.
            weakest = np.where(share > 0, share, np.inf).argmin(axis=1)
            trial = share.copy()
            trial[np.arange(len(full)), weakest] = 0
            open_ &= (trial > 0).any(axis=1)
            trial[~open_] = share[~open_]
            trial, less = maximise(trial / trial.sum(axis=1, keepdims=True))
            open_ &= value - less <= cost
            share[open_], value[open_] = trial[open_], less[open_]
            if not open_.any():
                break
        shares[full] = share
        return shares

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The main language of each text and its share of the words."""
        shares = self.mixtures(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = shares.argmax(axis=1)
        score = np.minimum(shares.max(axis=1), 1.0)
        return [self.languages[i] if s > 0 else UNKNOWN for i, s in zip(best, score)], score


def fit_languages(examples: DataFrame, most_documents: int = 4_000) -> LanguageModel:
    """Learn trigram frequencies from ``examples`` (text, lang).

    About ``most_documents`` documents of each language are drawn at random (all, if there are
    fewer); rows without a language or text are skipped. Trigrams are counted on the executors;
    only one count per language and bucket comes back.
    """
    bound_text_batches(examples.sparkSession)
    examples = examples.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    examples = examples.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in examples.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), "float32"))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, most_documents / sizes[lang])))
    numbers = {lang: i for i, lang in enumerate(languages)}

    def count(batches):
        counts = np.zeros((len(languages), BUCKETS), dtype="int64")
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
            for begin, end in chunks(texts):
                words = Words(texts[begin:end], digits=False)
                if len(words.start):
                    bucket, first = _trigrams(words)
                    of_text = np.repeat([numbers[x] for x in langs[begin:end]], np.diff(words.first))
                    of_letter = np.repeat(of_text, words.end - words.start)
                    counts += np.bincount(of_letter * BUCKETS + bucket, minlength=counts.size).reshape(counts.shape)
        lang, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang.astype("int32")), pa.array(bucket.astype("int32")), pa.array(counts[lang, bucket])], ["lang", "bucket", "n"]
        )

    drawn = examples.where(F.rand(3) < share[F.col("lang")])
    counted = drawn.mapInArrow(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[table["bucket"].to_numpy(), table["lang"].to_numpy()] += table["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype("float32"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred (a learned language, or ``und`` for a text without a letter) and
    score (that language's share of the words, 0 for ``und``); other columns are kept."""
    bound_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches):
        for batch in batches:
            lang, score = shared.value.predict(batch["text"].to_pylist())
            columns = [batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lang, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    source = docs.select(*kept)
    schema = StructType(source.schema.fields + [StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return source.mapInArrow(predict, schema)


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language by a model that never saw fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
