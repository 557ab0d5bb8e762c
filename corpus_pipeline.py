"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on every document its predecessor kept. All
stages but the last return the columns of the documents table. ``run`` applies them in order,
storing each stage's result before the next one reads it.

Documents need no unique id: stages that pick rows out of ``docs`` know a row by the hash of its
id and text, so rows without an id or sharing one are told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.decontaminate import find_benchmark_items
from laketrail.llm.language_id import UNKNOWN, fit_languages, identify_languages
from laketrail.llm.line_dedup import dedupe_lines
from laketrail.llm.ngram_join import similar_documents
from laketrail.llm.packing import pack_documents, tokenizer_spec
from laketrail.sources.tables import read_table
from laketrail.staging import Staging

# The least share of words in its main language that a document must have.
LEAST_LANGUAGE_SHARE = 0.4
_ROW = "xxhash64(doc_id, text)"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents with a main language; a missing ``lang`` becomes the one found.

    Documents without a letter, or mixed so evenly that no language prevails, go.
    """
    model = fit_languages(docs)
    found = identify_languages(docs, model).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SHARE) if model.languages else F.lit(True)
    )
    return found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove repeated lines; a document of which nothing is left goes."""
    clean = dedupe_lines(docs)
    left = (F.col("lines_removed") == 0) | (F.length(F.trim("text")) > 0)
    return clean.where(left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates; texts without a word all stay."""
    rows = docs.withColumn("__row", F.expr(_ROW))
    classes = similar_documents(rows.select(F.col("__row").alias("doc_id"), "text"))
    others = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("__row"))
    # Equal rows have equal hashes, so one of them is left by dropping repeats.
    return rows.join(others, "__row", "left_anti").dropDuplicates(["__row"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = docs.withColumn("__row", F.expr(_ROW))
    benchmark = read_table(spark, tables_dir, "benchmark")
    found = find_benchmark_items(rows.select(F.col("__row").alias("doc_id"), "text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias("__row")).distinct(), "__row", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 ids."""
    return pack_documents(docs, tokenizer_spec())


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near_duplicates", unique_documents),
    ("benchmarks", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    staging, docs, last = Staging(spark, "corpus"), read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        docs = staging.store(stage(spark, docs, tables_dir), name)
        if last:
            staging.discard(last)
        last = name
    return docs
