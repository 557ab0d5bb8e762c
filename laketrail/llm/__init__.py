"""Operators that prepare text for language-model training.

Each module holds one operator with its DataFrame interface and a ``*_query(spark, tables_dir)``
that applies it to a whole table: web archives, near-duplicate joins, toxicity scores, benchmark
decontamination, line and passage deduplication, language identification, exact vector search,
main-text extraction and sequence packing.
"""
