"""laketrail: a layered data lake (raw, processed, curated) built on Spark DataFrames.

The package ingests shop exports, coin market listings and mobile app events, checks keys,
types and required fields, stores partitioned columnar tables and answers sales, coin and
event reports. Every job is a DataFrame plan: Catalyst and adaptive execution choose the
physical strategy, and nothing larger than a few scalars returns to the Spark driver.

Sub-packages:
  sources    reading and writing the lake zones, CSV, JSON, JDBC and the SQL catalog
  functions  column expressions (listing year, money rounding, event envelopes, ...)
  operators  reusable DataFrame operators (joins, checks, dedupe, positions, sessions, ...)
  plans      the queries and jobs, each a function of (spark, tables_dir)
  streaming  Structured Streaming jobs over arriving events, snapshots and responses
"""

__all__ = ["session", "schemas"]
