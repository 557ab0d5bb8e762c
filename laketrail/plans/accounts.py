"""Find people who hold several shop accounts, also under misspelt names."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.functions.text import name_key
from laketrail.operators.components import connected_components
from laketrail.sources.tables import read_table
from laketrail.staging import Staging

MOST_EDITS = 2
# Longer names are compared by intact pieces; they would have thousands of deletion variants.
_SHORT = 40
# Names varied at once: a name of 40 characters has over 800 variants.
_NAMES_AT_ONCE = 500


def name_variants(name: str) -> set[str]:
    """Keys of which any two names at most ``MOST_EDITS`` edits apart share at least one.

    Two such names become equal by deleting as many characters from each, so the variants of a name
    are all ways to do that. If a long name is cut in one piece more than there are edits, the other
    name holds one of them intact, shifted by no more places than there are edits.
    """
    found = set()
    if len(name) <= _SHORT + MOST_EDITS:
        found = shorter = {name}
        for _ in range(MOST_EDITS):
            shorter = {v[:i] + v[i + 1 :] for v in shorter for i in range(len(v))}
            found = found | shorter
    if len(name) > _SHORT:
        pieces, near = MOST_EDITS + 1, range(-MOST_EDITS, MOST_EDITS + 1)
        for length in (len(name) + d for d in near):
            cuts = [length * i // pieces for i in range(pieces + 1)]
            found |= {
                f"{length} {i} {name[a + shift : b + shift]}" for i, (a, b) in enumerate(zip(cuts, cuts[1:])) for shift in near if a + shift >= 0
            }
    return found


def _vary(batches):
    """Each entry once per variant of its name."""
    for whole in batches:
        for start in range(0, whole.num_rows, _NAMES_AT_ONCE):
            batch = whole.slice(start, _NAMES_AT_ONCE)
            variants = [sorted(name_variants(n)) for n in batch["name"].to_pylist()]
            owner = pa.array([i for i, v in enumerate(variants) for _ in v], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(c.take(owner) for c in batch.columns), pa.array([x for v in variants for x in v], pa.string())],
                [*batch.schema.names, "variant"],
            )


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts that share a birth date and, up to two edits, a name with another: account_id,
    person_id (the smallest account of the person) and accounts (how many the person has).

    Names are compared without regard to case, spacing or the Unicode form of accents. Accounts with
    equal names and birth dates are one entry from the start, so a name held by very many accounts
    makes no pairs. Entries meet where they share a variant of the name, and each pair is verified.
    """
    staging = Staging(accounts.sparkSession, "accounts")
    keyed = accounts.select("account_id", "birth_date", name_key(F.col("name")).alias("name")).where("birth_date <> '' and name <> ''")
    keyed = staging.store(keyed, "keyed")
    entries = staging.store(keyed.groupBy("birth_date", "name").agg(F.min("account_id").alias("entry")), "entries")

    varied = entries.mapInArrow(_vary, "birth_date string, name string, entry long, variant string").select(
        F.xxhash64("birth_date", "variant").alias("key"), "birth_date", "name", "entry"
    )
    varied = staging.store(varied, "varied")
    other = varied.select("key", *(F.col(c).alias(f"other_{c}") for c in ("birth_date", "name", "entry")))
    links = (
        varied.join(other, "key")
        .where("entry < other_entry and birth_date = other_birth_date")
        .where(F.levenshtein("name", "other_name", MOST_EDITS) >= 0)
        .select(F.col("entry").alias("src"), F.col("other_entry").alias("dst"))
        .distinct()
    )
    people = connected_components(entries.select(F.col("entry").alias("node")), staging.store(links, "links"))
    held = keyed.join(entries, ["birth_date", "name"]).join(people.withColumnRenamed("node", "entry"), "entry")
    sizes = held.groupBy(F.col("component").alias("person_id")).agg(F.count(F.lit(1)).alias("accounts")).where("accounts > 1")
    return held.select("account_id", F.col("component").alias("person_id")).join(sizes, "person_id").select(
        "account_id", "person_id", "accounts"
    )


def duplicate_accounts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_accounts(read_table(spark, tables_dir, "customer_accounts"))
