"""Shop and coin data quality: keys, references, declared lengths, repeats and quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.functions.text import CATEGORY_ROTATION, code_points, cyclic_category, folded, folded_key, name_key
from laketrail.operators.quality import (
    any_too_long,
    key_violations,
    missing_references,
    too_long_values,
)
from laketrail.schemas import TEXT_LIMITS
from laketrail.session import shared_dir, use_utc
from laketrail.sources.tables import read_table


def primary_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Null ids and repeated ids in each named table."""
    return reduce(DataFrame.unionByName, [key_violations(df, name) for name, df in tables.items()])


def foreign_key_check(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order references with no parent: (order id, column, missing value)."""
    c = missing_references(orders, "customer_id", customers).select(
        "id", F.lit("customer_id").alias("fk_column"), F.col("customer_id").alias("missing_value")
    )
    p = missing_references(orders, "product_id", products).select(
        "id", F.lit("product_id").alias("fk_column"), F.col("product_id").alias("missing_value")
    )
    return c.unionByName(p)


def conform_types(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Every stored text value longer than its declared limit."""
    return reduce(
        DataFrame.unionByName,
        [
            too_long_values(customers, "customers", TEXT_LIMITS["customers"]),
            too_long_values(products, "products", TEXT_LIMITS["products"]),
            too_long_values(orders, "orders", TEXT_LIMITS["orders"]),
        ],
    )


def category_rotation_check(products: DataFrame) -> DataFrame:
    assigned = cyclic_category(F.col("id"))
    return products.select(
        "id",
        assigned.alias("assigned_category"),
        F.col("category").alias("stored_category"),
        F.coalesce(assigned == F.col("category"), F.lit(False)).alias("matches"),
    )


def category_spelling_variants(products: DataFrame) -> DataFrame:
    """Per stored category text: the rotation category it stands for once case, spacing and
    accents are folded away (null when it matches none), whether it is stored exactly that
    way, and how many products carry it."""
    canon = F.create_map(*[x for c in CATEGORY_ROTATION for x in (F.lit(folded(c)), F.lit(c))])
    per = products.groupBy(F.col("category").alias("stored_category")).agg(F.count(F.lit(1)).alias("products"))
    canonical = canon[folded_key(F.col("stored_category"))]
    return per.select(
        "stored_category",
        canonical.alias("canonical_category"),
        F.coalesce(canonical == F.col("stored_category"), F.lit(False)).alias("exact"),
        "products",
    )


def shop_quality_report(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Violations per table and rule, zero counts included (11 rows)."""

    def per_table(df: DataFrame, name: str) -> DataFrame:
        limits = TEXT_LIMITS[name]
        counts = df.agg(
            F.count_if(F.col("id").isNull()).alias("null_id"),
            F.count_if(any_too_long(limits)).alias("too_long"),
        )
        per_id = df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        repeated = per_id.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_id"))
        # One pass per table for the two row-level rules, unpivoted into rule rows.
        row_rules = counts.unpivot([], ["null_id", "too_long"], "rule", "violations")
        return row_rules.unionByName(
            repeated.select(F.lit("repeated_id").alias("rule"), F.col("repeated_id").alias("violations"))
        ).select(F.lit(name).alias("table_name"), "rule", "violations")

    def missing(fk: str, parent: DataFrame, rule: str) -> DataFrame:
        return missing_references(orders, fk, parent).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("orders").alias("table_name"), F.lit(rule).alias("rule"), "violations"
        )

    return reduce(
        DataFrame.unionByName,
        [
            per_table(customers, "customers"),
            per_table(products, "products"),
            per_table(orders, "orders"),
            missing("customer_id", customers, "missing_customer"),
            missing("product_id", products, "missing_product"),
        ],
    )


def quarantine_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order row with a quarantine reason, null for clean rows.

    Identical rows are folded into one row and a count (a partial aggregate); the first copy
    keeps its checks and the other copies come back as duplicate_row. An id shared by
    distinct rows is conflicting_id; then missing parents; then an over-long status.
    """
    cols = orders.columns
    shared_dir(orders.sparkSession)
    # Written once to the checkpoint folder: both the conflict check and the labelling read
    # it, so the orders are scanned and aggregated a single time.
    distinct_rows = orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies")).checkpoint()
    conflicting = (
        distinct_rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("__versions"))
        .where(F.col("__versions") > 1)
        .select("id", F.lit(True).alias("__conflict"))
    )
    cust = customers.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id")).distinct()
    cust = cust.withColumn("__has_customer", F.lit(True))
    prod = products.where(F.col("id").isNotNull()).select(F.col("id").alias("product_id")).distinct()
    prod = prod.withColumn("__has_product", F.lit(True))
    checked = (
        distinct_rows.join(conflicting, "id", "left")
        .join(cust, "customer_id", "left")
        .join(prod, "product_id", "left")
    )
    reason = (
        F.when(F.col("__conflict").isNotNull(), F.lit("conflicting_id"))
        .when(F.col("customer_id").isNotNull() & F.col("__has_customer").isNull(), F.lit("missing_customer"))
        .when(F.col("product_id").isNotNull() & F.col("__has_product").isNull(), F.lit("missing_product"))
        .when(code_points(F.col("status")) > TEXT_LIMITS["orders"]["status"], F.lit("too_long"))
    )
    first = checked.select(*cols, reason.alias("reason"))
    repeats = expand_copies(checked.where(F.col("__copies") > 1), cols, F.col("__copies") - 1)
    return first.unionByName(repeats.withColumn("reason", F.lit("duplicate_row")))


def expand_copies(df: DataFrame, cols: list[str], copies, chunk: int = 10000) -> DataFrame:
    """Each row of ``df`` repeated ``copies`` times, spread over tasks.

    A row standing for many identical input rows is first cut into chunks of at most
    ``chunk`` copies, the chunks are rebalanced across tasks, and only then expanded, so one
    heavily repeated row does not produce all of its copies in one task.
    """
    n = copies.cast("long")
    chunks = df.select(*cols, n.alias("__n")).select(
        *cols, "__n", F.explode(F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / chunk))).alias("__c")
    )
    sized = chunks.select(
        *cols, F.least(F.lit(chunk), F.col("__n") - F.col("__c") * chunk).cast("int").alias("__k")
    ).hint("rebalance")
    return sized.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("__k"))).alias("__one")).drop("__one")


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """Distinct customer rows, flagging ids that still have two or more versions.

    The distinct rows are written once to the checkpoint folder and read by both the
    version count and the flagging join.
    """
    shared_dir(customers.sparkSession)
    distinct_rows = customers.distinct().checkpoint()
    versions = (
        distinct_rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg((F.count(F.lit(1)) > 1).alias("conflict"))
    )
    return distinct_rows.join(versions, "id", "left").select(
        "id", "name", "email", F.coalesce(F.col("conflict"), F.lit(False)).alias("conflict")
    )


def customer_namesakes(customers: DataFrame) -> DataFrame:
    """Normalised names held by two or more distinct customer ids."""
    keyed = customers.where(F.col("name").isNotNull()).select(
        "id", "name", name_key(F.col("name")).alias("name_key")
    )
    return (
        keyed.groupBy("name_key")
        .agg(F.countDistinct("id").alias("id_count"), F.countDistinct("name").alias("spellings"))
        .where(F.col("id_count") >= 2)
    )


def approx_distinct_customers_by_category(orders: DataFrame, products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Joined orders per category and a HyperLogLog++ estimate of distinct customer ids."""
    p = products.select(F.col("id").alias("product_id"), "category")
    joined = orders.where(F.col("product_id").isNotNull()).join(p, "product_id")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
    )


def approx_order_total_quantiles(orders: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-null order totals per category.

    ``percentile_approx`` keeps a bounded summary per group (rank error about n / accuracy)
    and returns values that occur in the data.
    """
    p = products.select(F.col("id").alias("product_id"), "category")
    joined = orders.where(F.col("total").isNotNull()).join(p, "product_id")
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "category", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ---- queries over a folder of tables ---------------------------------------------------


def _shop(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    return (
        read_table(spark, tables_dir, "customers"),
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "shop_orders"),
    )


def primary_key_check_query(spark, tables_dir):
    customers, products, orders = _shop(spark, tables_dir)
    coins = read_table(spark, tables_dir, "coin_listings")
    return primary_key_check(
        {"customers": customers, "products": products, "orders": orders, "coin_listings": coins}
    )


def foreign_key_check_query(spark, tables_dir):
    customers, products, orders = _shop(spark, tables_dir)
    return foreign_key_check(orders, customers, products)


def conform_types_query(spark, tables_dir):
    customers, products, orders = _shop(spark, tables_dir)
    return conform_types(customers, products, orders)


def cyclic_category_query(spark, tables_dir):
    _, products, _ = _shop(spark, tables_dir)
    return category_rotation_check(products)


def category_spelling_variants_query(spark, tables_dir):
    _, products, _ = _shop(spark, tables_dir)
    return category_spelling_variants(products)


def shop_quality_report_query(spark, tables_dir):
    customers, products, orders = _shop(spark, tables_dir)
    return shop_quality_report(customers, products, orders)


def quarantine_shop_orders_query(spark, tables_dir):
    customers, products, orders = _shop(spark, tables_dir)
    return quarantine_orders(orders, customers, products)


def dedupe_customers_query(spark, tables_dir):
    customers, _, _ = _shop(spark, tables_dir)
    return dedupe_customers(customers)


def customer_namesakes_query(spark, tables_dir):
    customers, _, _ = _shop(spark, tables_dir)
    return customer_namesakes(customers)


def approx_distinct_customers_by_category_query(spark, tables_dir):
    _, products, orders = _shop(spark, tables_dir)
    return approx_distinct_customers_by_category(orders, products)


def approx_order_total_quantiles_query(spark, tables_dir):
    _, products, orders = _shop(spark, tables_dir)
    return approx_order_total_quantiles(orders, products)


# ---- the same computations in plain SQL over the source tables -------------------------

PRIMARY_KEY_CHECK_SQL = """
SELECT 'customers' AS table_name, id, COUNT(*) AS row_count FROM customers GROUP BY id
  HAVING id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'products', id, COUNT(*) FROM products GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'orders', id, COUNT(*) FROM shop_orders GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'coin_listings', id, COUNT(*) FROM coin_listings GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
"""

FOREIGN_KEY_CHECK_SQL = """
SELECT id, 'customer_id' AS fk_column, customer_id AS missing_value FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
UNION ALL
SELECT id, 'product_id', product_id FROM shop_orders
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
"""

CONFORM_TYPES_SQL = """
SELECT 'customers' AS table_name, id, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length
  FROM customers WHERE length(name) > 100
UNION ALL SELECT 'customers', id, 'email', CAST(length(email) AS INTEGER) FROM customers WHERE length(email) > 100
UNION ALL SELECT 'products', id, 'name', CAST(length(name) AS INTEGER) FROM products WHERE length(name) > 100
UNION ALL SELECT 'products', id, 'category', CAST(length(category) AS INTEGER) FROM products WHERE length(category) > 50
UNION ALL SELECT 'orders', id, 'status', CAST(length(status) AS INTEGER) FROM shop_orders WHERE length(status) > 20
"""

CYCLIC_CATEGORY_SQL = """
SELECT id, (['Eletrônicos', 'Informática', 'Celulares', 'Acessórios'])[CAST(((id - 1) % 4 + 4) % 4 + 1 AS INTEGER)]
         AS assigned_category,
       category AS stored_category,
       COALESCE((['Eletrônicos', 'Informática', 'Celulares', 'Acessórios'])[CAST(((id - 1) % 4 + 4) % 4 + 1 AS INTEGER)]
                = category, false) AS matches
FROM products
"""

SHOP_QUALITY_REPORT_SQL = """
WITH rep_c AS (SELECT id FROM customers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1),
rep_p AS (SELECT id FROM products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1),
rep_o AS (SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
SELECT 'customers' AS table_name, 'null_id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM customers
UNION ALL SELECT 'customers', 'repeated_id', COUNT(*) FROM customers WHERE id IN (SELECT id FROM rep_c)
UNION ALL SELECT 'customers', 'too_long', COUNT(*) FILTER (WHERE length(name) > 100 OR length(email) > 100) FROM customers
UNION ALL SELECT 'products', 'null_id', COUNT(*) FILTER (WHERE id IS NULL) FROM products
UNION ALL SELECT 'products', 'repeated_id', COUNT(*) FROM products WHERE id IN (SELECT id FROM rep_p)
UNION ALL SELECT 'products', 'too_long', COUNT(*) FILTER (WHERE length(name) > 100 OR length(category) > 50) FROM products
UNION ALL SELECT 'orders', 'null_id', COUNT(*) FILTER (WHERE id IS NULL) FROM shop_orders
UNION ALL SELECT 'orders', 'repeated_id', COUNT(*) FROM shop_orders WHERE id IN (SELECT id FROM rep_o)
UNION ALL SELECT 'orders', 'too_long', COUNT(*) FILTER (WHERE length(status) > 20) FROM shop_orders
UNION ALL SELECT 'orders', 'missing_customer', COUNT(*) FROM shop_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
UNION ALL SELECT 'orders', 'missing_product', COUNT(*) FROM shop_orders
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
"""

QUARANTINE_SHOP_ORDERS_SQL = """
WITH numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id, customer_id, product_id, quantity, total, status) AS copy
  FROM shop_orders),
conflicting AS (
  SELECT id FROM (SELECT DISTINCT * FROM shop_orders) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
SELECT id, customer_id, product_id, quantity, total, status,
  CASE WHEN copy > 1 THEN 'duplicate_row'
       WHEN id IN (SELECT id FROM conflicting) THEN 'conflicting_id'
       WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
         THEN 'missing_customer'
       WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
         THEN 'missing_product'
       WHEN length(status) > 20 THEN 'too_long' END AS reason
FROM numbered
"""

DEDUPE_CUSTOMERS_SQL = """
WITH d AS (SELECT DISTINCT id, name, email FROM customers),
v AS (SELECT id, COUNT(*) AS n FROM d WHERE id IS NOT NULL GROUP BY id)
SELECT d.id, d.name, d.email, COALESCE(v.n > 1, false) AS conflict FROM d LEFT JOIN v ON d.id = v.id
"""

CUSTOMER_NAMESAKES_SQL = """
WITH k AS (SELECT id, name,
             lower(regexp_replace(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'), '^ | $', '', 'g')) AS name_key
           FROM customers WHERE name IS NOT NULL)
SELECT name_key, COUNT(DISTINCT id) AS id_count, COUNT(DISTINCT name) AS spellings
FROM k GROUP BY name_key HAVING COUNT(DISTINCT id) >= 2
"""

CATEGORY_SPELLING_VARIANTS_SQL = """
WITH canon(category, k) AS (
  SELECT c, lower(regexp_replace(regexp_replace(strip_accents(c), '\\s+', ' ', 'g'), '^ | $', '', 'g'))
  FROM (VALUES ('Eletrônicos'), ('Informática'), ('Celulares'), ('Acessórios')) v(c)),
per AS (SELECT category AS stored_category, COUNT(*) AS products FROM products GROUP BY category)
SELECT per.stored_category, canon.category AS canonical_category,
       COALESCE(canon.category = per.stored_category, false) AS exact, per.products
FROM per LEFT JOIN canon
  ON canon.k = lower(regexp_replace(regexp_replace(strip_accents(per.stored_category), '\\s+', ' ', 'g'), '^ | $', '', 'g'))
"""
