"""Shop sales reports over orders, customers and products.

Every report pre-aggregates orders on the join key (customer or product id) before joining the
dimension, so the shuffle carries one row per key and map task rather than every order, and
a skewed key (a repeat buyer, a best-selling product) is folded map-side. Money is summed as
exact decimals and converted to double only at the end, so results do not depend on row
order. Reports group by the stored text: namesakes and odd spellings are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.operators.joins import order_facts_by, orders_with_customers, orders_with_products
from laketrail.operators.positions import with_group_rank, with_positions
from laketrail.session import use_utc
from laketrail.sources.tables import read_table


def _shop(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    return (
        read_table(spark, tables_dir, "shop_orders"),
        read_table(spark, tables_dir, "customers"),
        read_table(spark, tables_dir, "products"),
    )


def _money(c):
    return c.cast("double")


def by_customer_name(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer name: exact sum and count of non-null totals and the order count."""
    facts = order_facts_by(orders, "customer_id")
    joined = facts.join(
        customers.select(F.col("id").alias("customer_id"), "name"), "customer_id"
    )
    return joined.groupBy("name").agg(
        F.sum("sum_total").alias("sum_total"),
        F.sum("n_totals").alias("n_totals"),
        F.sum("n_ids").alias("n_ids"),
    )


def by_category(orders: DataFrame, products: DataFrame, *extra_keys: str) -> DataFrame:
    """Per category (and extra order keys): exact revenue, units and order count."""
    facts = order_facts_by(orders, "product_id", *extra_keys)
    joined = facts.join(
        products.select(F.col("id").alias("product_id"), "category"), "product_id"
    )
    return joined.groupBy("category", *extra_keys).agg(
        F.sum("sum_total").alias("sum_total"),
        F.sum("sum_quantity").alias("sum_quantity"),
        F.sum("n_orders").alias("n_orders"),
    )


def sales_by_customer(orders: DataFrame, customers: DataFrame, per_name: DataFrame | None = None) -> DataFrame:
    """Revenue per customer name, largest first (``per_name``: a reusable name aggregate)."""
    return (
        (per_name if per_name is not None else by_customer_name(orders, customers))
        .select("name", _money(F.col("sum_total")).alias("total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc("name"))
    )


def orders_by_customer(orders: DataFrame, customers: DataFrame, per_name: DataFrame | None = None) -> DataFrame:
    """Number of orders per customer name, most first."""
    return (
        (per_name if per_name is not None else by_customer_name(orders, customers))
        .select("name", F.col("n_ids").cast("long").alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.asc("name"))
    )


def avg_order_by_customer(orders: DataFrame, customers: DataFrame, per_name: DataFrame | None = None) -> DataFrame:
    """Mean order value per customer name: exact sum of non-null totals over their count."""
    return (
        (per_name if per_name is not None else by_customer_name(orders, customers))
        .select(
            "name",
            F.when(
                F.col("n_totals") > 0, _money(F.col("sum_total")) / F.col("n_totals")
            ).alias("avg_order_total"),
        )
        .orderBy(F.desc_nulls_last("avg_order_total"), F.asc("name"))
    )


def sales_by_category(orders: DataFrame, products: DataFrame, per_category: DataFrame | None = None) -> DataFrame:
    """Revenue per product category, largest first (``per_category``: a reusable aggregate)."""
    return (
        (per_category if per_category is not None else by_category(orders, products))
        .select("category", _money(F.col("sum_total")).alias("total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc("category"))
    )


def quantity_by_category(orders: DataFrame, products: DataFrame, per_category: DataFrame | None = None) -> DataFrame:
    """Units sold per product category, most first."""
    return (
        (per_category if per_category is not None else by_category(orders, products))
        .select("category", F.col("sum_quantity").cast("long").alias("total_quantity"))
        .orderBy(F.desc_nulls_last("total_quantity"), F.asc("category"))
    )


def revenue_by_category_and_status(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, orders and units per (category, status) pair present."""
    return by_category(orders, products, "status").select(
        "category",
        "status",
        F.col("n_orders").cast("long").alias("orders"),
        F.col("sum_quantity").cast("long").alias("units"),
        _money(F.col("sum_total")).alias("revenue"),
    )


def revenue_subtotals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``revenue_by_category_and_status`` with subtotals per category, per status and overall.

    ``level`` names what a row stands for (category_status, category, status or total), so a stored
    null stays apart from a column that is added up. Orders are read and joined once: the subtotals
    add up the pairs, of which there are few. The total row is there even without orders.
    """
    pairs = by_category(orders, products, "status")
    sums = [F.sum(c).alias(c) for c in ("n_orders", "sum_quantity", "sum_total")]
    by_level = pairs.groupingSets([[F.col("category"), F.col("status")], [F.col("category")], [F.col("status")]], "category", "status").agg(
        F.grouping_id().alias("added_up"), *sums
    )
    total = pairs.agg(*sums).select(
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("status"), F.lit(3).cast("long").alias("added_up"),
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"), "sum_quantity", "sum_total",
    )
    levels = F.array(*map(F.lit, ["category_status", "category", "status", "total"]))
    return by_level.unionByName(total).select(
        levels[F.col("added_up").cast("int")].alias("level"), "category", "status",
        F.col("n_orders").cast("long").alias("orders"), F.col("sum_quantity").cast("long").alias("units"),
        _money(F.col("sum_total")).alias("revenue"),
    )


def category_revenue_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and its share of the revenue of all matched orders.

    The grand total is a scalar subquery over the per-category rows, so no row is joined to
    every other and nothing returns to the driver.
    """
    per_category = by_category(orders, products).select("category", "sum_total")
    grand = per_category.agg(F.sum("sum_total")).scalar()
    return per_category.select(
        "category",
        _money(F.col("sum_total")).alias("revenue"),
        F.when(grand != 0, _money(F.col("sum_total")) / _money(grand)).alias("share"),
    )


def _product_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    facts = order_facts_by(orders, "product_id")
    return facts.join(
        products.select(F.col("id").alias("product_id"), "category"), "product_id"
    ).select(
        "product_id",
        "category",
        F.col("n_orders").cast("long").alias("orders"),
        F.coalesce(F.col("sum_quantity"), F.lit(0)).cast("long").alias("units"),
        _money(F.col("sum_total")).alias("revenue_double"),
        F.col("sum_total"),
    )


def product_sales_ranking(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: orders, units, revenue and rank by revenue inside its category.

    Orders are folded per product first; the rank inside a category is computed over range
    partitions of (category, revenue), so a large category is spread over many tasks. The
    exact decimal revenue decides ties.
    """
    per_product = _product_revenue(orders, products)
    ranked = with_group_rank(per_product, "category", "sum_total", name="category_rank")
    return ranked.select(
        "product_id",
        "category",
        "orders",
        "units",
        F.col("revenue_double").alias("revenue"),
        F.col("category_rank").cast("int").alias("category_rank"),
    )


def top_products_per_category(orders: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products by revenue in each category (ties by product id).

    A ``row_number() <= k`` filter lets Spark keep only k rows per category in each task
    before the shuffle (window group limit).
    """
    per_product = _product_revenue(orders, products)
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("sum_total"), F.asc("product_id"))
    return (
        per_product.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("category", "position", "product_id", F.col("revenue_double").alias("revenue"))
    )


def sales_by_customer_id(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and order count per existing customer id, so namesakes stay apart.

    A semi join keeps ids present at least once in customers without multiplying orders
    for an id exported twice.
    """
    facts = order_facts_by(orders, "customer_id")
    known = customers.select(F.col("id").alias("customer_id")).where(F.col("customer_id").isNotNull())
    return (
        facts.join(known, "customer_id", "left_semi")
        .select(
            "customer_id",
            F.col("n_orders").cast("long").alias("orders"),
            _money(F.col("sum_total")).alias("total_sales"),
        )
        .orderBy(F.desc_nulls_last("total_sales"), F.asc("customer_id"))
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per ordering customer id (known or not): orders, products, spend, mean, largest, approved."""
    return orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("product_id").alias("products"),
        _money(F.sum("total")).alias("total_spent"),
        F.when(F.count("total") > 0, _money(F.sum("total")) / F.count("total")).alias("avg_total"),
        F.max("total").alias("max_total"),
        F.count_if(F.col("status") == "APPROVED").alias("approved"),
    )


def order_total_audit(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose stored total differs from quantity times the current catalogue price."""
    p = products.select(F.col("id").alias("__pid"), "price")
    joined = orders.join(p, orders["product_id"] == p["__pid"], "inner").where(
        F.col("quantity").isNotNull() & F.col("total").isNotNull() & F.col("price").isNotNull()
    )
    expected = (F.col("quantity") * F.col("price")).try_cast("decimal(10,2)")
    return (
        joined.withColumn("expected_total", expected)
        .where(F.col("total") != F.col("expected_total"))
        .select(
            "id",
            "product_id",
            "quantity",
            "total",
            "expected_total",
            (F.col("total") - F.col("expected_total")).cast("decimal(11,2)").alias("difference"),
        )
    )


def price_orders_from_catalog(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Look up each order's unit price in the catalogue (one left join, no per-row lookup)."""
    p = products.select(F.col("id").alias("__pid"), F.col("price").alias("unit_price"))
    joined = orders.join(p, orders["product_id"] == p["__pid"], "left")
    return joined.select(
        "id",
        "product_id",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).try_cast("decimal(10,2)").alias("priced_total"),
        F.col("__pid").isNotNull().alias("found"),
    )


def order_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity times the catalogue unit price of each order with a known product, as an
    exact two-place amount (an integer times a two-place decimal needs no rounding)."""
    p = products.select(F.col("id").alias("__pid"), F.col("price").alias("unit_price"))
    joined = orders.join(p, orders["product_id"] == p["__pid"], "inner")
    return joined.select(
        "id",
        "product_id",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).try_cast("decimal(10,2)").alias("order_total"),
    )


def sort_by_measure(df: DataFrame, measure: str, tie_columns: list[str]) -> DataFrame:
    """Every row once, ranked by ``measure`` descending (nulls last), ties by the other columns.

    The rank is a global position computed without a single-task window. The rows come back in
    that order: they are sorted across partitions once, and numbering them keeps their places.
    """
    order = [F.desc_nulls_last(measure)] + [F.asc_nulls_last(c) for c in tie_columns]
    ranked = with_positions(df, order, name="rank")
    return ranked.select("rank", *df.columns)


def _basket_halves(bought: DataFrame, part_size: int) -> tuple[DataFrame, DataFrame]:
    """Two copies of ``bought`` (customer_id, product_id) that meet on customer_id, i and j.

    A customer's products are cut in parts of about ``part_size``. Every two parts i <= j meet
    under a key of their own, so the pairs of a very large basket spread over many tasks.
    """
    large = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts")).where("parts > 1")
    cut = bought.join(large, "customer_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    cut = cut.withColumn("part", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"))
    left = cut.select("customer_id", "product_id", F.col("part").alias("i"), F.explode(F.expr("sequence(part, parts - 1)")).alias("j"))
    right = cut.select(
        "customer_id", F.col("product_id").alias("other_product_id"), F.explode(F.expr("sequence(0, part)")).alias("i"), F.col("part").alias("j")
    )
    return left, right


def products_bought_together(orders: DataFrame, k: int = 10, part_size: int = 1000) -> DataFrame:
    """For each product the ``k`` others whose buyers overlap most with its own.

    Similarity is the number of customers who bought both over those who bought either. Each
    customer counts once per product, so pairs are only formed between a customer's distinct
    products, once per pair, and folded to one count per pair before the shuffle. Baskets of more
    than ``part_size`` products are paired part by part.
    """
    bought = orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    bought = bought.select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    left, right = _basket_halves(bought, part_size)
    pairs = (
        left.join(right, ["customer_id", "i", "j"])
        .where("i < j or product_id < other_product_id")
        .groupBy(
            F.least("product_id", "other_product_id").alias("product_id"),
            F.greatest("product_id", "other_product_id").alias("other_product_id"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    either = F.col("buyers") + F.col("other_buyers") - F.col("customers")
    scored = (
        pairs.join(buyers, "product_id")
        .join(buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers")), "other_product_id")
        .select("product_id", "other_product_id", "customers", (F.col("customers") / either).alias("similarity"))
    )
    both_ways = scored.unionByName(
        scored.select(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "customers", "similarity")
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    ranked = both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "other_product_id", "customers", "similarity")


# ---- queries over a folder of tables ---------------------------------------------------


def sales_by_customer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, customers, _ = _shop(spark, tables_dir)
    return sales_by_customer(orders, customers)


def sales_by_category_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return sales_by_category(orders, products)


def orders_by_customer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, customers, _ = _shop(spark, tables_dir)
    return orders_by_customer(orders, customers)


def avg_order_by_customer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, customers, _ = _shop(spark, tables_dir)
    return avg_order_by_customer(orders, customers)


def quantity_by_category_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return quantity_by_category(orders, products)


def orders_with_customers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, customers, _ = _shop(spark, tables_dir)
    return orders_with_customers(orders, customers)


def orders_with_products_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return orders_with_products(orders, products)


def sort_orders_by_total_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, _ = _shop(spark, tables_dir)
    return sort_by_measure(orders, "total", ["id", "customer_id", "product_id", "quantity", "status"])


def sales_by_customer_id_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, customers, _ = _shop(spark, tables_dir)
    return sales_by_customer_id(orders, customers)


def revenue_by_category_and_status_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return revenue_by_category_and_status(orders, products)


def revenue_subtotals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return revenue_subtotals(orders, products)


def product_sales_ranking_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return product_sales_ranking(orders, products)


def top_products_per_category_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return top_products_per_category(orders, products)


def order_total_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return order_total_audit(orders, products)


def category_revenue_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return category_revenue_share(orders, products)


def customer_order_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, _ = _shop(spark, tables_dir)
    return customer_order_summary(orders)


def order_total_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return order_totals(orders, products)


def price_orders_from_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, products = _shop(spark, tables_dir)
    return price_orders_from_catalog(orders, products)


def products_bought_together_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(_shop(spark, tables_dir)[0])


# ---- the same reports in plain SQL over the source tables (used to check the plans) --------

SALES_BY_CUSTOMER_SQL = """
SELECT c.name, CAST(SUM(o.total) AS DOUBLE) AS total_sales
FROM shop_orders o JOIN customers c ON o.customer_id = c.id
GROUP BY c.name
"""

SALES_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(o.total) AS DOUBLE) AS total_sales
FROM shop_orders o JOIN products p ON o.product_id = p.id
GROUP BY p.category
"""

ORDERS_BY_CUSTOMER_SQL = """
SELECT c.name, CAST(COUNT(o.id) AS BIGINT) AS total_orders
FROM shop_orders o JOIN customers c ON o.customer_id = c.id
GROUP BY c.name
"""

AVG_ORDER_BY_CUSTOMER_SQL = """
SELECT c.name, CAST(SUM(o.total) AS DOUBLE) / NULLIF(COUNT(o.total), 0) AS avg_order_total
FROM shop_orders o JOIN customers c ON o.customer_id = c.id
GROUP BY c.name
"""

QUANTITY_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
FROM shop_orders o JOIN products p ON o.product_id = p.id
GROUP BY p.category
"""

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.id, o.customer_id, o.product_id, o.quantity, o.total, o.status,
       c.name AS customer_name, c.email AS customer_email
FROM shop_orders o JOIN customers c ON o.customer_id = c.id
"""

ORDERS_WITH_PRODUCTS_SQL = """
SELECT o.id, o.customer_id, o.product_id, o.quantity, o.total, o.status,
       p.name AS product_name, p.category, p.price
FROM shop_orders o JOIN products p ON o.product_id = p.id
"""

SORT_ORDERS_BY_TOTAL_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, id ASC NULLS LAST,
         customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST,
         status ASC NULLS LAST) AS BIGINT) AS rank,
       id, customer_id, product_id, quantity, total, status
FROM shop_orders
"""

SALES_BY_CUSTOMER_ID_SQL = """
SELECT o.customer_id, COUNT(*) AS orders, CAST(SUM(o.total) AS DOUBLE) AS total_sales
FROM shop_orders o
WHERE o.customer_id IN (SELECT id FROM customers WHERE id IS NOT NULL)
GROUP BY o.customer_id
"""

REVENUE_BY_CATEGORY_AND_STATUS_SQL = """
SELECT p.category, o.status, COUNT(*) AS orders, CAST(SUM(o.quantity) AS BIGINT) AS units,
       CAST(SUM(o.total) AS DOUBLE) AS revenue
FROM shop_orders o JOIN products p ON o.product_id = p.id
GROUP BY p.category, o.status
"""

PRODUCT_SALES_RANKING_SQL = """
WITH per_product AS (
  SELECT o.product_id, p.category, COUNT(*) AS orders,
         CAST(COALESCE(SUM(o.quantity), 0) AS BIGINT) AS units, SUM(o.total) AS revenue
  FROM shop_orders o JOIN products p ON o.product_id = p.id
  GROUP BY o.product_id, p.category)
SELECT product_id, category, orders, units, CAST(revenue AS DOUBLE) AS revenue,
       CAST(RANK() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER)
         AS category_rank
FROM per_product
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH per_product AS (
  SELECT o.product_id, p.category, SUM(o.total) AS revenue
  FROM shop_orders o JOIN products p ON o.product_id = p.id
  GROUP BY o.product_id, p.category),
ranked AS (
  SELECT category, product_id, revenue,
         ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST,
                            product_id ASC) AS position
  FROM per_product)
SELECT category, CAST(position AS INTEGER) AS position, product_id,
       CAST(revenue AS DOUBLE) AS revenue
FROM ranked WHERE position <= 3
"""

ORDER_TOTAL_AUDIT_SQL = """
SELECT o.id, o.product_id, o.quantity, o.total,
       CAST(o.quantity * p.price AS DECIMAL(10,2)) AS expected_total,
       CAST(o.total - CAST(o.quantity * p.price AS DECIMAL(10,2)) AS DECIMAL(11,2)) AS difference
FROM shop_orders o JOIN products p ON o.product_id = p.id
WHERE o.quantity IS NOT NULL AND o.total IS NOT NULL AND p.price IS NOT NULL
  AND o.total <> CAST(o.quantity * p.price AS DECIMAL(10,2))
"""

CATEGORY_REVENUE_SHARE_SQL = """
WITH per_category AS (
  SELECT p.category, SUM(o.total) AS revenue
  FROM shop_orders o JOIN products p ON o.product_id = p.id
  GROUP BY p.category)
SELECT category, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER () AS DOUBLE), 0) AS share
FROM per_category
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, COUNT(*) AS orders, COUNT(DISTINCT product_id) AS products,
       CAST(SUM(total) AS DOUBLE) AS total_spent,
       CAST(SUM(total) AS DOUBLE) / NULLIF(COUNT(total), 0) AS avg_total,
       MAX(total) AS max_total,
       COUNT(*) FILTER (WHERE status = 'APPROVED') AS approved
FROM shop_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

PRICE_ORDERS_FROM_CATALOG_SQL = """
SELECT o.id, o.product_id, o.quantity, p.price AS unit_price,
       CAST(o.quantity * p.price AS DECIMAL(10,2)) AS priced_total,
       p.id IS NOT NULL AS found
FROM shop_orders o LEFT JOIN products p ON o.product_id = p.id
"""

ORDER_TOTAL_SQL = """
SELECT o.id, o.product_id, o.quantity, p.price AS unit_price,
       CAST(o.quantity * p.price AS DECIMAL(10,2)) AS order_total
FROM shop_orders o JOIN products p ON o.product_id = p.id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id AS c, product_id AS p FROM shop_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
     n AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
     x AS (SELECT a.p AS product_id, o.p AS other_product_id, COUNT(*) AS customers
           FROM b a JOIN b o ON a.c = o.c AND a.p <> o.p GROUP BY ALL),
     s AS (SELECT x.*, customers / (na.n + nb.n - customers) AS similarity
           FROM x JOIN n na ON na.p = product_id JOIN n nb ON nb.p = other_product_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS INTEGER) AS rank,
       other_product_id, customers, similarity
FROM s QUALIFY rank <= 10
"""

REVENUE_SUBTOTALS_SQL = """
SELECT ['category_status', 'category', 'status', 'total'][GROUPING(p.category, o.status) + 1] AS level, p.category, o.status,
       COUNT(*) AS orders, CAST(SUM(o.quantity) AS BIGINT) AS units, CAST(SUM(o.total) AS DOUBLE) AS revenue
FROM shop_orders o JOIN products p ON o.product_id = p.id
GROUP BY GROUPING SETS ((p.category, o.status), (p.category), (o.status), ())
"""
