"""Product analyses against the product catalog.

The catalog is one row per product and does not grow with sales.  Joins with
it are left to the planner: Spark broadcasts it when its estimated size is
under the broadcast threshold (and adaptive execution re-checks the real
size), and falls back to a sort-merge join otherwise.  Sales are
pre-aggregated per product before any join where the analysis allows it, so
the join sees one row per product rather than one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.calendar import sale_date
from salescope.operators.measures import revenue, transactions, units_sold
from salescope.operators.ranking import top_k_per_group
from salescope.plans.ingest import with_clean_sales


def _unique_with_null(col: str):
    return (F.count_distinct(col) + F.coalesce(F.max(F.col(col).isNull().cast("bigint")), F.lit(0))).cast("bigint")


def product_performance(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units, revenue, buyers and the catalog category per product sold."""
    per_product = sales.groupBy("product_id").agg(
        transactions(), units_sold(), revenue(), _unique_with_null("customer_id").alias("customers")
    )
    cat = catalog.select("product_id", F.col("category").alias("catalog_category"))
    return per_product.join(cat, "product_id", "left").select(
        "product_id", "catalog_category", "transactions", "units_sold", "revenue", "customers"
    )


def top_products_per_category(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue within each sale category."""
    per_pair = sales.groupBy("category", "product_id").agg(revenue(), units_sold())
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    ranked = top_k_per_group(per_pair, ["category"], order, k)
    return ranked.select("category", "rank", "product_id", "revenue", "units_sold")


def unsold_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog products with no clean sale at all."""
    sold = sales.select("product_id").distinct()
    return catalog.join(sold, "product_id", "left_anti").select(
        "product_id", "category", "list_price", "launched_on", "discontinued_on"
    )


def list_price_deviation(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog category: how far realised unit prices sit from list prices.

    A sale's deviation depends only on its product and unit price, so sales
    are first counted per (product, unit price) with partial aggregation; a
    best-selling product then reaches the join as a few rows, not all its
    sales.  The deviation is an exact decimal quotient, so the mean does not
    depend on the order the sales are added in.
    """
    priced = (
        sales.where(F.col("unit_price").isNotNull())
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cat = catalog.select("product_id", "category", "list_price")
    joined = priced.join(cat, "product_id")
    # decimal(26,14) times a count below 10^12 fits decimal(38,14) exactly.
    deviation = ((F.col("unit_price") - F.col("list_price")) * F.lit(100) / F.col("list_price")).cast(
        "decimal(26,14)"
    )
    per_category = joined.groupBy("category").agg(
        F.sum("_n").cast("bigint").alias("sales"),
        F.sum(deviation * F.col("_n").cast("decimal(12,0)")).alias("_dev"),
        F.sum(F.when(F.col("unit_price") < F.col("list_price"), F.col("_n")).otherwise(0)).cast("bigint").alias(
            "below_list"
        ),
        F.sum(F.when(F.col("unit_price") > F.col("list_price"), F.col("_n")).otherwise(0)).cast("bigint").alias(
            "above_list"
        ),
    )
    return per_category.select(
        "category",
        "sales",
        F.try_divide(F.col("_dev").cast("double"), F.col("sales")).alias("mean_deviation_pct"),
        "below_list",
        "above_list",
    )


def category_mismatch(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales whose recorded category differs from the catalog's, per pair."""
    per_product = (
        sales.where(F.col("category").isNotNull())
        .groupBy("product_id", F.col("category").alias("sale_category"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cat = catalog.where(F.col("category").isNotNull()).select(
        "product_id", F.col("category").alias("catalog_category")
    )
    joined = per_product.join(cat, "product_id").where(F.col("sale_category") != F.col("catalog_category"))
    return joined.groupBy("sale_category", "catalog_category").agg(
        F.sum("_n").cast("bigint").alias("sales"), F.count(F.lit(1)).alias("products")
    )


def category_affinity_pairs(sales: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Categories bought together by one customer on one day: support,
    confidence and lift for each ordered pair seen in ``min_baskets`` baskets.

    Each basket is reduced to its sorted set of categories and baskets are
    counted per distinct set first.  Pairs are expanded from that small table
    of distinct sets, never from the baskets themselves.
    """
    rows = sales.where(F.col("customer_id").isNotNull() & F.col("category").isNotNull())
    baskets = rows.groupBy("customer_id", sale_date("transaction_time").alias("d")).agg(
        F.array_sort(F.collect_set("category")).alias("items")
    )
    itemsets = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    total = itemsets.select(F.sum("n")).scalar()
    singles = itemsets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(
        F.sum("n").alias("baskets")
    )
    pairs = (
        itemsets.select(F.explode("items").alias("antecedent"), "items", "n")
        .select("antecedent", F.explode("items").alias("consequent"), "n")
        .where(F.col("antecedent") != F.col("consequent"))
        .groupBy("antecedent", "consequent")
        .agg(F.sum("n").cast("bigint").alias("together"))
        .where(F.col("together") >= min_baskets)
    )
    ant = singles.select(F.col("item").alias("antecedent"), F.col("baskets").alias("_ant"))
    con = singles.select(F.col("item").alias("consequent"), F.col("baskets").alias("_con"))
    scored = pairs.join(ant, "antecedent").join(con, "consequent")
    confidence = F.col("together") / F.col("_ant")
    return scored.select(
        "antecedent",
        "consequent",
        "together",
        (F.col("together") / total).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("_con") / total)).alias("lift"),
    )


_REV = "CAST(sum(total_price) AS DOUBLE)"

# Equivalent SQL (DuckDB), checked by the tests, for the product analyses.
PRODUCT_PERFORMANCE_SQL = with_clean_sales(
    f"""SELECT s.product_id, c.category AS catalog_category, s.transactions, s.units_sold, s.revenue, s.customers
FROM (SELECT product_id, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold,
             {_REV} AS revenue,
             count(DISTINCT customer_id) + CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END AS customers
      FROM clean_sales GROUP BY product_id) s
LEFT JOIN product_catalog c USING (product_id)"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = with_clean_sales(
    f"""SELECT category, rank, product_id, revenue, units_sold FROM (
  SELECT category, product_id, revenue, units_sold,
         CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS BIGINT)
             AS rank
  FROM (SELECT category, product_id, {_REV} AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
        FROM clean_sales GROUP BY ALL))
WHERE rank <= 5"""
)

UNSOLD_PRODUCTS_SQL = with_clean_sales(
    """SELECT product_id, category, list_price, launched_on, discontinued_on FROM product_catalog
WHERE product_id NOT IN (SELECT product_id FROM clean_sales)"""
)

LIST_PRICE_DEVIATION_SQL = with_clean_sales(
    """SELECT c.category, count(*) AS sales,
       avg(100.0 * (s.unit_price - c.list_price) / c.list_price) AS mean_deviation_pct,
       count(*) FILTER (WHERE s.unit_price < c.list_price) AS below_list,
       count(*) FILTER (WHERE s.unit_price > c.list_price) AS above_list
FROM clean_sales s JOIN product_catalog c USING (product_id)
WHERE s.unit_price IS NOT NULL GROUP BY c.category"""
)

CATEGORY_MISMATCH_SQL = with_clean_sales(
    """SELECT s.category AS sale_category, c.category AS catalog_category, count(*) AS sales,
       count(DISTINCT product_id) AS products
FROM clean_sales s JOIN product_catalog c USING (product_id)
WHERE s.category IS NOT NULL AND c.category IS NOT NULL AND s.category <> c.category
GROUP BY ALL"""
)

CATEGORY_AFFINITY_PAIRS_SQL = with_clean_sales(
    """, items AS (
    SELECT DISTINCT customer_id, CAST(transaction_time AS DATE) AS d, category FROM clean_sales
    WHERE customer_id IS NOT NULL AND category IS NOT NULL
),
b AS (SELECT count(*) AS total FROM (SELECT DISTINCT customer_id, d FROM items)),
single AS (SELECT category, count(*) AS n FROM items GROUP BY category),
pairs AS (
    SELECT x.category AS antecedent, y.category AS consequent, count(*) AS together
    FROM items x JOIN items y ON x.customer_id = y.customer_id AND x.d = y.d AND x.category <> y.category
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT antecedent, consequent, together, together / b.total AS support,
       together / sa.n AS confidence, (together / sa.n) / (sc.n / b.total) AS lift
FROM pairs, b, single sa, single sc
WHERE sa.category = antecedent AND sc.category = consequent"""
)
