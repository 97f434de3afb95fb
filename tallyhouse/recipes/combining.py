"""Recipes for joins and unions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.insights.campaigns import CAMPAIGN_RUN_KEY, filter_valid_runs
from tallyhouse.operators import intervals, joins, sets
from tallyhouse.operators.columns import select_rename, with_constants
from tallyhouse.operators.keyed import deduplicate_by_key
from tallyhouse.operators.ordering import descending_order
from tallyhouse.plans.workspace import materialize
from tallyhouse.seller.feeds import order_rows, prepare_sales
from tallyhouse.sources.datasets import read_dataset, read_datasets
from tallyhouse.sources.table import empty_dataframe
from tallyhouse.warehouse import dimensions, star

_WITH_CATEGORIES = """
WITH categories AS (
    SELECT (row_number() OVER (ORDER BY category))::INT AS category_id, category
    FROM retail WHERE category IS NOT NULL GROUP BY category)"""


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``category_id`` to advertising rows, dropping those with no matching retail category."""
    advertising_df = read_dataset(spark, data_dir, "advertising")
    return joins.lookup_keys(advertising_df, {"category": _categories(spark, data_dir)})


LOOKUP_KEYS = (
    f"{_WITH_CATEGORIES} SELECT * FROM advertising JOIN categories USING (category)"
)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to two dimensions to add each product's canonical name and category."""
    marketplace_df = read_dataset(spark, data_dir, "marketplace")
    categories_df = _categories(spark, data_dir)
    empty_products_df = empty_dataframe(spark, star.SCHEMAS["dim_products"])
    products_df = dimensions.new_products(
        empty_products_df, marketplace_df, categories_df
    )
    sales_df = marketplace_df.select("transaction_id", "product_id", "total_revenue")
    return joins.star_join(
        sales_df, {"product": products_df, "category": categories_df}
    ).drop("category_id")


STAR_JOIN = """
SELECT transaction_id, product_id, total_revenue, products.product_name, category_name
FROM marketplace
JOIN (SELECT DISTINCT ON (product_id) product_id, product_name, category AS category_name
      FROM marketplace SEMI JOIN retail USING (category) ORDER BY product_name, category
     ) AS products USING (product_id)"""


def enrich_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with product attributes from the catalog, keeping unmatched lines."""
    report_df, catalog_df = read_datasets(
        spark, data_dir, "sales_report", "seller_catalog"
    )
    listings_df = catalog_df.withColumnRenamed("mp_id", "product_id").distinct()
    return joins.enrich_left(report_df, listings_df, ["project", "product_id"])


ENRICH_LEFT = """
SELECT sales_report.*, barcode, mp_sku, product_name FROM sales_report
LEFT JOIN (SELECT DISTINCT *, mp_id AS product_id FROM seller_catalog)
          USING (project, product_id)"""


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online transactions for products that are also sold in stores."""
    return joins.semi_join(
        *read_datasets(spark, data_dir, "marketplace", "retail"), ["product_id"]
    )


SEMI_JOIN = (
    "SELECT * FROM marketplace WHERE product_id IN (SELECT product_id FROM retail)"
)


def anti_join_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner lines whose SKU has no match even after trimming and lowercasing."""
    lines_df, skus_df = read_datasets(spark, data_dir, "partner_batch", "channel_skus")
    return joins.anti_join_normalized(lines_df, skus_df, "ga_sku", "sku")


ANTI_JOIN_NORMALIZED = """
SELECT * FROM partner_batch
ANTI JOIN channel_skus ON lower(trim(ga_sku, ' ')) = lower(trim(sku, ' '))"""


def range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the highest-budget campaign per category and month to store sales during its run."""
    runs_df = filter_valid_runs(read_dataset(spark, data_dir, "advertising"))
    with_month_df = runs_df.withColumn("month", month_start("start_date"))
    top_runs_df = deduplicate_by_key(
        with_month_df,
        ["category", "month"],
        [descending_order("total_budget"), *CAMPAIGN_RUN_KEY],
    )
    sales_df = read_dataset(spark, data_dir, "retail")
    return intervals.range_join(
        materialize(top_runs_df.select(*CAMPAIGN_RUN_KEY)), sales_df, on=["category"]
    )


RANGE_JOIN = """
WITH flagships AS (
    SELECT campaign_id, category, start_date, end_date FROM advertising
    WHERE campaign_id IS NOT NULL AND category IS NOT NULL AND start_date <= end_date
    QUALIFY row_number() OVER (
        PARTITION BY category, date_trunc('month', start_date)
        ORDER BY total_budget DESC NULLS LAST, campaign_id, start_date, end_date) = 1)
SELECT flagships.*, retail.* EXCLUDE (category) FROM flagships
LEFT JOIN retail ON retail.category = flagships.category AND date BETWEEN start_date AND end_date"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union store and online unit sales, widening integers to decimals."""
    source_dfs = read_datasets(spark, data_dir, "retail", "marketplace")
    return sets.union_all(
        df.select("product_id", "units_sold", "price") for df in source_dfs
    )


UNION_ALL = """
SELECT product_id, units_sold, price FROM retail
UNION ALL SELECT product_id, units_sold, price FROM marketplace"""


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct SKUs that each project has listed or registered."""
    catalog_df, skus_df = read_datasets(
        spark, data_dir, "seller_catalog", "channel_skus"
    )
    listings_df = select_rename(catalog_df, {"project": "project", "mp_sku": "sku"})
    return sets.union_distinct([listings_df, skus_df.select("tenant", "sku")])


UNION_DISTINCT = """
SELECT project, mp_sku AS sku FROM seller_catalog UNION SELECT tenant, sku FROM channel_skus"""


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the seller orders and sales reports by name, filling missing columns with nulls."""
    orders_df, sales_df = read_datasets(
        spark, data_dir, "orders_report", "sales_report"
    )
    feed_dfs = [
        with_constants(order_rows(orders_df), feed="orders"),
        with_constants(prepare_sales(sales_df).drop("sale_cost"), feed="sales"),
    ]
    return sets.union_by_name(feed_dfs)


UNION_BY_NAME = """
SELECT project, run_date, nm_id AS product_id, dt::DATE AS order_date,
       orders_count AS orders_amount, orders_sum_rub AS orders_revenue,
       buyouts_count AS sales_amount, buyouts_sum_rub AS sales_revenue, 'orders' AS feed
FROM orders_report
UNION ALL BY NAME
SELECT * REPLACE (order_date::DATE AS order_date, sale_date::DATE AS sale_date), 'sales' AS feed
FROM sales_report"""


def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    empty_categories_df = empty_dataframe(spark, star.SCHEMAS["dim_categories"])
    return dimensions.new_categories(
        empty_categories_df, read_dataset(spark, data_dir, "retail")
    )
