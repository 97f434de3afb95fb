"""Recipes for selecting columns and filtering rows."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ReportWindow
from tallyhouse.operators import columns, filters
from tallyhouse.operators.joins import enrich_left
from tallyhouse.recruiting.entities import APPLICANT_LOG, project
from tallyhouse.recruiting.sql import WITH_RECORDS
from tallyhouse.reporting import periods
from tallyhouse.seller import catalog, pages
from tallyhouse.seller.feeds import ORDER_COLUMNS
from tallyhouse.seller.queries import SETTINGS
from tallyhouse.seller.sql import POSTINGS, WITH_FEEDS
from tallyhouse.sources.datasets import read_dataset, read_datasets


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the orders report columns and rename them from platform to internal names."""
    return columns.select_rename(
        read_dataset(spark, data_dir, "orders_report"), ORDER_COLUMNS
    )


SELECT_RENAME = """
SELECT project, run_date, nm_id AS product_id, dt AS order_date, orders_count AS orders_amount,
       orders_sum_rub AS orders_revenue, buyouts_count AS sales_amount,
       buyouts_sum_rub AS sales_revenue
FROM orders_report"""


def with_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant channel column to the sales report for a union with other platforms."""
    report = read_dataset(spark, data_dir, "sales_report")
    return columns.with_constants(report, channel_shortname=SETTINGS.channel_name)


WITH_CONSTANTS = "SELECT *, 'WB' AS channel_shortname FROM sales_report"


def choose_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the project-specific product SKU to the seller catalog."""
    return catalog.add_product_sku(
        read_dataset(spark, data_dir, "seller_catalog"), SETTINGS
    )


CHOOSE_SKU = f"{WITH_FEEDS} SELECT * FROM listings"


def select_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select marketplace date and metric columns by data type for a time series chart."""
    return columns.select_by_role(
        read_dataset(spark, data_dir, "marketplace"), "date", "metrics"
    )


SELECT_BY_ROLE = "SELECT date, units_sold, price, total_revenue FROM marketplace"


def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the budget report columns, falling back to ``name`` for ``campaign_name``."""
    return columns.select_required(
        read_dataset(spark, data_dir, "advertising"),
        required=["campaign_name", "total_budget"],
        optional=["duration_days", "roi"],
        fallbacks={"campaign_name": "name"},
    )


SELECT_REQUIRED = (
    "SELECT name AS campaign_name, total_budget, duration_days FROM advertising"
)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stock level rows with a null date, product ID or channel ID."""
    stock_levels = read_dataset(spark, data_dir, "stock_levels")
    return filters.drop_null_keys(
        stock_levels, ["last_updated_date", "product_id", "channel_id"]
    )


DROP_NULL_KEYS = """
SELECT * FROM stock_levels
WHERE last_updated_date IS NOT NULL AND product_id IS NOT NULL AND channel_id IS NOT NULL"""


def split_on_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label channel SKUs as linked or unlinked by whether their product has a cross-project ID."""
    skus, product_master = read_datasets(
        spark, data_dir, "channel_skus", "product_master"
    )
    products = product_master.withColumnRenamed("id", "product_id")
    enriched_df = enrich_left(skus, products, ["tenant", "product_id"])
    linked_df, unlinked_df = filters.split_on_null(enriched_df, "cross_project_id")
    linked_df = columns.with_constants(linked_df, output="linked")
    return linked_df.union(columns.with_constants(unlinked_df, output="unlinked"))


SPLIT_ON_NULL = """
SELECT listed.*, cross_project_id, if(cross_project_id IS NULL, 'unlinked', 'linked') AS output
FROM channel_skus AS listed
LEFT JOIN product_master AS own ON own.tenant = listed.tenant AND own.id = listed.product_id"""


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter marketplace transactions to 2024, including all of December 31."""
    marketplace = read_dataset(spark, data_dir, "marketplace")
    date_range = datetime.date(2024, 1, 1), datetime.date(2024, 12, 31)
    return filters.filter_date_range(marketplace, *date_range)


FILTER_DATE_RANGE = "SELECT * FROM marketplace WHERE year(date) = 2024"


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner receipt lines within 90 days of the latest reported date."""
    return periods.filter_period(
        read_dataset(spark, data_dir, "partner_batch"), "last_90"
    )


FILTER_PERIOD = "SELECT * FROM partner_batch QUALIFY max(date) OVER () - date <= 90"


def filter_report_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter postings to the seven days before their run date, using Moscow day boundaries."""
    postings = pages.parse_postings(read_dataset(spark, data_dir, "api_pages"))
    report_window = ReportWindow(period=6)
    return filters.filter_report_window(
        postings, "processed_at", "run_date", report_window
    )


FILTER_REPORT_WINDOW = f"""
SELECT * FROM ({POSTINGS})
WHERE run_date - (processed_at AT TIME ZONE 'Europe/Moscow')::DATE BETWEEN 1 AND 7"""


def filter_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter transactions to bank card and wallet payments, in any region."""
    selections = {"payment_method": ["Bank card", "Wallet"], "region": []}
    return filters.filter_dimensions(
        read_dataset(spark, data_dir, "marketplace"), selections
    )


FILTER_DIMENSIONS = (
    "SELECT * FROM marketplace WHERE payment_method IN ('Bank card', 'Wallet')"
)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter SKUs to the configured seller channel."""
    skus = read_dataset(spark, data_dir, "channel_skus")
    return filters.filter_equals(skus, "channel_id", SETTINGS.channel_id)


FILTER_EQUALS = "SELECT * FROM channel_skus WHERE channel_id = 1"


def filter_valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs in stock requests that are valid platform product IDs."""
    api_pages = read_dataset(spark, data_dir, "api_pages")
    requested_skus = api_pages.select(
        "page_id", F.explode("requested_skus").alias("sku")
    )
    return filters.filter_valid_ids(requested_skus, "sku")


FILTER_VALID_IDS = """
SELECT * FROM (SELECT page_id, unnest(requested_skus) AS sku FROM api_pages)
WHERE regexp_full_match(sku, '[0-9]*[1-9][0-9]*')"""


def clean_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vacancy and applicant IDs in the applicant log, dropping rows with invalid IDs."""
    events = project(read_dataset(spark, data_dir, "recruiting_records"), APPLICANT_LOG)
    return filters.clean_ids(events, APPLICANT_LOG.ids).select(
        "record_id", *APPLICANT_LOG.ids
    )


CLEAN_IDS = f"""{WITH_RECORDS}
SELECT record_id, vacancy_id, applicant_id FROM applicant_log_records
WHERE vacancy_id IS NOT NULL AND applicant_id IS NOT NULL"""


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock snapshot as of 2024-12-31."""
    stock_levels = read_dataset(spark, data_dir, "stock_levels")
    return filters.snapshot_as_of(
        stock_levels, datetime.date(2024, 12, 31), "last_updated_date"
    )


SNAPSHOT_AS_OF = """
SELECT * FROM stock_levels WHERE last_updated_date <= '2024-12-31'
QUALIFY last_updated_date = max(last_updated_date) OVER ()"""
