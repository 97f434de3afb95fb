"""Predefined seller feed queries. Each takes a SparkSession and the raw data directory.

Queries that load tables write them to a new work directory and read the result back from there.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import ReportWindow
from tallyhouse.operators.columns import ids_to_string
from tallyhouse.operators.keyed import duplicate_rows
from tallyhouse.operators.sets import COPIES_COLUMN, expand_copies, union_by_name
from tallyhouse.plans.lookups import Lookup
from tallyhouse.plans.workspace import new_work_dir
from tallyhouse.seller import pages
from tallyhouse.seller.daily import read_feeds, run_daily
from tallyhouse.seller.feeds import Feed
from tallyhouse.seller.page_store import PageStore
from tallyhouse.seller.reconciliation import reconcile_buyouts, restatement_by_age
from tallyhouse.seller.settings import DELIVERY_KEY, SellerSettings
from tallyhouse.seller.skus import known_skus
from tallyhouse.seller.store import SellerStore
from tallyhouse.sources.datasets import read_dataset, read_datasets

SETTINGS = SellerSettings(barcode_projects=("project4",))


def seller_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on all deliveries and return the delivery log."""
    return run_daily(spark, data_dir, new_work_dir(spark, "seller"), SETTINGS).read(
        "delivery_log"
    )


def orders_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders feed and return the latest orders and buyouts per project, day and SKU."""
    orders, _ = read_feeds(spark, data_dir, SETTINGS)
    return _load_feed(spark, orders)


def sales_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed and return the latest sales per project, day and SKU."""
    _, sales = read_feeds(spark, data_dir, SETTINGS)
    return _load_feed(spark, sales)


def orders_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each project's current orders report as CSV and read the files back."""
    orders, _ = read_feeds(spark, data_dir, SETTINGS)
    store = _create_store(spark)
    store.publish_orders_reports(orders)
    return store.read_orders_reports()


def unknown_sku_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded order rows whose SKU is missing from the product master."""
    orders, _ = read_feeds(spark, data_dir, SETTINGS)
    store = _create_store(spark)
    store.write_unknown_skus(orders, _read_known_skus(spark, data_dir))
    return store.read("unknown_skus")


def sku_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and revenue for known and unknown SKUs per channel and orders delivery."""
    orders, _ = read_feeds(spark, data_dir, SETTINGS)
    store = _create_store(spark)
    store.write_sku_statistics(orders, _read_known_skus(spark, data_dir))
    return store.read("sku_statistics")


def orders_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows with a duplicate date and SKU within a delivery, which blocks its load."""
    orders, _ = read_feeds(spark, data_dir, SETTINGS)
    key = [*DELIVERY_KEY, "order_date", "product_sku"]
    duplicates = ids_to_string(
        duplicate_rows(orders.offered(), key, orders.weight), ["product_id"]
    )
    detail_columns = [
        "product_id",
        "product_name",
        "orders_amount",
        "orders_revenue",
        "key_rows",
    ]
    return expand_copies(duplicates.select(*key, *detail_columns, COPIES_COLUMN))


def feed_unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported products with no matching SKU in the catalog, and the affected revenue."""
    feeds = read_feeds(spark, data_dir, SETTINGS)
    return union_by_name(feed.unmatched_products() for feed in feeds)


def buyout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each orders delivery's buyouts with sold lines in the same day's sales report."""
    return reconcile_buyouts(
        *read_datasets(spark, data_dir, "orders_report", "sales_report")
    )


def orders_restatement_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much order metrics are restated at each age, to size the reporting window."""
    return restatement_by_age(read_dataset(spark, data_dir, "orders_report"))


def product_catalog_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract products from the raw catalog pages, tagged with their project."""
    raw_pages = read_dataset(spark, data_dir, "api_pages")
    return pages.extract_product_catalog(pages.read_endpoint(raw_pages, "products"))


def postings_report(
    spark: SparkSession, data_dir: str, window: ReportWindow = ReportWindow()
) -> DataFrame:
    """Return the FBO and FBS order postings within each run's reporting window."""
    return pages.postings_report(read_dataset(spark, data_dir, "api_pages"), window)


def stock_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform's available stock per API call and seller SKU."""
    raw_pages = read_dataset(spark, data_dir, "api_pages")
    return pages.extract_stock(raw_pages, new_work_dir(spark, "failed-calls"))


def seller_pages_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the platform's products, daily orders and stock, and return stock coverage per SKU."""
    store = PageStore(spark, new_work_dir(spark, "seller-pages"))
    store.load(read_dataset(spark, data_dir, "api_pages"))
    return store.coverage()


def stock_call_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stock call's pages, items and errors, to tell missing stock from failures."""
    raw_pages = read_dataset(spark, data_dir, "api_pages")
    return pages.stock_call_status(pages.parse_endpoint(raw_pages, "stocks"))


def _read_known_skus(spark: SparkSession, data_dir: str) -> Lookup:
    return known_skus(read_dataset(spark, data_dir, "channel_skus"), SETTINGS)


def _create_store(spark: SparkSession) -> SellerStore:
    return SellerStore(spark, new_work_dir(spark, "seller"), SETTINGS)


def _load_feed(spark: SparkSession, feed: Feed) -> DataFrame:
    store = _create_store(spark)
    store.load(feed)
    return store.read_figures(feed)
