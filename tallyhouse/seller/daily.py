"""Daily seller pipeline that processes all projects in a single run."""

import datetime
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.seller.catalog import Catalog
from tallyhouse.seller.feeds import OrdersFeed, SalesFeed
from tallyhouse.seller.settings import SellerSettings, filter_run_dates
from tallyhouse.seller.skus import known_skus
from tallyhouse.seller.store import SellerStore
from tallyhouse.sources.datasets import read_dataset


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    settings: SellerSettings,
    run_dates: Sequence[datetime.date] = (),
) -> tuple[OrdersFeed, SalesFeed]:
    """Read the orders and sales feeds for ``run_dates`` (default: all) with a shared catalog."""
    catalog = Catalog(read_dataset(spark, data_dir, "seller_catalog"), settings)
    orders = filter_run_dates(read_dataset(spark, data_dir, "orders_report"), run_dates)
    sales = filter_run_dates(read_dataset(spark, data_dir, "sales_report"), run_dates)
    return OrdersFeed(orders, catalog, settings), SalesFeed(sales, catalog, settings)


def run_daily(
    spark: SparkSession,
    data_dir: str,
    root: str,
    settings: SellerSettings = SellerSettings(),
    run_dates: Sequence[datetime.date] = (),
) -> SellerStore:
    """Enrich, validate and upsert orders and sales, publish the reports, and log each delivery.

    All deliveries are batched into the same few Spark jobs, equivalent to applying them in run date
    order. The log is written last; rerun with the same arguments to complete an interrupted run.
    """
    store = SellerStore(spark, root, settings)
    orders, sales = read_feeds(spark, data_dir, settings, run_dates)
    run_concurrently(
        spark,
        {"orders": lambda: store.load(orders), "sales": lambda: store.load(sales)},
    )
    sku_lookup = known_skus(read_dataset(spark, data_dir, "channel_skus"), settings)
    run_concurrently(
        spark,
        {
            "orders_report": lambda: store.publish_orders_reports(orders),
            "unknown_skus": lambda: store.write_unknown_skus(orders, sku_lookup),
            "sku_statistics": lambda: store.write_sku_statistics(orders, sku_lookup),
        },
    )
    store.log_deliveries([orders, sales])
    return store
