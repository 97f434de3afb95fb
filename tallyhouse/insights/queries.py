"""Predefined analytical queries. Each takes a SparkSession and a directory of raw datasets."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.insights import availability, campaigns, changes, sales, sketches
from tallyhouse.operators.filters import filter_equals
from tallyhouse.partner.sales import get_latest_sales, build_partner_product_lookup
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.products.identity import shared_listings
from tallyhouse.reporting.periods import Period
from tallyhouse.seller.daily import read_feeds
from tallyhouse.seller.queries import SETTINGS
from tallyhouse.sources.datasets import read_dataset, read_datasets
from tallyhouse.warehouse import direct, marts

DEFAULT_COMPARISON_PERIOD = Period(
    datetime.date(2025, 1, 1), datetime.date(2025, 12, 31)
)


def campaign_category_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's category revenue with the preceding period of equal length."""
    runs = campaigns.get_campaign_runs(read_dataset(spark, data_dir, "advertising"))
    return campaigns.compute_category_uplift(
        runs, direct.retail_facts(spark, data_dir, through="price")
    )


def campaign_shared_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute category revenue across overlapping campaigns without double counting."""
    runs = campaigns.get_campaign_runs(read_dataset(spark, data_dir, "advertising"))
    return campaigns.compute_shared_attribution(
        runs, direct.retail_facts(spark, data_dir, through="price")
    )


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, growth and year-to-date totals per channel and category."""
    return sales.compute_monthly_trend(
        direct.sales_overview(spark, data_dir, "category_name")
    )


def revenue_price_volume_split(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = DEFAULT_COMPARISON_PERIOD,
) -> DataFrame:
    """Decompose period-over-period category revenue changes by price, volume and assortment."""
    product_sales = direct.sales_overview(
        spark, data_dir, "category_name", "product_id"
    )
    return changes.compute_price_volume_split(product_sales, period)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store and marketplace region, with anomalies flagged."""
    store_sales = direct.retail_facts(spark, data_dir, through="price")
    region_sales = direct.marketplace_facts(spark, data_dir, through="region")
    member_sales = (
        store_sales.withColumnRenamed("store_id", "member"),
        region_sales.withColumnRenamed("region_name", "member"),
    )
    return changes.detect_revenue_anomalies(
        marts.sales_overview(*member_sales, "member")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue across both channels and assign ABC classes."""
    return sales.assign_abc_classes(
        direct.sales_overview(spark, data_dir, "product_id")
    )


def cross_channel_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly seller platform and partner sales for each shared product."""
    skus, master = read_datasets(spark, data_dir, "channel_skus", "product_master")
    partner_batch = read_dataset(spark, data_dir, "partner_batch")
    _, feed = read_feeds(spark, data_dir, SETTINGS)
    loaders = {
        "seller_sales": feed.latest_figures,
        "seller_listings": lambda: shared_listings(
            filter_equals(skus, "channel_id", SETTINGS.channel_id), master
        ),
        "partner_sales": lambda: get_latest_sales(
            partner_batch, build_partner_product_lookup(skus, master)
        ),
    }
    return sales.compare_cross_channel_sales(**run_concurrently(spark, loaders))


def store_product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of supply per store and product from the latest known inventory level."""
    return availability.compute_stock_coverage(
        direct.inventory_vs_demand(spark, data_dir)
    )


def stockout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive out-of-stock days per store and product, with the unmet demand."""
    return availability.find_stockout_runs(direct.inventory_vs_demand(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the source forecast's error against units sold per month, category and region."""
    return availability.compute_forecast_accuracy(
        direct.inventory_vs_demand(spark, data_dir)
    )


def approx_active_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and store listings sold per category, by month and overall."""
    return sketches.estimate_active_assortment(read_dataset(spark, data_dir, "retail"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of marketplace order value."""
    return sketches.estimate_order_value_quantiles(
        direct.marketplace_facts(spark, data_dir)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 1% of their category's transactions."""
    return sketches.estimate_best_sellers(
        direct.marketplace_facts(spark, data_dir, through="category")
    )
