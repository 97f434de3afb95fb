"""Compute facts and marts directly from raw datasets, without persisting any tables.

Results match a single load into an empty warehouse. The built-in queries use these as inputs.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.datasets import read_dataset
from tallyhouse.warehouse import facts, marts


def retail_facts(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    """Return retail facts with the source columns up to and including ``through``."""
    return facts.retail_facts(read_dataset(spark, data_dir, "retail"), through)


def marketplace_facts(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    """Return marketplace facts with the source columns up to and including ``through``."""
    marketplace = read_dataset(spark, data_dir, "marketplace")
    return facts.marketplace_facts(
        marketplace, read_dataset(spark, data_dir, "retail"), through
    )


def campaign_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign periods and budgets with the campaign name and category."""
    advertising = read_dataset(spark, data_dir, "advertising")
    return facts.campaign_facts(advertising, read_dataset(spark, data_dir, "retail"))


def sales_overview(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Return retail and marketplace sales, with any ``extra`` columns common to both."""
    retail = retail_facts(spark, data_dir, through="price")
    marketplace = marketplace_facts(spark, data_dir, through="total_revenue")
    return marts.sales_overview(retail, marketplace, *extra)


def sales_by_category_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retail sales with category, region and revenue."""
    return marts.sales_by_category_region(
        retail_facts(spark, data_dir, through="price")
    )


def inventory_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inventory with forecast demand for each day, store and product."""
    return marts.inventory_vs_demand(
        retail_facts(spark, data_dir, through="demand_forecast")
    )


def campaign_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's revenue and revenue-to-budget ratio, without ranking."""
    retail = retail_facts(spark, data_dir, through="price")
    return marts.campaign_effectiveness(campaign_facts(spark, data_dir), retail)
