"""Built-in warehouse queries. Each takes a Spark session and a directory of raw datasets.

Queries that load tables write to a new working directory and read their results back from it.
"""

import datetime
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.workspace import new_work_dir
from tallyhouse.sources.datasets import read_dataset, read_datasets
from tallyhouse.sources.exports import snapshot_table
from tallyhouse.sources.table import Table
from tallyhouse.warehouse import audit, direct, marts
from tallyhouse.warehouse.staging import SOURCES
from tallyhouse.warehouse.star import SCHEMAS, STAGES, Batch, Warehouse

# Exclusive cutoff date for the first batch in queries that run two successive loads.
SECOND_LOAD_FROM = datetime.date(2024, 10, 1)
# Start date of the second batch when it overlaps the first.
OVERLAP_FROM = datetime.date(2024, 9, 1)
# Two daily snapshots, followed by a rerun of the second.
SNAPSHOT_RUNS = (
    datetime.date(2025, 3, 18),
    datetime.date(2025, 3, 19),
    datetime.date(2025, 3, 19),
)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial warehouse load and return row counts for all nine tables."""
    warehouse = _load(spark, [_read_batch(spark, data_dir)], list(SCHEMAS))
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in SCHEMAS
    )


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two overlapping batches and aggregate the inserted facts by load, channel and region."""
    batches = _split_batches(spark, data_dir, second_from=OVERLAP_FROM)
    sales_facts = ["fact_retail_sales", "fact_marketplace_sales"]
    warehouse = _load(spark, batches, list(SCHEMAS))
    retail, marketplace = map(warehouse.read_named, sales_facts)
    sales = marts.sales_overview(retail, marketplace, "load_no", "region_name")
    return sales.groupBy("load_no", "channel", "region_name").agg(
        F.count("*").alias("rows_added"), total("revenue").alias("revenue")
    )


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category dimension after two loads, with each member's load number."""
    return _load(spark, _split_batches(spark, data_dir), ["dim_categories"]).read(
        "dim_categories"
    )


def dim_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region dimension after two loads, with each member's load number."""
    return _load(spark, _split_batches(spark, data_dir), ["dim_regions"]).read(
        "dim_regions"
    )


def dim_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment method dimension after two loads, with each member's load number."""
    warehouse = _load(spark, _split_batches(spark, data_dir), ["dim_payment_methods"])
    return warehouse.read("dim_payment_methods")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after two loads, with all retail categories preloaded."""
    warehouse = _load(spark, [_read_batch(spark, data_dir)], ["dim_categories"])
    for batch in _split_batches(spark, data_dir):
        warehouse.load(batch, ["dim_products"])
    return warehouse.read_named("dim_products")


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store dimension, with one region per store."""
    return _load_and_read(spark, data_dir, "dim_stores", needs=["dim_regions"])


def dim_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns in retail categories, with one name and category per campaign."""
    return _load_and_read(spark, data_dir, "dim_campaigns", needs=["dim_categories"])


def fact_retail_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded retail facts, with surrogate keys resolved to names."""
    dependencies = ["dim_categories", "dim_regions"]
    return _load_and_read(spark, data_dir, "fact_retail_sales", dependencies)


def fact_marketplace_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded marketplace facts, with surrogate keys resolved to names."""
    return _load_and_read(spark, data_dir, "fact_marketplace_sales", needs=STAGES[0])


def fact_advertising_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign periods and budgets after loading the same batch twice."""
    warehouse = _load(
        spark, [_read_batch(spark, data_dir)] * 2, ["fact_advertising_campaigns"]
    )
    return warehouse.read("fact_advertising_campaigns").drop("load_no")


def mart_sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale, tagged by channel."""
    return direct.sales_overview(spark, data_dir)


def mart_sales_by_category_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per retail sale, with its category, region and revenue."""
    return direct.sales_by_category_region(spark, data_dir)


def mart_inventory_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inventory with forecast demand for each day, store and product."""
    return direct.inventory_vs_demand(spark, data_dir)


def mart_campaign_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by the ratio of retail revenue during the campaign to its budget."""
    return marts.rank_campaigns(direct.campaign_effectiveness(spark, data_dir))


def marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, publish its four marts and summarize the published files."""
    warehouse = _load(spark, [_read_batch(spark, data_dir)], list(SCHEMAS))
    marts_dir = new_work_dir(spark, "marts")
    marts.publish_marts(spark, warehouse.path, marts_dir)
    return audit.marts_summary(spark, marts_dir)


def marts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two overlapping batches, refresh changed partitions after each and summarize by month."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    marts_dir = new_work_dir(spark, "marts")
    for batch in _split_batches(spark, data_dir, second_from=OVERLAP_FROM):
        warehouse.load(batch)
        marts.publish_marts(spark, warehouse.path, marts_dir, changed_only=True)
    return audit.monthly_marts_summary(spark, marts_dir)


def warehouse_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and revenue for loaded sales and for each rejection reason."""
    batch = _read_batch(spark, data_dir)
    return audit.loss_audit(batch.retail, batch.marketplace)


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores and products whose stored region or name differs from the latest source value."""
    tables = ["dim_categories", "dim_regions", "dim_products", "dim_stores"]
    warehouse = _load(spark, [_read_batch(spark, data_dir)], tables)
    return audit.dimension_drift(warehouse, _read_batch(spark, data_dir))


def _read_batch(spark: SparkSession, data_dir: str) -> Batch:
    return Batch(*read_datasets(spark, data_dir, *SOURCES))


def _split_batches(
    spark: SparkSession, data_dir: str, second_from: datetime.date = SECOND_LOAD_FROM
) -> list[Batch]:
    """Split sales into two batches by date. Rows with a null date go in the second batch."""
    batch = _read_batch(spark, data_dir)
    day = F.col("date").cast("date")

    def filter_batch(predicate: Column) -> Batch:
        return Batch(
            batch.retail.filter(predicate),
            batch.marketplace.filter(predicate),
            batch.advertising,
        )

    return [
        filter_batch(day < SECOND_LOAD_FROM),
        filter_batch(day.isNull() | (day >= second_from)),
    ]


def _load(
    spark: SparkSession, batches: Sequence[Batch], tables: Sequence[str]
) -> Warehouse:
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    for batch in batches:
        warehouse.load(batch, tables)
    return warehouse


def _load_and_read(
    spark: SparkSession, data_dir: str, table: str, needs: Sequence[str]
) -> DataFrame:
    warehouse = _load(spark, [_read_batch(spark, data_dir)], [*needs, table])
    return warehouse.read_named(table).drop("load_no")
