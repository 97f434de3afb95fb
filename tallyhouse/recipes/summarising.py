"""Recipes for aggregation and sorting."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import aggregates, ordering
from tallyhouse.plans.workspace import materialize
from tallyhouse.reporting import adhoc, kpis
from tallyhouse.reporting.periods import Period
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.warehouse import direct
from tallyhouse.warehouse.sql import WITH_MARTS


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct store and product pairs."""
    retail = read_dataset(spark, data_dir, "retail")
    return aggregates.distinct_rows(retail, ["store_id", "product_id"])


DISTINCT_ROWS = "SELECT DISTINCT store_id, product_id FROM retail"


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null product IDs in the orders report for product detail lookups."""
    return aggregates.distinct_ids(
        read_dataset(spark, data_dir, "orders_report"), "nm_id"
    )


DISTINCT_IDS = "SELECT DISTINCT nm_id FROM orders_report WHERE nm_id IS NOT NULL"


def sum_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum partner revenue and units per country and shop, keeping groups with null keys."""
    receipt_lines = read_dataset(spark, data_dir, "partner_batch")
    measures = ["revenue_in_shop_price", "amount"]
    return aggregates.sum_by(
        receipt_lines, ["country", "shop_name"], measures, keep_nulls=True
    )


SUM_BY = """
SELECT country, shop_name, sum(revenue_in_shop_price)::DECIMAL(28,4) AS revenue_in_shop_price,
       sum(amount)::DECIMAL(28,4) AS amount
FROM partner_batch GROUP BY ALL"""


def aggregate_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average discount per store and season."""
    retail = read_dataset(spark, data_dir, "retail")
    return aggregates.aggregate_grouped(
        retail, ["store_id", "seasonality"], "discount", "avg"
    )


AGGREGATE_GROUPED = """
SELECT store_id, seasonality, avg(discount) AS discount FROM retail
WHERE store_id IS NOT NULL AND seasonality IS NOT NULL GROUP BY ALL"""


def aggregate_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units ordered across all stores."""
    retail = read_dataset(spark, data_dir, "retail")
    return aggregates.aggregate_global(retail, "units_ordered", "sum")


AGGREGATE_GLOBAL = """
SELECT coalesce(sum(units_ordered), 0)::DECIMAL(28,4) AS units_ordered FROM retail"""


def table_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of the marketplace dataset."""
    return aggregates.table_bounds(read_dataset(spark, data_dir, "marketplace"), "date")


TABLE_BOUNDS = """
SELECT count(*) AS row_count, min(date)::DATE AS first_date, max(date)::DATE AS last_date
FROM marketplace"""


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot units sold and ordered per store to long format for a grouped bar chart."""
    metrics = ["units_sold", "units_ordered"]
    store_totals = aggregates.sum_by(
        read_dataset(spark, data_dir, "retail"), ["store_id"], metrics
    )
    return aggregates.unpivot_metrics(store_totals, ["store_id"], metrics)


METRICS_LONG = """
SELECT store_id, unnest(['units_sold', 'units_ordered']) AS variable,
       coalesce(unnest([sum(units_sold), sum(units_ordered)]), 0)::DECIMAL(28,4) AS value
FROM retail WHERE store_id IS NOT NULL GROUP BY store_id"""


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of marketplace revenue."""
    marketplace = read_dataset(spark, data_dir, "marketplace")
    product_revenue = aggregates.sum_by(marketplace, ["product_id"], ["total_revenue"])
    return aggregates.share_of_total(product_revenue, "total_revenue", "revenue_share")


SHARE_OF_TOTAL = """
SELECT *, total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
FROM (SELECT product_id, coalesce(sum(total_revenue), 0)::DECIMAL(22,2) AS total_revenue
      FROM marketplace WHERE product_id IS NOT NULL GROUP BY 1)"""


def avg_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory and average daily demand per week, using sales in place of forecasts."""
    retail = direct.retail_facts(spark, data_dir, through="units_sold")
    daily_totals = materialize(
        aggregates.sum_by(retail, ["date"], ["inventory_level", "units_sold"])
    )
    weekly_totals = (
        daily_totals.groupBy(F.trunc("date", "week").alias("period_start"))
        .agg(F.sum("units_sold").alias("total_units"))
        .withColumn("period_end", F.date_add("period_start", 6))
    )
    return kpis.avg_daily_demand(daily_totals, weekly_totals)


AVG_DAILY_DEMAND = f"""{WITH_MARTS}
SELECT date_trunc('week', date)::DATE AS period_start, sum(units) AS total_units,
       period_start + 6 AS period_end, max(date) AS snapshot_date,
       arg_max(stock, date) AS total_inventory_units,
       CASE WHEN total_units > 0 THEN total_units / 7 END AS avg_daily_demand
FROM (SELECT date, coalesce(sum(units_sold), 0) AS units, coalesce(sum(inventory_level), 0) AS stock
      FROM retail_facts WHERE date IS NOT NULL GROUP BY 1)
GROUP BY period_start"""


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc report of the maximum sale revenue per day and channel in 2024."""
    config = adhoc.Report(
        period=Period(datetime.date(2024, 1, 1), datetime.date(2024, 12, 31)),
        aggregation=adhoc.Aggregation("max", "revenue", group_by=["date", "channel"]),
    )
    return adhoc.run_report(direct.sales_overview(spark, data_dir), config)


RUN_REPORT = f"""{WITH_MARTS}
SELECT date, channel, max(revenue) AS revenue FROM sales WHERE year(date) = 2024 GROUP BY ALL"""


def sort_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the product master by cross-project ID, tenant and product ID."""
    product_master = read_dataset(spark, data_dir, "product_master")
    return ordering.sort_by(product_master, ["cross_project_id", "tenant", "id"])


SORT_BY = """
SELECT *, row_number() OVER (ORDER BY cross_project_id, tenant, id) AS sort_position
FROM product_master"""


def sort_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort products by maximum marketplace price, descending with nulls first."""
    marketplace = read_dataset(spark, data_dir, "marketplace")
    max_prices = aggregates.aggregate_grouped(
        marketplace, ["product_id"], "price", "max"
    )
    return ordering.sort_by_metric(
        max_prices, "price", ties=["product_id"], nulls_first=True
    )


SORT_BY_METRIC = """
SELECT product_id, max(price) AS price,
       row_number() OVER (ORDER BY max(price) DESC NULLS FIRST, product_id) AS sort_position
FROM marketplace WHERE product_id IS NOT NULL GROUP BY 1"""


def sort_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per season, sorted from spring to winter."""
    retail = read_dataset(spark, data_dir, "retail")
    season_totals = aggregates.sum_by(retail, ["seasonality"], ["units_sold"])
    return ordering.sort_by_list(
        season_totals, "seasonality", ["Spring", "Summer", "Autumn", "Winter"]
    )


SORT_BY_LIST = """
SELECT seasonality, coalesce(sum(units_sold), 0)::DECIMAL(28,4) AS units_sold,
       row_number() OVER (
           ORDER BY list_position(['Spring', 'Summer', 'Autumn', 'Winter'], seasonality),
                    seasonality
       ) AS sort_position
FROM retail WHERE seasonality IS NOT NULL GROUP BY 1"""


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct dimension values available for filtering partner sales."""
    receipt_lines = read_dataset(spark, data_dir, "partner_batch")
    return ordering.dimension_values(
        receipt_lines, ["country", "shop_name", "consultant_name"]
    )


DIMENSION_VALUES = """
SELECT column_name, value,
       row_number() OVER (PARTITION BY column_name ORDER BY value) AS sort_position
FROM partner_batch UNPIVOT (value FOR column_name IN (country, shop_name, consultant_name))
GROUP BY column_name, value"""


def first_n_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all receipt lines for the first ten shops by name, as the first page of a report."""
    return ordering.first_n_members(
        read_dataset(spark, data_dir, "partner_batch"), "shop_name", 10
    )


FIRST_N_MEMBERS = """
SELECT * FROM partner_batch WHERE shop_name IS NOT NULL
QUALIFY dense_rank() OVER (ORDER BY shop_name) <= 10"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 largest shortages in the inventory mart."""
    inventory = direct.inventory_vs_demand(spark, data_dir)
    return ordering.preview(
        inventory, ["inventory_gap", "date", "store_id", "product_id"]
    )


PREVIEW = f"""{WITH_MARTS}
SELECT *, (row_number() OVER (ORDER BY inventory_gap, date, store_id, product_id))::INT
          AS sort_position
FROM inventory QUALIFY sort_position <= 50"""
