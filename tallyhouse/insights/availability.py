"""Store stock availability and demand forecast accuracy.

Facts are unique per day, store and product, so a window partitioned by store and product has at
most one row per calendar day, regardless of store size or product popularity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import mean, safe_ratio, total
from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.reporting.kpis import DEMAND_DAYS
from tallyhouse.warehouse.facts import RETAIL_KEY

LISTING_KEY = ["store_id", "product_id"]


def compute_stock_coverage(
    retail_df: DataFrame, demand_days: int = DEMAND_DAYS
) -> DataFrame:
    """Compute days of supply per store and product from last known stock and recent forecasts."""
    inventory_date = F.when(F.col("inventory_level").isNotNull(), F.col("date"))
    stock_date = F.max(inventory_date).over(Window.partitionBy(*LISTING_KEY))
    recent_df = (
        drop_null_keys(retail_df, RETAIL_KEY)
        .withColumn("stock_date", stock_date)
        .filter(F.datediff("stock_date", "date").between(0, demand_days))
    )
    latest_level = F.when(
        F.col("date") == F.col("stock_date"), F.col("inventory_level")
    )
    stock_df = recent_df.groupBy(*LISTING_KEY, "stock_date").agg(
        F.max(latest_level).alias("inventory_level"),
        mean("demand_forecast").alias("avg_daily_demand"),
    )
    return stock_df.withColumn(
        "coverage_days", safe_ratio("inventory_level", "avg_daily_demand")
    )


def find_stockout_runs(retail_df: DataFrame) -> DataFrame:
    """Find runs of consecutive stockout days per store and product, with total forecast demand."""
    stockouts_df = drop_null_keys(retail_df, RETAIL_KEY).filter(
        F.col("inventory_level") <= 0
    )
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    run_key = F.date_sub(
        "date", F.row_number().over(Window.partitionBy(*LISTING_KEY).orderBy("date"))
    )
    grouped = stockouts_df.withColumn("run", run_key).groupBy(*LISTING_KEY, "run")
    return grouped.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").cast("int").alias("run_days"),
        total("demand_forecast").alias("missed_demand"),
    ).drop("run")


def compute_forecast_accuracy(retail_df: DataFrame) -> DataFrame:
    """Compute the source forecast's signed and absolute error per month, category and region."""
    error = F.col("demand_forecast") - F.col("units_sold")
    grouped = drop_null_keys(
        retail_df, ["date", "demand_forecast", "units_sold"]
    ).groupBy(
        month_start("date").alias("month"),
        F.col("category_name").alias("category"),
        F.col("region_name").alias("region"),
    )
    errors_df = grouped.agg(
        F.count("*").alias("fact_count"),
        F.sum("units_sold").alias("units_sold"),
        F.sum(error).alias("total_error"),
        F.sum(F.abs(error)).alias("absolute_error"),
    )
    return errors_df.withColumn(
        "error_ratio", safe_ratio("absolute_error", "units_sold")
    )
