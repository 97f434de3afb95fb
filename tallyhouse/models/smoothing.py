"""Forecast units per store and product by exponential smoothing with a trend (Holt's method)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.warehouse.facts import RETAIL_KEY

HORIZON_DAYS = 7


def forecast_next_week(
    retail_df: DataFrame, alpha: float = 0.3, beta: float = 0.1
) -> DataFrame:
    """Return the smoothed ``level`` and seven-day unit forecast for each store and product.

    ``alpha`` and ``beta`` are the level and trend smoothing factors. Missing dates are skipped,
    not imputed. The facts have a daily grain, so each collected series is bounded by the date
    range, and the smoothing runs inside the JVM.
    """

    def update_state(state: Column, day: Column) -> Column:
        level = alpha * day["units"] + (1 - alpha) * (state["level"] + state["trend"])
        trend = beta * (level - state["level"]) + (1 - beta) * state["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    observation = F.struct("date", F.col("units_sold").cast("double").alias("units"))
    series_df = (
        drop_null_keys(retail_df, [*RETAIL_KEY, "units_sold"])
        .groupBy("store_id", "product_id")
        .agg(
            F.count("*").alias("observations"),
            F.max("date").alias("last_date"),
            F.sort_array(F.collect_list(observation)).alias("days"),
        )
    )
    initial_state = F.struct(
        F.col("days")[0]["units"].alias("level"), F.lit(0.0).alias("trend")
    )
    final_state = F.aggregate(
        F.slice("days", 2, F.size("days")), initial_state, update_state
    )
    forecast = HORIZON_DAYS * F.col("level") + sum(range(1, HORIZON_DAYS + 1)) * F.col(
        "trend"
    )
    return (
        series_df.select("*", F.inline(F.array(final_state)))
        .withColumn("next_week_units", F.greatest(forecast, F.lit(0.0)))
        .drop("days", "trend")
    )
