"""Model entry points. Each takes a SparkSession and a directory of raw datasets."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    campaign_effect,
    demand,
    elasticity,
    segments,
    smoothing,
    stockout,
)
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.warehouse import direct

DEMAND_HOLDOUT_START = datetime.date(2025, 2, 1)
RISK_HOLDOUT_START = datetime.date(2025, 1, 1)


def demand_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's units per store and product using exponential smoothing with a trend."""
    return smoothing.forecast_next_week(
        direct.retail_facts(spark, data_dir, through="units_sold")
    )


def demand_model(
    spark: SparkSession,
    data_dir: str,
    holdout_start: datetime.date = DEMAND_HOLDOUT_START,
) -> DataFrame:
    """Predict units sold for each fact from ``holdout_start`` onward, training on earlier facts."""
    retail = direct.retail_facts(spark, data_dir, through="competitor_pricing")
    return demand.predict_held_out(retail, holdout_start).predictions


def stockout_risk_model(
    spark: SparkSession,
    data_dir: str,
    holdout_start: datetime.date = RISK_HOLDOUT_START,
) -> DataFrame:
    """Predict three-day stockout risk for each in-stock product from ``holdout_start`` onward."""
    retail = direct.retail_facts(spark, data_dir, through="demand_forecast")
    return stockout.predict_held_out(retail, holdout_start).predictions


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of units sold with respect to net price, per category."""
    return elasticity.price_elasticity(
        direct.retail_facts(spark, data_dir, through="discount")
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by category revenue mix."""
    return segments.store_segments(
        direct.retail_facts(spark, data_dir, through="price")
    )


def campaign_incremental_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue per campaign, net of seasonality, prices and other campaigns."""
    return campaign_effect.estimate_incremental_effect(
        read_dataset(spark, data_dir, "advertising"),
        direct.retail_facts(spark, data_dir, through="discount"),
        direct.marketplace_facts(spark, data_dir, through="total_revenue"),
    )
