"""Predict daily units sold by adjusting the source forecast for factors it doesn't capture.

The model is log-linear: discount, promotion, weather, weekday and the competitor's price each
scale the forecast by a learned factor, and the stock on hand caps the result.
"""

import datetime
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.models.linear import fit_linear
from tallyhouse.plans.workspace import materialize, materialize_with_metrics
from tallyhouse.warehouse.facts import RETAIL_KEY

log = logging.getLogger(__name__)

# Caps the log-scale prediction to prevent overflow; the limit is far above any realistic quantity.
MAX_LOG_UNITS = 35.0


class DemandResult(NamedTuple):
    """Holdout predictions, with the mean absolute error of the model and of the source forecast."""

    predictions: DataFrame
    model_error: float | None
    forecast_error: float | None


def fit_demand(history: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit the demand model on retail facts and return a function that adds ``predicted_units``.

    Stockout days are excluded from training because their demand is censored by inventory.
    Prediction never reads ``units_sold`` or ``units_ordered``.
    """
    units = F.col("units_sold")
    stock = F.col("inventory_level")
    train_df = history.filter((units >= 0) & (stock.isNull() | (units < stock)))
    model = fit_linear(train_df, _features(), F.log1p(units), level="weather_condition")

    def predict(facts: DataFrame) -> DataFrame:
        if model is None:
            demand = F.coalesce(F.col("demand_forecast").cast("double"), F.lit(0.0))
        else:
            facts = model(facts)
            demand = F.expm1(F.least("prediction", F.lit(MAX_LOG_UNITS)))
        predicted_units = F.greatest(F.least(demand, stock.cast("double")), F.lit(0.0))
        return facts.withColumn("predicted_units", predicted_units).drop("prediction")

    return predict


def predict_held_out(retail: DataFrame, holdout_start: datetime.date) -> DemandResult:
    """Train on facts before ``holdout_start``, then predict and evaluate from that date onward."""
    predict = fit_demand(materialize(retail.filter(F.col("date") < holdout_start)))
    units = F.col("units_sold")
    forecast = F.col("demand_forecast")
    predictions_df, metrics = materialize_with_metrics(
        predict(retail.filter(F.col("date") >= holdout_start)).select(
            *RETAIL_KEY, units, forecast, "predicted_units"
        ),
        model_error=F.avg(
            F.when(forecast.isNotNull(), F.abs(F.col("predicted_units") - units))
        ),
        forecast_error=F.avg(F.abs(forecast - units).cast("double")),
    )
    log.info(
        "held-out mean absolute error: %(model_error)s, forecast's %(forecast_error)s",
        metrics,
    )
    return DemandResult(predictions_df, **metrics)


def _features() -> list[Column]:
    log_forecast = F.when(F.col("demand_forecast") > 0, F.log1p("demand_forecast"))
    log_stock = F.when(F.col("inventory_level") >= 0, F.log1p("inventory_level"))
    return [
        log_forecast,
        log_forecast.isNull(),
        log_stock,
        log_stock.isNull(),
        # When the forecast is missing, the inventory level is the best proxy for demand.
        F.when(log_forecast.isNull(), log_stock),
        log_forecast.isNull() & log_stock.isNull(),
        F.col("discount"),
        F.col("holiday_promotion"),
        F.log(safe_ratio("price", "competitor_pricing")),
        *[F.weekday("date") == day for day in range(1, 7)],
    ]
