"""Predict the risk that a product in stock today is out of stock three days later."""

import datetime
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.models.linear import fit_logistic
from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.plans.workspace import materialize
from tallyhouse.warehouse.facts import RETAIL_KEY

log = logging.getLogger(__name__)

LEAD_DAYS = 3
LOOKBACK_DAYS = 7
# Lower bound in units per day, assumed for products with no recent sales or forecast.
MIN_SALES_VELOCITY = 0.1
# Rounding precision for log days of cover, applied in both training and scoring.
COVER_DECIMAL_PLACES = 2


class RiskResult(NamedTuple):
    """Holdout predictions and their ROC AUC."""

    predictions: DataFrame
    area_under_curve: float | None


def build_stockout_examples(retail_df: DataFrame) -> DataFrame:
    """Build end-of-day features and the ``ran_out`` label for each in-stock fact row.

    ``ran_out`` is null if the inventory level exactly ``LEAD_DAYS`` later is unknown. Each window
    partition holds one row per date for a store and product.
    """
    series_window = Window.partitionBy("store_id", "product_id").orderBy(
        F.unix_date("date")
    )
    lookback_window = series_window.rangeBetween(-LOOKBACK_DAYS, 0)
    future_stock = F.max("inventory_level").over(
        series_window.rangeBetween(LEAD_DAYS, LEAD_DAYS)
    )
    sold = F.col("units_sold").cast("double")
    forecast = F.col("demand_forecast").cast("double")
    demand = F.coalesce((sold + forecast) / 2, sold, forecast)
    sales_velocity = F.greatest(
        F.avg(demand).over(lookback_window), F.lit(MIN_SALES_VELOCITY)
    )
    closing_stock = F.col("inventory_level").cast("double") - F.coalesce(
        sold, sales_velocity
    )
    last_order_date = F.max(F.when(F.col("units_ordered") > 0, F.col("date"))).over(
        lookback_window
    )
    examples_df = drop_null_keys(retail_df, RETAIL_KEY).select(
        *RETAIL_KEY,
        "inventory_level",
        (future_stock <= 0).alias("ran_out"),
        F.greatest(closing_stock / sales_velocity, F.lit(0.0)).alias("cover_days"),
        F.datediff("date", last_order_date).alias("days_since_order"),
    )
    return examples_df.filter(F.col("inventory_level") > 0).drop("inventory_level")


def fit_risk(train_df: DataFrame) -> Column:
    """Fit a logistic regression on the labeled examples and return the risk as a column expression.

    Examples are binned by days of cover in steps of about 1%, so the fit iterates over a few
    thousand weighted rows regardless of input size. If no model can be fitted, fall back to a
    score that decreases as cover increases.
    """
    cover_days = F.col("cover_days")
    days_since_order = F.col("days_since_order")
    log_cover = F.round(F.log1p(cover_days), COVER_DECIMAL_PLACES)
    features = [
        log_cover,
        F.least(F.expm1(log_cover), F.lit(LEAD_DAYS)),
        *[days_since_order == days for days in range(LEAD_DAYS)],
        days_since_order >= LEAD_DAYS,
    ]
    cover_bin = F.expm1(log_cover).alias("cover_days")
    binned_df = (
        drop_null_keys(train_df, ["ran_out"])
        .groupBy(cover_bin, days_since_order, "ran_out")
        .count()
    )
    risk = fit_logistic(binned_df, features, F.col("ran_out"), weight="count")
    return 1 / (1 + cover_days) if risk is None else risk


def predict_held_out(retail_df: DataFrame, holdout_start: datetime.date) -> RiskResult:
    """Score examples from ``holdout_start`` onward, training only on labels known before it."""
    examples_df = materialize(build_stockout_examples(retail_df))
    risk = fit_risk(examples_df.filter(F.date_add("date", LEAD_DAYS) < holdout_start))
    holdout_df = examples_df.filter(F.col("date") >= holdout_start)
    predictions_df = holdout_df.select(*RETAIL_KEY, "ran_out", risk.alias("risk"))
    auc = area_under_curve(predictions_df, "risk", "ran_out")
    log.info("held-out area under the ROC curve: %s", auc)
    return RiskResult(predictions_df, auc)


def area_under_curve(
    df: DataFrame, score_column: str, label_column: str
) -> float | None:
    """Compute ROC AUC: the fraction of (positive, negative) pairs where the positive scores higher.

    Ties count as half. A running count of negatives in score order avoids a cross join.
    """
    positives = F.col("hits")
    negatives = F.col("misses")
    counts_df = df.groupBy(score_column).agg(
        F.count_if(label_column).alias("hits"),
        F.count_if(~F.col(label_column)).alias("misses"),
    )
    cumulative_df = with_running_totals(
        counts_df, [score_column], {"misses_so_far": negatives}
    )
    negatives_below = F.col("misses_so_far") - negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return cumulative_df.agg(
        safe_ratio(F.sum(positives * negatives_below), pair_count)
    ).first()[0]
