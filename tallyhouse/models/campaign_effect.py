"""Estimate the incremental revenue of each campaign.

Sales are aggregated into a panel with one row per channel, category and day, and modeled as

    log revenue = category-weekday effect + day effect + price effect * log price + lift * pressure

Advertising ``pressure`` is log(1 + the daily budget of all campaigns running in the category,
relative to its average), so overlapping campaigns have diminishing returns. Week-over-week
differencing removes the category's level, weekday pattern and slow-moving seasonality. The day
fixed effect absorbs shocks common to all categories in a channel.

Price effect and lift are estimated per channel and category, so advertising may be effective in
one and not in another. Noisy lift estimates are shrunk towards the channel mean, more strongly
when the between-category variance is low. Each day's incremental revenue is allocated to the active
campaigns in proportion to budget; campaigns in the same category are not otherwise distinguished.

This is an observational estimate: it assumes that campaigns aren't timed to category-specific
demand shocks. Interpret it together with its standard error.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import net_price, retail_revenue
from tallyhouse.functions.numbers import safe_ratio, total
from tallyhouse.insights.campaigns import CAMPAIGN_RUN_KEY, run_days, filter_valid_runs
from tallyhouse.operators.columns import to_calendar_date
from tallyhouse.operators.intervals import (
    EXACT_DECIMAL_TYPE,
    with_active_interval_totals,
    with_interval_totals,
)
from tallyhouse.plans.lookups import lookup_join
from tallyhouse.plans.workspace import materialize

CHANNELS = ("retail", "marketplace")
SERIES_KEYS = ["channel", "category"]
COMPARISON_DAYS = 7
# Number of alternating passes that fit the day fixed effects and the per-category slopes.
DEMEANING_ITERATIONS = 10
# Each day appears in two weekly differences, inflating a slope's variance by up to this factor.
OVERLAP_FACTOR = 1.5
# A weighted sum of squares below this is treated as floating-point error.
MIN_VARIATION = 1e-9


def estimate_incremental_effect(
    advertising: DataFrame, retail: DataFrame, marketplace: DataFrame
) -> DataFrame:
    """Return each campaign run's category revenue, incremental revenue and standard error.

    ``incremental_roi`` is incremental revenue divided by budget. All three estimates are null if
    the run has no positive budget, or its category has sales but no lift estimate in any channel.
    """
    runs_df = materialize(get_campaign_budgets(advertising))
    panel_df = materialize(
        _with_ad_pressure(build_sales_panel(retail, marketplace), runs_df)
    )
    with_lift_df = lookup_join(
        panel_df, estimate_category_lift(panel_df), SERIES_KEYS, "left"
    )

    baseline_revenue = F.col("revenue") * F.exp(-F.col("lift") * F.col("pressure"))
    std_error = baseline_revenue * F.col("pressure") * F.col("lift_error")
    estimates = {"gain": F.col("revenue") - baseline_revenue}
    estimates |= {
        channel: F.when(F.col("channel") == channel, std_error) for channel in CHANNELS
    }
    measures = {
        name: safe_ratio(value, "spend").try_cast(EXACT_DECIMAL_TYPE)
        for name, value in estimates.items()
    }
    measures |= {
        "cells": F.lit(1),
        "modelled_cells": F.col("lift").isNotNull().cast("int"),
    }
    totals_df = with_interval_totals(
        runs_df,
        with_lift_df,
        {"revenue_during": "revenue", **measures},
        on=["category"],
    )

    daily_budget = F.when(
        (F.col("modelled_cells") > 0) | (F.col("cells") == 0), F.col("daily_budget")
    )
    return totals_df.select(
        *CAMPAIGN_RUN_KEY,
        "total_budget",
        "revenue_during",
        (daily_budget * F.col("gain")).alias("incremental_revenue"),
        (daily_budget * F.hypot(*CHANNELS)).alias("standard_error"),
        safe_ratio(daily_budget * F.col("gain"), "total_budget").alias(
            "incremental_roi"
        ),
    )


def get_campaign_budgets(advertising: DataFrame) -> DataFrame:
    """Return each run's maximum ``total_budget`` and its ``daily_budget`` (null unless positive)."""
    runs_df = (
        filter_valid_runs(advertising)
        .groupBy(*CAMPAIGN_RUN_KEY)
        .agg(F.max("total_budget").alias("total_budget"))
    )
    daily_budget = F.when(
        F.col("total_budget") > 0, safe_ratio("total_budget", run_days())
    )
    return runs_df.withColumn("daily_budget", daily_budget)


def build_sales_panel(retail: DataFrame, marketplace: DataFrame) -> DataFrame:
    """Aggregate revenue, model ``outcome``, log price and fact count by channel, category and day.

    The retail outcome is normalized per listed product, so assortment growth isn't counted as lift.
    """

    def aggregate_channel(
        facts: DataFrame,
        channel: str,
        revenue: Column,
        price: Column,
        denominator: Column,
    ):
        dated_df = to_calendar_date(facts, ["date"]).filter(F.col("date").isNotNull())
        return dated_df.groupBy(F.col("category_name").alias("category"), "date").agg(
            F.lit(channel).alias("channel"),
            total(revenue).alias("revenue"),
            F.log(safe_ratio(F.sum(revenue), denominator)).alias("outcome"),
            F.avg(F.log(price)).alias("log_price"),
            F.count(revenue).alias("facts"),
        )

    retail_panel_df = aggregate_channel(
        retail, "retail", retail_revenue(), net_price(), F.count(retail_revenue())
    )
    marketplace_panel_df = aggregate_channel(
        marketplace, "marketplace", F.col("total_revenue"), F.col("price"), F.lit(1)
    )
    return retail_panel_df.unionByName(marketplace_panel_df)


def estimate_category_lift(panel_df: DataFrame) -> DataFrame:
    """Estimate ``lift`` and ``lift_error`` for each channel and category whose pressure varies.

    Each category's estimate is shrunk towards the channel mean by a random-effects model
    (DerSimonian and Laird, 1986). Window partitions here and below contain one row per category or
    per calendar day.
    """
    slope = F.col("slope")
    variance = F.col("variance")
    tau_squared = F.col("spread")

    def sum_over_channel(value: Column | int, weight: Column) -> Column:
        return F.sum(weight * value).over(Window.partitionBy("channel"))

    weight = 1 / variance
    cochran_q = sum_over_channel(slope**2, weight) - sum_over_channel(
        slope, weight
    ) ** 2 / sum_over_channel(1, weight)
    excess_q = F.greatest(cochran_q - (sum_over_channel(1, F.lit(1)) - 1), F.lit(0.0))
    scale = sum_over_channel(1, weight) - sum_over_channel(
        weight, weight
    ) / sum_over_channel(1, weight)
    slopes_df = _fit_series_slopes(panel_df).withColumn(
        "spread", safe_ratio(excess_q, scale, default=0.0)
    )

    weight, reliability = 1 / (variance + tau_squared), tau_squared / (
        variance + tau_squared
    )
    return slopes_df.select(
        *SERIES_KEYS,
        (
            reliability * slope
            + (1 - reliability)
            * sum_over_channel(slope, weight)
            / sum_over_channel(1, weight)
        ).alias("lift"),
        F.sqrt(
            reliability * variance
            + (1 - reliability) ** 2 / sum_over_channel(1, weight)
        ).alias("lift_error"),
    )


def _fit_series_slopes(panel_df: DataFrame) -> DataFrame:
    """Estimate each series' weighted least-squares ``slope`` on pressure and its ``variance``."""
    day_window = Window.partitionBy("channel", "date")
    series_window = Window.partitionBy(*SERIES_KEYS)
    weight, x, p, residual = map(F.col, ("weight", "x", "p", "rest"))

    def fit_slope(target: Column, regressor: Column) -> Column:
        sum_squares = (
            F.sum(weight * regressor * regressor).over(series_window) + MIN_VARIATION
        )
        return F.sum(weight * regressor * target).over(series_window) / sum_squares

    # Residualize pressure on price so that the two slopes can be fitted separately.
    fit_df = _weekly_differences(panel_df).select(
        *SERIES_KEYS,
        "date",
        "weight",
        "p",
        (x - fit_slope(x, p) * p).alias("x"),
        F.col("y").alias("rest"),
        F.lit(0.0).alias("slope"),
        (1 - weight / F.sum(weight).over(day_window)).alias("others_share"),
    )
    for _ in range(DEMEANING_ITERATIONS):
        day_effect = F.sum(weight * residual).over(day_window) / F.sum(weight).over(
            day_window
        )
        fit_df = fit_df.withColumn("rest", residual - day_effect).withColumn(
            "step", fit_slope(residual, x)
        )
        explained = F.col("step") * x + fit_slope(residual, p) * p
        fit_df = fit_df.withColumns(
            {"slope": F.col("slope") + F.col("step"), "rest": residual - explained}
        )

    # A day with only one category is fully absorbed by the day effect and adds no information.
    information = F.sum(weight * x * x * F.col("others_share"))
    residual_variance = safe_ratio(
        F.sum(weight * residual * residual) + MIN_VARIATION, F.sum("others_share") - 2
    )
    variance = F.when(
        information > MIN_VARIATION, OVERLAP_FACTOR * residual_variance / information
    )
    slopes_df = fit_df.groupBy(*SERIES_KEYS).agg(
        F.max("slope").alias("slope"), variance.alias("variance")
    )
    return slopes_df.dropna()


def _with_ad_pressure(panel_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    measures = {"spend": F.col("daily_budget").cast(EXACT_DECIMAL_TYPE)}
    spend = F.col("spend").cast("double")
    avg_spend = F.avg(spend).over(Window.partitionBy("category"))
    pressure = F.log1p(safe_ratio(spend, avg_spend, default=0.0))
    return with_active_interval_totals(
        panel_df, runs_df, measures, on=["category"]
    ).withColumn("pressure", pressure)


def _weekly_differences(panel_df: DataFrame) -> DataFrame:
    """Compute week-over-week differences in outcome ``y``, pressure ``x`` and log price ``p``."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date("date"))
    lag_window = series_window.rangeBetween(-COMPARISON_DAYS, -COMPARISON_DAYS)
    variables = {"y": "outcome", "x": "pressure", "p": "log_price"}
    fact_count = F.col("facts").cast("double")
    prev_fact_count = F.max("facts").over(lag_window)
    return panel_df.select(
        *SERIES_KEYS,
        "date",
        safe_ratio(fact_count * prev_fact_count, fact_count + prev_fact_count).alias(
            "weight"
        ),
        *[
            (F.col(v) - F.max(v).over(lag_window)).alias(name)
            for name, v in variables.items()
        ],
    ).dropna()
