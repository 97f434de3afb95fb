"""Campaign uplift and attribution, based on retail revenue in each campaign's category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import retail_revenue
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.operators.intervals import (
    EXACT_DECIMAL_TYPE,
    with_active_interval_totals,
    with_interval_totals,
)
from tallyhouse.plans.workspace import materialize

CAMPAIGN_RUN_KEY = ["campaign_id", "category", "start_date", "end_date"]


def filter_valid_runs(advertising_df: DataFrame) -> DataFrame:
    """Keep advertising rows with a campaign id, a category and ``start_date <= end_date``."""
    return drop_null_keys(advertising_df, CAMPAIGN_RUN_KEY).filter(
        F.col("start_date") <= F.col("end_date")
    )


def get_campaign_runs(advertising_df: DataFrame) -> DataFrame:
    """Return the distinct valid combinations of campaign, category and date range."""
    return filter_valid_runs(advertising_df).select(*CAMPAIGN_RUN_KEY).distinct()


def run_days() -> Column:
    """Return a campaign run's duration in calendar days, including the start and end dates."""
    return F.datediff("end_date", "start_date") + 1


def compute_daily_category_revenue(retail_df: DataFrame) -> DataFrame:
    """Sum ``revenue`` for each ``category`` and ``date`` present in the retail facts."""
    sales_df = retail_df.withColumns(
        {"category": F.col("category_name"), "revenue": retail_revenue()}
    )
    return sum_by(sales_df, ["category", "date"], ["revenue"])


def compute_category_uplift(runs_df: DataFrame, retail_df: DataFrame) -> DataFrame:
    """Compare each run's category revenue with the immediately preceding period of equal length."""
    daily_df = materialize(compute_daily_category_revenue(retail_df))
    run_revenue_df = with_interval_totals(
        runs_df, daily_df, {"revenue_during": "revenue"}, on=["category"]
    )
    comparison_df = with_interval_totals(
        run_revenue_df,
        daily_df,
        {"revenue_before": "revenue"},
        on=["category"],
        start=F.date_sub("start_date", run_days()),
        end=F.date_sub("start_date", 1),
    )
    return comparison_df.withColumn(
        "uplift_ratio", safe_ratio("revenue_during", "revenue_before")
    )


def compute_shared_attribution(runs_df: DataFrame, retail_df: DataFrame) -> DataFrame:
    """Split daily category revenue equally among active campaign runs and sum it per run."""
    revenue_df = compute_daily_category_revenue(retail_df)
    daily_df = with_active_interval_totals(
        revenue_df, runs_df, {"runs": F.lit(1)}, on=["category"]
    )
    revenue_share = safe_ratio("revenue", "runs").cast(EXACT_DECIMAL_TYPE)
    measures = {"sales_days": F.lit(1), "attributed_revenue": revenue_share}
    attributed_df = with_interval_totals(runs_df, daily_df, measures, on=["category"])
    return attributed_df.withColumn(
        "attributed_revenue", F.col("attributed_revenue").cast("double")
    )
