"""Aggregations for the dashboard charts. Each takes a mart and an optional ``Scope``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import weekday_name
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.aggregates import unpivot_metrics, share_of_total, sum_by
from tallyhouse.operators.columns import infer_column_roles, select_required
from tallyhouse.operators.filters import filter_dimensions
from tallyhouse.operators.ordering import (
    POSITION_COLUMN,
    first_n_members,
    descending_order,
    with_row_number,
)
from tallyhouse.reporting.periods import PeriodChoice, filter_period

SALES_MEASURES = ["revenue", "units_sold"]
STOCK_MEASURES = ["inventory_level", "demand_forecast", "units_sold"]
# Maps each stock breakdown dimension to its mart column.
STOCK_DIMENSIONS = {
    "category": "category_name",
    "region": "region_name",
    "store_id": "store_id",
}
CAMPAIGN_METRICS = ("revenue_during_campaign", "total_budget", "roi", "duration_days")
DEFAULT_CAMPAIGN_COUNT = 10


@dataclass(frozen=True)
class Scope:
    """Dashboard filters and breakdown options. An empty list applies no filter.

    ``stock_breakdowns`` selects from ``STOCK_DIMENSIONS`` (all if empty). ``campaign_metrics``
    selects from the campaign mart's numeric columns (``CAMPAIGN_METRICS`` if empty).
    """

    period: PeriodChoice = "full"
    channels: Sequence[str] = ()
    categories: Sequence[str] = ()
    regions: Sequence[str] = ()
    campaigns: Sequence[str] = ()
    campaign_metrics: Sequence[str] = ()
    stock_breakdowns: Sequence[str] = ()

    def __post_init__(self) -> None:
        if unknown := [
            name for name in self.stock_breakdowns if name not in STOCK_DIMENSIONS
        ]:
            raise ValueError(f"can't break stock down by {', '.join(unknown)}")


DEFAULT_SCOPE = Scope()


def daily_by_channel(sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Sum revenue and units per date and channel."""
    return sum_by(
        _filter_channel_sales(sales, scope), ["date", "channel"], SALES_MEASURES
    )


def revenue_by_channel(sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return revenue, units and revenue share per channel, ranked by descending revenue."""
    totals = sum_by(_filter_channel_sales(sales, scope), ["channel"], SALES_MEASURES)
    shares = share_of_total(totals, "revenue", "revenue_share")
    return with_row_number(shares, [descending_order("revenue"), "channel"])


def daily_sales(sales: DataFrame) -> DataFrame:
    """Return the sum and non-null count of each measure per date and channel."""
    return (
        _filter_channel_sales(sales, DEFAULT_SCOPE)
        .groupBy("date", "channel")
        .agg(
            *[F.sum(name).alias(name) for name in SALES_MEASURES],
            *[F.count(name).alias(f"{name}_count") for name in SALES_MEASURES],
        )
    )


def weekday_pattern(sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return average revenue and units per sale (not per day) by weekday, starting with Monday."""
    return weekday_means(daily_sales(sales), scope)


def weekday_means(daily: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute ``weekday_pattern`` from the pre-aggregated output of ``daily_sales``."""
    filtered = filter_dimensions(
        filter_period(daily, scope.period), {"channel": scope.channels}
    )
    group_keys = [
        weekday_name("date").alias("weekday"),
        (F.weekday("date") + 1).alias(POSITION_COLUMN),
    ]
    avg_revenue, avg_units = (
        safe_ratio(F.sum(name), F.sum(f"{name}_count")) for name in SALES_MEASURES
    )
    return filtered.groupBy(*group_keys).agg(
        avg_revenue.alias("avg_revenue"), avg_units.alias("avg_units")
    )


def revenue_by_category(sales: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Sum revenue and units per category, ranked by descending revenue."""
    totals = sum_by(
        _filter_regional_sales(sales, scope), ["category_name"], SALES_MEASURES
    )
    return with_row_number(totals, [descending_order("revenue"), "category_name"])


def revenue_by_region_category(
    sales: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum revenue per region and category."""
    return sum_by(
        _filter_regional_sales(sales, scope),
        ["region_name", "category_name"],
        ["revenue"],
    )


def revenue_pivot(totals: DataFrame, region_columns: Mapping[str, str]) -> DataFrame:
    """Pivot ``revenue_by_region_category`` by region, using the names in ``region_columns``.

    The value is null, not 0, where a category has no sales in a region.
    """
    filtered = filter_dimensions(totals, {"region_name": list(region_columns)})
    agg_exprs = [
        F.sum(F.when(F.col("region_name") == region, F.col("revenue"))).alias(name)
        for region, name in region_columns.items()
    ]
    return filtered.groupBy("category_name").agg(*agg_exprs)


def inventory_series(inventory: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return daily stock totals in long format, with forecast and units sold if available."""
    stock, measures = _filter_inventory(inventory, scope)
    return unpivot_metrics(sum_by(stock, ["date"], measures), ["date"], measures)


def inventory_series_by_dimension(
    inventory: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum the stock measures per date and ``member`` of each selected ``dimension`` in the mart."""
    stock, measures = _filter_inventory(inventory, scope)
    dimensions = list(scope.stock_breakdowns or STOCK_DIMENSIONS)
    dimension_columns = [
        (
            F.col(column).alias(name)
            if column in stock.columns
            else F.lit(None).alias(name)
        )
        for name, column in STOCK_DIMENSIONS.items()
    ]
    unpivoted = stock.select("date", *measures, *dimension_columns).unpivot(
        ["date", *measures], dimensions, "dimension", "member"
    )
    unpivoted = unpivoted.withColumn("member", F.col("member").cast("string"))
    return sum_by(unpivoted, ["dimension", "member", "date"], measures)


def campaign_summary(campaigns: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Sum the scope's metrics per campaign name and rank the campaigns, ignoring the period.

    Any numeric non-ID column can be a metric. ``roi`` is summed like the others, so the meaningful
    ratio is ``roi_calc``: total revenue over total budget, added when both are selected.
    """
    filtered = _filter_campaigns(campaigns, scope)
    requested = scope.campaign_metrics
    available = infer_column_roles(filtered).metrics
    if invalid := [name for name in requested if name not in available]:
        raise ValueError(
            f"not metrics: {', '.join(invalid)}; choose from {', '.join(available)}"
        )
    metrics = (
        list(requested)
        or [name for name in CAMPAIGN_METRICS if name in available]
        or available
    )
    summary = sum_by(filtered, ["campaign_name"], metrics)
    if {"revenue_during_campaign", "total_budget"} <= set(metrics):
        ratio = safe_ratio(
            "revenue_during_campaign", "total_budget", allow_negative=True
        )
        summary = summary.withColumn("roi_calc", ratio)
    sort_keys = [
        descending_order(name)
        for name in ("roi_calc", "roi")
        if name in summary.columns
    ]
    return with_row_number(summary, [*sort_keys[:1], "campaign_name"])


def campaign_chart(campaigns: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return revenue and budget in long format per selected campaign (default: first ten names)."""
    measures = ["revenue_during_campaign", "total_budget"]
    filtered = select_required(
        _filter_campaigns(campaigns, scope),
        ["campaign_name", *measures],
        table="the campaign mart",
    )
    if not scope.campaigns:
        filtered = first_n_members(filtered, "campaign_name", DEFAULT_CAMPAIGN_COUNT)
    return unpivot_metrics(
        sum_by(filtered, ["campaign_name"], measures), ["campaign_name"], measures
    )


def _filter_channel_sales(sales: DataFrame, scope: Scope) -> DataFrame:
    df = select_required(
        sales, ["date", "channel", *SALES_MEASURES], table="the sales mart"
    )
    return filter_dimensions(
        filter_period(df, scope.period), {"channel": scope.channels}
    )


def _filter_regional_sales(sales: DataFrame, scope: Scope) -> DataFrame:
    filters = {"category_name": scope.categories, "region_name": scope.regions}
    required = ["date", *filters, *SALES_MEASURES]
    df = select_required(sales, required, table="the category and region mart")
    return filter_dimensions(filter_period(df, scope.period), filters)


def _filter_inventory(
    inventory: DataFrame, scope: Scope
) -> tuple[DataFrame, list[str]]:
    optional = STOCK_MEASURES[1:]
    df = select_required(
        inventory,
        ["date", "inventory_level"],
        [*optional, *STOCK_DIMENSIONS.values()],
        table="the inventory mart",
    )
    measures = ["inventory_level", *[name for name in optional if name in df.columns]]
    return filter_period(df, scope.period), measures


def _filter_campaigns(campaigns: DataFrame, scope: Scope) -> DataFrame:
    df = select_required(
        campaigns,
        ["campaign_name"],
        infer_column_roles(campaigns).values,
        fallbacks={"campaign_name": "campaign"},
        table="the campaign mart",
    )
    return filter_dimensions(df, {"campaign_name": scope.campaigns})
