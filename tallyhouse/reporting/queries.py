"""Predefined report queries. Each takes a SparkSession and the raw data directory."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.columns import to_calendar_date
from tallyhouse.operators.filters import snapshot_as_of
from tallyhouse.operators.ordering import POSITION_COLUMN, preview
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.workspace import materialize, new_work_dir
from tallyhouse.reporting import adhoc, breakdowns, dashboard, kpis
from tallyhouse.reporting.adhoc import Aggregation, Report
from tallyhouse.reporting.breakdowns import DEFAULT_SCOPE, Scope
from tallyhouse.reporting.periods import Period, resolve_all_presets, get_date_range
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.exports import read_report
from tallyhouse.warehouse import direct, facts, marts

# Result type of a single sum over units. Re-aggregating daily sums would needlessly widen it.
UNITS_SUM_TYPE = "decimal(28,4)"
YEAR_END = datetime.date(2024, 12, 31)
MAIN_REGIONS = ("Central", "East", "North", "South", "West")
RECENT_STOCK_GAP = Report(
    period="last_90",
    filters={"region_name": ["North", "South", "Central"], "category_name": []},
    aggregation=Aggregation("avg", "inventory_gap", group_by=["date", "category_name"]),
)
HOME_AND_CARE_CAMPAIGNS = Report(
    period=Period(datetime.date(2024, 4, 1), YEAR_END),
    filters={"category_name": ["Kitchenware", "Skin Care", "Décor"]},
)
UNITS_PER_STORE_PRODUCT = Report(
    aggregation=Aggregation("sum", "units_sold", ["store_id", "product_id"])
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, refresh the dashboard for the last 30 days and return its KPIs."""
    marts_dir = new_work_dir(spark, "marts")
    output_dir = new_work_dir(spark, "dashboard")
    retail = materialize(direct.retail_facts(spark, data_dir, through="price"))
    builders = {
        marts.SALES: lambda: marts.sales_overview(
            retail, direct.marketplace_facts(spark, data_dir, through="total_revenue")
        ),
        marts.CATEGORY_REGION: lambda: marts.sales_by_category_region(retail),
        marts.INVENTORY: lambda: marts.inventory_vs_demand(retail),
        marts.CAMPAIGNS: lambda: marts.campaign_effectiveness(
            direct.campaign_facts(spark, data_dir), retail
        ),
    }

    def publish(name: str) -> int:
        return marts.publish_mart(builders[name](), marts_dir, name)

    run_concurrently(spark, {name: partial(publish, name) for name in builders})
    dashboard.refresh_dashboard(spark, marts_dir, output_dir, Scope(period="last_30"))
    kpi_df = dashboard.read_dashboard(spark, output_dir, dashboard.KPI_TABLE)
    unit_casts = {
        n: F.col(n).cast(UNITS_SUM_TYPE)
        for n in ("total_units", "total_inventory_units")
    }
    return kpi_df.withColumns(unit_casts).drop(
        "avg_price", "avg_daily_demand", "coverage_days"
    )


def report_grouped_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the average inventory gap per day and category for three regions (last 90 days)."""
    return _export_and_read(
        direct.inventory_vs_demand(spark, data_dir), marts.INVENTORY, RECENT_STOCK_GAP
    )


def report_rows_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export campaigns in three categories that started between April and December 2024."""
    campaigns = direct.campaign_effectiveness(spark, data_dir)
    return _export_and_read(campaigns, marts.CAMPAIGNS, HOME_AND_CARE_CAMPAIGNS)


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, average, count, min and max of each numeric column in the inventory mart."""
    return adhoc.column_totals(direct.inventory_vs_demand(spark, data_dir))


def report_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct filter values for each string column in the inventory mart."""
    return adhoc.filter_options(direct.inventory_vs_demand(spark, data_dir))


def report_period_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period preset's date range and row count for the inventory and campaign marts."""
    # Both marts have the same grain and dates as their facts, so skip computing their measures.
    facts_by_mart = {
        marts.INVENTORY: direct.retail_facts(spark, data_dir, through="product_id"),
        marts.CAMPAIGNS: direct.campaign_facts(spark, data_dir),
    }
    return union_all(
        adhoc.period_options(df).select(F.lit(name).alias("mart_name"), "*")
        for name, df in facts_by_mart.items()
    )


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the report on units sold per store and product."""
    result = adhoc.run_report(
        direct.inventory_vs_demand(spark, data_dir), UNITS_PER_STORE_PRODUCT
    )
    return preview(result, UNITS_PER_STORE_PRODUCT.aggregation.group_by)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and average price across both channels for each period preset."""
    sales = direct.sales_overview(spark, data_dir)
    daily_sales = materialize(sum_by(sales, ["date"], breakdowns.SALES_MEASURES))
    kpi_df = kpis.sales_kpis(
        daily_sales, resolve_all_presets(get_date_range(daily_sales))
    )
    return kpi_df.withColumn("total_units", F.col("total_units").cast(UNITS_SUM_TYPE))


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock, daily demand, coverage and turnover for each calendar month."""
    measures = ["inventory_level", "demand_forecast", "units_sold"]
    in_store = materialize(
        sum_by(direct.inventory_vs_demand(spark, data_dir), ["date"], measures)
    )
    online = direct.marketplace_facts(spark, data_dir, through="units_sold")
    channels = [in_store, to_calendar_date(online, ["date"])]
    sales = union_all(df.select("date", "units_sold") for df in channels)
    return kpis.inventory_kpis(in_store, kpis.monthly_periods(sales)).select(
        F.col("period_start").alias("month"),
        "snapshot_date",
        F.col("total_inventory_units").cast(UNITS_SUM_TYPE),
        "avg_daily_demand",
        "coverage_days",
        "itr",
    )


def stock_snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of_date: datetime.date = YEAR_END
) -> DataFrame:
    """Return the latest inventory mart snapshot on or before ``as_of_date``."""
    # The date is part of the key, so filter to the snapshot first and deduplicate only those rows.
    valid_df = read_dataset(spark, data_dir, "retail").filter(
        facts.has_loadable_names()
    )
    snapshot = facts.retail_facts(
        snapshot_as_of(valid_df, as_of_date), through="demand_forecast"
    )
    return marts.inventory_vs_demand(snapshot)


def daily_by_channel(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return revenue and units per day and channel."""
    return breakdowns.daily_by_channel(direct.sales_overview(spark, data_dir), scope)


def revenue_by_channel(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return revenue, units and revenue share per channel."""
    ranked = breakdowns.revenue_by_channel(
        direct.sales_overview(spark, data_dir), scope
    )
    return ranked.withColumn(POSITION_COLUMN, F.col(POSITION_COLUMN).cast("int"))


def weekday_pattern(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return average revenue and units per sale for each day of the week."""
    return breakdowns.weekday_pattern(direct.sales_overview(spark, data_dir), scope)


def revenue_by_category(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return revenue and units per retail category, ranked by revenue."""
    ranked = breakdowns.revenue_by_category(
        direct.sales_by_category_region(spark, data_dir), scope
    )
    return ranked.withColumn(POSITION_COLUMN, F.col(POSITION_COLUMN).cast("int"))


def revenue_by_region_category(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return retail revenue per region and category."""
    sales = direct.sales_by_category_region(spark, data_dir)
    return breakdowns.revenue_by_region_category(sales, scope)


def revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retail revenue to one row per category and one column per main region."""
    revenue = revenue_by_region_category(spark, data_dir)
    return breakdowns.revenue_pivot(
        revenue, {region: region.lower() for region in MAIN_REGIONS}
    )


def inventory_series(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return total stock, forecast demand and units sold per day, in long format."""
    return breakdowns.inventory_series(
        direct.inventory_vs_demand(spark, data_dir), scope
    )


def inventory_series_by_dimension(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return daily stock, forecast demand and units sold by category, by region and by store."""
    inventory = direct.inventory_vs_demand(spark, data_dir)
    return breakdowns.inventory_series_by_dimension(inventory, scope)


def campaign_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return revenue, budget, ROI and duration per campaign name, ranked by recomputed ROI."""
    return breakdowns.campaign_summary(
        direct.campaign_effectiveness(spark, data_dir), scope
    )


def campaign_default_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue versus budget for the first ten campaign names."""
    return breakdowns.campaign_chart(direct.campaign_effectiveness(spark, data_dir))


def _export_and_read(mart: DataFrame, mart_name: str, config: Report) -> DataFrame:
    """Publish a mart, export a report from it and read it back (empty if nothing was exported)."""
    spark = mart.sparkSession
    marts_dir = new_work_dir(spark, "marts")
    output_dir = new_work_dir(spark, "report")
    marts.publish_mart(mart, marts_dir, mart_name)
    if adhoc.export_report(spark, marts_dir, mart_name, config, output_dir) is None:
        return adhoc.run_report(mart.limit(0), config)
    return read_report(spark, output_dir)
