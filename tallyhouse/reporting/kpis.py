"""Sales and inventory KPIs for one or more reporting periods."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import safe_ratio, total
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.columns import select_required, to_calendar_date
from tallyhouse.operators.sets import union_by_name
from tallyhouse.reporting.periods import Period, period_totals

# Demand lookback: averaged from this many days before the stock snapshot through the snapshot date.
DEMAND_DAYS = 30


def sales_kpis(sales: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Compute revenue, units and average price per period. Price is 0 unless units are positive."""
    sum_columns = {"total_revenue": "revenue", "total_units": "units_sold"}
    totals = period_totals(sales, periods, sum_columns)
    return totals.withColumn(
        "avg_price", safe_ratio("total_revenue", "total_units", default=0.0)
    )


def monthly_periods(sales: DataFrame) -> DataFrame:
    """Return one period per calendar month that has sales, with its ``total_units``."""
    dated_sales = sales.filter(F.col("date").isNotNull())
    by_month = dated_sales.groupBy(month_start("date").alias("period_start"))
    monthly_units = by_month.agg(total("units_sold").alias("total_units"))
    return monthly_units.withColumn("period_end", F.last_day("period_start"))


def avg_daily_demand(inventory: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the latest stock snapshot and its average daily demand as of each period's end.

    ``periods`` must have ``period_start``, ``period_end`` and ``total_units``. Demand is the
    forecast averaged over the dates with data in the snapshot's ``DEMAND_DAYS`` lookback window,
    regardless of the period's start. Only if the mart has no forecast column does it fall back to
    ``total_units`` (when positive) per calendar day. Without a snapshot, all added columns are null.
    """
    stock = select_required(
        inventory,
        ["date", "inventory_level"],
        ["demand_forecast"],
        table="the inventory mart",
    )
    # Unpartitioned windows are safe below because there is only one row per date or period.
    daily = sum_by(to_calendar_date(stock, ["date"]), ["date"], stock.columns[1:])
    has_forecast = "demand_forecast" in stock.columns
    lookback = Window.orderBy(F.unix_date("date")).rangeBetween(-DEMAND_DAYS, 0)
    avg_forecast = safe_ratio(
        F.sum("demand_forecast").over(lookback), F.count("*").over(lookback)
    )
    snapshots = daily.select(
        F.col("date").alias("period_end"),
        F.struct(
            F.col("date").alias("snapshot_date"),
            F.col("inventory_level").alias("total_inventory_units"),
            (avg_forecast if has_forecast else F.lit(None))
            .cast("double")
            .alias("avg_daily_demand"),
        ).alias("_snapshot"),
    )
    latest_snapshot = F.last("_snapshot", ignorenulls=True).over(
        Window.orderBy("period_end")
    )
    result = (
        union_by_name([periods.withColumn("_is_period", F.lit(True)), snapshots])
        .withColumn("_snapshot", latest_snapshot)
        .filter("_is_period")
        .select(*periods.columns, "_snapshot.*")
    )
    if has_forecast:
        return result
    period_days = F.greatest(F.datediff("period_end", "period_start") + 1, F.lit(1))
    can_estimate = F.col("snapshot_date").isNotNull() & (F.col("total_units") > 0)
    return result.withColumn(
        "avg_daily_demand", F.when(can_estimate, safe_ratio("total_units", period_days))
    )


def inventory_kpis(inventory: DataFrame, periods: DataFrame) -> DataFrame:
    """Extend ``avg_daily_demand`` with days of coverage and the inventory turnover ratio ``itr``.

    Turnover is units sold across both channels divided by store inventory.
    """
    inventory_units = F.col("total_inventory_units")
    return avg_daily_demand(inventory, periods).withColumns(
        {
            "coverage_days": safe_ratio(inventory_units, "avg_daily_demand"),
            "itr": F.when(
                F.col("total_units") > 0, safe_ratio("total_units", inventory_units)
            ),
        }
    )
