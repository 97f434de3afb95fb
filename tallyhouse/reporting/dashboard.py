"""Compute the overview dashboard from the published marts and store one table per chart."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import EmptyInputError, MissingColumnsError
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.columns import select_required
from tallyhouse.plans.concurrency import memoize, run_concurrently
from tallyhouse.plans.workspace import materialize
from tallyhouse.reporting import breakdowns, kpis
from tallyhouse.reporting.breakdowns import DEFAULT_SCOPE, SALES_MEASURES, Scope
from tallyhouse.reporting.periods import Period, get_mart_date_range, resolve_period
from tallyhouse.sources.table import Table, empty_dataframe
from tallyhouse.warehouse import marts

log = logging.getLogger(__name__)

KPI_TABLE = "kpis"


def revenue_matrix(sales: DataFrame, scope: Scope) -> DataFrame:
    """Pivot category revenue to one column per selected region, or to a map if none is selected."""
    totals = breakdowns.revenue_by_region_category(sales, scope)
    if scope.regions:
        return breakdowns.revenue_pivot(totals, _region_column_names(scope.regions))
    by_region = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("region_name", "revenue")))
    )
    return totals.groupBy("category_name").agg(by_region.alias("revenue_by_region"))


# Maps each breakdown table to its source mart and the function applied to that mart's rollup.
BREAKDOWNS: dict[str, tuple[str, Callable[[DataFrame, Scope], DataFrame]]] = {
    "daily_by_channel": (marts.SALES, breakdowns.daily_by_channel),
    "revenue_by_channel": (marts.SALES, breakdowns.revenue_by_channel),
    "weekday_pattern": (marts.SALES, breakdowns.weekday_means),
    "revenue_by_category": (marts.CATEGORY_REGION, breakdowns.revenue_by_category),
    "revenue_by_region_category": (
        marts.CATEGORY_REGION,
        breakdowns.revenue_by_region_category,
    ),
    "revenue_pivot": (marts.CATEGORY_REGION, revenue_matrix),
    "inventory_series": (marts.INVENTORY, breakdowns.inventory_series),
    "inventory_series_by_dimension": (
        marts.INVENTORY,
        breakdowns.inventory_series_by_dimension,
    ),
    "campaign_summary": (marts.CAMPAIGNS, breakdowns.campaign_summary),
    "campaign_chart": (marts.CAMPAIGNS, breakdowns.campaign_chart),
}


def refresh_dashboard(
    spark: SparkSession, marts_dir: str, output_dir: str, scope: Scope = DEFAULT_SCOPE
) -> dict[str, int]:
    """Overwrite the KPI and breakdown tables under ``output_dir`` and return their row counts.

    The period is resolved against the sales mart and applies to everything except campaigns. Each
    daily mart is read once, pruned to that period's monthly partitions. The scope's dimension
    filters apply only to the breakdowns, not the KPIs. The job fails without a usable sales mart.
    If any other mart is missing or lacks a required column, its tables are skipped with a warning
    and any output from earlier runs is truncated.
    """
    sales = marts.mart_scan(spark, marts_dir, marts.SALES)
    select_required(sales, ["date", "channel", *SALES_MEASURES], table=marts.SALES)
    if (date_range := get_mart_date_range(spark, marts_dir, marts.SALES)) is None:
        raise EmptyInputError(f"{marts.SALES} has no dated rows")
    period = resolve_period(scope.period, date_range)
    scan = partial(marts.mart_scan, spark, marts_dir, between=period)
    loaders = {
        marts.SALES: memoize(
            lambda: materialize(breakdowns.daily_sales(scan(marts.SALES)))
        ),
        marts.CATEGORY_REGION: memoize(
            lambda: _aggregate_regional_sales(scan(marts.CATEGORY_REGION))
        ),
        marts.INVENTORY: memoize(lambda: _aggregate_stock(spark, marts_dir, period)),
        marts.CAMPAIGNS: lambda: scan(marts.CAMPAIGNS),
    }

    def refresh_table(name: str) -> int | None:
        table = Table(spark, f"{output_dir}/{name}")
        if name == KPI_TABLE:
            return table.replace(
                _build_kpi_row(loaders[marts.SALES](), loaders[marts.INVENTORY], period)
            )
        mart_name, build_breakdown = BREAKDOWNS[name]
        try:
            df = build_breakdown(loaders[mart_name](), replace(scope, period=period))
        except (FileNotFoundError, MissingColumnsError) as exc:
            log.warning("skipping %s: %s", name, exc)
            if table.exists():
                table.replace(table.read().limit(0))
            return None
        return table.replace(df)

    row_counts = run_concurrently(
        spark, {name: partial(refresh_table, name) for name in (KPI_TABLE, *BREAKDOWNS)}
    )
    return {name: count for name, count in row_counts.items() if count is not None}


def read_dashboard(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a stored dashboard table by name."""
    return Table(spark, f"{output_dir}/{name}").read()


def _build_kpi_row(
    sales: DataFrame, load_stock: Callable[[], DataFrame], period: Period
) -> DataFrame:
    totals = kpis.sales_kpis(sales, {"selected": period}).drop("period")
    try:
        return kpis.inventory_kpis(load_stock(), totals)
    except (FileNotFoundError, MissingColumnsError) as exc:
        log.warning("leaving the stock figures blank: %s", exc)
        empty_stock = empty_dataframe(
            sales.sparkSession, "date date, inventory_level decimal(18,4)"
        )
        return kpis.inventory_kpis(empty_stock, totals)


def _aggregate_regional_sales(sales: DataFrame) -> DataFrame:
    keys = ["date", "category_name", "region_name"]
    df = select_required(sales, [*keys, *SALES_MEASURES], table=marts.CATEGORY_REGION)
    return materialize(sum_by(df, keys, SALES_MEASURES, keep_nulls=True))


def _aggregate_stock(spark: SparkSession, marts_dir: str, period: Period) -> DataFrame:
    """Sum stock across products for the period and its latest snapshot's demand lookback window."""
    inventory = marts.mart_scan(spark, marts_dir, marts.INVENTORY)
    select_required(inventory, ["date", "inventory_level"], table=marts.INVENTORY)
    snapshot_range = (
        get_mart_date_range(spark, marts_dir, marts.INVENTORY, until=period.end)
        or period
    )
    scan_range = (
        min(snapshot_range.last(kpis.DEMAND_DAYS).start, period.start),
        period.end,
    )
    keys, measures = (
        [name for name in names if name in inventory.columns]
        for names in (
            ["date", *breakdowns.STOCK_DIMENSIONS.values()],
            breakdowns.STOCK_MEASURES,
        )
    )
    df = marts.mart_scan(spark, marts_dir, marts.INVENTORY, between=scan_range)
    return materialize(sum_by(df, keys, measures, keep_nulls=True))


def _region_column_names(regions: Sequence[str]) -> dict[str, str]:
    """Map each region to a column name, with an index to avoid case-insensitive collisions."""
    sanitized = [
        "".join(c if c.isalnum() else "_" for c in region) for region in regions
    ]
    return {
        region: f"r{i}_{name}"
        for i, (region, name) in enumerate(zip(regions, sanitized), 1)
    }
