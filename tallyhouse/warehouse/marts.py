"""Build and publish the four data marts used by reports and dashboards.

Builders take facts with dimension names, from ``Warehouse.read_named`` or directly from ``facts``.
"""

import datetime
import logging
from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import inventory_gap, retail_revenue
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.columns import (
    coerce_temporal,
    to_calendar_date,
    with_constants,
)
from tallyhouse.operators.filters import filter_date_range
from tallyhouse.operators.intervals import with_interval_totals
from tallyhouse.operators.ordering import rank_by_metric
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.sources.published import Published
from tallyhouse.warehouse.star import Warehouse

log = logging.getLogger(__name__)

SALES = "sales_overview"
CATEGORY_REGION = "sales_by_category_region"
INVENTORY = "inventory_vs_demand"
CAMPAIGNS = "campaign_effectiveness"
MARTS = (SALES, CATEGORY_REGION, INVENTORY, CAMPAIGNS)
# Daily marts are partitioned by month. MONTHLY_FACTS maps each to its source fact tables.
MONTH = "month"
MONTHLY_FACTS = {
    SALES: ("fact_retail_sales", "fact_marketplace_sales"),
    CATEGORY_REGION: ("fact_retail_sales",),
    INVENTORY: ("fact_retail_sales",),
}

# String columns whose names contain one of these markers are cast to a temporal type on read.
TEMPORAL_MARKERS = ("date", "month")


def sales_overview(retail: DataFrame, marketplace: DataFrame, *extra: str) -> DataFrame:
    """Union retail and marketplace sales, one row per sale, with any shared ``extra`` columns.

    Retail revenue is computed from units and price; marketplace revenue is the amount charged.
    """
    in_store = with_constants(retail, channel="retail").withColumn(
        "revenue", retail_revenue()
    )
    online = with_constants(
        to_calendar_date(marketplace, ["date"]), channel="marketplace"
    )
    online = online.withColumn("revenue", F.col("total_revenue"))
    columns = ["date", "channel", "units_sold", "revenue", *extra]
    return union_all([in_store.select(*columns), online.select(*columns)])


def sales_by_category_region(retail: DataFrame) -> DataFrame:
    """Return one row per retail sale, with its category, region and revenue."""
    revenue = retail_revenue().alias("revenue")
    return retail.select("date", "category_name", "region_name", "units_sold", revenue)


def inventory_vs_demand(retail: DataFrame) -> DataFrame:
    """Compare inventory with forecast demand for each day, store and product."""
    return retail.select(
        "date",
        "store_id",
        "product_id",
        "category_name",
        "region_name",
        "inventory_level",
        "demand_forecast",
        "units_sold",
        inventory_gap().alias("inventory_gap"),
    )


def campaign_effectiveness(campaigns: DataFrame, retail: DataFrame) -> DataFrame:
    """Compute retail revenue during each campaign and its revenue-to-budget ratio, ``roi``.

    Revenue includes all categories and is attributed in full to each overlapping campaign.
    """
    periods = campaigns.select(
        "campaign_id",
        "campaign_name",
        "category_name",
        "start_date",
        "end_date",
        "duration_days",
        "total_budget",
    )
    totals = with_interval_totals(
        periods, retail, {"revenue_during_campaign": retail_revenue()}
    )
    return totals.withColumn(
        "roi", safe_ratio("revenue_during_campaign", "total_budget")
    )


def rank_campaigns(effectiveness: DataFrame) -> DataFrame:
    """Add the mart's sort key, ``roi_rank``, ranking by descending ROI with nulls first."""
    return rank_by_metric(effectiveness, "roi", "roi_rank", nulls_first=True)


def build_mart(
    warehouse: Warehouse, name: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Build a mart from the warehouse tables, optionally limiting a daily mart to ``months``."""
    retail_table = "fact_retail_sales"
    if name == SALES:
        return sales_overview(
            *[warehouse.read(fact, months) for fact in MONTHLY_FACTS[name]]
        )
    if name == CATEGORY_REGION:
        return sales_by_category_region(warehouse.read_named(retail_table, months))
    if name == INVENTORY:
        return inventory_vs_demand(warehouse.read_named(retail_table, months))
    if name == CAMPAIGNS:
        campaigns = warehouse.read_campaigns()
        return rank_campaigns(
            campaign_effectiveness(campaigns, warehouse.read(retail_table))
        )
    raise _unknown_mart_error(name)


def get_mart_table(spark: SparkSession, marts_dir: str, name: str) -> Published:
    """Return the mart's table, stored as plain Parquet at the fixed path ``<marts_dir>/<name>``."""
    if name not in MARTS:
        raise _unknown_mart_error(name)
    return Published(spark, marts_dir, name, MONTH if name in MONTHLY_FACTS else None)


def publish_mart(rows: DataFrame, marts_dir: str, name: str) -> int:
    """Overwrite an entire mart. Readers see the previous version until the new one is complete.

    Files are sorted by date for daily marts and by ROI rank for the campaign mart.
    """
    if name in MONTHLY_FACTS:
        # Unlike repartition, the rebalance hint splits a skewed month across multiple tasks.
        rows = rows.withColumn(MONTH, month_start("date")).hint("rebalance", MONTH)
    return _publish(rows, get_mart_table(rows.sparkSession, marts_dir, name))


def mart_scan(
    spark: SparkSession,
    marts_dir: str,
    name: str,
    between: tuple[datetime.date, datetime.date] | None = None,
) -> DataFrame:
    """Read a published mart. For daily marts, ``between`` filters by date and prunes partitions."""
    table = get_mart_table(spark, marts_dir, name)
    if between is None or name not in MONTHLY_FACTS:
        return coerce_temporal(table.read().drop(MONTH), TEMPORAL_MARKERS)
    start = between[0].replace(day=1).isoformat()
    end = between[1].isoformat()
    df = table.read(month for month in table.labels() if start <= month <= end)
    return filter_date_range(
        coerce_temporal(df.drop(MONTH), TEMPORAL_MARKERS), *between
    )


def publish_marts(
    spark: SparkSession,
    warehouse_dir: str,
    marts_dir: str,
    names: Iterable[str] = MARTS,
    *,
    changed_only: bool = False,
) -> dict[str, int]:
    """Build and publish marts concurrently, returning the number of rows written to each.

    With ``changed_only``, daily marts overwrite only the month partitions with new facts since the
    last publish, leaving the others untouched. The campaign mart is always fully overwritten.
    If a build fails, that mart keeps its existing data and the job fails after the others finish.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def publish(name: str) -> int:
        table = get_mart_table(spark, marts_dir, name)
        if name not in MONTHLY_FACTS:
            return _publish(build_mart(warehouse, name), table)
        published, versions, months = (
            table.resume(),
            _get_month_versions(warehouse, name),
            None,
        )
        if changed_only and published and published.keys() <= versions.keys():
            unchanged = {
                m: v for m, v in published.items() if v["facts"] == versions[m]["facts"]
            }
            months, versions = (
                sorted(versions.keys() - unchanged.keys()),
                versions | unchanged,
            )
            if not months:
                return 0
        # Facts are already partitioned by month, so the daily marts need no shuffle.
        df = build_mart(warehouse, name, months).withColumn(MONTH, month_start("date"))
        return _publish(df, table, months, versions)

    return run_concurrently(spark, {name: partial(publish, name) for name in names})


def get_last_load_by_month(
    spark: SparkSession, marts_dir: str, name: str
) -> dict[str, int]:
    """Map each month of a daily mart to the warehouse load number at its last publish."""
    versions = get_mart_table(spark, marts_dir, name).resume()
    return {month: version["load_no"] for month, version in versions.items()}


def _get_month_versions(warehouse: Warehouse, name: str) -> dict[str, Any]:
    """Return each month's latest fact directories and the current load number.

    Facts are append-only, so these directories change whenever a month's data changes.
    """
    manifests = {fact: warehouse.table(fact).manifest() for fact in MONTHLY_FACTS[name]}
    load_no = max(manifest.writes for manifest in manifests.values())
    versions: dict[str, Any] = {}
    for fact, manifest in manifests.items():
        for month, folders in manifest.folders.items():
            version = versions.setdefault(month, {"facts": [], "load_no": load_no})
            version["facts"].append(f"{warehouse.path}/{fact}/{folders[-1]}")
    return versions


def _publish(
    rows: DataFrame,
    table: Published,
    months: Sequence[str] | None = None,
    notes: dict[str, Any] | None = None,
) -> int:
    sort_columns = [name for name in ("date", "roi_rank") if name in rows.columns]
    row_count = table.replace(rows, months, sorted_by=sort_columns, notes=notes)
    log.info("published %d rows in %s", row_count, table.path)
    return row_count


def _unknown_mart_error(name: str) -> ValueError:
    return ValueError(f"unknown mart {name!r}; choose from {', '.join(MARTS)}")
