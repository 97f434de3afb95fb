"""Control totals for reconciling the staged, dropped and published rows of a refresh."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import retail_revenue
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import is_trimmed
from tallyhouse.operators.aggregates import (
    bounds,
    profile_columns,
    distinct_ids,
    sum_by,
)
from tallyhouse.operators.columns import select_rename, with_constants
from tallyhouse.operators.joins import enrich_left
from tallyhouse.operators.keyed import deduplicate_by_key
from tallyhouse.operators.sets import union_by_name
from tallyhouse.plans.lookups import lookup_join
from tallyhouse.sources.table import NULL_PARTITION
from tallyhouse.warehouse import marts
from tallyhouse.warehouse.facts import MARKETPLACE_KEY, RETAIL_KEY, lowest_per_key
from tallyhouse.warehouse.staging import SOURCES, read_staged
from tallyhouse.warehouse.star import Batch, Warehouse

LOADED = "loaded"
DUPLICATE_KEY = "repeated_key"
# Mart name -> (date column, column summed for the control total).
CONTROL_COLUMNS = {
    marts.SALES: ("date", "revenue"),
    marts.CATEGORY_REGION: ("date", "revenue"),
    marts.INVENTORY: ("date", "inventory_gap"),
    marts.CAMPAIGNS: ("start_date", "total_budget"),
}


def staging_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Profile each staged column: row, null, empty and distinct counts, and string length."""
    return union_by_name(
        profile_columns(read_staged(spark, staging_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in SOURCES
    )


def marts_summary(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Return the row count, date range and control total of each published mart."""
    return union_by_name(
        marts.mart_scan(spark, marts_dir, name).agg(
            F.lit(name).alias("mart_name"),
            *bounds(date_column),
            total(measure).cast("decimal(38,6)").alias("total"),
        )
        for name, (date_column, measure) in CONTROL_COLUMNS.items()
    )


def monthly_marts_summary(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Return each month partition's row count, control total and load number at last publish."""

    def summarize_mart(name: str) -> DataFrame:
        loads = marts.get_last_load_by_month(spark, marts_dir, name)
        load_by_month = F.map_from_arrays(
            F.lit(list(loads)), F.lit(list(loads.values()))
        )
        month_label = F.coalesce(
            F.col(marts.MONTH).cast("string"), F.lit(NULL_PARTITION)
        )
        mart = marts.get_mart_table(spark, marts_dir, name).read()
        return mart.groupBy(F.lit(name).alias("mart_name"), marts.MONTH).agg(
            F.count("*").alias("row_count"),
            total(CONTROL_COLUMNS[name][1]).cast("decimal(38,6)").alias("total"),
            load_by_month.cast("map<string, int>")[month_label].alias("load_no"),
        )

    return union_by_name(map(summarize_mart, marts.MONTHLY_FACTS))


def monthly_sales_totals(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Aggregate published sales, units and revenue by month and channel, including null dates."""
    sales = marts.mart_scan(spark, marts_dir, marts.SALES)
    return sales.groupBy(month_start("date").alias("month"), "channel").agg(
        F.count("*").alias("row_count"),
        total("units_sold").alias("units_sold"),
        total("revenue").alias("revenue"),
    )


def loss_audit(retail: DataFrame, marketplace: DataFrame) -> DataFrame:
    """Return row counts and revenue by source and outcome for a load into an empty warehouse.

    Each row is assigned the first matching outcome, so the counts sum to the source's row count.
    """
    category_rules = {"null_category": F.col("category").isNull()}
    region_rules = {
        "null_region": F.col("region").isNull(),
        "padded_region": ~is_trimmed("region"),
    }
    in_store = _summarize_outcomes(
        retail, category_rules | region_rules, RETAIL_KEY, retail_revenue(), "price"
    )

    known_categories = with_constants(distinct_ids(retail, "category"), _is_known=True)
    online = _summarize_outcomes(
        enrich_left(marketplace, known_categories, ["category"]),
        {
            **category_rules,
            "unknown_category": F.col("_is_known").isNull(),
            **region_rules,
            "null_payment_method": F.col("payment_method").isNull(),
        },
        MARKETPLACE_KEY,
        F.col("total_revenue"),
        "total_revenue",
    )
    return union_by_name(
        outcomes.select(F.lit(source).alias("source"), "*")
        for source, outcomes in {"retail": in_store, "marketplace": online}.items()
    )


def dimension_drift(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Find stores and products whose latest staged record differs from their dimension row.

    Dimensions are insert-only, so this audit surfaces relocated stores and renamed products.
    """
    regions = batch.retail.filter(is_trimmed("region")).withColumnRenamed(
        "region", "region_name"
    )
    checks = [
        ("dim_stores", regions, "store_id", "region_name"),
        ("dim_products", batch.marketplace, "product_id", "product_name"),
    ]
    return union_by_name(
        _find_drifted_members(
            warehouse.read_named(table), staged, key, attribute
        ).select(
            F.lit(table).alias("dimension"), F.lit(attribute).alias("attribute"), "*"
        )
        for table, staged, key, attribute in checks
    )


def _find_drifted_members(
    dimension: DataFrame, staged: DataFrame, key: str, attribute: str
) -> DataFrame:
    records = staged.select(
        F.col(key).alias("member"),
        F.col(attribute).alias("latest_value"),
        F.col("date").cast("date").alias("last_seen"),
    )
    latest = deduplicate_by_key(
        records.dropna(), ["member"], [F.desc("last_seen"), "latest_value"]
    )
    members = select_rename(dimension, {key: "member", attribute: "stored_value"})
    has_changed = ~F.col("stored_value").eqNullSafe(F.col("latest_value"))
    return lookup_join(latest, members, ["member"], costly_rows=True).filter(
        has_changed
    )


def _summarize_outcomes(
    df: DataFrame,
    reject_rules: dict[str, Column],
    keys: Sequence[str],
    revenue: Column,
    through: str,
) -> DataFrame:
    """Aggregate rows and revenue by outcome, deriving duplicates as valid rows minus loaded rows.

    Using ``row_number`` instead would shuffle every duplicate of a skewed key to a single task.
    """
    outcome = F.coalesce(
        *[F.when(rule, name) for name, rule in reject_rules.items()],
        F.lit(DUPLICATE_KEY),
    )
    measures = [F.count("*").alias("row_count"), total(revenue).alias("revenue")]
    staged = df.groupBy(outcome.alias("outcome")).agg(*measures)
    loaded = lowest_per_key(df.filter(outcome == DUPLICATE_KEY), keys, through).agg(
        *measures
    )
    adjustments = loaded.withColumn(
        "outcome", F.explode(F.lit([LOADED, DUPLICATE_KEY]))
    )
    sign = F.when(F.col("outcome") == LOADED, 1).otherwise(-1)
    adjustments = adjustments.withColumns(
        {name: F.col(name) * sign for name in loaded.columns}
    )
    totals = sum_by(staged.unionByName(adjustments), ["outcome"], loaded.columns)
    return totals.filter(F.col("row_count") > 0).withColumn(
        "revenue", F.col("revenue").cast("decimal(38,6)")
    )
