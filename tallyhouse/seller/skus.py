"""Validate the SKUs of loaded orders against the product master to find those to register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_ratio, total
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.columns import select_rename, with_constants
from tallyhouse.operators.filters import filter_equals
from tallyhouse.operators.joins import enrich_left
from tallyhouse.operators.sets import COPIES_COLUMN, union_by_name
from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.seller.catalog import NO_SKU, NOT_IN_CATALOG
from tallyhouse.seller.feeds import ORDER_MEASURES
from tallyhouse.seller.settings import DELIVERY_KEY, LOADED, SKIPPED, SellerSettings


def known_skus(channel_skus: DataFrame, settings: SellerSettings) -> Lookup:
    """Build a lookup of the SKUs each project has registered on the feed's channel."""
    channel_df = filter_equals(channel_skus, "channel_id", settings.channel_id)
    known_df = select_rename(
        channel_df, {"tenant": "project", "sku": "product_sku"}
    ).distinct()
    return Lookup(with_constants(known_df, is_known=True))


def unknown_sku_orders(accepted_df: DataFrame, sku_lookup: Lookup) -> DataFrame:
    """Return the loaded order rows with an unregistered SKU."""
    unknown_df = lookup_join(
        accepted_df, sku_lookup, ["project", "product_sku"], "left_anti"
    )
    return unknown_df.select(
        *DELIVERY_KEY, "order_date", "product_sku", "product_name", *ORDER_MEASURES
    )


def sku_statistics(
    offered_df: DataFrame,
    rejects_df: DataFrame,
    duplicates_df: DataFrame,
    sku_lookup: Lookup,
) -> DataFrame:
    """Compute catalog and product master match statistics for each orders delivery.

    ``unmatched_*`` covers products with no SKU in the catalog, and ``unknown_*`` covers SKUs
    missing from the product master. ``status`` shows whether the delivery was loaded or skipped.
    """
    sku_totals_df = offered_df.groupBy(*DELIVERY_KEY, "product_sku").agg(
        F.sum(COPIES_COLUMN).alias("order_rows"),
        total(F.col("orders_revenue") * F.col(COPIES_COLUMN)).alias("orders_revenue"),
    )
    is_unknown = F.col("is_known").isNull()
    matched_df = enrich_left(
        sku_totals_df, sku_lookup, ["project", "product_sku"]
    ).select(
        *DELIVERY_KEY,
        F.lit(1).alias("sku_count"),
        F.when(~is_unknown, 1).alias("known_skus"),
        F.when(is_unknown, 1).alias("unknown_skus"),
        "order_rows",
        F.when(is_unknown, F.col("order_rows")).alias("unknown_rows"),
        "orders_revenue",
        F.when(is_unknown, F.col("orders_revenue")).alias("unknown_revenue"),
    )
    unmatched_df = (
        rejects_df.filter(F.col("reason").isin(NOT_IN_CATALOG, NO_SKU))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count_distinct("product_id").alias("unmatched_products"),
            F.count("*").alias("unmatched_rows"),
            total("orders_revenue").alias("unmatched_revenue"),
        )
    )
    duplicate_counts_df = duplicates_df.select(
        *DELIVERY_KEY, F.col(COPIES_COLUMN).alias("repeated_rows")
    )
    metrics_df = union_by_name([matched_df, unmatched_df, duplicate_counts_df])
    return sum_by(
        metrics_df, DELIVERY_KEY, metrics_df.columns[len(DELIVERY_KEY) :]
    ).withColumns(
        {
            "known_share": safe_ratio("known_skus", "sku_count"),
            "status": F.when(F.col("repeated_rows") > 0, SKIPPED).otherwise(LOADED),
        }
    )
