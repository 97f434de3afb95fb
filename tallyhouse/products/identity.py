"""Resolve channel SKUs to shared products and identify duplicate products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.filters import drop_null_keys, filter_equals
from tallyhouse.operators.graph import connected_components
from tallyhouse.plans.lookups import lookup_join
from tallyhouse.plans.workspace import materialize

SHARED_TENANT = "shared"
# Channel ids in ``channel_skus``.
SELLER_CHANNEL = 1
PARTNER_CHANNEL = 8


def shared_products(master_df: DataFrame) -> DataFrame:
    """Return the ``product_id`` of every shared product."""
    return filter_equals(master_df, "tenant", SHARED_TENANT).select(
        F.col("id").alias("product_id")
    )


def shared_listings(skus_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Map each (``tenant``, ``channel_id``, ``sku``) to its shared ``product_id``.

    Listings are joined through the tenant's own product. Rows with a null channel or SKU, or with
    no matching shared product, are dropped. Duplicates are kept.
    """
    mapping_df = master_df.select(
        "tenant",
        F.col("id").alias("own_id"),
        F.col("cross_project_id").alias("product_id"),
    )
    mapping_df = lookup_join(
        mapping_df, shared_products(master_df), ["product_id"], "left_semi"
    )
    listings_df = drop_null_keys(skus_df, ["channel_id", "sku"]).withColumnRenamed(
        "product_id", "own_id"
    )
    matched_df = lookup_join(listings_df, mapping_df, ["tenant", "own_id"])
    return matched_df.select("tenant", "channel_id", "sku", "product_id")


def sku_bridge(skus_df: DataFrame, master_df: DataFrame, channel_id: int) -> DataFrame:
    """Return a channel's distinct (``sku``, shared ``product_id``) pairs across all tenants."""
    listings_df = shared_listings(
        filter_equals(skus_df, "channel_id", channel_id), master_df
    )
    return listings_df.select("sku", "product_id").distinct()


def build_identity_groups(skus_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return each shared product with its group's id (the lowest product id) and size.

    Products that share a SKU on a channel are linked, and each connected component is a group.
    """
    sku_key = ["channel_id", "sku"]
    listings_df = materialize(
        shared_listings(skus_df, master_df).drop("tenant").distinct()
    )
    # Link each product to its SKU's lowest product id to avoid generating all pairwise edges.
    min_products_df = listings_df.groupBy(*sku_key).agg(
        F.min("product_id").alias("b"), F.count("*").alias("products")
    )
    edges_df = lookup_join(
        listings_df, min_products_df.filter(F.col("products") > 1), sku_key
    )
    components_df = connected_components(
        edges_df.select(F.col("product_id").alias("a"), "b")
    )
    return lookup_join(
        shared_products(master_df), components_df, {"product_id": "node"}, "left"
    ).select(
        "product_id",
        F.coalesce("component", "product_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
