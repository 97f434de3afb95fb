"""Build new dimension members from a staging batch. Dimensions are insert-only (SCD Type 0)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import distinct_ids, distinct_rows
from tallyhouse.operators.joins import anti_join_normalized, lookup_keys
from tallyhouse.operators.keyed import assign_surrogate_keys, get_rows_to_insert
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.lookups import Lookup


def new_categories(existing: DataFrame, retail: DataFrame) -> DataFrame:
    """Return categories with no exact match in the dimension. Retail is their only source."""
    return _new_dimension_members(existing, retail, "category")


def new_payment_methods(existing: DataFrame, marketplace: DataFrame) -> DataFrame:
    """Return payment methods with no exact match in the dimension."""
    return _new_dimension_members(existing, marketplace, "payment_method")


def new_regions(
    existing: DataFrame, retail: DataFrame, marketplace: DataFrame
) -> DataFrame:
    """Return trimmed regions from both sources with no case-insensitive match in the dimension.

    Case variants of a new region within the same batch are inserted as separate members.
    """
    regions = union_all([retail.select("region"), marketplace.select("region")])
    names = distinct_ids(
        regions.select(F.trim("region").alias("region_name")), "region_name"
    )
    new_members = anti_join_normalized(names, existing, "region_name", "region_name")
    return assign_surrogate_keys(existing, new_members, "region_id")


def new_products(
    existing: DataFrame, marketplace: DataFrame, categories: DataFrame | Lookup
) -> DataFrame:
    """Return new products in known categories, keeping each ID's first row by name and category."""
    products = distinct_rows(marketplace, ["product_id", "product_name", "category"])
    matched = lookup_keys(products, {"category": categories})
    return get_rows_to_insert(existing, matched, ["product_id"]).drop("category")


def new_stores(
    existing: DataFrame, retail: DataFrame, regions: DataFrame | Lookup
) -> DataFrame:
    """Return new stores, each with its first region by name that exactly matches ``regions``."""
    matched = lookup_keys(
        distinct_rows(retail, ["store_id", "region"]), {"region": regions}
    )
    return get_rows_to_insert(existing, matched, ["store_id"]).drop("region")


def new_campaigns(
    existing: DataFrame, advertising: DataFrame, categories: DataFrame | Lookup
) -> DataFrame:
    """Return new campaigns in known categories, keeping each ID's first row by name and category."""
    campaigns = advertising.select(
        "campaign_id", F.col("name").alias("campaign_name"), "category"
    )
    matched = lookup_keys(campaigns, {"category": categories})
    return get_rows_to_insert(existing, matched, ["campaign_id"]).drop("category")


def _new_dimension_members(
    existing: DataFrame, staged: DataFrame, column: str
) -> DataFrame:
    name_col = f"{column}_name"
    new_members = (
        distinct_ids(staged, column)
        .toDF(name_col)
        .join(existing, name_col, "left_anti")
    )
    return assign_surrogate_keys(existing, new_members, f"{column}_id")
