"""Joins to dimension and lookup tables. Null join keys never match.

All joins use ``lookup_join``, which broadcasts based only on measured size and salts hot keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.text import normalize_name
from tallyhouse.plans.lookups import Lookup, lookup_join


def lookup_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame | Lookup]
) -> DataFrame:
    """For each dimension ``x``, look up ``x_id`` by an exact match of column ``x`` to ``x_name``.

    Rows with no match in a dimension are dropped.
    """
    for name, dimension in dimensions.items():
        df = lookup_join(df, dimension, {name: f"{name}_name"})
    return df


def star_join(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame | Lookup]
) -> DataFrame:
    """Join each dimension ``x`` on ``x_id``, in order, to add its attributes."""
    for name, dimension in dimensions.items():
        fact_df = lookup_join(fact_df, dimension, [f"{name}_id"])
    return fact_df


def enrich_left(
    df: DataFrame, lookup: DataFrame | Lookup, on: Sequence[str]
) -> DataFrame:
    """Left join ``lookup``. Unmatched rows get nulls, and multiple matches produce one row each."""
    return lookup_join(df, lookup, on, "left")


def semi_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose join key exists in ``other_df``."""
    return lookup_join(df, other_df.select(*on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose join key does not exist in ``other_df``."""
    return lookup_join(df, other_df.select(*on).distinct(), on, "left_anti")


def anti_join_normalized(
    df: DataFrame, other_df: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Keep rows whose name is not in ``other_df``, ignoring case and surrounding spaces."""
    names_df = other_df.select(normalize_name(right_on).alias("_name"))
    return anti_join(
        df.withColumn("_name", normalize_name(left_on)), names_df, ["_name"]
    ).drop("_name")
