"""Predefined product master queries. Each takes a SparkSession and a directory of raw datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.lookups import lookup_join
from tallyhouse.plans.workspace import materialize
from tallyhouse.products import identity
from tallyhouse.sources.datasets import read_datasets


def sku_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map partner SKUs to shared products. A ``product_count`` above 1 overcounts sales."""
    skus_df, master_df = read_datasets(
        spark, data_dir, "channel_skus", "product_master"
    )
    bridge_df = materialize(
        identity.sku_bridge(skus_df, master_df, identity.PARTNER_CHANNEL)
    )
    counts_df = bridge_df.groupBy("sku").agg(F.count("*").alias("product_count"))
    return lookup_join(bridge_df, counts_df, ["sku"]).withColumnRenamed("sku", "ga_sku")


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shared products by common SKUs to find likely duplicates in the product master."""
    skus_df, master_df = read_datasets(
        spark, data_dir, "channel_skus", "product_master"
    )
    return identity.build_identity_groups(skus_df, master_df)
