"""Predefined partner queries. Each takes a SparkSession and a directory of raw datasets."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.partner.sales import (
    PartnerSales,
    read_partner_products,
    validate_batches,
)
from tallyhouse.plans.workspace import new_work_dir
from tallyhouse.sources.datasets import read_dataset


def partner_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch for null dates and strings that exceed the length limits."""
    return validate_batches(read_dataset(spark, data_dir, "partner_batch"))


def partner_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the partner sales table."""
    return _load_partner_sales(spark, data_dir).read()


def partner_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the lines rejected for having no matching product."""
    return _load_partner_sales(spark, data_dir).read_rejects()


def _load_partner_sales(spark: SparkSession, data_dir: str) -> PartnerSales:
    sales = PartnerSales(
        spark, new_work_dir(spark, "partner"), new_work_dir(spark, "rejects")
    )
    product_lookup = read_partner_products(spark, data_dir)
    sales.load(read_dataset(spark, data_dir, "partner_batch"), product_lookup)
    return sales
