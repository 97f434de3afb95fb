"""Predefined streaming queries. Each streams a raw dataset's files and returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.workspace import new_work_dir
from tallyhouse.sources.datasets import dataset_glob
from tallyhouse.streaming.jobs import create_stream_job


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order metrics per project and product, keeping the latest restatement."""
    return _run_to_completion(spark, data_dir, "orders_upsert")


def stream_partner_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partner sales table, validating and mapping each batch on arrival."""
    return _run_to_completion(spark, data_dir, "partner_upsert")


def stream_marketplace_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily marketplace revenue per payment method from deduplicated transactions."""
    return _run_to_completion(spark, data_dir, "marketplace_daily")


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock level and shortage flag per store and product."""
    return _run_to_completion(spark, data_dir, "latest_stock")


def stream_applicant_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's current hiring status, with corrections applied."""
    return _run_to_completion(spark, data_dir, "applicant_status")


def stream_campaign_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketplace sales per campaign, limited to the campaign's category."""
    return _run_to_completion(spark, data_dir, "campaign_sales")


def _run_to_completion(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = create_stream_job(spark, name, data_dir, new_work_dir(spark, name))
    return job.catch_up(dataset_glob(spark, data_dir, job.dataset))
