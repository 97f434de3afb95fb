"""Factory for creating streaming jobs by name, along with the static datasets they need."""

from pyspark.sql import SparkSession

from tallyhouse.partner.sales import read_partner_products
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.streaming.totals import CampaignSales, MarketplaceDaily
from tallyhouse.streaming.upserts import (
    ApplicantStatus,
    LatestStock,
    OrdersUpsert,
    PartnerUpsert,
)

STREAMS = (
    "orders_upsert",
    "partner_upsert",
    "marketplace_daily",
    "latest_stock",
    "applicant_status",
    "campaign_sales",
)


def create_stream_job(
    spark: SparkSession, name: str, data_dir: str, root: str
) -> StreamJob:
    """Create the job ``name``, with its tables under ``root`` and static data from ``data_dir``."""
    match name:
        case "orders_upsert":
            return OrdersUpsert(spark, root)
        case "partner_upsert":
            return PartnerUpsert(spark, root, read_partner_products(spark, data_dir))
        case "marketplace_daily":
            return MarketplaceDaily(
                spark, root, read_dataset(spark, data_dir, "retail")
            )
        case "latest_stock":
            return LatestStock(spark, root)
        case "applicant_status":
            return ApplicantStatus(spark, root)
        case "campaign_sales":
            return CampaignSales(
                spark, root, read_dataset(spark, data_dir, "advertising")
            )
    raise ValueError(f"unknown stream {name!r}; choose from {', '.join(STREAMS)}")
