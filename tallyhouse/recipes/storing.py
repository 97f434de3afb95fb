"""Recipes for writing tables and reading them back. Each writes to a new working directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import columns, joins
from tallyhouse.operators.keyed import deduplicate_by_key
from tallyhouse.partner.sales import validate_batches
from tallyhouse.partner.sql import PARTNER_BATCH_VALIDATION
from tallyhouse.plans.workspace import new_work_dir
from tallyhouse.recruiting.entities import VACANCY, get_latest_records
from tallyhouse.recruiting.sql import WITH_RECORDS
from tallyhouse.sources import exports, json_files
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.rejects import RejectLog
from tallyhouse.sources.table import Table
from tallyhouse.warehouse import direct, marts
from tallyhouse.warehouse.sql import MART_SALES_BY_CATEGORY_REGION, WITH_MARTS


def json_records_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the seller catalog through JSON records, preserving leading zeros in barcodes."""
    catalog = read_dataset(spark, data_dir, "seller_catalog")
    return json_files.round_trip_json_records(catalog, new_work_dir(spark, "catalog"))


JSON_RECORDS_IO = "SELECT * FROM seller_catalog"


def typed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast partner receipt columns to the target schema, rounding money to cents."""
    target_schema = """
        batch_id bigint, sold_on date, sku string, consultant string, shop string,
        purchase_value decimal(19,2), shop_value decimal(19,2), units decimal(18,4),
        country string"""
    return columns.typed_batch(
        read_dataset(spark, data_dir, "partner_batch"), target_schema
    )


TYPED_BATCH = """
SELECT batch_id, date AS sold_on, ga_sku AS sku, consultant_name AS consultant, shop_name AS shop,
       round(revenue_in_purchase_price, 2)::DECIMAL(19,2) AS purchase_value,
       round(revenue_in_shop_price, 2)::DECIMAL(19,2) AS shop_value, amount AS units, country
FROM partner_batch"""


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stock levels, then overwrite the table with its own rows deduplicated by ID."""
    table = Table(spark, new_work_dir(spark, "counts"))
    table.replace(read_dataset(spark, data_dir, "stock_levels"))
    table.replace(deduplicate_by_key(table.read(), ["id"]))
    return table.read()


TABLE_OVERWRITE = """
SELECT * FROM stock_levels
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_updated_date, product_id, channel_id, amount, warehouse) = 1"""


def mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a single mart directly from source data, without a persisted warehouse."""
    marts_dir = new_work_dir(spark, "marts")
    mart_df = direct.sales_by_category_region(spark, data_dir)
    marts.publish_mart(mart_df, marts_dir, marts.CATEGORY_REGION)
    return marts.mart_scan(spark, marts_dir, marts.CATEGORY_REGION)


MART_PUBLISH = MART_SALES_BY_CATEGORY_REGION


def mart_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holiday season from the published inventory mart, pruning partitions by month."""
    marts_dir = new_work_dir(spark, "marts")
    marts.publish_mart(
        direct.inventory_vs_demand(spark, data_dir), marts_dir, marts.INVENTORY
    )
    date_range = (datetime.date(2024, 11, 15), datetime.date(2025, 1, 10))
    return marts.mart_scan(spark, marts_dir, marts.INVENTORY, between=date_range)


MART_SCAN = f"{WITH_MARTS} SELECT * FROM inventory WHERE date BETWEEN '2024-11-15' AND '2025-01-10'"


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a dated snapshot of the channel SKUs."""
    export_dir = new_work_dir(spark, "snapshots")
    skus = read_dataset(spark, data_dir, "channel_skus")
    exports.export_snapshot(skus, export_dir, datetime.date(2025, 3, 19))
    return exports.snapshot_table(spark, export_dir).read()


SNAPSHOT_EXPORT = "SELECT DATE '2025-03-19' AS snapshot_date, * FROM channel_skus"


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vacancies as CSV with timestamps in Moscow time."""
    report_dir = new_work_dir(spark, "report")
    vacancies = get_latest_records(
        read_dataset(spark, data_dir, "recruiting_records"), VACANCY
    )
    report_columns = ["vacancy_id", "position", "current_state", "created", "recruiter"]
    exports.export_csv_report(
        vacancies, report_dir, report_columns, zone="Europe/Moscow"
    )
    return exports.read_report(spark, report_dir)


REPORT_EXPORT = f"""{WITH_RECORDS}
SELECT vacancy_id, position, current_state, created AT TIME ZONE 'Europe/Moscow' AS created,
       recruiter
FROM vacancies"""


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the rows of rejected partner batches so the partner can be asked to resend them."""
    receipt_lines = read_dataset(spark, data_dir, "partner_batch")
    invalid_batches = validate_batches(receipt_lines).filter(~F.col("accepted"))
    rejected_df = joins.semi_join(receipt_lines, invalid_batches, ["batch_id"])
    log = RejectLog(spark, new_work_dir(spark, "rejects"))
    log.append("refused_batches", rejected_df)
    return log.read("refused_batches", rejected_df.drop("batch_id").schema.toDDL())


REJECT_LOG = f"""
SELECT 'refused_batches' AS job, partner_batch.*
FROM partner_batch JOIN ({PARTNER_BATCH_VALIDATION}) USING (batch_id) WHERE NOT accepted"""
