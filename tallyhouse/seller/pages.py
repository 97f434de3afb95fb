"""Parse the second seller platform's raw API responses: catalog, order postings and stock."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import any_of, evaluate_once
from tallyhouse.functions.dates import (
    ReportWindow,
    to_local_timestamp,
    iso_instant,
    month_start,
)
from tallyhouse.functions.text import is_positive_id
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.columns import ids_to_string, select_rename, with_constants
from tallyhouse.operators.filters import (
    filter_equals,
    filter_report_window,
    filter_valid_ids,
)
from tallyhouse.operators.joins import anti_join, semi_join
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.workspace import materialize_with_metrics
from tallyhouse.seller.settings import DELIVERY_KEY
from tallyhouse.sources.csv_files import parse_reports
from tallyhouse.sources.json_files import parse_pages
from tallyhouse.sources.table import Table

log = logging.getLogger(__name__)

PLATFORM = "OZ"
# Maps each JSON endpoint to its response's array field and the schema of the item fields we read.
ENDPOINT_ITEM_SPECS = {
    "products": ("result", "sku bigint, barcode string, offer_id string, name string"),
    "stocks": ("items", "sku bigint, offer_id string, available_stock_count bigint"),
}
# Source-to-target column mapping for catalog items.
CATALOG_COLUMNS = {
    "sku": "mp_id",
    "barcode": "barcode",
    "offer_id": "mp_sku",
    "name": "product_name",
}
POSTING_ENDPOINTS = ("postings_fbo", "postings_fbs")
POSTING_SCHEMA = """
    posting_id bigint, processed_at string, offer_id string, quantity int, amount decimal(12,2),
    warehouse string, carrier string"""
REQUIRED_STOCK_FIELDS = ("sku", "offer_id", "available_stock_count")


def parse_endpoint(pages: DataFrame, endpoint: str) -> DataFrame:
    """Parse a JSON endpoint's pages, adding a ``readable`` flag and an ``items`` array."""
    return parse_pages(
        filter_equals(pages, "endpoint", endpoint),
        "body",
        *ENDPOINT_ITEM_SPECS[endpoint]
    )


def read_endpoint(pages: DataFrame, endpoint: str) -> DataFrame:
    """Parse and materialize an endpoint's pages, logging how many are unreadable or empty."""
    parsed_pages, counts = materialize_with_metrics(
        parse_endpoint(pages, endpoint),
        unreadable=F.count_if(~F.col("readable")),
        empty=F.count_if(F.col("readable") & (_item_count() == 0)),
    )
    if any(counts.values()):
        message = "%s: skipped %d unreadable pages and %d without items"
        log.warning(message, endpoint, counts["unreadable"], counts["empty"])
    return parsed_pages


def extract_product_catalog(product_pages: DataFrame) -> DataFrame:
    """Flatten parsed pages into one row per listed product, with its project and run date."""
    products = ids_to_string(
        product_pages.select(*DELIVERY_KEY, F.inline("items")), ["sku"]
    )
    return select_rename(
        products, {name: name for name in DELIVERY_KEY} | CATALOG_COLUMNS
    )


def parse_postings(pages: DataFrame) -> DataFrame:
    """Parse the FBO and FBS posting reports and union their records by column name."""
    reports = pages.filter(F.col("endpoint").isin(*POSTING_ENDPOINTS)).select(
        *DELIVERY_KEY,
        F.substring_index("endpoint", "_", -1).alias("delivery_schema"),
        "body"
    )
    records = parse_reports(reports, "body", POSTING_SCHEMA)
    return records.withColumn(
        "processed_at", evaluate_once(iso_instant("processed_at"))
    )


def postings_report(
    pages: DataFrame, window: ReportWindow = ReportWindow()
) -> DataFrame:
    """Return the postings within their run date's reporting window, in the window's time zone."""
    postings = parse_postings(pages).withColumn(
        "processed_at", to_local_timestamp("processed_at", window.zone)
    )
    return filter_report_window(postings, "processed_at", "run_date", window)


def stock_by_sku(stock_pages: DataFrame) -> DataFrame:
    """Sum available stock across warehouses per API call (project and run date) and seller SKU.

    An item is included only if it matches a valid ID requested on any page of the same call.
    """
    requested_skus = stock_pages.select(
        *DELIVERY_KEY, F.explode("requested_skus").alias("sku")
    )
    valid_skus = filter_valid_ids(requested_skus, "sku").withColumn(
        "sku", F.col("sku").try_cast("bigint")
    )
    items = semi_join(
        stock_pages.select(*DELIVERY_KEY, F.inline("items")),
        valid_skus,
        [*DELIVERY_KEY, "sku"],
    )
    totals = sum_by(items, [*DELIVERY_KEY, "offer_id"], ["available_stock_count"])
    return with_constants(totals.toDF(*DELIVERY_KEY, "sku", "amount"), mp=PLATFORM)


def stock_call_status(stock_pages: DataFrame) -> DataFrame:
    """Return page and item counts per stock API call, with an ``error`` if it fails validation."""

    def any_item_has(field: str) -> Column:
        return F.count_if(F.exists("items", lambda item: item[field].isNotNull())) > 0

    has_valid_id = F.count_if(F.exists("requested_skus", is_positive_id)) > 0
    item_count = F.sum(_item_count())
    has_missing_field = (item_count > 0) & any_of(
        ~any_item_has(f) for f in REQUIRED_STOCK_FIELDS
    )
    error = F.when(~has_valid_id, "no_valid_id").when(
        has_missing_field, "missing_field"
    )
    return stock_pages.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("page_count"),
        F.count_if(~F.col("readable")).alias("unreadable_pages"),
        F.count_if(F.col("readable") & (_item_count() == 0)).alias("empty_pages"),
        item_count.alias("item_count"),
        error.alias("error"),
    )


def record_failed_calls(stock_pages: DataFrame, table_dir: str) -> int:
    """Write the status of each failed call to a table, then log and return the failure count.

    Existing rows for reprocessed calls are replaced, so a call that now succeeds is removed.
    """
    has_failed = F.col("error").isNotNull()
    calls, counts = materialize_with_metrics(
        stock_call_status(stock_pages), failed=F.count("error")
    )

    def merge_failed_calls(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return anti_join(existing, updates, DELIVERY_KEY).unionByName(
            updates.filter(has_failed)
        )

    table = Table(calls.sparkSession, table_dir, month_start("run_date"))
    if table.exists():
        table.merge(calls, merge_failed_calls)
    else:
        table.replace(calls.filter(has_failed))
    if counts["failed"]:
        log.error("%d stock calls were unusable; see %s", counts["failed"], table_dir)
    return counts["failed"]


def extract_stock(pages: DataFrame, failed_calls_dir: str) -> DataFrame:
    """Return ``stock_by_sku`` for raw pages and record failed calls in ``failed_calls_dir``."""
    stock_pages = read_endpoint(pages, "stocks")
    steps = {
        "stock": lambda: stock_by_sku(stock_pages),
        "failed_calls": lambda: record_failed_calls(stock_pages, failed_calls_dir),
    }
    return run_concurrently(pages.sparkSession, steps)["stock"]


def _item_count() -> Column:
    return F.coalesce(F.array_size("items"), F.lit(0))
