"""Daily load of the second seller platform's raw API responses into tables.

Tables under the root directory::

    products, stock     the latest name and available stock per project and SKU
    orders              the latest totals per project, SKU and day
    unreadable_pages    JSON responses that could not be parsed
    failed_calls        failed stock API calls and their errors

Upserts keep the values from the latest run date for each key and never delete keys. Loads are
therefore idempotent, and run dates can be loaded individually and in any order.
"""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ReportWindow, month_start
from tallyhouse.functions.numbers import safe_ratio, total
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.operators.keyed import upsert_latest
from tallyhouse.operators.sets import union_by_name
from tallyhouse.plans.concurrency import memoize, run_concurrently
from tallyhouse.seller import pages
from tallyhouse.seller.settings import DELIVERY_KEY, filter_run_dates
from tallyhouse.sources.table import Table

LISTING_KEY = ["project", "sku"]
# Lookback window for average daily demand, in days before the stock snapshot date.
DEMAND_DAYS = 30


class PageStore:
    """Manages the tables built from one platform's API responses, stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, window: ReportWindow = ReportWindow()
    ):
        self._spark = spark
        self._root = root
        self._window = window

    def read(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        return Table(self._spark, f"{self._root}/{name}").read()

    def load(
        self, raw_pages: DataFrame, run_dates: Sequence[datetime.date] = ()
    ) -> dict[str, int]:
        """Load the responses for ``run_dates`` (default: all) and return the written row counts."""
        raw_pages = filter_run_dates(raw_pages, run_dates)
        get_catalog, get_stock = (
            memoize(partial(pages.read_endpoint, raw_pages, name))
            for name in pages.ENDPOINT_ITEM_SPECS
        )
        steps = {
            "products": lambda: self._upsert(
                "products", _products(get_catalog()), LISTING_KEY
            ),
            "orders": lambda: self._upsert(
                "orders",
                _aggregate_daily_orders(raw_pages, self._window),
                [*LISTING_KEY, "date"],
                month_start("date"),
            ),
            "stock": lambda: self._upsert(
                "stock", pages.stock_by_sku(get_stock()), LISTING_KEY
            ),
            "unreadable_pages": lambda: self._upsert(
                "unreadable_pages",
                union_by_name(
                    _get_unreadable_pages(get_pages())
                    for get_pages in (get_catalog, get_stock)
                ),
                ["page_id"],
                month_start("run_date"),
            ),
            "failed_calls": lambda: pages.record_failed_calls(
                get_stock(), f"{self._root}/failed_calls"
            ),
        }
        return run_concurrently(self._spark, steps)

    def coverage(self) -> DataFrame:
        """Return each SKU's name, stock, order totals and days of stock coverage."""
        stock = self.read("stock").select(
            *LISTING_KEY,
            F.col("run_date").alias("stock_date"),
            F.col("amount").alias("stock_amount"),
        )
        combined = union_by_name([self.read("products"), self.read("orders"), stock])
        # Each window partition is bounded: one row per day, plus a product row and a stock row.
        age_days = F.datediff(
            F.max("stock_date").over(Window.partitionBy(*LISTING_KEY)), "date"
        )
        recent_quantity = F.when(age_days.between(1, DEMAND_DAYS), F.col("quantity"))
        grouped = combined.withColumn("recent", recent_quantity).groupBy(*LISTING_KEY)
        return grouped.agg(
            *[
                F.max(name).alias(name)
                for name in ("product_name", "stock_date", "stock_amount")
            ],
            total("quantity").alias("orders_amount"),
            total("amount").cast("decimal(38,2)").alias("orders_revenue"),
            safe_ratio(F.max("stock_amount"), F.sum("recent") / DEMAND_DAYS).alias(
                "coverage_days"
            ),
        )

    def _upsert(
        self,
        name: str,
        updates: DataFrame,
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> int:
        table = Table(self._spark, f"{self._root}/{name}", partition)
        return table.merge(
            updates,
            partial(upsert_latest, keys=keys, newest_first=[F.desc("run_date")]),
        )


def _products(product_pages: DataFrame) -> DataFrame:
    products = pages.extract_product_catalog(product_pages).withColumnRenamed(
        "mp_sku", "sku"
    )
    grouped = drop_null_keys(products, ["sku"]).groupBy(*DELIVERY_KEY, "sku")
    return grouped.agg(F.min("product_name").alias("product_name"))


def _aggregate_daily_orders(raw_pages: DataFrame, window: ReportWindow) -> DataFrame:
    """Deduplicate each delivery's postings, then sum quantity and amount per SKU and day."""
    postings = pages.postings_report(raw_pages, window).distinct()
    orders = postings.withColumns(
        {"sku": F.col("offer_id"), "date": F.to_date("processed_at")}
    )
    return sum_by(orders, [*DELIVERY_KEY, "sku", "date"], ["quantity", "amount"])


def _get_unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter(~F.col("readable")).select(
        "page_id", *DELIVERY_KEY, "endpoint"
    )
