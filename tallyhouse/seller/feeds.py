"""Split the daily orders and sales reports into load candidates and rejected rows."""

from abc import ABC, abstractmethod
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import realized_cost
from tallyhouse.functions.numbers import total
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.columns import select_rename, to_calendar_date
from tallyhouse.operators.filters import filter_report_window
from tallyhouse.operators.keyed import deduplicate_by_key, validate_batch_keys
from tallyhouse.operators.sets import COPIES_COLUMN
from tallyhouse.plans.workspace import materialize
from tallyhouse.seller.catalog import Catalog
from tallyhouse.seller.settings import DELIVERY_KEY, SellerSettings

# Source-to-target column mapping for the orders report.
ORDER_COLUMNS = {
    "project": "project",
    "run_date": "run_date",
    "nm_id": "product_id",
    "dt": "order_date",
    "orders_count": "orders_amount",
    "orders_sum_rub": "orders_revenue",
    "buyouts_count": "sales_amount",
    "buyouts_sum_rub": "sales_revenue",
}
ORDER_MEASURES = ["orders_amount", "orders_revenue", "sales_amount", "sales_revenue"]


def order_rows(report: DataFrame) -> DataFrame:
    """Select and rename the orders report columns, and convert ``order_date`` to a date."""
    return to_calendar_date(select_rename(report, ORDER_COLUMNS), ["order_date"])


def prepare_sales(report: DataFrame) -> DataFrame:
    """Normalize the sales report's dates and add ``sale_cost``, each line's realized revenue."""
    sales = to_calendar_date(report, ["order_date", "sale_date"])
    return sales.withColumn("sale_cost", realized_cost())


class DuplicateCheckResult(NamedTuple):
    """All candidate rows, those from deliveries without duplicate keys, and the duplicate rows."""

    offered: DataFrame
    accepted: DataFrame
    duplicates: DataFrame


class Feed(ABC):
    """One report's deliveries, joined to the catalog. Each row is a load candidate or a reject."""

    name: str
    day: str
    measures: list[str]
    revenue: str
    # Optional column holding the number of identical rows that each candidate row represents.
    weight: str | None = None

    def __init__(self, rows: DataFrame, catalog: Catalog, settings: SellerSettings):
        self.rows = rows
        self.catalog = catalog
        self.settings = settings

    @property
    def key(self) -> list[str]:
        """The primary key of the feed's target table."""
        return ["project", self.day, "product_sku"]

    @abstractmethod
    def offered(self) -> DataFrame:
        """Return each delivery's candidate rows, with the key, ``product_name`` and measures."""

    @abstractmethod
    def rejects(self) -> DataFrame:
        """Return the fully or partially rejected report rows, each with a ``reason``."""

    @cached_property
    def deliveries(self) -> DataFrame:
        """One row per delivery, with its ``input_rows`` count."""
        return materialize(
            self.rows.groupBy(*DELIVERY_KEY).agg(F.count("*").alias("input_rows"))
        )

    @cached_property
    def guarded(self) -> DuplicateCheckResult:
        """Candidate rows, materialized once and checked for duplicate keys within each delivery."""
        candidates = materialize(self.offered())
        key = [*self.key, "run_date"]
        return DuplicateCheckResult(
            candidates, *validate_batch_keys(candidates, key, DELIVERY_KEY, self.weight)
        )

    def latest_figures(self) -> DataFrame:
        """Return the latest accepted row per key, as a dry run of loading into an empty table."""
        return deduplicate_by_key(self.guarded.accepted, self.key, [F.desc("run_date")])

    def unmatched_products(self) -> DataFrame:
        """Return each delivery's products with no matching SKU, with row counts and revenue."""
        products = self.rows.groupBy(*DELIVERY_KEY, "product_id").agg(
            F.count("*").alias("row_count"), total(self.revenue).alias("revenue")
        )
        unmatched = self.catalog.attach_reason(products).filter(
            F.col("reason").isNotNull()
        )
        feed_col = F.lit(self.name).alias("feed")
        return unmatched.select(
            feed_col, *DELIVERY_KEY, "product_id", "reason", "row_count", "revenue"
        )

    def _rejects(self, feed_reason: Column, *, needs_name: bool = False) -> DataFrame:
        flagged = self.catalog.attach_reason(self.rows, needs_name=needs_name)
        flagged = flagged.withColumn("reason", F.coalesce(feed_reason, "reason"))
        return flagged.filter(F.col("reason").isNotNull())


class OrdersFeed(Feed):
    """Orders and buyouts per product and order date, within each delivery's restatement window."""

    name = "orders"
    day = "order_date"
    measures = ORDER_MEASURES
    revenue = "orders_revenue"
    weight = COPIES_COLUMN

    def __init__(self, report: DataFrame, catalog: Catalog, settings: SellerSettings):
        super().__init__(order_rows(report), catalog, settings)

    def offered(self) -> DataFrame:
        orders_in_window = filter_report_window(
            self.rows, self.day, "run_date", self.settings.window
        )
        return self.catalog.attach_skus(orders_in_window)

    def rejects(self) -> DataFrame:
        is_in_window = self.settings.window.holds(self.day, "run_date")
        return self._rejects(F.when(~is_in_window, "outside_window"))


class SalesFeed(Feed):
    """Sold order lines, aggregated by sale date, SKU and product name."""

    name = "sales"
    day = "sale_date"
    measures = ["sales_amount", "sales_revenue"]
    revenue = "sale_cost"

    def __init__(self, report: DataFrame, catalog: Catalog, settings: SellerSettings):
        super().__init__(prepare_sales(report), catalog, settings)

    def offered(self) -> DataFrame:
        product_totals = sum_by(
            self.rows,
            [*DELIVERY_KEY, "product_id", self.day],
            ["products_count", "sale_cost"],
        )
        enriched = self.catalog.attach_skus(product_totals, costly_rows=True)
        valid_df = enriched.filter(F.col("product_name").isNotNull())
        revenue_type = product_totals.schema["sale_cost"].dataType
        return valid_df.groupBy(*self.key, "run_date", "product_name").agg(
            F.sum(F.col("products_count") * F.col(COPIES_COLUMN)).alias("sales_amount"),
            F.sum(F.col("sale_cost") * F.col(COPIES_COLUMN))
            .cast(revenue_type)
            .alias("sales_revenue"),
        )

    def rejects(self) -> DataFrame:
        return self._rejects(
            F.when(F.col(self.day).isNull(), "unsold"), needs_name=True
        )
