"""Streaming upserts that keep the latest record per key.

Recency is determined by column values, so the result is independent of arrival order, batch
boundaries and replays.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ReportWindow, month_start
from tallyhouse.functions.measures import inventory_gap
from tallyhouse.operators.aggregates import distinct_rows
from tallyhouse.operators.filters import drop_null_keys, filter_report_window
from tallyhouse.operators.joins import anti_join, semi_join
from tallyhouse.operators.keyed import upsert_latest
from tallyhouse.partner.sales import PartnerSales
from tallyhouse.plans.lookups import Lookup
from tallyhouse.plans.workspace import materialize
from tallyhouse.recruiting.entities import (
    APPLICANT_LOG,
    get_latest_records,
    latest_first_order,
)
from tallyhouse.recruiting.reports import APPLICATION_KEY, application_status
from tallyhouse.seller.feeds import ORDER_MEASURES, order_rows
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.rejects import batch_partition
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import StreamJob


class OrdersUpsert(StreamJob):
    """Upsert daily order metrics per project and product, keeping the latest report's values."""

    dataset = "orders_report"
    key = ["project", "product_id", "order_date"]

    def __init__(
        self, spark: SparkSession, root: str, window: ReportWindow = ReportWindow()
    ):
        super().__init__(spark, root)
        self.table = Table(spark, f"{root}/orders", partition=month_start("order_date"))
        self._window = window

    def apply(self, batch: DataFrame) -> None:
        orders = drop_null_keys(order_rows(batch), ["product_id"])
        updates = filter_report_window(orders, "order_date", "run_date", self._window)
        sort_order = [F.desc("run_date"), *ORDER_MEASURES]
        self.table.merge(
            updates.select(*self.key, "run_date", *ORDER_MEASURES),
            partial(upsert_latest, keys=self.key, newest_first=sort_order),
        )


class LatestStock(StreamJob):
    """Track the latest inventory per store and product, flagging stock below forecast demand."""

    dataset = "retail"
    key = ["store_id", "product_id"]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        # Daily updates touch nearly every store and product, so partitioning would not reduce I/O.
        self.table = Table(spark, f"{root}/stock")

    def apply(self, batch: DataFrame) -> None:
        inventory = batch.select(
            *self.key, "date", "inventory_level", "demand_forecast"
        )
        inventory = drop_null_keys(inventory, [*self.key, "date", "inventory_level"])
        sort_order = [F.desc("date"), "inventory_level", "demand_forecast"]

        def merge_inventory(existing: DataFrame, updates: DataFrame) -> DataFrame:
            latest = upsert_latest(
                existing.select(*updates.columns), updates, self.key, sort_order
            )
            is_short = F.coalesce(inventory_gap() < 0, F.lit(False))
            return latest.withColumns(
                {"inventory_gap": inventory_gap(), "is_short": is_short}
            )

        self.table.merge(inventory, merge_inventory)


class PartnerUpsert(StreamJob):
    """Upsert partner batches into the partner sales table.

    Files with the same ``batch_id`` may span several micro-batches. Lines are stored with their
    source file path so the partner batch can be reloaded in full when more of its files arrive.

    SKUs are mapped using a startup snapshot of ``products``; restart to pick up new products.
    """

    dataset = "partner_batch"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        products: Lookup,
        reject_dir: str | None = None,
    ):
        super().__init__(spark, root)
        self.sales = PartnerSales(
            spark, f"{root}/sales", reject_dir or f"{root}/rejects"
        )
        self.table = self.sales.table
        self._lines = Table(spark, f"{root}/lines", batch_partition())
        self._products = products

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("file", F.col("_metadata.file_path"))

    def apply(self, batch: DataFrame) -> None:
        lines = new_lines = batch
        if self._lines.partitions():
            stored = materialize(
                semi_join(self._lines.read_near(batch), batch, ["batch_id"])
            )
            prior = anti_join(stored, batch, ["file"])
            new_lines = anti_join(batch, stored, ["file"])
            if not prior.isEmpty():
                lines = batch.unionByName(prior)
                history = self._lines.read().unionByName(new_lines)
                self.sales.withdraw(
                    lines.drop("file"), history.drop("file"), self._products
                )
        self.sales.load(lines.drop("file"), self._products)
        self._lines.append(new_lines)

    def read(self) -> DataFrame:
        return self.sales.read()


class ApplicantStatus(StreamJob):
    """Maintain the current hiring status of each application.

    A correction can clear an event's status, so events are also stored and each application
    affected by a batch is recomputed from its full event history.
    """

    dataset = "recruiting_records"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = KeyedTable(
            spark, f"{root}/status", APPLICATION_KEY, [F.desc("revision")]
        )
        self._events = KeyedTable(
            spark, f"{root}/events", APPLICANT_LOG.key, latest_first_order()
        )

    def apply(self, batch: DataFrame) -> None:
        has_history = self._events.exists()
        events = materialize(get_latest_records(batch, APPLICANT_LOG).drop("type"))
        self._events.upsert(events, is_unique=True)
        if has_history:
            events = self._events.read(matching=distinct_rows(events, APPLICATION_KEY))
        status = application_status(events).withColumn(
            "revision", F.lit(self.table.writes() + 1)
        )
        self.table.upsert(status, is_unique=True)

    def read(self) -> DataFrame:
        return self.table.read().filter(F.col("event_count") > 0).drop("revision")
