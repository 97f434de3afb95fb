"""Streaming aggregations that count each marketplace transaction exactly once."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.insights.campaigns import CAMPAIGN_RUN_KEY, get_campaign_runs
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.columns import to_calendar_date
from tallyhouse.operators.filters import drop_null_keys, in_batch_id_range
from tallyhouse.operators.intervals import with_interval_totals
from tallyhouse.plans.lookups import Lookup
from tallyhouse.plans.workspace import materialize
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.warehouse.facts import (
    MARKETPLACE_KEY,
    loadable_transactions,
    lowest_per_key,
)

MEASURES = ["transaction_count", "units_sold", "revenue"]
REVENUE_TYPE = "decimal(22,2)"


class DailyTransactionTotals(StreamJob):
    """Incrementally aggregate transaction count, units and revenue by date and ``group``.

    Transactions are deduplicated to the row that sorts first, which may arrive late and have a
    different date. A ledger tracks the current row for each transaction, so a batch only adds new
    rows to the totals and retracts the rows they supersede. History is never re-aggregated.

    Replays are idempotent. The totals are written first, tagged with the next ledger write number.
    After a failure between the two writes, a replay computes the same changes, detects the tag and
    only updates the ledger. A replay after both writes produces no changes.
    """

    dataset = "marketplace"
    group: str

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = self.daily = Table(spark, f"{root}/daily")
        self.ledger = KeyedTable(spark, f"{root}/ledger", MARKETPLACE_KEY)

    @abstractmethod
    def candidates(self, batch: DataFrame) -> DataFrame:
        """Return the eligible row that sorts first for each transaction in the batch."""

    def apply(self, batch: DataFrame) -> None:
        changes = self._changes(self.candidates(batch))
        write_tag = f"ledger write {self.ledger.writes() + 1}"
        if self.daily.manifest().tag != write_tag:
            self.daily.replace(self._totals_after(changes), tag=write_tag)
        self.ledger.upsert(
            changes.filter(F.col("sign") > 0).drop("sign"), is_unique=True
        )

    def _changes(self, candidates: DataFrame) -> DataFrame:
        """Return the ledger changes, with ``sign`` 1 for insertions and -1 for retractions."""
        incoming = materialize(candidates)
        if not self.ledger.exists():
            return incoming.withColumn("sign", F.lit(1))
        ids = incoming.select("transaction_id")
        existing = materialize(
            self.ledger.read(ids, where=in_batch_id_range(ids, "transaction_id"))
        )
        deduplicated = lowest_per_key(incoming.unionByName(existing), MARKETPLACE_KEY)
        signed = deduplicated.withColumn("sign", F.lit(1)).unionByName(
            existing.withColumn("sign", F.lit(-1))
        )
        net_changes = sum_by(signed, incoming.columns, ["sign"], keep_nulls=True)
        return materialize(net_changes.filter(F.col("sign") != 0))

    def _totals_after(self, changes: DataFrame) -> DataFrame:
        sign = F.col("sign").cast("bigint")
        deltas = to_calendar_date(changes, ["date"]).select(
            "date",
            self.group,
            sign.alias("transaction_count"),
            (sign * F.col("units_sold")).alias("units_sold"),
            (sign * F.col("total_revenue")).cast(REVENUE_TYPE).alias("revenue"),
        )
        previous_totals = self.daily.read_near(deltas)
        totals = sum_by(
            deltas.unionByName(previous_totals), ["date", self.group], MEASURES
        )
        nonempty_totals = totals.filter(F.col("transaction_count") > 0)
        return nonempty_totals.withColumn(
            "revenue", F.col("revenue").cast(REVENUE_TYPE)
        )


class MarketplaceDaily(DailyTransactionTotals):
    """Aggregate marketplace facts by day and payment method, limited to retail categories."""

    group = "payment_method"

    def __init__(self, spark: SparkSession, root: str, retail: DataFrame):
        super().__init__(spark, root)
        self._categories = Lookup(retail.select("category").distinct())

    def candidates(self, batch: DataFrame) -> DataFrame:
        return lowest_per_key(
            loadable_transactions(batch, self._categories), MARKETPLACE_KEY
        )


class CampaignSales(DailyTransactionTotals):
    """Roll up daily transaction counts and revenue to each campaign run, matching on category."""

    group = "category"

    def __init__(self, spark: SparkSession, root: str, advertising: DataFrame):
        super().__init__(spark, root)
        self.table = Table(spark, f"{root}/campaigns")
        self._runs = materialize(get_campaign_runs(advertising))

    def candidates(self, batch: DataFrame) -> DataFrame:
        valid_rows = drop_null_keys(batch, MARKETPLACE_KEY)
        return lowest_per_key(valid_rows, MARKETPLACE_KEY, through="total_revenue")

    def apply(self, batch: DataFrame) -> None:
        super().apply(batch)
        measures = {"transaction_count": "transaction_count", "revenue": "revenue"}
        totals = with_interval_totals(
            self._runs, self.daily.read(), measures, on=["category"]
        )
        self.table.replace(
            totals.select(
                *CAMPAIGN_RUN_KEY,
                "transaction_count",
                F.col("revenue").cast(REVENUE_TYPE),
            )
        )
