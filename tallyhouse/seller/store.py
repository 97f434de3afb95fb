"""Storage for the seller feed's tables and reports.

Layout under the root directory::

    orders, sales                          current measures per project, day and SKU
    orders_rejects, sales_rejects          rejected report rows, with the reason
    orders_duplicates, sales_duplicates    duplicate-key rows that caused a delivery to be skipped
    orders_report                          each project's latest delivery, as a plain CSV directory
    unknown_skus, sku_statistics           SKUs missing from the product master, and match rates
    delivery_log                           insert and update counts per delivery

All writes are idempotent: each one either upserts by run date or overwrites the rows previously
written for the same deliveries.
"""

import datetime
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.columns import with_constants
from tallyhouse.operators.joins import anti_join, enrich_left, semi_join
from tallyhouse.operators.keyed import upsert_latest
from tallyhouse.operators.sets import COPIES_COLUMN, expand_copies, union_by_name
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.seller import skus
from tallyhouse.seller.feeds import ORDER_MEASURES, Feed, OrdersFeed
from tallyhouse.seller.settings import (
    DELIVERY_KEY,
    LOADED,
    SKIPPED,
    SellerSettings,
    filter_run_dates,
)
from tallyhouse.sources.formats import CSV
from tallyhouse.sources.published import Published
from tallyhouse.sources.table import NULL_PARTITION, Table

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["order_date", "product_sku", *ORDER_MEASURES]


class SellerStore:
    """Reads and writes one channel's seller feed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, settings: SellerSettings):
        self._spark = spark
        self._root = root
        self._settings = settings
        self._reports = Published(spark, root, "orders_report", "project", CSV)

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet table as stored."""
        return Table(self._spark, f"{self._root}/{name}").read()

    def read_figures(self, feed: Feed | type[Feed]) -> DataFrame:
        """Read a feed's current measures, omitting the run date columns used only for loading."""
        return self.read(feed.name).select(
            feed.day,
            "product_sku",
            "product_name",
            F.col("project").alias("project_name"),
            "channel_shortname",
            *feed.measures,
            "use_barcodes",
        )

    def load(self, feed: Feed) -> None:
        """Upsert the deliveries with no duplicate keys, and store rejected and duplicate rows."""
        steps = {
            "figures": lambda: self._load_guarded(feed),
            "rejects": lambda: self._keep(f"{feed.name}_rejects", feed.rejects(), feed),
        }
        run_concurrently(self._spark, steps)

    def log_deliveries(self, feeds: Sequence[Feed]) -> None:
        """Log offered, inserted and updated row counts for each delivery of the loaded ``feeds``.

        Inserts are attributed to the earliest run date, so a late-arriving delivery also corrects
        the log entries of deliveries with later run dates.
        """
        entries_df = union_by_name(self._log_entries(feed) for feed in feeds)
        if Table(self._spark, f"{self._root}/delivery_log").exists():
            entries_df = union_by_name(
                [entries_df, *map(self._recounted_entries, feeds)]
            )
        self._upsert("delivery_log", entries_df, [*DELIVERY_KEY, "feed"])

    def delivery_counts(
        self, run_dates: Sequence[datetime.date] = ()
    ) -> dict[str, int]:
        """Count the loaded and skipped deliveries for ``run_dates`` (all dates by default)."""
        entries_df = filter_run_dates(self.read("delivery_log"), run_dates)
        counts = [
            F.count_if(F.col("status") == status).alias(status)
            for status in (LOADED, SKIPPED)
        ]
        return entries_df.agg(*counts).first().asDict()

    def write_unknown_skus(self, orders: OrdersFeed, sku_lookup: Lookup) -> int:
        """Write loaded orders with unregistered SKUs, partitioned by project, channel and month."""
        unknown_df = skus.unknown_sku_orders(orders.guarded.accepted, sku_lookup)
        channel = F.lit(self._settings.channel_name)
        partition = F.concat_ws("_", "project", channel, month_start("run_date"))
        return self._keep("unknown_skus", unknown_df, orders, partition)

    def write_sku_statistics(self, orders: OrdersFeed, sku_lookup: Lookup) -> int:
        """Upsert the SKU match statistics for each delivery."""
        offered_df, _, duplicates_df = orders.guarded
        stats_df = skus.sku_statistics(
            offered_df, orders.rejects(), duplicates_df, sku_lookup
        )
        channel = F.lit(self._settings.channel_name).alias("channel_shortname")
        return self._upsert(
            "sku_statistics", stats_df.select(channel, "*"), DELIVERY_KEY
        )

    def publish_orders_reports(self, orders: OrdersFeed) -> int:
        """Overwrite each project's report with its latest delivery, including duplicate keys.

        A project's report is left unchanged if a later delivery has already been logged.
        """
        deliveries_df = orders.deliveries.select(*DELIVERY_KEY)
        if Table(self._spark, f"{self._root}/delivery_log").exists():
            logged_df = self.read("delivery_log").filter(F.col("feed") == orders.name)
            deliveries_df = deliveries_df.union(logged_df.select(*DELIVERY_KEY))
        latest_df = deliveries_df.groupBy("project").agg(
            F.max("run_date").alias("run_date")
        )
        latest_lookup = Lookup(
            latest_df.join(orders.deliveries, DELIVERY_KEY, "left_semi")
        )
        orders_df = lookup_join(
            orders.offered(), latest_lookup, DELIVERY_KEY, "left_semi"
        )
        report_df = expand_copies(
            orders_df.select("project", *REPORT_COLUMNS, COPIES_COLUMN)
        )
        encoded_project = F.url_encode("project")
        partitions = [
            name or NULL_PARTITION
            for (name,) in latest_lookup.rows.select(encoded_project).collect()
        ]
        output_df = report_df.withColumn("project", encoded_project).hint(
            "rebalance", "project"
        )
        return self._reports.replace(output_df, partitions)

    def read_orders_reports(self) -> DataFrame:
        """Read the published reports, decoding ``project`` from the partition value."""
        project = F.coalesce(F.url_decode("project"), F.lit(""))
        return self._reports.read().withColumn("project", project)

    def _figures(self, feed: Feed) -> Table:
        return Table(self._spark, f"{self._root}/{feed.name}", month_start(feed.day))

    def _load_guarded(self, feed: Feed) -> None:
        _, accepted_df, duplicates_df = feed.guarded
        batch_df = accepted_df.select(
            *feed.key,
            "product_name",
            *feed.measures,
            self._settings.uses_barcodes().alias("use_barcodes"),
            "run_date",
            F.col("run_date").alias("first_run_date"),
        )
        batch_df = with_constants(
            batch_df, channel_shortname=self._settings.channel_name
        )
        merge_fn = partial(
            upsert_latest,
            keys=feed.key,
            newest_first=[F.desc("run_date")],
            across_versions={"first_run_date": F.min("first_run_date")},
        )
        steps = {
            "figures": lambda: self._figures(feed).merge(batch_df, merge_fn),
            "duplicates": lambda: self._keep(
                f"{feed.name}_duplicates", duplicates_df, feed
            ),
        }
        if run_concurrently(self._spark, steps)["duplicates"]:
            log.warning(
                "skipped deliveries that repeat a key; see %s_duplicates", feed.name
            )

    def _log_entries(self, feed: Feed) -> DataFrame:
        offered_df, accepted_df, duplicates_df = feed.guarded
        # Keys are unique in the table and in each accepted delivery, so this join is not skewed.
        stored_df = (
            self._figures(feed)
            .read_near(accepted_df)
            .select(*feed.key, "first_run_date")
        )
        is_new = F.col("first_run_date") == F.col("run_date")
        weight = F.col(feed.weight) if feed.weight else F.lit(1)
        metrics_df = union_by_name(
            [
                feed.deliveries,
                offered_df.select(*DELIVERY_KEY, weight.alias("offered_rows")),
                duplicates_df.select(*DELIVERY_KEY, F.lit(1).alias("repeats")),
                accepted_df.join(stored_df, feed.key).select(
                    *DELIVERY_KEY,
                    F.when(is_new, 1).alias("inserted_rows"),
                    F.when(~is_new, 1).alias("updated_rows"),
                ),
            ]
        )
        return sum_by(
            metrics_df, DELIVERY_KEY, metrics_df.columns[len(DELIVERY_KEY) :]
        ).select(
            *DELIVERY_KEY,
            F.lit(feed.name).alias("feed"),
            "input_rows",
            "offered_rows",
            F.when(F.col("repeats") > 0, SKIPPED).otherwise(LOADED).alias("status"),
            "inserted_rows",
            "updated_rows",
        )

    def _recounted_entries(self, feed: Feed) -> DataFrame:
        """Recompute insert and update counts for logged deliveries dated after one in ``feed``."""
        earliest_df = feed.deliveries.groupBy("project").agg(
            F.min("run_date").alias("earliest")
        )
        logged_df = self.read("delivery_log").filter(F.col("feed") == feed.name)
        other_entries_df = lookup_join(
            anti_join(logged_df, feed.deliveries, DELIVERY_KEY),
            earliest_df,
            ["project"],
        )
        later_entries = Lookup(
            other_entries_df.filter(F.col("run_date") > F.col("earliest")).drop(
                "earliest"
            )
        )
        if not later_entries.count:
            return later_entries.rows
        (min_run_date,) = later_entries.rows.agg(F.min("run_date")).first()
        stored_df = (
            self._figures(feed).read().filter(F.col("first_run_date") >= min_run_date)
        )
        insert_counts_df = stored_df.groupBy(
            "project", F.col("first_run_date").alias("run_date")
        ).count()
        insert_count = F.coalesce("count", F.lit(0))
        update_count = F.col("inserted_rows") + F.col("updated_rows") - insert_count
        new_counts = {"inserted_rows": insert_count, "updated_rows": update_count}
        return (
            enrich_left(later_entries.rows, insert_counts_df, DELIVERY_KEY)
            .withColumns(new_counts)
            .drop("count")
        )

    def _keep(
        self, name: str, df: DataFrame, feed: Feed, partition: Column | None = None
    ) -> int:
        """Replace the stored rows for the feed's deliveries with ``df``, even if it is empty.

        Partitions by month unless ``partition`` is given. Returns the number of new rows.
        """
        partition = month_start("run_date") if partition is None else partition
        table = Table(self._spark, f"{self._root}/{name}", partition)
        if not table.exists():
            return table.replace(df)
        affected_partitions = table.partitions_of(feed.deliveries)
        deliveries_df = feed.deliveries
        stored_df = table.read(affected_partitions)
        if semi_join(stored_df, deliveries_df, DELIVERY_KEY).isEmpty():
            return table.append(df)
        batch = Lookup(df)
        table.replace_partitions(
            anti_join(stored_df, deliveries_df, DELIVERY_KEY).union(batch.rows),
            affected_partitions,
        )
        return batch.count

    def _upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> int:
        table = Table(self._spark, f"{self._root}/{name}")
        return table.merge(df, partial(upsert_latest, keys=keys, newest_first=[]))
