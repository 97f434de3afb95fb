"""Validate partner batches, attribute their lines to shared products and upsert the totals."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import to_money
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.columns import typed_batch
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.keyed import get_upsert_changes, upsert_latest
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.plans.workspace import materialize
from tallyhouse.products.identity import PARTNER_CHANNEL, sku_bridge
from tallyhouse.sources.datasets import SCHEMAS, read_datasets
from tallyhouse.sources.rejects import RejectLog
from tallyhouse.sources.table import Table, empty_dataframe

log = logging.getLogger(__name__)

JOB_LABEL = "upsert_ga_sales"
# Maps each violation count's name to (column, maximum length in code points).
LENGTH_LIMITS = {
    "long_skus": ("ga_sku", 100),
    "long_shops": ("shop_name", 80),
    "long_consultants": ("consultant_name", 200),
    "long_countries": ("country", 50),
}
POINT_OF_SALE = ["date", "shop_name", "consultant_name", "country"]
KEY_COLUMNS = ["product_id", *POINT_OF_SALE]
REVENUES = ["revenue_in_purchase_price", "revenue_in_shop_price"]
MEASURES = [*REVENUES, "amount"]
COLUMNS = ["product_id", "date", "shop_name", *MEASURES, "consultant_name", "country"]
REJECT_SCHEMA = """
    ga_sku string, date date, shop_name string, revenue_in_purchase_price decimal(19,2),
    revenue_in_shop_price decimal(19,2), amount decimal(18,4), consultant_name string,
    country string"""


def build_partner_product_lookup(skus_df: DataFrame, master_df: DataFrame) -> Lookup:
    """Build a lookup from partner SKUs to shared products."""
    return Lookup(
        sku_bridge(skus_df, master_df, PARTNER_CHANNEL).withColumnRenamed(
            "sku", "ga_sku"
        )
    )


def read_partner_products(spark: SparkSession, data_dir: str) -> Lookup:
    """Run ``build_partner_product_lookup`` on the raw datasets in ``data_dir``."""
    return build_partner_product_lookup(
        *read_datasets(spark, data_dir, "channel_skus", "product_master")
    )


def validate_batches(lines_df: DataFrame) -> DataFrame:
    """Count violations of each rule per batch. A batch is ``accepted`` only if it has none."""
    violations = {"null_dates": F.col("date").isNull()}
    violations |= {
        rule: F.length(column) > limit
        for rule, (column, limit) in LENGTH_LIMITS.items()
    }
    counts_df = lines_df.groupBy("batch_id").agg(
        F.count("*").alias("line_count"),
        *[F.count_if(condition).alias(rule) for rule, condition in violations.items()],
    )
    return counts_df.withColumn("accepted", F.greatest(*violations) == 0)


def get_accepted_lines(lines_df: DataFrame) -> DataFrame:
    """Apply the schema by column position, drop invalid batches and round revenues to cents."""
    typed_df = typed_batch(lines_df, SCHEMAS["partner_batch"])
    invalid_batches = Lookup(
        validate_batches(typed_df).filter(~F.col("accepted")).select("batch_id")
    )
    if invalid_batches.count:
        log.warning(
            "refused %d batches with a missing date or overlong text",
            invalid_batches.count,
        )
    accepted_df = lookup_join(typed_df, invalid_batches, ["batch_id"], "left_anti")
    return accepted_df.withColumns({name: to_money(name) for name in REVENUES})


def aggregate_batches(accepted_df: DataFrame, product_lookup: Lookup) -> DataFrame:
    """Sum the measures by batch and key. A SKU with multiple products counts in full for each.

    Lines are pre-aggregated by SKU so that the join fans out totals rather than individual lines.
    """
    sku_totals_df = sum_by(
        accepted_df, ["batch_id", "ga_sku", *POINT_OF_SALE], MEASURES, keep_nulls=True
    )
    mapped_df = lookup_join(sku_totals_df, product_lookup, ["ga_sku"], costly_rows=True)
    totals = sum_by(mapped_df, ["batch_id", *KEY_COLUMNS], MEASURES, keep_nulls=True)
    return totals.withColumns(
        {c: F.col(c).cast(sku_totals_df.schema[c].dataType) for c in MEASURES}
    )


def apply_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Upsert totals, keeping the highest ``batch_id`` per key. Totals are replaced, not summed."""
    return upsert_latest(stored, totals, KEY_COLUMNS, [F.desc("batch_id")])


def get_latest_sales(lines_df: DataFrame, product_lookup: Lookup) -> DataFrame:
    """Return the result of loading ``lines_df`` into an empty table, without writing it."""
    totals = aggregate_batches(get_accepted_lines(lines_df), product_lookup)
    return apply_totals(
        empty_dataframe(lines_df.sparkSession, totals.schema), totals
    ).select(*COLUMNS)


class PartnerSales:
    """The partner sales table at ``table_dir``. Unmapped lines go to a shared reject log."""

    def __init__(self, spark: SparkSession, table_dir: str, reject_dir: str):
        self._spark = spark
        self.table = Table(spark, table_dir, partition=month_start("date"))
        self._rejects = RejectLog(spark, reject_dir)

    def load(self, lines_df: DataFrame, product_lookup: Lookup) -> dict[str, int]:
        """Load complete batches idempotently, in any order. Reloading a batch writes nothing.

        Returns the number of keys ``inserted`` and ``changed``, and of ``rejects`` logged.
        """
        accepted_df = get_accepted_lines(lines_df)
        unmapped_df = lookup_join(accepted_df, product_lookup, ["ga_sku"], "left_anti")
        steps = {
            "sales": lambda: self._upsert(
                aggregate_batches(accepted_df, product_lookup)
            ),
            "rejects": lambda: self._rejects.append(JOB_LABEL, unmapped_df),
        }
        results = run_concurrently(self._spark, steps)
        return results.pop("sales") | results

    def withdraw(
        self, lines_df: DataFrame, history_df: DataFrame, product_lookup: Lookup
    ) -> None:
        """Roll back the effects of partial loads that loading these complete batches wouldn't fix.

        Removes the batches' reject log entries and the totals of any batch that fails validation.
        Its month partitions are recomputed from ``history_df``, which contains all lines so far.
        """
        self._rejects.withdraw(JOB_LABEL, lines_df)
        invalid_batches_df = validate_batches(lines_df).filter(~F.col("accepted"))
        invalid_totals_df = semi_join(
            self.table.read_near(lines_df), invalid_batches_df, ["batch_id"]
        )
        if months := self.table.partitions_of(invalid_totals_df):
            month_filter = month_start("date").cast("string").isin(months)
            batches_df = semi_join(
                history_df, history_df.filter(month_filter), ["batch_id"]
            )
            totals = aggregate_batches(
                get_accepted_lines(batches_df).filter(month_filter), product_lookup
            )
            self.table.replace_partitions(apply_totals(totals.limit(0), totals), months)

    def read(self) -> DataFrame:
        """Return the current totals per product, date, shop, consultant and country."""
        return self.table.read().select(*COLUMNS)

    def read_rejects(self) -> DataFrame:
        """Return the lines rejected because their SKU had no matching product."""
        return self._rejects.read(JOB_LABEL, REJECT_SCHEMA)

    def _upsert(self, totals: DataFrame) -> dict[str, int]:
        if not self.table.exists():
            return {"inserted": self.table.merge(totals, apply_totals), "changed": 0}
        totals = materialize(totals)
        changes = get_upsert_changes(
            self.table.read_near(totals), totals, KEY_COLUMNS, ["batch_id"]
        )
        self.table.merge(changes.rows, apply_totals)
        return {"inserted": changes.inserted, "changed": changes.changed}
