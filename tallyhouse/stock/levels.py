"""Load stock counts while enforcing not-null, uniqueness and foreign key constraints."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.aggregates import distinct_rows, sum_by
from tallyhouse.operators.constraints import Constraints, enforce_constraints
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.sets import COPIES_COLUMN, union_by_name
from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.plans.workspace import materialize
from tallyhouse.products.identity import shared_products
from tallyhouse.sources.datasets import read_datasets
from tallyhouse.sources.table import Table, empty_dataframe

COLUMNS = ["id", "last_updated_date", "product_id", "channel_id", "amount", "warehouse"]
# The key excludes warehouse, so a second warehouse's count for the same key is rejected.
BUSINESS_KEY = ["last_updated_date", "product_id", "channel_id"]
OUTCOME_COLUMNS = [*COLUMNS, "reason"]
STORED, REFUSED = "stored", "refused"


def stock_constraints(master_df: DataFrame, skus_df: DataFrame) -> Constraints:
    """Build the stock table's constraints from the product master and channel SKUs."""
    return Constraints(
        not_null=COLUMNS,
        unique={"primary_key": ["id"], "unique_key": BUSINESS_KEY},
        foreign={
            "product_id": shared_products(master_df),
            "channel_id": skus_df.select("channel_id"),
        },
    )


def read_stock_constraints(spark: SparkSession, data_dir: str) -> Constraints:
    """Build ``stock_constraints`` from the raw product and channel datasets in ``data_dir``."""
    return stock_constraints(
        *read_datasets(spark, data_dir, "product_master", "channel_skus")
    )


class StockLevels:
    """The stock table and its rejected rows, stored under ``root``.

    Both are partitions of one table, so a row can move between them in a single atomic write.
    """

    def __init__(self, spark: SparkSession, root: str):
        status = F.when(F.col("reason").isNull(), STORED).otherwise(REFUSED)
        partition = F.concat_ws("_", status, month_start("last_updated_date"))
        self._table = Table(spark, f"{root}/stock_levels", partition)

    def read(self) -> DataFrame:
        """Read the accepted stock counts."""
        return self._side(STORED).select(*COLUMNS)

    def read_refused(self) -> DataFrame:
        """Read distinct rejected rows with their ``copies`` and violated constraint (``reason``)."""
        return self._side(REFUSED).select(*OUTCOME_COLUMNS, COPIES_COLUMN)

    def load(self, stock_df: DataFrame, constraints: Constraints) -> dict[str, int]:
        """Load the rows that satisfy the constraints and store the rest with a rejection reason.

        The lowest-sorting row per key is kept regardless of arrival order, so a late row can
        replace a stored one and incremental loads match a single full load. A previously seen row
        is revalidated only if it failed a foreign key check, so reruns are idempotent. Returns the
        number of ids ``inserted`` and ``changed``, and the number of rows newly ``refused``.
        """
        incoming_df = stock_df.select(*COLUMNS)
        is_accepted = F.col("reason").isNull()
        if not self._table.exists():
            observation = Observation()
            outcomes_df = _validate_stock_counts(incoming_df, constraints).observe(
                observation, F.count_if(is_accepted).alias("n")
            )
            written = self._table.replace(outcomes_df)
            inserted = observation.get["n"] if written else 0
            return {"inserted": inserted, "changed": 0, "refused": written - inserted}

        delta_df = materialize(self._difference(incoming_df, constraints))
        has_insert, has_delete = (
            F.bool_or(is_accepted & (F.signum(COPIES_COLUMN) == sign))
            for sign in (1, -1)
        )
        reject_count = F.count_if(~is_accepted & (F.col(COPIES_COLUMN) > 0))
        id_stats_df = delta_df.groupBy("id").agg(
            has_insert, has_delete, reject_count, F.min(COPIES_COLUMN) < 0
        )
        id_stats_df = id_stats_df.toDF("id", "gained", "lost", "refusals", "shrinks")
        inserted, changed, rejected, has_retractions = id_stats_df.agg(
            F.count_if(F.col("gained") & ~F.col("lost")),
            F.count_if(F.col("gained") & F.col("lost")),
            F.sum("refusals"),
            F.bool_or("shrinks"),
        ).first()
        if has_retractions:
            self._table.merge(delta_df, _merge_outcomes)
        else:
            self._table.append(delta_df)
        return {"inserted": inserted, "changed": changed, "refused": rejected or 0}

    def _difference(
        self, incoming_df: DataFrame, constraints: Constraints
    ) -> DataFrame:
        """Validate new and conflicting stored rows; return each outcome's change in ``copies``."""
        existing_df = self._table.read()
        reason = F.coalesce("reason", F.lit(STORED))
        id_matches_df = materialize(
            lookup_join(
                existing_df,
                distinct_rows(incoming_df, ["id"]),
                ["id"],
                "left_semi",
                nulls_match=True,
            )
        )
        failed_fk = reason.startswith("foreign_key")
        passed_pk = reason.isin(STORED, "unique_key")
        processed_df = distinct_rows(id_matches_df.filter(~failed_fk), COLUMNS)
        new_df = materialize(
            lookup_join(
                incoming_df, processed_df, COLUMNS, "left_anti", nulls_match=True
            )
        )
        retried_df = semi_join(id_matches_df.filter(failed_fk), new_df, COLUMNS)
        # A row displaced on its primary key frees its business key for a row rejected on that key.
        affected_df = union_by_name([new_df, id_matches_df.filter(passed_pk)])
        conflicts_df = Lookup(
            semi_join(existing_df.filter(passed_pk), affected_df, BUSINESS_KEY)
        ).rows
        retractions_df = conflicts_df.unionByName(retried_df).withColumn(
            COPIES_COLUMN, -F.col(COPIES_COLUMN)
        )
        return _merge_outcomes(
            retractions_df,
            _validate_stock_counts(
                new_df.union(conflicts_df.select(*COLUMNS)), constraints
            ),
        )

    def _side(self, status: str) -> DataFrame:
        return self._table.read(
            name for name in self._table.partitions() if name.startswith(status)
        )


def _validate_stock_counts(stock_df: DataFrame, constraints: Constraints) -> DataFrame:
    """Validate ``stock_df`` in isolation, adding ``copies`` and ``reason`` (null if accepted)."""
    empty_df = empty_dataframe(stock_df.sparkSession, stock_df.schema)
    accepted_df, rejected_df = enforce_constraints(empty_df, stock_df, constraints)
    return union_by_name(
        [rejected_df, accepted_df.withColumn(COPIES_COLUMN, F.lit(1))]
    ).select(*OUTCOME_COLUMNS, COPIES_COLUMN)


def _merge_outcomes(outcomes: DataFrame, more: DataFrame) -> DataFrame:
    totals_df = sum_by(
        outcomes.unionByName(more), OUTCOME_COLUMNS, [COPIES_COLUMN], keep_nulls=True
    )
    return totals_df.filter(F.col(COPIES_COLUMN) != 0)
