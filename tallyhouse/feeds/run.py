"""Incrementally load partner batches, stock counts and recruiting records into their six tables.

Each run reads only its increment and the existing rows that may conflict with it. The result
matches a full load of all data received so far, regardless of arrival order. Runs are idempotent:
a rerun writes no rows, and repeating an interrupted call completes the run.
"""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.partner.sales import PartnerSales, read_partner_products
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.recruiting.entities import ENTITIES
from tallyhouse.recruiting.load import RecruitingTables
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.stock.levels import StockLevels, read_stock_constraints


class IncrementalFilter(NamedTuple):
    """Predicates that select each raw dataset's new rows. They are pushed down to the file scan."""

    partner_batch: Column
    stock_levels: Column
    recruiting_records: Column


class TableCounts(NamedTuple):
    """Load metrics for one table: input rows, inserted keys and existing keys with changed values.

    ``dropped_records`` counts recruiting records whose payload or ids could not be parsed.
    """

    input_rows: int
    inserted_rows: int
    changed_rows: int
    dropped_records: int = 0


def build_incremental_filter(
    batches: Sequence[int], dates: Sequence[datetime.date | None]
) -> IncrementalFilter:
    """Build a filter on partner batch ids and stock/recruiting dates. A None date means undated."""
    stock_date = F.col("last_updated_date")
    return IncrementalFilter(
        F.col("batch_id").isin(list(batches)),
        stock_date.isin(list(dates)) | (stock_date.isNull() & F.lit(None in dates)),
        F.col("run_date").isin(list(dates)),
    )


class FeedTables:
    """Target tables for the three feeds, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.partner = PartnerSales(spark, f"{root}/partner_sales", f"{root}/rejects")
        self.stock = StockLevels(spark, root)
        self.recruiting = RecruitingTables(spark, root)

    def load(
        self, data_dir: str, incremental_filter: IncrementalFilter
    ) -> dict[str, TableCounts]:
        """Load an increment from ``data_dir``. A failure in one feed does not stop the others."""
        partner_df, stock_df, recruiting_df = (
            read_dataset(self._spark, data_dir, name).filter(is_new)
            for name, is_new in incremental_filter._asdict().items()
        )
        results = run_concurrently(
            self._spark,
            {
                "partner_sales": lambda: self.partner.load(
                    partner_df, read_partner_products(self._spark, data_dir)
                ),
                "stock_levels": lambda: self.stock.load(
                    stock_df, read_stock_constraints(self._spark, data_dir)
                ),
                "recruiting": lambda: self.recruiting.load(recruiting_df),
            },
        )
        table_counts = {
            name: TableCounts(
                df.count(), results[name]["inserted"], results[name]["changed"]
            )
            for name, df in {
                "partner_sales": partner_df,
                "stock_levels": stock_df,
            }.items()
        }
        for entity in ENTITIES:
            input_rows, dropped, _, inserted, changed = results["recruiting"][
                entity.name
            ]
            table_counts[entity.table] = TableCounts(
                input_rows, inserted, changed, dropped
            )
        return table_counts
