"""The warehouse star schema: six dimension tables and three fact tables, all insert-only.

Each load atomically appends only the rows missing from its table. Loads are therefore
idempotent, and an interrupted load can be resumed by rerunning it.
"""

import logging
import threading
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.aggregates import distinct_rows
from tallyhouse.operators.filters import in_batch_id_range
from tallyhouse.operators.joins import star_join
from tallyhouse.plans.concurrency import memoize, run_concurrently
from tallyhouse.plans.lookups import Lookup
from tallyhouse.plans.workspace import materialize
from tallyhouse.sources.table import Table, empty_dataframe
from tallyhouse.warehouse import dimensions, facts
from tallyhouse.warehouse.staging import SOURCES, read_staged

log = logging.getLogger(__name__)

# Each table also has ``load_no``, the per-table sequence number of the load that inserted the row.
SCHEMAS = {
    "dim_categories": "category_id int, category_name string",
    "dim_regions": "region_id int, region_name string",
    "dim_payment_methods": "payment_method_id int, payment_method_name string",
    "dim_products": "product_id string, product_name string, category_id int",
    "dim_stores": "store_id string, region_id int",
    "dim_campaigns": "campaign_id bigint, campaign_name string, category_id int",
    "fact_retail_sales": """
        date date, store_id string, product_id string, category_id int, region_id int,
        inventory_level decimal(18,4), units_sold decimal(18,4), units_ordered decimal(18,4),
        demand_forecast decimal(18,4), price decimal(10,2), discount decimal(5,2),
        competitor_pricing decimal(10,2), weather_condition string, holiday_promotion boolean,
        seasonality string""",
    "fact_marketplace_sales": """
        transaction_id bigint, date timestamp_ntz, product_id string, category_id int,
        region_id int, payment_method_id int, units_sold int, price decimal(10,2),
        total_revenue decimal(12,2)""",
    "fact_advertising_campaigns": """
        campaign_id bigint, start_date date, end_date date, duration_days int,
        total_budget decimal(12,2)""",
}
# Tables within a stage depend only on earlier stages and are loaded concurrently.
STAGES = (
    ("dim_categories", "dim_regions", "dim_payment_methods"),
    ("dim_products", "dim_stores", "dim_campaigns"),
    ("fact_retail_sales", "fact_marketplace_sales", "fact_advertising_campaigns"),
)
# Dimensions that map between names and surrogate keys, keyed by staging column.
NAMED_DIMENSIONS = {
    "category": "dim_categories",
    "region": "dim_regions",
    "payment_method": "dim_payment_methods",
}


@dataclass(frozen=True)
class Batch:
    """The staged source DataFrames for one load."""

    retail: DataFrame
    marketplace: DataFrame
    advertising: DataFrame


class _DimensionMembers:
    """A batch's distinct dimension values, cached so dimensions share one scan per source."""

    def __init__(self, batch: Batch):
        retail_cols = ["store_id", "region", "category"]
        marketplace_cols = ["region", "payment_method"]
        self.retail = memoize(
            lambda: materialize(distinct_rows(batch.retail, retail_cols))
        )
        self.marketplace = memoize(
            lambda: materialize(distinct_rows(batch.marketplace, marketplace_cols))
        )


class Warehouse:
    """The star schema stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._lookups: dict[tuple[str, int], Lookup] = {}
        self._lookup_locks = {dim: threading.Lock() for dim in NAMED_DIMENSIONS}

    def table(self, name: str) -> Table:
        is_partitioned = name in ("fact_retail_sales", "fact_marketplace_sales")
        return Table(
            self.spark,
            f"{self.path}/{name}",
            month_start("date") if is_partitioned else None,
        )

    def read(self, name: str, months: Iterable[str] | None = None) -> DataFrame:
        """Read a table as stored. For sales facts, ``months`` optionally selects partitions."""
        return self.table(name).read(months)

    def read_named(self, name: str, months: Iterable[str] | None = None) -> DataFrame:
        """Read a table, replacing category, region and payment method IDs with their names."""
        df = self.read(name, months)
        dims = [
            dim
            for dim, dim_table in NAMED_DIMENSIONS.items()
            if f"{dim}_id" in df.columns and dim_table != name
        ]
        column_mapping = {f"{dim}_id": f"{dim}_name" for dim in dims}
        joined_df = star_join(df, self._dimensions(dims))
        return joined_df.select(
            *[column_mapping.get(column, column) for column in df.columns]
        )

    def read_campaigns(self) -> DataFrame:
        """Read the campaign facts joined with their campaign and category names."""
        campaigns_df = self.read_named("dim_campaigns").drop("load_no")
        return star_join(
            self.read("fact_advertising_campaigns"), {"campaign": campaigns_df}
        )

    def load(
        self, batch: Batch, tables: Iterable[str] = tuple(SCHEMAS)
    ) -> dict[str, int]:
        """Load a batch into ``tables``, dimensions first. Returns the insert count per table."""
        target_tables = set(tables)
        if unknown_tables := target_tables - set(SCHEMAS):
            raise ValueError(
                f"unknown warehouse tables: {', '.join(sorted(unknown_tables))}"
            )
        insert_counts: dict[str, int] = {}
        load_table = partial(self._load, batch=batch, members=_DimensionMembers(batch))
        for stage in STAGES:
            tasks = {
                name: partial(load_table, name)
                for name in stage
                if name in target_tables
            }
            insert_counts |= run_concurrently(self.spark, tasks)
        return insert_counts

    def _load(self, name: str, batch: Batch, members: _DimensionMembers) -> int:
        table = self.table(name)
        new_df = self._additions(name, batch, members).to(
            StructType.fromDDL(SCHEMAS[name])
        )
        row_count = table.append(
            new_df.withColumn("load_no", F.lit(table.manifest().writes + 1))
        )
        log.info("added %d rows to %s", row_count, name)
        return row_count

    def _additions(
        self, name: str, batch: Batch, members: _DimensionMembers
    ) -> DataFrame:
        table = self.table(name)
        if name == "fact_retail_sales":
            # The key includes the date, so only partitions for the batch's months can match.
            existing_df = table.read_near(batch.retail, SCHEMAS[name])
            dim_lookups = self._dimensions(["category", "region"])
            return facts.new_retail_facts(existing_df, batch.retail, dim_lookups)

        existing_df = (
            table.read()
            if table.exists()
            else empty_dataframe(self.spark, SCHEMAS[name])
        )
        match name:
            case "dim_categories":
                return dimensions.new_categories(existing_df, members.retail())
            case "dim_regions":
                return dimensions.new_regions(
                    existing_df, members.retail(), members.marketplace()
                )
            case "dim_payment_methods":
                return dimensions.new_payment_methods(
                    existing_df, members.marketplace()
                )
            case "dim_products":
                return dimensions.new_products(
                    existing_df, batch.marketplace, self._lookup("category")
                )
            case "dim_stores":
                return dimensions.new_stores(
                    existing_df, members.retail(), self._lookup("region")
                )
            case "dim_campaigns":
                return dimensions.new_campaigns(
                    existing_df, batch.advertising, self._lookup("category")
                )
            case "fact_marketplace_sales":
                if table.exists():
                    existing_df = existing_df.filter(
                        in_batch_id_range(batch.marketplace, "transaction_id")
                    )
                dim_lookups = self._dimensions(NAMED_DIMENSIONS)
                return facts.new_marketplace_facts(
                    existing_df, batch.marketplace, dim_lookups
                )
            case _:
                return facts.new_campaign_facts(existing_df, batch.advertising)

    def _dimensions(self, dims: Iterable[str]) -> dict[str, Lookup]:
        return {dim: self._lookup(dim) for dim in dims}

    def _lookup(self, dim: str) -> Lookup:
        """Return a dimension lookup, cached so its size is measured once per table version."""
        table = self.table(NAMED_DIMENSIONS[dim])
        manifest = table.manifest()
        cache_key = (dim, manifest.writes)
        with self._lookup_locks[dim]:
            if cache_key not in self._lookups:
                self._lookups[cache_key] = Lookup(
                    table.read(as_of=manifest).drop("load_no")
                )
        return self._lookups[cache_key]


def load_warehouse(
    spark: SparkSession, staging_dir: str, warehouse_dir: str
) -> dict[str, int]:
    """Load the staging tables into the warehouse. Returns the insert count per table."""
    batch = Batch(*[read_staged(spark, staging_dir, name) for name in SOURCES])
    return Warehouse(spark, warehouse_dir).load(batch)
