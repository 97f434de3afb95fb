"""Load the source CSV files into staging tables, overwriting their contents.

The three loads are independent. If a file is missing or malformed, its table is left
unchanged and the job fails after the other loads finish.
"""

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.sources.csv_files import read_csv_by_header, read_csv_typed
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.table import Table

log = logging.getLogger(__name__)

SOURCES = ("retail", "marketplace", "advertising")
# Target table for each source in a schemaless load.
SCHEMALESS_TARGETS = {
    "retail": "retail_sales",
    "marketplace": "marketplace_sales",
    "advertising": "advertising_campaigns",
}


def csv_path(input_dir: str, source: str) -> str:
    """Return a source's input path, ``<source>.csv``, which may be a file or a directory."""
    return f"{input_dir}/{source}.csv"


def read_staged(spark: SparkSession, staging_dir: str, table_name: str) -> DataFrame:
    """Read the current contents of a staging table."""
    return Table(spark, f"{staging_dir}/{table_name}").read()


def load_staging(
    spark: SparkSession, input_dir: str, staging_dir: str
) -> dict[str, int]:
    """Load CSV files whose columns are in schema order. Returns the row count per table."""

    def load_source(source: str) -> int:
        df = read_csv_typed(spark, csv_path(input_dir, source), SCHEMAS[source])
        return _replace(df, staging_dir, source)

    return run_concurrently(
        spark, {source: partial(load_source, source) for source in SOURCES}
    )


def load_schemaless(
    spark: SparkSession, input_dir: str, target_dir: str
) -> dict[str, Any]:
    """Load CSV files, matching columns by header name rather than position.

    Returns, per table, the row count (``rows``) and the ``inferred_types`` of the CSV columns.
    """

    def load_source(source: str, table: str) -> dict[str, Any]:
        df, inferred_types = read_csv_by_header(
            spark, csv_path(input_dir, source), SCHEMAS[source]
        )
        log.info("inferred the types of %s as %s", source, inferred_types)
        return {
            "rows": _replace(df, target_dir, table),
            "inferred_types": inferred_types,
        }

    tasks = {
        table: partial(load_source, source, table)
        for source, table in SCHEMALESS_TARGETS.items()
    }
    return run_concurrently(spark, tasks)


def _replace(df: DataFrame, target_dir: str, table_name: str) -> int:
    row_count = Table(df.sparkSession, f"{target_dir}/{table_name}").replace(df)
    log.info("loaded %d rows into %s", row_count, table_name)
    return row_count
