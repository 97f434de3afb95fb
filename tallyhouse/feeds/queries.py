"""Predefined queries across all feeds. Each takes a SparkSession and a raw data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds.run import FeedTables, IncrementalFilter
from tallyhouse.operators.sets import union_all
from tallyhouse.plans.workspace import new_work_dir
from tallyhouse.recruiting.entities import ENTITIES

SECOND_LOAD_START_DATE = datetime.date(2024, 10, 1)
REPORTED_METRICS = ("input_rows", "inserted_rows", "changed_rows")


def feeds_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two increments, the second with late batches, and return counts per run and table."""
    first_filter = IncrementalFilter(
        F.col("batch_id") % 2 == 0,
        F.col("last_updated_date") < SECOND_LOAD_START_DATE,
        F.col("run_date") < SECOND_LOAD_START_DATE,
    )
    second_filter = IncrementalFilter(
        *[~predicate | predicate.isNull() for predicate in first_filter]
    )
    feeds = FeedTables(spark, new_work_dir(spark, "feeds"))
    summaries = []
    for run_no, incremental_filter in enumerate([first_filter, second_filter], 1):
        counts = feeds.load(data_dir, incremental_filter)
        tables = {
            "partner_sales": feeds.partner.read(),
            "stock_levels": feeds.stock.read(),
        }
        tables |= {entity.table: feeds.recruiting.read(entity) for entity in ENTITIES}
        summaries += [
            df.agg(
                F.lit(run_no).alias("run_no"),
                F.lit(name).alias("table_name"),
                *[
                    F.lit(getattr(counts[name], metric)).cast("bigint").alias(metric)
                    for metric in REPORTED_METRICS
                ],
                F.count("*").alias("stored_rows"),
            )
            for name, df in tables.items()
        ]
    return union_all(summaries)
