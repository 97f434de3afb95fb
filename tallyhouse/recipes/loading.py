"""Recipes for keyed loads and constraint checks.

Each load applies the latest run date's order batches to a table built from all earlier batches.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators import constraints, keyed
from tallyhouse.operators.aggregates import distinct_ids
from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.operators.sets import union_by_name
from tallyhouse.seller.feeds import ORDER_MEASURES, order_rows
from tallyhouse.sources.datasets import read_dataset, read_datasets
from tallyhouse.sources.table import empty_dataframe

KEY_COLUMNS = ["project", "product_id", "order_date"]

_WITH_ORDERS = """
WITH reported AS (
    SELECT project, run_date, nm_id AS product_id, dt::DATE AS order_date,
           orders_count AS orders_amount, orders_sum_rub AS orders_revenue,
           buyouts_count AS sales_amount, buyouts_sum_rub AS sales_revenue
    FROM orders_report WHERE nm_id IS NOT NULL AND dt IS NOT NULL),
earlier AS (SELECT * FROM reported WHERE run_date < (SELECT max(run_date) FROM reported)),
newest AS (SELECT * FROM reported WHERE run_date = (SELECT max(run_date) FROM reported)),
stored AS (
    SELECT DISTINCT ON (project, product_id, order_date) * FROM earlier
    ORDER BY run_date DESC, orders_amount, orders_revenue, sales_amount, sales_revenue),
batch AS (
    SELECT DISTINCT ON (project, product_id, order_date) * FROM newest
    ORDER BY orders_amount, orders_revenue, sales_amount, sales_revenue)"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert rows with new keys and ignore restatements of existing ones."""
    target_df, source_df, _ = _prepare_orders_load(spark, data_dir)
    return keyed.insert_if_absent(target_df, source_df, KEY_COLUMNS)


INSERT_IF_ABSENT = f"""{_WITH_ORDERS}
SELECT * FROM stored
UNION ALL SELECT * FROM batch ANTI JOIN stored USING (project, product_id, order_date)"""


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the buyout measures, which change over time, preserving existing order measures."""
    target_df, source_df, _ = _prepare_orders_load(spark, data_dir)
    update_columns = ["run_date", "sales_amount", "sales_revenue"]
    return keyed.upsert(
        target_df,
        keyed.deduplicate_by_key(source_df, KEY_COLUMNS),
        KEY_COLUMNS,
        update_columns,
    )


UPSERT = f"""{_WITH_ORDERS}
SELECT batch.* REPLACE (stored.orders_amount AS orders_amount,
                        stored.orders_revenue AS orders_revenue)
FROM batch JOIN stored USING (project, product_id, order_date)
UNION ALL SELECT * FROM batch ANTI JOIN stored USING (project, product_id, order_date)
UNION ALL SELECT * FROM stored ANTI JOIN batch USING (project, product_id, order_date)"""


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest batch to the existing rows so versions can be compared later."""
    target_df, source_df, _ = _prepare_orders_load(spark, data_dir)
    return keyed.append_rows(target_df, source_df)


APPEND_ROWS = f"{_WITH_ORDERS} SELECT * FROM stored UNION ALL SELECT * FROM newest"


def guarded_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each project's batch unless it has duplicate keys; also return the duplicate rows."""
    target_df, source_df, _ = _prepare_orders_load(spark, data_dir)
    merged_df, duplicates_df = keyed.guarded_upsert(
        target_df, source_df, KEY_COLUMNS, scope=["project"]
    )
    outputs = {"table": merged_df, "duplicates": duplicates_df}
    return union_by_name(
        df.withColumn("output", F.lit(name)) for name, df in outputs.items()
    )


GUARDED_UPSERT = f"""{_WITH_ORDERS},
clean AS (
    SELECT * FROM newest WHERE project NOT IN (
        SELECT project FROM newest GROUP BY project, product_id, order_date HAVING count(*) > 1))
SELECT *, 'table' AS output, NULL::BIGINT AS key_rows FROM clean
UNION ALL
SELECT *, 'table', NULL FROM stored ANTI JOIN clean USING (project, product_id, order_date)
UNION ALL
SELECT *, 'duplicates', count(*) OVER (PARTITION BY project, product_id, order_date) AS key_rows
FROM newest QUALIFY key_rows > 1"""


def restate_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch, limited to order dates in the 46 days before its run date."""
    target_df, source_df, run_date = _prepare_orders_load(spark, data_dir)
    if run_date is None:
        return target_df
    deduplicated_df = keyed.deduplicate_by_key(source_df, KEY_COLUMNS)
    return keyed.restate_window(
        target_df, deduplicated_df, KEY_COLUMNS, "order_date", run_date
    )


RESTATE_WINDOW = f"""{_WITH_ORDERS},
recent AS (SELECT * FROM batch WHERE run_date - order_date BETWEEN 1 AND 46)
SELECT * FROM recent
UNION ALL SELECT * FROM stored ANTI JOIN recent USING (project, product_id, order_date)"""


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the partner's consultant dimension with surrogate keys."""
    consultant_names = distinct_ids(
        read_dataset(spark, data_dir, "partner_batch"), "consultant_name"
    )
    dimension = empty_dataframe(spark, "consultant_id bigint, consultant_name string")
    return keyed.assign_surrogate_keys(dimension, consultant_names, "consultant_id")


ASSIGN_SURROGATE_KEYS = """
SELECT row_number() OVER (ORDER BY consultant_name) AS consultant_id, consultant_name
FROM partner_batch WHERE consultant_name IS NOT NULL GROUP BY consultant_name"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all marketplace rows with a duplicate transaction ID."""
    return keyed.duplicate_rows(
        read_dataset(spark, data_dir, "marketplace"), ["transaction_id"]
    )


DUPLICATE_ROWS = """
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS key_rows FROM marketplace
QUALIFY key_rows > 1"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the marketplace rows that violate each constraint."""
    marketplace, retail = read_datasets(spark, data_dir, "marketplace", "retail")
    rules = constraints.Constraints(
        not_null=["date", "payment_method"],
        unique={"primary_key": ["transaction_id"]},
        foreign={"product_id": retail.select("product_id")},
        max_length={"product_name": 200},
    )
    return constraints.check_constraints(marketplace, rules)


CHECK_CONSTRAINTS = """
SELECT 'not_null:date' AS rule, count(*) - count(date) AS violations FROM marketplace
UNION ALL SELECT 'not_null:payment_method', count(*) - count(payment_method) FROM marketplace
UNION ALL SELECT 'max_length:product_name', count(*) FROM marketplace WHERE len(product_name) > 200
UNION ALL SELECT 'foreign_key:product_id', count(product_id)
          FROM marketplace ANTI JOIN retail USING (product_id)
UNION ALL SELECT 'primary_key', count(transaction_id)
          FROM (FROM marketplace QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1)"""


def _prepare_orders_load(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, datetime.date | None]:
    """Return the target table built from earlier batches, the latest batch, and its run date."""
    orders = drop_null_keys(
        order_rows(read_dataset(spark, data_dir, "orders_report")), KEY_COLUMNS
    )
    (run_date,) = orders.agg(F.max("run_date")).first()
    history_df = orders.filter(F.col("run_date") < date_literal(run_date))
    target_df = keyed.deduplicate_by_key(
        history_df, KEY_COLUMNS, [F.desc("run_date"), *ORDER_MEASURES]
    )
    return (
        target_df,
        orders.filter(F.col("run_date") == date_literal(run_date)),
        run_date,
    )
