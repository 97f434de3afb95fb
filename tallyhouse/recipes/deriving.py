"""Recipes for derived columns and type conversions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates, measures, numbers, text
from tallyhouse.functions.payloads import parse_json_object
from tallyhouse.operators import columns
from tallyhouse.operators.filters import filter_equals
from tallyhouse.recruiting.entities import (
    APPLICANT,
    VACANCY_LOG,
    VERSION_COLUMNS,
    get_latest_records,
    project,
)
from tallyhouse.recruiting.reports import TEMPORAL_MARKERS
from tallyhouse.recruiting.sql import WITH_RECORDS
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.warehouse.facts import RETAIL_KEY


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct spellings and rows per normalized region name."""
    retail = read_dataset(spark, data_dir, "retail")
    return retail.groupBy(text.normalize_name("region").alias("region_key")).agg(
        F.count_distinct("region").alias("spellings"), F.count("*").alias("row_count")
    )


NORMALIZE_NAME = """
SELECT lower(trim(region, ' ')) AS region_key, count(DISTINCT region) AS spellings,
       count(*) AS row_count
FROM retail GROUP BY 1"""


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each applicant's full name, with the last name first."""
    records = read_dataset(spark, data_dir, "recruiting_records")
    person = parse_json_object("payload", f"struct<{APPLICANT.payload}>").alias(
        "person"
    )
    name = text.full_name("person.last_name", "person.first_name", "person.middle_name")
    applicants = filter_equals(records, "entity", APPLICANT.name).select(
        "record_id", person
    )
    return applicants.select("record_id", name.alias("listed_name"))


FULL_NAME = rf"""{WITH_RECORDS}
SELECT record_id,
       regexp_replace(
           concat(doc ->> 'last_name', ' ', doc ->> 'first_name', ' ', doc ->> 'middle_name'),
           '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS listed_name
FROM records WHERE entity = 'applicant'"""


def ids_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast catalog IDs to strings so downstream tools do not truncate long numbers."""
    return columns.ids_to_string(
        read_dataset(spark, data_dir, "seller_catalog"), ["mp_id"]
    )


IDS_TO_STRING = "SELECT * REPLACE (mp_id::VARCHAR AS mp_id) FROM seller_catalog"


def to_calendar_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format order and sale timestamps as the ISO date strings that upload services expect."""
    report = read_dataset(spark, data_dir, "sales_report")
    return columns.to_calendar_date(report, ["order_date", "sale_date"], as_text=True)


TO_CALENDAR_DATE = """
SELECT * REPLACE (strftime(order_date, '%Y-%m-%d') AS order_date,
                  strftime(sale_date, '%Y-%m-%d') AS sale_date)
FROM sales_report"""


def coerce_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temporal columns in the vacancy log by name and cast them to timestamps."""
    changes = project(read_dataset(spark, data_dir, "recruiting_records"), VACANCY_LOG)
    selected_df = changes.select("record_id", "state", "changed_at")
    return columns.coerce_temporal(selected_df, TEMPORAL_MARKERS)


COERCE_TEMPORAL = (
    f"{WITH_RECORDS} SELECT record_id, state, changed_at FROM vacancy_log_records"
)


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replenishment orders per store and weekday."""
    retail = read_dataset(spark, data_dir, "retail")
    grouped = retail.groupBy("store_id", dates.weekday_name("date").alias("weekday"))
    return grouped.agg(F.count_if(F.col("units_ordered") > 0).alias("refills"))


WEEKDAY_NAME = """
SELECT store_id, dayname(date) AS weekday, count(*) FILTER (units_ordered > 0) AS refills
FROM retail GROUP BY ALL"""


def drop_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert vacancy change timestamps to timezone-naive Berlin time, accounting for DST."""
    changes = get_latest_records(
        read_dataset(spark, data_dir, "recruiting_records"), VACANCY_LOG
    )
    return columns.drop_timezone(changes.drop(*VERSION_COLUMNS), "Europe/Berlin")


DROP_TIMEZONE = f"""{WITH_RECORDS}
SELECT * REPLACE (changed_at AT TIME ZONE 'Europe/Berlin' AS changed_at) FROM changes"""


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and inventory gap per staged retail row to check a batch before loading."""
    return read_dataset(spark, data_dir, "retail").select(
        *RETAIL_KEY,
        measures.retail_revenue().alias("revenue"),
        measures.inventory_gap().alias("inventory_gap"),
    )


DERIVE_MEASURES = """
SELECT date, store_id, product_id, (units_sold::DECIMAL(28,4) * price)::DECIMAL(29,6) AS revenue,
       (inventory_level::DECIMAL(19,4) - demand_forecast)::DECIMAL(19,4) AS inventory_gap
FROM retail"""


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective unit price per transaction; null for refunds and empty orders."""
    unit_price = numbers.safe_ratio("total_revenue", "units_sold").alias(
        "paid_per_unit"
    )
    return read_dataset(spark, data_dir, "marketplace").select(
        "transaction_id", "price", unit_price
    )


SAFE_RATIO = """
SELECT transaction_id, price,
       CASE WHEN units_sold > 0 THEN total_revenue / units_sold END AS paid_per_unit
FROM marketplace"""


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's average daily units sold with and without a holiday promotion."""
    is_promoted = text.flag_to_boolean("holiday_promotion").alias("promoted")
    grouped = read_dataset(spark, data_dir, "retail").groupBy("product_id", is_promoted)
    return grouped.agg(numbers.mean("units_sold").alias("avg_units"))


FLAG_TO_BOOLEAN = """
SELECT product_id, coalesce(regexp_full_match(holiday_promotion, ' *[+]?0*1 *'), false) AS promoted,
       avg(units_sold) AS avg_units
FROM retail GROUP BY ALL"""


def realized_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ordered and realized amounts per project, run date and product."""
    report = read_dataset(spark, data_dir, "sales_report")
    return report.groupBy("project", "run_date", "product_id").agg(
        numbers.total("order_cost").alias("ordered"),
        numbers.total(measures.realized_cost()).alias("earned"),
    )


REALIZED_COST = """
SELECT project, run_date, product_id, coalesce(sum(order_cost), 0)::DECIMAL(28,2) AS ordered,
       coalesce(sum(order_cost) FILTER (sale_date IS NOT NULL), 0)::DECIMAL(28,2) AS earned
FROM sales_report GROUP BY ALL"""


def to_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per partner batch, both as reported and with each line rounded to cents."""
    batches = read_dataset(spark, data_dir, "partner_batch").groupBy("batch_id")
    return batches.agg(
        F.sum("revenue_in_shop_price").alias("sent"),
        F.sum(numbers.to_money("revenue_in_shop_price")).alias("booked"),
    )


TO_MONEY = """
SELECT batch_id, sum(revenue_in_shop_price)::DECIMAL(28,4) AS sent,
       sum(round(revenue_in_shop_price, 2))::DECIMAL(29,2) AS booked
FROM partner_batch GROUP BY 1"""
