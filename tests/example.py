"""Synthetic sample data, small enough to verify every result by hand."""

from pyspark.sql import SparkSession

from tallyhouse.sources.csv_files import write_csv
from tallyhouse.warehouse.staging import SOURCES, csv_path
from tallyhouse.warehouse.star import Batch
from tests.builders import dataset, rows_to_dicts

ROWS = {
    "retail": rows_to_dicts(
        "date store_id product_id category region inventory_level units_sold demand_forecast price",
        ("2024-03-01", "S1", "P1", "Toys", "North", 100, 10, 12, 5),
        ("2024-03-01", "S2", "P2", "Food", "South", 50, 4, 8, 2.5),
        ("2024-03-04", "S1", "P1", "Toys", "North", 90, 6, 10, 5),
        ("2024-03-04", "S3", "P2", "Food", " South ", 40, 9, 9, 2.5),
    ),
    "marketplace": rows_to_dicts(
        "transaction_id date product_id category units_sold total_revenue region payment_method",
        (1, "2024-03-04 23:30", "P1", "Toys", 2, 11, "North", "Card"),
        (2, "2024-03-02 10:00", "P9", "Books", 1, 20, "North", "Card"),
        (3, "2024-03-02 11:00", "P2", "Food", 3, 9, "South", None),
    ),
    "advertising": rows_to_dicts(
        "campaign_id name category start_date end_date duration_days total_budget",
        (1, "Spring", "Toys", "2024-03-01", "2024-03-01", 1, 30),
        (2, "Spring", "Food", "2024-03-01", "2024-03-04", 4, 60),
        (3, "Free", "Toys", "2024-03-04", "2024-03-04", 1, 0),
        (4, "Late", "Food", "2024-04-01", "2024-04-02", 2, 10),
    ),
}


def example_batch(spark: SparkSession) -> Batch:
    """Build the sample batch.

    Three retail rows and one transaction are valid; the other sales each fail a dimension lookup.
    """
    return Batch(*[dataset(spark, source, ROWS[source]) for source in SOURCES])


def write_example_csv(spark: SparkSession, input_dir: str) -> str:
    """Write the sample data as CSV files and return their directory."""
    for source in SOURCES:
        write_csv(dataset(spark, source, ROWS[source]), csv_path(input_dir, source))
    return input_dir
