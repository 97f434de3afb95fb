"""Builders for small test DataFrames and datasets. All values are synthetic."""

import datetime
import random
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.datasets import SCHEMAS, dataset_path

# Synthetic strings that exercise edge cases in CSV, JSON and path handling.
EDGE_CASE_STRINGS = [
    "",
    "  ",
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines",
    "tab\t",
    "NULL",
    "#1; 50%",
    "Ёлка 茶碗 😀",
    "007",
]
_NON_NULL_COLUMNS = {
    "batch_id",
    "endpoint",
    "entity",
    "page_id",
    "project",
    "record_id",
    "run_date",
    "tenant",
}
_NO_DUPLICATE_DATASETS = {"api_pages", "product_master", "recruiting_records"}
# One bad record in these datasets makes a load skip the whole batch, so they get a low error rate.
_DUPLICATE_CHECKED_DATASETS = {"seller_catalog", "orders_report", "partner_batch"}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def rows_to_dicts(columns: str, *rows: Sequence) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples. Dates and times accept ISO strings; decimals, any number."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def dataset(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a raw dataset as a DataFrame from dicts. Missing columns default to null."""
    return spark.createDataFrame(
        dataset_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def dataset_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw dataset as an Arrow table from dicts. Missing columns default to null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    rows = list(rows)
    assert all(set(row) <= set(columns) for row in rows), "unknown column"
    return _to_arrow_table(
        SCHEMAS[name], [[row.get(column) for column in columns] for row in rows]
    )


def write_dirty_datasets(source_dir: str, target_dir: Path) -> None:
    """Copy every dataset, injecting realistic data quality issues."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(dataset_path(source_dir, name))
        rows, error_rate = table.to_pylist(), (
            0.002 if name in _DUPLICATE_CHECKED_DATASETS else 0.03
        )
        if name not in _NO_DUPLICATE_DATASETS:
            rows += [dict(row) for row in rows if rng.random() < 2 * error_rate]
            if name not in _DUPLICATE_CHECKED_DATASETS:
                rows += [dict(rows[len(rows) // 2]) for _ in range(len(rows) // 2)]
        for field in table.schema:
            if field.name in _NON_NULL_COLUMNS or (name, field.name) == (
                "product_master",
                "id",
            ):
                continue
            dirty_values = (
                [None, *EDGE_CASE_STRINGS] if field.type == pa.string() else [None]
            )
            for row in rows:
                if rng.random() < error_rate:
                    row[field.name] = rng.choice([None, rng.choice(dirty_values)])
        rng.shuffle(rows)
        dataset_dir = target_dir / f"{name}.parquet"
        dataset_dir.mkdir()
        for part_index in range(3):
            part = pa.Table.from_pylist(rows[part_index::3], table.schema)
            pq.write_table(part, dataset_dir / f"{part_index}.parquet")


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {
            field.name: _convert(value, field.type)
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def _convert(value, target_type: pa.DataType):
    if value is not None and pa.types.is_decimal(target_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(target_type):
        return day(value)
    if isinstance(value, str) and pa.types.is_timestamp(target_type):
        return parse_timestamp(value)
    return value
