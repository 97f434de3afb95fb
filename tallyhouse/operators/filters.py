"""Row filters. Bounds and value lists are literals to enable predicate pushdown."""

import datetime
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions import any_of
from tallyhouse.functions.dates import ReportWindow, to_local_timestamp, date_literal
from tallyhouse.functions.numbers import numeric_id
from tallyhouse.functions.text import is_positive_id

Selections = Mapping[str, Sequence[str]]


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def split_on_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split on ``column`` into (non-null, null) rows, e.g. matched and unmatched after a lookup."""
    return df.filter(F.col(column).isNotNull()), df.filter(F.col(column).isNull())


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Keep rows where ``column`` equals ``value``, such as a single sales channel."""
    return df.filter(F.col(column) == F.lit(value))


def filter_date_range(
    df: DataFrame,
    start: datetime.date | None,
    end: datetime.date | None,
    column: str = "date",
) -> DataFrame:
    """Keep dates from ``start`` to ``end`` inclusive. No-op if a bound or the column is missing."""
    if start is None or end is None or column not in df.columns:
        return df
    return df.filter(
        F.col(column).cast("date").between(date_literal(start), date_literal(end))
    )


def filter_dimensions(df: DataFrame, selections: Selections) -> DataFrame:
    """Keep rows whose value, cast to string, is in each column's list. Empty lists are ignored."""
    for column, values in selections.items():
        if values:
            df = df.filter(F.col(column).cast("string").isin(list(values)))
    return df


def filter_report_window(
    df: DataFrame, column: str, run_date: str | datetime.date, window: ReportWindow
) -> DataFrame:
    """Keep rows whose date or timestamp (naive or aware) is in the report window for ``run_date``.

    ``run_date`` is either a date or the name of a column holding a per-row run date.
    """
    is_tz_aware = dict(df.dtypes)[column] == "timestamp"
    local_time = to_local_timestamp(column, window.zone) if is_tz_aware else column
    return df.filter(window.holds(local_time, run_date))


def filter_valid_ids(df: DataFrame, column: str) -> DataFrame:
    """Keep rows with a positive, all-digit ID. IDs remain strings, preserving leading zeros."""
    return df.filter(is_positive_id(column))


def parse_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ID columns as integers, skipping missing columns. Invalid values become null."""
    return df.withColumns(
        {name: numeric_id(name) for name in columns if name in df.columns}
    )


def clean_ids(
    df: DataFrame, columns: Sequence[str], observation: Observation | None = None
) -> DataFrame:
    """Parse ID columns as integers and drop rows with a null or invalid ID.

    Missing columns are skipped. ``observation`` receives the ``read`` and ``dropped`` row counts
    when an action runs on the result.
    """
    id_columns = [name for name in columns if name in df.columns]
    parsed_df = parse_ids(df, id_columns)
    if observation is not None:
        dropped = F.count_if(any_of(map(F.isnull, id_columns)))
        parsed_df = parsed_df.observe(
            observation, F.count("*").alias("read"), dropped.alias("dropped")
        )
    return drop_null_keys(parsed_df, id_columns)


def in_batch_id_range(batch: DataFrame, column: str) -> Column:
    """Return a predicate matching nulls and IDs within the batch's inclusive min/max range.

    Existing rows outside this range cannot match the batch. When IDs increase over time, this
    enables Parquet data skipping for most of the table's history.
    """
    min_id, max_id = batch.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(min_id), F.lit(max_id)) | F.col(column).isNull()


def snapshot_as_of(
    df: DataFrame, as_of_date: datetime.date, column: str = "date"
) -> DataFrame:
    """Return rows for the latest date on or before ``as_of_date`` (table-wide, not per product)."""
    row_date = F.col(column).cast("date")
    (latest_date,) = (
        df.filter(row_date <= date_literal(as_of_date)).agg(F.max(row_date)).first()
    )
    return df.filter(row_date == date_literal(latest_date))
