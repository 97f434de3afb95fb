"""Select, rename and cast DataFrame columns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.errors import MissingColumnsError
from tallyhouse.functions.dates import to_local_timestamp, iso_instant

# Preferred names, in priority order, for choosing the date column among the temporal columns.
DATE_COLUMN_NAMES = ("date", "day", "dt", "month")


@dataclass(frozen=True)
class ColumnRoles:
    """The reporting roles of a table's columns, inferred from their data types."""

    date: str | None
    dimensions: list[str]
    group_keys: list[str]
    values: list[str]
    metrics: list[str]


def infer_column_roles(df: DataFrame) -> ColumnRoles:
    """Classify string columns as dimensions, numerics as values, and non-ID values as metrics."""
    string_columns = _columns_of_type(df, StringType)
    temporal_columns = _columns_of_type(df, DateType, TimestampType, TimestampNTZType)
    numeric_columns = _columns_of_type(df, NumericType)
    preferred_date_columns = [
        name for name in DATE_COLUMN_NAMES if name in temporal_columns
    ]
    return ColumnRoles(
        date=next(iter(preferred_date_columns + temporal_columns), None),
        dimensions=string_columns,
        group_keys=string_columns + temporal_columns,
        values=numeric_columns,
        metrics=[name for name in numeric_columns if not name.endswith("_id")],
    )


def select_by_role(df: DataFrame, *roles: str) -> DataFrame:
    """Select the columns with any of the given ``roles`` (field names of ``ColumnRoles``)."""
    column_roles = infer_column_roles(df)
    selected = set()
    for role in roles:
        selected.update(
            [column_roles.date] if role == "date" else getattr(column_roles, role)
        )
    return df.select(*[name for name in df.columns if name in selected])


def select_required(
    df: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    *,
    fallbacks: Mapping[str, str] | None = None,
    table: str = "the table",
) -> DataFrame:
    """Select the required columns and any optional columns that exist.

    ``fallbacks`` maps a column to an alternative name to accept when it is absent. Raises
    ``MissingColumnsError`` listing all missing required columns.
    """
    for name, fallback_name in (fallbacks or {}).items():
        if name not in df.columns:
            df = df.withColumnRenamed(fallback_name, name)
    if missing := [name for name in required if name not in df.columns]:
        raise MissingColumnsError(table, missing)
    return df.select(*required, *[name for name in optional if name in df.columns])


def select_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    return df.select(*[F.col(old).alias(new) for old, new in column_mapping.items()])


def with_constants(df: DataFrame, **values: Any) -> DataFrame:
    """Add a literal column for each keyword argument."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def typed_batch(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Rename columns by position and cast them to match the DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    if len(df.columns) != len(schema):
        raise ValueError(
            f"expected the columns {schema.names}, got {len(df.columns)} columns"
        )
    return df.toDF(*schema.names).select(
        *[F.col(f.name).cast(f.dataType) for f in schema]
    )


def ids_to_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ID columns to strings, preserving nulls."""
    return df.withColumns({name: F.col(name).cast("string") for name in columns})


def to_calendar_date(
    df: DataFrame, columns: Iterable[str], *, as_text: bool = False
) -> DataFrame:
    """Cast timestamps or timestamp strings to dates, or to ISO date strings with ``as_text``."""
    target_type = "string" if as_text else "date"
    return df.withColumns(
        {name: F.col(name).cast("date").cast(target_type) for name in columns}
    )


def drop_timezone(df: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Convert every ``TimestampType`` column to a timezone-naive local time in ``timezone``."""
    timestamp_columns = _columns_of_type(df, TimestampType)
    return df.withColumns(
        {name: to_local_timestamp(name, timezone) for name in timestamp_columns}
    )


def coerce_temporal(
    df: DataFrame, name_hints: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Parse string columns as ISO 8601 timestamps if their lowercased name contains a name hint.

    A column with any unparseable value stays a string, or raises ``ValueError`` with ``strict``.
    Validation takes one pass over the candidate columns.
    """
    candidates = [
        name
        for name in _columns_of_type(df, StringType)
        if any(hint in name.lower() for hint in name_hints)
    ]
    if not candidates:
        return df
    failure_counts = df.agg(
        *[F.count(c) - F.count(iso_instant(c)) for c in candidates]
    ).first()
    invalid_columns = [name for name, count in zip(candidates, failure_counts) if count]
    if strict and invalid_columns:
        raise ValueError(f"unreadable dates in {', '.join(invalid_columns)}")
    return df.withColumns(
        {c: iso_instant(c) for c in candidates if c not in invalid_columns}
    )


def _columns_of_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]
