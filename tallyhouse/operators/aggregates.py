"""Aggregations with reporting conventions: null keys are dropped, and an empty sum is 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import mean, safe_ratio, total
from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.plans.workspace import materialize_with_metrics

AGGREGATES = {"sum": total, "avg": mean, "count": F.count, "min": F.min, "max": F.max}


def aggregate_column(agg_name: str, column: str) -> Column:
    """Apply the named function from ``AGGREGATES`` to a column's non-null values."""
    if agg_name not in AGGREGATES:
        raise ValueError(
            f"unknown aggregate {agg_name!r}; choose from {', '.join(AGGREGATES)}"
        )
    return AGGREGATES[agg_name](column)


def aggregate_grouped(
    df: DataFrame, keys: Sequence[str], column: str, agg_name: str
) -> DataFrame:
    """Aggregate ``column`` by ``keys``, preserving the column name."""
    grouped = drop_null_keys(df, keys).groupBy(*keys)
    return grouped.agg(aggregate_column(agg_name, column).alias(column))


def aggregate_global(df: DataFrame, column: str, agg_name: str) -> DataFrame:
    """Aggregate ``column`` over the whole DataFrame, returning a single row."""
    return aggregate_grouped(df, [], column, agg_name)


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    keep_nulls: bool = False,
) -> DataFrame:
    """Sum ``measures`` by ``keys``, preserving the column names.

    With ``keep_nulls``, SQL semantics apply: null keys form a group, and an all-null sum is null.
    """
    sum_fn = F.sum if keep_nulls else total
    input_df = df if keep_nulls else drop_null_keys(df, keys)
    return input_df.groupBy(*keys).agg(*[sum_fn(name).alias(name) for name in measures])


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, including nulls."""
    return df.select(*columns).distinct()


def distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` as a DataFrame for use in joins."""
    return distinct_rows(drop_null_keys(df, [column]), [column])


def table_bounds(df: DataFrame, date_column: str) -> DataFrame:
    """Return a single row with ``row_count``, ``first_date`` and ``last_date``."""
    return df.agg(*bounds(date_column))


def bounds(date_column: str) -> list[Column]:
    """Return the ``table_bounds`` expressions, for combining with other aggregates."""
    row_date = F.col(date_column).cast("date")
    return [
        F.count("*").alias("row_count"),
        F.min(row_date).alias("first_date"),
        F.max(row_date).alias("last_date"),
    ]


def unpivot_metrics(
    df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot ``metrics`` to the long (``variable``, ``value``) format that charts expect."""
    return df.unpivot(list(id_columns), list(metrics), "variable", "value")


def share_of_total(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add each row's fraction of the column total, or null if the total is 0."""
    df, metrics = materialize_with_metrics(df, total=total(column))
    return df.withColumn(
        output_column, safe_ratio(column, F.lit(metrics["total"]), allow_negative=True)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, empty-string and exact distinct counts and total text length per column.

    Values are partially aggregated within each task before the shuffle. An empty DataFrame still
    produces one profile row per column.
    """
    string_df = df.select(*[F.col(name).cast("string") for name in df.columns])
    unpivoted_df = string_df.unpivot([], df.columns, "column_name", "value")
    counts_df = unpivoted_df.groupBy("column_name", "value").count()
    names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    value, count = F.col("value"), F.col("count")
    return (
        counts_df.unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(count).alias("row_count"),
            total(F.when(value.isNull(), count)).alias("null_count"),
            total(F.when(value == "", count)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            total(F.when(is_string, F.length(value) * count)).alias("text_length"),
        )
    )
