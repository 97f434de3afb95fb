"""Sorting, row numbers, ranks and running totals that avoid shuffling a table to one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import distinct_ids
from tallyhouse.operators.joins import semi_join
from tallyhouse.plans.lookups import lookup_join
from tallyhouse.plans.workspace import materialize_with_metrics

# A column name (sorted ascending, nulls last) or an explicit sort expression.
SortKey = str | Column

POSITION_COLUMN = "sort_position"
PREVIEW_ROWS = 50


def sort_order(keys: Sequence[SortKey]) -> list[Column]:
    """Convert ``keys`` to sort expressions."""
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in keys]


def descending_order(metric: str, *, nulls_first: bool = False) -> Column:
    """Return a descending sort expression for ``metric``."""
    return F.desc_nulls_first(metric) if nulls_first else F.desc_nulls_last(metric)


def sort_by(df: DataFrame, keys: Sequence[SortKey]) -> DataFrame:
    """Sort by ``keys`` and add ``sort_position`` so the order can be restored after a write."""
    return with_row_number(df, keys).orderBy(POSITION_COLUMN)


def sort_by_metric(
    df: DataFrame, metric: str, ties: Sequence[str], *, nulls_first: bool = False
) -> DataFrame:
    """Apply ``sort_by`` on ``metric`` descending, using the ``ties`` columns as tiebreakers."""
    return sort_by(df, [descending_order(metric, nulls_first=nulls_first), *ties])


def sort_by_list(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Apply ``sort_by`` in the order given by ``values``. Unlisted values sort last, ascending."""
    list_position = F.nullif(
        F.array_position(F.lit(list(values)), F.col(column)), F.lit(0)
    )
    other_columns = [name for name in df.columns if name != column]
    return sort_by(df, [list_position.asc_nulls_last(), column, *other_columns])


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[SortKey],
    values: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum column for each named expression in ``values``.

    Rows are range-partitioned evenly and summed within each partition. Only the partition totals
    are combined to compute each partition's offset. ``order_by`` should uniquely identify a row,
    because tied rows can't be split across partitions.
    """
    sort_exprs = sort_order(order_by)
    amounts = {name: F.coalesce(value, F.lit(0)) for name, value in values.items()}
    partitioned_df, is_split = _partition_by_range(df, [*groups, *sort_exprs])
    local_window = Window.partitionBy(*groups, "_range").orderBy(*sort_exprs)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals_df = partitioned_df.withColumns(
        {name: F.sum(x).over(local_window) for name, x in amounts.items()}
    )
    if not is_split:
        return totals_df.drop("_range")

    range_window = Window.partitionBy(*groups).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = partitioned_df.groupBy(*groups, "_range").agg(
        *[
            F.sum(F.sum(x)).over(preceding_window).alias(f"_start_{name}")
            for name, x in amounts.items()
        ]
    )
    result_df = lookup_join(
        totals_df, offsets_df, [*groups, "_range"], nulls_match=True
    ).withColumns(
        {name: F.col(name) + F.coalesce(f"_start_{name}", F.lit(0)) for name in values}
    )
    return result_df.drop("_range", *[f"_start_{name}" for name in values])


def with_row_number(
    df: DataFrame,
    order_by: Sequence[SortKey],
    name: str = POSITION_COLUMN,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(df, order_by, {name: F.lit(1)}, groups)


def with_next_value(
    df: DataFrame, groups: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the next higher value of ``column`` within each group, or null for the highest.

    This is a skew-tolerant ``lead``: large groups are range-partitioned, and each partition's last
    row gets the first value of the next partition. ``column`` must be unique within a group.
    """
    partitioned_df, is_split = _partition_by_range(df, [*groups, column])
    local_window = Window.partitionBy(*groups, "_range").orderBy(column)
    result_df = partitioned_df.withColumn(name, F.lead(column).over(local_window))
    if not is_split:
        return result_df.drop("_range")

    next_range_min = F.lead(F.min(column)).over(
        Window.partitionBy(*groups).orderBy("_range")
    )
    boundaries_df = (
        partitioned_df.groupBy(*groups, "_range")
        .agg(next_range_min.alias("_next"))
        .dropna(subset="_next")
    )
    joined_df = lookup_join(
        result_df, boundaries_df, [*groups, "_range"], "left", nulls_match=True
    )
    return joined_df.withColumn(name, F.coalesce(name, "_next")).drop("_range", "_next")


def rank_by_metric(
    df: DataFrame, metric: str, name: str, *, nulls_first: bool = False
) -> DataFrame:
    """Add a global rank: 1 plus the number of rows with a higher metric, so ties share a rank.

    Each range partition is ranked independently. Ties can span partitions, so a heavily repeated
    value doesn't cause skew.
    """
    sort_expr = descending_order(metric, nulls_first=nulls_first)
    partitioned_df, is_split = _partition_by_range(
        df, [sort_expr, F.xxhash64(*df.columns)]
    )
    local_rank = (
        F.rank().over(Window.partitionBy("_range").orderBy(sort_expr)).cast("bigint")
    )
    ranked_df = partitioned_df.withColumn(name, local_rank)
    if not is_split:
        return ranked_df.drop("_range")

    sort_value = F.struct(F.col(metric).isNull() == nulls_first, metric)
    joined_df = lookup_join(
        ranked_df, _compute_rank_offsets(partitioned_df, sort_value), ["_range"]
    )
    global_rank = F.when(F.col(name) == 1, F.col("_top_rank")).otherwise(
        F.col("_before") + F.col(name)
    )
    return joined_df.withColumn(name, global_rank).drop(
        "_range", "_before", "_top_rank"
    )


def dimension_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as strings, with per-column sort positions."""
    strings_df = df.select(*[F.col(name).cast("string") for name in columns])
    values_df = (
        strings_df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .distinct()
    )
    return with_row_number(values_df, ["value"], groups=["column_name"])


def first_n_members(df: DataFrame, column: str, n: int) -> DataFrame:
    """Filter to rows with one of the ``n`` lowest distinct values of ``column``."""
    return semi_join(df, distinct_ids(df, column).orderBy(column).limit(n), [column])


def preview(
    df: DataFrame, order_by: Sequence[SortKey], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows with their ``sort_position``. Each task emits at most ``n``."""
    sort_exprs = sort_order(order_by)
    top_df = df.orderBy(*sort_exprs).limit(n)
    return top_df.withColumn(
        POSITION_COLUMN, F.row_number().over(Window.orderBy(*sort_exprs))
    )


def _partition_by_range(
    df: DataFrame, order_by: Sequence[SortKey]
) -> tuple[DataFrame, bool]:
    """Return ``df`` range-partitioned with a ``_range`` id, and whether it has multiple ranges."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the result before two plans depend on them.
    materialized_df, metrics = materialize_with_metrics(
        partitioned_df, last_range=F.max("_range")
    )
    return materialized_df, bool(metrics["last_range"])


def _compute_rank_offsets(partitioned_df: DataFrame, sort_value: Column) -> DataFrame:
    """Return each range partition's row offset (``_before``) and the global rank of its maximum.

    Assumes descending order. Ties can span partitions, so that value may first appear as the
    maximum or minimum of an earlier partition.
    """
    value_counts_df = partitioned_df.groupBy(
        "_range", sort_value.alias("value")
    ).count()
    row_count = F.sum("count")
    min_entry = F.min(F.struct("value", "count"))
    running_count = F.sum(row_count).over(Window.orderBy("_range"))
    boundaries = F.array(
        F.struct(
            F.max("value").alias("value"), (running_count - row_count).alias("_before")
        ),
        F.struct(
            min_entry["value"].alias("value"),
            (running_count - min_entry["count"]).alias("_before"),
        ),
    )
    boundaries_df = (
        value_counts_df.groupBy("_range")
        .agg(boundaries.alias("ends"))
        .select("_range", F.posexplode("ends"))
    )
    global_rank = F.min("col._before").over(Window.partitionBy("col.value")) + 1
    return (
        boundaries_df.withColumn("_top_rank", global_rank)
        .filter("pos = 0")
        .select("_range", "col._before", "_top_rank")
    )
