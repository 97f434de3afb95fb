"""Key-based deduplication, inserts and upserts for merging a batch into a target table.

All key comparisons are null-safe, so reruns do not duplicate rows with null keys.
"""

import datetime
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import DuplicateKeyError
from tallyhouse.functions import any_of
from tallyhouse.functions.dates import ReportWindow
from tallyhouse.operators.filters import filter_report_window
from tallyhouse.operators.ordering import SortKey, with_row_number, sort_order
from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.plans.workspace import materialize_with_metrics


class UpsertChanges(NamedTuple):
    """The rows an upsert must write, with counts of inserted and changed rows."""

    rows: DataFrame
    inserted: int
    changed: int


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[SortKey] | None = None
) -> DataFrame:
    """Keep the first row per key by ``order_by`` (default: all non-key columns in schema order).

    Spark applies the one-row limit both before and after the shuffle, so even a heavily skewed key
    shuffles only one row per task.
    """
    if order_by is None:
        order_by = [name for name in df.columns if name not in keys]
    if not order_by:
        return df.dropDuplicates(list(keys))
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_order(order_by))
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def get_rows_to_insert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey] | None = None,
) -> DataFrame:
    """Return the first ``batch`` row for each key that is not in ``target``.

    Existing keys are unioned with the batch and ranked first. This takes one shuffle, whereas
    deduplicating and then anti-joining on null-safe keys would shuffle the batch twice.
    """
    if order_by is None:
        order_by = [name for name in batch.columns if name not in keys]
    existing_df = target.select(*keys).withColumn("_is_new", F.lit(False))
    union_df = batch.withColumn("_is_new", F.lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    return (
        deduplicate_by_key(union_df, keys, ["_is_new", *order_by])
        .filter("_is_new")
        .drop("_is_new")
    )


def insert_if_absent(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey] | None = None,
) -> DataFrame:
    """Return ``target`` with one row inserted per new key, leaving existing rows unchanged."""
    return target.unionByName(get_rows_to_insert(target, batch, keys, order_by))


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append ``batch`` by column position, cast to the target schema, without checking keys."""
    return target.union(batch.toDF(*target.columns).to(target.schema.toNullable()))


def assign_surrogate_keys(
    dimension: DataFrame, members: DataFrame, id_column: str
) -> DataFrame:
    """Assign new, distinct ``members`` sequential IDs after the dimension's max, in name order."""
    (max_id,) = dimension.agg(F.max(id_column)).first()
    numbered_df = with_row_number(members, members.columns, id_column)
    new_id = (F.col(id_column) + (max_id or 0)).cast(
        dimension.schema[id_column].dataType
    )
    return numbered_df.select(new_id.alias(id_column), *members.columns)


def upsert_latest(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[SortKey],
    across_versions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target``, keeping the entire latest row per key, including nulls.

    Recency comes from the ``newest_first`` ordering rather than arrival order, so late, replayed
    or combined batches give the same result. Batch rows take precedence on ties.
    ``across_versions`` sets columns to aggregates over all rows of a key. This shuffles those rows
    to a single task, so use it only when there are few rows per key.
    """
    union_df = target.withColumn("_is_stored", F.lit(True)).unionByName(
        batch.withColumn("_is_stored", F.lit(False))
    )
    for name, aggregate in (across_versions or {}).items():
        union_df = union_df.withColumn(name, aggregate.over(Window.partitionBy(*keys)))
    return deduplicate_by_key(union_df, keys, [*newest_first, "_is_stored"]).drop(
        "_is_stored"
    )


def get_upsert_changes(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> UpsertChanges:
    """Return the highest-version ``batch`` row for each key that needs an insert or update.

    A row is skipped if the target row has a higher version or is identical. A row that only
    increases the version is returned, but counted as neither inserted nor changed.
    """
    newest_first = [F.desc(name) for name in version_columns]
    union_df = target.withColumn("_is_stored", F.lit(True)).unionByName(
        deduplicate_by_key(batch, keys, newest_first).withColumn(
            "_is_stored", F.lit(False)
        )
    )
    # Each window partition has at most two rows: one from the target and one from the batch.
    window = Window.partitionBy(*keys).orderBy(*newest_first, "_is_stored")
    row = F.struct(*target.columns)
    previous_row = F.col("_beaten")
    ranked_df = union_df.withColumns(
        {"_place": F.row_number().over(window), "_beaten": F.lead(row).over(window)}
    )
    value_columns = [name for name in target.columns if name not in version_columns]
    has_changed = any_of(
        ~F.col(name).eqNullSafe(previous_row[name]) for name in value_columns
    )
    upserts_df = ranked_df.filter(
        (F.col("_place") == 1) & ~F.col("_is_stored") & ~row.eqNullSafe(previous_row)
    )
    changes_df, counts = materialize_with_metrics(
        upserts_df.select(
            *target.columns,
            F.when(previous_row.isNotNull(), has_changed).alias("_differs"),
        ),
        inserted=F.count_if(F.col("_differs").isNull()),
        changed=F.count_if("_differs"),
    )
    return UpsertChanges(changes_df.drop("_differs"), **counts)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new keys and overwrite ``update_columns`` (default: all) for existing keys.

    Nulls in the batch overwrite existing values. Raises ``DuplicateKeyError`` if the batch
    contains duplicate keys.
    """
    if duplicate_key := find_duplicate_keys(batch, keys).first():
        raise DuplicateKeyError(f"the batch repeats a key: {duplicate_key.asDict()}")
    return _upsert_unique_batch(target, batch, keys, update_columns)


def guarded_upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Upsert rows that pass ``validate_batch_keys``; return the table and duplicate-key rows."""
    accepted_df, duplicates_df = validate_batch_keys(batch, keys, scope)
    return _upsert_unique_batch(target, accepted_df, keys, None), duplicates_df


def restate_window(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    date_column: str,
    run_date: datetime.date,
    window: ReportWindow = ReportWindow(),
) -> DataFrame:
    """Upsert the ``source`` rows in the restatement window for ``run_date``. Nothing is deleted."""
    return upsert(
        target, filter_report_window(source, date_column, run_date, window), keys
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each duplicate key with its row count in ``key_rows``.

    For pre-aggregated input, ``weight`` names the column holding each row's occurrence count.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    return (
        df.groupBy(*keys).agg(row_count.alias("key_rows")).filter(F.col("key_rows") > 1)
    )


def duplicate_rows(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return all rows of each duplicate key, including the first, with the count in ``key_rows``.

    Aggregating and joining back avoids sending a skewed key to a single task, as a window would.
    """
    return lookup_join(
        df, find_duplicate_keys(df, keys, weight), keys, nulls_match=True
    )


def validate_batch_keys(
    batch: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str] = (),
    weight: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows accepted for loading and the rows with duplicate keys.

    A duplicate key rejects all rows with the same values in ``scope``, which must be a subset of
    ``keys``. Without a scope, any duplicate key rejects the whole batch.
    """
    duplicate_keys = Lookup(find_duplicate_keys(batch, keys, weight))
    duplicates_df = lookup_join(batch, duplicate_keys, keys, nulls_match=True)
    if not duplicate_keys.count:
        return batch, duplicates_df
    if not scope:
        return batch.limit(0), duplicates_df
    rejected_scopes_df = duplicate_keys.rows.select(*scope).distinct()
    return (
        lookup_join(batch, rejected_scopes_df, scope, "left_anti", nulls_match=True),
        duplicates_df,
    )


def _upsert_unique_batch(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None,
) -> DataFrame:
    target_row = F.col("_old")
    batch_row = F.col("_new")
    joined_df = target.select(F.struct(*target.columns).alias("_old")).join(
        batch.select(F.struct(*target.columns).alias("_new")),
        [target_row[key].eqNullSafe(batch_row[key]) for key in keys],
        "full",
    )

    def merge_column(name: str) -> Column:
        should_update = update_columns is None or name in update_columns
        use_batch_value = (
            batch_row.isNotNull() if should_update else target_row.isNull()
        )
        return (
            F.when(use_batch_value, batch_row[name])
            .otherwise(target_row[name])
            .alias(name)
        )

    return joined_df.select(*map(merge_column, target.columns))
