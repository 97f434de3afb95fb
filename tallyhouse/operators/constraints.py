"""Validate and enforce database-style constraints on DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import any_of
from tallyhouse.functions.numbers import total
from tallyhouse.operators.filters import drop_null_keys, split_on_null
from tallyhouse.operators.joins import enrich_left, semi_join
from tallyhouse.operators.keyed import find_duplicate_keys, get_rows_to_insert
from tallyhouse.operators.sets import count_copies, subtract_copies, union_by_name
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.lookups import Lookup
from tallyhouse.plans.workspace import materialize


@dataclass(frozen=True)
class Constraints:
    """The constraints defined on a table.

    ``unique`` maps a rule name to its key columns. ``foreign`` maps a column to a single-column
    DataFrame of allowed values. ``max_length`` maps a column to its limit in code points. As in
    SQL, nulls violate only ``not_null``.
    """

    not_null: Sequence[str] = ()
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)
    foreign: Mapping[str, DataFrame] = field(default_factory=dict)
    max_length: Mapping[str, int] = field(default_factory=dict)


def check_constraints(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count ``violations`` per ``rule``. Every row of a duplicate key counts as a violation."""
    flagged_df, checks = _build_row_checks(df, constraints)
    results = [
        find_duplicate_keys(drop_null_keys(df, keys), keys).agg(
            F.lit(rule).alias("rule"), total("key_rows").alias("violations")
        )
        for rule, keys in constraints.unique.items()
    ]
    if checks:
        counts_df = flagged_df.agg(
            *[F.count_if(cond).alias(rule) for rule, cond in checks.items()]
        )
        results.insert(0, counts_df.unpivot([], list(checks), "rule", "violations"))
    return union_by_name(results)


def enforce_constraints(
    target: DataFrame, batch: DataFrame, constraints: Constraints
) -> tuple[DataFrame, DataFrame]:
    """Split ``batch`` into rows that can be inserted into ``target`` and rejected rows.

    Row-level checks run first. Unique constraints are then applied in order: each key keeps its
    existing row, or else its first batch row sorted by the other columns in schema order. Rejected
    rows are deduplicated, with their count in ``copies`` and the violated rule in ``reason``. Rows
    already in ``target`` appear in neither result.
    """
    flagged_df, checks = _build_row_checks(batch, constraints)
    reasons = [F.when(cond, rule) for rule, cond in checks.items()]
    first_reason = F.coalesce(*reasons, F.lit(None).cast("string")).alias("reason")
    invalid_df, valid_df = split_on_null(
        flagged_df.select(*batch.columns, first_reason), "reason"
    )
    rejected_dfs = [count_copies(invalid_df)]

    candidates_df = valid_df.drop("reason")
    is_first_load = target.isEmpty()
    for rule, keys in constraints.unique.items():
        existing_df = (
            target
            if is_first_load
            else materialize(semi_join(target, candidates_df, keys))
        )
        accepted_df = get_rows_to_insert(
            existing_df, drop_null_keys(candidates_df, keys), keys
        )
        if not set(keys) <= set(constraints.not_null):
            accepted_df = accepted_df.unionByName(
                candidates_df.filter(any_of(map(F.isnull, keys)))
            )
        accepted_df = materialize(accepted_df)
        duplicates_df = subtract_copies(
            candidates_df, accepted_df.unionByName(existing_df)
        )
        rejected_dfs.append(duplicates_df.withColumn("reason", F.lit(rule)))
        candidates_df = accepted_df
    return candidates_df, union_by_name(rejected_dfs)


def _build_row_checks(
    df: DataFrame, constraints: Constraints
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` with helper columns added, and the violation predicate for each rule."""
    checks = {f"not_null:{name}": F.col(name).isNull() for name in constraints.not_null}
    for name, limit in constraints.max_length.items():
        checks[f"max_length:{name}"] = F.length(name) > limit
    lookup_builders = {
        name: partial(
            Lookup,
            allowed_df.toDF(name).distinct().withColumn(f"_known_{name}", F.lit(True)),
        )
        for name, allowed_df in constraints.foreign.items()
    }
    for name, lookup in run_concurrently(df.sparkSession, lookup_builders).items():
        df = enrich_left(df, lookup, [name])
        checks[f"foreign_key:{name}"] = (
            F.col(name).isNotNull() & F.col(f"_known_{name}").isNull()
        )
    return df, checks
