"""Range joins and aggregations over date intervals, without a cross join.

Intervals include both endpoints. An interval with a null bound or a start after its end is empty.
Windows run over one row per date, so partition size is bounded by the date range, not data volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.numbers import total
from tallyhouse.operators.aggregates import table_bounds
from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.operators.sets import union_by_name
from tallyhouse.plans.lookups import Lookup, lookup_join

# Cast doubles to this type before summing them here, so differences of running totals are exact.
EXACT_DECIMAL_TYPE = "decimal(38,16)"


def with_interval_totals(
    intervals_df: DataFrame,
    events_df: DataFrame,
    measures: Mapping[str, ColumnOrName],
    *,
    on: Sequence[str] = (),
    start: ColumnOrName = "start_date",
    end: ColumnOrName = "end_date",
    at: str = "date",
) -> DataFrame:
    """Add the sums of ``measures`` over the events in each interval, or 0 if there are none.

    Events must match the interval on the ``on`` join keys. They are aggregated to a running total
    per date, and an interval's sum is the total at its end minus the total on the day before its
    start. This takes two lookups regardless of interval length or overlap. Use decimal or integer
    measures so that the subtraction is exact.
    """
    is_valid = as_column(start) <= as_column(end)
    boundaries = {"_opens": F.date_sub(start, 1), "_closes": as_column(end)}
    result_df = intervals_df.withColumns(
        {name: F.when(is_valid, day) for name, day in boundaries.items()}
    )
    boundaries_df = result_df.select(
        *on, F.explode(F.array("_opens", "_closes")).alias("_day")
    )
    amounts_df = events_df.select(
        *on,
        F.col(at).cast("date").alias("_day"),
        *[as_column(expr).alias(name) for name, expr in measures.items()],
    )
    window = Window.partitionBy(*on).orderBy("_day")
    running_totals = Lookup(
        drop_null_keys(union_by_name([amounts_df, boundaries_df]), [*on, "_day"])
        .groupBy(*on, "_day")
        .agg(
            F.struct(*[F.sum(total(c)).over(window).alias(c) for c in measures]).alias(
                "_totals"
            )
        )
    )
    for boundary in ("_opens", "_closes"):
        join_keys = {name: name for name in on} | {boundary: "_day"}
        result_df = lookup_join(result_df, running_totals, join_keys, "left")
        result_df = result_df.withColumn(boundary, F.col("_totals")).drop("_totals")
    totals = {
        c: F.coalesce(F.col("_closes")[c] - F.col("_opens")[c], F.lit(0))
        for c in measures
    }
    return result_df.withColumns(totals).drop("_opens", "_closes")


def with_active_interval_totals(
    dates_df: DataFrame,
    intervals_df: DataFrame,
    measures: Mapping[str, Column],
    *,
    on: Sequence[str] = (),
    start: str = "start_date",
    end: str = "end_date",
    at: str = "date",
) -> DataFrame:
    """Add the sums of ``measures`` over the intervals active on each date, or 0 if there are none.

    ``dates_df`` must have one row per ``on`` key and date. Each interval emits a positive delta at
    its start and a negative delta the day after its end, so the running sum of the deltas gives
    the active total for each date.
    """
    boundaries = F.array(
        F.struct(F.col(start).alias(at), F.lit(1).alias("_sign")),
        F.struct(F.date_add(end, 1).alias(at), F.lit(-1).alias("_sign")),
    )
    deltas = {
        c: F.when(F.col("_sign") > 0, F.col(c)).otherwise(-F.col(c)) for c in measures
    }
    deltas_df = (
        intervals_df.filter(F.col(start) <= F.col(end))
        .select(
            *on,
            *[expr.alias(name) for name, expr in measures.items()],
            F.inline(boundaries),
        )
        .groupBy(*on, at)
        .agg(*[F.sum(expr).alias(name) for name, expr in deltas.items()])
    )
    window = Window.partitionBy(*on).orderBy(at)
    active_totals = {
        name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in measures
    }
    union_df = union_by_name(
        [dates_df.withColumn("_is_day", F.lit(True)), drop_null_keys(deltas_df, on)]
    )
    return union_df.withColumns(active_totals).filter("_is_day").drop("_is_day")


def range_join(
    intervals_df: DataFrame,
    events_df: DataFrame,
    *,
    on: Sequence[str] = (),
    start: str = "start_date",
    end: str = "end_date",
    at: str = "date",
) -> DataFrame:
    """Left join intervals to the events within them. Unmatched intervals appear once, with nulls.

    Intervals are clipped to the events' date range, exploded to one row per day and equi-joined on
    the date, so no post-join filter is needed. The events are only scanned, and skewed dates are
    spread across tasks. If only sums are needed, use ``with_interval_totals``.
    """
    date_range = table_bounds(events_df, at).first()
    first_day = F.greatest(start, date_literal(date_range.first_date))
    last_day = F.least(end, date_literal(date_range.last_date))
    overlaps = (F.col(start) <= date_literal(date_range.last_date)) & (
        F.col(end) >= first_day
    )
    exploded_df = intervals_df.filter(overlaps).withColumn(
        "_day", F.explode(F.sequence(first_day, last_day))
    )
    dated_events_df = events_df.withColumn("_day", F.col(at).cast("date"))
    output_columns = [*intervals_df.columns, *events_df.drop(*on).columns]
    matched_df = lookup_join(dated_events_df, exploded_df, [*on, "_day"]).select(
        *output_columns
    )

    measures = {"_rows": F.lit(1)}
    counts_df = with_interval_totals(
        intervals_df, events_df, measures, on=on, start=start, end=end, at=at
    )
    return union_by_name(
        [matched_df, counts_df.filter(F.col("_rows") == 0).drop("_rows")]
    )
