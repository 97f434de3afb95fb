"""Reporting periods, resolved relative to the latest date in the data rather than the run date."""

import datetime
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.numbers import total
from tallyhouse.operators.aggregates import table_bounds
from tallyhouse.operators.filters import filter_date_range
from tallyhouse.warehouse import marts

# Lookback in days from the latest date. Bounds are inclusive, so "last_7" spans eight dates.
TRAILING_DAYS = {"last_7": 7, "last_30": 30, "last_90": 90}
PRESETS = ("full", "current_month", *TRAILING_DAYS)
# A custom period without explicit dates starts this many days before the latest date.
CUSTOM, CUSTOM_DAYS = "custom", 30


class Period(NamedTuple):
    """An inclusive date range from ``start`` to ``end``."""

    start: datetime.date
    end: datetime.date

    def last(self, days: int) -> "Period":
        """Return the trailing part of this period, starting at most ``days`` before its end."""
        return Period(
            self.end - min(datetime.timedelta(days), self.end - self.start), self.end
        )

    def within(self, bounds: "Period") -> "Period":
        """Return this period with its start and end clamped to ``bounds``."""
        return Period(*[min(max(day, bounds.start), bounds.end) for day in self])


# A preset name or an explicit date range.
PeriodChoice = str | Period


def get_date_range(df: DataFrame, column: str = "date") -> Period | None:
    """Return the range from the earliest to the latest date, or None if there are no dates."""
    bounds = table_bounds(df, column).first()
    return (
        None
        if bounds.first_date is None
        else Period(bounds.first_date, bounds.last_date)
    )


def get_mart_date_range(
    spark: SparkSession,
    marts_dir: str,
    mart_name: str,
    until: datetime.date = datetime.date.max,
) -> Period | None:
    """Return a published daily mart's date range up to ``until``, reading only boundary months."""
    table = marts.get_mart_table(spark, marts_dir, mart_name)
    months = [month for month in table.labels() if month <= until.isoformat()]

    def read_date_range(*partitions: str) -> Period | None:
        df = table.read(set(partitions))
        return get_date_range(
            df.filter(F.col("date").cast("date") <= date_literal(until))
        )

    date_range = read_date_range(*months[:1], *months[-1:])
    # All rows in the last partition may be after ``until``. If so, fall back to the previous one.
    return (
        read_date_range(months[0], months[-2])
        if date_range and str(date_range.end) < months[-1]
        else date_range
    )


def resolve_period(period: PeriodChoice, date_range: Period) -> Period:
    """Resolve a preset or custom period against the data's ``date_range``.

    Trailing presets start no earlier than the data; the current month starts on its first day. A
    custom period is clamped to the range if they overlap, or else left as is and matches no rows.
    """
    if isinstance(period, Period):
        if period.start > period.end:
            raise ValueError(
                f"the period starts on {period.start}, after its end {period.end}"
            )
        overlaps = period.start <= date_range.end and period.end >= date_range.start
        return period.within(date_range) if overlaps else period
    if period == CUSTOM:
        return date_range.last(CUSTOM_DAYS)
    if period == "full":
        return date_range
    if period == "current_month":
        return Period(date_range.end.replace(day=1), date_range.end)
    if period in TRAILING_DAYS:
        return date_range.last(TRAILING_DAYS[period])
    raise ValueError(
        f"unknown period {period!r}; choose from {', '.join(PRESETS)} or give dates"
    )


def filter_period(
    df: DataFrame, period: PeriodChoice, column: str = "date"
) -> DataFrame:
    """Filter to a period resolved against the dates in ``df``, dropping rows with a null date."""
    if period == "full":
        return df.filter(F.col(column).isNotNull())
    date_range = period if isinstance(period, Period) else get_date_range(df, column)
    if date_range is None:
        return df.limit(0)
    return filter_date_range(df, *resolve_period(period, date_range), column)


def period_totals(
    df: DataFrame,
    periods: Mapping[str, Period],
    sum_columns: Mapping[str, str],
    column: str = "date",
) -> DataFrame:
    """Return one row per named ``period`` with its dates and totals, in one pass over ``df``."""

    def build_struct(
        name: str, start: datetime.date | None, end: datetime.date | None
    ) -> Column:
        in_period = (
            F.col(column).cast("date").between(date_literal(start), date_literal(end))
        )
        return F.struct(
            F.lit(name).alias("period"),
            date_literal(start).alias("period_start"),
            date_literal(end).alias("period_end"),
            *[
                total(F.when(in_period, F.col(source))).alias(alias)
                for alias, source in sum_columns.items()
            ],
        )

    # With no periods, a placeholder row provides the output schema and is then dropped.
    structs = [build_struct(name, *dates) for name, dates in periods.items()] or [
        build_struct("", None, None)
    ]
    totals = df.agg(F.array(*structs).alias("periods")).select(F.inline("periods"))
    return totals if periods else totals.limit(0)


def resolve_all_presets(date_range: Period | None) -> dict[str, Period]:
    """Resolve every preset against ``date_range``, or return an empty dict if it is None."""
    return (
        {preset: resolve_period(preset, date_range) for preset in PRESETS}
        if date_range
        else {}
    )
