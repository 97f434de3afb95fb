"""Ad-hoc reports on any mart: period and dimension filters, optional aggregation and CSV export."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import (
    AGGREGATES,
    aggregate_column,
    aggregate_grouped,
    unpivot_metrics,
)
from tallyhouse.operators.columns import infer_column_roles
from tallyhouse.operators.filters import Selections, filter_dimensions
from tallyhouse.operators.ordering import dimension_values
from tallyhouse.plans.workspace import materialize
from tallyhouse.reporting.periods import (
    PeriodChoice,
    resolve_all_presets,
    get_date_range,
    filter_period,
    get_mart_date_range,
    period_totals,
    resolve_period,
)
from tallyhouse.sources.exports import export_csv_report
from tallyhouse.warehouse.marts import MONTHLY_FACTS, mart_scan

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Aggregation:
    """A sum, avg, count, min or max of a numeric column, grouped by string and date columns."""

    function: str
    value: str
    group_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.function not in AGGREGATES:
            choices = ", ".join(AGGREGATES)
            raise ValueError(
                f"unknown aggregate {self.function!r}; choose from {choices}"
            )


@dataclass(frozen=True)
class Report:
    """Settings for an ad-hoc report. An empty list in ``filters`` applies no filter."""

    period: PeriodChoice = "full"
    filters: Selections = field(default_factory=dict)
    aggregation: Aggregation | None = None


def filter_report_rows(mart: DataFrame, config: Report) -> DataFrame:
    """Apply the period and dimension filters, resolving the period against the unfiltered mart."""
    roles = infer_column_roles(mart)
    _validate_choices(config.filters, roles.dimensions, "filter by")
    period_df = filter_period(mart, config.period, roles.date) if roles.date else mart
    return filter_dimensions(period_df, config.filters)


def run_report(mart: DataFrame, config: Report) -> DataFrame:
    """Filter the mart and apply the configured aggregation, if any."""
    filtered = filter_report_rows(mart, config)
    if (aggregation := config.aggregation) is None:
        return filtered
    roles = infer_column_roles(mart)
    _validate_choices(aggregation.group_by, roles.group_keys, "group by")
    _validate_choices([aggregation.value], roles.values, "aggregate")
    return aggregate_grouped(
        filtered, aggregation.group_by, aggregation.value, aggregation.function
    )


def export_report(
    spark: SparkSession, marts_dir: str, mart_name: str, config: Report, output_dir: str
) -> int | None:
    """Run a report on a published mart and overwrite the CSV at ``output_dir``.

    Returns the exported row count. If no rows match the filters, writes nothing and returns None.
    """
    mart = mart_scan(spark, marts_dir, mart_name)
    if config.period != "full" and (date_column := infer_column_roles(mart).date):
        is_partitioned = mart_name in MONTHLY_FACTS
        date_range = (
            get_mart_date_range(spark, marts_dir, mart_name)
            if is_partitioned
            else get_date_range(mart, date_column)
        )
        if date_range:
            config = replace(config, period=resolve_period(config.period, date_range))
            mart = mart_scan(spark, marts_dir, mart_name, between=config.period)
    result = run_report(mart, config)
    if filter_report_rows(mart, config).isEmpty():
        log.warning("no rows of %s pass the filters; no report was written", mart_name)
        return None
    return export_csv_report(result, output_dir)


def filter_options(mart: DataFrame) -> DataFrame:
    """Return the available filter values for each string column of a mart, in order."""
    return dimension_values(mart, infer_column_roles(mart).dimensions)


def period_options(mart: DataFrame) -> DataFrame:
    """Return the mart's ``date_column``, date range and ``row_count`` for each period preset."""
    date_column = infer_column_roles(mart).date
    if date_column is None:
        raise ValueError("the mart has no date column")
    daily_counts = materialize(
        mart.groupBy(F.col(date_column).cast("date").alias("date")).count()
    )
    counts = period_totals(
        daily_counts,
        resolve_all_presets(get_date_range(daily_counts)),
        {"row_count": "count"},
    )
    return counts.select(F.lit(date_column).alias("date_column"), "*")


def column_totals(mart: DataFrame, config: Report = Report()) -> DataFrame:
    """Compute all five aggregates per numeric column of the filtered mart; empty if no rows match."""
    unpivoted = unpivot_metrics(
        filter_report_rows(mart, config), [], infer_column_roles(mart).values
    )
    agg_exprs = [
        aggregate_column(name, "value").alias(f"{name}_value") for name in AGGREGATES
    ]
    return unpivoted.groupBy(F.col("variable").alias("value_column")).agg(*agg_exprs)


def _validate_choices(
    selected: Iterable[str], allowed: Sequence[str], action: str
) -> None:
    if invalid := [name for name in selected if name not in allowed]:
        raise ValueError(
            f"can't {action} {', '.join(invalid)}; choose from {', '.join(allowed)}"
        )
