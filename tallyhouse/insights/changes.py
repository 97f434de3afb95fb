"""Period-over-period revenue decomposition and daily revenue anomaly detection."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.numbers import safe_ratio, total
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.filters import drop_null_keys
from tallyhouse.reporting.periods import CUSTOM, Period, get_date_range, resolve_period

REVENUE_TYPE = "decimal(38,6)"
HISTORY_DAYS = 28
MIN_HISTORY_DAYS = 14
MAX_DEVIATIONS = 5


def compute_price_volume_split(
    sales: DataFrame, period: Period | None = None
) -> DataFrame:
    """Decompose the revenue change per channel and category into price and volume effects.

    ``period`` is compared with the preceding period of equal length. It is clamped to the sales
    date range and by default starts 30 days before the last sale date.

    Common products are those with positive units and revenue in both periods. ``volume_index`` is
    their revenue change at previous-period prices, and ``price_index`` is the remaining change.
    Revenue outside ``common_revenue`` is attributed to assortment changes. Rows with null units or
    revenue are ignored.
    """
    date_range = get_date_range(sales) or Period(datetime.date.max, datetime.date.max)
    start, end = (
        period.within(date_range) if period else resolve_period(CUSTOM, date_range)
    )
    if start > end:
        raise ValueError(f"the period starts on {start}, after its end {end}")
    previous_start = F.date_sub(date_literal(start), (end - start).days + 1)
    is_current = F.col("date") >= date_literal(start)
    period_filters = {"": is_current, "previous_": ~is_current}
    product_totals = (
        drop_null_keys(sales, ["units_sold", "revenue"])
        .filter(F.col("date").between(previous_start, date_literal(end)))
        .groupBy("channel", "category_name", "product_id")
        .agg(
            *[
                total(F.when(in_period, F.col(measure))).alias(prefix + measure)
                for measure in ("revenue", "units_sold")
                for prefix, in_period in period_filters.items()
            ]
        )
    )
    is_common = F.col("product_id").isNotNull() & (
        F.least(*product_totals.columns[-4:]) > 0
    )

    def sum_common(value: Column) -> Column:
        return total(F.when(is_common, value))

    revenue = F.col("revenue")
    previous_revenue = F.col("previous_revenue")
    revenue_at_base_prices = sum_common(
        F.col("units_sold") * safe_ratio(previous_revenue, "previous_units_sold")
    )
    return product_totals.groupBy("channel", "category_name").agg(
        date_literal(start).alias("period_start"),
        date_literal(end).alias("period_end"),
        total(revenue).cast(REVENUE_TYPE).alias("revenue"),
        total(previous_revenue).cast(REVENUE_TYPE).alias("previous_revenue"),
        sum_common(revenue).cast(REVENUE_TYPE).alias("common_revenue"),
        sum_common(previous_revenue)
        .cast(REVENUE_TYPE)
        .alias("common_previous_revenue"),
        safe_ratio(revenue_at_base_prices, sum_common(previous_revenue)).alias(
            "volume_index"
        ),
        safe_ratio(sum_common(revenue), revenue_at_base_prices).alias("price_index"),
    )


def detect_revenue_anomalies(sales: DataFrame) -> DataFrame:
    """Flag daily revenue outliers per channel and ``member`` against a trailing 28-day median.

    A day is an anomaly if it deviates from the median of the preceding 28 days by more than five
    times their median absolute deviation (MAD). Days without sales are skipped, and ``is_anomaly``
    is null with fewer than 14 days of history. Sales are aggregated by day first, so each window
    partition has at most one row per date regardless of sales volume.
    """
    member_window = Window.partitionBy("channel", "member").orderBy(F.unix_date("date"))
    # Leave precision headroom so Spark does not reduce the decimal scale of the sums below.
    decimal_revenue = F.col("revenue").cast("decimal(32,6)")
    history = F.collect_list(decimal_revenue).over(
        member_window.rangeBetween(-HISTORY_DAYS, -1)
    )
    daily = sum_by(sales, ["channel", "member", "date"], ["revenue"]).withColumn(
        "history", history
    )

    def doubled_deviation(revenue: Column) -> Column:
        return F.abs(revenue + revenue - F.col("twice_usual"))

    has_min_history = F.size("history") >= MIN_HISTORY_DAYS
    daily = daily.withColumn(
        "twice_usual", F.when(has_min_history, _doubled_median(F.col("history")))
    )
    daily = daily.withColumn(
        "four_deviations", _doubled_median(F.transform("history", doubled_deviation))
    )
    threshold = F.col("four_deviations") * MAX_DEVIATIONS
    return daily.select(
        "channel",
        "member",
        "date",
        F.col("revenue").cast(REVENUE_TYPE),
        F.size("history").alias("history_days"),
        (F.col("twice_usual").cast("double") / 2).alias("usual_revenue"),
        (F.col("four_deviations").cast("double") / 4).alias("usual_deviation"),
        (doubled_deviation(decimal_revenue) * 2 > threshold).alias("is_anomaly"),
    )


def _doubled_median(values: Column) -> Column:
    """Return twice the median of an array, avoiding the rounding that division could introduce."""
    sorted_values = F.sort_array(values)
    last_index = F.size(values) - 1
    return F.get(sorted_values, F.shiftright(last_index, 1)) + F.get(
        sorted_values, F.shiftright(last_index + 1, 1)
    )
