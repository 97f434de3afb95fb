"""Reconcile the platform's reports with each other and with their earlier deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ReportWindow
from tallyhouse.functions.numbers import safe_ratio, total
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.filters import filter_report_window
from tallyhouse.operators.sets import union_by_name
from tallyhouse.seller.feeds import order_rows, prepare_sales
from tallyhouse.seller.settings import DELIVERY_KEY


def reconcile_buyouts(
    orders_report: DataFrame,
    sales_report: DataFrame,
    window: ReportWindow = ReportWindow(),
) -> DataFrame:
    """Compare reported buyouts with units sold for each delivery and product.

    Both count units ordered within the delivery's window and since paid for, so ``difference``
    should be 0. The reports are unioned and aggregated in a single shuffle to avoid a join.
    """
    orders_df = order_rows(orders_report).withColumnRenamed(
        "sales_amount", "buyouts_amount"
    )
    sold_units = F.when(F.col("sale_date").isNotNull(), F.col("products_count"))
    combined_df = union_by_name(
        [orders_df, prepare_sales(sales_report).withColumn("sold_amount", sold_units)]
    )
    totals_df = sum_by(
        filter_report_window(combined_df, "order_date", "run_date", window),
        [*DELIVERY_KEY, "product_id"],
        ["orders_amount", "buyouts_amount", "sold_amount"],
    )
    return totals_df.withColumns(
        {
            "difference": F.col("buyouts_amount") - F.col("sold_amount"),
            "buyout_rate": safe_ratio("buyouts_amount", "orders_amount"),
        }
    )


def restatement_by_age(
    orders_report: DataFrame, window: ReportWindow = ReportWindow()
) -> DataFrame:
    """Measure, by ``age_days``, how daily totals changed in the next delivery that included them.

    The age at which totals stop changing is the required length of the restatement window.
    """
    key_cols = ["project", "product_id", "order_date"]
    orders_df = filter_report_window(
        order_rows(orders_report), "order_date", "run_date", window
    )
    totals_df = sum_by(
        orders_df, [*key_cols, "run_date"], ["orders_amount", "sales_amount"]
    )
    # Each key has at most one row per day of the report window, so partitions stay small.
    delivery_window = Window.partitionBy(*key_cols).orderBy("run_date")
    changes_df = totals_df.select(
        "project",
        F.datediff("run_date", "order_date").alias("age_days"),
        (F.lead("orders_amount").over(delivery_window) - F.col("orders_amount")).alias(
            "orders"
        ),
        (F.lead("sales_amount").over(delivery_window) - F.col("sales_amount")).alias(
            "buyouts"
        ),
    ).dropna()
    changed_count = F.count_if((F.col("orders") != 0) | (F.col("buyouts") != 0))
    return changes_df.groupBy("project", "age_days").agg(
        F.count("*").alias("restated_figures"),
        changed_count.alias("changed_figures"),
        safe_ratio(changed_count, F.count("*")).alias("changed_share"),
        total("orders").alias("orders_change"),
        total("buyouts").alias("buyouts_change"),
    )
