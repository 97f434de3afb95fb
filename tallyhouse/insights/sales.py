"""Monthly sales trends, ABC classification and cross-channel comparison."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import safe_ratio, total
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.ordering import descending_order, with_running_totals
from tallyhouse.operators.sets import union_by_name
from tallyhouse.plans.lookups import lookup_join
from tallyhouse.plans.workspace import materialize_with_metrics

# A product gets the first class whose threshold exceeds the revenue share of higher-ranked ones.
ABC_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95")}


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly, prior-month and year-to-date revenue and growth per channel and category."""
    sales_with_month = sales.withColumns(
        {"category": F.col("category_name"), "month": month_start("date")}
    )
    trend_window = Window.partitionBy("channel", "category").orderBy("month")
    ytd_window = Window.partitionBy("channel", "category", F.year("month")).orderBy(
        "month"
    )
    is_consecutive = F.lag("month").over(trend_window) == F.add_months("month", -1)
    previous_revenue = F.when(is_consecutive, F.lag("revenue").over(trend_window))
    return sum_by(
        sales_with_month, ["channel", "category", "month"], ["revenue"]
    ).withColumns(
        {
            "previous_revenue": previous_revenue,
            "growth_ratio": safe_ratio("revenue", previous_revenue),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


def assign_abc_classes(
    sales: DataFrame, thresholds: Mapping[str, Decimal] = ABC_THRESHOLDS
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = sum_by(sales, ["product_id"], ["revenue"]).filter(
        F.col("revenue") > 0
    )
    products, metrics = materialize_with_metrics(
        product_revenue, revenue=total("revenue")
    )
    ranked = with_running_totals(
        products,
        [descending_order("revenue"), "product_id"],
        {"revenue_rank": F.lit(1), "so_far": F.col("revenue")},
    )
    preceding_revenue = F.col("so_far") - F.col("revenue")
    class_exprs = [
        F.when(preceding_revenue < share * metrics["revenue"], name)
        for name, share in thresholds.items()
    ]
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_rank",
        safe_ratio("so_far", F.lit(metrics["revenue"])).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def compare_cross_channel_sales(
    seller_sales: DataFrame, seller_listings: DataFrame, partner_sales: DataFrame
) -> DataFrame:
    """Compare monthly seller platform and partner sales for each shared product.

    ``seller_listings`` maps each project's SKUs to shared products. If a SKU maps to multiple
    products, its sales count in full toward each of them.
    """
    monthly_sales = sum_by(
        seller_sales.withColumn("month", month_start("sale_date")),
        ["project", "product_sku", "month"],
        ["sales_amount", "sales_revenue"],
    )
    product_lookup = seller_listings.select("tenant", "sku", "product_id").distinct()
    join_keys = {"project": "tenant", "product_sku": "sku"}
    seller = lookup_join(
        monthly_sales, product_lookup, join_keys, costly_rows=True
    ).select(
        "product_id",
        "month",
        F.col("sales_amount").alias("seller_units"),
        F.col("sales_revenue").alias("seller_revenue"),
    )
    partner = partner_sales.select(
        "product_id",
        month_start("date").alias("month"),
        F.col("amount").alias("partner_units"),
        F.col("revenue_in_shop_price").alias("partner_revenue"),
    )
    measures = ["seller_units", "seller_revenue", "partner_units", "partner_revenue"]
    return sum_by(union_by_name([seller, partner]), ["product_id", "month"], measures)
