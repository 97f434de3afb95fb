"""Approximate aggregations that shuffle one fixed-size, mergeable sketch per task and group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.filters import drop_null_keys

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
# Counters per potential best seller. At a 1% share, count error is under 0.1% of the category total.
COUNTERS_PER_BEST_SELLER = 50


def estimate_active_assortment(retail: DataFrame) -> DataFrame:
    """Estimate distinct counts of products and store-product pairs sold per category and month.

    Rows with a null month are rollups over all months. Duplicates do not affect distinct counts,
    so this reads the raw retail data without building the fact table first.
    """
    valid_sales = drop_null_keys(retail, ["date", "store_id", "product_id", "category"])
    hashed_keys = {
        "product_count": F.xxhash64("product_id"),
        "listing_count": F.xxhash64("store_id", "product_id"),
    }
    monthly_sketches = (
        valid_sales.filter(F.col("units_sold") > 0)
        .groupBy("category", month_start("date").alias("month"))
        .agg(
            *[
                F.hll_sketch_agg(key, HLL_LOG_REGISTERS).alias(name)
                for name, key in hashed_keys.items()
            ]
        )
    )
    with_rollup = monthly_sketches.withColumn(
        "month", F.explode(F.array("month", F.lit(None)))
    )
    return with_rollup.groupBy("category", "month").agg(
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in hashed_keys
        ]
    )


def estimate_order_value_quantiles(marketplace: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per region and payment method."""
    grouped = drop_null_keys(marketplace, ["total_revenue"]).groupBy(
        F.col("region_name").alias("region"),
        F.col("payment_method_name").alias("payment_method"),
    )
    percentiles = F.percentile_approx(
        "total_revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return grouped.agg(
        F.count("*").alias("transaction_count"),
        *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def estimate_best_sellers(marketplace: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate which products account for at least ``min_share`` of their category's transactions.

    The filter threshold is 75% of ``min_share``. The sketch error is well within that margin, so
    the result includes every product that reaches ``min_share`` and none below half of it.
    """
    threshold = 0.75 * min_share
    k = F.lit(int(2 / min_share))
    max_items_tracked = F.lit(int(COUNTERS_PER_BEST_SELLER / min_share))
    top_k = F.call_function("approx_top_k", F.col("product_id"), k, max_items_tracked)
    top_k_by_category = (
        drop_null_keys(marketplace, ["product_id"])
        .groupBy(F.col("category_name").alias("category"))
        .agg(top_k.alias("frequent"), F.count("*").alias("category_transactions"))
    )
    candidates = top_k_by_category.select(
        "category",
        F.inline("frequent").alias("product_id", "transaction_count"),
        "category_transactions",
    )
    return candidates.filter(
        F.col("transaction_count") >= threshold * F.col("category_transactions")
    )
