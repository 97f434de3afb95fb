"""Tests for sketch accuracy against exact results, including synthetic data large enough to fill the sketches."""

import bisect
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyhouse.insights import queries, sketches
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.warehouse import direct
from tests.compare import sorted_rows


def check_assortment(estimates_df, retail_df):
    listings = defaultdict(set)
    sales_df = retail_df.select(
        "date", "store_id", "product_id", "category", "units_sold"
    )
    for date, store, product, category, units in sorted_rows(sales_df.dropna()):
        for month in (date.replace(day=1), None) if units > 0 else ():
            listings[category, month].add((store, product))
    estimates = {
        (category, month): counts
        for category, month, *counts in sorted_rows(estimates_df)
    }
    assert estimates.keys() == listings.keys()
    for group, pairs in listings.items():
        for estimate, exact in zip(
            estimates[group], [len({p for _, p in pairs}), len(pairs)]
        ):
            assert abs(estimate - exact) <= max(1, 0.03 * exact)


def check_quantiles(estimates_df, facts_df):
    values_by_group = defaultdict(list)
    orders_df = facts_df.select(
        "region_name", "payment_method_name", "total_revenue"
    ).dropna()
    for *group, value in sorted_rows(orders_df):
        values_by_group[tuple(group)].append(value)
    estimates = {
        (region, method): stats for region, method, *stats in sorted_rows(estimates_df)
    }
    assert estimates.keys() == values_by_group.keys()
    for group, sorted_values in values_by_group.items():
        count, *quantiles = estimates[group]
        assert count == len(sorted_values)
        for probability, value in zip(sketches.QUANTILES.values(), quantiles):
            min_rank = bisect.bisect_left(sorted_values, value) + 1
            max_rank = bisect.bisect(sorted_values, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def check_best_sellers(estimates_df, facts_df):
    sales = sorted_rows(facts_df.select("category_name", "product_id").dropna())
    exact_counts = Counter(sales)
    category_totals = Counter(category for category, _ in sales)
    estimates = {
        (category, product): stats
        for category, product, *stats in sorted_rows(estimates_df)
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * category_totals[key[0]]
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert total == category_totals[key[0]]
        assert (
            exact_counts[key] >= 0.005 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_approximate_queries_on_dirty_data(spark, rough_dir):
    retail_df = read_dataset(spark, rough_dir, "retail")
    facts_df = direct.marketplace_facts(spark, rough_dir)
    check_assortment(queries.approx_active_assortment(spark, rough_dir), retail_df)
    check_quantiles(queries.approx_order_value_quantiles(spark, rough_dir), facts_df)
    check_best_sellers(queries.approx_best_sellers(spark, rough_dir), facts_df)


def test_assortment_estimates_at_high_cardinality(spark):
    retail_df = spark.range(120_000).selectExpr(
        "date_add(date '2024-01-01', int(id % 50)) AS date",
        "string(id % 7) AS store_id",
        "string(id % 40009) AS product_id",
        "'Toys' AS category",
        "id % 11 - 1 AS units_sold",
    )
    check_assortment(sketches.estimate_active_assortment(retail_df), retail_df)


def test_quantiles_and_best_sellers_with_a_long_tail(spark):
    row_id = F.col("id")
    group_columns = ("category_name", "region_name", "payment_method_name")
    product = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 97 < 2, -2)
        .when(row_id % 211 == 0, -3)
    )
    facts_df = spark.range(120_000).select(
        *[F.lit("only").alias(name) for name in group_columns],
        product.otherwise(row_id).cast("string").alias("product_id"),
        F.nullif(F.hash(row_id) % 5000, F.lit(0))
        .cast("decimal(12,2)")
        .alias("total_revenue"),
    )
    check_quantiles(sketches.estimate_order_value_quantiles(facts_df), facts_df)
    check_best_sellers(sketches.estimate_best_sellers(facts_df), facts_df)
