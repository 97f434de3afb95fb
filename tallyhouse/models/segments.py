"""Cluster stores by category revenue mix."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import retail_revenue
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.aggregates import distinct_ids, sum_by
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.plans.workspace import materialize

log = logging.getLogger(__name__)

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 100


def build_store_profiles(retail: DataFrame) -> DataFrame:
    """Return each store's total positive ``revenue`` and its ``profile`` of category shares.

    Sales are pre-aggregated, so only one value per category is collected regardless of store size.
    """
    sales_df = retail.withColumn("revenue", retail_revenue()).filter(
        F.col("revenue") > 0
    )
    revenue_df = materialize(
        sum_by(sales_df, ["store_id", "category_name"], ["revenue"])
    )
    category_lookup = Lookup(
        with_row_number(
            distinct_ids(revenue_df, "category_name"), ["category_name"], "axis"
        )
    )
    revenue_by_category = F.map_from_entries(
        F.collect_list(F.struct("axis", "revenue"))
    )
    stores_df = (
        lookup_join(revenue_df, category_lookup, ["category_name"])
        .groupBy("store_id")
        .agg(F.sum("revenue").alias("revenue"), revenue_by_category.alias("by_axis"))
    )

    def revenue_share(category_index: Column) -> Column:
        return F.coalesce(
            safe_ratio(F.try_element_at("by_axis", category_index), "revenue"),
            F.lit(0.0),
        )

    profile = F.transform(
        F.sequence(F.lit(1), F.lit(category_lookup.count).cast("bigint")), revenue_share
    )
    return stores_df.select("store_id", "revenue", profile.alias("profile"))


def store_segments(retail: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each store a ``segment`` and compute its Euclidean ``distance`` to the centroid."""
    stores_df = materialize(
        build_store_profiles(retail).withColumn("features", array_to_vector("profile"))
    )
    if stores_df.isEmpty():
        return stores_df.select("store_id", "revenue").withColumns(
            {"segment": F.lit(0), "distance": F.lit(0.0)}
        )
    clustered_df = _fit_best_kmeans(stores_df, num_segments).transform(stores_df)
    mean_profile = vector_to_array(Summarizer.mean(F.col("features")))
    centroids_df = clustered_df.groupBy("segment").agg(mean_profile.alias("centre"))
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return lookup_join(clustered_df, centroids_df, ["segment"]).select(
        "store_id", "revenue", "segment", distance.alias("distance")
    )


def _fit_best_kmeans(stores_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit one model per seed and select by fewest empty clusters, then by lowest training cost."""

    def fit(seed: int) -> KMeansModel:
        params = {
            "k": num_segments,
            "seed": seed,
            "maxIter": MAX_ITERATIONS,
            "tol": 1e-6,
        }
        model = KMeans(predictionCol="segment", **params).fit(stores_df)
        if model.summary.numIter >= MAX_ITERATIONS:
            log.warning(
                "the segments of start %d hadn't settled after %d steps",
                seed,
                MAX_ITERATIONS,
            )
        return model

    fit_tasks = {
        f"start {seed}": partial(fit, seed) for seed in range(NUM_INITIALIZATIONS)
    }
    return min(
        run_concurrently(stores_df.sparkSession, fit_tasks).values(),
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
