"""Linear models over column expressions.

Models are fitted with MLlib and converted back to column expressions, so scoring is a single
code-generated projection.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.plans.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# Small L2 penalty that keeps coefficients bounded under collinearity or perfect separation.
RIDGE = 1e-4
LOGISTIC_ITERATIONS = 50
# Pseudo-count that shrinks each level's intercept towards the global intercept.
PRIOR_ROWS = 10


def fit_linear(
    df: DataFrame, features: Sequence[Column], target: Column, level: str
) -> Callable[[DataFrame], DataFrame] | None:
    """Fit ``target`` by least squares, with an intercept for every value of the column ``level``.

    The slopes are fitted on data demeaned by level, which is equivalent to one-hot encoding the
    levels. Returns a function that adds a ``prediction`` column, or None if ``df`` is empty.
    """
    mean_cols = [f"_mean_{i}" for i in range(len(features) + 1)]
    values = [*map(_to_numeric, features), target]
    mean_exprs = [F.avg(value).alias(name) for value, name in zip(values, mean_cols)]
    level_means = Lookup(
        df.groupBy(level).agg(F.count("*").alias("_rows"), *mean_exprs)
    )
    if not level_means.count:
        return None
    *demeaned_features, demeaned_target = [
        value - F.col(name) for value, name in zip(values, mean_cols)
    ]
    with_means_df = lookup_join(df, level_means, [level], nulls_match=True)
    regression = LinearRegression(regParam=RIDGE, solver="normal")
    model = regression.fit(
        _build_training_data(with_means_df, demeaned_features, demeaned_target)
    )

    level_intercept = F.col(mean_cols[-1]) - _linear_predictor(
        model, list(map(F.col, mean_cols[:-1]))
    )
    row_count = F.col("_rows")
    (global_intercept,) = level_means.rows.agg(
        F.sum(level_intercept * row_count) / F.sum(row_count)
    ).first()
    shrunk_intercept = (level_intercept * row_count + global_intercept * PRIOR_ROWS) / (
        row_count + PRIOR_ROWS
    )
    intercepts = Lookup(
        level_means.rows.select(level, shrunk_intercept.alias("prediction"))
    )

    def predict(input_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(input_df, intercepts, [level], "left", nulls_match=True)
        intercept = F.coalesce("prediction", F.lit(global_intercept))
        return joined_df.withColumn(
            "prediction", intercept + _linear_predictor(model, features)
        )

    return predict


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column, weight: str
) -> Column | None:
    """Fit a logistic regression and return P(``label``), or None unless ``df`` has both classes."""
    train_df, label_range = materialize_with_metrics(
        _build_training_data(df, features, label, weight),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if label_range["lowest"] == label_range["highest"]:
        return None
    regression = LogisticRegression(
        regParam=RIDGE, maxIter=LOGISTIC_ITERATIONS, weightCol=weight
    )
    model = regression.fit(train_df)
    if model.summary.totalIterations >= LOGISTIC_ITERATIONS:
        log.warning(
            "the logistic fit was still improving after %d iterations",
            LOGISTIC_ITERATIONS,
        )
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def _to_numeric(feature: Column) -> Column:
    """Cast a numeric or boolean feature to double, replacing nulls with 0."""
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label: Column, *extra_cols: str
) -> DataFrame:
    vector = array_to_vector(F.array(*map(_to_numeric, features)))
    return df.select(
        vector.alias("features"), label.cast("double").alias("label"), *extra_cols
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = [
        weight * _to_numeric(feature) for weight, feature in zip(weights, features)
    ]
    return sum(terms, F.lit(model.intercept))
