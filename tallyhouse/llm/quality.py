"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. A label model fitted to the votes of the whole
corpus converts them to probabilistic labels, which train a linear classifier on hashed word
features (Ratner et al., NeurIPS 2016). The classifier also scores texts on which every labelling
function abstains.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import sum_lists, mix64, slice_text_batches
from tallyhouse.llm.tables import scratch
from tallyhouse.llm.weak_labels import (
    BYTE_CLASS_FLAGS,
    LabelModel,
    repeated_word_mask,
    fit_label_model,
    logistic,
    apply_labeling_functions,
)
from tallyhouse.llm.words import TokenizedTexts, tokenize_whitespace

MAX_EXAMPLES = 8192
EXAMPLES_PER_TASK = 2048
MIN_SCORE = 0.5

FEATURE_BITS = 18
# Smoothing pseudo-count added to each word count, so that short texts score close to the prior.
NEUTRAL_WORDS = 10
EPOCHS = 4
LEARNING_RATE = 0.5
# Initial value of AdaGrad's squared-gradient accumulator. Keeps the weights of rare features small.
DAMPING = 0.01


class QualityModel(NamedTuple):
    """The label model and the classifier's weight for each hashed feature."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a quality model to the ``text`` column of ``docs``.

    The label model is fitted to the votes of all rows, counted by vote pattern; n labelling
    functions give at most 3**n patterns. The classifier is trained on at most ``max_examples``
    distinct texts with votes, sampled by hash, half likely high quality and half likely low
    quality. Each task trains on one partition of the sample, and their weights are averaged. If
    there are no such texts, every non-blank text is classified as high quality.
    """
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    with scratch(docs.sparkSession, "quality") as materialize:
        votes = materialize(
            texts.mapInArrow(_apply_labelling_functions, "key bigint, votes string"),
            "votes",
        )
        vote_counts = dict(votes.groupBy("votes").count().collect())
        label_model = fit_label_model(vote_counts)
        num_tasks = max(
            math.ceil(min(sum(vote_counts.values()), max_examples) / EXAMPLES_PER_TASK),
            1,
        )
        weight_rows = (
            texts.join(
                F.broadcast(
                    _select_training_examples(
                        votes, list(vote_counts), label_model, max_examples
                    )
                ),
                "key",
            )
            .dropDuplicates(["key"])
            .groupBy(F.pmod("key", F.lit(num_tasks)))
            .applyInArrow(
                lambda examples: _train_logistic_regression(
                    examples, _prior_log_odds(label_model)
                ),
                "weights binary",
            )
            .collect()
        )
    task_weights = [
        np.frombuffer(weights) for weights in sorted(row.weights for row in weight_rows)
    ]
    return QualityModel(
        label_model, np.mean(task_weights or [np.zeros(1 << FEATURE_BITS)], axis=0)
    )


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that the full text is high quality, or 0 if it is null or blank."""
    weights = model.weights.astype(np.float32)
    bias = _prior_log_odds(model.labels)

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for batch in slice_text_batches([pa.record_batch({"text": texts})]):
            words = tokenize_whitespace(batch["text"])
            word_counts = np.diff(words.offsets)
            weight_sums = sum_lists(
                weights[_features(words)].sum(axis=0), words.offsets
            )
            scores.append(
                logistic(bias + weight_sums / (word_counts + NEUTRAL_WORDS))
                * (word_counts > 0)
            )
        return pa.array(np.concatenate(scores))

    return F.arrow_udf(score_batch, "double")(text)


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace the ``quality_score`` column and the boolean ``keep`` column.

    If no ``model`` is given, one is fitted to ``docs``. The score depends only on ``text``, so null
    ids and duplicate rows are allowed. The ``min_score`` threshold is inclusive; null and blank
    texts are not kept.
    """
    score = quality_score(F.col("text"), model or fit_quality_model(docs))
    scored = docs.withColumn("quality_score", score)
    return scored.withColumn("keep", F.col("quality_score") >= min_score)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows that ``classify_quality`` keeps, leaving the input columns unchanged."""
    return docs.filter(
        quality_score(F.col("text"), model or fit_quality_model(docs)) >= min_score
    )


def _prior_log_odds(label_model: LabelModel) -> float:
    """Return the prior log-odds that a text is high quality."""
    return math.log(label_model.good_share / (1 - label_model.good_share))


def _select_training_examples(
    votes: DataFrame, patterns: list[str], label_model: LabelModel, limit: int
) -> DataFrame:
    """Return the ``key`` of each training text and its posterior probability of being ``good``."""
    table = pa.table(
        {
            "votes": pa.array(patterns, pa.string()),
            "good": label_model.posterior(patterns),
        }
    )
    posteriors = F.broadcast(votes.sparkSession.createDataFrame(table))
    labelled = (
        votes.filter(F.col("votes").rlike("[+-]")).distinct().join(posteriors, "votes")
    )
    positives, negatives = (
        labelled.filter(condition).orderBy("key").limit(limit // 2)
        for condition in (F.col("good") >= 0.5, F.col("good") < 0.5)
    )
    return positives.union(negatives)


def _apply_labelling_functions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield pa.record_batch(
            {
                "key": batch["key"],
                "votes": apply_labeling_functions(tokenize_whitespace(batch["text"])),
            }
        )


def _features(words: TokenizedTexts) -> np.ndarray:
    """Return hashed features, one column per word: identity, last byte, shape and repetition."""
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    boundary_classes = (
        BYTE_CLASS_FLAGS[first_bytes].astype(np.int64) << 4
        | BYTE_CLASS_FLAGS[last_bytes]
    )
    shapes = boundary_classes << 4 | np.minimum(words.ends - words.starts, 15)
    repeat_flags = repeated_word_mask(words, 1) + 2 * repeated_word_mask(words, 2)
    # These features have low cardinality, so precompute the hash of each possible value.
    hash_lookup = mix64(np.arange(4 << 12)).reshape(4, -1)
    hashes = [
        row[values]
        for row, values in zip(
            hash_lookup, (last_bytes, boundary_classes, shapes, repeat_flags)
        )
    ]
    return (np.stack([words.hashes, *hashes]) >> 64 - FEATURE_BITS).view(np.int64)


def _train_logistic_regression(examples: pa.Table, bias: float) -> pa.Table:
    """Train a logistic regression model with AdaGrad on the soft labels in ``good``."""
    examples = examples.take(np.argsort(mix64(examples["key"].to_numpy())))
    sparse_vectors = []
    for batch in slice_text_batches(examples.to_batches()):
        words = tokenize_whitespace(batch["text"])
        for features in np.split(_features(words), words.offsets[1:-1], axis=1):
            indices, counts = np.unique(features, return_counts=True)
            sparse_vectors.append(
                (indices, counts / (features.shape[1] + NEUTRAL_WORDS))
            )

    weights = np.zeros(1 << FEATURE_BITS)
    sum_sq_grads = np.full(1 << FEATURE_BITS, DAMPING)
    for _ in range(EPOCHS):
        for (indices, values), label in zip(
            sparse_vectors, examples["good"].to_pylist()
        ):
            gradient = (logistic(bias + weights[indices] @ values) - label) * values
            sum_sq_grads[indices] += gradient**2
            weights[indices] -= (
                LEARNING_RATE * gradient / np.sqrt(sum_sq_grads[indices])
            )
    return pa.table({"weights": [weights.tobytes()]})
