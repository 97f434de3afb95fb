"""Tests for the weakly supervised quality classifier. The low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality, weak_labels
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.words import tokenize_whitespace
from tests.compare import assert_rows_equal, sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    by_id,
    generate_text,
    with_extra_columns,
    words,
)


def test_labeling_functions_flag_low_quality_text_and_abstain_on_short_text():
    texts = [
        generate_text(90, 1),
        "### ".join(words(90, 2)),
        "!! ".join(words(90, 3)).upper(),
        "buy " * 90,
    ]
    good_votes, *junk_votes, short_votes, null_votes = (
        weak_labels.apply_labeling_functions(
            tokenize_whitespace(pa.array([*texts, "Hi.", None]))
        )
    )
    assert weak_labels.BAD not in good_votes
    assert all(votes.count(weak_labels.BAD) >= 3 for votes in junk_votes)
    assert set(short_votes + null_votes) == {weak_labels.ABSTAIN}


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_bad = np.array([0.9, 0.6, 0.85, 0.7, 0.5])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random((40_000, 5)) < 0.2, ".", np.where(is_correct == is_good, "+", "-")
    )
    patterns = ["".join(row) for row in votes]

    model = weak_labels.fit_label_model(Counter(patterns), labellers=5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    majority_labels = (votes == "+").sum(axis=1) >= (votes == "-").sum(axis=1)
    model_labels = model.posterior(patterns) >= 0.5
    assert (model_labels == is_good.ravel()).mean() > (
        majority_labels == is_good.ravel()
    ).mean()


def test_accuracy_on_held_out_labelled_documents(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.fit_quality_model(docs_df.join(labels_df, "doc_id", "left_anti"))
    scored_df = quality.classify_quality(docs_df.join(labels_df, "doc_id"), model)
    confusion_matrix = Counter(sorted_rows(scored_df.select("quality", "keep")))
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_drop_low_quality_preserves_clean_corpus(frame):
    docs_df = frame(
        DOCS_SCHEMA, *[(n, generate_text(1 + n * n // 10, n)) for n in range(80)]
    )
    assert_rows_equal(quality.drop_low_quality(docs_df), docs_df)


def test_edge_case_rows(frame):
    good_text = generate_text(100, 0)
    junk_text = "$$$ ".join(words(100, 0))
    corpus = [(100 + n, generate_text(80, n)) for n in range(40)]
    corpus += [(200 + n, "$$$ ".join(words(80, n))) for n in range(10)]
    edge_case_rows = [
        (None, good_text),
        (1, good_text),
        (1, good_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, junk_text),
    ]
    long_text_rows = [
        (6, generate_text(200_000, 1)),
        (7, good_text + f" {junk_text}" * 2000),
    ]
    docs_df = with_extra_columns(
        frame(DOCS_SCHEMA, *corpus, *edge_case_rows, *long_text_rows),
        "key",
        "votes",
        "good",
        "keep",
    )
    model = quality.fit_quality_model(docs_df, max_examples=60)

    edge_cases_df = docs_df.filter(F.col("doc_id").isNull() | (F.col("doc_id") < 100))
    scored_df = quality.classify_quality(edge_cases_df, model)
    assert [doc_id for doc_id, keep in by_id(scored_df, "keep").items() if keep] == [
        None,
        1,
        6,
    ]
    scores = by_id(scored_df, "quality_score")
    assert scores[None] == scores[1] and scores[2] == scores[3] == scores[4] == 0
    filtered_df = quality.drop_low_quality(
        edge_cases_df.filter("length(text) < 9999"), model, min_score=scores[1]
    )
    assert_rows_equal(
        filtered_df,
        [
            (doc_id, good_text, "key", "votes", "good", "keep")
            for doc_id in (None, 1, 1)
        ],
    )


def test_empty_input(frame):
    assert_rows_equal(quality.classify_quality(frame(DOCS_SCHEMA)), [])
