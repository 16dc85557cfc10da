"""Tests that the classifier detects toxicity in held-out texts of any length without flagging clean texts."""

import math
from collections import Counter

import numpy as np
import pytest

from eventlake.llm import queries
from eventlake.llm.toxicity import (
    join_labels,
    ngram_hashes,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("zorblug", "quixfad")


def build_labelled_examples(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 20 + i % 50)} {TOXIC_WORDS[i % 2] if i % 5 == 0 else ''}",
        )
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (300, 0),
        (999, 1),
    ]
    docs_df = make_documents(spark, [*rows, (300, None), (None, "no id")])
    return join_labels(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )


def test_held_out_sample_meets_accuracy_and_recall_thresholds(spark, large_dir):
    labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "toxic"))
    held_out = queries.toxicity_scores(spark, large_dir).where("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )
    # The sample has label noise, so no classifier can reach perfect accuracy.
    assert (
        confusion_matrix[1, 1] + confusion_matrix[0, 0]
        > 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


@pytest.mark.parametrize("max_fit_rows", [100, 20_000])
def test_detects_toxic_documents_among_edge_cases(spark, max_fit_rows):
    model = train_toxicity(build_labelled_examples(spark), max_fit_rows=max_fit_rows)
    toxic_rows = [
        (20, "ZORBLUG!"),
        (21, f"{generate_text(7, 20_000)} quixfad {generate_text(8, 20)}"),
    ]
    scored_df = score_toxicity(
        make_documents(spark, make_edge_case_documents() + toxic_rows), model
    )
    assert to_multiset(scored_df, "doc_id", "predicted") == Counter(
        [(row[0], 0) for row in make_edge_case_documents()] + [(20, 1), (21, 1)]
    )
    assert all(0 < score < 1 for (score,) in to_multiset(scored_df, "score"))


def test_large_duplicate_group_does_not_dominate_training(spark):
    duplicates_df = spark.createDataFrame(
        [(f"{generate_text(0, 2000)} zorblug", 1)] * 150, "text string, toxic int"
    )
    model = train_toxicity(
        build_labelled_examples(spark).select("text", "toxic").union(duplicates_df)
    )
    texts = [
        (0, generate_text(400, 1000)),
        (1, f"{generate_text(401, 40)} quixfad"),
        (2, f"{generate_text(402, 40)} zorblug"),
    ]
    assert set(
        to_multiset(
            score_toxicity(make_documents(spark, texts), model), "doc_id", "predicted"
        )
    ) == {(0, 0), (1, 1), (2, 1)}


def test_large_near_duplicate_group_counts_as_one_example(spark):
    near_duplicates = [
        (f"{apply_random_edits(generate_text(0, 2000), i, 3)} zorblug", 1)
        for i in range(150)
    ]
    near_duplicates_df = spark.createDataFrame(
        near_duplicates, "text string, toxic int"
    )
    model = train_toxicity(
        build_labelled_examples(spark).select("text", "toxic").union(near_duplicates_df)
    )
    texts = [
        (0, generate_text(400, 1000)),
        (1, f"{generate_text(401, 40)} quixfad"),
        (2, f"{generate_text(402, 40)} zorblug"),
    ]
    assert set(
        to_multiset(
            score_toxicity(make_documents(spark, texts), model), "doc_id", "predicted"
        )
    ) == {(0, 0), (1, 1), (2, 1)}
    ratios = model.ratios[np.isin(model.features, ngram_hashes("zorblug", [5]))]
    assert np.median(ratios) == pytest.approx(
        math.log((31 + 1) / (61 + 2)) - math.log(1 / (241 + 2))
    )


def test_near_duplicate_group_with_mixed_labels_counts_once_per_label(spark):
    rows = [(f"{generate_text(0, 200)} {i}", 0) for i in range(7)] + [
        (f"{generate_text(0, 200)} zorblug", 1)
    ]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.bias == pytest.approx(math.log((1 + 1) / (1 + 2)))


def test_all_predictive_ngrams_get_optimal_weights(spark):
    # A synthetic toxic passage made of characters that appear in no other text.
    toxic_passage = "".join(chr(0x4E00 + i) for i in range(600))
    rows = [
        (
            f"{generate_text(i, 40)} {toxic_passage if i < 40 else 'quixfad' * (i < 60)}",
            int(i < 60),
        )
        for i in range(300)
    ]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(
        np.isin(ngram_hashes(toxic_text, (3, 4, 5)), model.features).all()
        for toxic_text in (toxic_passage, "quixfad")
    )

    feature_matrix = (
        np.array(
            [np.isin(model.features, ngram_hashes(text, (3, 4, 5))) for text, _ in rows]
        )
        * model.ratios
    )
    errors = 1 / (1 + np.exp(-feature_matrix @ model.weights - model.bias)) - [
        label for _, label in rows
    ]
    assert np.abs(errors).max() < 0.5
    assert errors @ feature_matrix + 10 * model.weights == pytest.approx(0, abs=0.05)


def test_ratios_are_smoothed_log_ratios_of_document_counts(spark):
    model = train_toxicity(build_labelled_examples(spark), ngram_sizes=[7])
    ratios = dict(zip(model.features.tolist(), model.ratios))
    expected = math.log((30 + 1) / (60 + 2)) - math.log(1 / (241 + 2))
    assert [
        ratios[feature] for feature in ngram_hashes("zorblug", [7]).tolist()
    ] == pytest.approx([expected] * 3)


def test_ngram_hashes_include_ngrams_spanning_chunk_boundaries():
    assert (
        ngram_hashes("a" * (2**20 - 3) + "bcdef", [3, 5]).tolist()
        == ngram_hashes("aaaaabcdef", [3, 5]).tolist()
    )


@pytest.mark.parametrize(
    "examples, score",
    [
        ([], 1 / 3),
        ([(f"text {i}", 0) for i in range(7)], 0.1),
        ([("text", 0)] * 7 + [("text", 1)], 0.25),
        ([("", 0), (None, 1)], 0.5),
    ],
    ids=["none", "clean", "outvoted", "tied"],
)
def test_score_falls_back_to_smoothed_prior_without_predictive_features(
    spark, examples, score
):
    model = train_toxicity(spark.createDataFrame(examples, "text string, toxic int"))
    assert score_toxicity(
        make_documents(spark, [(1, "text")]), model
    ).first().score == pytest.approx(score)
    assert not score_toxicity(make_documents(spark, []), model).collect()
