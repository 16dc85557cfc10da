"""Tests that the sharded n-gram tries score the same as a dictionary-based reference model."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.llm import queries
from eventlake.llm.language_model import score_corpus, train_and_score, train_model
from eventlake.llm.structures.elias_fano import EliasFano
from eventlake.llm.structures.ngram_trie import PROBABILITY_CODEBOOK, quantise
from eventlake.llm.vocabulary import count_words, encode_words
from tests.llm import plain
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

NUMBERS = st.integers(0, 40) | st.integers(0, 2**40) | st.integers(0, 2**62)


@given(st.lists(NUMBERS, max_size=80).map(sorted), st.lists(NUMBERS, max_size=20))
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    values, targets = np.array(values, np.int64), np.array(
        values + extra_targets, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_overhead_is_two_bits_per_value():
    assert len(EliasFano.encode(np.arange(10_000) * 256)) < 10_000 * 10.1 / 8


def test_quantisation_relative_error_is_within_one_sixth():
    probabilities = np.logspace(-16, 0, 2000)
    assert PROBABILITY_CODEBOOK[quantise(probabilities)] == pytest.approx(
        probabilities, rel=1 / 6, abs=0
    )


class ReferenceLanguageModel:
    """Counter-based n-gram model with interpolated absolute discounting. The empty string is the boundary token."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.totals = Counter()
        self.successors = Counter()
        for text in texts:
            self.counts.update(
                ngram for ngrams in self._grams(text) for ngram in ngrams
            )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.successors[ngram[:-1]] += 1

    def _grams(self, text):
        tokens = ("", *plain.lower_words(text), "")
        return [
            [tokens[end - n : end] for n in range(1, min(end, self.order) + 1)]
            for end in range(2, len(tokens) + 1)
        ]

    def row(self, text):
        unigram_total = self.totals[()] + 0.1 * (self.successors[()] + 1)
        terms = np.tile([0.0, 1.0], (len(self._grams(text)), self.order, 1))
        for term, (unigram, *higher_ngrams) in zip(terms, self._grams(text)):
            term[0, 0] = (self.counts[unigram] + 0.1) / unigram_total
            for level, ngram in enumerate(higher_ngrams, 1):
                if total := self.totals[ngram[:-1]]:
                    term[level] = (
                        max(self.counts[ngram] - 0.75, 0) / total,
                        0.75 * self.successors[ngram[:-1]] / total,
                    )
        probabilities = 0
        for term, backoff in PROBABILITY_CODEBOOK[quantise(terms)].transpose(1, 2, 0):
            probabilities = term + backoff * probabilities
        n_known = sum(self.counts[ngrams[0]] > 0 for ngrams in self._grams(text))
        return (
            len(terms),
            n_known,
            np.log10(terms[:, 0, 0]).sum(),
            np.log10(probabilities).sum(),
        )


def assert_scores(scored_df, rows, model):
    def to_sorted_array(results):
        return np.array(
            sorted(
                (math.inf if doc_id is None else doc_id, *rest)
                for doc_id, *rest in results
            )
        )

    expected = to_sorted_array((doc_id, *model.row(text)) for doc_id, text, *_ in rows)
    assert to_sorted_array(scored_df.collect()) == pytest.approx(
        expected, rel=1e-9, abs=1e-9
    )


def test_sample_scores_match_reference_fitted_on_training_fold(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    train_ids = {doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10}
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id in train_ids], 3
    )
    scored_df = queries.language_model_scores(spark, small_dir)
    assert_scores(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score", "score"),
        rows,
        model,
    )
    assert {
        (row.doc_id, row.train_tokens)
        for row in scored_df.collect()
        if not row.held_out
    } == {(doc_id, model.totals[()]) for doc_id in train_ids}


@pytest.mark.parametrize("order, block_bytes", [(2, 1 << 20), (3, 25_000), (5, 60_000)])
def test_edge_case_scores_match_reference_across_ngram_orders_and_shard_counts(
    spark, order, block_bytes
):
    rows = make_edge_case_documents() + [
        (100 + i, apply_random_edits(generate_text(i % 7, 90), i, 5), "a")
        for i in range(40)
    ]
    model = ReferenceLanguageModel(
        [text for doc_id, text, _ in rows if doc_id is not None and doc_id % 3], order
    )
    scored_df = train_and_score(
        make_documents(spark, rows),
        F.col("doc_id") % 3 != 0,
        order,
        block_bytes=block_bytes,
    )
    assert_scores(
        scored_df.select("doc_id", "n_tokens", "n_known", "unigram_score", "score"),
        rows,
        model,
    )


def test_scores_separate_corpus_in_multiple_passes(spark, tmp_path):
    train_rows = [(i, generate_text(i, 300, vocabulary=50)) for i in range(10)]
    eval_rows = [(i, generate_text(i, 200, vocabulary=80)) for i in range(5, 25)]
    vocabulary = count_words(make_documents(spark, train_rows), block_bytes=4000)
    model = train_model(
        encode_words(make_documents(spark, train_rows), vocabulary, F.lit(True)),
        folder=str(tmp_path),
    )
    scored_df = score_corpus(
        encode_words(make_documents(spark, eval_rows), vocabulary, block_bytes=3000),
        model,
        waves=3,
    )
    assert_scores(
        scored_df.drop("training"),
        eval_rows,
        ReferenceLanguageModel([text for _, text in train_rows], 3),
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_scores_are_zero_without_training_rows(spark, rows):
    scored_rows = train_and_score(make_documents(spark, rows), F.lit(False)).collect()
    assert [(row.n_known, row.unigram_score, row.score) for row in scored_rows] == [
        (0, 0, 0)
    ] * len(rows)
