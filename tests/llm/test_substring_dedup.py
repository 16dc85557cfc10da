"""Tests that substring deduplication matches a brute-force dictionary lookup of every sliding window."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventlake.llm import queries
from eventlake.llm.structures.suffix_array import longest_previous_factors
from eventlake.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

SUFFIXES = st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4)


@given(st.lists(st.tuples(SUFFIXES, st.integers(0, 6)), min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(entries):
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other, other_pos in entries
                if other_pos < pos
            ),
            default=0,
        )
        for suffix, pos in entries
    ]
    suffixes, positions = zip(*entries)
    assert (
        longest_previous_factors(
            np.array(suffixes, np.uint8), np.array(positions)
        ).tolist()
        == expected
    )


def expected_rows(rows, window_size: int) -> list[tuple]:
    encoded_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    first_rank_by_window, results = {}, []
    for doc_id, rank, data in sorted(encoded_docs, key=lambda entry: entry[1]):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                first_rank_by_window.setdefault(data[start : start + window_size], rank)
                < rank
            ):
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return results


def run_substring_dedup(spark, rows, **settings) -> Counter:
    result_rows = deduplicate_substrings(
        make_documents(spark, rows), **settings
    ).collect()
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), kept_bytes)
        for doc_id, size, spans, kept_bytes in result_rows
    )


def test_removes_duplicate_substrings_from_sample(spark, sample_dir):
    expected = expected_rows(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected
    )


@pytest.mark.parametrize(
    "min_bytes, block_bytes",
    [(50, 1 << 20), (50, 25_000), (13, 60_000), (200, 60_000), (1, 1 << 20)],
)
def test_matches_reference_on_edge_cases_near_duplicates_and_frequent_substring(
    spark, min_bytes, block_bytes
):
    texts = [
        f"{generate_text(i, 3)} {generate_text(0, 25)[i % 9 :]} {generate_text(-i - 1, i % 4)}"
        for i in range(300)
    ]
    texts += [apply_random_edits(generate_text(9, 200), i, 4) for i in range(20)] + [
        generate_text(6, 30_000)[20_000:90_000]
    ]
    random.Random(0).shuffle(texts)
    rows = make_edge_case_documents() + list(enumerate(texts, 100))
    expected = Counter(expected_rows(rows, min_bytes))
    assert (
        run_substring_dedup(spark, rows, min_bytes=min_bytes, block_bytes=block_bytes)
        == expected
    )


def test_matches_respect_document_boundaries_and_use_original_text(spark):
    rows = [
        (1, "abc"),
        (2, "def"),
        (3, "bcdeXYZW"),
        (4, "XYZWq"),
        (5, "-YZWq-"),
        (6, "rstu rstu"),
    ]
    assert {
        (doc_id, kept_bytes)
        for doc_id, _, _, kept_bytes in run_substring_dedup(spark, rows, min_bytes=4)
    } == {
        (1, b"abc"),
        (2, b"def"),
        (3, b"bcdeXYZW"),
        (4, b"q"),
        (5, b"--"),
        (6, b"rstu rstu"),
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, "short"), (2, "short")]]
)
def test_removes_nothing_from_texts_shorter_than_window(spark, rows):
    assert run_substring_dedup(spark, rows) == Counter(expected_rows(rows, 50))
