"""Tests that counting quotient filters merge losslessly and that fingerprint collisions cause no false duplicates."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventlake.llm.exact_dedup import find_exact_duplicates
from eventlake.llm.structures.quotient_filter import CountingQuotientFilter
from tests.llm import plain
from tests.llm.corpora import to_multiset, make_documents, make_edge_case_documents

# Many fingerprints share the first or last quotient, which forces runs to shift and overflow past the last slot.
FINGERPRINTS = (
    st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@given(st.lists(st.lists(FINGERPRINTS, max_size=60), min_size=1, max_size=5))
def test_filters_of_any_size_merge_losslessly(parts):
    serialized = [
        CountingQuotientFilter.of(np.array(part, np.uint64)).to_bytes()
        for part in parts
    ]
    values, counts = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized)
    ).entries()
    assert list(zip(values.tolist(), counts.tolist())) == sorted(
        Counter(sum(parts, [])).items()
    )


def expected_rows(rows) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text, _ in rows:
        groups["".join(plain.words(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for normalized_text, group in groups.items():
        ids, digest = [member[-1] for member in sorted(group)], hashlib.sha256(
            normalized_text.encode()
        ).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest, "extra")
            for rank, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize("fingerprint_bits, huge", [(64, False), (2, True)])
def test_handles_edge_cases_hot_keys_and_fingerprint_collisions(
    spark, request, fingerprint_bits, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = make_edge_case_documents() + [
        (100 + i, "hot" + " " * (i % 5) + "text", "a") for i in range(200)
    ]
    rows += [(50, "twin", "a")] * 2
    result = find_exact_duplicates(make_documents(spark, rows), fingerprint_bits)
    assert to_multiset(
        result, "doc_id", "keep_id", "group_size", "kept", "text_sha256", "number"
    ) == expected_rows(rows)


def test_empty_input_returns_no_rows(spark):
    assert not find_exact_duplicates(make_documents(spark, [])).collect()
