"""Tests that the backtracking BPE encoder matches tiktoken's token IDs and decoding restores the original bytes."""

import hashlib
import os
import struct
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm import queries
from eventlake.llm.structures.backtracking_bpe import BytePairCodec, parse_ranks
from eventlake.llm.tokenizing import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_documents,
    read_stored_rows,
)


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: b"".join(
        struct.pack("<I", token) for token in encoding.encode_ordinary(text or "")
    )


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes()
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks, SPLIT_PATTERN)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return build_reference_encoder(ranks)


@given(st.text(max_size=200) | st.text("the 'sé\n\t1.\x1c\x85\u00a0語", max_size=200))
@settings(deadline=None)
def test_encode_matches_tiktoken_for_arbitrary_text(codec, expected_ids, text):
    assert codec.encode(text) == expected_ids(text)


def test_pretokenization_matches_tiktoken_across_code_points():
    # Every byte merges with a following letter, digit or punctuation mark unless the split pattern separates them.
    tokens = [
        bytes([byte]) + suffix
        for suffix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = BytePairCodec(ranks, SPLIT_PATTERN)
    expected_ids = build_reference_encoder(ranks)
    texts = {
        code_point: "{0}a{0}1{0}!".format(chr(code_point))
        for code_point in (*range(0xD800), *range(0xE000, 0x40000))
    }
    assert [
        hex(code_point)
        for code_point, text in texts.items()
        if codec.encode(text) != expected_ids(text)
    ] == []


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.text("abc", max_size=60),
)
@settings(deadline=None, max_examples=300)
def test_merges_match_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(
    tokens, text
):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert BytePairCodec(ranks, SPLIT_PATTERN).encode(text) == build_reference_encoder(
        ranks
    )(text)


def test_sample_digests_match_tiktoken(spark, small_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = Counter(
        build_expected_row(*row)
        for row in read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.token_round_trip(spark, small_dir)) == expected


def test_edge_case_documents_round_trip(spark, expected_ids):
    encoded_df = encode_texts(
        make_documents(spark, make_edge_case_documents()), keep=["doc_id", "row"]
    )
    assert to_multiset(
        decode_tokens(encoded_df, keep=["doc_id", "row", "token_ids"])
    ) == Counter(
        (doc_id, "extra", expected_ids(text), (text or "").encode())
        for doc_id, text, _ in make_edge_case_documents()
    )


def test_invalid_token_ids_decode_to_null(spark, expected_ids):
    rows = [
        (1, None),
        (2, b"\x01\x00"),
        (3, struct.pack("<2I", 1, 10**6)),
        (4, expected_ids("fine")),
    ]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "doc_id bigint, token_ids binary")
    )
    assert to_multiset(decoded_df) == Counter(
        [(1, None), (2, None), (3, None), (4, b"fine")]
    )


def test_empty_input_returns_no_rows(spark):
    assert not encode_texts(make_documents(spark, []), round_trip=True).collect()
