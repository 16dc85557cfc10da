"""Document shingle sets, ordered by ascending document frequency for prefix filtering in a Jaccard join."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlake.llm import arrays, parcels
from eventlake.llm.blocks import partition_into_blocks

_PROFILE_SCHEMA = (
    "id bigint, size bigint, shared binary, cells array<bigint>, n_stored int"
)


def build_shingle_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return the prefix filter data and ``size`` of the 64-bit shingle hash set for each (``id``, ``text``) row.

    With shingles ordered by document frequency, two sets that meet the threshold must share a shingle in their
    prefixes (``cells``), and for the smaller set it is among the first ``n_stored`` entries. Shingles unique to one
    document are excluded from ``cells`` and from ``shared``, which packs all non-unique shingles of the set. Most
    documents are left with an empty prefix and therefore no candidate pairs; their ``shared`` is empty.
    """
    blocks = partition_into_blocks(docs, block_bytes)
    num_shards = blocks.count

    def count_shingles(key: tuple, block: pa.Table) -> pa.Table:
        return parcels.build_partial_counts(
            key[0].as_py(),
            build_shingle_sets(block["text"], shingle_words)[0],
            num_shards,
        )

    def build_profiles(block: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = build_shingle_sets(block["text"], shingle_words)
        return _build_profile_table(
            block["id"],
            hashes,
            offsets,
            parcels.lookup_corpus_counts(hashes, num_shards, responses),
            threshold,
        )

    responses_df = parcels.merge_partial_counts(
        blocks.groups.applyInArrow(count_shingles, parcels.MESSAGE_SCHEMA), num_shards
    )
    return blocks.groups.cogroup(
        parcels.group_by_destination(responses_df, num_shards)
    ).applyInArrow(build_profiles, _PROFILE_SCHEMA)


def build_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words, word_counts = arrays.split_lowercase_words(texts)
    encoded = words.dictionary_encode()
    word_hashes = arrays.hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    # Zero-pad each text so that one with too few words still produces a single shingle.
    pad_size = shingle_words - 1
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), pad_size), 0)
    hashes = np.zeros(len(padded) - pad_size, np.uint64)
    for word_offset in range(shingle_words):
        hashes = arrays.mix64(hashes + padded[word_offset : word_offset + len(hashes)])

    shingle_counts = np.maximum(word_counts - pad_size, word_counts > 0)
    hashes = hashes[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(word_counts + pad_size)[:-1], shingle_counts
        )
    ]
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = arrays.is_run_start(hashes)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], arrays.lengths_to_offsets(is_first)[offsets]


def _build_profile_table(
    ids: pa.ChunkedArray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    sizes = np.diff(offsets)
    is_shared = frequencies > 1
    n_shared = np.diff(arrays.lengths_to_offsets(is_shared)[offsets])

    def get_prefix_lengths(min_overlap_ratio: Fraction) -> np.ndarray:
        min_overlap = -(
            -sizes * min_overlap_ratio.numerator // min_overlap_ratio.denominator
        )
        return np.clip(n_shared - min_overlap + 1, 0, n_shared)

    prefix_lengths = get_prefix_lengths(threshold)
    shared_lengths = n_shared * (prefix_lengths > 0)
    shared_indices = np.flatnonzero(is_shared & np.repeat(prefix_lengths > 0, sizes))
    row_indices = np.repeat(np.arange(len(sizes)), shared_lengths)
    shared_hashes = hashes[
        shared_indices[
            np.argsort(row_indices << 32 | frequencies[shared_indices], kind="stable")
        ]
    ]
    shared_offsets = arrays.lengths_to_offsets(shared_lengths)
    prefixes = shared_hashes[
        arrays.concat_ranges(shared_offsets[:-1], prefix_lengths)
    ].view(np.int64)
    return pa.table(
        {
            "id": ids,
            "size": sizes,
            "shared": arrays.binary_array(shared_hashes, shared_offsets),
            "cells": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
            ),
            "n_stored": get_prefix_lengths(2 * threshold / (1 + threshold)).astype(
                np.int32
            ),
        }
    )
