"""Exact substring deduplication across documents, using longest-previous-factor arrays.

A corpus-wide suffix array is infeasible, but also unnecessary: a suffix only needs to be compared with those that
start with the same *window* of ``min_bytes``. Identical windows share an *anchor* (a minimizer: the minimum hash of
their fixed-length substrings), and adjacent windows usually do too. Text is therefore shuffled in *chunks*, runs of
consecutive windows with the same anchor:

1. Each block of documents counts its anchors. A chunk whose anchor occurs only once in the corpus has no
   duplicate and is not shuffled.
2. The remaining chunks are deduplicated within each block and sharded by anchor. To limit skew, chunks with a hot
   anchor are split into single windows and sharded by content hash instead.
3. Each shard sorts the suffixes of its chunks, using document ids as positions, and reports which of them have a
   previous factor of a full window's length.
4. Each block removes those windows.

Hashes only determine where bytes are compared, so the result is exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays, parcels
from eventlake.llm.blocks import partition_into_blocks
from eventlake.llm.structures.suffix_array import (
    as_fixed_binary,
    longest_previous_factors,
)
from eventlake.llm.text import null_to_empty

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept_bytes binary"
# One bit per window in a chunk, set if the window occurs in an earlier document.
_DUPLICATE_MASK_DTYPE = np.dtype([("repeated", "<u4")])
_MAX_WINDOWS_PER_CHUNK = 31
# An anchor is a hot key if its chunks would fill about a tenth of a shard.
_BLOCK_BYTES_PER_HOT_CHUNK = 256
# Batch sizes that keep temporary arrays small regardless of document length.
_BYTES_PER_BATCH = 1 << 15
_CHUNKS_PER_BATCH = 1 << 17
_CHUNKS_PER_SUFFIX_ARRAY = 1 << 11


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = parcels.DEFAULT_BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller integer id.

    Texts are compared as UTF-8 bytes against the original input, so the first occurrence of a passage is always kept.
    Returns one row per input row: the id, ``n_bytes``, ``removed`` (maximal spans as start and end offsets) and
    ``kept_bytes``. A span boundary may split a character. Other columns are ignored, regardless of their names.

    Null text is treated as empty. Duplicates within one text, or between rows with the same id, are not removed.
    A null id is treated as the largest. Texts are not truncated, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        null_to_empty(text_col).cast("binary").alias("text"),
    )
    blocks = partition_into_blocks(texts, block_bytes)
    num_shards = blocks.count
    config = _ChunkingConfig(
        min_bytes,
        num_shards,
        hot_count=max(8, blocks.bytes_each // _BLOCK_BYTES_PER_HOT_CHUNK),
    )

    def count_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        return parcels.build_partial_counts(
            key[0].as_py(), _ChunkedBlock(rows, config).anchors, num_shards
        )

    def build_requests(key: tuple, rows: pa.Table, counts: pa.Table) -> pa.Table:
        return _CandidateChunks(_ChunkedBlock(rows, config), counts).questions(
            key[0].as_py()
        )

    def find_duplicates(key: tuple, requests: pa.Table) -> pa.Table:
        received = parcels.ReceivedRecords(requests, config.question)
        return received.answer(
            key[0].as_py(),
            _DUPLICATE_MASK_DTYPE,
            _find_duplicate_windows(*received.columns, min_bytes),
        )

    def remove_duplicates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _ChunkedBlock(rows, config)
        is_mask = responses["is_verdict"]
        candidates = _CandidateChunks(block, responses.filter(pc.invert(is_mask)))
        return block.without(candidates.repeated_starts(responses.filter(is_mask)))

    counts = parcels.merge_partial_counts(
        blocks.groups.applyInArrow(count_anchors, parcels.MESSAGE_SCHEMA), num_shards
    )
    requests = blocks.groups.cogroup(
        parcels.group_by_destination(counts, num_shards)
    ).applyInArrow(build_requests, parcels.MESSAGE_SCHEMA)
    duplicate_masks = parcels.group_by_destination(requests, num_shards).applyInArrow(
        find_duplicates, parcels.MESSAGE_SCHEMA
    )
    responses = counts.withColumn("is_verdict", F.lit(False)).union(
        duplicate_masks.withColumn("is_verdict", F.lit(True))
    )
    results = blocks.groups.cogroup(
        parcels.group_by_destination(responses, num_shards)
    ).applyInArrow(remove_duplicates, _RESULT_SCHEMA)
    return results.withColumnRenamed("doc_id", id_col)


@dataclass(frozen=True)
class _ChunkingConfig:
    """Size parameters shared by all blocks and shards in a job."""

    window_bytes: int
    shards: int
    hot_count: int

    @property
    def most_windows(self) -> int:
        """The number of candidate anchors per window, which is also the maximum number of windows per chunk."""
        return min(
            self.window_bytes, self.window_bytes // 3 + 3, _MAX_WINDOWS_PER_CHUNK
        )

    @property
    def piece_bytes(self) -> int:
        """The size of a chunk, zero-padded to whole 64-bit words. The last byte stores its window count."""
        return -(-(self.window_bytes + self.most_windows) // 8) * 8

    @property
    def question(self) -> np.dtype:
        return np.dtype(
            [("lane", "<u2"), ("id", "<i8"), ("piece", "u1", (self.piece_bytes,))]
        )


class _ChunkedBlock:
    """A block's texts concatenated in id order, with per-chunk ``starts``, ``windows`` (counts) and ``anchors``."""

    def __init__(self, rows: pa.Table, config: _ChunkingConfig):
        self.shape = config
        self.rows = parcels.sort_block(rows)
        self.data, self.offsets = arrays.string_bytes(self.rows["text"])
        lengths = np.diff(self.offsets)
        window_counts = np.maximum(lengths - config.window_bytes + 1, 0)
        has_window = np.repeat(
            np.tile([True, False], len(lengths)),
            np.stack([window_counts, lengths - window_counts], 1).ravel(),
        )
        batches = [
            self._pieces(start, has_window)
            for start in range(0, len(self.data) + 1, _BYTES_PER_BATCH)
        ]
        self.starts, self.windows, self.anchors = map(np.concatenate, zip(*batches))

    def _pieces(
        self, offset: int, has_window: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = self.shape.window_bytes
        max_windows = self.shape.most_windows
        anchors = _sliding_minimum(
            _ngram_hashes(
                self.data[offset : offset + _BYTES_PER_BATCH + width - 1],
                width - max_windows + 1,
            ),
            max_windows,
        )
        has_window = has_window[offset : offset + len(anchors)]
        starts = np.flatnonzero(arrays.is_run_start(anchors, has_window))
        lengths = np.diff(starts, append=len(anchors))
        starts, lengths = starts[has_window[starts]], lengths[has_window[starts]]
        # Periodic text produces long runs with the same anchor, which are split into multiple chunks.
        chunks_per_run = -(-lengths // max_windows)
        offsets_in_run = arrays.concat_ranges(0, chunks_per_run) * max_windows
        starts = np.repeat(starts, chunks_per_run) + offsets_in_run
        window_counts = np.minimum(
            np.repeat(lengths, chunks_per_run) - offsets_in_run, max_windows
        )
        return (
            offset + starts,
            window_counts.astype(np.uint8),
            arrays.mix64(anchors[starts]),
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def without(self, is_duplicate_start: np.ndarray) -> pa.Table:
        """Return the result rows with duplicate windows removed, given a per-byte mask of where they start."""
        edges = np.flatnonzero(np.diff(is_duplicate_start, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + self.shape.window_bytes - 1
        deltas = np.zeros(len(self.data) + 1, np.int32)
        deltas[starts] += 1
        deltas[ends] -= 1
        is_removed = np.cumsum(deltas[:-1], dtype=np.int32) > 0

        is_boundary = np.append(arrays.is_run_start(is_removed), True)
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1][is_removed[bounds[:-1]]]
        ends = bounds[1:][is_removed[bounds[:-1]]]
        span_offsets = np.searchsorted(starts, self.offsets)
        doc_starts = self.offsets[self.row_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_offsets = (
            self.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            {
                "doc_id": self.rows["id"],
                "n_bytes": np.diff(self.offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept_bytes": arrays.binary_array(self.data[~is_removed], kept_offsets),
            }
        )


class _CandidateChunks:
    """The chunks of a block that may contain duplicates. Only the first occurrence of each is sent to a shard."""

    def __init__(self, block: _ChunkedBlock, anchor_counts: pa.Table):
        self._block, config = block, block.shape
        counts = parcels.lookup_corpus_counts(
            block.anchors, config.shards, anchor_counts
        )
        is_hot = counts > config.hot_count
        candidates_per_chunk = np.where(is_hot, block.windows, counts > 1)
        source_chunks = np.repeat(
            np.arange(len(candidates_per_chunk), dtype=np.int32), candidates_per_chunk
        )
        self._starts = arrays.concat_ranges(block.starts, candidates_per_chunk)
        self._windows = np.where(is_hot, np.uint8(1), block.windows)[source_chunks]

        self._distinct, self._kinds = self._distinct_pieces()
        self._ids = (
            block.rows["id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[block.row_at(self._starts)]
        )
        # The dictionary indices in ``_kinds`` are assigned in order of first occurrence.
        self._firsts = np.flatnonzero(
            arrays.is_run_start(np.maximum.accumulate(self._kinds))
        )
        self._routes, route_by_content = (
            block.anchors[source_chunks[self._firsts]],
            is_hot[source_chunks[self._firsts]],
        )
        self._routes[route_by_content] = 0
        for word in self._distinct.view("<u8").T:
            self._routes[route_by_content] = arrays.mix64(
                self._routes[route_by_content] + word[route_by_content]
            )
        self._order = np.argsort(self._routes, kind="stable")

    def _distinct_pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct padded chunks as a byte matrix, and each chunk's row index in it."""
        config = self._block.shape
        text = sliding_window_view(
            np.pad(self._block.data, (0, config.piece_bytes)), config.piece_bytes
        )
        in_chunk = (
            np.arange(config.piece_bytes)
            < np.arange(config.most_windows + 1)[:, None] + config.window_bytes - 1
        )
        encoded_batches = []
        for start in range(0, len(self._starts) + 1, _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            chunks = text[self._starts[batch]] * in_chunk[self._windows[batch]]
            chunks[:, -1] = self._windows[batch]
            encoded_batches.append(as_fixed_binary(chunks).dictionary_encode())
        encoded = (
            pa.chunked_array(encoded_batches).unify_dictionaries().combine_chunks()
        )
        return (
            arrays.string_bytes(encoded.dictionary)[0].reshape(-1, config.piece_bytes),
            encoded.indices.to_numpy(),
        )

    def questions(self, sender: int) -> pa.Table:
        config = self._block.shape
        routing_hashes = self._routes[self._order]
        shard_ids = parcels.hash_to_shard(routing_hashes, config.shards)
        buckets = (routing_hashes >> 32) * np.uint64(config.shards) >> 16
        return parcels.build_messages(
            sender,
            shard_ids,
            config.question,
            buckets,
            self._ids[self._firsts[self._order]],
            self._distinct[self._order],
        )

    def repeated_starts(self, responses: pa.Table) -> np.ndarray:
        """Return a per-byte mask marking the start of each window that also occurs in an earlier document."""
        distinct_chunk_masks = np.empty(len(self._order), np.uint32)
        distinct_chunk_masks[self._order] = parcels.ReceivedRecords(
            responses, _DUPLICATE_MASK_DTYPE
        ).columns[0]
        is_later_copy = self._ids > self._ids[self._firsts][self._kinds]
        masks = np.where(
            is_later_copy,
            (np.uint32(1) << self._windows) - 1,
            distinct_chunk_masks[self._kinds],
        )
        is_duplicate_start = np.zeros(len(self._block.data), bool)
        for window in range(self._block.shape.most_windows):
            is_duplicate_start[self._starts[masks & (1 << window) != 0] + window] = True
        return is_duplicate_start


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes."""
    count = max(len(data) - length + 1, 0)
    words = arrays.sliding_uint64(data).copy()
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, length, 8):
        hashes += (
            words[offset : offset + count]
            & arrays.LOW_BYTE_MASKS[min(8, length - offset)]
        )
        hashes ^= hashes >> 29
        hashes *= arrays.GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        stride = min(current_width, width - current_width)
        values = np.minimum(values[:-stride], values[stride:])
        current_width += stride
    return values


def _find_duplicate_windows(
    buckets: np.ndarray, ids: np.ndarray, chunks: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Return each chunk's duplicate bitmask. Identical windows share a bucket, so buckets are sorted in batches."""
    order = np.argsort(buckets, kind="stable")
    batch_starts = np.unique(
        np.searchsorted(buckets[order], buckets[order[::_CHUNKS_PER_SUFFIX_ARRAY]])
    )
    suffixes = sliding_window_view(chunks, window_bytes, axis=1)
    masks = np.zeros(len(ids), np.uint32)
    for batch in np.split(order, batch_starts[1:]):
        window_counts = chunks[batch, -1]
        chunk = np.repeat(batch, window_counts)
        window = arrays.concat_ranges(0, window_counts)
        is_duplicate = (
            longest_previous_factors(suffixes[chunk, window], ids[chunk], window_bytes)
            > 0
        )
        masks[batch] = np.add.reduceat(
            is_duplicate << window, arrays.lengths_to_offsets(window_counts)[:-1]
        )
    return masks
