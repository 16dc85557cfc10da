"""Batched shuffle of one small record per corpus word or byte, packed to limit disk usage.

Storing a shingle hash as a Spark row would take several times its own size. Instead, documents are partitioned
into *blocks* of bounded size, keys are partitioned into the same number of *shards*, and all records from one
block to one shard are shuffled as a single compressed row, a *message*. Shards respond in request order, so
responses omit the keys.

More shards mean fewer records per message. Small messages are encoded and decoded in bulk without compression,
so the worst case costs the same as shuffling one row per record. Larger blocks keep batching effective on
larger corpora.

Every step is a pure function of its shuffle input, so Spark can recompute it after losing an executor.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from eventlake.llm.arrays import (
    binary_array,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    string_bytes,
)
from eventlake.llm.frames import get_shuffle_partitions

MESSAGE_SCHEMA = "to int, sender int, size int, payload binary"
DEFAULT_BLOCK_BYTES = 6 << 20
_TASKS_PER_PARTITION = 4
_MIN_RECORDS_TO_COMPRESS = 64

_PARTIAL_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<u4")])
_TOTAL_COUNT_DTYPE = np.dtype([("count", "<u4")])


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block by id (nulls last), then text, so that its row order is deterministic across reads."""
    return block.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()


def group_by_destination(df: DataFrame, num_destinations: int) -> GroupedData:
    """Group rows by ``to``, an id below ``num_destinations``, assigning groups round-robin to balance tasks."""
    num_tasks = min(
        num_destinations, _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    return df.repartitionById(num_tasks, "to").groupBy("to")


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard. The mapping is monotonic and ignores the lower 32 bits."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress 64-bit integers."""
    return _compress([values], [slice(None)])[0]


def decompress_integers(payload: bytes, size: int) -> np.ndarray:
    values = np.zeros(size, "<i8")
    _decompress([payload], [values], [slice(None)])
    return values


def convert_large_payloads(
    payloads: pa.Array, sizes: np.ndarray, convert: Callable[[bytes], bytes]
) -> pa.Array:
    """Compress or decompress extra payloads with ``convert``, skipping messages too small to benefit."""
    is_large = pa.array(sizes >= _MIN_RECORDS_TO_COMPRESS)
    converted = pa.array(
        map(convert, payloads.filter(is_large).to_pylist()), pa.binary()
    )
    return pc.replace_with_mask(payloads, is_large, converted)


def _compress(columns: list[np.ndarray], row_slices: Iterable[slice]) -> list[bytes]:
    """Compress each slice of records into one payload, with a header giving the stored byte width of each field.

    Numbers are stored as byte planes, omitting high-order planes that are all zero.
    """
    max_values = (
        int(column.view(f"u{column.itemsize}").max(initial=0)) for column in columns
    )
    widths, parts = bytes((value.bit_length() + 7) // 8 for value in max_values), []
    for column, width in zip(columns, widths):
        planes = (
            column.view(np.uint8)[plane :: column.itemsize].copy()
            for plane in range(width)
        )
        parts += [column] if column.ndim > 1 else planes
    compress = zstandard.ZstdCompressor(1).compress
    return [
        compress(b"".join([widths, *(part[row_slice] for part in parts)]))
        for row_slice in row_slices
    ]


def _decompress(
    payloads: Iterable[bytes], columns: list[np.ndarray], row_slices: Iterable[slice]
) -> None:
    """Decompress payloads into the given slices of ``columns``, which must be zero-initialized."""
    for payload, row_slice in zip(payloads, row_slices):
        data = np.frombuffer(zstandard.decompress(payload), np.uint8)
        offset = len(columns)
        for column, width in zip(columns, data[:offset].tolist()):
            out = column[row_slice].view(np.uint8)
            for part in (
                [out.ravel()]
                if column.ndim > 1
                else (out[plane :: column.itemsize] for plane in range(width))
            ):
                part[:] = data[offset : offset + len(part)]
                offset += len(part)


def _split_by_size(sizes: np.ndarray) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Return a mask of the large messages in a sequence, their record slices, and all other record indices."""
    is_large = sizes >= _MIN_RECORDS_TO_COMPRESS
    offsets = lengths_to_offsets(sizes)
    starts, ends = offsets[:-1], offsets[1:]
    large_slices = list(map(slice, starts[is_large].tolist(), ends[is_large].tolist()))
    return is_large, large_slices, concat_ranges(starts[~is_large], sizes[~is_large])


def _encode_payloads(
    columns: list[np.ndarray], sizes: np.ndarray, layout: np.dtype
) -> pa.Array:
    is_large, large_slices, small_indices = _split_by_size(sizes)
    records = np.empty(len(small_indices), layout)
    for name, column in zip(layout.names, columns):
        records[name] = column[small_indices]
    raw = binary_array(
        records.view(np.uint8), lengths_to_offsets(sizes * ~is_large) * layout.itemsize
    )
    return pc.replace_with_mask(
        raw, pa.array(is_large), pa.array(_compress(columns, large_slices), pa.binary())
    )


def _decode_payloads(
    payloads: pa.ChunkedArray, sizes: np.ndarray, layout: np.dtype
) -> list[np.ndarray]:
    is_large, large_slices, small_indices = _split_by_size(sizes)
    columns = [np.zeros(sizes.sum(), layout[name]) for name in layout.names]
    _decompress(payloads.filter(is_large).to_pylist(), columns, large_slices)
    records = string_bytes(payloads.filter(~is_large))[0].view(layout)
    for name, column in zip(layout.names, columns):
        column[small_indices] = records[name]
    return columns


def build_messages(
    sender: int, destinations: np.ndarray, layout: np.dtype, *columns: np.ndarray
) -> pa.Table:
    """Pack columns of numbers or fixed-width bytes into messages. ``destinations`` must be sorted."""
    receivers, sizes = np.unique(destinations, return_counts=True)
    return _build_message_table(sender, receivers, sizes, layout, columns)


def _build_message_table(
    sender: int,
    receivers: np.ndarray,
    sizes: np.ndarray,
    layout: np.dtype,
    columns: tuple,
) -> pa.Table:
    columns = [
        np.ascontiguousarray(column, layout[i].base) for i, column in enumerate(columns)
    ]
    headers = {"to": receivers, "sender": np.full(len(sizes), sender), "size": sizes}
    header_columns = {name: values.astype(np.int32) for name, values in headers.items()}
    return pa.table(
        header_columns | {"payload": _encode_payloads(columns, sizes, layout)}
    )


class ReceivedRecords:
    """Message records decoded into ``columns`` and ordered by sender. For responses, this is the request order."""

    def __init__(self, messages: pa.Table, layout: np.dtype):
        messages = messages.sort_by("sender")
        self._senders = messages["sender"].to_numpy()
        self._sizes = messages["size"].to_numpy()
        self.columns = _decode_payloads(messages["payload"], self._sizes, layout)

    def answer(self, sender: int, layout: np.dtype, *columns: np.ndarray) -> pa.Table:
        """Build response messages with one record for each record received."""
        return _build_message_table(sender, self._senders, self._sizes, layout, columns)


def build_partial_counts(
    block_id: int, hashes: np.ndarray, num_shards: int
) -> pa.Table:
    """Build messages with a block's count of each 64-bit hash, as input to ``merge_partial_counts``."""
    keys, counts = np.unique(
        _hash_to_count_keys(hashes, num_shards), return_counts=True
    )
    return build_messages(block_id, keys >> 32, _PARTIAL_COUNT_DTYPE, keys, counts)


def merge_partial_counts(partial_counts: DataFrame, num_shards: int) -> DataFrame:
    """Sum partial counts by key and return the totals as responses for ``lookup_corpus_counts``."""

    def sum_counts(group_key: tuple, messages: pa.Table) -> pa.Table:
        received = ReceivedRecords(messages, _PARTIAL_COUNT_DTYPE)
        keys, counts = received.columns
        group_ids = distinct(keys)[1]
        totals = np.minimum(np.bincount(group_ids, counts), np.iinfo(np.int32).max)
        return received.answer(
            group_key[0].as_py(), _TOTAL_COUNT_DTYPE, totals[group_ids]
        )

    return group_by_destination(partial_counts, num_shards).applyInArrow(
        sum_counts, MESSAGE_SCHEMA
    )


def lookup_corpus_counts(
    hashes: np.ndarray, num_shards: int, responses: pa.Table
) -> np.ndarray:
    """Return the corpus-wide count of each hash that a block passed to ``build_partial_counts``.

    Keys within a shard use only 32 bits of the hash, so collisions occasionally overestimate a count.
    The error is the same in all blocks, and counts are never underestimated.
    """
    (totals,) = ReceivedRecords(responses, _TOTAL_COUNT_DTYPE).columns
    return totals[distinct(_hash_to_count_keys(hashes, num_shards))[1]]


def _hash_to_count_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return hash_to_shard(hashes, num_shards) << 32 | hashes.astype(np.uint32)
