"""NumPy views of Arrow strings and vectorized helpers shared by text-processing tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd-valued constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Masks for the lowest 0 to 8 bytes of a 64-bit word.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative integer keys.

    When a key and its index fit in one 64-bit word, sorting the packed words is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative integer keys and the inverse indices, as in ``np.unique``."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    inverse = np.empty(len(keys), np.int64)
    is_first = is_run_start(sorted_keys)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def string_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.cast(pa.large_binary()).combine_chunks()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` holds the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string that is deterministic across processes."""
    data, offsets = string_bytes(strings)
    lengths = np.diff(offsets)
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    chunks = sliding_uint64(data)[np.repeat(offsets[:-1], chunk_counts) + chunk_offsets]
    chunks &= LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
    ]
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(
        mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        out=prefix_sums[1:],
    )
    return mix64(
        np.diff(prefix_sums[lengths_to_offsets(chunk_counts)]) + lengths.view(np.uint64)
    )


def split_lowercase_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words. Return the flattened words in order and the word count per text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return tokens.values.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most ``max_bytes`` of a non-null column, plus one value."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        slice_starts = np.flatnonzero(is_run_start(byte_offsets // max_bytes)).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
