"""Elias-Fano encoding: sorted integers in about ``2 + log2(mean gap)`` bits each, searchable without decoding."""

import struct

import numpy as np

_HEADER, _HEADER_BYTES = "<QQ", 16


class EliasFano:
    """A view over a buffer produced by ``encode``, such as a slice of a memory-mapped file.

    The low bits of the values are bit-packed and read in place. The value at index ``i`` sets bit
    ``high part + i`` of a second bit vector, whose select tables are built when the view is created.
    """

    def __init__(self, buffer):
        self._size, self._low_bits = struct.unpack_from(_HEADER, buffer)
        num_low_words = self._size * self._low_bits // 64 + 2
        self._low_words = np.frombuffer(buffer, "<u8", num_low_words, _HEADER_BYTES)
        high = np.unpackbits(
            np.frombuffer(buffer, np.uint8, offset=_HEADER_BYTES + 8 * num_low_words)
        ).view(bool)
        self._ones = np.flatnonzero(high)
        zero_positions = np.flatnonzero(~high)
        self._first_with_high = np.concatenate(
            [[0], zero_positions - np.arange(len(zero_positions))]
        )

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode non-negative, non-decreasing integers as bytes, padded to whole 64-bit words."""
        values = np.ascontiguousarray(values, "<i8")
        size = len(values)
        max_value = int(values[-1]) if len(values) else 0
        low_bits = max(max_value // max(size, 1), 1).bit_length() - 1
        low = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        low = (
            np.packbits(low, bitorder="little")
            .tobytes()
            .ljust(8 * (size * low_bits // 64 + 2), b"\0")
        )
        high = np.zeros(64 * (((max_value >> low_bits) + size) // 64 + 2), bool)
        high[(values >> low_bits) + np.arange(size)] = True
        return struct.pack(_HEADER, size, low_bits) + low + np.packbits(high).tobytes()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices) << self._low_bits | self._low(indices)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or the sequence length if there is none."""
        highs = np.minimum(values >> self._low_bits, len(self._first_with_high) - 2)
        starts = self._first_with_high[highs]
        ends = self._first_with_high[highs + 1]
        lows = values & ((1 << self._low_bits) - 1)
        active = np.flatnonzero(starts < ends)
        left = starts[active]
        right = ends[active]
        target = lows[active]
        while len(active):
            mid = (left + right) >> 1
            is_below = self._low(mid) < target
            left = np.where(is_below, mid + 1, left)
            right = np.where(is_below, right, mid)
            starts[active] = left
            remaining = np.flatnonzero(left < right)
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            target = target[remaining]
        return starts

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        combined = self._low_words[word_indices] >> shifts | self._low_words[1:][
            word_indices
        ] << (64 - shifts)
        return combined.view(np.int64) & ((1 << self._low_bits) - 1)
