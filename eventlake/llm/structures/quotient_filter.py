"""A counting quotient filter: a multiset of 64-bit fingerprints that supports lossless merging.

A fingerprint's leading bits (the quotient) select its canonical slot, and only the remainder is stored. Remainders
with the same quotient form a sorted run, which is shifted right if it collides with earlier runs. Two bit vectors
mark the occupied quotients and the run ends. A count greater than one is stored in the slot after its remainder.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from eventlake.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges

_HEADER, _HEADER_BYTES = "<II", 8


@dataclass(frozen=True)
class CountingQuotientFilter:
    quotient_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "CountingQuotientFilter":
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(
        cls, filters: Iterable["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge one or more filters of any size, summing counts. Each is presorted, so the sort only merges runs."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(is_run_start(fingerprints[order]))
        return cls._from_sorted(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "CountingQuotientFilter":
        has_counter = counts > 1
        packed_offsets = lengths_to_offsets(1 + has_counter)
        quotient_bits = max(1, int(packed_offsets[-1]).bit_length())
        quotients = (fingerprints >> (64 - quotient_bits)).astype(np.int64)
        # Place each entry in its canonical slot or directly after the previous entry, whichever is later.
        positions = packed_offsets[:-1] + np.maximum.accumulate(
            quotients - packed_offsets[:-1]
        )
        size = max(1 << quotient_bits, int(positions.max(initial=0)) + 2)
        slots, (occupied, run_ends, is_counter) = np.zeros(size, np.uint64), np.zeros(
            (3, size), bool
        )
        slots[positions] = fingerprints << quotient_bits >> quotient_bits
        slots[positions[has_counter] + 1] = counts[has_counter]
        is_counter[positions[has_counter] + 1] = True
        occupied[quotients] = True
        run_ends[(positions + has_counter)[np.roll(is_run_start(quotients), -1)]] = True
        return cls(quotient_bits, slots, occupied, run_ends, is_counter)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct fingerprints and their counts. Run n belongs to the n-th occupied quotient."""
        run_quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(run_quotients, np.concatenate([[0], ends])[:-1])
        used = concat_ranges(starts, ends - starts)
        quotients = np.repeat(run_quotients, ends - starts).astype(np.uint64)
        values = self.slots[used]
        is_counter = self.is_counter[used]
        counts = np.where(np.roll(is_counter, -1), np.roll(values, -1), 1).astype(
            np.int64
        )
        return (quotients << (64 - self.quotient_bits) | values)[~is_counter], counts[
            ~is_counter
        ]

    def to_bytes(self) -> bytes:
        flags = np.packbits([self.occupied, self.run_ends, self.is_counter])
        return (
            struct.pack(_HEADER, self.quotient_bits, len(self.slots))
            + self.slots.tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        bits, size = struct.unpack_from(_HEADER, data)
        flags = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + 8 * size),
            count=3 * size,
        )
        return cls(
            bits,
            np.frombuffer(data, np.uint64, size, _HEADER_BYTES),
            *flags.view(bool).reshape(3, size)
        )
