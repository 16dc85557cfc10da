"""Linear-time byte-pair encoding (BPE) using longest-match search with backtracking.

A token sequence matches the output of rank-based merging if and only if every adjacent pair is *compatible*: merging
their concatenated bytes reproduces the two tokens. Each prefix of a piece therefore has one valid sequence, and a
search that tries the longest token first and backtracks on failure visits each position at most once.

Bytes are stored as Latin-1 strings, one character per byte, because the Aho-Corasick automaton takes strings.
"""

import base64
import collections
import functools
import itertools
import math
import re
import struct
import sys
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# To bound worker memory, each cache is cleared at this many entries and long pieces aren't cached.
_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 64


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a file with one Base64 token and its rank per line. All 256 single-byte tokens must be present."""
    lines = filter(None, map(bytes.split, rank_file.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


@functools.cache
def _recent_letters_and_digits() -> list[str]:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    return alphanumerics.filter(
        pc.invert(pc.utf8_is_printable(alphanumerics))
    ).to_pylist()


class _PreTokenizer:
    """Split text into pattern matches, treating recently added Unicode letters and digits as unassigned.

    The ``regex`` module adopts each Unicode release long before tokenizer libraries do, and would split texts
    with such characters differently. Arrow's Unicode tables lag similarly, so they identify the characters to mask.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern can't have capturing groups.")
        recent_chars = _recent_letters_and_digits()
        self._to_sign = str.maketrans(dict.fromkeys(recent_chars, "!"))
        self._maybe_recent = re.compile(
            f"[{min(recent_chars, default=chr(sys.maxunicode))}-{chr(sys.maxunicode)}]"
        )

    def __call__(self, text: str) -> list[str]:
        if (
            text.isascii()
            or not self._maybe_recent.search(text)
            or (masked := text.translate(self._to_sign)) == text
        ):
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


class _BoundedCache(dict):
    def __init__(self, compute: Callable, should_cache: Callable = lambda key: True):
        self._compute = compute
        self._worth_keeping = should_cache

    def __missing__(self, key):
        value = self._compute(key)
        if self._worth_keeping(key):
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class BytePairCodec:
    """Encode text as token ids, packed as little-endian unsigned 32-bit integers, and decode ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        self._split = _PreTokenizer(split_pattern)
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        # The first id past the vocabulary is a "no token" sentinel that maps to the empty string.
        self._none = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            map(token_by_rank.get, range(self._none + 1)), pa.binary()
        )
        self._tokens = [
            token_by_rank.get(rank, b"").decode("latin-1")
            for rank in range(self._none + 1)
        ]
        self._lengths = list(map(len, self._tokens))
        self._next_shorter = list(map(self._longest_proper_prefix, self._tokens))
        # On reversed input, the matches that end at a position are the tokens that start there, longest first.
        self._backwards = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._backwards.add_word(token[::-1], rank)
        self._backwards.make_automaton()
        self._compatible = _BoundedCache(self._survives_merging)
        self._pieces = _BoundedCache(
            self._encode_piece, lambda piece: len(piece) <= _MAX_CACHED_PIECE_LENGTH
        )

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence ``ids[offsets[i]:offsets[i + 1]]`` to bytes, or null if it contains an unknown id."""
        tokens = self._bytes.take(np.minimum(ids, self._none))
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")

    def _longest_proper_prefix(self, token: str) -> int:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            self._none,
        )

    def _survives_merging(self, packed_pair: int) -> bool:
        left = self._tokens[packed_pair >> 32]
        right = self._tokens[packed_pair & 0xFFFFFFFF]
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in itertools.pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])

    def _encode_piece(self, piece: str) -> bytes:
        piece = piece.encode().decode("latin-1")
        if piece in self._ranks:
            return self._ranks[piece].to_bytes(4, "little")
        # Positions index the reversed piece, so 0 is the last byte.
        longest_match = {}
        collections.deque(
            itertools.starmap(
                longest_match.setdefault, self._backwards.iter(piece[::-1])
            ),
            0,
        )
        sentinel = self._none
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._compatible
        token_ids, position = [sentinel], len(piece) - 1
        token = longest_match[position]
        while True:
            if compatible[token_ids[-1] << 32 | token]:
                token_ids.append(token)
                position -= lengths[token]
                if position < 0:
                    return struct.pack(f"<{len(token_ids)}I", *token_ids)[4:]
                token = longest_match[position]
            else:
                while (token := next_shorter[token]) == sentinel:
                    token = token_ids.pop()
                    position += lengths[token]
