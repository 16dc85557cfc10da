"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

Each pattern gets a start bit and one state bit per byte it must consume, and all patterns are concatenated into
a vector of 64-bit words. Each input byte shifts the active bits by one and ANDs them with that byte's mask.
A ``*`` or ``**`` wildcard adds a self-loop to the preceding state instead of a new bit.
"""

import re
from collections.abc import Sequence

import numpy as np

_GLOB_TOKEN_PATTERN = re.compile(rb"\*\*|\\.|.", re.DOTALL)
_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10
_STATE_WORDS_PER_BATCH = 1 << 16


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that the text is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of a Boolean matrix into 64-bit words, least significant bit first."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


class GlobAutomaton:
    """Matches glob patterns against entire UTF-8 strings.

    ``**`` matches any sequence, ``*`` any sequence without a slash and ``?`` any single character except a slash.
    A backslash escapes the next character.
    """

    def __init__(self, globs: Sequence[str]):
        transitions = []
        self_loops = []
        start_states = []
        accept_states = []

        def add_state(byte_mask: np.ndarray) -> None:
            transitions.append(byte_mask)
            self_loops.append(np.zeros(256, bool))

        for glob in globs:
            start_states.append(len(transitions))
            # A start state has no incoming transition, so bits can't carry over from the previous pattern.
            add_state(np.zeros(256, bool))
            for token in _GLOB_TOKEN_PATTERN.findall(glob.encode()):
                if token in (b"*", b"**"):
                    self_loops[-1] |= _NOT_SLASH | (token == b"**")
                elif token == b"?":
                    add_state(_NOT_SLASH & ~_IS_CONTINUATION_BYTE)
                    self_loops[-1] |= _IS_CONTINUATION_BYTE
                else:
                    add_state(_BYTES == token[-1])
            accept_states.append(len(transitions) - 1)
        add_state(np.zeros(256, bool))

        bits = np.arange(len(transitions))
        self._enter = _pack_bits(np.array(transitions).T)
        self._stay = _pack_bits(np.array(self_loops).T)
        self._start, self._accept = _pack_bits(
            np.array([np.isin(bits, start_states), np.isin(bits, accept_states)])
        )
        self._ends = np.array(accept_states)

    def first_match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the first glob matching each string ``data[offsets[i]:offsets[i + 1]]``, or -1."""
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(lengths), np.int32)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._start))
        for start in range(0, len(lengths), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, descending_lengths: np.ndarray
    ) -> np.ndarray:
        states = np.tile(self._start, (len(starts), 1))
        active_counts = np.searchsorted(
            -descending_lengths, -np.arange(descending_lengths[0])
        )
        for step, count in enumerate(active_counts):
            active = states[:count]
            byte = data[starts[:count] + step]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:count] = shifted & self._enter[byte] | active & self._stay[byte]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accept
        word_index = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(accepted)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~word & (word - 1))
        return np.where(word != 0, np.searchsorted(self._ends, lowest_bit), -1)
