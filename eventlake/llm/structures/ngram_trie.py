"""An Elias-Fano-encoded n-gram trie with 8-bit quantised probabilities, stored in a single memory-mapped file.

Level k holds the k-grams sorted by context, then by last word. Its *pointers* give the start offset of each context's
children. Word ids are only sorted within a context, so each is offset by the last stored value of the previous
context. This makes the *words* sequence monotonic, and a lookup is a successor search relative to that base.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from eventlake.llm.arrays import distinct, lengths_to_offsets
from eventlake.llm.structures.elias_fano import EliasFano

# Codes are evenly spaced in sqrt(-log10(p)), so precision is highest for large probabilities.
_MIN_LOG10 = -16
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITY_CODEBOOK = np.append(
    10 ** (_MIN_LOG10 * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0
)

# Search in small batches so that temporary arrays fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 1 << 13


def quantise(probabilities: np.ndarray) -> np.ndarray:
    log_probs = np.log10(np.clip(probabilities, 10.0**_MIN_LOG10, 1))
    codes = np.rint(np.sqrt(log_probs / _MIN_LOG10) * (IMPOSSIBLE - 1))
    return np.where(probabilities > 0, codes, IMPOSSIBLE).astype(np.uint8)


@dataclass(frozen=True)
class TrieLevel:
    """The sorted nodes of one level: parent index, 1-based word id, probability code and backoff code."""

    parents: np.ndarray
    words: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":/" in uri else os.path.abspath(uri))


def write_trie(uri: str, levels: Sequence[TrieLevel]) -> None:
    """Write the trie to an Arrow IPC file with one row per level."""
    rows, num_contexts = [], 1
    for level in levels:
        pointers = lengths_to_offsets(
            np.bincount(level.parents, minlength=num_contexts)
        )
        last_words = np.where(
            np.diff(pointers) > 0, np.concatenate([[0], level.words])[pointers[1:]], 0
        )
        monotonic_words = np.concatenate(
            [[0], lengths_to_offsets(last_words)[level.parents] + level.words]
        )
        sequences = {
            "pointers": EliasFano.encode(pointers),
            "words": EliasFano.encode(monotonic_words),
        }
        rows.append(
            sequences
            | {
                "probabilities": level.probabilities.tobytes(),
                "backoffs": level.backoffs.tobytes(),
            }
        )
        num_contexts = len(level.words)
    table = pa.Table.from_pylist(rows)
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)


def look_up(
    uri: str | None, paths: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the trie along ``paths``, given as one array of word ids per level, where 0 terminates a path.

    Returns the probability codes and backoff codes, indexed by level and path. A missing node has probability
    ``IMPOSSIBLE`` and backoff ``CERTAIN``; if ``uri`` is None, all nodes are missing. The file is memory-mapped
    if it is on a local or mounted file system, and read from remote storage otherwise.
    """
    probabilities = np.full((len(paths), len(paths[0])), IMPOSSIBLE, np.uint8)
    backoffs = np.full((len(paths) - 1, len(paths[0])), CERTAIN, np.uint8)
    if uri is None:
        return probabilities, backoffs
    file_system, path = _resolve_uri(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        levels = pa.ipc.open_file(source).read_all()
        active, nodes = np.arange(len(paths[0])), np.zeros(len(paths[0]), np.int64)
        for depth, next_words in enumerate(paths):
            level = {
                name: levels[name][depth].as_buffer() for name in levels.column_names
            }
            found, nodes = _find_children(level, nodes, next_words[active])
            active = active[found]
            probabilities[depth, active] = np.frombuffer(
                level["probabilities"], np.uint8
            )[nodes]
            if depth < len(backoffs):
                backoffs[depth, active] = np.frombuffer(level["backoffs"], np.uint8)[
                    nodes
                ]
    return probabilities, backoffs


def _find_children(
    level: dict, contexts: np.ndarray, next_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the contexts that have a child for their next word, and those child nodes."""
    pointers = EliasFano(level["pointers"])
    words = EliasFano(level["words"])
    word_bits = int(next_words.max(initial=0)).bit_length()
    unique_keys, inverse = distinct(contexts << word_bits | next_words)
    nodes = np.empty(len(unique_keys), np.int64)
    for start in range(0, len(unique_keys), _LOOKUP_BATCH_SIZE):
        batch = slice(start, start + _LOOKUP_BATCH_SIZE)
        context = unique_keys[batch] >> word_bits
        word = unique_keys[batch] & ((1 << word_bits) - 1)
        # ``words`` has a leading 0, so the element at a context's pointer is its base, and node n is at index n + 1.
        target = words[pointers[context]] + word
        index = np.minimum(words.successor(target), len(words) - 1)
        is_child = (
            (words[index] == target) & (index <= pointers[context + 1]) & (word > 0)
        )
        nodes[batch] = index * is_child - 1
    nodes = nodes[inverse]
    found = np.flatnonzero(nodes >= 0)
    return found, nodes[found]
