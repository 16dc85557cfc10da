"""An n-gram language model in sharded Elias-Fano tries, trained and queried without pruning.

Smoothing is interpolated absolute discounting over an additively smoothed unigram model:

    P(w | h) = max(count(h w) - D, 0) / count(h)  +  D * successors(h) / count(h) * P(w | h without its first word)

A trie node holds the first term and the backoff weight. N-grams are sharded by their *routing prefix*: the words
up to the first infrequent one. Most contexts thus keep their whole subtree in one shard, and one traversal covers
all orders. The successors of a frequent context are distributed across all shards to avoid skew.
"""

import functools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays, parcels
from eventlake.llm.frames import checkpoint_and_cleanup
from eventlake.llm.structures import ngram_trie
from eventlake.llm.vocabulary import (
    PSEUDO_COUNT,
    EncodedCorpus,
    block_tokens,
    count_words,
    encode_words,
)
from eventlake.session import new_work_dir

_CONTEXT_TOTALS_DTYPE = np.dtype([("count", "<i8"), ("successors", "<i8")])
_CONTEXT_PARTIAL_DTYPE = np.dtype([("hash", "<u8"), *_CONTEXT_TOTALS_DTYPE.descr])
_SCORES_SCHEMA = "id bigint, training boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"
# A large corpus is scored in several passes, so that only one pass's lookup requests are on disk at a time.
_MAX_PASSES = 4
_MIN_TOKENS_PER_PASS = 32_000_000


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``tries`` maps the id (``to``) of each non-empty shard to the ``path`` of its trie file."""

    tries: DataFrame
    order: int


def train_and_score(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    discount: float = 0.75,
    block_bytes: int = parcels.DEFAULT_BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train a model on the rows where ``training`` is true, and score all rows with it.

    Returns one row per input row: the integer id, ``training``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, and the text's log10 probability under the exact unigram counts (``unigram_score``) and
    under the model (``score``). Other columns are ignored, regardless of their names.

    A null text is treated as empty and has only the end token. Null ids stay null, rows with a null condition
    are excluded from training, and duplicate rows are each counted. Without training rows every score is 0.
    Texts are read in full, the result doesn't depend on ``block_bytes``, and empty input gives empty output.
    """
    vocabulary = count_words(docs.where(training), block_bytes, text_col)
    corpus = encode_words(docs, vocabulary, training, block_bytes, id_col, text_col)
    scores = score_corpus(corpus, train_model(corpus, order, discount))
    return scores.withColumn(
        "train_tokens", F.lit(vocabulary.tokens).cast("bigint")
    ).withColumnRenamed("id", id_col)


def train_model(
    corpus: EncodedCorpus,
    order: int = 3,
    discount: float = 0.75,
    folder: str | None = None,
) -> NgramModel:
    """Count all n-grams in the training rows and write the tries. The vocabulary must come from the same rows.

    ``folder`` must be accessible to all executors, and defaults to a new folder in the shared directory. Each
    task attempt writes its own file, and the model lists only the files of successful attempts.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "The order must be at least 2, and the discount between 0 and 1."
        )
    folder = folder or new_work_dir(corpus.table.sparkSession, "ngram-model")
    num_shards = corpus.vocabulary.shards
    unigram_total = corpus.vocabulary.unigram_total
    path_count_dtype = np.dtype([*_path_dtype(order).descr, ("count", "<u4")])

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            documents, tokens = block_tokens(block)
            lengths = documents["n_tokens"].to_numpy()
            is_training = documents["training"].to_numpy()
            paths = _TriePaths(
                tokens[np.repeat(is_training, lengths)],
                lengths[is_training],
                order,
                num_shards,
            )
            messages = parcels.build_messages(
                block["to"][0].as_py(),
                paths.homes,
                path_count_dtype,
                *paths.distinct,
                paths.counts(),
            )
            yield from messages.to_batches()

    def compute_context_partials(key: tuple, messages: pa.Table) -> pa.Table:
        *words, counts = parcels.ReceivedRecords(messages, path_count_dtype).columns
        frequent_rows = np.flatnonzero(words[0] & 1)
        return _NgramShard(
            [level[frequent_rows] for level in words], counts[frequent_rows]
        ).shares(key[0].as_py(), num_shards)

    def sum_context_partials(key: tuple, partials: pa.Table) -> pa.Table:
        records = parcels.ReceivedRecords(partials, _CONTEXT_PARTIAL_DTYPE)
        context_indices = np.unique(records.columns[0], return_inverse=True)[1]
        totals = (
            np.bincount(context_indices, partial_counts)[context_indices]
            for partial_counts in records.columns[1:]
        )
        return records.answer(key[0].as_py(), _CONTEXT_TOTALS_DTYPE, *totals)

    def write_shard_trie(key: tuple, messages: pa.Table, totals: pa.Table) -> pa.Table:
        *words, counts = parcels.ReceivedRecords(messages, path_count_dtype).columns
        path = f"{folder}/shard-{key[0].as_py()}-{uuid.uuid4().hex}.arrow"
        ngram_trie.write_trie(
            path, _NgramShard(words, counts).smoothed(totals, discount, unigram_total)
        )
        return pa.table({"to": pa.array(key), "path": [path]})

    path_counts = parcels.group_by_destination(
        corpus.table.mapInArrow(count_paths, parcels.MESSAGE_SCHEMA), num_shards
    )
    context_partials = parcels.group_by_destination(
        path_counts.applyInArrow(compute_context_partials, parcels.MESSAGE_SCHEMA),
        num_shards,
    )
    context_totals = parcels.group_by_destination(
        context_partials.applyInArrow(sum_context_partials, parcels.MESSAGE_SCHEMA),
        num_shards,
    )
    return NgramModel(
        checkpoint_and_cleanup(
            path_counts.cogroup(context_totals).applyInArrow(
                write_shard_trie, "to int, path string"
            )
        ),
        order,
    )


def score_corpus(
    corpus: EncodedCorpus, model: NgramModel, waves: int | None = None
) -> DataFrame:
    """Return each document with its ``score``. The corpus must be encoded with the model's vocabulary."""
    vocabulary, order = corpus.vocabulary, model.order
    num_shards = vocabulary.shards
    unknown_code = int(ngram_trie.quantise(PSEUDO_COUNT / vocabulary.unigram_total))
    codes_dtype = np.dtype([(f"code{i}", "u1") for i in range(2 * order - 1)])

    def extract_paths(block: pa.Table) -> tuple[pa.Table, _TriePaths]:
        documents, tokens = block_tokens(block)
        return documents, _TriePaths(
            tokens, documents["n_tokens"].to_numpy(), order, num_shards
        )

    def build_requests(key: tuple, block: pa.Table) -> pa.Table:
        _, paths = extract_paths(block)
        return parcels.build_messages(
            key[0].as_py(), paths.homes, _path_dtype(order), *paths.distinct
        )

    def look_up_paths(key: tuple, requests: pa.Table, tries: pa.Table) -> pa.Table:
        records = parcels.ReceivedRecords(requests, _path_dtype(order))
        probabilities, backoffs = ngram_trie.look_up(
            tries["path"][0].as_py() if len(tries) else None, records.columns
        )
        return records.answer(key[0].as_py(), codes_dtype, *probabilities, *backoffs)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        documents, paths = extract_paths(block)
        codes = parcels.ReceivedRecords(responses, codes_dtype).columns
        return documents.append_column(
            "score", pa.array(paths.scores(codes[:order], codes[order:], unknown_code))
        )

    def run_scoring_pass(pass_index: int) -> DataFrame:
        num_blocks = len(range(pass_index, corpus.blocks, waves))
        pass_blocks = corpus.table.where(F.col("to") % waves == pass_index).withColumn(
            "to", (F.col("to") / waves).cast("int")
        )
        blocks = parcels.group_by_destination(pass_blocks, num_blocks)
        requests = parcels.group_by_destination(
            blocks.applyInArrow(build_requests, parcels.MESSAGE_SCHEMA), num_shards
        )
        responses = requests.cogroup(
            parcels.group_by_destination(model.tries, num_shards)
        ).applyInArrow(look_up_paths, parcels.MESSAGE_SCHEMA)
        return blocks.cogroup(
            parcels.group_by_destination(responses, num_blocks)
        ).applyInArrow(score_block, _SCORES_SCHEMA)

    waves = min(
        waves or min(_MAX_PASSES, vocabulary.tokens // _MIN_TOKENS_PER_PASS) or 1,
        corpus.blocks,
    )
    return functools.reduce(
        DataFrame.union,
        [
            *(
                checkpoint_and_cleanup(run_scoring_pass(pass_index))
                for pass_index in range(1, waves)
            ),
            run_scoring_pass(0),
        ],
    )


def _path_dtype(order: int) -> np.dtype:
    return np.dtype([(f"word{level}", "<i8") for level in range(order)])


def _routing_depths(words: list[np.ndarray]) -> np.ndarray:
    """Return the length of each path's routing prefix, in words."""
    depths = np.ones(len(words[0]), np.int8)
    extends_prefix = True
    for word, next_word in zip(words, words[1:]):
        extends_prefix = extends_prefix & (word & 1 == 1) & (next_word > 0)
        depths += extends_prefix
    return depths


class _TriePaths:
    """The distinct trie paths for a batch of documents, sorted by shard id (``homes``).

    Each token has a path that starts at the previous token, or at the boundary token for a document's first one.
    A path stops at the document's end or at an unknown word. Prefixes routed to other shards are separate paths.
    """

    def __init__(
        self, tokens: np.ndarray, lengths: np.ndarray, order: int, num_shards: int
    ):
        self._offsets = arrays.lengths_to_offsets(lengths)
        has_next = np.ones(len(tokens), bool)
        has_next[self._offsets[1:] - 1] = False
        # Every document ends with the boundary token, so rolling by one also puts it at the start of each.
        words, next_tokens = [np.roll(tokens, 1)], tokens
        while len(words) < order:
            words.append(next_tokens * (words[-1] > 0))
            next_tokens = np.roll(next_tokens, -1) * has_next

        depths = _routing_depths(words)
        self._cut_short = [
            np.flatnonzero(depths > length) for length in range(1, order)
        ]
        routing_hashes = arrays.mix64(words[0].view(np.uint64))
        prefix_hashes = []
        for level, rows in enumerate(self._cut_short, 1):
            prefix_hashes.append(routing_hashes[rows])
            routing_hashes[rows] = arrays.mix64(
                prefix_hashes[-1] + words[level][rows].view(np.uint64)
            )
        shard_ids = parcels.hash_to_shard(
            np.concatenate([routing_hashes, *prefix_hashes]), num_shards
        )
        for level, word in enumerate(words):
            prefixes = (
                word[rows] * (level <= last_level)
                for last_level, rows in enumerate(self._cut_short)
            )
            words[level] = np.concatenate([word, *prefixes])
        self._collapse(words, shard_ids)

    def _collapse(self, words: list[np.ndarray], shard_ids: np.ndarray) -> None:
        """Deduplicate paths with a single sort by shard, first word and a short hash of the remaining words.

        Hash collisions may leave some duplicates unmerged. They are then sent twice, which is harmless.
        """
        suffix_hashes = functools.reduce(
            lambda acc, word: (acc + word.view(np.uint64)) * arrays.GOLDEN_RATIO_64,
            words[1:],
            0,
        )
        sort_order = arrays.stable_argsort(
            shard_ids << 34
            | (words[0] & 0x3FFFFF) << 12
            | (suffix_hashes >> 52).view(np.int64)
        )
        words = [word[sort_order] for word in words]
        is_new = arrays.is_run_start(*words)
        self.distinct, self.homes = [word[is_new] for word in words], shard_ids[
            sort_order[is_new]
        ]
        self._kinds = np.empty(len(sort_order), np.int32)
        self._kinds[sort_order] = np.cumsum(is_new, dtype=np.int32) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self._kinds)

    def scores(
        self,
        probabilities: list[np.ndarray],
        backoffs: list[np.ndarray],
        unknown_code: int,
    ) -> np.ndarray:
        """Return each document's log10 probability from the distinct paths' per-level codes and the unknown-word code."""
        doc_starts = self._offsets[:-1]
        num_tokens = self._offsets[-1]
        full_path_ids, *prefix_ids_by_level = np.split(
            self._kinds,
            num_tokens
            + arrays.lengths_to_offsets(list(map(len, self._cut_short)))[:-1],
        )
        path_ids_by_level = [
            *(full_path_ids.copy() for _ in prefix_ids_by_level),
            full_path_ids,
        ]
        for path_ids, rows, prefix_ids in zip(
            path_ids_by_level, self._cut_short, prefix_ids_by_level
        ):
            path_ids[rows] = prefix_ids

        codebook = ngram_trie.PROBABILITY_CODEBOOK
        token_probs = codebook[np.roll(probabilities[0][path_ids_by_level[0]], -1)]
        token_probs[token_probs == 0] = codebook[unknown_code]
        positions = arrays.concat_ranges(0, np.diff(self._offsets))
        for level, (prob_codes, backoff_codes) in enumerate(
            zip(probabilities[1:], backoffs)
        ):
            prob_codes = np.roll(prob_codes[path_ids_by_level[level + 1]], level)
            backoff_codes = np.roll(backoff_codes[path_ids_by_level[level]], level)
            token_probs = np.where(
                positions >= level,
                codebook[prob_codes] + codebook[backoff_codes] * token_probs,
                token_probs,
            )
        return np.add.reduceat(np.log10(token_probs), doc_starts)


@dataclass
class _LevelNodes:
    """One trie level of a shard. A node that exists only as a prefix of longer n-grams has a count of 0."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray


class _NgramShard:
    """The n-gram counts of one shard, as trie levels."""

    def __init__(self, words: list[np.ndarray], counts: np.ndarray):
        self._levels = []
        depths = _routing_depths(words)
        rows = np.arange(len(counts))
        nodes = np.zeros(len(counts), np.int64)
        for length, word in enumerate(words, 1):
            has_word = word[rows] > 0
            rows = rows[has_word]
            word_bits = int(word.max(initial=0)).bit_length()
            keys, nodes = arrays.distinct(nodes[has_word] << word_bits | word[rows])
            owned_counts = np.bincount(nodes, counts[rows] * (depths[rows] <= length))
            self._levels.append(
                _LevelNodes(
                    keys >> word_bits, keys & ((1 << word_bits) - 1), owned_counts
                )
            )

        # Concatenate the contexts of all levels but the last, with their shard-local total and distinct successor counts.
        level_pairs = list(zip(self._levels, self._levels[1:]))
        self._context_offsets = arrays.lengths_to_offsets(
            [len(level.words) for level, _ in level_pairs]
        )
        self._sums = [
            np.concatenate(
                [
                    np.bincount(
                        child_level.parents,
                        weight_fn(child_level.counts),
                        len(level.words),
                    )
                    for level, child_level in level_pairs
                ]
            )
            for weight_fn in (np.positive, np.sign)
        ]

    def _spread_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and indices, sorted by hash, of contexts of only frequent words, whose successors span shards."""
        hashes = np.zeros(1, np.uint64)
        is_distributed = np.ones(1, bool)
        contexts_by_level = []
        for level, offset in zip(self._levels[:-1], self._context_offsets):
            is_distributed = is_distributed[level.parents] & (level.words & 1 == 1)
            nodes = np.flatnonzero(is_distributed)
            parent_hashes = hashes
            hashes = np.zeros(len(is_distributed), np.uint64)
            hashes[nodes] = arrays.mix64(
                parent_hashes[level.parents[nodes]] + level.words[nodes].view(np.uint64)
            )
            contexts_by_level.append((hashes[nodes], nodes + offset))
        hashes, context_indices = map(np.concatenate, zip(*contexts_by_level))
        sort_order = np.argsort(hashes, kind="stable")
        return hashes[sort_order], context_indices[sort_order]

    def shares(self, sender: int, num_shards: int) -> pa.Table:
        hashes, context_indices = self._spread_contexts()
        shard_ids = parcels.hash_to_shard(hashes, num_shards)
        return parcels.build_messages(
            sender,
            shard_ids,
            _CONTEXT_PARTIAL_DTYPE,
            hashes,
            *(sums[context_indices] for sums in self._sums),
        )

    def smoothed(
        self, context_totals: pa.Table, discount: float, unigram_total: float
    ) -> list[ngram_trie.TrieLevel]:
        _, context_indices = self._spread_contexts()
        for sums, global_sums in zip(
            self._sums,
            parcels.ReceivedRecords(context_totals, _CONTEXT_TOTALS_DTYPE).columns,
        ):
            sums[context_indices] = global_sums
        totals, successors = (
            np.split(sums, self._context_offsets[1:]) for sums in self._sums
        )
        levels = []
        for depth, level in enumerate(self._levels):
            if depth == 0:
                probabilities = (level.counts + PSEUDO_COUNT) / unigram_total
            else:
                probabilities = (level.counts - discount) / np.maximum(
                    totals[depth - 1], 1
                )[level.parents]
            backoffs = np.where(
                totals[depth] > 0,
                discount * successors[depth] / np.maximum(totals[depth], 1),
                1,
            )
            levels.append(
                ngram_trie.TrieLevel(
                    level.parents,
                    level.words,
                    *map(ngram_trie.quantise, (probabilities, backoffs)),
                )
            )
        return levels
