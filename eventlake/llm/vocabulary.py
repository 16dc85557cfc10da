"""Build a distributed word vocabulary and encode corpora with it.

A text is tokenized into its ASCII-lowercased words, followed by one *boundary* token (the empty string).
Common words get small ids. An odd id marks a *frequent* word: a hot key, so common that the n-grams starting
with it must be split across several shards. Id 0 is reserved for out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays, parcels
from eventlake.llm.blocks import estimate_blocks, partition_into_blocks
from eventlake.llm.frames import checkpoint_and_cleanup
from eventlake.llm.text import null_to_empty

# Additive smoothing: added to every word's count, and used as the count of out-of-vocabulary words.
PSEUDO_COUNT = 0.1

_NUMBER_DTYPE = np.dtype([("number", "<i8")])
_VOCAB_ENTRY_DTYPE = np.dtype([("id", "<i8"), ("count", "<i8")])
_WORD_MESSAGE_SCHEMA = f"{parcels.MESSAGE_SCHEMA}, words binary"
_DOCUMENT_SCHEMA = "struct<id: bigint, training: boolean, n_tokens: bigint, n_known: bigint, unigram_score: double>"
# A word is frequent if it would fill about a sixteenth of a shard.
_BLOCK_BYTES_PER_FREQUENT_TOKEN = 100


@dataclass(frozen=True)
class Vocabulary:
    """Words and their counts, stored as one row per shard, with the total ``tokens`` and distinct ``words``."""

    table: DataFrame
    shards: int
    tokens: int
    words: int
    frequent_count: int

    @property
    def unigram_total(self) -> float:
        """The denominator of the smoothed unigram probability, ``(count + PSEUDO_COUNT) / unigram_total``."""
        return self.tokens + PSEUDO_COUNT * (self.words + 1)


@dataclass(frozen=True)
class EncodedCorpus:
    """One row per block, keyed by ``to``, with ``documents`` and ``tokens`` (packed ids). See ``block_tokens``."""

    table: DataFrame
    blocks: int
    vocabulary: Vocabulary


def count_words(
    docs: DataFrame,
    block_bytes: int = parcels.DEFAULT_BLOCK_BYTES,
    text_col: str = "text",
) -> Vocabulary:
    """Compute exact token counts over all rows. Null text is treated as empty and yields only the boundary token."""
    texts = docs.select(null_to_empty(text_col).alias("text"))
    n_shards, total_bytes = estimate_blocks(texts, block_bytes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text", block_bytes):
            yield from _TokenizedTexts(batch["text"], n_shards).word_parcels(
                sender=0
            ).to_batches()

    def merge_counts(key: tuple, messages: pa.Table) -> pa.Table:
        (counts,) = parcels.ReceivedRecords(messages, _NUMBER_DTYPE).columns
        sums = pa.table(
            {"word": _extract_message_words(messages), "n": counts}
        ).group_by("word", use_threads=False)
        sums = sums.aggregate([("n", "sum")]).sort_by(
            [("n_sum", "descending"), ("word", "ascending")]
        )
        shard = key[0].as_py()
        counts = sums["n_sum"].to_numpy()
        merged = _build_word_messages(
            shard, np.full(len(sums), shard), sums["word"].combine_chunks(), counts
        )
        return merged.append_column("tokens", pa.array([counts.sum()]))

    partial_counts = parcels.group_by_destination(
        texts.mapInArrow(count_partition, _WORD_MESSAGE_SCHEMA), n_shards
    )
    table = checkpoint_and_cleanup(
        partial_counts.applyInArrow(
            merge_counts, f"{_WORD_MESSAGE_SCHEMA}, tokens bigint"
        )
    )
    n_tokens, n_words = table.agg(
        F.zeroifnull(F.sum("tokens")), F.zeroifnull(F.sum("size"))
    ).first()
    return Vocabulary(
        table,
        n_shards,
        n_tokens,
        n_words,
        total_bytes // n_shards // _BLOCK_BYTES_PER_FREQUENT_TOKEN,
    )


def encode_words(
    docs: DataFrame,
    vocabulary: Vocabulary,
    training_filter: Column | None = None,
    block_bytes: int = parcels.DEFAULT_BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> EncodedCorpus:
    """Encode words as ids once, for reuse across passes. ``training_filter`` marks the rows used for training."""
    is_training = (
        F.lit(False)
        if training_filter is None
        else F.coalesce(training_filter, F.lit(False))
    )
    columns = (
        F.col(id_col).cast("bigint").alias("id"),
        null_to_empty(text_col).alias("text"),
        is_training.alias("training"),
    )
    blocks = partition_into_blocks(docs.select(*columns), block_bytes)
    n_shards = vocabulary.shards
    frequent_count = vocabulary.frequent_count
    unigram_total = vocabulary.unigram_total

    def build_requests(key: tuple, rows: pa.Table) -> pa.Table:
        return _TokenizedTexts(parcels.sort_block(rows)["text"], n_shards).word_parcels(
            key[0].as_py()
        )

    def lookup_words(key: tuple, requests: pa.Table, vocab_shard: pa.Table) -> pa.Table:
        shard, (counts,) = (
            key[0].as_py(),
            parcels.ReceivedRecords(vocab_shard, _NUMBER_DTYPE).columns,
        )
        ids = 2 * (np.arange(len(counts)) * n_shards + shard + 1) + (
            counts > frequent_count
        )
        ranks = (
            pc.index_in(
                _extract_message_words(requests), _extract_message_words(vocab_shard)
            )
            .fill_null(len(counts))
            .to_numpy()
        )
        entries = np.append(ids, 0)[ranks], np.append(counts, 0)[ranks]
        return parcels.ReceivedRecords(requests, _NUMBER_DTYPE).answer(
            shard, _VOCAB_ENTRY_DTYPE, *entries
        )

    def encode_block(key: tuple, rows: pa.Table, responses: pa.Table) -> pa.Table:
        rows = parcels.sort_block(rows)
        tokens, (ids, counts) = (
            _TokenizedTexts(rows["text"], n_shards),
            parcels.ReceivedRecords(responses, _VOCAB_ENTRY_DTYPE).columns,
        )
        doc_starts = tokens.offsets[:-1]
        log_probabilities = np.log10((counts + PSEUDO_COUNT) / unigram_total)
        documents = pa.table(
            {
                "id": rows["id"],
                "training": rows["training"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": np.add.reduceat(
                    (counts > 0)[tokens.kinds], doc_starts, dtype=np.int64
                ),
                "unigram_score": np.add.reduceat(
                    log_probabilities[tokens.kinds], doc_starts
                ),
            }
        )
        document_list = pa.ListArray.from_arrays(
            [0, len(rows)], documents.to_struct_array().combine_chunks()
        )
        return pa.table(
            {
                "to": pa.array(key),
                "documents": document_list,
                "tokens": [parcels.compress_integers(ids[tokens.kinds])],
            }
        )

    requests = parcels.group_by_destination(
        blocks.groups.applyInArrow(build_requests, _WORD_MESSAGE_SCHEMA), n_shards
    )
    responses = requests.cogroup(
        parcels.group_by_destination(vocabulary.table, n_shards)
    ).applyInArrow(lookup_words, parcels.MESSAGE_SCHEMA)
    encoded = blocks.groups.cogroup(
        parcels.group_by_destination(responses, blocks.count)
    ).applyInArrow(
        encode_block, f"to int, documents array<{_DOCUMENT_SCHEMA}>, tokens binary"
    )
    return EncodedCorpus(checkpoint_and_cleanup(encoded), blocks.count, vocabulary)


def block_tokens(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Unpack one row of an encoded corpus into its documents and their concatenated token ids."""
    documents = pa.Table.from_struct_array(block["documents"][0].values)
    return documents, parcels.decompress_integers(
        block["tokens"][0].as_py(), pc.sum(documents["n_tokens"]).as_py()
    )


class _TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts. ``kinds`` indexes the distinct words, sorted by shard."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, n_shards: int):
        words, word_counts = arrays.split_lowercase_words(texts)
        encoded = words.cast(pa.binary()).dictionary_encode()
        dictionary = pa.concat_arrays([encoded.dictionary, pa.array([b""])])
        shard_ids = parcels.hash_to_shard(arrays.hash_strings(dictionary), n_shards)
        order = arrays.stable_argsort(shard_ids)
        self._words = dictionary.take(order)
        self._homes = shard_ids[order]
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order))
        self.kinds = inverse_order[
            np.insert(
                encoded.indices.to_numpy(), np.cumsum(word_counts), len(dictionary) - 1
            )
        ]
        self.offsets = arrays.lengths_to_offsets(word_counts + 1)

    def word_parcels(self, sender: int) -> pa.Table:
        return _build_word_messages(
            sender, self._homes, self._words, np.bincount(self.kinds)
        )


def _build_word_messages(
    sender: int, destinations: np.ndarray, words: pa.Array, counts: np.ndarray
) -> pa.Table:
    """Pack counts into messages, with the corresponding words in a space-delimited ``words`` column."""
    messages = parcels.build_messages(sender, destinations, _NUMBER_DTYPE, counts)
    sizes = messages["size"].to_numpy()
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays(arrays.lengths_to_offsets(sizes), words), b" "
    )
    return messages.append_column(
        "words",
        parcels.convert_large_payloads(
            joined, sizes, zstandard.ZstdCompressor(1).compress
        ),
    )


def _extract_message_words(messages: pa.Table) -> pa.Array:
    ordered = messages.sort_by("sender")
    joined = parcels.convert_large_payloads(
        ordered["words"].combine_chunks(),
        ordered["size"].to_numpy(),
        zstandard.decompress,
    )
    return pc.split_pattern(joined, b" ").values
