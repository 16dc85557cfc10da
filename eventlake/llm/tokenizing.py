"""Byte-level BPE encoding and decoding of documents, without a shuffle."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.llm.arrays import slice_batches, string_bytes
from eventlake.llm.structures.backtracking_bpe import BytePairCodec, parse_ranks
from eventlake.llm.text import null_to_empty

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Match contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_RANK_FILE_BYTES = 64 << 20
_SLICE_BYTES = 1 << 20


def encode_texts(
    docs: DataFrame,
    rank_file: str | None = None,
    split_pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Pre-tokenize text with ``split_pattern`` and encode it using the ranks in ``rank_file``, without special tokens.

    The rank file is read on the driver, by default from the ``$TOKENIZER_DIR`` directory.
    Returns the columns in ``keep``, ``n_tokens`` and ``token_ids`` (packed as little-endian unsigned 32-bit
    integers). ``round_trip`` adds a ``decoded`` column with the bytes decoded from those ids.

    Other columns are ignored, regardless of their names. Null text is treated as empty and produces no tokens.
    Texts are not truncated. Each input row, including duplicates, produces one row; empty input produces empty output.
    """
    load_codec = _make_codec_loader(docs.sparkSession, rank_file, split_pattern)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec()
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            packed_ids = pa.array(
                map(codec.encode, batch["text"].to_pylist()), pa.binary()
            )
            ids, offsets = _unpack_token_ids(packed_ids)
            columns = {
                "row": batch["row"],
                "n_tokens": np.diff(offsets),
                "token_ids": packed_ids,
            }
            yield pa.record_batch(
                columns
                | ({"decoded": codec.decode(ids, offsets)} if round_trip else {})
            )

    texts = docs.select(
        F.struct(*keep).alias("row"), null_to_empty(text_col).alias("text")
    )
    return _map_arrow_batches(
        texts,
        encode_batches,
        "n_tokens bigint, token_ids binary" + ", decoded binary" * round_trip,
    )


def decode_tokens(
    df: DataFrame,
    rank_file: str | None = None,
    keep: Sequence[str] = ("doc_id",),
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode packed token ids to bytes, returning the columns in ``keep`` and ``decoded`` for each input row.

    ``decoded`` is null if the ids are null, end in a truncated id or contain an out-of-vocabulary id.
    """
    load_codec = _make_codec_loader(df.sparkSession, rank_file, SPLIT_PATTERN)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec()
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "decoded": codec.decode(*_unpack_token_ids(batch["ids"])),
                }
            )

    unknown_id = F.lit(b"\xff" * 4)
    ids = F.when(F.length(ids_col) % 4 == 0, F.col(ids_col)).otherwise(unknown_id)
    return _map_arrow_batches(
        df.select(F.struct(*keep).alias("row"), ids.alias("ids")),
        decode_batches,
        "decoded binary",
    )


def _map_arrow_batches(df: DataFrame, func: Callable, result_ddl: str) -> DataFrame:
    result_schema = StructType.fromDDL(result_ddl)
    return df.mapInArrow(func, StructType([df.schema["row"], *result_schema])).select(
        "row.*", *result_schema.names
    )


def _unpack_token_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = string_bytes(packed_ids)
    return data.view("<u4"), offsets // 4


def _make_codec_loader(
    spark: SparkSession, rank_file: str | None, split_pattern: str
) -> Callable[[], BytePairCodec]:
    """Validate and broadcast the rank file so that executors don't need a local copy."""
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    if path.stat().st_size > _MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary.")
    contents = path.read_bytes()
    parse_ranks(contents)
    broadcast = spark.sparkContext.broadcast({"rank_file": contents})

    def load_codec() -> BytePairCodec:
        # Python workers reuse broadcast values across tasks, so storing the codec there preserves its caches.
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = BytePairCodec(
                parse_ranks(broadcast.value["rank_file"]), split_pattern
            )
        return broadcast.value["codec"]

    return load_codec
