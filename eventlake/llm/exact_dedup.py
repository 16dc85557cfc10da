"""Exact deduplication, ignoring whitespace, with counting quotient filters.

Each partition counts its text fingerprints in one filter per shard, and the filters are then merged by shard.
A text whose fingerprint occurs once is unique. Only the remaining texts are shuffled and compared byte for byte,
so a fingerprint collision adds work but never drops a document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import mix64, is_run_start
from eventlake.llm.frames import (
    PassthroughColumns,
    broadcast_if_small,
    checkpoint_and_cleanup,
    get_shuffle_partitions,
    with_group_totals,
)
from eventlake.llm.structures.quotient_filter import CountingQuotientFilter
from eventlake.llm.text import WHITE_SPACE, null_to_empty, without

_OUTPUT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")
# A task holds about this many fingerprints at once, both when it builds filters and when it merges them.
_FINGERPRINTS_PER_TASK = 1 << 20


def find_exact_duplicates(
    docs: DataFrame,
    fingerprint_bits: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts that are equal after removing all ASCII whitespace, and mark one row per group to keep.

    The row with the most code points is kept, with ties broken by smallest id, nulls last. Returns every row
    with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without whitespace), replacing
    input columns of the same names. Exactly one row per group is ``kept``, even among identical rows. A null
    text is treated as empty, texts are compared in full, and empty input gives empty output.

    Lowering ``fingerprint_bits`` causes more texts to be compared but doesn't change the result.
    """
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("A fingerprint has 1 to 64 bits.")
    passthrough = PassthroughColumns(docs, _OUTPUT_COLUMNS)
    doc_id = passthrough[id_col]
    normalized_text = without(passthrough[text_col], WHITE_SPACE)
    fingerprinted = docs.select(*passthrough.hidden).withColumn(
        "fingerprint", F.shiftleft(F.xxhash64(normalized_text), 64 - fingerprint_bits)
    )
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession),
        docs.count() // _FINGERPRINTS_PER_TASK,
    )
    duplicate_fingerprints = broadcast_if_small(
        _find_duplicate_fingerprints(fingerprinted.select("fingerprint"), num_shards)
    )

    def select_output(
        rows: DataFrame, keep_id: Column, group_size: Column, is_kept: Column
    ) -> DataFrame:
        output_cols = keep_id, group_size.cast("bigint"), is_kept, F.col("digest")
        return rows.select(
            *passthrough.restored,
            *(column.alias(name) for column, name in zip(output_cols, _OUTPUT_COLUMNS))
        )

    # Catalyst would move an anti join ahead of the digest, and then shuffle texts that the caller never selects.
    digest = F.sha2(normalized_text, 256)
    flagged_fingerprints = duplicate_fingerprints.withColumn("is_suspect", F.lit(True))
    unique_docs = (
        fingerprinted.withColumn("digest", digest)
        .join(flagged_fingerprints, "fingerprint", "left")
        .where("is_suspect IS NULL")
    )
    unique_output = select_output(unique_docs, doc_id, F.lit(1), F.lit(True))
    candidates = fingerprinted.join(duplicate_fingerprints, "fingerprint", "left_semi")
    # The generated id breaks ties between identical rows. Checkpoint so it is stable before anything depends on it.
    candidates = checkpoint_and_cleanup(
        candidates.withColumn("number", F.monotonically_increasing_id())
    )
    rank = F.struct(
        (-F.length(null_to_empty(passthrough[text_col]))).alias("shortness"),
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.col("number"),
    )
    ranked = candidates.withColumns({"bytes": normalized_text, "rank": rank})
    aggregates = [F.min("rank").alias("best"), F.count("*").alias("group_size")]
    verified = with_group_totals(
        ranked, ["fingerprint", "bytes"], aggregates, F.col("number")
    )
    size = F.col("group_size")
    is_best = F.col("best.number") == F.col("number")
    return unique_output.union(
        select_output(
            verified.withColumn("digest", F.sha2("bytes", 256)),
            F.col("best.id"),
            size,
            is_best,
        )
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame, num_shards: int) -> DataFrame:
    def build_shard_filters(chunks: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(chunks).view(np.uint64)
        shard_ids = (mix64(values) % num_shards).astype(np.int32)
        sort_order = np.argsort(shard_ids)
        shard_starts = np.flatnonzero(is_run_start(shard_ids[sort_order]))
        filters = [
            CountingQuotientFilter.of(shard_values).to_bytes()
            for shard_values in np.split(values[sort_order], shard_starts[1:])
        ]
        return pa.record_batch(
            {"shard": shard_ids[sort_order[shard_starts]], "filter": filters}
        )

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            buffer.append(batch["fingerprint"].to_numpy())
            num_buffered += len(batch)
            if num_buffered >= _FINGERPRINTS_PER_TASK:
                yield build_shard_filters(buffer)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield build_shard_filters(buffer)

    def find_shard_duplicates(filters: pa.Table) -> pa.Table:
        merged = CountingQuotientFilter.merge(
            map(CountingQuotientFilter.from_bytes, filters["filter"].to_pylist())
        )
        values, counts = merged.entries()
        return pa.table({"fingerprint": values[counts > 1].view(np.int64)})

    filters = fingerprints.mapInArrow(
        build_partition_filters, "shard int, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(
        find_shard_duplicates, "fingerprint bigint"
    )
