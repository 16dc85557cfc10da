"""Partition a corpus into blocks that each fit in a single task's memory."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.frames import get_shuffle_partitions, with_duplicate_index
from eventlake.llm.parcels import group_by_destination

_MIN_TASK_BYTES = 256 << 10
# Identical rows are co-located unless they would exceed this fraction of a block.
_HOT_KEY_FRACTION = 0.25


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus partitioned into ``count`` groups of ``(id, text)`` rows, each with about ``bytes_each`` of text."""

    groups: GroupedData
    count: int
    bytes_each: int


def partition_into_blocks(texts_df: DataFrame, block_bytes: int) -> BlockedCorpus:
    """Hash-partition rows with an ``id`` and non-null ``text``. All consumers in a plan reuse one shuffle of the texts.

    To avoid skew, duplicates of a heavily repeated row (a hot key) are distributed round-robin across all blocks.
    """
    hashed_df = texts_df.withColumn("row", F.xxhash64("id", "text"))
    key_stats_df = hashed_df.groupBy("row").agg(
        _total_bytes().alias("bytes"), F.count("*").alias("copies")
    )
    is_hot_key = (F.col("copies") > 1) & (
        F.col("bytes") > _HOT_KEY_FRACTION * block_bytes
    )
    total_bytes, num_hot_keys = key_stats_df.agg(
        F.zeroifnull(F.sum("bytes")), F.count_if(is_hot_key)
    ).first()
    num_blocks = _num_blocks_for_size(texts_df.sparkSession, total_bytes, block_bytes)
    block_id = F.pmod("row", F.lit(num_blocks))
    if num_hot_keys:
        hashed_df = with_duplicate_index(
            hashed_df, key_stats_df.where(is_hot_key).select("row")
        )
        block_id = (block_id + F.col("copy")) % num_blocks
    assigned_df = hashed_df.select(*texts_df.columns, block_id.cast("int").alias("to"))
    return BlockedCorpus(
        group_by_destination(assigned_df, num_blocks),
        num_blocks,
        total_bytes // num_blocks,
    )


def estimate_blocks(texts_df: DataFrame, block_bytes: int) -> tuple[int, int]:
    """Return the block count and total bytes, with at least one block per shuffle partition unless they'd be tiny."""
    total_bytes = texts_df.agg(_total_bytes()).first()[0]
    return (
        _num_blocks_for_size(texts_df.sparkSession, total_bytes, block_bytes),
        total_bytes,
    )


def _total_bytes() -> Column:
    return F.zeroifnull(F.sum(F.octet_length("text") + 8))


def _num_blocks_for_size(
    spark: SparkSession, total_bytes: int, block_bytes: int
) -> int:
    target_parallelism = min(
        get_shuffle_partitions(spark), total_bytes // _MIN_TASK_BYTES
    )
    return max(1, target_parallelism, math.ceil(total_bytes / block_bytes))
