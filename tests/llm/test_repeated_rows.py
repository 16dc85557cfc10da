"""Skew tests: heavily duplicated rows (ID included) are spread across tasks, and every occurrence still counts."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlake.llm.blocks import partition_into_blocks
from eventlake.llm.curriculum import mix_sources, schedule_by_rank
from eventlake.llm.frames import with_duplicate_index
from eventlake.llm.jaccard_join import JoinSettings, find_near_duplicate_groups
from eventlake.llm.language_model import train_and_score
from eventlake.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpora import to_multiset, make_documents

BLOCK_BYTES = 12_000


def make_unique_text(seed: int) -> str:
    return " ".join(f"w{seed:03}n{position:02}" for position in range(20))


ROWS = (
    [(5, make_unique_text(5))] * 200
    + [(None, make_unique_text(5))] * 100
    + [(i, make_unique_text(i)) for i in range(100, 400)]
)


def test_duplicate_index_is_contiguous_for_hot_keys(spark):
    df = spark.range(210_000, numPartitions=2).select((F.col("id") % 3).alias("key"))
    indexed_df = with_duplicate_index(df, spark.range(2).toDF("key"))
    ranges_df = indexed_df.groupBy("key").agg(
        F.min("copy"), F.max("copy"), F.count_distinct("copy"), F.count("*")
    )
    assert set(ranges_df.collect()) == {
        (0, 1, *[70_000] * 3),
        (1, 1, *[70_000] * 3),
        (2, 0, 0, 1, 70_000),
    }


def test_duplicates_do_not_skew_block_sizes(spark):
    blocks = partition_into_blocks(
        spark.createDataFrame(ROWS, "id bigint, text string"), BLOCK_BYTES
    )
    sizes = [
        n
        for (n,) in blocks.groups.applyInArrow(
            lambda block: pa.table({"n": [len(block)]}), "n bigint"
        ).collect()
    ]
    assert sum(sizes) == len(ROWS) and max(sizes) < 1.5 * len(ROWS) / blocks.count


def test_substring_dedup_ignores_matches_between_duplicate_rows_across_blocks(spark):
    result_df = deduplicate_substrings(
        make_documents(spark, ROWS), block_bytes=BLOCK_BYTES
    )
    assert to_multiset(result_df, "doc_id", "kept_bytes") == Counter(
        (i, text.encode() if i else b"") for i, text in ROWS
    )


def test_jaccard_join_treats_duplicate_rows_across_blocks_as_one_node(spark):
    docs_df = make_documents(spark, [*ROWS, (3, f"{make_unique_text(5)} more")])
    groups_df = find_near_duplicate_groups(
        docs_df, JoinSettings(block_bytes=BLOCK_BYTES)
    )
    assert to_multiset(groups_df) == Counter(
        [(i, 16, 3 if i == 5 else i) for i, _ in ROWS] + [(3, 17, 3)]
    )


def test_duplicate_row_scores_are_independent_of_block_size(spark):
    multi_block, single_block = (
        to_multiset(
            train_and_score(make_documents(spark, ROWS), F.lit(True), block_bytes=size)
        )
        for size in (BLOCK_BYTES, 1 << 20)
    )
    assert multi_block == single_block and multi_block.total() == len(ROWS)


def test_mix_sources_spreads_duplicates_evenly_regardless_of_partitioning(spark):
    docs_df = make_documents(
        spark, [(0, "same words")] * 1500 + [(i, f"word {i}") for i in range(1, 3001)]
    )
    mixed, mixed_repartitioned = (
        to_multiset(
            mix_sources(df, schedule_by_rank([(1,)])).select(
                "doc_id", F.explode("positions")
            )
        )
        for df in (docs_df, docs_df.repartition(7))
    )
    assert mixed == mixed_repartitioned
    assert sorted(position for _, position in mixed.elements()) == pytest.approx(
        [(i + 0.5) / 4500 for i in range(4500)]
    )
    counts_by_third = Counter(
        int(3 * position) for doc_id, position in mixed if doc_id == 0
    )
    assert [counts_by_third[third] for third in range(3)] == pytest.approx(
        [500] * 3, rel=0.2
    )
