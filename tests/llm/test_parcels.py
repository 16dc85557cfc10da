"""Tests that packed records round-trip unchanged for any number of shards."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlake.llm import parcels

RECORD_DTYPE = np.dtype([("lane", "<u2"), ("id", "<i8"), ("piece", "u1", (5,))])


@pytest.mark.parametrize("sizes", [[], [1, 1, 2], [5000], [1, 63, 64, 2, 700, 1]])
def test_records_round_trip_through_small_and_large_messages(sizes):
    rng, count = np.random.default_rng(0), sum(sizes)
    columns = (
        rng.integers(0, 300, count),
        rng.integers(-9, 2**40, count),
        rng.integers(0, 256, (count, 5)),
    )
    messages = parcels.build_messages(
        3, np.repeat(np.arange(len(sizes)), sizes), RECORD_DTYPE, *columns
    )
    assert messages["size"].to_pylist() == sizes
    assert all(
        map(
            np.array_equal,
            parcels.ReceivedRecords(messages, RECORD_DTYPE).columns,
            columns,
        )
    )


def test_group_by_destination_caps_task_count_at_session_limit(spark):
    df = spark.range(200).select((F.col("id") % 100).cast("int").alias("to"))
    group_sizes_df = parcels.group_by_destination(df, 100).applyInArrow(
        lambda group: pa.table({"n": [len(group)]}), "n bigint"
    )
    sizes, partition_ids = zip(
        *group_sizes_df.select("n", F.spark_partition_id()).collect()
    )
    assert sizes == (2,) * 100 and len(set(partition_ids)) == 16
