"""Tests that skew-resistant operators match the standard operators and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlake.functions import moments
from eventlake.operators import ordered
from eventlake.operators.as_of import as_of_join
from eventlake.operators.grid import connected_tiles
from eventlake.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from tests.compare import assert_same_rows

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0. Long runs of null ``value`` leave some slices all null."""
    row_id = F.col("id")
    return spark.range(ROW_COUNT, numPartitions=3).select(
        "id",
        F.when(row_id % 2 == 0, 0).otherwise(row_id % 101).alias("key"),
        (row_id / 7).cast("int").alias("time"),
        F.when((row_id % 3000 < 900) & (row_id % 5 > 0), F.hash("id") % 1000).alias(
            "value"
        ),
    )


def get_max_key_fraction(df, *columns) -> float:
    return df.groupBy(*columns).count().agg(F.max("count") / F.sum("count")).first()[0]


def test_scans_match_window_functions_and_split_hot_key(skewed, as_if_huge):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    scanned = ordered.prepare_ordered_rows(skewed, ["key"], ["time", "id"]).scan(
        latest=ordered.last_non_null(value),
        previous=ordered.previous_non_null(value),
        following=ordered.next_value(F.col("id")),
        counted=ordered.running_count(value),
        highest=ordered.running_max(value),
    )
    expected_df = skewed.withColumns(
        {
            "latest": F.last(value, True).over(window),
            "previous": F.last(value, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "following": F.lead("id").over(window),
            "counted": F.count(value).over(window),
            "highest": F.max(value).over(window),
        }
    )
    assert_same_rows(scanned.rows.select(*expected_df.columns), expected_df)
    assert get_max_key_fraction(scanned.rows, "key", ordered.SLICE_COLUMN) < 0.12


def test_plan_stays_small_with_thousands_of_slices(
    spark, as_if_huge, configure, capsys
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    ordered_rows = ordered.prepare_ordered_rows(
        spark.range(150_000).withColumn("key", F.lit(0)), ["key"], ["id"]
    )
    configure({"spark.sql.shuffle.partitions": "4"})
    scanned_df = (
        ordered_rows.scan(before=ordered.previous_non_null(F.col("id")))
        .scan(counted=ordered.running_count(F.col("before")))
        .rows
    )
    scanned_df.explain()
    assert len(capsys.readouterr().out) < 50_000
    max_slice_id, mismatch_count = scanned_df.agg(
        F.max(ordered.SLICE_COLUMN), F.count_if(F.col("counted") != F.col("id"))
    ).first()
    assert max_slice_id > 4000 and mismatch_count == 0


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_as_of_join_matches_brute_force_search(
    skewed, as_if_huge, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_SETTING: broadcast_bytes})
    changes = (
        skewed.where("id % 11 = 0")
        .groupBy("key", F.col("time").alias("since"))
        .agg(F.max("value").alias("set"))
    )
    history = [tuple(change) for change in changes.orderBy("since").collect()]
    joined_rows = as_of_join(
        skewed.union(skewed), changes, ["key"], "time", "since"
    ).collect()
    assert len(joined_rows) == 2 * ROW_COUNT
    for _, key, time, _, *actual in joined_rows:
        candidates = [
            [since, value]
            for change_key, since, value in history
            if change_key == key and since <= time
        ]
        assert actual == (candidates[-1] if candidates else [None, None])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_salts_hot_keys_and_matches_unsalted_join(
    spark, skewed, as_if_huge, configure, how
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    lookup_df = spark.range(120).select(
        (F.col("id") % 60).alias("key"), F.col("id").alias("extra")
    )
    df = skewed.withColumn("key", F.nullif("key", F.lit(7)))
    joined_df = Lookup(lookup_df, ["key"]).join(df, how)
    assert_same_rows(
        joined_df, df.join(lookup_df, "key", how).select(*joined_df.columns)
    )
    assert (
        get_max_key_fraction(
            joined_df.select(F.spark_partition_id().alias("task")), "task"
        )
        < 0.25
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    configure({BROADCAST_BYTES_SETTING: "10000"})
    assert Lookup(spark.range(10).withColumn("text", F.lit("x")), ["id"]).is_small
    assert not Lookup(
        spark.range(10).withColumn("text", F.lit("x" * 1000)), ["id"]
    ).is_small
    assert not Lookup(spark.range(1000), ["id"]).is_small


def flood_fill(tiles: set[tuple[int, int]]) -> dict:
    roots = {}
    for root in sorted(tiles):
        frontier = [root]
        while frontier:
            y, x = tile = frontier.pop()
            if tile in tiles and tile not in roots:
                roots[tile] = root
                frontier += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return roots


@pytest.mark.parametrize("shape", ["scattered", "serpentine"])
def test_connected_components_match_flood_fill(spark, shape):
    size, rng = 60, random.Random(3)
    grid = [(y, x) for y in range(size) for x in range(size)]
    if shape == "scattered":
        tiles = {tile for tile in grid if rng.random() < 0.36}
    else:
        tiles = {
            (y, x)
            for y, x in grid
            if y % 2 == 0 or x == (0 if y % 4 == 3 else size - 1)
        }
    components = connected_tiles(
        spark.createDataFrame(sorted(tiles), "y int, x int"),
        size,
        first_block=4,
        growth=4,
    )
    assert {
        (row.y, row.x): (row.root_y, row.root_x) for row in components.collect()
    } == flood_fill(tiles)


def test_merged_moments_are_numerically_stable_for_nearly_equal_values(skewed):
    df = skewed.withColumn("value", 1e6 + F.col("value") / 1e3)
    merged_df = (
        df.groupBy("key")
        .agg(moments.of("value").alias("part"))
        .agg(moments.merge(F.col("part")).alias("all"))
    )
    result = merged_df.select(
        moments.mean(F.col("all")), moments.stddev(F.col("all"))
    ).first()
    assert tuple(result) == pytest.approx(
        tuple(df.agg(F.avg("value"), F.stddev("value")).first()), rel=1e-7
    )
