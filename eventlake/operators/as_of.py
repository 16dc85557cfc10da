"""As-of join: match each event to the change in effect at its time, without building all event-change pairs."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.columns import compute_once, row_salt, search_sorted
from eventlake.operators.lookup import estimate_table_size
from eventlake.operators.ordered import (
    SLICE_COLUMN,
    SliceBoundaries,
    prepare_ordered_rows,
    running_max,
)
from eventlake.operators.skew import Sampler, sample_slices
from eventlake.session import materialize, materialize_if_needed


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    event_time: str,
    change_time: str,
    sampler: Sampler | None = None,
) -> DataFrame:
    """Left join each event to the latest change for its key at or before the event time.

    ``changes`` must have at most one row per key and time. If it is small enough to broadcast, the events
    aren't shuffled. Otherwise both sides are unioned and sorted by time, with hot keys split into slices.
    Hot keys are detected with ``sampler`` if given, or else by materializing and sampling the events.
    """
    value_columns = [column for column in changes.columns if column not in keys]
    changes = materialize(changes)
    size = estimate_table_size(changes)
    timed_changes = changes.select(
        *keys,
        F.col(change_time).alias("_time"),
        F.struct(*value_columns).alias("_change")
    )
    if size.is_small:
        joined = _join_by_binary_search(
            events.withColumn("_time", F.col(event_time)),
            timed_changes,
            keys,
            size.rows,
        )
    else:
        joined = _join_by_timeline_scan(
            events, event_time, timed_changes, keys, sampler
        )
    return joined.select(*events.columns, "_current.*")


def resolve_by_arrival_time(
    entries: DataFrame,
    keys: Sequence[str],
    valid_time: str,
    arrival_time: str,
    *value_columns: str
) -> DataFrame:
    """Replay a change log as a live consumer saw it: per key, ``known`` is the entry in effect from ``known_from``.

    An entry takes effect once it is valid and has arrived. A late-arriving entry never replaces a newer one.
    Ties on ``valid_time`` are broken by the first of ``value_columns``.
    """
    arrivals = entries.groupBy(
        *keys, F.greatest(valid_time, arrival_time).alias("known_from")
    ).agg(F.max(F.struct(valid_time, *value_columns)).alias("entry"))
    timelines = prepare_ordered_rows(arrivals, keys, ["known_from"]).scan(
        known=running_max(F.col("entry"))
    )
    return timelines.rows.select(*keys, "known_from", "known")


def _join_by_binary_search(
    events: DataFrame, changes: DataFrame, keys: Sequence[str], change_count: int
) -> DataFrame:
    histories = changes.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_time", "_change"))).alias("_history")
    )
    with_history = events.join(
        F.broadcast(histories.withColumn("_times", F.col("_history._time"))),
        list(keys),
        "left",
    )
    with_index = search_sorted(
        with_history, "_passed", F.col("_times"), F.col("_time"), change_count
    )
    # As a plain column, the array lookup can be deferred until after a Python UDF, which buffers a full history per row.
    return compute_once(
        with_index, "_current", F.get("_history", F.col("_passed") - 1)["_change"]
    )


def _join_by_timeline_scan(
    events: DataFrame,
    event_time: str,
    changes: DataFrame,
    keys: Sequence[str],
    sampler: Sampler | None,
) -> DataFrame:
    """Join with a single shuffle and sort of the events. Each slice's initial state is derived from the changes alone."""

    def with_sort_keys(df: DataFrame) -> DataFrame:
        return df.withColumns({"_time": F.col(event_time), "_turn": row_salt(df)})

    # A change sorts before events with the same timestamp.
    changes = changes.withColumn("_turn", F.lit(-1).cast("bigint"))
    order_by = ["_time", "_turn"]
    events = events if sampler else materialize_if_needed(events)
    sampled_events = sampler() if sampler else sample_slices(events)
    samples = [
        None if sampled_events is None else with_sort_keys(sampled_events),
        sample_slices(changes),
    ]
    samples = [
        sample.select(*keys, *order_by) for sample in samples if sample is not None
    ]
    boundaries = SliceBoundaries(
        functools.reduce(DataFrame.union, samples) if samples else None, keys, order_by
    )

    changes = boundaries.label(changes)
    if boundaries.most:
        last_changes = changes.dropna(subset=SLICE_COLUMN).groupBy(*keys, SLICE_COLUMN)
        last_changes = last_changes.agg(F.max_by("_change", "_time").alias("_change"))
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        initial_states = boundaries.slices().join(
            last_changes, [*keys, SLICE_COLUMN], "left"
        )
        # Initial state rows have a null time, so they sort first in their slice.
        initial_states = initial_states.withColumn(
            "_change", F.last("_change", ignorenulls=True).over(preceding_window)
        )
        changes = changes.unionByName(initial_states, allowMissingColumns=True)
    timeline = boundaries.label(with_sort_keys(events)).unionByName(
        changes, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return timeline.withColumn(
        "_current", F.last("_change", ignorenulls=True).over(running_window)
    ).where(F.col("_turn") >= 0)
