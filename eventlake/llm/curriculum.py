"""Mix data sources to target weights according to a curriculum schedule.

Every source has a weight schedule over training time, which runs from 0 to 1. The schedule's integral is the
source's overall weight, and its running integral is the cumulative demand for the source's words. A source's
documents are put in a seeded random order, and each is scheduled at the time when demand reaches its midpoint.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.frames import (
    PassthroughColumns,
    broadcast_if_small,
    checkpoint_and_cleanup,
    get_shuffle_partitions,
    with_duplicate_index,
)
from eventlake.llm.text import let, words
from eventlake.operators.ordered import prepare_ordered_rows, running_sum

# Maps a source's name and rank (zero-based, by code point, nulls last) to its weights at evenly spaced times.
Schedule = Callable[[Column, Column], Column]

_OUTPUT_COLUMNS = ("size", "source_size", "target", "taken", "positions")
# Up to this many identical rows share a draw (random sort key). Larger groups are salted to avoid a skewed bucket.
_COPIES_PER_DRAW = 1000


def _schedule_knots(weights: Sequence[float]) -> Column:
    if not weights or min(weights) < 0:
        raise ValueError(
            "A schedule needs at least one weight, and none may be negative."
        )
    return F.lit(
        [float(weight) for weight in weights] * (2 if len(weights) == 1 else 1)
    )


def schedule_by_name(
    weights: Mapping[str | None, Sequence[float]], others: Sequence[float] = (0,)
) -> Schedule:
    """Assign piecewise linear schedules by source name: ``(3, 1)`` falls from 3 to 1 and ``(2,)`` stays at 2."""
    return lambda name, rank: F.coalesce(
        *(
            F.when(name.eqNullSafe(source), _schedule_knots(source_weights))
            for source, source_weights in weights.items()
        ),
        _schedule_knots(others),
    )


def schedule_by_rank(cycle: Sequence[Sequence[float]]) -> Schedule:
    """Assign the schedules in ``cycle`` round-robin to the sources, ordered by name."""
    return lambda name, rank: F.get(
        F.array(*map(_schedule_knots, cycle)), (rank % len(cycle)).cast("int")
    )


def mix_sources(
    docs: DataFrame,
    schedule: Schedule,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how often and when each document is sampled during training.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed. Documents are never split, so a
    source misses its target by at most half of one document.

    Returns every row with ``size`` (word count), ``source_size``, ``target``, ``taken`` (sampled words, including
    repeats) and ``positions`` (one training time per repeat). These replace input columns of the same names. A
    null source is treated as a separate source. A null or blank text has size 0 and is never sampled. Duplicate
    rows and null ids are sampled normally. The result doesn't depend on partitioning, and empty input gives
    empty output.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget can't be negative, and max_epochs must be at least 1."
        )
    passthrough = PassthroughColumns(docs, _OUTPUT_COLUMNS)
    source_name = F.col(source_col).cast("string")
    # Bucket each source by the leading bits of the draw (the "stretch" column), so no task scans a whole source.
    bucket_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    keyed_docs = docs.select(
        *passthrough.hidden,
        F.coalesce(F.concat(F.lit("+"), source_name), F.lit("~")).alias("source"),
        F.size(words(text_col)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"),
    )
    bucketed_docs = _salt_duplicate_draws(keyed_docs).withColumn(
        "stretch", F.shiftright("draw", 64 - bucket_bits)
    )

    bucket_sizes = checkpoint_and_cleanup(
        bucketed_docs.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    )
    bucket_offsets = bucket_sizes.select(
        "source", "stretch", _preceding_word_count(["source"], "stretch").alias("start")
    )
    bucket_targets = bucket_offsets.join(
        _compute_source_targets(bucket_sizes, schedule, budget, max_epochs), "source"
    )
    positioned_docs = bucketed_docs.join(
        broadcast_if_small(bucket_targets), ["source", "stretch"]
    ).withColumn(
        "middle",
        F.col("start")
        + _preceding_word_count(["source", "stretch"], "draw")
        + F.col("size") / 2,
    )

    midpoints = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_midpoints,
        lambda midpoint: _invert_cumulative_demand(midpoint / F.col("target")),
    )
    return positioned_docs.withColumns(
        {"taken": F.size(sampled_midpoints) * F.col("size"), "positions": positions}
    ).select(*passthrough.restored, *_OUTPUT_COLUMNS)


def build_training_order(mixed_docs: DataFrame) -> DataFrame:
    """Return one row per document repeat, with its ``epoch`` and ``position``, range-sorted by position."""
    repeats = mixed_docs.drop("epoch", "position").select(
        "*", F.posexplode("positions").alias("epoch", "position")
    )
    return repeats.drop("positions").orderBy("position")


def _salt_duplicate_draws(keyed_docs: DataFrame) -> DataFrame:
    hot_keys = checkpoint_and_cleanup(
        keyed_docs.groupBy("source", "draw")
        .count()
        .where(F.col("count") > _COPIES_PER_DRAW)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return keyed_docs
    salted_draw = F.when(F.col("copy") > 0, F.xxhash64("draw", "copy")).otherwise(
        F.col("draw")
    )
    return (
        with_duplicate_index(keyed_docs, hot_keys)
        .withColumn("draw", salted_draw)
        .drop("copy")
    )


def _preceding_word_count(partition_cols: Sequence[str], order_col: str) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("size").over(preceding_window))


def _with_source_running_sums(
    sources: DataFrame, order_cols: Sequence[str], **values: Column
) -> DataFrame:
    """Add running sums across all sources. There may be as many sources as documents."""
    ordered = prepare_ordered_rows(
        sources.withColumn("corpus", F.lit(0)), ["corpus"], order_cols
    )
    sums = {name: running_sum(value) for name, value in values.items()}
    return ordered.scan(**sums).rows.select(*sources.columns, *values)


def _compute_source_targets(
    bucket_sizes: DataFrame, schedule: Schedule, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, target, schedule ``knots`` and cumulative ``areas`` at those knots."""
    source_sizes = bucket_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source, knots, weight, cap = map(F.col, ("source", "knots", "weight", "cap"))
    source_name = F.when(source != "~", F.substr(source, F.lit(2)))

    def integrate_to_knot(knot: Column, i: Column) -> Column:
        height_sum = F.aggregate(
            F.slice(knots, 1, i + 1), F.lit(0.0), lambda acc, height: acc + height
        )
        return (height_sum - (knots[0] + knot) / 2) / (F.size(knots) - 1)

    sources = (
        _with_source_running_sums(source_sizes, ["source"], rank=F.lit(1))
        .withColumn("knots", schedule(source_name, F.col("rank") - 1))
        .withColumn("areas", F.transform(knots, integrate_to_knot))
        .withColumn("weight", F.element_at("areas", -1))
        .withColumn(
            "cap", F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
        )
        .withColumn("full_at", F.zeroifnull(F.try_divide(cap, weight)))
    )
    # Water-filling algorithm: sources reach their caps in order of cap / weight. Each possible number of capped
    # sources gives a candidate level for the others, and the true level is the maximum candidate.
    sources = _with_source_running_sums(
        sources.withColumn("room", -F.col("full_at")),
        ["room", "source"],
        caps=cap,
        weights=weight,
    )
    total_words, total_cap = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum(cap))
    ).first()
    candidate_level = F.try_divide(
        float(budget * total_words) - (total_cap - F.col("caps")), "weights"
    )
    level = sources.agg(F.zeroifnull(F.max(candidate_level))).first()[0]
    return sources.select(
        "source",
        "source_size",
        "knots",
        "areas",
        F.least(level * weight, cap).alias("target"),
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Solve a quadratic between two knots for the time when cumulative demand reaches ``fraction`` of the target."""
    knots, areas = F.col("knots"), F.col("areas")
    num_segments = F.size(knots) - 1
    target_area = fraction * F.element_at(areas, -1)

    def solve_segment(segment: Column) -> Column:
        left = knots[segment]
        right = knots[segment + 1]
        remaining_area = (target_area - areas[segment]) * num_segments
        weight_at_root = F.sqrt(
            F.greatest(left * left + 2 * (right - left) * remaining_area, F.lit(0.0))
        )
        return (
            segment
            + F.zeroifnull(F.try_divide(2 * remaining_area, left + weight_at_root))
        ) / num_segments

    return let(
        F.least(F.size(F.filter(areas, lambda area: area <= target_area)), num_segments)
        - 1,
        solve_segment,
    )
