"""Driver assignment history per car. A null ``driver_id`` means that the car was returned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.as_of import as_of_join
from eventlake.operators.ordered import (
    next_value,
    prepare_ordered_rows,
    previous_non_null,
)
from eventlake.operators.skew import Sampler

ASSIGNMENT_COLUMNS = ("car_id", "assigned_at", "assignment_id", "driver_id")


def deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Keep the assignment with the highest ``assignment_id`` for each car and timestamp."""
    return assignments.groupBy("car_id", "assigned_at").agg(
        F.max("assignment_id").alias("assignment_id"),
        F.max_by("driver_id", "assignment_id").alias("driver_id"),
    )


def enrich_driver(
    readings: DataFrame, assignments: DataFrame, sampler: Sampler | None = None
) -> DataFrame:
    """Add the ``assignment_id`` and ``driver_id`` as of each reading's enqueue time, or nulls if unmatched."""
    return as_of_join(
        readings,
        deduplicate_assignments(assignments),
        ["car_id"],
        "enqueued_at",
        "assigned_at",
        sampler,
    )


def mark_periods(assignments: DataFrame) -> DataFrame:
    """Deduplicate assignments and mark each driver change with ``starts_period`` and that period's ``valid_to``.

    Assignments that leave the driver unchanged are kept, because a backdated entry can turn them into changes.
    """
    entries = prepare_ordered_rows(
        deduplicate_assignments(assignments), ["car_id"], ["assigned_at"]
    )
    entries = entries.scan(before=previous_non_null(F.struct("driver_id"))).settled()
    is_change = F.col("before").isNull() | ~F.col("before.driver_id").eqNullSafe(
        F.col("driver_id")
    )
    changes = (
        entries.where(is_change).scan(valid_to=next_value(F.col("assigned_at"))).rows
    )
    unchanged = entries.where(~is_change).rows
    return changes.select(
        *ASSIGNMENT_COLUMNS, F.lit(True).alias("starts_period"), "valid_to"
    ).unionByName(
        unchanged.select(*ASSIGNMENT_COLUMNS, F.lit(False).alias("starts_period")),
        allowMissingColumns=True,
    )


def driver_periods(marked_assignments: DataFrame) -> DataFrame:
    """Return contiguous validity periods (SCD Type 2) from the output of ``mark_periods``."""
    return marked_assignments.where("starts_period").select(
        "car_id",
        F.col("assigned_at").alias("valid_from"),
        "valid_to",
        "driver_id",
        F.col("valid_to").isNull().alias("is_current"),
    )
