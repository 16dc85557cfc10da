"""Split a table into daily loads."""

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import start_of_day, is_on_day, utc_date

_MIN_ROWS_PER_TASK = 2_000


class Load(NamedTuple):
    """All rows received so far for one day. Input is append-only, so ``id`` changes exactly when rows are added."""

    day: datetime.date | None
    rows: DataFrame
    id: str


def split_by_day(df: DataFrame, time_column: str) -> list[Load]:
    """Return one load per UTC day in date order. Rows with a null timestamp come last, under day ``None``.

    The date filter is pushed down to the scan, so each load skips other days' files. A day is repartitioned
    if it spans so few input partitions that half of the cores would be idle.
    """
    partition_counts = df.groupBy(
        utc_date(time_column).alias("day"), F.spark_partition_id()
    ).count()
    daily_counts = (
        partition_counts.groupBy("day").agg(F.sum("count"), F.max("count")).collect()
    )
    loads = []
    for day, row_count, max_partition_rows in sorted(
        daily_counts, key=lambda row: row.day or datetime.date.max
    ):
        day_df = df.where(is_on_day(time_column, day))
        num_partitions = min(
            df.sparkSession.sparkContext.defaultParallelism,
            row_count // _MIN_ROWS_PER_TASK,
        )
        balanced_df = (
            day_df.repartition(num_partitions)
            if num_partitions >= 2 * row_count / max_partition_rows
            else day_df
        )
        loads.append(Load(day, balanced_df, f"{day}-rows-{row_count}"))
    return loads


def plan_daily_loads(
    df: DataFrame, time_column: str, last_day: datetime.date | None = None
) -> list[Load]:
    """Plan the loads that update a target table. Empty input yields one empty load, so the table is still created.

    A day with new rows is reloaded in full under a new id, so each load must supersede that day's earlier output.
    Days after ``last_day`` are left for a later run.
    """
    if last_day:
        df = df.where(
            F.col(time_column) < start_of_day(last_day + datetime.timedelta(days=1))
        )
    return split_by_day(df, time_column) or [Load(None, df, "empty")]
