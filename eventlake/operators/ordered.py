"""Skew-tolerant window functions.

A standard window sends all rows of a key to one task, and one vehicle or object can account for a third of a table.
Here a hot key's rows are range-partitioned into slices. Each slice is evaluated independently, and a one-row
summary per slice carries the running values across slice boundaries. The result matches the standard window's.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventlake.operators.columns import search_sorted
from eventlake.operators.skew import SAMPLES_PER_SLICE, sample_slices
from eventlake.session import materialize, materialize_if_needed

# A row's slice index within its key, increasing with the sort order; null for keys that aren't split.
SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated slice by slice."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_value(
    value: Column, frame: Callable[[WindowSpec], WindowSpec]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        lambda window: F.last(value, ignorenulls=True).over(frame(window)),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    return _last_value(value, _cumulative_frame)


def previous_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value before the current row. Wrap a nullable value in a struct to emulate ``lag``."""
    return _last_value(value, _preceding_frame)


def next_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, like ``lead``. ``value`` must not be null."""
    return SlicedWindowFunction(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


def running_count(value: Column) -> SlicedWindowFunction:
    """Count the non-null values up to and including the current row."""
    return running_sum(value.isNotNull().cast("int"))


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum value up to and including the current row."""
    return SlicedWindowFunction(
        lambda window: F.max(value).over(_cumulative_frame(window)),
        lambda sort_key: F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        F.greatest,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys``, sorted by ``order`` and assigned to slices. See ``prepare_ordered_rows``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_keys: bool

    @property
    def slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def scan(self, **window_fns: SlicedWindowFunction) -> "OrderedRows":
        """Add one column per window function. Call ``settled`` between chained scans."""
        df = self.rows.withColumns(
            {
                name: fn.within_slice(self.slice_window)
                for name, fn in window_fns.items()
            }
        )
        if not self.has_hot_keys:
            return replace(self, rows=df)
        sort_key = F.struct(*self.order)
        summaries = (
            self.rows.where(F.col(SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(
                    fn.summarize_slice(sort_key).alias(name)
                    for name, fn in window_fns.items()
                )
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carry = F.struct(
            *(
                fn.across_slices(F.col(name), key_window).alias(name)
                for name, fn in window_fns.items()
            )
        )
        # Safe to broadcast: one row per slice of a hot key, so its size is bounded by the shuffle partition count.
        carry_df = F.broadcast(
            summaries.select(*self.keys, SLICE_COLUMN, carry.alias("_carried"))
        )
        df = df.join(carry_df, [*self.keys, SLICE_COLUMN], "left").withColumns(
            {
                name: fn.combine(F.col(name), F.col("_carried")[name])
                for name, fn in window_fns.items()
            }
        )
        return replace(self, rows=df.drop("_carried"))

    def where(self, condition: Column) -> "OrderedRows":
        return replace(self, rows=self.rows.where(condition))

    def settled(self) -> "OrderedRows":
        """Materialize the rows if there are hot keys, since the next scan then reads its input twice."""
        return replace(self, rows=materialize(self.rows)) if self.has_hot_keys else self


def prepare_ordered_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedRows:
    """Prepare ``df`` for per-key window scans. The ``keys`` and ``order_by`` columns must not be null.

    The DataFrame is materialized, so select only the columns that are needed. Rows that tie on ``order_by``
    stay in the same slice; end it with a unique tiebreaker column.
    """
    df = materialize_if_needed(df)
    boundaries = SliceBoundaries(sample_slices(df), keys, order_by)
    return OrderedRows(
        boundaries.label(df), keys, order_by, has_hot_keys=boundaries.most > 0
    )


class SliceBoundaries:
    """Sorted range boundaries that split each hot key into slices, estimated from a ``sample_slices`` sample.

    There are fewer boundaries than slices, so their number is bounded by the shuffle partition count.
    """

    def __init__(
        self, sample: DataFrame | None, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._keys = list(keys)
        self._order = order_by
        self.most = 0
        if sample is not None:
            ranked_df = sample.withColumn(
                "_number",
                F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
            )
            boundaries = ranked_df.where(
                F.col("_number") % SAMPLES_PER_SLICE == 0
            ).groupBy(*keys)
            self._table = materialize(
                boundaries.agg(
                    F.sort_array(F.collect_list(F.struct(*order_by))).alias("_cuts")
                )
            )
            self.most = self._table.agg(F.zeroifnull(F.max(F.size("_cuts")))).first()[0]

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index as ``SLICE_COLUMN``."""
        if not self.most:
            return df.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))
        joined_df = df.join(F.broadcast(self._table), self._keys, "left")
        return search_sorted(
            joined_df, SLICE_COLUMN, F.col("_cuts"), F.struct(*self._order), self.most
        ).drop("_cuts")

    def slices(self) -> DataFrame:
        """Return one row per hot key and ``SLICE_COLUMN`` value."""
        return self._table.select(
            *self._keys,
            F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias(SLICE_COLUMN)
        )
