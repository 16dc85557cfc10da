"""Sampling to detect hot keys, which have too many rows for one task.

A *slice* is the target share of a table's rows for one task. Sampling a fixed number of rows per slice
shows which keys span several slices. The sample only affects partitioning, never the results.
"""

import functools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlake.session import materialize

MIN_SLICE_ROWS_SETTING = "spark.eventlake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 4

# Lazily supplies a ``sample_slices`` sample, so an operator doesn't have to materialize its input to sample it.
Sampler = Callable[[], DataFrame | None]


def sample_slices(df: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice of a materialized ``df``; ``None`` if it fits in one slice.

    There are at most four slices per shuffle partition, so the size of the sample, and of anything
    derived from it, is bounded by the cluster configuration regardless of data volume.
    """
    conf = df.sparkSession.conf
    row_count = df.count()
    max_slices = _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    rows_per_slice = max(
        min_slice_rows, SAMPLES_PER_SLICE, math.ceil(row_count / max_slices)
    )
    return (
        df.sample(fraction=SAMPLES_PER_SLICE / rows_per_slice, seed=0)
        if row_count > rows_per_slice
        else None
    )


def make_source_sampler(
    source_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> Sampler:
    """Return a memoized sampler that samples ``source_df`` and applies the row-wise ``transform`` to the sample."""

    @functools.cache
    def get_sample() -> DataFrame | None:
        sample = sample_slices(source_df)
        return None if sample is None else materialize(transform(sample))

    return get_sample
