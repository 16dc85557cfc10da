"""Element-wise sums of small NumPy arrays over a DataFrame, used for model fitting."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a float64 matrix."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def sum_over_batches(
    df: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of a fixed-size ``statistic`` over all Arrow batches; empty for empty input.

    Each task computes a partial sum over its partition, and Spark aggregates the partial sums.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(statistic(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"position": np.arange(total.size), "value": total.ravel()}
            )

    totals = (
        df.mapInArrow(sum_partition, "position bigint, value double")
        .groupBy("position")
        .agg(F.sum("value"))
    )
    return np.array([value for _, value in sorted(totals.collect())])
