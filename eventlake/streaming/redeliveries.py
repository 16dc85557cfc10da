"""Skew-tolerant deduplication of redelivered messages in a stream."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import DAY

# TTL for telemetry message ids in the deduplication state. A duplicate arriving after that is treated as new.
REDELIVERY_SECONDS = 2 * DAY


def drop_redeliveries(
    stream: DataFrame, keys: Sequence[str], remember_seconds: int | None = None
) -> DataFrame:
    """Deduplicate on ``keys``, emitting the first row immediately. State is evicted if a key column has a watermark.

    With ``remember_seconds``, keys instead expire that long after they are first seen. Expiry is based on
    processing time, so a first delivery is never dropped as late, regardless of any row's event time.

    Streaming ``dropDuplicates`` has no partial aggregation, so a producer stuck in a retry loop would send all its
    duplicates to one task. Each Arrow batch is therefore deduplicated before the shuffle, sending only keys to Python.
    """
    is_first_udf = F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    locally_deduped = stream.where(is_first_udf(F.struct(*keys)))
    if remember_seconds is None:
        return locally_deduped.dropDuplicates(list(keys))
    watermarked = locally_deduped.withColumn(
        "_seen_at", F.current_timestamp()
    ).withWatermark("_seen_at", f"{remember_seconds} seconds")
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("_seen_at")


def _is_first_in_batch(keys: pa.Array) -> pa.Array:
    table = pa.Table.from_struct_array(keys)
    indexed = table.append_column("_row", pa.array(np.arange(len(keys))))
    first_rows = indexed.group_by(table.column_names, use_threads=False).aggregate(
        [("_row", "min")]
    )
    is_first = np.zeros(len(keys), bool)
    is_first[first_rows["_row_min"].to_numpy()] = True
    return pa.array(is_first)
