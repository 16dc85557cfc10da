"""Derive the current state and history of stored objects from duplicated, out-of-order notifications.

An object's changes are ordered only by the sequencer. It is a hexadecimal number wider than 64 bits, so it
is compared by length (after stripping leading zeros) and then lexicographically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.columns import compute_once
from eventlake.operators.ordered import OrderedRows, prepare_ordered_rows
from eventlake.operators.storage.notifications import (
    extract_object_changes,
    decode_requests,
)

OBJECT_KEY_COLUMNS = ("bucket", "object_key")
# The change that maximizes this key is the object's current state: highest sequencer, then earliest delivery.
PRECEDENCE = ("length(sequencer)", "sequencer", "~request_id", "~record_index")

_ARRIVAL_ORDER = ("request_id", "record_index")
_DETAIL_COLUMNS = ("is_creation", "event_time", "size_bytes", "etag", "principal_id")


def validate_records(decoded_requests: DataFrame) -> DataFrame:
    """Flag every record with ``is_creation`` and ``is_complete``, and strip leading zeros from the sequencer.

    A record is complete if it is a creation or removal with a bucket, a key, and a valid time and sequencer.
    """
    required_columns = ["event_name", "event_time", *OBJECT_KEY_COLUMNS, "sequencer"]
    records = compute_once(
        extract_object_changes(decoded_requests, "all"),
        "_checked",
        F.struct(*required_columns),
    )
    records = records.select(
        *_ARRIVAL_ORDER, "_checked.*", "size_bytes", "etag", "principal_id"
    )
    is_creation = F.col("event_name").startswith("ObjectCreated:")
    is_complete = (
        (is_creation | F.col("event_name").startswith("ObjectRemoved:"))
        & (F.col("bucket") != "")
        & (F.col("object_key") != "")
        & F.col("event_time").isNotNull()
        & F.col("sequencer").rlike(r"\A[0-9A-F]+\z")
    )
    sequencer = F.regexp_replace("sequencer", r"\A0+(?=.)", "")
    return records.withColumns(
        {"is_creation": is_creation, "is_complete": is_complete, "sequencer": sequencer}
    )


def complete_records(requests: DataFrame) -> DataFrame:
    """Return all complete records from each request, including redeliveries."""
    return (
        validate_records(decode_requests(requests))
        .where("is_complete")
        .drop("is_complete")
    )


def object_url(base_url: str) -> Column:
    """Build the download URL for a record's object, using the key exactly as received."""
    return F.concat(F.lit(base_url), "bucket", F.lit("/"), "object_key")


def uploads(records: DataFrame, base_url: str) -> DataFrame:
    """Return the ``url`` and ``uploaded_at`` of each creation event."""
    url = object_url(base_url)
    return records.where("is_creation").select(
        url.alias("url"), F.col("event_time").alias("uploaded_at")
    )


def get_latest_changes(records: DataFrame) -> DataFrame:
    """Return the first delivery of each object's highest-sequencer change, keeping removals as tombstones.

    This is a single max aggregation, so it can be applied incrementally to its own output plus new records.
    """
    latest_change = F.max_by(
        F.struct("sequencer", *_ARRIVAL_ORDER, *_DETAIL_COLUMNS),
        F.struct(*map(F.expr, PRECEDENCE)),
    )
    return (
        records.groupBy(*OBJECT_KEY_COLUMNS)
        .agg(latest_change.alias("change"))
        .select(*OBJECT_KEY_COLUMNS, "change.*")
    )


def filter_live_objects(latest_changes: DataFrame) -> DataFrame:
    """Return the objects that still exist, given the output of ``get_latest_changes``."""
    return latest_changes.where("is_creation").select(
        *OBJECT_KEY_COLUMNS,
        "size_bytes",
        "etag",
        F.col("event_time").alias("modified_at"),
        "sequencer"
    )


def build_object_timelines(records: DataFrame) -> OrderedRows:
    """Deduplicate each object's changes, keeping the first delivery, and order them by sequencer."""
    first_delivery = F.min_by(F.struct(*_DETAIL_COLUMNS), F.struct(*_ARRIVAL_ORDER))
    changes = records.groupBy(*OBJECT_KEY_COLUMNS, "sequencer").agg(
        first_delivery.alias("change")
    )
    flattened = changes.select(
        *OBJECT_KEY_COLUMNS,
        F.length("sequencer").alias("digits"),
        "sequencer",
        "change.*"
    )
    return prepare_ordered_rows(flattened, OBJECT_KEY_COLUMNS, ["digits", "sequencer"])
