"""Profile the JSON fields and types in the raw feeds to detect drift from the jobs' fixed schemas."""

import functools
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.storage.notifications import (
    SUBSCRIPTION_TYPE,
    decode_notifications,
)
from eventlake.session import materialize
from eventlake.sources.tables import read_table

# Maps each table with JSON bodies to the timestamp column used as ``seen_at``.
FEEDS = {
    "fleet_messages": "landed_at",
    "enriched_messages": "landed_at",
    "storage_notifications": "received_at",
    "cloud_events": "event_time",
}

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
_FIELDS = pa.list_(pa.struct([("field_path", pa.string()), ("json_type", pa.string())]))
_COUNTS_SCHEMA = (
    "feed string, fields array<struct<field_path: string, json_type: string>>, "
    "count bigint, first timestamp, last timestamp"
)


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is no standard JSON")


def _new_decoder() -> json.JSONDecoder:
    """Create a strict JSON decoder. It can't be pickled, so each task creates its own."""
    return json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)


def _parse_object(payload: bytes | None, decoder: json.JSONDecoder) -> dict | None:
    """Parse the payload, returning ``None`` unless it is exactly one standard UTF-8 JSON object."""
    try:
        root = decoder.decode((payload or b"").decode())
    except (ValueError, RecursionError):
        return None
    return root if isinstance(root, dict) else None


def payload_fields(
    payload: bytes | None, decoder: json.JSONDecoder | None = None
) -> list[tuple[str, str]]:
    """Return the distinct (path, type) pairs in a JSON object, or ``[('$', 'invalid')]`` for any other payload.

    Spark's JSON functions either need the depth in advance or reject duplicate keys. Here, a duplicate key
    takes its last value.
    """
    root = _parse_object(payload, decoder or _new_decoder())
    if root is None:
        return [("$", "invalid")]
    fields, stack = set(), [("$", root)]
    while stack:
        path, value = stack.pop()
        fields.add((path, _TYPE_NAMES.get(type(value), "null")))
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    # Keys may contain unpaired surrogates, which can't be encoded as UTF-8.
    return sorted(
        {
            (path.encode(errors="replace").decode(), json_type)
            for path, json_type in fields
        }
    )


def _schema_signature(payload: bytes | None, decoder: json.JSONDecoder) -> tuple:
    """Return a breadth-first signature of the payload's keys and types, or an empty tuple if it is invalid.

    Payloads with the same signature have the same ``payload_fields``, which costs several times more to compute.
    """
    root = _parse_object(payload, decoder)
    signature = []
    containers = [] if root is None else [root]
    for container in containers:
        if isinstance(container, dict):
            types = tuple(map(type, container.values()))
            signature.append((tuple(container), types))
            if dict in types or list in types:
                containers += [
                    member
                    for member in container.values()
                    if isinstance(member, (dict, list))
                ]
        else:
            nested = [
                element for element in container if isinstance(element, (dict, list))
            ]
            signature.append((frozenset(map(type, container)), len(nested)))
            containers += nested
    return tuple(signature)


def count_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch by ``feed`` and schema into ``fields``, ``count`` and ``first``/``last`` timestamps.

    No state is kept between batches, so memory is bounded by the batch size even with high-cardinality keys.
    """
    decoder = _new_decoder()
    for batch in batches:
        payloads, first_index_by_signature = (
            batch["payload"].to_numpy(zero_copy_only=False),
            {},
        )
        example_indices = [
            first_index_by_signature.setdefault(
                _schema_signature(payload, decoder), index
            )
            for index, payload in enumerate(payloads)
        ]
        table = pa.table(
            {
                "feed": batch["feed"],
                "example": pa.array(example_indices, pa.int64()),
                "at": batch["seen_at"],
            }
        )
        groups = table.group_by(["feed", "example"], use_threads=False)
        counts = groups.aggregate([([], "count_all"), ("at", "min"), ("at", "max")])
        fields = pa.array(
            [
                payload_fields(payloads[index], decoder)
                for index in counts["example"].to_pylist()
            ],
            _FIELDS,
        )
        columns = [
            counts["feed"],
            fields,
            counts["count_all"],
            counts["at_min"],
            counts["at_max"],
        ]
        yield from pa.table(
            columns, names=["feed", "fields", "count", "first", "last"]
        ).to_batches()


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Count payloads by feed, field path and type, with their first and last seen timestamps.

    The input needs ``feed``, ``payload`` and ``seen_at`` columns. Most payloads in a feed have the same fields,
    so they are pre-aggregated by field set before the fields are exploded.
    """
    partial_counts = payloads.select("feed", "payload", "seen_at").mapInArrow(
        count_layouts, _COUNTS_SCHEMA
    )
    by_schema = partial_counts.groupBy("feed", "fields")
    by_schema = by_schema.agg(
        F.sum("count").alias("count"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    by_field = by_schema.select(
        "feed", "count", "first", "last", F.inline("fields")
    ).groupBy("feed", "field_path", "json_type")
    seen_at_aggs = F.min("first").alias("first_seen_at"), F.max("last").alias(
        "last_seen_at"
    )
    field_stats = materialize(
        by_field.agg(F.sum("count").alias("payloads"), *seen_at_aggs)
    )
    # Every payload has exactly one root, so summing the root counts gives one total per feed.
    feed_totals = (
        field_stats.where(F.col("field_path") == "$")
        .groupBy("feed")
        .agg(F.sum("payloads").alias("total"))
    )
    share = (F.col("payloads") / F.col("total")).alias("payload_share")
    return field_stats.join(feed_totals, "feed").select(
        *field_stats.columns[:4], share, *field_stats.columns[4:]
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and date range of each JSON field and type in the raw feeds and storage Messages."""

    def select_payloads(
        feed_name: str, df: DataFrame, payload_column: str, time_column: str
    ) -> DataFrame:
        return df.select(
            F.lit(feed_name), F.col(payload_column).cast("binary"), time_column
        ).toDF("feed", "payload", "seen_at")

    feeds = [
        select_payloads(table, read_table(spark, data_dir, table), "body", time_column)
        for table, time_column in FEEDS.items()
    ]
    envelopes = decode_notifications(
        read_table(spark, data_dir, "storage_notifications")
    )
    with_message = envelopes.where(F.col("envelope_type") != SUBSCRIPTION_TYPE).where(
        "has_message"
    )
    feeds.append(
        select_payloads("storage_message", with_message, "message", "received_at")
    )
    return profile_fields(functools.reduce(DataFrame.union, feeds))
