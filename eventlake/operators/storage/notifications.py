"""Parse notification requests into rows. Each body is a JSON envelope with a JSON-encoded ``Message``."""

import functools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import json
from eventlake.functions.time import parse_iso_timestamp
from eventlake.operators.columns import compute_once

SUBSCRIPTION_TYPE = "SubscriptionConfirmation"
REJECTED_OUTCOMES = ("bad_envelope", "bad_message", "no_records")

# Maps envelope keys to column names. All envelope fields are strings.
ENVELOPE_FIELDS = {
    "Type": "envelope_type",
    "MessageId": "notification_id",
    "TopicArn": "topic_arn",
    "Subject": "subject",
    "Message": "message",
    "Timestamp": "sent_at",
    "SubscribeURL": "subscribe_url",
}

# Schema of one element of a Message's ``Records`` array.
RECORD_SCHEMA = {
    "eventVersion": "string",
    "eventSource": "string",
    "awsRegion": "string",
    "eventTime": "string",
    "eventName": "string",
    "userIdentity": {"principalId": "string"},
    "requestParameters": {"sourceIPAddress": "string"},
    "responseElements": "map",
    "s3": {
        "s3SchemaVersion": "string",
        "configurationId": "string",
        "bucket": {
            "name": "string",
            "ownerIdentity": {"principalId": "string"},
            "arn": "string",
        },
        "object": {
            "key": "string",
            "size": "integer",
            "eTag": "string",
            "versionId": "string",
            "sequencer": "string",
        },
    },
}


def _variant_schema(schema: dict | str) -> str:
    """Convert the schema to a Spark type that enforces the nesting but preserves each leaf's JSON type."""
    if isinstance(schema, dict):
        return f"struct<{', '.join(f'{key}: {_variant_schema(field_schema)}' for key, field_schema in schema.items())}>"
    return "map<string, variant>" if schema == "map" else "variant"


def _leaf_checks(value: Column, schema: dict | str) -> Iterator[Column]:
    if isinstance(schema, dict):
        for key, field_schema in schema.items():
            yield from _leaf_checks(value[key], field_schema)
    elif schema == "map":
        yield value.isNull() | F.forall(F.map_values(value), json.fits_string)
    else:
        yield (
            json.is_integer_or_null(value)
            if schema == "integer"
            else json.fits_string(value)
        )


# Cache expressions that span all leaf fields of a record, because building one takes many JVM calls.
@functools.cache
def _all_match_schema(records: str) -> Column:
    return F.forall(
        records, lambda record: F.least(*_leaf_checks(record, RECORD_SCHEMA))
    )


def decode_notifications(requests: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the envelope fields: ``''`` if missing, or all null if the envelope is malformed."""
    df = compute_once(
        requests, "_envelope", json.parse_object(F.col("body"), ENVELOPE_FIELDS)
    )
    envelope = F.col("_envelope")
    all_strings = F.least(*(json.fits_string(envelope[key]) for key in ENVELOPE_FIELDS))
    df = compute_once(df, "well_formed", envelope.isNotNull() & all_strings)
    fields = {
        name: F.when(F.col("well_formed"), json.text_or_empty(envelope[key]))
        for key, name in ENVELOPE_FIELDS.items()
    }
    fields["has_message"] = F.when(
        F.col("well_formed"), json.is_present(envelope["Message"])
    )
    return (
        df.withColumns(fields)
        .withColumn("sent_at", parse_iso_timestamp(F.col("sent_at")))
        .drop("_envelope")
    )


def decode_object_records(notifications: DataFrame) -> DataFrame:
    """Add each request's ``outcome`` and, if the outcome is ``'change'``, its parsed ``records``.

    The other outcomes are ``'bad_envelope'``, ``'subscription'``, ``'bad_message'`` and ``'no_records'``.
    Every envelope type except a subscription is treated as data, regardless of topic or event name.
    """
    parsed = json.parse_strict(
        F.col("message"), f"Records array<{_variant_schema(RECORD_SCHEMA)}>"
    )
    df = compute_once(
        notifications,
        "_parsed",
        F.when(F.col("envelope_type") != SUBSCRIPTION_TYPE, parsed),
    )
    records = F.col("_parsed.Records")
    outcome = (
        F.when(~F.col("well_formed"), "bad_envelope")
        .when(F.col("envelope_type") == SUBSCRIPTION_TYPE, "subscription")
        .when(
            F.col("_parsed").isNull() | ~_all_match_schema("_parsed.Records"),
            "bad_message",
        )
        .when(F.size(records) > 0, "change")
        .otherwise("no_records")
    )
    df = compute_once(df, "outcome", outcome)
    return df.withColumn("records", F.when(F.col("outcome") == "change", records)).drop(
        "_parsed"
    )


def decode_requests(requests: DataFrame) -> DataFrame:
    """Decode the envelope and its message, returning one row per request even if the body is invalid."""
    return decode_object_records(decode_notifications(requests))


@functools.cache
def _record_columns(record_column: str) -> dict[str, Column]:
    record = F.col(record_column)
    s3_object = record["s3"]["object"]
    return {
        "event_name": json.text_or_empty(record["eventName"]),
        "event_time": parse_iso_timestamp(json.text_or_empty(record["eventTime"])),
        "region_name": json.text_or_empty(record["awsRegion"]),
        "principal_id": json.text_or_empty(record["userIdentity"]["principalId"]),
        "source_ip": json.text_or_empty(record["requestParameters"]["sourceIPAddress"]),
        "bucket": json.text_or_empty(record["s3"]["bucket"]["name"]),
        "object_key": json.text_or_empty(s3_object["key"]),
        "size_bytes": F.zeroifnull(s3_object["size"].try_cast("bigint")),
        "etag": json.text_or_empty(s3_object["eTag"]),
        "version_id": json.text_or_empty(s3_object["versionId"]),
        "sequencer": json.text_or_empty(s3_object["sequencer"]),
    }


def with_first_record(decoded_requests: DataFrame) -> DataFrame:
    """Flatten the first record of each change into columns, which are null for other outcomes."""
    is_change = F.col("outcome") == "change"
    columns = {
        name: F.when(is_change, value)
        for name, value in _record_columns("_record").items()
    }
    return (
        decoded_requests.withColumn("_record", F.get("records", 0))
        .withColumns(columns)
        .drop("_record")
    )


def extract_object_changes(
    decoded_requests: DataFrame, which: str = "first"
) -> DataFrame:
    """Return the ``'first'`` record of each change, or explode ``'all'`` records with their ``record_index``.

    Missing strings default to ``''`` and a missing size to 0. Object keys remain URL-encoded.
    """
    if which == "first":
        return with_first_record(
            decoded_requests.where(F.col("outcome") == "change")
        ).drop("records")
    if which == "all":
        records = decoded_requests.select(
            "*", F.posexplode("records").alias("record_index", "_record")
        )
        return records.withColumns(_record_columns("_record")).drop(
            "records", "_record"
        )
    raise ValueError(f"which must be 'first' or 'all', got {which!r}")


def may_be_subscription() -> Column:
    """Build a cheap prefilter that matches all subscriptions: ``body`` contains the type name or a Unicode escape."""
    return F.col("body").contains(SUBSCRIPTION_TYPE) | F.col("body").contains("\\u")


def filter_subscription_requests(notifications: DataFrame) -> DataFrame:
    """Return subscription confirmation requests. The URL is for manual confirmation and is never called."""
    return notifications.where(F.col("envelope_type") == SUBSCRIPTION_TYPE).select(
        "request_id", "received_at", "topic_arn", "message", "subscribe_url"
    )


def get_pending_subscriptions(notifications: DataFrame) -> DataFrame:
    """Return one row per topic and confirmation URL, with the latest request's message."""
    return (
        filter_subscription_requests(notifications)
        .groupBy("topic_arn", "subscribe_url")
        .agg(
            F.max_by("message", F.struct("received_at", "request_id")).alias("message"),
            F.count("*").alias("requests"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
