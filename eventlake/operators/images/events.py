"""Resolve upload events from two storage providers to URLs, and fetch the referenced objects."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import json
from eventlake.operators.columns import compute_once
from eventlake.operators.lookup import Lookup
from eventlake.sources.tables import read_rows_by_location

# Upload event types for S3 and Azure Blob Storage.
BUCKET_UPLOAD = "aws.s3.object.created"
BLOB_UPLOAD = "Microsoft.Storage.BlobCreated"
BUCKET_BASE_URL = "https://objects.example/"

# Takes events with a ``url`` and returns one ``url, content`` row per referenced object.
ObjectSource = Callable[[DataFrame], DataFrame]

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def normalize_cloud_events(events: DataFrame) -> DataFrame:
    """Normalize events with or without an envelope to ``event_type`` and ``data`` (a JSON string).

    An event that has a type is already unwrapped. The type stays null if the envelope is malformed, and envelope
    data that is not a JSON object becomes null.
    """
    has_envelope = F.col("event_type").isNull()
    body = F.col("body")
    envelope = F.col("_wrapper")
    df = compute_once(
        events,
        "_wrapper",
        F.when(has_envelope, json.parse_strict(body, "eventType variant, data string")),
    )
    # When parsed as a string field, a JSON object is indistinguishable from a string containing a serialized object.
    data_is_object = json.parse_strict(body, "data struct<unread: string>").isNotNull()
    envelope_type = F.when(
        envelope["data"].isNotNull(), json.string_value(envelope["eventType"])
    )
    df = compute_once(
        df, "data", F.when(~has_envelope, body).when(data_is_object, envelope["data"])
    )
    return df.withColumn("event_type", F.coalesce("event_type", envelope_type)).drop(
        "_wrapper", "body"
    )


def resolve_object_urls(
    normalized_df: DataFrame, base_url: str = BUCKET_BASE_URL
) -> DataFrame:
    """Add the trimmed ``url`` and an ``outcome``: ``'resolved'``, ``'malformed'`` or ``'unsupported'``."""

    def build_bucket_url(data: Column) -> Column:
        bucket = json.string_value(data["bucket"]["name"])
        key = json.string_value(data["object"]["key"])
        return F.concat(F.lit(base_url), bucket, F.lit("/"), key)

    event_type = F.col("event_type")
    bucket_data = json.parse_strict(
        F.col("data"), "bucket struct<name: variant>, object struct<key: variant>"
    )
    url = F.when(
        event_type == BUCKET_UPLOAD,
        F.transform(F.array(bucket_data), build_bucket_url)[0],
    ).when(
        event_type == BLOB_UPLOAD,
        json.string_value(json.parse_object(F.col("data"), ["url"])["url"]),
    )
    outcome = (
        F.when(F.col("url").isNotNull(), "resolved")
        .when(~event_type.isin(BUCKET_UPLOAD, BLOB_UPLOAD), "unsupported")
        .otherwise("malformed")
    )
    resolved_df = compute_once(normalized_df, "url", F.btrim(url, F.lit(_WHITE_SPACE)))
    return resolved_df.withColumn("outcome", outcome).drop("data")


def extract_event_urls(events: DataFrame, base_url: str = BUCKET_BASE_URL) -> DataFrame:
    """Return ``event_id, event_time, event_type, outcome, url`` for each event, including duplicate deliveries."""
    resolved_df = resolve_object_urls(normalize_cloud_events(events), base_url)
    return resolved_df.select("event_id", "event_time", "event_type", "outcome", "url")


def read_requested_objects(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one ``url, content`` row per readable stored object that an event references.

    The join uses only the objects' URLs and row locations (see ``scan_with_row_locations``). Content is then read
    from the files that contain a requested object, and is never shuffled.
    """
    requested_df = objects.select("url", "place").join(
        events.select("url").distinct(), "url", "left_semi"
    )
    return (
        read_rows_by_location(requested_df, "stored_objects")
        .select("url", "content")
        .dropna()
    )


def download_objects(
    events: DataFrame, fetcher_factory: Callable[[], Callable[[str], bytes]]
) -> DataFrame:
    """Build an objects table by calling a user-supplied download function once per distinct URL.

    ``fetcher_factory`` runs once per task. If a download raises, that URL's ``content`` is null.
    """

    def download_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetcher_factory()
        for batch in batches:
            # Objects can be large, so yield each one before fetching the next.
            for url in batch["url"]:
                try:
                    content = fetch(url)
                except Exception:
                    content = None
                yield pd.DataFrame({"url": [url], "content": [content]})

    # Downloads are I/O-bound, so repartition across all cores even when there are few URLs.
    urls = events.select("url").dropna().distinct()
    repartitioned_df = urls.repartition(
        events.sparkSession.sparkContext.defaultParallelism, "url"
    )
    return repartitioned_df.mapInPandas(
        download_partition, "url string, content binary"
    )


def fetch_objects(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``fetched``, ``size_bytes`` and ``content_sha256`` to each event. No content is shuffled."""
    digests = objects.where(F.col("content").isNotNull()).select(
        "url",
        F.lit(True).alias("fetched"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
    )
    return Lookup(digests, ["url"]).join(events, "left").fillna({"fetched": False})
