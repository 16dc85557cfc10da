"""Test data builders for the raw tables. All data is synthetic. Times are offsets in seconds from ``START``."""

import datetime
import itertools
import json
import os
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.tables import SCHEMAS

START = datetime.datetime(2025, 3, 10, tzinfo=datetime.UTC)
ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def timestamp_at(second: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=second)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Timestamps become seconds from ``START``."""
    dtypes = dict(df.dtypes)
    selected_df = df.select(
        *(
            (
                (F.unix_seconds(name) - int(START.timestamp())).alias(name)
                if dtypes[name] == "timestamp"
                else name
            )
            for name in columns
        )
    )
    return [
        tuple(row) if len(columns) > 1 else row[0]
        for row in selected_df.orderBy(*columns).collect()
    ]


class Tables:
    """A data directory with one initially empty Parquet directory per raw table."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._file_times = itertools.count(int(time.time()) - 3600)
        for table_name in SCHEMAS:
            Path(path, f"{table_name}.parquet").mkdir(parents=True)

    def add(self, table_name: str, rows: list[dict]) -> "Tables":
        """Atomically add a file with the newest modification time, so running streams never see a partial write."""
        mtime = next(self._file_times)
        temp_path = Path(self.path, f"{table_name}.parquet", f".{mtime}.parquet")
        pq.write_table(make_arrow_table(table_name, rows), temp_path)
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(temp_path.with_name(f"{mtime}.parquet"))
        return self


def compact_json(fields: dict) -> str:
    present_fields = {
        key: value for key, value in fields.items() if value is not ABSENT
    }
    return json.dumps(present_fields, separators=(",", ":"), ensure_ascii=False)


def make_message(
    message_id: int,
    second: int = 0,
    car="7",
    pressure=2.5,
    fuel=50.0,
    position=("10.5", "20.5"),
    condition=ABSENT,
    temperature=ABSENT,
    body=ABSENT,
    landed: float | None = None,
) -> dict:
    """Build a row for ``fleet_messages`` or ``enriched_messages``."""
    if body is ABSENT:
        body = compact_json(
            {
                "id": car,
                "latitude": position[0],
                "longitude": position[1],
                "tirePressure": pressure,
                "fuelEfficiencyPercentage": fuel,
                "temperature": temperature,
                "weatherCondition": condition,
            }
        )
    return {
        "message_id": message_id,
        "partition_no": message_id % 2,
        "publisher": f"unit-{message_id % 3}" if message_id % 7 else None,
        "enqueued_time": int(timestamp_at(second).timestamp()),
        "landed_at": timestamp_at(second + 1 if landed is None else landed),
        "body": body.encode() if isinstance(body, str) else body,
    }


def make_observation(
    observation_id: int,
    second: float | None,
    condition="rain",
    position=(10.2, 20.7),
    temperature=5,
):
    return {
        "observation_id": observation_id,
        "station_id": 1,
        "latitude": position[0],
        "longitude": position[1],
        "observed_at": None if second is None else timestamp_at(second),
        "received_at": timestamp_at(second or 0),
        "temperature": temperature,
        "weather_condition": condition,
    }


def make_assignment(
    assignment_id: int,
    second: float,
    driver_id: int | None,
    car: str = "7",
    recorded: float = 0,
) -> dict:
    return {
        "assignment_id": assignment_id,
        "car_id": car,
        "driver_id": driver_id,
        "assigned_at": timestamp_at(second),
        "recorded_at": timestamp_at(recorded),
    }


def iso_timestamp_at(second: float) -> str:
    return (
        timestamp_at(second).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )


def record(
    key="a.pgm",
    sequencer="1",
    size=10,
    second=0.0,
    name="ObjectCreated:Put",
    bucket="photos",
    etag="e1",
):
    return {
        "eventTime": iso_timestamp_at(second),
        "eventName": name,
        "userIdentity": {"principalId": "someone"},
        "s3": {
            "bucket": {"name": bucket},
            "object": {"key": key, "size": size, "eTag": etag, "sequencer": sequencer},
        },
    }


def make_request(
    request_id: int, *records: dict | None, second: float = 0, body=ABSENT, **overrides
) -> dict:
    """Build a row for ``storage_notifications``. Extra keyword arguments override envelope fields."""
    envelope = {
        "Type": "Notification",
        "MessageId": f"m{request_id // 2}",
        "TopicArn": "topic-a",
        "Message": json.dumps({"Records": records}),
        "Timestamp": iso_timestamp_at(second - 0.25),
    }
    payload = compact_json(envelope | overrides) if body is ABSENT else body
    return {
        "request_id": request_id,
        "received_at": timestamp_at(second),
        "body": payload,
    }


def make_event(event_id: str, url: str, second: float | None = 0) -> dict:
    """Build a blob upload event with no envelope."""
    return {
        "event_id": event_id,
        "event_time": None if second is None else timestamp_at(second),
        "event_type": "Microsoft.Storage.BlobCreated",
        "body": json.dumps({"url": url}),
    }


def encode_pgm(pixels: np.ndarray) -> bytes:
    height, width = pixels.shape
    return f"P5\n{width} {height}\n255\n".encode() + pixels.astype(np.uint8).tobytes()


def make_class_image(class_id: int, brightness: int = 255) -> bytes:
    """Build an image that is black except for the block that ``add_model`` maps to ``class_id``."""
    return encode_pgm((np.arange(64) == class_id).reshape(8, 8) * brightness)


def make_stored_object(
    url: str, content: bytes | None, second: float = 0, uid: str | None = None
) -> dict:
    return {
        "url": url,
        "stored_at": timestamp_at(second),
        "content": content,
        "reviewed_uid": uid,
    }


def make_lines(*texts: str) -> list[dict]:
    return [
        {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]


def make_class_entries(*entries: tuple[int, str]) -> list[dict]:
    blocks = (
        ("entry {", f"  target_class: {idx}", f'  target_class_string: "{uid}"', "}")
        for idx, uid in entries
    )
    return make_lines(*itertools.chain.from_iterable(blocks))


def add_model(tables: Tables) -> Tables:
    """Add the weights and label tables for a seven-class model. Class 0 has no label."""
    labels = [
        "Otter, river otter",
        "hourglass",
        "drums",
        "Éclair,cream puff",
        "ibis",
        "drums",
    ]
    weights = [
        {"class_index": idx, "bias": idx / 10, "weights": (np.arange(64) == idx) * 4.0}
        for idx in range(7)
    ]
    return (
        tables.add("model_weights", weights)
        .add(
            "label_name_lines",
            make_lines(
                *(f"n{idx}\t{label}" for idx, label in enumerate(labels, start=1))
            ),
        )
        .add(
            "class_map_lines",
            make_class_entries(*((idx, f"n{idx}") for idx in range(1, 7))),
        )
    )
