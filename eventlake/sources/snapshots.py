"""Parquet tables with atomic overwrites and merges.

``mode("overwrite")`` deletes the old files before the new ones exist, and can't write to a table that
it also reads. Instead, each write goes to a new directory and then commits a small manifest listing the
table's directories. A failed write leaves the previous manifest active. Data from earlier runs is never
deleted.
"""

import functools
import json
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.session import materialize, new_work_dir, run_concurrently
from eventlake.sources.files import Folder

# Partition directory name ('' if unpartitioned) -> the write directories that contain its rows.
PartitionLayout = dict[str, list[str]]

# Maximum number of upsert writes to merge on read. Exceeding it triggers compaction.
MAX_UPSERT_WRITES = 16


class SnapshotTable:
    """A table with a single writer process, optionally partitioned by one column.

    A write's optional ``load_id`` is committed with its rows. This makes ``append``, ``merge`` and ``upsert``
    idempotent: they skip loads that have already been applied.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_columns = [partition_by] if partition_by else []
        self._commit_lock = threading.Lock()
        self._known_version = 0
        self._own_writes: set[str] = set()

    @classmethod
    def in_work_folder(
        cls, spark: SparkSession, name: str, partition_by: str | None = None
    ) -> "SnapshotTable":
        """Create an empty table in the cluster's shared work directory."""
        return cls(spark, new_work_dir(spark, name), partition_by)

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the commit count. Exponential search from the last known version avoids listing all manifests."""
        version, stride = self._known_version, 1
        while stride:
            if self._folder.exists(f"manifests/{version + stride}.json"):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._known_version = version
        return version

    def has_load(self, load_id: str | None) -> bool:
        return load_id in self._manifest()["loads"]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        manifest = self._manifest()
        if not manifest["version"]:
            raise FileNotFoundError(
                f"Nothing has been committed to {self._folder.path}"
            )
        return self._rows(manifest)

    def read_touched(self, changes: DataFrame) -> DataFrame:
        """Read the current rows of the partitions present in ``changes``, pruning all others."""
        existing = self.read()
        for column in self._partition_columns:
            values = [value for (value,) in changes.select(column).distinct().collect()]
            existing = existing.where(
                F.col(column).isin(values) | (F.isnull(column) & F.lit(None in values))
            )
        return existing

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        self._commit(rows, None, lambda old, new: new)
        return self.read()

    def replace_partitions(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others untouched."""
        self._commit(rows, load_id, lambda old, new: old | new)

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append ``rows`` without rewriting existing files."""
        if not self.has_load(load_id):
            self._commit(
                rows,
                load_id,
                lambda old, new: old | {p: old.get(p, []) + new[p] for p in new},
            )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Upsert using copy-on-write: overwrite the affected partitions with ``merge_fn(existing, changes)``."""
        if self.has_load(load_id):
            return
        if self.exists():
            changes = materialize(changes)
            existing = self.read_touched(changes)
        else:
            existing = changes.limit(0)
        self.replace_partitions(merge_fn(existing, changes), load_id)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str],
        load_id: str | None = None,
    ) -> None:
        """Upsert into an unpartitioned table using merge-on-read. Cost scales with the changes, not the table size.

        Changes are appended, and readers deduplicate on ``keys``, keeping the row ranked highest by the SQL
        expressions in ``precedence``. The newest writes are compacted periodically. A write is included only once
        later writes add up to its size, so each row is rewritten a logarithmic number of times.
        """
        if self.has_load(load_id):
            return
        upsert_spec = {"keys": list(keys), "precedence": list(precedence)}
        self._commit(
            changes,
            load_id,
            lambda old, new: {"": old.get("", []) + new[""]},
            upsert_spec,
        )
        manifest = self._manifest()
        if len(writes := manifest["layout"][""]) > MAX_UPSERT_WRITES:
            sizes = [self._folder.size_bytes(f"data/{write}") for write in writes]
            compact_from = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(writes) - 2,
            )
            compacted = self._rows(manifest | {"layout": {"": writes[compact_from:]}})
            self._commit(
                compacted,
                None,
                lambda old, new: {"": writes[:compact_from] + new[""]},
                upsert_spec,
            )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or failed writes, which a retention policy may delete between runs."""
        return [f"{self._folder.path}/data/{name}" for name in self._unused_writes()]

    def discard_own_superseded(self) -> None:
        """Delete unreferenced directories written by this instance. This invalidates DataFrames that read them."""
        for write in self._own_writes.intersection(self._unused_writes()):
            self._folder.remove(f"data/{write}")

    def _unused_writes(self) -> list[str]:
        referenced = {
            write for writes in self._manifest()["layout"].values() for write in writes
        }
        return [name for name in self._folder.names("data") if name not in referenced]

    def _manifest(self) -> dict:
        if not (version := self.version()):
            return {"version": 0, "layout": {}, "loads": []}
        return json.loads(self._folder.read_text(f"manifests/{version}.json"))

    def _rows(self, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        data_dir = f"{self._folder.path}/data"
        paths = [
            f"{data_dir}/{write}/{part}"
            for part, writes in manifest["layout"].items()
            for write in writes
        ]
        if not paths:
            return self._spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        rows = (
            self._spark.read.schema(schema)
            .option("basePath", data_dir)
            .parquet(*paths)
            .select(*schema.names)
        )
        if len(paths) == 1 or not (upsert_spec := manifest.get("upserts")):
            return rows
        current_row = F.max_by(
            F.struct(*schema.names), F.struct(*map(F.expr, upsert_spec["precedence"]))
        )
        return (
            rows.groupBy(*upsert_spec["keys"])
            .agg(current_row.alias("_current"))
            .select("_current.*")
        )

    def _commit(
        self,
        rows: DataFrame,
        load_id: str | None,
        merge_layouts: Callable[[PartitionLayout, PartitionLayout], PartitionLayout],
        upsert_spec: dict | None = None,
    ) -> None:
        write = f"write=w{uuid.uuid4().hex}"
        self._own_writes.add(write)
        rows.write.partitionBy(*self._partition_columns).parquet(
            f"{self._folder.path}/data/{write}"
        )
        partitions = [
            name for name in self._folder.names(f"data/{write}") if "=" in name
        ]
        new_layout = {
            partition: [write]
            for partition in (partitions if self._partition_columns else [""])
        }
        with self._commit_lock:
            current = self._manifest()
            manifest = {
                "version": current["version"] + 1,
                "schema": rows.schema.jsonValue(),
                "layout": merge_layouts(current["layout"], new_layout),
                "loads": sorted({*current["loads"], load_id} - {None}),
                "upserts": upsert_spec,
            }
            self._folder.write_text(f"data/{write}/_manifest", json.dumps(manifest))
            self._folder.promote(
                f"data/{write}/_manifest", f"manifests/{manifest['version']}.json"
            )


def replace_tables(
    spark: SparkSession, output_dir: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite each named table under ``output_dir`` and return the new snapshots by name."""
    writes = [
        functools.partial(SnapshotTable(spark, f"{output_dir}/{name}").replace, rows)
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))
