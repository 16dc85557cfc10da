"""Helpers for Spark sessions, the shared checkpoint directory and reliable checkpoints that survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Daily loads reuse more generated classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. Job results don't depend on these defaults."""
    builder = SparkSession.builder.appName("eventlake").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="eventlake-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder for the life of the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_dir().name


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for runs with no explicit output location."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so plans that reuse it don't recompute it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it only applies deterministic projections and filters to an existing checkpoint."""

    def is_checkpoint_scan(plan) -> bool:
        if plan.nodeName() == "LogicalRDD":
            return plan.rdd().isCheckpointed()
        return (
            plan.nodeName() in ("Project", "Filter")
            and plan.deterministic()
            and is_checkpoint_scan(plan.child())
        )

    return (
        df
        if is_checkpoint_scan(df._jdf.queryExecution().analyzed())
        else materialize(df)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model parameters.

    The rows are passed through Arrow, so reading them doesn't require a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]], max_workers: int = 4
) -> list:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle, and return the results.

    If an action fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
