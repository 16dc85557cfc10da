"""DataFrame utilities shared by the corpus operators."""

import threading
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.lookup import estimate_table_size
from eventlake.session import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()
_SALTS_PER_PARTITION = 4
# The rows of a hot key are numbered in batches of at most 65,536.
_BATCH_BITS = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return ``rows`` set to free its shuffle files after one action. Spark reads the setting at DataFrame creation."""
    conf = rows.sparkSession.conf
    with _SETTING_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and immediately free the upstream shuffle files.

    Those files are no longer needed, and a multi-step job would otherwise keep them on disk for every step.
    """
    return materialize(with_shuffle_cleanup(rows))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` and hint a broadcast join if its estimated size is small, or a sort-merge join otherwise.

    Adaptive query execution splits the hot keys of the sort-merge join, since neither side is pre-partitioned.
    """
    table = checkpoint_and_cleanup(table)
    return (
        F.broadcast(table)
        if estimate_table_size(table).is_small
        else table.hint("merge")
    )


class PassthroughColumns:
    """Pass input columns through an operator without colliding with its intermediate columns.

    ``hidden`` renames them to internal ``aliases``, and ``restored`` renames them back. They stay separate
    columns, so Spark can prune unselected ones before a shuffle. Columns that match one of the operator's
    ``output_cols``, ignoring case, are excluded.
    """

    def __init__(self, rows: DataFrame, output_cols: Iterable[str]):
        reserved_names = {name.lower() for name in output_cols}
        self._names = [
            name for name in rows.columns if name.lower() not in reserved_names
        ]
        self.aliases = [f"_carried_{i}" for i in range(len(self._names))]
        pairs = list(zip(self._names, self.aliases))
        self.hidden = [
            F.col(f"`{name.replace('`', '``')}`").alias(alias) for name, alias in pairs
        ]
        self.restored = [F.col(alias).alias(name) for name, alias in pairs]

    def __getitem__(self, name: str) -> Column:
        """Return the aliased column for an input column name."""
        return F.col(
            self.aliases[
                [input_name.lower() for input_name in self._names].index(name.lower())
            ]
        )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_by: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without sending a whole group to one task.

    Rows are salted by ``salt_by``, and a group's aggregates are replicated once per salt that it uses. Rows with
    a null key and groups that fail ``having`` are dropped. The result has a ``salt`` column.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    groups = salted.groupBy(*keys).agg(*aggregates, F.collect_set("salt").alias("salt"))
    if having is not None:
        groups = groups.where(having)
    return salted.join(
        groups.withColumn("salt", F.explode("salt")).hint("merge"), [*keys, "salt"]
    )


def with_duplicate_index(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add ``copy``, a one-based row number within each of the ``hot_keys``, or 0 for all other rows.

    Hashing can't distribute identical rows, but salting with this index can. Only hot-key rows are checkpointed,
    which keeps their order stable across retries. They are numbered in batches, so no task processes a whole key.
    """
    keys = hot_keys.columns
    hot_keys = broadcast_if_small(hot_keys)
    hot_rows = checkpoint_and_cleanup(
        rows.join(hot_keys, keys, "left_semi").withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    hot_rows = hot_rows.withColumn("_batch", F.shiftright("_place", _BATCH_BITS))
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_batch")) - F.col(
        "count"
    )
    batch_offsets = (
        hot_rows.groupBy(*keys, "_batch")
        .count()
        .select(*keys, "_batch", offset.alias("_before"))
    )
    duplicate_index = F.col("_before") + F.row_number().over(
        Window.partitionBy(*keys, "_batch").orderBy("_place")
    )
    numbered = hot_rows.join(batch_offsets.hint("merge"), [*keys, "_batch"]).select(
        *rows.columns, duplicate_index.alias("copy")
    )
    return numbered.unionByName(
        rows.join(hot_keys, keys, "left_anti").withColumn("copy", F.lit(0))
    )
