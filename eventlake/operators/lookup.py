"""Join large DataFrames to a lookup table of unknown size, on join keys that may be heavily skewed."""

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from eventlake.operators.columns import row_salt
from eventlake.operators.skew import SAMPLES_PER_SLICE, Sampler, sample_slices
from eventlake.session import materialize, materialize_if_needed

BROADCAST_BYTES_SETTING = "spark.eventlake.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
_STREAM_SALTS = 16


@dataclass(frozen=True)
class TableSize:
    rows: int
    is_small: bool


def estimate_table_size(table: DataFrame) -> TableSize:
    """Count a table's rows, and check whether its estimated size is within ``spark.eventlake.maxBroadcastBytes``.

    Row size is estimated as one 8-byte word per field, plus any variable-length data.
    """
    row_bytes = F.lit(8 * (len(table.columns) + 1)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    row_count, size_bytes = table.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    broadcast_threshold = int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return TableSize(row_count, size_bytes <= broadcast_threshold)


class Lookup:
    """A lookup table that is materialized and sized once, then reused in batch or streaming joins.

    It is broadcast if its estimated size is at most ``spark.eventlake.maxBroadcastBytes``. Otherwise both
    sides are shuffled, and each hot key is salted in proportion to its row count.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = materialize(table)
        self.keys = list(keys)
        self.is_small = estimate_table_size(self.table).is_small

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        where: Column | None = None,
        sampler: Sampler | None = None,
    ) -> DataFrame:
        """Add the lookup table's non-key columns to ``df`` with an inner or left join.

        Rows match if their join keys are equal and non-null and they satisfy ``where``. If salting is needed and
        no ``sampler`` of the join keys is given, ``df`` is first materialized, unless it already is.
        """
        if self.is_small:
            table, keys = F.broadcast(self.table), self.keys
        else:
            df, table = (
                self._salt_all_keys(df)
                if df.isStreaming
                else self._salt_hot_keys(df, sampler)
            )
            table, keys = table.hint("merge"), [*self.keys, "_salt"]
        aliases = {key: f"_lookup_{key}" for key in keys}
        keys_match = functools.reduce(
            operator.and_,
            (F.col(key) == F.col(alias) for key, alias in aliases.items()),
        )
        joined_df = df.join(
            table.withColumnsRenamed(aliases),
            keys_match if where is None else keys_match & where,
            how,
        )
        return joined_df.drop("_salt", *aliases.values())

    def _salt_all_keys(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Salt every key, since a stream can't be sampled in advance to detect hot keys."""
        return (
            df.withColumn("_salt", row_salt(df) % _STREAM_SALTS),
            self.table.withColumn(
                "_salt", F.explode(F.lit(list(range(_STREAM_SALTS))))
            ),
        )

    def _salt_hot_keys(
        self, df: DataFrame, sampler: Sampler | None
    ) -> tuple[DataFrame, DataFrame]:
        df = df if sampler else materialize_if_needed(df)
        sample = sampler() if sampler else sample_slices(df)
        if sample is None:
            return df.withColumn("_salt", F.lit(0)), self.table.withColumn(
                "_salt", F.lit(0)
            )
        salt_counts = sample.groupBy(*self.keys).agg(
            F.ceil(F.count("*") / SAMPLES_PER_SLICE).alias("_salts")
        )
        # Safe to broadcast: each hot key exceeds one slice, so there are fewer hot keys than slices.
        hot_keys = F.broadcast(materialize(salt_counts.where(F.col("_salts") > 1)))
        num_salts = F.coalesce("_salts", F.lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            return side_df.join(hot_keys, self.keys, "left").select(
                *side_df.columns, salt.alias("_salt")
            )

        return (
            add_salt(df, row_salt(df) % num_salts),
            add_salt(self.table, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        )
