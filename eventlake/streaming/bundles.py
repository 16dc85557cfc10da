"""Group messages into bundles to reduce the number of rows in the state store.

State overhead is per row. Brokers assign sequential IDs, so messages close in time fall into a few ID blocks,
each of which can be stored as one row. The block size bounds the size of a bundle, even for a hot key.
Redelivered messages are deduplicated within the bundle, starting with partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.session import materialize
from eventlake.streaming.runtime import BatchHandler, StreamRun

# 4,096 IDs per block. Like the salt counts, this must not change for the lifetime of a checkpoint.
_BLOCK_BITS = 12


def id_block() -> Column:
    """Return the block index of a row's ``message_id``."""
    return F.shiftright("message_id", _BLOCK_BITS)


def explode_salts(num_salts: int) -> Column:
    """Generate one row per salt value for the replicated side of a salted join."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))


def bundle_messages(
    messages: DataFrame, keys: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and ``block``, collecting distinct structs of ``message_id`` and ``columns`` as ``members``.

    One key must be the event time or a window over it. A bundle is emitted once the watermark passes that key.
    """
    members = F.collect_set(F.struct("message_id", *columns))
    return messages.groupBy(*keys, id_block().alias("block")).agg(
        members.alias("members")
    )


def foreach_closed_bundles(
    bundles: DataFrame, run: StreamRun, handler: BatchHandler, stage: str = "main"
) -> StreamingQuery:
    """Materialize each micro-batch's finalized bundles and pass them to ``handler``, skipping empty batches.

    All bundles in a window are finalized together, so the handler can join window aggregates back to their
    members without keeping state or reading the stream a second time.
    """

    def handle_if_nonempty(batch: DataFrame, batch_name: str) -> None:
        if not (closed_bundles := materialize(batch)).isEmpty():
            handler(closed_bundles, batch_name)

    return run.for_each_batch(bundles, handle_if_nonempty, stage)


def stream_finalized_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit ``enqueued_at``, ``message_id`` and ``columns`` per deduplicated message once the watermark passes it."""
    return bundle_messages(messages, ["enqueued_at"], columns).select(
        "enqueued_at", F.inline("members")
    )
