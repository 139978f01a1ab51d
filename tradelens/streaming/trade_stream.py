"""Streaming ingest of landed trade files into the current-flows table.

Files are picked up in landing order.  Each micro-batch is merged into a versioned table
(see ``tradelens.operators.versions``) inside ``foreachBatch``: the merge is idempotent,
so a batch replayed after a crash or restart changes nothing, and the stream's
checkpoint makes a restart resume after the last committed batch.  No watermark is
used: a revision landing years after its flow's first release still replaces it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradelens.operators.versions import VersionedTable
from tradelens.schemas import TRADE_FLOWS

# Each batch costs a pass over the partitions or state that it touches, so many small files share one.
BATCH_BYTES = 4 << 30


def landed_trade(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """Landed trade files in ``folder`` as a stream.

    A batch takes ``files_per_batch`` files, or without that as many as hold BATCH_BYTES, at least one.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (spark.readStream.schema(TRADE_FLOWS)
            .option("pathGlobFilter", pattern)
            .option(*limit)
            .parquet(folder))


def merge_stream(stream: DataFrame, table: VersionedTable, checkpoint: str,
                 after_merge: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Merge every micro-batch into ``table``; process what is available, then stop.

    ``after_merge`` runs on the batch once it is merged, for tables derived from the
    current one.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)
        if after_merge is not None:
            after_merge(batch)

    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything and stopped."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
