"""Shared helpers for starting streaming queries and detecting replayed micro-batches in sinks.

Every ``start_*`` function takes a ``checkpoint`` directory on shared storage and an optional
trigger ``interval`` such as ``"1 minute"``. Without one, the query processes all available data and
stops. An existing checkpoint resumes the query; a new checkpoint replays the input.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storylink.scratch import staged
from storylink.session import (
    default_settings,
    file_listing_settings,
    runs_on_one_machine,
)
from storylink.sources.tables import Table

# Keep state on disk rather than on the heap, and checkpoint only its changelog. No job here emits
# rows when the watermark advances, so no-data micro-batches are unnecessary.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Otherwise each partition's state store preallocates megabytes of disk, even if nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. After a failure, it is replayed with the same number and rows."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream_id}-{self.number:010d}"

    @property
    def note(self) -> dict[str, int]:
        """Metadata to commit with the batch's rows so that ``is_in`` can detect a replay."""
        return {f"stream {self.stream_id}": self.number}

    def is_in(self, table: Table) -> bool:
        return table.notes.get(f"stream {self.stream_id}", -1) >= self.number


BatchHandler = Callable[[DataFrame, MicroBatch], None]


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, which copies the session config, including our defaults."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = {**_STREAM_DEFAULTS, **file_listing_settings(spark)}
    if runs_on_one_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, which must read it once and be idempotent."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            MicroBatch(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(spark, writer, checkpoint, interval)


def start_staged_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like ``start_foreach_batch``, for handlers that read the batch several times or not at all.

    The batch is materialised exactly once, as its state stores require. The handler's queries run
    with AQE and accurate size statistics, which a stateful stream's own session lacks.
    """

    def process_staged_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with staged(stream.sparkSession, batch_df) as staged_df:
            handler(staged_df, batch)

    return start_foreach_batch(
        stream, process_staged_batch, checkpoint, interval, output_mode
    )


def deduplicate_arrow_batches(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by ``key`` within each Arrow batch of a task.

    Streaming ``dropDuplicates`` has no map-side combine. Running this first reduces shuffle skew,
    since every copy of a heavily duplicated row would otherwise be sent to the same task.
    """

    def keep_first_per_key(batches):
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream.mapInArrow(keep_first_per_key, stream.schema)
