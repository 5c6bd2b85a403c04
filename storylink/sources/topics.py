"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends return rows of ``MESSAGE_SCHEMA`` and publish rows of ``msg_key`` and ``msg_value``.
"""

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.session import settings_with_prefix
from storylink.sources.files import Folder, stream_parquet

MESSAGE_SCHEMA = "msg_partition bigint, msg_offset bigint, msg_key string, msg_value string, msg_time timestamp"
POSITION_COLUMNS = ("msg_partition", "msg_offset")
KAFKA_FORMAT = "kafka"
# Spark settings with this prefix are passed to the Kafka connector as options.
KAFKA_SETTINGS_PREFIX = "spark.storylink.topics."
# Limit the micro-batch size when catching up on a backlog.
_KAFKA_READ_OPTIONS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000000"}
# Messages for widely reported events far exceed Kafka's 1 MB default, but compress well.
# The topic's max.message.bytes must also be large enough.
_KAFKA_WRITE_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "zstd",
    "kafka.max.request.size": str(64 << 20),
    "kafka.buffer.memory": str(128 << 20),
}
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def to_messages(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Convert each row to a ``msg_key`` and ``msg_value`` for publishing."""
    key = F.lit(None) if key is None else key
    return df.select(key.cast("string").alias("msg_key"), value.alias("msg_value"))


def synthetic_partition_key() -> Column:
    """Generate an arbitrary key that distributes even identical messages across partitions."""
    return F.abs(
        F.hash(F.monotonically_increasing_id(), F.current_timestamp()).cast("long")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that supports one producer at a time.

    Publishing commits with a single directory rename and is idempotent per publication ID, so a
    replayed micro-batch is delivered exactly once.
    """

    path: str
    files_per_batch: int = 10_000

    def create(self, spark: SparkSession) -> None:
        Folder(spark, self.path).create()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)

    def publish(self, messages: DataFrame, publication_id: str | None = None) -> None:
        """Append messages to the topic.

        Each write task acts as a topic partition. Offsets start at the current time in
        nanoseconds, so they increase across writes without a persisted counter.
        """
        spark = messages.sparkSession
        output_dir = publication_id or uuid.uuid4().hex
        if Folder(spark, f"{self.path}/{output_dir}").exists():
            return
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        messages.select(
            F.spark_partition_id().cast("long").alias("msg_partition"),
            (row_index + time.time_ns()).alias("msg_offset"),
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("msg_time"),
        ).write.parquet(f"{self.path}/{staging_dir}")
        Folder(spark, self.path).rename(staging_dir, output_dir)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at least once: a micro-batch that fails while publishing is resent.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        """No-op: Kafka topics are provisioned on the cluster."""

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        return {
            "subscribe": self.name,
            **_KAFKA_READ_OPTIONS,
            **self._given_options(spark),
        }

    def write_options(self, spark: SparkSession) -> dict[str, str]:
        return {
            "topic": self.name,
            **_KAFKA_WRITE_OPTIONS,
            **self._given_options(spark),
        }

    def _given_options(self, spark: SparkSession) -> dict[str, str]:
        settings = settings_with_prefix(spark, KAFKA_SETTINGS_PREFIX)
        return {"kafka.bootstrap.servers": self.servers, **settings, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(KAFKA_FORMAT).options(**self.read_options(spark))
        return from_kafka_records(reader.load())

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(KAFKA_FORMAT).options(
            **self.read_options(spark)
        )
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame, publication_id: str | None = None) -> None:
        writer = to_kafka_records(messages).write.format(KAFKA_FORMAT).mode("append")
        writer.options(**self.write_options(messages.sparkSession)).save()


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGE_SCHEMA``. Invalid UTF-8 keys and values become null."""
    return records.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.try_validate_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.try_validate_utf8(F.col("value").cast("string")).alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )


def open_topic(address: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a directory path."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return KafkaTopic(servers, name)
