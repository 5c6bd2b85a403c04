"""Ingest posts into the posts topic and deduplicate resent messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storylink.functions.text import fingerprint
from storylink.sources.files import Folder
from storylink.sources.lines import stream_folder
from storylink.sources.messages import POST_LAYOUT
from storylink.sources.post_files import extract_posts
from storylink.sources.topics import (
    POSITION_COLUMNS,
    FolderTopic,
    Topic,
    to_messages,
    synthetic_partition_key,
)
from storylink.streaming.runner import (
    MicroBatch,
    start,
    start_foreach_batch,
    deduplicate_arrow_batches,
)


def start_ingest(
    spark: SparkSession,
    posts_folder: str,
    posts_topic: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each post from incoming files as ``[time, [links], text]``, even if it has no link.

    Lines where none of the three fields can be parsed, such as service notices, are skipped.
    """
    posts = extract_posts(stream_folder(spark, posts_folder)).dropna(
        "all", subset=list(POST_LAYOUT.slots)
    )

    def publish_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        posts_topic.publish(
            to_messages(batch_df, POST_LAYOUT.payload(), synthetic_partition_key()),
            batch.name,
        )

    posts_topic.create(spark)
    return start_foreach_batch(
        posts.select(*POST_LAYOUT.slots), publish_batch, checkpoint, interval
    )


def start_deduplication(
    spark: SparkSession,
    posts_topic: Topic,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate valid messages by payload and write them to the folder topic ``target``.

    Retained messages keep their partition and offset. Duplicates can arrive arbitrarily late, so
    state never expires; it stores a 16-byte fingerprint per post regardless of post length.
    """
    messages = posts_topic.read_stream(spark)
    valid_messages = POST_LAYOUT.readable(messages).select(*messages.columns)
    deduplicated = (
        deduplicate_arrow_batches(valid_messages, "msg_value")
        .withColumn("payload", fingerprint("msg_value"))
        .dropDuplicates(["payload"])
        .drop("payload")
    )
    Folder(spark, target).create()
    writer = deduplicated.writeStream.format("parquet").option("path", target)
    return start(spark, writer, checkpoint, interval)


def read_distinct_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``start_deduplication``: payload, post timestamp, partition and offset."""
    posts = POST_LAYOUT.decode(FolderTopic(path).read(spark))
    return posts.select("msg_value", "post_ts", *POSITION_COLUMNS)
