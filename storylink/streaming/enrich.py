"""Stream enrichment: match each post to its news event and publish the combined record.

The catalog is reopened for every micro-batch, so newly merged events are picked up without a
restart. Each batch reads only the date partitions its posts can match. The enricher is stateless:
late posts are matched by event time, and posts that precede their news event are dropped.
"""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storylink.jobs.serving import read_serving_table
from storylink.operators.matching import (
    LOOKBACK_DAYS,
    match_posts,
    filter_matchable_links,
    with_match_keys,
)
from storylink.sources.messages import ENRICHED_LAYOUT, POST_LAYOUT
from storylink.sources.topics import POSITION_COLUMNS, Topic, to_messages
from storylink.streaming.runner import (
    MicroBatch,
    BatchHandler,
    start_staged_foreach_batch,
)

# Broadcast link hashes (8 bytes each) only for batches with at most this many posts.
MAX_BROADCAST_LINKS = 2_000_000


def stream_linked_posts(spark: SparkSession, posts_topic: Topic) -> DataFrame:
    """Stream posts that have a timestamp and a first link, skipping malformed messages."""
    posts = POST_LAYOUT.readable(posts_topic.read_stream(spark)).select(
        *POSITION_COLUMNS, "msg_time", *POST_LAYOUT.slots
    )
    return filter_matchable_links(with_match_keys(posts))


def read_candidate_events(
    links: DataFrame, read_partitions: Callable[[set[str]], DataFrame]
) -> DataFrame:
    """Read the catalog events that could match a batch of links.

    Only date partitions within the lookback window are read. For typical batch sizes, a broadcast
    semi join also filters out unreferenced events during the scan, which avoids shuffling a week
    of events for a minute of posts.
    """
    lookback_dates = F.sequence(
        F.date_sub("post_date", LOOKBACK_DAYS), "post_date"
    ).cast("array<string>")
    daily_counts = (
        links.groupBy("post_date").count().select(lookback_dates, "count").collect()
    )
    events = read_partitions({date for dates, _ in daily_counts for date in dates})
    if sum(n_links for _, n_links in daily_counts) > MAX_BROADCAST_LINKS:
        return events
    link_hashes = F.broadcast(
        links.select(F.xxhash64("link").alias("_link_hash")).distinct()
    )
    return events.join(
        link_hashes, F.xxhash64("url") == F.col("_link_hash"), "left_semi"
    )


def start_matching(
    spark: SparkSession,
    posts_topic: Topic,
    read_partitions: Callable[[set[str]], DataFrame],
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each batch's matched posts, their offsets and their catalog rows."""

    def match_batch(posts: DataFrame, batch: MicroBatch) -> None:
        handler(
            match_posts(posts, read_candidate_events(posts, read_partitions)), batch
        )

    return start_staged_foreach_batch(
        stream_linked_posts(spark, posts_topic), match_batch, checkpoint, interval
    )


def start_enricher(
    spark: SparkSession,
    posts_topic: Topic,
    serving_table: str,
    results_topic: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each matched post followed by its event's serving row, as one unkeyed JSON array.

    Errors while reading the table or publishing fail the query and are never treated as matches.
    """

    def publish_batch(matches: DataFrame, batch: MicroBatch) -> None:
        results_topic.publish(
            to_messages(matches, ENRICHED_LAYOUT.payload()), batch.name
        )

    results_topic.create(spark)
    read_partitions = functools.partial(read_serving_table, spark, serving_table)
    return start_matching(
        spark, posts_topic, read_partitions, publish_batch, checkpoint, interval
    )
