"""Streaming post-to-event matching, either immediate or with a wait window for late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storylink.functions.times import HOUR, shift_time, utc_date
from storylink.operators.matching import (
    match_as_of,
    filter_matchable_links,
    with_match_keys,
)
from storylink.scratch import staged
from storylink.sources.tables import Table
from storylink.sources.topics import POSITION_COLUMNS, Topic
from storylink.streaming.enrich import read_candidate_events, stream_linked_posts
from storylink.streaming.event_store import (
    matchable_events,
    open_event_store,
    read_events_for_links,
)
from storylink.streaming.runner import MicroBatch, start_staged_foreach_batch

LIVE_MATCHES_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, post_ts timestamp, event_id bigint, keywords string,"
    " msg_date date"
)
WAITING_POSTS_SCHEMA = (
    "post_id bigint, link string, post_date date, received_at timestamp, seen_until timestamp,"
    " event_id bigint, waited boolean, due_date date"
)
_POST_COLUMNS = ("post_id", "link", "post_date", "received_at", "seen_until")


def start_live_matching(
    spark: SparkSession,
    posts_topic: Topic,
    event_store: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each post to the events delivered as of its message timestamp and append the result.

    The event store is re-read for every micro-batch. Filtering on delivery time, rather than using
    the store's current contents, ensures that a replay produces the same matches as the live run.
    """
    table = Table.open_or_create(
        spark, target, LIVE_MATCHES_SCHEMA, "msg_date", POSITION_COLUMNS
    )
    links = stream_linked_posts(spark, posts_topic).select(
        *POSITION_COLUMNS,
        "post_ts",
        "post_date",
        "link",
        F.col("msg_time").alias("seen_until"),
    )

    def match_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_in(table):
            matches = match_as_of(
                batch_df,
                read_events_for_links(batch_df, event_store),
                POSITION_COLUMNS,
                ["keywords"],
            )
            table.append(
                matches.withColumn("msg_date", utc_date("seen_until")), batch.note
            )

    return start_staged_foreach_batch(links, match_batch, checkpoint, interval)


def read_live_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the matches written by ``start_live_matching``."""
    return Table.open(spark, path).read().drop("msg_date")


def start_waiting_match(
    posts: DataFrame,
    events: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    wait_hours: int = 6,
) -> StreamingQuery:
    """Match a post stream to an event stream, accepting events up to ``wait_hours`` after a post.

    A stream-stream join would drop late posts at its watermark and pair every post of a live page
    with every event for that page. Instead, both sides are stored in tables under ``target``. Each
    batch matches the new posts and rematches stored posts whose wait window covers a new event
    (the last ``wait_hours`` of posts if events arrive in order). The table therefore always holds
    each post's best match so far, and no flush is needed when the input ends.
    """
    spark = posts.sparkSession
    event_store = open_event_store(spark, f"{target}/events")
    table = Table.open_or_create(
        spark, f"{target}/posts", WAITING_POSTS_SCHEMA, "due_date", ["seen_until"]
    )
    deadline = shift_time("received_at", wait_hours * HOUR)
    links = (
        filter_matchable_links(with_match_keys(posts))
        .withColumn("seen_until", deadline)
        .select(*_POST_COLUMNS)
    )
    posts_and_events = links.unionByName(
        matchable_events(events), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_events = batch_df.dropna(subset=["event_id"])
        new_posts = batch_df.dropna(subset=["post_id"]).select(*_POST_COLUMNS)
        if not batch.is_in(event_store):
            event_store.append(new_events, batch.note)
        waiting_posts = new_posts.unionByName(_read_waiting_posts(table, new_events))
        with staged(spark, _match_waiting_posts(waiting_posts, event_store)) as matches:
            table.upsert(matches, ["post_id"])

    return start_staged_foreach_batch(
        posts_and_events, process_batch, checkpoint, interval
    )


def _read_waiting_posts(table: Table, new_events: DataFrame) -> DataFrame:
    """Read the stored posts whose wait window was open when the earliest new event arrived."""
    min_slice_ts = F.min("slice_ts")
    min_date, min_micros = new_events.select(
        utc_date(min_slice_ts), F.unix_micros(min_slice_ts)
    ).first()
    recent_posts = table.read(
        table.partitions_between(min_date) if min_date else []
    ).select(*_POST_COLUMNS)
    return recent_posts.filter(
        F.col("seen_until") >= F.timestamp_micros(F.lit(min_micros))
    )


def _match_waiting_posts(waiting_posts: DataFrame, event_store: Table) -> DataFrame:
    """Left-join posts to their matching stored event, returning one row per distinct post."""
    candidate_events = read_candidate_events(waiting_posts, event_store.read)
    return match_as_of(waiting_posts, candidate_events, ["post_id"], how="left").select(
        *_POST_COLUMNS,
        "event_id",
        (F.col("slice_ts") > F.col("received_at")).alias("waited"),
        utc_date("seen_until").alias("due_date"),
    )


def read_waiting_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the posts matched so far. ``waited`` is true if the event arrived after the post."""
    posts = Table.open(spark, f"{path}/posts").read()
    return posts.dropna(subset=["event_id"]).select("post_id", "event_id", "waited")
