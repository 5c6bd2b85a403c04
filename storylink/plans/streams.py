"""Plans that run the streaming jobs over an archive until all input is processed.

Where arrival order matters, the archive is replayed in several increments to exercise state that
must persist across micro-batches or restarts.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.functions.formats import format_message_time
from storylink.functions.links import joined_links, link_count
from storylink.jobs import chain
from storylink.plans.catalog import stored_serving_table
from storylink.scratch import new_scratch_path
from storylink.sources.archive import Archive
from storylink.sources.messages import ENRICHED_LAYOUT, POST_LAYOUT
from storylink.sources.topics import POSITION_COLUMNS, FolderTopic
from storylink.streaming import activity, alerts, ingest, live_matching, news, save
from storylink.streaming.consumers import Consumer
from storylink.streaming.enrich import start_enricher
from storylink.streaming.event_store import add_events
from storylink.streaming.replay import Replay, split_into_periods

N_DELIVERIES = 2
# Message time at which the resumed consumer is first stopped.
CONSUMER_PAUSE_TIME = datetime.datetime(2015, 8, 7, tzinfo=datetime.timezone.utc)


def _target_and_checkpoint(spark: SparkSession, label: str) -> tuple[str, str]:
    base_dir = new_scratch_path(spark, label)
    return f"{base_dir}/target", f"{base_dir}/checkpoint"


def _with_joined_links(posts: DataFrame) -> DataFrame:
    return posts.withColumn("urls", joined_links()).withColumnRenamed("urls", "links")


def _with_serving_types(enriched_posts: DataFrame) -> DataFrame:
    """Cast ``day`` to int. Messages allow any number, but we only publish a day of the month."""
    return enriched_posts.withColumn("day", F.col("day").cast("int"))


def stream_ingest_posts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest raw post files as they arrive and publish compact messages to the post topic."""
    target, checkpoint = _target_and_checkpoint(spark, "ingest")
    input_dir = Archive(spark, archive_dir).restore_post_files()
    topic = FolderTopic(target)
    ingest.start_ingest(spark, input_dir, topic, checkpoint).awaitTermination()
    return POST_LAYOUT.readable(topic.read(spark)).select(
        format_message_time("post_ts").alias("post_time"),
        link_count().alias("n_links"),
        joined_links().alias("links"),
        "text",
    )


def stream_enrich_posts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Enrich each post on the topic with its matching event and publish the result."""
    archive = Archive(spark, archive_dir)
    target, checkpoint = _target_and_checkpoint(spark, "enrich")
    sink = FolderTopic(target)
    serving_table = stored_serving_table(archive)
    start_enricher(
        spark, archive.post_topic, serving_table, sink, checkpoint
    ).awaitTermination()
    enriched_posts = ENRICHED_LAYOUT.readable(sink.read(spark)).select(
        *ENRICHED_LAYOUT.slots
    )
    return _with_serving_types(_with_joined_links(enriched_posts))


def stream_resume(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stop and restart matching: an existing consumer resumes, and a new one replays the topic."""
    archive = Archive(spark, archive_dir)
    event_store = new_scratch_path(spark, "events")
    base_dir = new_scratch_path(spark, "consumers")
    add_events(archive.events, event_store)
    messages = Replay(archive.post_topic.read(spark), "msg_time")
    topic = FolderTopic(messages.path)
    resumed = Consumer(spark, base_dir, "resumed")
    fresh = Consumer(spark, base_dir, "fresh")
    for period in split_into_periods(
        [int(CONSUMER_PAUSE_TIME.timestamp()) * 1_000_000]
    ):
        messages.deliver(period)
        resumed.run(topic, event_store)
    resumed.run(topic, event_store)
    fresh.run(topic, event_store)
    return resumed.matches().unionByName(fresh.matches())


def save_matches(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write the enriched topic to a typed table."""
    target, checkpoint = _target_and_checkpoint(spark, "save")
    topic = Archive(spark, archive_dir).result_topic
    save.start_saving_matches(spark, topic, target, checkpoint).awaitTermination()
    return _with_joined_links(save.read_saved_matches(spark, target))


def trace_posts_from_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run the full pipeline: build the catalog from news files, then ingest and match posts."""
    archive = Archive(spark, archive_dir)
    base_dir = new_scratch_path(spark, "chain")
    chain.trace_posts_from_files(
        spark,
        events_folder=archive.restore_event_files(),
        mentions_folder=archive.restore_mention_files(),
        posts_folder=archive.restore_post_files(),
        serving_table=f"{base_dir}/serving",
        posts_topic=FolderTopic(f"{base_dir}/posts"),
        results_topic=FolderTopic(f"{base_dir}/results"),
        target=f"{base_dir}/saved",
        checkpoint=f"{base_dir}/checkpoint",
    )
    saved_matches = save.read_saved_matches(spark, f"{base_dir}/saved")
    return _with_serving_types(saved_matches.drop(*POSITION_COLUMNS, "urls"))


def stream_dedup_posts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate redelivered posts from the post topic."""
    target, checkpoint = _target_and_checkpoint(spark, "distinct-posts")
    topic = Archive(spark, archive_dir).post_topic
    ingest.start_deduplication(spark, topic, target, checkpoint).awaitTermination()
    return ingest.read_distinct_posts(spark, target)


def stream_catalog_slices(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Incrementally update the catalog from the 15-minute event and mention files."""
    archive = Archive(spark, archive_dir)
    target, checkpoint = _target_and_checkpoint(spark, "live-catalog")
    input_dirs = archive.restore_news_files()
    news.start_catalog_updates(
        spark, *input_dirs, target, checkpoint
    ).awaitTermination()
    return news.read_live_catalog(spark, target)


def stream_enrich_live_catalog(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Match posts from the topic while events are still being added to the catalog."""
    archive = Archive(spark, archive_dir)
    target, checkpoint = _target_and_checkpoint(spark, "live-matches")
    event_store = new_scratch_path(spark, "events")
    messages = Replay(archive.post_topic.read(spark), "msg_time")
    query = live_matching.start_live_matching(
        spark,
        FolderTopic(messages.path),
        event_store,
        target,
        checkpoint,
        "100 milliseconds",
    )
    try:
        for period in messages.even_periods(N_DELIVERIES):
            add_events(archive.events.filter(period.holds("slice_ts")), event_store)
            messages.deliver(period)
            query.processAllAvailable()
    finally:
        query.stop()
    return live_matching.read_live_matches(spark, target)


def stream_match_waiting(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Join the post and event streams, allowing events to arrive up to six hours after the post."""
    archive = Archive(spark, archive_dir)
    target, checkpoint = _target_and_checkpoint(spark, "waiting")
    posts = Replay(
        archive.posts.select("post_id", "post_ts", "urls", "received_at"), "received_at"
    )
    events = Replay(archive.events, "slice_ts")
    for period in posts.even_periods(N_DELIVERIES):
        posts.deliver(period)
        events.deliver(period)
        input_streams = posts.stream(), events.stream()
        live_matching.start_waiting_match(
            *input_streams, target, checkpoint
        ).awaitTermination()
    return live_matching.read_waiting_matches(spark, target)


def stream_corroboration_alerts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Emit one alert per event as soon as five distinct outlets have reported it."""
    target, checkpoint = _target_and_checkpoint(spark, "alerts")
    mentions_df = Archive(spark, archive_dir).mentions.select(
        "event_id", "source_name", "slice_ts"
    )
    mentions = Replay(mentions_df, "slice_ts")
    for period in mentions.even_periods(N_DELIVERIES):
        mentions.deliver(period)
        alerts.start_corroboration_alerts(
            mentions.stream(), target, checkpoint
        ).awaitTermination()
    return alerts.read_alerts(spark, target)


def stream_event_post_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count posts per event and hour by streaming from the enriched topic."""
    target, checkpoint = _target_and_checkpoint(spark, "post-counts")
    topic = Archive(spark, archive_dir).result_topic
    activity.start_event_post_counts(
        spark, topic, target, checkpoint
    ).awaitTermination()
    return activity.read_event_post_counts(spark, target)


def stream_trending_links(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Track the five most posted links over a six-hour window that slides hourly."""
    target, checkpoint = _target_and_checkpoint(spark, "trending")
    posts_df = Archive(spark, archive_dir).posts.select(
        "post_id", "post_ts", "urls", "received_at"
    )
    posts = Replay(posts_df, "received_at")
    for period in posts.even_periods(N_DELIVERIES):
        posts.deliver(period)
        activity.start_trending_links(
            posts.stream(), target, checkpoint
        ).awaitTermination()
    return activity.read_trending_links(spark, target)


def stream_link_bursts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect bursts of shares for each link on the post topic."""
    target, checkpoint = _target_and_checkpoint(spark, "bursts")
    topic = Archive(spark, archive_dir).post_topic
    activity.start_link_bursts(spark, topic, target, checkpoint).awaitTermination()
    return activity.read_link_bursts(spark, target)
