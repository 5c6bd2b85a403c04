"""Plans for loading and auditing raw files and topics."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.analytics import audits
from storylink.functions.links import first_link, is_linked, joined_links, link_count
from storylink.jobs import loading
from storylink.scratch import new_scratch_path
from storylink.sources.archive import Archive
from storylink.sources.messages import ENRICHED_LAYOUT, POST_LAYOUT
from storylink.sources.news_files import EVENTS, MENTIONS, Feed, parse_lines
from storylink.sources.topics import POSITION_COLUMNS

# One file-name prefix per granularity: year, month, day and 15-minute interval.
PERIOD_PREFIXES = ("2015", "201508", "20150831", "20150831140000")


def _load_feed(spark: SparkSession, feed: Feed, source_dir: str) -> str:
    target_path = new_scratch_path(spark, f"loaded-{feed.name}")
    loading.load_news(spark, feed, source_dir, target_path)
    return target_path


def scan_events_tsv(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load raw event files into a typed table, quarantining invalid lines."""
    source_dir = Archive(spark, archive_dir).restore_event_files()
    return loading.read_loaded(spark, EVENTS, _load_feed(spark, EVENTS, source_dir))


def scan_mentions_tsv(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load raw mention files into a typed table, quarantining invalid lines."""
    source_dir = Archive(spark, archive_dir).restore_mention_files()
    return loading.read_loaded(spark, MENTIONS, _load_feed(spark, MENTIONS, source_dir))


def rejected_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the rejected lines from both feeds, with the reason, for reporting upstream."""
    archive = Archive(spark, archive_dir)
    events_path = _load_feed(spark, EVENTS, archive.restore_event_files())
    mentions_path = _load_feed(spark, MENTIONS, archive.restore_mention_files())
    return loading.read_rejected(spark, events_path).unionByName(
        loading.read_rejected(spark, mentions_path)
    )


def scan_period(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report load counts for news files selected by year, month, day or 15-minute interval."""
    archive = Archive(spark, archive_dir)
    feed_dirs = [
        (EVENTS, archive.restore_event_files()),
        (MENTIONS, archive.restore_mention_files()),
    ]
    counts = [
        loading.count_period(spark, feed, source_dir, prefix)
        for feed, source_dir in feed_dirs
        for prefix in PERIOD_PREFIXES
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def scan_posts_jsonl(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load raw JSON post files into a typed table of timestamps, links and text."""
    target_path = new_scratch_path(spark, "loaded-posts")
    loading.load_posts(
        spark, Archive(spark, archive_dir).restore_post_files(), target_path
    )
    return loading.read_loaded_posts(spark, target_path).select(
        "file_name",
        "post_ts",
        link_count().alias("n_links"),
        joined_links().alias("links"),
        first_link().alias("first_link"),
        "text",
        is_linked().alias("is_linked"),
    )


def decode_post_topic(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decode the whole post topic, including malformed messages and posts without links."""
    return POST_LAYOUT.decode(
        Archive(spark, archive_dir).post_topic.read(spark)
    ).select(
        *POSITION_COLUMNS,
        "msg_key",
        "is_readable",
        "post_ts",
        link_count().alias("n_links"),
        joined_links().alias("links"),
        "text",
    )


def feed_file_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report what the loader would drop from each delivered news file."""
    archive = Archive(spark, archive_dir)
    event_audit = audits.audit_feed_files(archive.event_lines, EVENTS)
    return event_audit.unionByName(
        audits.audit_feed_files(archive.mention_lines, MENTIONS)
    )


def missing_slices(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the missing 15-minute delivery intervals in both news feeds."""
    archive = Archive(spark, archive_dir)
    event_gaps = audits.find_missing_intervals(
        archive.events, archive.event_lines, EVENTS
    )
    mention_gaps = audits.find_missing_intervals(
        archive.mentions, archive.mention_lines, MENTIONS
    )
    return event_gaps.unionByName(mention_gaps)


def topic_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Check both topics for offset gaps, malformed messages and duplicate payloads."""
    archive = Archive(spark, archive_dir)
    post_audit = audits.audit_topic(
        "posts", archive.post_topic.read(spark), POST_LAYOUT
    )
    result_audit = audits.audit_topic(
        "results", archive.result_topic.read(spark), ENRICHED_LAYOUT
    )
    return post_audit.unionByName(result_audit)


def catalog_reconciliation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the events with discrepancies between the event and mention feeds."""
    archive = Archive(spark, archive_dir)
    return audits.reconcile_catalog(archive.events, archive.mentions)


def period_cutoff_loss(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure the mentions lost when building a catalog by year, month, day or interval."""
    archive = Archive(spark, archive_dir)
    return audits.period_cutoff_loss(archive.events, archive.mentions)


def event_revisions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List redelivered events and which of their values changed."""
    archive = Archive(spark, archive_dir)
    event_lines = archive.event_lines.filter(F.col("file_name").endswith(EVENTS.suffix))
    return audits.event_revisions(archive.events, parse_lines(event_lines, EVENTS))


def delivery_lateness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure how late posts, mentions and messages arrive."""
    archive = Archive(spark, archive_dir)
    return audits.delivery_lateness(
        archive.posts, archive.mentions, archive.post_topic.read(spark)
    )
