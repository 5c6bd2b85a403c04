"""Batch plans that match posts to news events and report on match quality."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.analytics import match_quality
from storylink.jobs import rematch
from storylink.jobs.summary import publish_match_summaries
from storylink.operators import matching
from storylink.operators.catalog import SERVING_COLUMNS
from storylink.scratch import new_scratch_path
from storylink.sources.archive import Archive
from storylink.sources.messages import SUMMARY_LAYOUT
from storylink.sources.topics import FolderTopic

# The original deployment matched all posts against this single month of events.
LEGACY_MONTH = datetime.date(2015, 8, 1)


def match_posts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Match each post to its linked event, including the extent and duration of its coverage."""
    archive = Archive(spark, archive_dir)
    posts = archive.posts.select(
        "post_id", "post_ts", "urls", F.col("full_text").alias("text")
    )
    matches = matching.match_archived_posts(posts, archive.events, archive.mentions)
    return matches.select("post_id", "post_ts", "text", *SERVING_COLUMNS)


def first_event_per_url(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate events to one per article URL and day."""
    return matching.first_event_per_url(Archive(spark, archive_dir).events)


def match_all_links(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Match every link in a post, not only the first."""
    archive = Archive(spark, archive_dir)
    return matching.match_all_links(archive.posts, archive.events)


def match_posts_legacy_window(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Match by day of month against one month's events, as the original deployment did."""
    archive = Archive(spark, archive_dir)
    return matching.match_by_day_of_month(archive.posts, archive.events, LEGACY_MONTH)


def match_normalized_urls(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Match posts on normalized URLs, ignoring formatting differences and tracking parameters."""
    archive = Archive(spark, archive_dir)
    return matching.match_normalized_urls(archive.posts, archive.events)


def match_via_mentions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Match posts that link to any article mentioning an event."""
    archive = Archive(spark, archive_dir)
    return matching.match_via_mentions(archive.posts, archive.events, archive.mentions)


def match_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Publish a summary record for each matched post on the post topic."""
    archive = Archive(spark, archive_dir)
    topic = FolderTopic(new_scratch_path(spark, "summary-topic"))
    publish_match_summaries(archive.post_topic, archive.events, topic)
    return SUMMARY_LAYOUT.readable(topic.read(spark)).select(*SUMMARY_LAYOUT.slots)


def rematch_late_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Store the matches available in real time, then update them with late-arriving events."""
    archive = Archive(spark, archive_dir)
    path = new_scratch_path(spark, "matches")
    rematch.store_live_matches(archive.posts, archive.events, path)
    rematch.repair_matches(archive.posts, archive.events, path)
    return rematch.read_matches(spark, path)


def match_funnel(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report daily counts of matched posts and of dropped posts by reason."""
    archive = Archive(spark, archive_dir)
    return match_quality.match_funnel(archive.posts, archive.events)


def lookback_sensitivity(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the posts that would match for each lookback window from 0 to 30 days."""
    archive = Archive(spark, archive_dir)
    return match_quality.lookback_sensitivity(archive.posts, archive.events)


def top_unmatched_links(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the 100 most shared links with no matching event."""
    archive = Archive(spark, archive_dir)
    return match_quality.top_unmatched_links(archive.posts, archive.events)
