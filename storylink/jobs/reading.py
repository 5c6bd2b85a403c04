"""User-facing queries over job outputs: topics, saved matches and the database."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.operators import views
from storylink.sources.database import Database, text_equals
from storylink.sources.topics import Topic
from storylink.streaming.save import read_saved_matches

PAGE_SIZE = 20


def preview_posts(
    spark: SparkSession, posts_topic: Topic, count: int = views.PREVIEW_SIZE
) -> DataFrame:
    """Return the linked posts among the earliest messages in the posts topic."""
    return views.preview_posts(posts_topic.read(spark), count)


def preview_results(
    spark: SparkSession, results_topic: Topic, count: int = views.PREVIEW_SIZE
) -> DataFrame:
    """Decode and return the earliest messages in the enriched topic."""
    return views.preview_results(results_topic.read(spark), count)


def timeline_page(spark: SparkSession, saved: str, page: int = 1) -> DataFrame:
    """Return one page of saved matches in topic order. Page numbers start at 1."""
    timeline = views.post_timeline(read_saved_matches(spark, saved))
    is_on_page = F.col("seq_no").between((page - 1) * PAGE_SIZE + 1, page * PAGE_SIZE)
    return timeline.filter(is_on_page).orderBy("seq_no")


def event_detail(spark: SparkSession, saved: str, event_id: int) -> DataFrame:
    """Return the saved posts that cite an event, with how widely and how long it was reported."""
    return views.post_detail(_read_event_posts(spark, saved, event_id)).orderBy(
        *views.TOPIC_ORDER
    )


def event_sources(spark: SparkSession, saved: str, event_id: int) -> DataFrame:
    """Return the source articles for each saved post that cites an event."""
    sources = views.source_report(_read_event_posts(spark, saved, event_id))
    return sources.orderBy(*views.TOPIC_ORDER, "url_no")


def look_up_exported_url(
    spark: SparkSession,
    database_table: str,
    url: str,
    first_day: datetime.date,
    last_day: datetime.date,
) -> DataFrame:
    """Query an exported serving table by URL and date range, best match first."""
    serving_df = Database.from_settings(spark).read(spark, database_table)
    matches = serving_df.filter(
        text_equals("url", url) & F.col("event_date").between(first_day, last_day)
    )
    return matches.orderBy(F.desc("event_date"), "event_id")


def _read_event_posts(spark: SparkSession, saved: str, event_id: int) -> DataFrame:
    """Read an event's saved matches. Files are sorted by event, which enables data skipping."""
    return read_saved_matches(spark, saved).filter(F.col("event_id") == event_id)
