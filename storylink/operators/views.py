"""User-facing views of the topics: previews, the timeline, and enriched post details.

The previews take a topic's raw messages. The other views take enriched posts with their partition
and offset, either decoded from the topic or read from the table of saved matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylink.functions.links import first_link, is_linked
from storylink.functions.text import unpack
from storylink.functions.times import DAY, MINUTE
from storylink.operators.ranking import compute_range_boundaries, number_rows
from storylink.scratch import materialize
from storylink.sources.messages import ENRICHED_LAYOUT, POST_LAYOUT
from storylink.sources.topics import POSITION_COLUMNS

PREVIEW_SIZE = 10
TOPIC_ORDER = ("msg_offset", "msg_partition")


def _oldest_messages(messages: DataFrame, limit: int) -> DataFrame:
    return (
        messages.select(*POSITION_COLUMNS, "msg_value")
        .orderBy(*TOPIC_ORDER)
        .limit(limit)
    )


def preview_posts(messages: DataFrame, limit: int = PREVIEW_SIZE) -> DataFrame:
    """Return the posts with links among the oldest ``limit`` messages; there may be fewer rows."""
    linked_posts = POST_LAYOUT.readable(_oldest_messages(messages, limit)).filter(
        is_linked()
    )
    return linked_posts.select(
        *POSITION_COLUMNS, "post_ts", first_link().alias("first_link"), "text"
    )


def preview_results(messages: DataFrame, limit: int = PREVIEW_SIZE) -> DataFrame:
    """Return the oldest ``limit`` enriched messages; malformed messages decode to nulls."""
    decoded = ENRICHED_LAYOUT.decode(_oldest_messages(messages, limit)).select(
        *POSITION_COLUMNS, *ENRICHED_LAYOUT.slots
    )
    return decoded.withColumn("urls", first_link()).withColumnRenamed(
        "urls", "first_link"
    )


def post_timeline(posts: DataFrame) -> DataFrame:
    """Return all enriched posts, numbered consecutively in topic order for pagination."""
    display_columns = ("post_ts", "text", "event_id")
    # Numbering scans its input three times, so materialize it to decode only once.
    projected = materialize(
        posts.select(*POSITION_COLUMNS, *display_columns), "timeline"
    )
    numbered = number_rows(
        projected,
        TOPIC_ORDER,
        compute_range_boundaries(projected, TOPIC_ORDER[0]),
        "seq_no",
    )
    return numbered.select(*POSITION_COLUMNS, "seq_no", *display_columns)


def post_detail(posts: DataFrame) -> DataFrame:
    """Return each enriched post with its event's keywords, counts, coverage duration and sources.

    Filter on ``event_id`` for a single event's page.
    """
    coverage_days = F.coalesce("coverage_minutes", F.lit(0)) / (DAY // MINUTE)
    return posts.select(
        *POSITION_COLUMNS,
        "event_id",
        "post_ts",
        "text",
        "keywords",
        "n_mentions",
        "n_reports",
        coverage_days.alias("coverage_days"),
        F.when(coverage_days >= 1, "days")
        .otherwise("less than one day")
        .alias("coverage_label"),
        F.array_size(unpack(F.col("mention_urls"))).alias("n_urls"),
        "mention_urls",
    )


def source_report(posts: DataFrame) -> DataFrame:
    """Return one row per enriched post and source article; posts with none get ``url_no`` 0."""
    sources = F.posexplode_outer(unpack(F.col("mention_urls"))).alias(
        "place", "source_url"
    )
    return posts.select("*", sources).select(
        *POSITION_COLUMNS,
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("url_no"),
        "source_url",
        "post_ts",
        first_link().alias("first_link"),
        "text",
        "event_id",
        "keywords",
        "n_mentions",
        "n_articles",
        "n_reports",
        "coverage_minutes",
        "source_names",
    )
