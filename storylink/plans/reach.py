"""Reports on the social reach of news events and their keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.analytics import estimates, keywords, reach
from storylink.scratch import new_scratch_path
from storylink.sources.archive import Archive


def event_social_reach(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare each event's news coverage with its social reach."""
    archive = Archive(spark, archive_dir)
    return reach.event_social_reach(archive.posts, archive.events, archive.mentions)


def top_events_daily(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank the ten most shared events of each day."""
    archive = Archive(spark, archive_dir)
    return reach.top_events_daily(archive.posts, archive.events)


def event_attention_curve(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a daily time series of news mentions and posts for each event."""
    archive = Archive(spark, archive_dir)
    return reach.event_attention_curve(archive.posts, archive.events, archive.mentions)


def news_to_post_delay(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure the delay between an event's arrival in the feed and the posts about it."""
    archive = Archive(spark, archive_dir)
    return reach.news_to_post_delay(archive.posts, archive.events)


def sources_at_post_time(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report the source coverage of each post's event as of the post time."""
    archive = Archive(spark, archive_dir)
    return reach.sources_at_post_time(archive.posts, archive.events, archive.mentions)


def shared_before_corroboration(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the events that were shared before a second outlet had reported them."""
    archive = Archive(spark, archive_dir)
    return reach.shared_before_corroboration(
        archive.posts, archive.events, archive.mentions
    )


def coordinated_sharing(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect bursts in which several accounts post the same link with the same text."""
    return reach.coordinated_sharing(Archive(spark, archive_dir).posts)


def account_sourcing(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report how much of each account's linked content matches a news event."""
    archive = Archive(spark, archive_dir)
    return reach.account_sourcing(archive.posts, archive.events)


def link_domain_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count shared links per domain and flag the domains that are news outlets."""
    archive = Archive(spark, archive_dir)
    return reach.link_domain_report(archive.posts, archive.mentions)


def actor_pairs(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report the keyword pairs that co-occur in events."""
    archive = Archive(spark, archive_dir)
    return keywords.actor_pairs(archive.events, archive.mentions)


def keyword_daily_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare each keyword's daily activity with the preceding week."""
    archive = Archive(spark, archive_dir)
    return keywords.keyword_daily_trend(archive.posts, archive.events)


def keyword_cross_search(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the posts that contain a news keyword, with or without a link."""
    archive = Archive(spark, archive_dir)
    return keywords.keyword_cross_search(archive.posts, archive.events)


def approx_heavy_links(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find each day's most frequently shared links (approximate heavy hitters)."""
    return estimates.approx_frequent_links(Archive(spark, archive_dir).posts)


def approx_keyword_audience(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts sharing news per keyword, daily and overall."""
    archive = Archive(spark, archive_dir)
    path = new_scratch_path(spark, "audience")
    estimates.store_audience_sketches(archive.posts, archive.events, path)
    daily = estimates.read_daily_audience(spark, path).select(
        "keyword",
        F.col("post_date").cast("string").alias("period"),
        "n_posts",
        "n_users",
    )
    overall = estimates.estimate_audience_between(spark, path).withColumn(
        "period", F.lit("all")
    )
    return daily.unionByName(overall)
