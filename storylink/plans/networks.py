"""Outlet reports and graph analytics over outlets, events and posts."""

from pyspark.sql import DataFrame, SparkSession

from storylink.analytics import estimates, outlets, stories
from storylink.sources.archive import Archive


def outlet_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile each outlet by volume, reporting lag and how often it is the first or only source."""
    return outlets.outlet_profile(Archive(spark, archive_dir).mentions)


def approx_lag_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute approximate quantiles of the event-to-mention lag for each outlet."""
    return estimates.approx_lag_quantiles(Archive(spark, archive_dir).mentions)


def outlet_overlap(spark: SparkSession, archive_dir: str) -> DataFrame:
    """For each outlet, find the five outlets with the most similar event coverage."""
    return outlets.outlet_overlap(Archive(spark, archive_dir).mentions)


def outlet_influence_rank(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank outlets by how much other outlets follow their reporting."""
    return outlets.outlet_influence_rank(Archive(spark, archive_dir).mentions)


def outlet_communities(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect outlet communities, such as regional or syndication networks."""
    return outlets.outlet_communities(Archive(spark, archive_dir).mentions)


def story_clusters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster events that share articles into stories."""
    archive = Archive(spark, archive_dir)
    return stories.story_clusters(archive.events, archive.mentions)


def story_reach(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate news coverage and social reach per story instead of per event."""
    archive = Archive(spark, archive_dir)
    return stories.story_reach(archive.posts, archive.events, archive.mentions)


def similar_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find events that are likely duplicates of each other."""
    return stories.similar_events(Archive(spark, archive_dir).mentions)


def trace_reply_chains(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Attribute each reply to the event of its nearest matched ancestor post."""
    archive = Archive(spark, archive_dir)
    return stories.trace_reply_chains(archive.posts, archive.events)
