"""Views over the topics that back the user-facing pages."""

from pyspark.sql import DataFrame, SparkSession

from storylink.operators import views
from storylink.sources.archive import Archive
from storylink.sources.messages import ENRICHED_LAYOUT


def _read_enriched_posts(archive: Archive) -> DataFrame:
    return ENRICHED_LAYOUT.readable(archive.result_topic.read(archive.spark))


def preview_posts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the posts with links among the ten oldest messages on the post topic."""
    return views.preview_posts(Archive(spark, archive_dir).post_topic.read(spark))


def preview_results(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decode and return the ten oldest messages on the enriched topic."""
    return views.preview_results(Archive(spark, archive_dir).result_topic.read(spark))


def post_timeline(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List all enriched posts in topic order, numbered for pagination."""
    return views.post_timeline(_read_enriched_posts(Archive(spark, archive_dir)))


def post_detail(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the detail view for each enriched post."""
    return views.post_detail(_read_enriched_posts(Archive(spark, archive_dir)))


def source_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List all source articles for each enriched post."""
    return views.source_report(_read_enriched_posts(Archive(spark, archive_dir)))
