"""End-to-end pipeline from raw news and post files to saved matches."""

from pyspark.sql import SparkSession

from storylink.jobs.serving import merge_delivery
from storylink.sources.topics import Topic
from storylink.streaming.enrich import start_enricher
from storylink.streaming.ingest import start_ingest
from storylink.streaming.save import start_saving_matches


def trace_posts_from_files(
    spark: SparkSession,
    *,
    events_folder: str,
    mentions_folder: str,
    posts_folder: str,
    serving_table: str,
    posts_topic: Topic,
    results_topic: Topic,
    target: str,
    checkpoint: str,
) -> None:
    """Incrementally update the serving table, both topics and saved matches from the input folders.

    Each stage checkpoints its own progress, so rerunning after a failure at any point, or after
    new files arrive, processes only the remaining data.
    """
    merge_delivery(spark, events_folder, mentions_folder, serving_table)
    start_ingest(
        spark, posts_folder, posts_topic, f"{checkpoint}/ingest"
    ).awaitTermination()
    start_enricher(
        spark, posts_topic, serving_table, results_topic, f"{checkpoint}/enrich"
    ).awaitTermination()
    start_saving_matches(
        spark, results_topic, target, f"{checkpoint}/save"
    ).awaitTermination()
