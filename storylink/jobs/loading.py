"""Jobs that load raw news and post files into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.sources.lines import read_folder
from storylink.sources.news_files import Feed, check_lines, read_feed
from storylink.sources.post_files import extract_posts

LOADED_POSTS_SCHEMA = (
    "file_name string, post_ts timestamp, urls array<string>, text string"
)


def load_news(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    target: str,
    prefixes: Sequence[str] = ("",),
) -> None:
    """Parse a feed's files into the new folder ``target``, in one pass and without a shuffle.

    Valid lines are written to the ``status=loaded`` partition. Invalid lines are written to
    ``status=rejected`` with their file name and rejection reason. Empty lines are skipped.
    """
    lines = read_folder(spark, folder, feed.suffix, prefixes).filter(
        F.col("raw_line") != ""
    )
    is_valid = F.col("problem").isNull()
    check_lines(lines, feed).select(
        F.when(is_valid, "loaded").otherwise("rejected").alias("status"),
        "file_name",
        *feed.typed_columns(),
        F.col("problem").alias("reason"),
        F.when(~is_valid, F.col("raw_line")).alias("raw_line"),
    ).write.partitionBy("status").parquet(target)


def _read_by_status(
    spark: SparkSession, path: str, columns_ddl: str, status: str
) -> DataFrame:
    df = spark.read.schema(f"file_name string, {columns_ddl}, status string").parquet(
        path
    )
    return df.filter(F.col("status") == status).drop("status")


def read_loaded(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read the valid, typed rows written by ``load_news``."""
    return _read_by_status(spark, path, feed.schema, "loaded")


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines rejected by ``load_news``."""
    return _read_by_status(spark, path, "reason string, raw_line string", "rejected")


def count_period(
    spark: SparkSession, feed: Feed, folder: str, prefix: str
) -> DataFrame:
    """Return one row counting the files, rows and events a prefix would load; zeros if none."""
    return read_feed(spark, feed, folder, [prefix]).select(
        F.lit(prefix).alias("prefix"),
        F.lit(feed.name).alias("feed"),
        F.count_distinct("file_name").alias("n_files"),
        F.count("*").alias("n_rows"),
        F.count_distinct("event_id").alias("n_events"),
    )


def load_posts(spark: SparkSession, folder: str, target: str) -> None:
    """Parse raw post files into the new folder ``target``.

    Every non-blank line produces a row. Malformed lines produce nulls and never fail the job.
    """
    extract_posts(read_folder(spark, folder)).write.parquet(target)


def read_loaded_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows written by ``load_posts``."""
    return spark.read.schema(LOADED_POSTS_SCHEMA).parquet(path)
