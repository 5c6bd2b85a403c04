"""Approximate aggregations using mergeable sketches whose size does not grow with row count."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.analytics.keywords import matched_keywords
from storylink.functions.times import MINUTE, utc_date
from storylink.operators.catalog import mention_lag
from storylink.sources.tables import Table

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_AUDIENCE_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch of this size overcounts by less than 0.1% of all occurrences.
_LINKS_TRACKED = 3_000


def store_audience_sketches(posts: DataFrame, events: DataFrame, path: str) -> None:
    """Write the post count and a HyperLogLog sketch of users per keyword and day.

    Only the partitions of days with matched posts are overwritten; the rest are left unchanged.
    """
    keyword_posts = matched_keywords(
        posts.dropna(subset=["user_id"]), events, "user_id"
    )
    daily = keyword_posts.groupBy("keyword", "post_date").agg(
        F.count("*").alias("n_posts"),
        F.hll_sketch_agg("user_id", _AUDIENCE_PRECISION).alias("users"),
    )
    table = Table.open_or_create(
        posts.sparkSession, path, daily.schema, "post_date", ["keyword"]
    )
    table.overwrite_partitions(daily)


def read_daily_audience(spark: SparkSession, path: str) -> DataFrame:
    """Read post counts and estimated distinct users per keyword and day from stored sketches."""
    sketches = Table.open(spark, path).read()
    return sketches.withColumn("n_users", F.hll_sketch_estimate("users")).drop("users")


def estimate_audience_between(
    spark: SparkSession,
    path: str,
    start_date: datetime.date = datetime.date.min,
    end_date: datetime.date = datetime.date.max,
) -> DataFrame:
    """Merge a date range's sketches into post counts and estimated distinct users per keyword."""
    table = Table.open(spark, path)
    return (
        table.read(table.partitions_between(start_date, end_date))
        .groupBy("keyword")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
        )
    )


def approx_lag_quantiles(mentions: DataFrame) -> DataFrame:
    """Estimate each outlet's p50, p90 and p99 reporting lag in minutes."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    lags = mentions.select("source_name", mention_lag(MINUTE).alias("lag")).dropna()
    summary = lags.groupBy("source_name").agg(
        F.count("*").alias("n_lags"),
        F.percentile_approx(
            "lag", list(percentiles.values()), _QUANTILE_ACCURACY
        ).alias("found"),
    )
    quantile_cols = [
        F.col("found")[i].alias(name) for i, name in enumerate(percentiles)
    ]
    return summary.select("source_name", "n_lags", *quantile_cols)


def approx_frequent_links(posts: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return links whose estimated count is at least ``min_share`` of that day's link total.

    Allowing for sketch error, the default returns every link above 1% and none below 0.5%.
    """
    links = posts.select(
        utc_date("post_ts").alias("post_date"), F.explode("urls").alias("url")
    ).dropna()
    k = F.lit(int(2 / min_share))
    daily = links.groupBy("post_date").agg(
        F.count("*").alias("day_total"),
        F.call_function("approx_top_k", "url", k, F.lit(_LINKS_TRACKED)).alias("heavy"),
    )
    top_urls = daily.select(
        "post_date", F.inline("heavy").alias("url", "n_estimated"), "day_total"
    )
    return top_urls.filter(F.col("n_estimated") >= F.col("day_total") * min_share)
