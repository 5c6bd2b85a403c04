"""Match quality reports: which posts fail to match, why, and sensitivity to the lookback window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylink.functions.times import utc_date
from storylink.operators.matching import (
    LOOKBACK_DAYS,
    match_distinct_posts,
    filter_matchable_links,
    with_match_keys,
    with_event_age,
)


def _posts_per_link_and_day(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Count distinct posts per link and day, which reduces even hot links to a few rows."""
    group_cols = ["link", "post_date", *extra_cols]
    return (
        links.select("post_id", *group_cols)
        .distinct()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_posts"))
    )


def match_funnel(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Count matched posts, and unmatched posts by reason, per received date."""
    links = with_match_keys(posts).withColumn("received_date", utc_date("received_at"))
    outcome = (
        F.when(F.col("post_date").isNull(), "no_time")
        .when(F.col("link").isNull(), "no_link")
        .when(F.col("age_days") <= LOOKBACK_DAYS, "matched")
        .when(~F.col("is_known"), "unknown_url")
        .when(F.col("age_days").isNotNull(), "event_too_old")
        .otherwise("event_later")
    )
    return (
        with_event_age(_posts_per_link_and_day(links, "received_date"), events)
        .groupBy("received_date", outcome.alias("outcome"))
        .agg(F.sum("n_posts").alias("n_posts"))
    )


def lookback_sensitivity(
    posts: DataFrame, events: DataFrame, max_days: int = 30
) -> DataFrame:
    """Count matched posts for each lookback up to ``max_days``, using one event age histogram."""
    ages = with_event_age(
        _posts_per_link_and_day(filter_matchable_links(with_match_keys(posts))), events
    )
    # Posts that match under no lookback go into an overflow bin, so the histogram has a fixed size.
    bins = ages.select(
        F.least("age_days", F.lit(max_days + 1)).alias("lookback_days"), "n_posts"
    )
    empty_bins = posts.sparkSession.range(max_days + 1).select(
        F.col("id").cast("int").alias("lookback_days"), F.lit(0).alias("n_posts")
    )
    histogram = (
        bins.unionByName(empty_bins)
        .groupBy("lookback_days")
        .agg(F.sum("n_posts").alias("n_posts"))
    )
    n_matched = F.sum("n_posts").over(Window.orderBy("lookback_days"))
    n_eligible = F.sum("n_posts").over(Window.partitionBy())
    return histogram.select(
        "lookback_days",
        n_matched.alias("n_matched"),
        F.try_divide(n_matched, n_eligible).alias("matched_share"),
    ).filter(F.col("lookback_days") <= max_days)


def top_unmatched_links(posts: DataFrame, events: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most shared unmatched links; ``in_catalog`` flags date-only mismatches."""
    unmatched = match_distinct_posts(posts, events, ["user_id"], how="left_anti")
    link_counts = unmatched.groupBy("link").agg(
        F.count("*").alias("n_posts"), F.count_distinct("user_id").alias("n_users")
    )
    catalog = events.select(
        F.col("url").alias("link"), F.lit(True).alias("in_catalog")
    ).distinct()
    sort_cols = [F.desc("n_posts"), F.col("link")]
    return (
        link_counts.join(catalog, "link", "left")
        .orderBy(*sort_cols)
        .limit(k)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"),
            F.col("link").alias("first_link"),
            "n_posts",
            "n_users",
            F.col("in_catalog").isNotNull().alias("in_catalog"),
        )
    )
