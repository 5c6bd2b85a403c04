"""How news spreads in posts: reach, delay and corroboration per event, user and domain."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylink.functions.links import normalise_host, link_host
from storylink.functions.text import fingerprint
from storylink.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    floor_time,
    shift_time,
    utc_date,
)
from storylink.operators.catalog import count_reports, with_keywords
from storylink.operators.matching import match_distinct_posts, with_match_keys
from storylink.operators.ranking import exact_quantiles, running_totals, top_k
from storylink.operators.skew import skew_join
from storylink.scratch import materialize


def event_social_reach(
    posts: DataFrame, events: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return each event's report, outlet, post and user counts, and first and last post times."""
    post_stats = (
        match_distinct_posts(posts, events, ["post_ts", "user_id"])
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("post_ts").alias("first_post_ts"),
            F.max("post_ts").alias("last_post_ts"),
        )
    )
    return (
        events.select("event_id")
        .distinct()
        .join(count_reports(mentions), "event_id", "left")
        .join(post_stats, "event_id", "left")
        .fillna(0, ["n_reports", "n_outlets", "n_posts", "n_users"])
    )


def top_events_daily(posts: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` events by post count, with their share of its matched posts."""
    matches = match_distinct_posts(posts, with_keywords(events), [], ["keywords"])
    daily = matches.groupBy(
        "post_date", "event_id", F.col("link").alias("url"), "keywords"
    ).agg(F.count("*").alias("n_posts"))
    totals = daily.groupBy("post_date").agg(F.sum("n_posts").alias("day_total"))
    top_events = top_k(daily, ["post_date"], [F.desc("n_posts"), "event_id"], k)
    return top_events.join(totals, "post_date").select(
        "post_date",
        "rank_no",
        "event_id",
        "url",
        "keywords",
        "n_posts",
        (F.col("n_posts") / F.col("day_total")).alias("day_share"),
    )


def event_attention_curve(
    posts: DataFrame, events: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Count reports and posts per event and day, with running totals."""
    report_activity = mentions.dropna(subset=["mention_ts"]).select(
        "event_id",
        utc_date("mention_ts").alias("activity_date"),
        F.lit(True).alias("is_report"),
    )
    post_activity = match_distinct_posts(posts, events).select(
        "event_id",
        F.col("post_date").alias("activity_date"),
        F.lit(False).alias("is_report"),
    )
    daily = (
        report_activity.unionByName(post_activity)
        .groupBy("event_id", "activity_date")
        .agg(
            F.count_if("is_report").alias("n_reports"),
            F.count_if(~F.col("is_report")).alias("n_posts"),
        )
    )
    cumulative_window = Window.partitionBy("event_id").orderBy("activity_date")
    return daily.join(events.select("event_id").distinct(), "event_id").withColumns(
        {
            "total_reports": F.sum("n_reports").over(cumulative_window),
            "total_posts": F.sum("n_posts").over(cumulative_window),
        }
    )


def news_to_post_delay(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute quantiles of the seconds from an event's delivery to its posts, per event date."""
    delays = match_distinct_posts(posts, events, ["post_ts"], ["slice_ts"]).select(
        "event_date", elapsed("slice_ts", "post_ts", SECOND).alias("delay")
    )
    quantiles = {"p50_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    n_ahead = F.sum(F.when(F.col("delay") < 0, F.col("n")).otherwise(0)).alias(
        "n_ahead"
    )
    return exact_quantiles(
        delays, ["event_date"], "delay", quantiles, [n_ahead]
    ).select("event_date", F.col("n_values").alias("n_posts"), "n_ahead", *quantiles)


def sources_at_post_time(
    posts: DataFrame, events: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return each matched post with its event's report and outlet counts as of the post time.

    To avoid joining posts to mentions, reports, each outlet's first report and posts are unioned
    into one timeline per event. Its running totals are then joined back on the post timestamp.
    """
    matches = match_distinct_posts(posts, events, ["post_ts"]).select(
        "post_id", "post_ts", "event_id"
    )
    matches = materialize(matches, "matched-posts")
    last_posts = matches.groupBy("event_id").agg(F.max("post_ts").alias("last_post_ts"))
    # Filter early: most mentions belong to events without posts or come after the last post.
    relevant_mentions = skew_join(
        mentions.select("event_id", "mention_ts", "source_name"),
        materialize(last_posts, "last-posts"),
        ["event_id"],
        "left_semi",
        F.col("mention_ts") <= F.col("last_post_ts"),
    )
    first_reports = (
        relevant_mentions.dropna(subset=["source_name"])
        .groupBy("event_id", "source_name")
        .agg(F.min("mention_ts").alias("joined_ts"))
    )

    def to_timeline_entries(df: DataFrame, ts_col: str, kind: str) -> DataFrame:
        return df.select(
            "event_id", F.col(ts_col).alias("post_ts"), F.lit(kind).alias("tick")
        )

    entries = (
        to_timeline_entries(relevant_mentions, "mention_ts", "report")
        .unionByName(to_timeline_entries(first_reports, "joined_ts", "outlet"))
        .unionByName(to_timeline_entries(matches, "post_ts", "post"))
    )
    entry_kind = F.col("tick")
    timeline = entries.groupBy("event_id", "post_ts").agg(
        F.count_if(entry_kind == "report").alias("n_reports"),
        F.count_if(entry_kind == "outlet").alias("n_outlets"),
        F.max(F.when(entry_kind == "report", F.col("post_ts"))).alias("last_report_ts"),
        F.bool_or(entry_kind == "post").alias("has_post"),
    )
    totals = running_totals(
        materialize(timeline, "timeline"),
        group=["event_id"],
        order=["post_ts"],
        section=floor_time("post_ts", HOUR),
        sums=["n_reports", "n_outlets"],
        maxima=["last_report_ts"],
    )
    return skew_join(
        matches, totals.filter("has_post").drop("has_post"), ["event_id", "post_ts"]
    )


def shared_before_corroboration(
    posts: DataFrame, events: DataFrame, mentions: DataFrame, min_outlets: int = 2
) -> DataFrame:
    """Return events that were shared before ``min_outlets`` outlets had reported them.

    ``is_corroborated`` distinguishes events that later reached that threshold from those that
    never did.
    """
    early_shared_events = (
        sources_at_post_time(posts, events, mentions)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("n_outlets") < min_outlets).alias("n_early_posts"),
        )
        .filter(F.col("n_early_posts") > 0)
    )
    return (
        early_shared_events.join(
            count_reports(mentions).drop("n_reports"), "event_id", "left"
        )
        .fillna(0, ["n_outlets"])
        .withColumn("is_corroborated", F.col("n_outlets") >= min_outlets)
    )


def coordinated_sharing(
    posts: DataFrame, max_gap: int = 30 * MINUTE, min_users: int = 3
) -> DataFrame:
    """Find sessions in which at least ``min_users`` users post the same link with identical text.

    A session ends after a gap of more than ``max_gap`` seconds. Sessionization runs on time buckets
    of that length rather than on posts, so a campaign of any size sorts only a few rows per hour.
    """
    link_posts = (
        with_match_keys(posts)
        .dropna(subset=["link", "post_ts", "full_text", "user_id"])
        .select(
            "post_id",
            "post_ts",
            "user_id",
            F.col("link").alias("first_link"),
            fingerprint("full_text").alias("wording"),
            floor_time("post_ts", max_gap).alias("cell"),
        )
    )
    link_posts = materialize(link_posts.distinct(), "shares")
    campaign_keys = ["first_link", "wording"]
    window = Window.partitionBy(*campaign_keys).orderBy("cell")
    sessions = (
        link_posts.groupBy(*campaign_keys, "cell")
        .agg(F.min("post_ts").alias("first"), F.max("post_ts").alias("last"))
        .withColumn(
            "is_new", F.col("first") > shift_time(F.lag("last").over(window), max_gap)
        )
        .select(
            *campaign_keys, "cell", F.count_if("is_new").over(window).alias("wave_no")
        )
    )
    return (
        skew_join(link_posts, sessions, [*campaign_keys, "cell"])
        .groupBy(*campaign_keys, "wave_no")
        .agg(
            F.min("post_id").alias("first_post_id"),
            F.min("post_ts").alias("first_post_ts"),
            F.max("post_ts").alias("last_post_ts"),
            F.count("*").alias("n_posts"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .filter(F.col("n_users") >= min_users)
        .drop("wording", "wave_no")
    )


def account_sourcing(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Count each user's total posts, posts with a link and posts matched to an event."""
    # Compute the flag before matching so URLs don't have to be shuffled after the join.
    has_link = F.col("link").isNotNull() & F.col("post_date").isNotNull()
    user_posts = with_match_keys(posts.dropna(subset=["user_id"])).withColumn(
        "has_link", has_link
    )
    joined = match_distinct_posts(
        user_posts, events, ["user_id", "has_link"], how="left"
    )
    counts = joined.groupBy("user_id").agg(
        F.count("*").alias("n_posts"),
        F.count_if("has_link").alias("n_linked"),
        F.count_if(F.col("event_id").isNotNull()).alias("n_matched"),
        F.count_distinct("event_id").alias("n_events"),
    )
    return counts.withColumn("matched_share", F.try_divide("n_matched", "n_linked"))


def link_domain_report(posts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count links, posts and users per linked host, and flag hosts that are known news outlets."""
    hosts = posts.select(
        "post_id", "user_id", F.transform("urls", link_host).alias("hosts")
    ).distinct()
    exploded_hosts = hosts.select(
        "user_id", "hosts", F.posexplode("hosts").alias("place", "host")
    )
    is_first_in_post = F.array_position("hosts", F.col("host")) == F.col("place") + 1
    host_stats = (
        exploded_hosts.filter(F.col("host") != "")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_links"),
            F.count_if(is_first_in_post).alias("n_posts"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    report_counts = (
        mentions.groupBy("source_name")
        .count()
        .groupBy(normalise_host("source_name").alias("host"))
        .agg(F.sum("count").alias("n_reports"))
    )
    summary = host_stats.join(report_counts, "host", "left").fillna(0, ["n_reports"])
    return summary.withColumn("is_outlet", F.col("n_reports") > 0)
