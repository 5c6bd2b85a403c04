"""Relationships between records: story clusters, near-duplicate events and reply threads."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylink.functions.text import fingerprint
from storylink.operators.catalog import deduplicate_events
from storylink.operators.graph import connected_components, nearest_marked_ancestor
from storylink.operators.matching import match_distinct_posts
from storylink.operators.similarity import find_similar_sets
from storylink.operators.skew import skew_join
from storylink.scratch import materialize


def story_clusters(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Cluster events that share an article, directly or transitively, into stories.

    An article's events are linked to their minimum id rather than pairwise, so an article with a
    million events produces only a million edges. A story's id is its minimum event id.
    """
    event_ids = events.select("event_id").distinct()
    urls = events.select("event_id", "url").union(
        mentions.select("event_id", "mention_url")
    )
    urls = urls.filter(F.col("url") != "").select(
        "event_id", fingerprint("url").alias("article")
    )
    articles = materialize(
        skew_join(urls, event_ids, ["event_id"], "left_semi"), "event-articles"
    )
    min_ids = (
        articles.groupBy("article")
        .agg(F.min("event_id").alias("dst"), F.max("event_id").alias("highest"))
        .filter(F.col("dst") < F.col("highest"))
    )
    edges = skew_join(articles, min_ids, ["article"]).select(
        F.col("event_id").alias("src"), "dst"
    )
    members = connected_components(edges).toDF("event_id", "component")
    stories = members.groupBy("component").agg(
        F.min("event_id").alias("story_id"), F.count("*").alias("story_size")
    )
    return event_ids.join(
        skew_join(members, stories, ["component"]), "event_id", "left"
    ).select(
        "event_id",
        F.coalesce("story_id", "event_id").alias("story_id"),
        F.coalesce("story_size", F.lit(1)).alias("story_size"),
    )


def story_reach(posts: DataFrame, events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Summarize each story's date range, events, reports, posts and distinct outlets and users."""
    stories = materialize(
        story_clusters(events, mentions).drop("story_size"), "story-events"
    )
    stats = (
        stories.join(deduplicate_events(events), "event_id")
        .groupBy("story_id")
        .agg(
            F.count("*").alias("n_events"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )

    def count_by_story(
        df: DataFrame, author_col: str, count_alias: str, distinct_alias: str
    ) -> DataFrame:
        return (
            skew_join(df.select("event_id", author_col), stories, ["event_id"])
            .groupBy("story_id")
            .agg(
                F.count("*").alias(count_alias),
                F.count_distinct(author_col).alias(distinct_alias),
            )
        )

    matches = match_distinct_posts(posts, events, ["user_id"]).select(
        "event_id", "user_id"
    )
    news_stats = count_by_story(mentions, "source_name", "n_reports", "n_outlets")
    post_stats = count_by_story(
        materialize(matches, "matched-posts"), "user_id", "n_posts", "n_users"
    )
    return (
        stats.join(news_stats, "story_id", "left")
        .join(post_stats, "story_id", "left")
        .fillna(0)
    )


def similar_events(
    mentions: DataFrame, threshold: Fraction = Fraction(4, 5), min_articles: int = 3
) -> DataFrame:
    """Find likely duplicates: all pairs of events mentioned by nearly the same set of articles."""
    url_mentions = mentions.dropna(subset=["mention_url"])
    members = url_mentions.select("event_id", fingerprint("mention_url")).toDF(
        "owner", "item"
    )
    pairs = find_similar_sets(members, threshold, min_articles)
    return pairs.withColumnsRenamed({"owner": "event_a", "partner": "event_b"})


def trace_reply_chains(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each post its own matched event, or that of its nearest matched thread ancestor."""
    threads = match_distinct_posts(posts, events, ["reply_to_id"], how="left")
    nodes = threads.select("post_id", "reply_to_id", "event_id").toDF(
        "node", "parent", "mark"
    )
    return nearest_marked_ancestor(nodes).toDF(
        "post_id", "origin_post_id", "event_id", "hops"
    )
