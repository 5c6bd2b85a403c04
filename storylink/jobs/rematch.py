"""Jobs that repair stored matches to account for late-arriving events.

Posts are matched on arrival. If a post's event arrives later, the post is dropped or matched to an
older event with the same URL. The repair job reruns matching and upserts only the changed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.operators.matching import (
    match_distinct_posts,
    match_as_of,
    filter_matchable_links,
    with_match_keys,
)
from storylink.scratch import staged
from storylink.sources.tables import Table

MATCHES_SCHEMA = "post_id bigint, live_event_id bigint, event_id bigint, outcome string, post_date date"


def store_live_matches(posts: DataFrame, events: DataFrame, target: str) -> None:
    """Store each post's point-in-time match against the events available when it was received."""
    links = filter_matchable_links(with_match_keys(posts)).select(
        "post_id", "post_date", "link", F.col("received_at").alias("seen_until")
    )
    live_matches = match_as_of(links, events, ["post_id"]).withColumns(
        {"live_event_id": F.col("event_id"), "outcome": F.lit("kept")}
    )
    table = Table.open_or_create(
        posts.sparkSession, target, MATCHES_SCHEMA, "post_date", ["post_id"]
    )
    table.replace(live_matches)


def repair_matches(posts: DataFrame, events: DataFrame, path: str) -> None:
    """Upsert matches for previously unmatched posts and posts that now match a different event."""
    table = Table.open(posts.sparkSession, path)
    stored_matches = table.read().select(
        "post_id", "live_event_id", F.col("event_id").alias("stored_id")
    )
    outcome = (
        F.when(F.col("live_event_id").isNull(), "recovered")
        .when(F.col("live_event_id") != F.col("event_id"), "replaced")
        .otherwise("kept")
    )
    changes = (
        match_distinct_posts(posts, events)
        .join(stored_matches, "post_id", "left")
        .filter(~F.col("event_id").eqNullSafe(F.col("stored_id")))
        .select(
            "post_id",
            "live_event_id",
            "event_id",
            outcome.alias("outcome"),
            "post_date",
        )
    )
    with staged(table.spark, changes) as staged_changes:
        table.upsert(staged_changes, ["post_id"])


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read each matched post with its original event, current event and repair outcome."""
    return Table.open(spark, path).read().drop("post_date")
