"""News outlet analytics: reporting volume, lag, overlap, influence and communities."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylink.functions.times import MINUTE
from storylink.operators.catalog import mention_lag
from storylink.operators.communities import louvain
from storylink.operators.graph import both_directions, page_rank
from storylink.operators.neighbours import find_nearest_sets
from storylink.operators.ranking import first_row_per_group, exact_quantiles
from storylink.operators.skew import skew_join
from storylink.scratch import materialize


def _event_outlet_coverage(mentions: DataFrame) -> DataFrame:
    """Return the report count and first report time per event and outlet.

    Spark estimates the result's size from its compressed files and would broadcast millions of
    rows, so every join on the event id uses a sort-merge hint.
    """
    coverage = (
        mentions.dropna(subset=["source_name"])
        .groupBy("event_id", "source_name")
        .agg(F.count("*").alias("n_reports"), F.min("mention_ts").alias("first_ts"))
    )
    return materialize(coverage, "outlet-coverage")


def outlet_profile(mentions: DataFrame) -> DataFrame:
    """Summarize each outlet's volume, median lag and how often it reports first or exclusively."""
    coverage = _event_outlet_coverage(mentions)
    event_stats = coverage.groupBy("event_id").agg(
        F.count("*").alias("n_outlets"), F.min("first_ts").alias("event_first_ts")
    )
    stats = (
        skew_join(coverage, event_stats.hint("merge"), ["event_id"])
        .groupBy("source_name")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("first_ts") == F.col("event_first_ts")).alias("n_first"),
            F.count_if(F.col("n_outlets") == 1).alias("n_alone"),
        )
    )
    url_counts = mentions.groupBy("source_name").agg(
        F.count_distinct("mention_url").alias("n_urls")
    )
    lags = mentions.select("source_name", mention_lag(MINUTE).alias("lag"))
    medians = exact_quantiles(
        lags, ["source_name"], "lag", {"median_lag_minutes": Fraction(1, 2)}
    )
    return (
        stats.join(url_counts, "source_name")
        .join(medians, "source_name", "left")
        .select(
            "source_name",
            "n_reports",
            "n_urls",
            "n_events",
            "n_first",
            "n_alone",
            "median_lag_minutes",
        )
    )


def outlet_overlap(mentions: DataFrame, k: int = 5) -> DataFrame:
    """Return each outlet's ``k`` nearest neighbours by Jaccard similarity of reported events."""
    members = mentions.select(
        F.col("source_name").alias("owner"), F.col("event_id").alias("item")
    )
    return find_nearest_sets(members, k).select(
        F.col("owner").alias("source_name"),
        "rank_no",
        F.col("partner").alias("partner_name"),
        "n_shared",
        "jaccard",
    )


def _build_follower_edges(coverage: DataFrame) -> DataFrame:
    """Build edges from each outlet to the first reporters of its events, weighted by frequency."""
    first_reports = first_row_per_group(
        coverage, ["event_id"], [F.asc_nulls_last("first_ts"), "source_name"]
    )
    leaders = first_reports.select("event_id", F.col("source_name").alias("dst"))
    reporters = coverage.select("event_id", F.col("source_name").alias("src"))
    edges = (
        skew_join(reporters, leaders.hint("merge"), ["event_id"])
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    return materialize(edges, "outlet-follows")


def outlet_influence_rank(mentions: DataFrame) -> DataFrame:
    """Compute outlet PageRank, treating an event's later reporters as followers of its first."""
    coverage = _event_outlet_coverage(mentions.dropna(subset=["mention_ts"]))
    edges = _build_follower_edges(coverage)
    scores = page_rank(
        coverage.select(F.col("source_name").alias("node")).distinct(), edges
    )
    follower_counts = edges.groupBy(F.col("dst").alias("node")).count()
    return scores.join(follower_counts.hint("merge"), "node", "left").select(
        F.col("node").alias("source_name"),
        F.zeroifnull("count").alias("n_followers"),
        "score",
    )


def outlet_communities(mentions: DataFrame) -> DataFrame:
    """Detect communities of outlets that tend to report the same events, using Louvain.

    A community is named after its most active outlet. An outlet that shares no event with another
    forms a singleton community.
    """
    # The graph is built on 64-bit hashes of the names, which are much cheaper to join.
    coverage = _event_outlet_coverage(mentions).withColumn(
        "node", F.xxhash64("source_name")
    )
    labels = louvain(
        _build_outlet_event_graph(coverage.select("event_id", "node"))
    ).toDF("node", "label")
    outlets = (
        coverage.groupBy("source_name", "node")
        .agg(F.count("*").alias("n_events"))
        .join(labels, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    communities = outlets.groupBy("label").agg(
        F.min_by("source_name", F.struct(-F.col("n_events"), "source_name")).alias(
            "community"
        ),
        F.count("*").alias("community_size"),
    )
    return outlets.join(communities, "label").select(
        "source_name", "community", "community_size", "n_events"
    )


def _build_outlet_event_graph(coverage: DataFrame) -> DataFrame:
    """Build a bipartite graph of outlets and their events, which avoids generating outlet pairs.

    Events reported by a single outlet connect no outlets and are excluded.
    """
    shared_events = coverage.groupBy("event_id").count().filter(F.col("count") > 1)
    edges = skew_join(
        coverage, shared_events.hint("merge"), ["event_id"], "left_semi"
    ).select(
        F.col("node").alias("src"),
        F.xxhash64(F.lit("event"), "event_id").alias("dst"),
        F.lit(1).alias("weight"),
    )
    return both_directions(edges)
