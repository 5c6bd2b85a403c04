"""Keyword analytics across news and posts. An event's keywords are its actors."""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylink.functions.text import keyword_list, words
from storylink.functions.times import utc_date
from storylink.operators.catalog import deduplicate_events, count_reports
from storylink.operators.matching import LOOKBACK_DAYS, match_distinct_posts
from storylink.operators.skew import find_hot_keys, skew_join
from storylink.scratch import materialize, materialize_with_metrics

# Broadcast keywords up to this total size to avoid shuffling the posts' n-grams.
MAX_BROADCAST_BYTES = 32 << 20


def actor_pairs(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the event count, report count and date range of each pair of co-occurring actors."""
    pair_events = deduplicate_events(events.filter(F.col("actor1") != F.col("actor2")))
    pair_cols = [
        F.least("actor1", "actor2").alias("actor_a"),
        F.greatest("actor1", "actor2").alias("actor_b"),
    ]
    return (
        pair_events.join(count_reports(mentions), "event_id", "left")
        .groupBy(*pair_cols)
        .agg(
            F.count("*").alias("n_events"),
            F.zeroifnull(F.sum("n_reports")).alias("n_reports"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )


def _daily_keyword_stats(events: DataFrame) -> DataFrame:
    """Return the event count and minimum event id per keyword and event date."""
    dated_events = events.dropna(subset=["event_date"]).select(
        "event_id", "event_date", "actor1", "actor2"
    )
    return (
        dated_events.distinct()
        .withColumn("keyword", F.explode(keyword_list()))
        .groupBy("keyword", "event_date")
        .agg(F.count("*").alias("n_events"), F.min("event_id").alias("event_id"))
    )


def matched_keywords(
    posts: DataFrame, events: DataFrame, *post_columns: str
) -> DataFrame:
    """Return one row per distinct matched post and ``keyword`` of its event."""
    matches = match_distinct_posts(posts, events, post_columns, ["actor1", "actor2"])
    return matches.select(
        F.explode(keyword_list()).alias("keyword"), "post_date", *post_columns
    )


def keyword_daily_trend(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Count events and posts per keyword and day, with rolling sums of the previous seven days."""
    event_counts = (
        _daily_keyword_stats(events)
        .withColumnRenamed("event_date", "trend_date")
        .drop("event_id")
    )
    post_counts = (
        matched_keywords(posts, events)
        .groupBy("keyword", F.col("post_date").alias("trend_date"))
        .agg(F.count("*").alias("n_posts"))
    )
    daily = event_counts.join(post_counts, ["keyword", "trend_date"], "full").fillna(0)
    prior_week_window = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("trend_date"))
        .rangeBetween(-7, -1)
    )
    return daily.withColumns(
        {
            "prior_events": F.zeroifnull(F.sum("n_events").over(prior_week_window)),
            "prior_posts": F.zeroifnull(F.sum("n_posts").over(prior_week_window)),
        }
    )


def keyword_cross_search(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Find posts containing a keyword from the past week's news, with the keyword's latest event.

    Texts are split into n-grams of the keywords' lengths and looked up with an equi-join, so the
    cost does not grow with the number of keywords. Events are pre-aggregated per keyword and day
    before the join with posts.
    """
    keyword_stats = materialize(_daily_keyword_stats(events), "keyword-days")
    hits = _find_keywords_in_text(posts, keyword_stats.select("keyword").distinct())
    eligible_dates = F.sequence("event_date", F.date_add("event_date", LOOKBACK_DAYS))
    recent_events = (
        keyword_stats.withColumn("post_date", F.explode(eligible_dates))
        .groupBy("keyword", "post_date")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.max_by("event_id", "event_date").alias("event_id"),
        )
    )
    joined = skew_join(
        materialize(hits, "named-keywords"), recent_events, ["keyword", "post_date"]
    )
    return joined.drop("post_date")


def _find_keywords_in_text(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per distinct post and keyword that occurs as a phrase in its text."""
    tokenized = keywords.withColumn("words", words("keyword")).filter(
        F.size("words") > 0
    )
    phrases, metrics = materialize_with_metrics(
        tokenized.withColumn("phrase", F.array_join("words", " ")),
        "keyword-phrases",
        lengths=F.collect_set(F.size("words")),
        n_bytes=F.zeroifnull(
            F.sum(F.octet_length("keyword") + F.octet_length("phrase"))
        ),
    )
    to_ngrams = functools.partial(
        _explode_ngrams, lengths=list(metrics["lengths"]) or [1]
    )
    if metrics["n_bytes"] <= MAX_BROADCAST_BYTES:
        hits = to_ngrams(posts).join(F.broadcast(phrases), "phrase")
    else:
        hot_ngrams = find_hot_keys(posts, ["phrase"], derive=to_ngrams)
        hits = skew_join(to_ngrams(posts), phrases, ["phrase"], hot=hot_ngrams)
    return hits.select("post_id", "keyword", "post_date").distinct()


def _explode_ngrams(posts: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode each post's full text into word n-grams of the given lengths."""
    tokenized = posts.dropna(subset=["post_ts", "full_text"]).select(
        "post_id",
        utc_date("post_ts").alias("post_date"),
        words("full_text").alias("words"),
    )
    last_start = F.size("words") - F.col("n_words") + 1
    return (
        tokenized.withColumn("n_words", F.explode(F.lit(lengths)))
        .filter(last_start >= 1)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "post_id",
            "post_date",
            F.concat_ws(" ", F.slice("words", "start", "n_words")).alias("phrase"),
        )
    )
