"""Test model accuracy on unseen data and check for leakage of future data."""

import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from storylink.functions.times import HOUR, shift_time
from storylink.models import forecasts, lifecycles, post_topics
from storylink.operators.matching import match_distinct_posts, match_normalized_urls
from storylink.sources.archive import (
    NEWS_EVENTS_SCHEMA,
    NEWS_MENTIONS_SCHEMA,
    SOCIAL_POSTS_SCHEMA,
    Archive,
)
from tests.support import (
    utc_timestamp,
    day,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

LONG_EVENTS_SQL = """
    SELECT event_id, count(*) FILTER (date_sub('minute', event_ts, mention_ts) >= 1440) > 0
    FROM news_events e LEFT JOIN news_mentions USING (event_id)
    WHERE e.slice_ts >= TIMESTAMPTZ '2015-08-15 00:00:00Z'
    GROUP BY event_id
"""
POSTS_PER_ARTICLE_SQL = """
    SELECT url, count(DISTINCT post_id), start >= TIMESTAMPTZ '2015-08-15 00:00:00Z'
    FROM (SELECT url, min(slice_ts) AS start FROM news_events WHERE url IS NOT NULL GROUP BY url)
    LEFT JOIN social_posts ON urls[1] = url
        AND post_ts > start + INTERVAL 1 HOUR AND post_ts <= start + INTERVAL 168 HOUR
    GROUP BY url, start
"""
LAG_DISTRIBUTION_SQL = """
    SELECT event_id, avg((lag < 1)::INT), avg((lag >= 1 AND lag < 6)::INT),
        avg((lag >= 6 AND lag < 24)::INT), avg((lag >= 24)::INT)
    FROM (SELECT *, (epoch_us(mention_ts) - epoch_us(event_ts)) / 3600e6 AS lag FROM news_mentions)
    WHERE lag IS NOT NULL
    GROUP BY event_id
"""


@pytest.fixture
def archive(spark, data_dir) -> Archive:
    return Archive(spark, str(data_dir / "sf0.01"))


def test_features_do_not_leak_future_data(archive):
    cutoff = F.lit(utc_timestamp("2015-08-20 12:00"))
    posts = archive.posts.filter(F.col("received_at") <= cutoff)
    events, mentions = (
        df.filter(F.col("slice_ts") <= cutoff)
        for df in (archive.events, archive.mentions)
    )

    def collect_features(examples):
        return collect_sorted_rows(
            examples.filter(shift_time("start", HOUR) <= cutoff).drop(
                "is_long", "n_posts"
            )
        )

    assert collect_features(
        forecasts.build_coverage_examples(events, mentions)
    ) == collect_features(
        forecasts.build_coverage_examples(archive.events, archive.mentions)
    )
    assert collect_features(
        forecasts.build_sharing_examples(posts, events, mentions)
    ) == collect_features(
        forecasts.build_sharing_examples(
            archive.posts, archive.events, archive.mentions
        )
    )


@pytest.mark.parametrize("n_events", [0, 3])
def test_lifecycle_clustering_handles_fewer_distinct_points_than_clusters(
    spark, n_events
):
    noon = utc_timestamp("2015-08-01 12:00")
    mentions = make_df(
        spark, NEWS_MENTIONS_SCHEMA, [(n, noon, noon) for n in range(n_events)]
    )
    assert (
        collect_sorted_rows(lifecycles.cluster_lifecycles(mentions), "cluster_no")
        == [(0,)] * n_events
    )


def test_topic_model_separates_vocabularies_and_ignores_unusable_posts(spark):
    # Each synthetic post contains four words from its event's vocabulary, plus stop words.
    vocabularies = [
        "goal match league striker coach cup keeper final".split(),
        "vote ballot senate mayor party eu cabinet debate".split(),
    ]
    rng = random.Random(0)
    noon = utc_timestamp("2015-08-01 12:00")
    events = [
        {"event_id": n, "event_date": noon.date(), "url": f"u{n}"} for n in range(121)
    ]
    texts = [
        " of the in a ".join(rng.sample(vocabularies[n % 2], 4)) for n in range(120)
    ]
    posts = [(n, noon, [f"u{n}"], text) for n, text in enumerate(texts)]
    unusable_posts = [
        (200, noon, ["u120"], None),
        (201, noon, ["u120"], "@goal http://vote.example 😀"),
        (202, None, ["u0"], "vote ballot senate"),
        (203, noon, None, "vote ballot senate"),
    ]
    all_posts = make_df(spark, SOCIAL_POSTS_SCHEMA, posts + posts[:5] + unusable_posts)
    event_topics = post_topics.extract_event_topics(
        all_posts, make_df(spark, NEWS_EVENTS_SCHEMA, events), 2
    )
    assert collect_sorted_rows(event_topics.filter(F.isnull("topic_no"))) == [
        (120, None, None, None)
    ]
    dominant_topics = collect_sorted_rows(
        event_topics.filter(F.col("share") > 0.5), "event_id", "top_words"
    )
    assert [event_id for event_id, _ in dominant_topics] == list(range(120))
    assert all(
        set(words.split()) == set(vocabularies[event_id % 2])
        for event_id, words in dominant_topics
    )


def test_most_frequent_words_rank_first_in_their_topics(spark):
    # Each synthetic post contains the first word of its event's vocabulary and two of the others.
    vocabularies = [
        "goal match league striker coach".split(),
        "vote ballot senate mayor party".split(),
    ]
    rng = random.Random(0)
    noon = utc_timestamp("2015-08-01 12:00")
    events = [
        {"event_id": n, "event_date": noon.date(), "url": f"u{n}"} for n in range(120)
    ]
    texts = [
        " ".join([top_word, *rng.sample(other_words, 2)])
        for top_word, *other_words in vocabularies * 60
    ]
    posts = make_df(
        spark,
        SOCIAL_POSTS_SCHEMA,
        [(n, noon, [f"u{n}"], text) for n, text in enumerate(texts)],
    )
    event_topics = post_topics.extract_event_topics(
        posts, make_df(spark, NEWS_EVENTS_SCHEMA, events), 2
    )
    dominant_topics = collect_sorted_rows(
        event_topics.filter(F.col("share") > 0.5), "event_id", "top_words"
    )
    assert [words.split()[0] for _, words in dominant_topics] == ["goal", "vote"] * 60


def test_topic_inference_runs_once_per_document(spark):
    term_counts = array_to_vector(F.array(F.col("id") % 2, 1 - F.col("id") % 2))
    documents = spark.range(0, 4, 1, 1).select("id", term_counts, F.lit(1.0))
    topic_shares = post_topics._infer_topic_shares(
        documents.toDF("event_id", "features", "n_words"), 2
    )
    assert get_physical_plan(topic_shares).count("UDF(UDF(") == 1
    assert set(collect_sorted_rows(topic_shares, "event_id")) == {
        (n,) for n in range(4)
    }
