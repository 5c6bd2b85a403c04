"""Tests comparing sketch-based estimates with exact counts."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from storylink.analytics import estimates
from storylink.plans import networks, reach
from storylink.sources.archive import NEWS_EVENTS_SCHEMA
from tests.support import (
    utc_timestamp,
    day,
    make_df,
    collect_sorted_rows,
    query_archive_rows,
)

EXACT_AUDIENCE_SQL = """
    SELECT keyword, coalesce(period, 'all'), count(*), count(DISTINCT user_id)
    FROM (
        SELECT unnest(list_distinct([actor1, actor2])) AS keyword,
            post_date::VARCHAR AS period, user_id
        FROM (
            SELECT *, (post_ts AT TIME ZONE 'UTC')::DATE AS post_date
            FROM social_posts JOIN news_events ON url = urls[1]
            WHERE post_date - event_date BETWEEN 0 AND 7 AND user_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY event_date DESC, event_id) = 1
        )
    )
    GROUP BY GROUPING SETS ((keyword, period), (keyword))
"""


@pytest.fixture(params=["plain", "odd"])
def archive(request, data_dir, odd_archive) -> str:
    return odd_archive if request.param == "odd" else str(data_dir / "sf0.1")


def test_keyword_audience(spark, archive):
    expected = sorted(query_archive_rows(archive, EXACT_AUDIENCE_SQL))
    actual = collect_sorted_rows(reach.approx_keyword_audience(spark, archive))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_stored_sketches_support_date_range_queries(spark, tmp_path):
    event = {"event_id": 1, "event_date": day("2015-08-01"), "actor1": "A", "url": "u"}
    for day_offset in (0, 1, 2, 2):
        posts_df = spark.range(40_000).select(
            F.col("id").alias("post_id"),
            F.lit(utc_timestamp(f"2015-08-0{day_offset + 1}")).alias("post_ts"),
            F.array(F.lit("u")).alias("urls"),
            (F.col("id") + 20_000 * day_offset).alias("user_id"),
        )
        estimates.store_audience_sketches(
            posts_df, make_df(spark, NEWS_EVENTS_SCHEMA, [event]), str(tmp_path)
        )
    result_df = estimates.estimate_audience_between(
        spark, str(tmp_path), day("2015-08-02"), day("2015-08-03")
    )
    assert collect_sorted_rows(result_df) == [
        ("A", 80_000, pytest.approx(60_000, rel=0.03))
    ]


def test_lag_quantiles(spark, archive):
    lags_by_outlet = dict(
        query_archive_rows(
            archive,
            "SELECT source_name, list(lag ORDER BY lag)"
            " FROM (SELECT *, date_sub('minute', event_ts, mention_ts) AS lag FROM news_mentions)"
            " WHERE source_name IS NOT NULL AND lag IS NOT NULL GROUP BY source_name",
        )
    )
    actual = collect_sorted_rows(networks.approx_lag_quantiles(spark, archive))
    assert {outlet: n for outlet, n, *_ in actual} == {
        outlet: len(lags) for outlet, lags in lags_by_outlet.items()
    }
    for outlet, n, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * n)
            max_rank = math.ceil((probability + 0.005) * n) + 1
            assert value in lags_by_outlet[outlet][max(min_rank - 1, 0) : max_rank]


def assert_heavy_hitter_links(
    actual: list[tuple], exact_counts: collections.Counter
) -> None:
    daily_totals = collections.Counter(date for date, _ in exact_counts.elements())
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for date, url, estimate, total in actual:
        assert total == daily_totals[date] and exact_counts[date, url] >= 0.005 * total
        assert abs(estimate - exact_counts[date, url]) <= 0.0025 * total


def test_frequent_links(spark, archive):
    link_rows = query_archive_rows(
        archive,
        "SELECT (post_ts AT TIME ZONE 'UTC')::DATE, unnest(urls) FROM social_posts",
    )
    exact_counts = collections.Counter(row for row in link_rows if None not in row)
    assert_heavy_hitter_links(
        collect_sorted_rows(reach.approx_heavy_links(spark, archive)), exact_counts
    )


def test_frequent_links_when_cardinality_exceeds_sketch_capacity(spark):
    # Half of the posts share 100 links with frequencies from 0 to 1%; the rest each have a unique link.
    link = F.when(F.col("id") % 2 == 0, F.floor(F.sqrt(F.col("id") / 21))).otherwise(
        -F.col("id")
    )
    posts_df = spark.range(200_000).select(
        F.lit(utc_timestamp("2015-08-01")).alias("post_ts"),
        F.array(link.cast("string")).alias("urls"),
    )
    exact_counts = collections.Counter(
        (day("2015-08-01"), urls[0]) for _, urls in collect_sorted_rows(posts_df)
    )
    assert_heavy_hitter_links(
        collect_sorted_rows(estimates.approx_frequent_links(posts_df)), exact_counts
    )
