"""Test the event catalog and matching logic against hand-computed results. URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from storylink.operators import catalog, lookups, matching
from storylink.sources.archive import (
    NEWS_EVENTS_SCHEMA,
    NEWS_MENTIONS_SCHEMA,
    URL_LOOKUPS_SCHEMA,
)
from storylink.sources.files import stream_parquet
from tests.support import utc_timestamp, day, make_df, collect_sorted_rows

A = "http://a.example/1"
B = "http://b.example/2"
C = "http://c.example/3"
URL_WITH_QUOTE = "http://d.example/o'clock"
POSTS_SCHEMA = "post_id bigint, post_ts timestamp, urls array<string>"

EVENTS = [
    (
        101,
        day("2015-08-10"),
        "IRELAND",
        "POLICE",
        6,
        2,
        5,
        A,
        utc_timestamp("2015-08-10 23:00"),
    ),
    (
        101,
        day("2015-08-10"),
        "IRELAND",
        "POLICE",
        6,
        2,
        5,
        A,
        utc_timestamp("2015-08-10 23:00"),
    ),
    (
        102,
        day("2015-08-10"),
        None,
        "COURT",
        2,
        1,
        2,
        A,
        utc_timestamp("2015-08-10 12:00"),
    ),
    (103, day("2015-08-05"), None, None, 1, 1, 1, B, utc_timestamp("2015-08-05")),
    (104, day("2015-07-30"), "DUBLIN", None, 4, 1, 3, C, utc_timestamp("2015-07-30")),
    (
        105,
        day("2015-08-12"),
        "BANK",
        "BANK",
        3,
        1,
        2,
        URL_WITH_QUOTE,
        utc_timestamp("2015-08-12"),
    ),
    (
        106,
        day("2015-08-14"),
        "IRELAND",
        None,
        1,
        1,
        1,
        A,
        utc_timestamp("2015-08-14 06:00"),
    ),
]
MENTIONS = [
    (
        101,
        utc_timestamp("2015-08-10 23:00"),
        utc_timestamp("2015-08-10 23:00"),
        "a.example",
        A,
    ),
    (
        101,
        utc_timestamp("2015-08-10 23:00"),
        utc_timestamp("2015-08-11 00:00"),
        "x.example",
        "http://x.example/9",
    ),
    (
        101,
        utc_timestamp("2015-08-10 23:00"),
        utc_timestamp("2015-08-12 11:00"),
        "x.example",
        "http://x.example/9",
    ),
    (
        102,
        utc_timestamp("2015-08-10 23:00"),
        utc_timestamp("2015-08-11 00:00"),
        "y.example",
        None,
    ),
    (
        104,
        utc_timestamp("2015-07-30 12:00"),
        utc_timestamp("2015-08-01 12:00"),
        "c.example",
        C,
    ),
    (105, utc_timestamp("2015-08-12 08:00"), None, "d.example", URL_WITH_QUOTE),
    (
        106,
        utc_timestamp("2015-08-14 06:00"),
        utc_timestamp("2015-08-15 06:00"),
        "a.example",
        A,
    ),
    (
        999,
        utc_timestamp("2015-08-10 00:00"),
        utc_timestamp("2015-08-10 00:15"),
        "z.example",
        "http://z.example/0",
    ),
]
# Post timestamp, URLs, and the expected event ID for first-link, day-of-month and any-link matching.
CASES = [
    ("2015-08-12 09:30:00", [A], 101, 101, 101),
    ("2015-08-15 09:30:00", [A], 106, 106, 106),
    ("2015-08-10 01:00:00", [A], 101, 101, 101),
    ("2015-08-09 23:59:59", [A], None, None, None),
    ("2015-08-12 23:59:59", [B], 103, 103, 103),
    ("2015-08-13 00:00:00", [B], None, None, None),
    ("2015-08-02 10:00:00", [C], 104, None, 104),
    ("2015-09-12 10:00:00", [A], None, 101, None),
    ("2015-08-12 10:00:00", [], None, None, None),
    ("2015-08-12 11:00:00", ["http://q.example/0", A], None, None, 101),
    ("2015-08-12 12:00:00", [None], None, None, None),
    ("2015-08-12 13:00:00", [URL_WITH_QUOTE], 105, 105, 105),
    ("2015-08-12 14:00:00", ["http://A.example/1"], None, None, None),
]


@pytest.fixture
def events(spark):
    return make_df(spark, NEWS_EVENTS_SCHEMA, EVENTS)


@pytest.fixture
def mentions(spark):
    return make_df(spark, NEWS_MENTIONS_SCHEMA, MENTIONS)


@pytest.fixture
def posts(spark):
    return make_df(
        spark,
        POSTS_SCHEMA,
        [(n, utc_timestamp(case[0]), case[1]) for n, case in enumerate(CASES)],
    )


def get_expected_matches(column_index: int) -> list[tuple]:
    return [
        (n, case[column_index]) for n, case in enumerate(CASES) if case[column_index]
    ]


def test_catalog_aggregates_mentions_per_event(events, mentions):
    catalog_df = catalog.join_event_mentions(
        catalog.deduplicate_events(events), mentions
    )
    metric_columns = ["n_reports", F.array_size("mention_urls"), "coverage_minutes"]
    assert collect_sorted_rows(
        catalog_df,
        "event_id",
        "keywords",
        *metric_columns,
        "max_lag_days",
        "max_lag_legacy",
    ) == [
        (101, "IRELAND,POLICE", 3, 3, 2160, 1, 21),
        (102, "COURT", 1, 0, 60, 0, 8),
        (103, "", None, None, None, None, None),
        (104, "DUBLIN", 1, 1, 2880, 2, 821),
        (105, "BANK,BANK", 1, 1, None, None, None),
        (106, "IRELAND", 1, 1, 1440, 1, 11),
    ]


def test_matches_by_first_link(posts, events, mentions):
    matches = matching.match_posts(posts, catalog.serving_table(events, mentions))
    assert collect_sorted_rows(matches, "post_id", "event_id") == get_expected_matches(
        2
    )
    assert matches.columns == [*posts.columns, *catalog.SERVING_COLUMNS]


def test_matches_by_day_of_month(posts, events):
    matches = matching.match_by_day_of_month(posts, events, day("2015-08-01"))
    assert collect_sorted_rows(matches, "post_id", "event_id") == get_expected_matches(
        3
    )


def test_matches_by_any_link(posts, events):
    assert collect_sorted_rows(
        matching.match_all_links(posts, events), "post_id", "event_id"
    ) == get_expected_matches(4)


def test_only_distinct_matching_deduplicates_posts(posts, events):
    duplicated_posts = posts.union(posts)
    assert matching.match_posts(
        duplicated_posts, catalog.deduplicate_events(events)
    ).count() == 2 * len(get_expected_matches(2))
    assert collect_sorted_rows(
        matching.match_distinct_posts(duplicated_posts, events), "post_id", "event_id"
    ) == get_expected_matches(2)


@pytest.mark.parametrize("lookback_days", [0, 7, 100])
def test_event_matches_throughout_lookback_window(spark, events, lookback_days):
    daily_posts = spark.range(-3, 120).select(
        F.timestamp_seconds(
            int(utc_timestamp("2015-08-05").timestamp()) + F.col("id") * 86_400
        ).alias("post_ts"),
        F.array(F.lit(B)).alias("urls"),
        "id",
    )
    matches = matching.match_posts(
        daily_posts, catalog.deduplicate_events(events), lookback_days
    )
    assert collect_sorted_rows(matches, "id") == [
        (age_days,) for age_days in range(lookback_days + 1)
    ]


def test_as_of_match_excludes_events_delivered_after_cutoff(spark, events):
    cutoffs = [
        "2015-08-10 11:59",
        "2015-08-10 12:00",
        "2015-08-10 23:00",
        "2015-08-14 06:00",
    ]
    links = make_df(
        spark,
        "id int, link string, post_date date, seen_until timestamp",
        [
            (n, A, day("2015-08-15"), utc_timestamp(cutoff))
            for n, cutoff in enumerate(cutoffs)
        ],
    )
    matches = matching.match_as_of(links, events, ["id"], how="left")
    assert collect_sorted_rows(matches, "id", "event_id") == [
        (0, None),
        (1, 102),
        (2, 101),
        (3, 106),
    ]


def test_matching_supports_stream_static_join(spark, posts, events, tmp_path):
    posts.write.parquet(str(tmp_path / "posts"))
    stream = stream_parquet(spark, str(tmp_path / "posts"), POSTS_SCHEMA)
    writer = matching.match_posts(
        stream, catalog.deduplicate_events(events)
    ).writeStream
    writer.trigger(availableNow=True).start(
        str(tmp_path / "matches"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "matches")), "post_id", "event_id"
    ) == get_expected_matches(2)


def test_lookups_filter_by_url_and_date_range(spark, events):
    request_rows = [
        (1, A, day("2015-08-01"), None),
        (2, A, day("2015-08-10"), day("2015-08-13")),
        (3, A, day("2015-08-14"), day("2015-08-10")),
        (4, URL_WITH_QUOTE, None, None),
        (5, "http://%", None, None),
    ]
    requests = lookups.with_default_date_range(
        make_df(spark, URL_LOOKUPS_SCHEMA, request_rows),
        day("2015-08-11"),
        day("2015-08-14"),
    )
    best_matches = lookups.lookup_by_url(requests, events)
    assert collect_sorted_rows(best_matches, "lookup_id", "event_id") == [
        (1, 106),
        (2, 101),
        (4, 105),
    ]
    all_matches = lookups.filter_by_url_and_date(
        requests, catalog.deduplicate_events(events)
    )
    assert collect_sorted_rows(all_matches, "lookup_id", "event_id") == [
        (1, 101),
        (1, 102),
        (1, 106),
        (2, 101),
        (2, 102),
        (4, 105),
    ]
