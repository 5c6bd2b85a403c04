"""Boundary tests with synthetic posts exactly at, just before and just after each time cutoff."""

import pytest

from storylink.plans import matching, reach, streams
from tests.odd_archive import write_archive
from tests.support import utc_timestamp, day, collect_sorted_rows

NOON = utc_timestamp("2015-08-01 12:00")
POST_TIMES = {
    1: utc_timestamp("2015-08-01 05:59:59"),
    2: utc_timestamp("2015-08-01 06:00:00"),
    3: utc_timestamp("2015-08-01 11:59:59.500"),
    4: NOON,
    5: utc_timestamp("2015-08-01 12:00:01"),
}


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    """One event delivered at noon, mentioned then and a second later; posts arrive with no delay."""
    return write_archive(
        tmp_path_factory.mktemp("boundaries"),
        news_events=[
            {"event_id": 7, "event_date": NOON.date(), "url": "u", "slice_ts": NOON}
        ],
        news_mentions=[
            (7, NOON, NOON, "a.example", "u", NOON),
            (7, NOON, NOON, None, None, NOON),
            (7, NOON, POST_TIMES[5], "b.example", "v", NOON),
        ],
        social_posts=[
            (post_id, ts, ["u"], "", 1, None, ts) for post_id, ts in POST_TIMES.items()
        ],
    )


def test_post_waits_exactly_six_hours_for_late_event(spark, archive):
    actual = collect_sorted_rows(
        streams.stream_match_waiting(spark, archive), "post_id", "waited"
    )
    assert actual == [(2, True), (3, True), (4, False), (5, False)]


def test_live_match_includes_event_delivered_at_same_timestamp(spark, archive):
    outcomes = collect_sorted_rows(
        matching.rematch_late_events(spark, archive), "post_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == ["recovered"] * 3 + ["kept"] * 2


def test_mention_at_post_timestamp_counts_as_source(spark, archive):
    sources_df = reach.sources_at_post_time(spark, archive).drop("post_ts", "event_id")
    assert collect_sorted_rows(sources_df)[2:] == [
        (3, 0, 0, None),
        (4, 2, 1, NOON),
        (5, 3, 2, POST_TIMES[5]),
    ]


def test_subsecond_lead_does_not_count_as_preceding_news(spark, archive):
    assert collect_sorted_rows(reach.news_to_post_delay(spark, archive)) == [
        (day("2015-08-01"), 5, 2, 0, 1)
    ]
