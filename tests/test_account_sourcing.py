"""Tests for the account sourcing report: counts on synthetic edge cases, and shuffle schemas."""

import pytest

from storylink.analytics.reach import account_sourcing
from storylink.operators.skew import ROWS_PER_SALT_SETTING
from tests.support import (
    utc_timestamp,
    day,
    make_df,
    collect_sorted_rows,
    settings,
    get_shuffle_schemas,
)

FIRST = day("2015-08-01")
SECOND = day("2015-08-02")
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def events(spark):
    hot_url_rows = [(n, FIRST if n < 20 else SECOND, "live") for n in range(10, 30)]
    edge_case_rows = [
        (1, FIRST, "one"),
        (1, FIRST, "one"),
        (2, None, "undated"),
        (3, FIRST, None),
    ]
    return make_df(
        spark,
        "event_id bigint, event_date date, url string",
        hot_url_rows + edge_case_rows,
    )


@pytest.fixture
def posts(spark):
    noon = utc_timestamp("2015-08-01 12:00")
    next_noon = utc_timestamp("2015-08-02 12:00")
    records = [
        (1, noon, ["one"], 1),
        (2, noon, ["one", "live"], 1),
        (3, noon, ["live"], 1),
        (4, next_noon, ["live"], 1),
        (5, noon, ["undated"], 1),
        (6, noon, [""], 2),
        (7, None, ["one"], 2),
        (8, noon, [None, "one"], 3),
        (9, noon, [], 3),
        (10, noon, None, 3),
        (11, noon, ["one"], None),
    ]
    schema = "post_id bigint, post_ts timestamp, urls array<string>, user_id bigint"
    return make_df(spark, schema, records * 2)


@pytest.mark.parametrize("rows_per_salt", ["5", "20000"])
def test_duplicates_count_once_and_nulls_never_match(
    spark, posts, events, rows_per_salt
):
    with settings(spark, {**NO_BROADCAST_CONF, ROWS_PER_SALT_SETTING: rows_per_salt}):
        actual = collect_sorted_rows(account_sourcing(posts, events))
    assert actual == [(1, 5, 5, 4, 3, 0.8), (2, 2, 1, 0, 0, 0.0), (3, 3, 0, 0, 0, None)]


def test_urls_are_not_shuffled_after_event_matching(spark, posts, events):
    with settings(spark, NO_BROADCAST_CONF):
        shuffle_schemas = get_shuffle_schemas(account_sourcing(posts, events))
    [matched_schema] = [
        schema
        for schema in shuffle_schemas
        if "post_id" in schema and "_stretch" not in schema
    ]
    assert "string" not in matched_schema
