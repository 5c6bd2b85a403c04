"""Tests for field formats, time arithmetic and URL expressions. Malformed values are synthetic."""

import pytest
from pyspark.sql import functions as F

from storylink.functions import formats, links, text, times
from tests.support import utc_timestamp, day, make_df, collect_sorted_rows


def evaluate_column_function(spark, column_fn, values, data_type="string") -> dict:
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        collect_sorted_rows(
            input_df, "value", column_fn(F.col("value")).alias("result")
        )
    )


@pytest.mark.parametrize(
    "parse, readable, unreadable",
    [
        (
            formats.parse_number,
            {"0": 0, "-007": -7, "9" * 18: 10**18 - 1},
            ["-", "+1", " 1", "1\n", "1.0", "1e3", "٣", "1" * 19],
        ),
        (
            formats.parse_day,
            {"20160229": day("2016-02-29"), "15821010": day("1582-10-10")},
            ["20150229", "2015081", "201508011", "2015-08-01", "00000101"],
        ),
        (
            formats.parse_stamp,
            {"20150308023000": utc_timestamp("2015-03-08 02:30")},
            ["20150801240000", "20150801235960", "20150801", "20151301000000"],
        ),
        (
            formats.parse_message_time,
            {"20150812 09:30:00": utc_timestamp("2015-08-12 09:30")},
            ["20150812 9:30:00", "20150812T09:30:00", "20150812 09:30:00 "],
        ),
        (
            formats.parse_feed_time,
            {
                "Wed Aug 12 09:30:00 +0000 2015": utc_timestamp("2015-08-12 09:30"),
                "Mon Aug 12 09:30:00 +0530 2015": utc_timestamp("2015-08-12 04:00"),
                "Thu Dec 31 23:00:00 -2300 2015": utc_timestamp("2016-01-01 22:00"),
            },
            [
                "Wed Aug 2 09:30:00 +0000 2015",
                "Wed aug 12 09:30:00 +0000 2015",
                "Xyz Aug 12 09:30:00 +0000 2015",
                "Wed Feb 30 09:30:00 +0000 2015",
                "Wed Aug 12 09:30:00 +0060 2015",
            ],
        ),
    ],
)
def test_parsers_accept_only_exact_format(spark, parse, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, "", None])}
    assert evaluate_column_function(spark, parse, expected) == expected


def test_timestamps_are_formatted_and_floored_in_utc(spark):
    values = [
        utc_timestamp("1969-12-31 23:59:59.500"),
        utc_timestamp("2015-03-08 02:44:59"),
        None,
    ]

    def evaluate(column_fn):
        results = evaluate_column_function(spark, column_fn, values, "timestamp")
        return [results[value] for value in values]

    assert evaluate(times.utc_date) == [day("1969-12-31"), day("2015-03-08"), None]
    assert evaluate(formats.format_message_time) == [
        "19691231 23:59:59",
        "20150308 02:44:59",
        None,
    ]
    assert evaluate(lambda ts: times.floor_time(ts, times.QUARTER_HOUR)) == [
        utc_timestamp("1969-12-31 23:45"),
        utc_timestamp("2015-03-08 02:30"),
        None,
    ]


def test_elapsed_time_is_truncated_toward_zero(spark):
    noon = F.lit(utc_timestamp("2015-08-01 12:00"))
    expected = {
        utc_timestamp("2015-08-01 12:01:59"): 1,
        utc_timestamp("2015-08-01 11:59:01"): 0,
        utc_timestamp("2015-08-01 11:58:01"): -1,
    }
    actual = evaluate_column_function(
        spark, lambda end: times.elapsed(noon, end, times.MINUTE), expected, "timestamp"
    )
    assert actual == expected


def test_url_normalization(spark):
    expected = {
        " HTTPS://WWW.News.example/A/b//#top ": "news.example/A/b",
        "news.example/a/?utm_source=x&&id=7&xutm_=1&utm_": "news.example/a?id=7&xutm_=1",
        "http://news.example?utm_a=1": "news.example",
        "http://News.example?Q=/a/?b#c?d": "news.example?Q=/a/?b",
        "http://www.www.É.example/": "www.É.example",
        "\thttp://a.example": "\thttp://a.example",
        "https://#x": "",
        None: None,
    }
    assert evaluate_column_function(spark, links.normal_url, expected) == expected


def test_link_host(spark):
    expected = {
        "HTTP://WWW.A.example:80/x": "a.example",
        "https://a.example?x": "a.example",
        " http://a.example": "",
        "ftp://a.example": "",
    }
    assert evaluate_column_function(spark, links.link_host, expected) == expected


def test_tokenization_preserves_accents_and_ignores_punctuation(spark):
    expected = {
        "D'ÉTAT, n°5 a_b": ("d", "état", "n", "5", "a", "b"),
        "-- 😀": (),
        None: None,
    }
    assert evaluate_column_function(spark, text.words, expected) == expected


def test_unpack_preserves_empty_elements(spark):
    expected = {"a\t\ta\t": ("a", "", "a", ""), "": (), None: None}
    assert evaluate_column_function(spark, text.unpack, expected) == expected
