"""Test message serialization and topics. Malformed payloads and broker addresses are synthetic."""

import datetime
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storylink.sources.messages import ENRICHED_LAYOUT, POST_LAYOUT
from storylink.sources.post_files import extract_posts
from storylink.sources.topics import (
    FolderTopic,
    KafkaTopic,
    to_messages,
    from_kafka_records,
    open_topic,
    synthetic_partition_key,
    to_kafka_records,
)
from tests.support import UTC, utc_timestamp, make_df, collect_sorted_rows

POSTS_SCHEMA = "post_ts timestamp, urls array<string>, text string"
nullable_strings = st.none() | st.text()
whole_second_timestamps = st.datetimes(
    datetime.datetime(1900, 1, 1), datetime.datetime(2200, 1, 1)
).map(lambda ts: ts.replace(microsecond=0, tzinfo=UTC))


def create_payload_df(spark, *payloads):
    return make_df(spark, "msg_value string", [(payload,) for payload in payloads])


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | whole_second_timestamps,
            st.none() | st.lists(nullable_strings),
            nullable_strings,
        ),
        min_size=5,
    )
)
def test_post_payload_round_trips(spark, records):
    posts = make_df(spark, POSTS_SCHEMA, records)
    assert collect_sorted_rows(
        POST_LAYOUT.readable(to_messages(posts, POST_LAYOUT.payload())),
        *POST_LAYOUT.slots,
    ) == collect_sorted_rows(posts)


def test_enriched_payload_is_plain_json_array(spark):
    field_values = [
        "20150812 09:30:00",
        ["u", None],
        'é\t"x"',
        10**18 - 1,
        10,
        "",
        6,
        5,
        "u",
        None,
        -3,
        "a\tb",
        None,
    ]
    reencoded = ENRICHED_LAYOUT.readable(
        create_payload_df(spark, json.dumps(field_values))
    ).select(ENRICHED_LAYOUT.payload())
    assert json.loads(reencoded.first()[0]) == field_values


def test_payload_must_be_single_json_array_of_expected_length(spark):
    valid = '[null, [], "x"]'
    malformed = [
        valid[:-1],
        valid * 2,
        f"{valid},{valid}",
        valid + "]",
        valid + " x",
        "[null, [], 'x']",
    ]
    wrong_format = [
        "[1, 2]",
        "[1, 2, 3, 4]",
        "[NaN, 1, 2]",
        '{"a": 1}',
        json.dumps(valid),
        "",
        None,
    ]
    messages = create_payload_df(spark, valid, f" {valid}\n", *malformed, *wrong_format)
    assert collect_sorted_rows(POST_LAYOUT.readable(messages), "msg_value") == [
        (f" {valid}\n",),
        (valid,),
    ]


def test_fields_with_wrong_type_decode_to_null(spark):
    messages = create_payload_df(
        spark, '[20150812, "u", 5]', '[true, [1, "u", ["v"], null], {"a": 1}]'
    )
    assert collect_sorted_rows(POST_LAYOUT.readable(messages), *POST_LAYOUT.slots) == [
        (None, None, None),
        (None, (None, "u", None, None), None),
    ]


@pytest.mark.parametrize(
    "written, number",
    [
        ("7", 7),
        ('"-07"', -7),
        ("7.0", None),
        ("7e0", None),
        ("true", None),
        ("1" * 19, None),
    ],
)
def test_numeric_fields_accept_only_quoted_or_unquoted_integers(spark, written, number):
    message = create_payload_df(spark, f"[null, null, null, {written}{', null' * 9}]")
    assert collect_sorted_rows(ENRICHED_LAYOUT.readable(message), "event_id") == [
        (number,)
    ]


def test_extract_posts_preserves_parseable_fields(spark):
    created_at = '"created_at": "Wed Aug 12 09:30:00 +0000 2015"'
    entities = '"entities": {"urls": [{"expanded_url": "u"}, {}, 5]}'
    lines = [
        f'{{{created_at}, {entities}, "full_text": "a"}}',
        f'{{"quoted_status": {{{created_at}}}, "entities": "none", "full_text": "b"}}',
        f'{{{created_at}, "full_text": "cut"',
        f"[{{{created_at}}}]",
        " \t",
        '{"full_text": "c"}{"full_text": "glued"}',
        '{"id": 1, "id": 2, "full_text": "d"}',
        '{"entities": {/"urls": []}, "full_text": "e"}',
    ]
    posts = extract_posts(
        make_df(spark, "line_no int, raw_line string", list(enumerate(lines)))
    )
    assert collect_sorted_rows(posts) == [
        (0, utc_timestamp("2015-08-12 09:30"), ("u", None, None), "a"),
        (1, None, None, "b"),
        (2, None, None, None),
        (3, None, None, None),
        (5, None, None, None),
        (6, None, None, "d"),
        (7, None, None, None),
    ]


def test_duplicate_json_key_does_not_affect_other_fields(spark):
    message = create_payload_df(spark, '["20150801 10:00:00",["u"],{"a":1,"a":2}]')
    assert collect_sorted_rows(POST_LAYOUT.readable(message), *POST_LAYOUT.slots) == [
        (utc_timestamp("2015-08-01 10:00"), ("u",), None)
    ]
    entities = '{"hashtags": [], "hashtags": [], "urls": [{"expanded_url": "u", "n": 1, "n": 2}]}'
    line = make_df(
        spark, "raw_line string", [(f'{{"full_text": "t", "entities": {entities}}}',)]
    )
    assert collect_sorted_rows(extract_posts(line)) == [(None, ("u",), "t")]


def test_injected_end_marker_does_not_bypass_json_validation(spark):
    valid = '["20150801 10:00:00",["u"],"t"]'
    suffixes = [
        ",[]] junk",
        ',["_end"]] junk',
        ',["_end"]]',
        r',["\u005fend"]]',
        ',["',
        ',"',
    ]
    assert (
        collect_sorted_rows(
            POST_LAYOUT.readable(
                create_payload_df(spark, *(valid + suffix for suffix in suffixes))
            )
        )
        == []
    )
    suffixes = [
        ',{"_end":true}]} junk',
        '],"items":[{"full_text":"other"}',
        ',{"_end":true}],"x":[1',
    ]
    lines = make_df(
        spark,
        "raw_line string",
        [('{"full_text":"t"}' + suffix,) for suffix in suffixes],
    )
    assert collect_sorted_rows(extract_posts(lines)) == [(None, None, None)] * 3


def test_json_like_strings_round_trip_as_strings(spark):
    json_like_strings = [
        '{"v":',
        ',"v":',
        ',"end":0}',
        "v",
        "s",
        "",
        "\\",
        '\\"',
        "[1]",
        "5",
        "null",
        "x,",
    ]
    posts = make_df(
        spark,
        POSTS_SCHEMA,
        [(None, json_like_strings, text) for text in json_like_strings],
    )
    messages = to_messages(posts, POST_LAYOUT.payload())
    assert {
        json.loads(value)[2] for (value,) in collect_sorted_rows(messages, "msg_value")
    } == set(json_like_strings)
    assert collect_sorted_rows(
        POST_LAYOUT.readable(messages), *POST_LAYOUT.slots
    ) == collect_sorted_rows(posts)


def test_140_mb_url_list_round_trips(spark):
    article_url = 'https://outlet.example/"é"/story\t'
    n_articles = (140_000_000 // len(article_url) + F.col("id")).cast("int")
    serving_row = spark.range(1, numPartitions=1).select(
        *(
            F.lit(None).cast("long").alias(name)
            for name in list(ENRICHED_LAYOUT.slots)[1:-1]
        ),
        F.lit(None).cast("timestamp").alias("post_ts"),
        F.repeat(F.lit(article_url), n_articles).alias("mention_urls"),
    )
    decoded = ENRICHED_LAYOUT.readable(
        to_messages(serving_row, ENRICHED_LAYOUT.payload())
    )
    assert collect_sorted_rows(decoded, F.md5("mention_urls")) == collect_sorted_rows(
        serving_row, F.md5("mention_urls")
    )


def test_folder_topic_publishes_idempotently_with_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for publication_id in ("first", "second", "first"):
        messages = to_messages(
            spark.range(0, 6, numPartitions=2), F.lit(publication_id)
        )
        topic.publish(messages, publication_id)
    stored_rows = collect_sorted_rows(
        topic.read(spark), "msg_partition", "msg_offset", "msg_value"
    )
    assert len({row[:2] for row in stored_rows}) == 12
    assert [row[2] for row in stored_rows] == (["first"] * 3 + ["second"] * 3) * 2


def test_synthetic_keys_partition_identical_messages_evenly(spark):
    messages = to_messages(spark.range(6_000), F.lit("same"), synthetic_partition_key())
    partition_sizes = collect_sorted_rows(
        messages.groupBy(F.pmod(F.hash("msg_key"), F.lit(6))).count(), "count"
    )
    assert len(partition_sizes) == 6 and all(
        800 < size < 1_200 for (size,) in partition_sizes
    )


def test_open_topic_parses_addresses(spark):
    assert open_topic("/data/posts") == FolderTopic("/data/posts")
    topic = open_topic("kafka://a.example:9092,b.example:9092/posts")
    assert topic == KafkaTopic("a.example:9092,b.example:9092", "posts")
    assert topic.read_options(spark)["startingOffsets"] == "earliest"
    assert topic.write_options(spark)["kafka.acks"] == "all"
    with pytest.raises(ValueError):
        open_topic("kafka://a.example:9092")


def test_kafka_records_map_to_messages_and_back(spark):
    records = make_df(
        spark,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        [
            (b"1", "é".encode(), 2, 7, utc_timestamp("2015-08-01")),
            (None, b"\xff", 0, 0, utc_timestamp("2015-08-01")),
        ],
    )
    messages = from_kafka_records(records)
    assert collect_sorted_rows(messages) == [
        (0, 0, None, None, utc_timestamp("2015-08-01")),
        (2, 7, "1", "é", utc_timestamp("2015-08-01")),
    ]
    assert collect_sorted_rows(to_kafka_records(messages)) == [
        (None, None),
        (b"1", "é".encode()),
    ]
