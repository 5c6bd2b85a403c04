"""Job that publishes a summary per matched post, for consumers that do not need source lists."""

from pyspark.sql import DataFrame

from storylink.operators.catalog import with_keywords
from storylink.operators.matching import (
    build_link_index,
    match_links,
    filter_matchable_links,
    with_match_keys,
)
from storylink.operators.skew import find_hot_keys
from storylink.sources.messages import POST_LAYOUT, SUMMARY_LAYOUT
from storylink.sources.topics import POSITION_COLUMNS, Topic, to_messages


def _extract_links(messages: DataFrame) -> DataFrame:
    links = filter_matchable_links(with_match_keys(POST_LAYOUT.readable(messages)))
    return links.select(*POSITION_COLUMNS, "post_ts", "post_date", "link", "text")


def publish_match_summaries(
    posts_topic: Topic, events: DataFrame, summary_topic: Topic
) -> None:
    """Match all posts in the topic; publish each match's time, link, text, keywords and event ID."""
    messages = posts_topic.read(events.sparkSession)
    hot_keys = find_hot_keys(messages, ["link"], derive=_extract_links)
    link_index = build_link_index(with_keywords(events), carry=["keywords"])
    matches = match_links(
        _extract_links(messages), link_index, hot=hot_keys
    ).withColumnRenamed("link", "first_link")
    summary_topic.publish(to_messages(matches, SUMMARY_LAYOUT.payload()))
