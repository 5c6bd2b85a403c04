"""An append-only table of ingested events, used to match posts while news is still arriving."""

from pyspark.sql import DataFrame, SparkSession

from storylink.functions.text import keywords
from storylink.sources.tables import Table
from storylink.streaming.enrich import read_candidate_events

DELIVERED_EVENTS_SCHEMA = (
    "event_id bigint, url string, keywords string, slice_ts timestamp, event_date date"
)


def open_event_store(spark: SparkSession, path: str) -> Table:
    """Open the event store at ``path``, creating it if it does not exist."""
    return Table.open_or_create(
        spark, path, DELIVERED_EVENTS_SCHEMA, "event_date", ["url"]
    )


def matchable_events(events: DataFrame) -> DataFrame:
    """Project events that have a URL and a date to the store's schema. Supports streaming."""
    return events.dropna(subset=["url", "event_date"]).select(
        "event_id", "url", keywords().alias("keywords"), "slice_ts", "event_date"
    )


def add_events(events: DataFrame, path: str) -> None:
    """Append events to the store at ``path``. Duplicates do not affect match results."""
    open_event_store(events.sparkSession, path).append(matchable_events(events))


def read_events_for_links(links: DataFrame, path: str) -> DataFrame:
    """Read candidate events for a batch of links from the latest version of the store."""
    return read_candidate_events(links, Table.open(links.sparkSession, path).read)
