"""Look up events by URL and date range.

Requests have ``lookup_id``, ``url``, ``date_from`` and ``date_to``; both bounds are inclusive.
URLs are compared literally, so quotes and wildcards have no special meaning.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylink.functions.text import keywords
from storylink.operators.skew import find_hot_keys, skew_join


def with_default_date_range(
    requests: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Fill null ``date_from`` and ``date_to`` values with the given defaults."""
    return requests.withColumns(
        {
            "date_from": F.coalesce("date_from", F.lit(start_date)),
            "date_to": F.coalesce("date_to", F.lit(end_date)),
        }
    )


def _in_date_range() -> Column:
    return F.col("event_date").between(F.col("date_from"), F.col("date_to"))


def lookup_by_url(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest matching event for each request, if any, breaking ties by lowest id."""
    next_date = F.lead("event_date").over(
        Window.partitionBy("url").orderBy("event_date")
    )
    daily_events = (
        events.dropna(subset=["url", "event_date"])
        .groupBy("url", "event_date")
        .agg(
            F.min("event_id").alias("event_id"),
            F.min_by(keywords(), "event_id").alias("keywords"),
        )
        .withColumn("next_date", next_date)
    )
    is_latest = F.col("next_date").isNull() | (F.col("next_date") > F.col("date_to"))
    matches = skew_join(
        requests, daily_events, ["url"], condition=_in_date_range() & is_latest
    )
    return matches.select("lookup_id", "event_id", "url", "keywords")


def filter_by_url_and_date(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all catalog rows matching a request's URL and date range, with its ``lookup_id``.

    Requests are first joined to the dates on which their URL has events, so a request for a
    continuously updated page is never compared with events outside its range.
    """
    hot_keys = find_hot_keys(requests, ["url"])
    url_dates = catalog.select("url", "event_date").distinct()
    request_dates = skew_join(
        requests, url_dates, ["url"], condition=_in_date_range(), hot=hot_keys
    )
    matches = skew_join(request_dates, catalog, ["url", "event_date"], hot=hot_keys)
    return matches.select("lookup_id", *catalog.columns)
