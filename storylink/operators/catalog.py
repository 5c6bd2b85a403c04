"""Build the event catalog: news events with their coverage breadth and duration.

List columns remain arrays during processing and in stored tables. ``serialize_list_columns``
converts them to tab-delimited strings only for downstream consumers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylink.functions.text import keywords, join_with_tabs
from storylink.functions.times import (
    DAY,
    MINUTE,
    elapsed,
    timestamp_to_digits,
    truncating_divide,
)
from storylink.operators.ranking import first_row_per_group
from storylink.operators.skew import (
    HotKeys,
    find_hot_keys,
    broadcast_or_skew_join,
    skew_join,
)
from storylink.scratch import materialize_with_metrics

LIST_COLUMNS = ("source_names", "mention_urls")
EVENT_COLUMNS = ("keywords", "n_mentions", "n_articles", "url")
COVERAGE_COLUMNS = ("n_reports", "coverage_minutes", *LIST_COLUMNS)
SERVING_COLUMNS = ("event_id", "event_date", "day", *EVENT_COLUMNS, *COVERAGE_COLUMNS)


def mention_lag(unit: int) -> Column:
    """Return the lag from when an event was first seen to a mention of it, in whole units."""
    return elapsed("event_ts", "mention_ts", unit)


def legacy_lag(event_digits: Column, mention_digits: Column) -> Column:
    """Compute the legacy coverage metric that existing consumers expect.

    It treats the difference of two ``yyyyMMddHHmmss`` integers as seconds, so it is not a number
    of days: one day gives 11, and 15 minutes across a month boundary gives over 800.
    """
    return truncating_divide(mention_digits - event_digits, DAY)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate archived events, assuming rows with the same ``event_id`` are identical."""
    return events.dropDuplicates(["event_id"])


def latest_events(
    event_lines: DataFrame, key_cols: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Return the latest feed record for each event; later files supersede earlier ones."""
    return first_row_per_group(
        event_lines, key_cols, [F.desc("file_name"), F.desc("raw_line")]
    ).drop("raw_line")


def with_keywords(events: DataFrame) -> DataFrame:
    """Add each event's ``keywords``."""
    return events.withColumn("keywords", keywords())


def rollup_mentions(
    mentions: DataFrame, key_cols: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Aggregate mentions per event in one shuffle. Spark prunes unselected aggregates.

    Partial aggregation keeps everything small before the shuffle except ``mention_urls``, which
    has one entry per mention. Spark limits a value to 2 GB (about 20 million URLs), so select it
    only when the output requires it and use ``event_articles`` otherwise.
    """
    legacy_lag_expr = legacy_lag(
        timestamp_to_digits("event_ts"), timestamp_to_digits("mention_ts")
    )
    return mentions.groupBy(*key_cols).agg(
        F.count("*").alias("n_reports"),
        F.sort_array(F.collect_set("source_name")).alias("source_names"),
        F.sort_array(F.collect_list("mention_url")).alias("mention_urls"),
        F.max(mention_lag(MINUTE)).alias("coverage_minutes"),
        F.max(mention_lag(DAY)).alias("max_lag_days"),
        F.max(legacy_lag_expr).alias("max_lag_legacy"),
    )


def event_articles(mentions: DataFrame) -> DataFrame:
    """Return one row per event and article. This long format scales to events of any size."""
    return (
        mentions.dropna(subset=["mention_url"])
        .groupBy("event_id", "mention_url")
        .agg(
            F.count("*").alias("n_reports"),
            F.min("mention_ts").alias("first_report_ts"),
            F.max("mention_ts").alias("last_report_ts"),
        )
    )


def count_reports(mentions: DataFrame) -> DataFrame:
    """Count mentions and distinct outlets per event without collecting arrays."""
    return mentions.groupBy("event_id").agg(
        F.count("*").alias("n_reports"),
        F.count_distinct("source_name").alias("n_outlets"),
    )


def join_event_mentions(
    events: DataFrame, mentions: DataFrame, join_keys: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Build the catalog by adding keywords and mention aggregates to events.

    ``events`` must be unique on ``join_keys``. Events without mentions get null aggregates, and
    mentions of unknown events are dropped.
    """
    return with_keywords(events).join(
        rollup_mentions(mentions, join_keys), list(join_keys), "left"
    )


def serialize_list_columns(df: DataFrame) -> DataFrame:
    """Convert the source and article arrays to tab-delimited strings."""
    return df.withColumns(
        {name: join_with_tabs(name) for name in LIST_COLUMNS if name in df.columns}
    )


def to_serving_rows(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    """Project the catalog to the serving schema used by lookups and enriched posts."""
    return (
        serialize_list_columns(catalog)
        .withColumn("day", F.dayofmonth("event_date"))
        .select(*SERVING_COLUMNS, *extra_cols)
    )


def serving_table(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Build the serving table from archived events and mentions."""
    return to_serving_rows(join_event_mentions(deduplicate_events(events), mentions))


def with_serving_columns(
    df: DataFrame, events: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Enrich each row with the serving columns for its ``event_id``, computed from the archive.

    Only events referenced by ``df`` are aggregated, to avoid building unused article lists.
    """
    df, metrics = materialize_with_metrics(df, "event-rows", n_rows=F.count("*"))
    join_keys = ["event_id"]
    id_bytes = 32 * metrics["n_rows"]
    event_ids = df.select(join_keys).distinct()
    reports = mentions.select(
        "event_id", "event_ts", "mention_ts", "source_name", "mention_url"
    )
    serving = serving_table(
        broadcast_or_skew_join(
            events, event_ids, id_bytes, join_keys, "left_semi", HotKeys(join_keys, {})
        ),
        broadcast_or_skew_join(reports, event_ids, id_bytes, join_keys, "left_semi"),
    )
    return skew_join(
        df, serving, join_keys, hot=find_hot_keys(df, join_keys, metrics["n_rows"])
    )
