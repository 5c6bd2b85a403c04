"""Jobs that build and incrementally update the serving table used by lookups and the enricher.

The table is partitioned by event date and sorted by URL. Each row also stores metadata for later
merges: the source file of its event values, and how merges have changed it. Mentions that arrive
before their event are stored in a row with a null ``change_kind``, which is filtered out on read.

A delivery covers a few dozen events but touches many date partitions, so updates are merge-on-read:
each merge appends its roll-up to a *journal*, a second table that readers combine with the base
table. The journal is periodically compacted into the affected partitions, and a new one is started.
"""

import datetime
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.operators.catalog import (
    COVERAGE_COLUMNS,
    EVENT_COLUMNS,
    deduplicate_events,
    latest_events,
    rollup_mentions,
    to_serving_rows,
    with_keywords,
)
from storylink.operators.skew import HotKeys, broadcast_or_skew_join
from storylink.scratch import Workspace
from storylink.sources.files import empty_dataframe
from storylink.sources.lines import list_deliveries, read_lines
from storylink.sources.news_files import EVENTS, MENTIONS, Feed, parse_lines
from storylink.sources.tables import Table

STORED_EVENTS_SCHEMA = (
    "event_id bigint, event_date date, keywords string, n_mentions bigint, n_articles bigint,"
    " url string, n_reports bigint, coverage_minutes bigint, source_names array<string>,"
    " mention_urls array<string>, file_name string, change_kind string"
)
_EVENT_VALUE_COLUMNS = ("event_date", *EVENT_COLUMNS, "file_name")
# A "change" row holds one merge's delta for one event; a "file" row records a merged file.
_JOURNAL_SCHEMA = f"{STORED_EVENTS_SCHEMA}, kind string"
# Compaction interval: six hours at one delivery every 15 minutes.
MERGES_PER_FOLD = 24


def _open_or_create(spark: SparkSession, path: str) -> Table:
    # A table still being built must not appear empty, or the enricher would drop its posts.
    return Table.open_or_create(
        spark, path, STORED_EVENTS_SCHEMA, "event_date", ["url"], show_empty=False
    )


def _open_journal(table: Table, name: str | None = None) -> Table:
    """Open the named journal, defaulting to the one referenced by this table version."""
    path = f"{table.path}/journals/{name or table.notes.get('journal')}"
    return Table.open_or_create(
        table.spark, path, _JOURNAL_SCHEMA, "kind", show_empty=False
    )


def _with_coverage(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Full outer join events with mention roll-ups; ``file_name`` is null for mention-only rows."""
    event_values = with_keywords(events).select("event_id", *_EVENT_VALUE_COLUMNS)
    coverage = rollup_mentions(mentions).select("event_id", *COVERAGE_COLUMNS)
    return event_values.join(coverage, "event_id", "full")


def build_serving_table(events: DataFrame, mentions: DataFrame, target: str) -> None:
    """Build the serving table from archived events and mentions, overwriting existing data."""
    # The empty file name sorts first, so any delivered record takes precedence over the archive.
    serving_df = _with_coverage(
        deduplicate_events(events).withColumn("file_name", F.lit("")), mentions
    )
    serving_df = serving_df.withColumn(
        "change_kind", F.when(F.col("file_name").isNotNull(), "kept")
    )
    _open_or_create(events.sparkSession, target).replace(
        serving_df, notes={"journal": uuid.uuid4().hex}
    )


def read_serving_table(
    spark: SparkSession,
    path: str,
    dates: Iterable[datetime.date | str] | None = None,
    with_changes: bool = False,
) -> DataFrame:
    """Read the current serving rows for all or selected dates, optionally with ``change_kind``."""
    current_df = _read_current_rows(Table.open(spark, path), dates)
    return (
        to_serving_rows(current_df, "change_kind")
        if with_changes
        else to_serving_rows(current_df)
    )


def _read_current_rows(
    table: Table, dates: Iterable[datetime.date | str] | None
) -> DataFrame:
    """Read the table with its journal applied. Only the rows of changed events are shuffled."""
    journal = _open_journal(table)
    is_visible = F.col("change_kind").isNotNull()
    if not journal.notes.get("n_changes"):
        return table.read(dates).filter(is_visible)
    if dates is not None:
        requested_dates = {date and str(date) for date in dates}
        date_text = F.coalesce(F.col("event_date").cast("string"), F.lit(""))
        is_visible &= date_text.isin([date or "" for date in requested_dates])
        dates = requested_dates | {
            old for old, new in journal.notes["moves"] if new in requested_dates
        }
    base_df = table.read(dates)
    changes = journal.read(["change"])
    unchanged_df, changed_df = (
        _join_on_event(base_df, changes, journal.notes["n_changes"], how)
        for how in ("left_anti", "left_semi")
    )
    return unchanged_df.unionByName(_merge_changes(changed_df, changes)).filter(
        is_visible
    )


def _join_on_event(
    base_df: DataFrame, events: DataFrame, n_events: int, how: str
) -> DataFrame:
    join_keys = ["event_id"]
    return broadcast_or_skew_join(
        base_df,
        events.select(join_keys),
        32 * n_events,
        join_keys,
        how,
        HotKeys(join_keys, {}),
    )


def look_up_url(
    spark: SparkSession,
    path: str,
    url: str,
    first_day: datetime.date,
    last_day: datetime.date,
) -> DataFrame:
    """Query the serving table by URL and date range, best match first.

    Only partitions in the range are read. Files are sorted by URL, which enables data skipping.
    """
    table = Table.open(spark, path)
    available_dates = {*table.partitions, *_open_journal(table).notes.get("dates", [])}
    dates = [
        date for date in available_dates if str(first_day) <= date <= str(last_day)
    ]
    matches = to_serving_rows(_read_current_rows(table, dates)).filter(
        F.col("url") == url
    )
    return matches.orderBy(F.desc("event_date"), "event_id")


def merge_delivery(
    spark: SparkSession, events_folder: str, mentions_folder: str, target: str
) -> int:
    """Merge unprocessed files into the serving table and return the number of files merged.

    Partitions are rewritten only during compaction, every ``MERGES_PER_FOLD`` merges. File names
    are committed atomically with their rows, so the merge is idempotent across reruns and
    restarts. Files may arrive in any order and in any batches.
    """
    table = _open_or_create(spark, target)
    if table.version and "journal" not in table.notes:
        raise ValueError(
            f"{target} has no journal that tells which files it holds; build it anew"
        )
    journal = _open_journal(table)
    paths = {
        **list_deliveries(spark, events_folder, EVENTS.suffix),
        **list_deliveries(spark, mentions_folder, MENTIONS.suffix),
    }
    new_files = sorted(paths)
    if journal.version:
        merged_files = journal.read(["file"])
        unmerged_files = _build_file_entries(spark, new_files).join(
            merged_files, "file_name", "left_anti"
        )
        new_files = sorted(row.file_name for row in unmerged_files.collect())
    if table.version and not new_files:
        return 0

    def read_new_records(feed: Feed) -> DataFrame:
        feed_paths = [paths[name] for name in new_files if name.endswith(feed.suffix)]
        return parse_lines(read_lines(spark, feed_paths), feed)

    changes = _with_coverage(
        latest_events(read_new_records(EVENTS)), read_new_records(MENTIONS)
    )
    entries = (
        empty_dataframe(spark, _JOURNAL_SCHEMA)
        .unionByName(
            changes.withColumn("kind", F.lit("change")), allowMissingColumns=True
        )
        .unionByName(_build_file_entries(spark, new_files), allowMissingColumns=True)
    )
    with Workspace(spark, "delivery") as workspace:
        if table.version and journal.notes.get("n_merges", 0) + 1 < MERGES_PER_FOLD:
            _append_to_journal(table, journal, entries, workspace)
        else:
            _compact_journal(table, journal.read().unionByName(entries), workspace)
    return len(new_files)


def _build_file_entries(spark: SparkSession, names: list[str]) -> DataFrame:
    files = spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string())}))
    return files.withColumn("kind", F.lit("file"))


def _append_to_journal(
    table: Table, journal: Table, entries: DataFrame, workspace: Workspace
) -> None:
    """Append to the journal, recording date partition moves so readers can locate moved events."""
    has_event_record = (F.col("kind") == "change") & F.col("file_name").isNotNull()
    date_text = F.col("event_date").cast("string")
    entries, metrics = workspace.hold_measured(
        entries,
        n_changes=F.count("event_id"),
        lowest_id=F.min(F.when(has_event_record, F.col("event_id"))),
        dates=F.collect_set(F.when(has_event_record, date_text)),
    )
    partition_moves = set(map(tuple, journal.notes.get("moves", [])))
    if metrics["lowest_id"] is not None:
        # IDs increase monotonically, so Parquet min/max statistics skip nearly all stored files.
        base_df = table.read().filter(F.col("event_id") >= metrics["lowest_id"])
        redelivered_events = broadcast_or_skew_join(
            base_df.select("event_id", date_text.alias("old")),
            entries.filter(has_event_record).select("event_id", date_text.alias("new")),
            64 * metrics["n_changes"],
            ["event_id"],
        )
        partition_moves.update(
            map(tuple, redelivered_events.select("old", "new").distinct().collect())
        )
    metadata = {
        "n_merges": journal.notes.get("n_merges", 0) + 1,
        "n_changes": journal.notes.get("n_changes", 0) + metrics["n_changes"],
        "dates": sorted({*journal.notes.get("dates", []), *metrics["dates"]}),
        "moves": [(old, new) for old, new in partition_moves if old != new],
    }
    journal.append(entries, metadata)


def _compact_journal(table: Table, entries: DataFrame, workspace: Workspace) -> None:
    """Rewrite the affected date partitions and switch to a new journal in the same commit."""
    date_struct = F.struct("event_date")
    entries, metrics = workspace.hold_measured(
        entries, n_changes=F.count("event_id"), dates=F.collect_set(date_struct)
    )
    changes = entries.filter(F.col("kind") == "change")
    dates = {row.event_date for row in metrics["dates"]}
    if table.version:
        affected_df = _join_on_event(
            table.read(), changes, metrics["n_changes"], "left_semi"
        )
        dates.update(
            row.event_date
            for row in affected_df.select("event_date").distinct().collect()
        )
    name = uuid.uuid4().hex
    _open_journal(table, name).append(entries.filter(F.col("kind") == "file"))
    table.replace(_merge_changes(table.read(dates), changes), dates, {"journal": name})


def _merge_changes(base_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge both inputs into one row per event, with the latest file's values and all mentions."""

    def concat_arrays(array_col: str) -> Column:
        return F.when(F.count(array_col) > 0, F.flatten(F.collect_list(array_col)))

    previous_kind = F.max("change_kind")
    change_kind = (
        F.when((previous_kind == "kept") & (F.count("*") > 1), "updated")
        .when(previous_kind.isNotNull(), previous_kind)
        .when(F.count("file_name") > 0, "inserted")
    )
    return (
        base_df.unionByName(changes.drop("kind"))
        .groupBy("event_id")
        .agg(
            F.max_by(F.struct(*_EVENT_VALUE_COLUMNS), "file_name").alias("latest"),
            F.sum("n_reports").alias("n_reports"),
            F.max("coverage_minutes").alias("coverage_minutes"),
            F.sort_array(F.array_distinct(concat_arrays("source_names"))).alias(
                "source_names"
            ),
            F.sort_array(concat_arrays("mention_urls")).alias("mention_urls"),
            change_kind.alias("change_kind"),
        )
        .select("event_id", "latest.*", *COVERAGE_COLUMNS, "change_kind")
    )
