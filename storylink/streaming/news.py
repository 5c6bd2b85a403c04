"""Incremental updates to the event catalog from the 15-minute news files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storylink.functions.text import keywords
from storylink.functions.times import MINUTE
from storylink.operators.catalog import mention_lag
from storylink.operators.ranking import first_row_per_group
from storylink.sources.news_files import EVENTS, MENTIONS, stream_feed
from storylink.sources.tables import Table
from storylink.streaming.runner import MicroBatch, start_staged_foreach_batch

# The highest version per event and date is the current row; has_moved marks a tombstone.
LIVE_CATALOG_SCHEMA = (
    "event_id bigint, event_date date, url string, keywords string, n_reports bigint,"
    " n_outlets bigint, coverage_minutes bigint, version bigint, has_moved boolean"
)


def start_catalog_updates(
    spark: SparkSession,
    events_folder: str,
    mentions_folder: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one up-to-date catalog row per event as event and mention files arrive.

    Both feeds are unioned and aggregated by event id. The state holds the latest event record and
    the mention metrics, so early mentions are retained until their event arrives. State grows with
    an event's outlet count, not its mention count, and never expires because a mention may arrive
    at any time. Changed events are appended in full as a new version, so a batch writes only what
    it changes and replays are idempotent. Compacting a date partition removes its older versions.
    """
    table = Table.open_or_create(
        spark, target, LIVE_CATALOG_SCHEMA, "event_date", ["url"]
    )
    event_record = F.struct(
        "file_name", "raw_line", "event_date", "url", keywords().alias("keywords")
    )
    events = stream_feed(spark, EVENTS, events_folder).select(
        "event_id", event_record.alias("line"), F.struct("event_date").alias("dated")
    )
    mentions = stream_feed(spark, MENTIONS, mentions_folder).select(
        "event_id",
        "source_name",
        mention_lag(MINUTE).alias("lag"),
        F.lit(1).alias("report"),
    )
    state = (
        events.unionByName(mentions, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            F.max("line").alias("line"),
            F.collect_set("dated").alias("dates"),
            F.sum("report").alias("n_reports"),
            F.size(F.collect_set("source_name")).cast("long").alias("n_outlets"),
            F.max("lag").alias("coverage_minutes"),
        )
    )
    changes = state.filter(F.col("line").isNotNull()).select(
        "event_id",
        "line.event_date",
        "line.url",
        "line.keywords",
        "n_reports",
        F.when(F.col("n_reports").isNotNull(), F.col("n_outlets")).alias("n_outlets"),
        "coverage_minutes",
        "dates",
    )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # The state tracks every date an event has had, so old rows are tombstoned without a lookup.
        exploded_df = batch_df.withColumn("filed", F.explode("dates"))
        version_columns = {
            "has_moved": ~F.col("event_date").eqNullSafe(F.col("filed.event_date")),
            "event_date": F.col("filed.event_date"),
            "version": F.lit(table.version + 1).cast("long"),
        }
        table.append(
            exploded_df.withColumns(version_columns), condense=_get_latest_records
        )

    return start_staged_foreach_batch(
        changes, upsert_batch, checkpoint, interval, "update"
    )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest_df = first_row_per_group(
        rows, ["event_date", "event_id"], [F.desc("version")]
    )
    return latest_df.filter(~F.col("has_moved"))


def read_live_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog as of the latest files ingested by ``start_catalog_updates``."""
    return _get_latest_records(Table.open(spark, path).read()).drop(
        "version", "has_moved"
    )
