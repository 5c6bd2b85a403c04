"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storylink.jobs import (
    catalog,
    chain,
    legacy_catalog,
    loading,
    reading,
    rematch,
    serving,
)
from storylink.plans import all_plans
from storylink.session import create_session
from storylink.sources.archive import (
    NEWS_EVENTS_SCHEMA,
    NEWS_MENTIONS_SCHEMA,
    SOCIAL_POSTS_SCHEMA,
    Archive,
)
from storylink.sources.database import Database
from storylink.sources.files import stream_parquet
from storylink.sources.news_files import FEEDS
from storylink.sources.topics import Topic, open_topic
from storylink.streaming import (
    activity,
    alerts,
    enrich,
    ingest,
    live_matching,
    news,
    save,
)
from storylink.streaming.consumers import Consumer
from storylink.streaming.event_store import add_events


def run_plan(
    spark: SparkSession, plan: str, archive_dir: str, output: str | None = None
) -> None:
    """Run a named job or report on an archive, and show the result or write it as Parquet."""
    result = all_plans()[plan](spark, archive_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def load_news(
    spark: SparkSession,
    feed: str,
    folder: str,
    target: str,
    prefixes: Sequence[str] = ("",),
) -> None:
    """Parse one feed's files into a new folder, quarantining invalid lines."""
    loading.load_news(spark, FEEDS[feed], folder, target, prefixes)


def build_legacy_catalog(
    spark: SparkSession,
    events_folder: str,
    mentions_folder: str,
    table_prefix: str,
    months: Sequence[str] | None = None,
) -> None:
    """Append the catalog to one database table per month, using the legacy text schema."""
    database = Database.from_settings(spark)
    legacy_catalog.build_legacy_catalog(
        spark, events_folder, mentions_folder, database, table_prefix, months
    )


def build_serving_table(spark: SparkSession, archive_dir: str, target: str) -> None:
    """Build and write the serving table from an archive's events and mentions."""
    archive = Archive(spark, archive_dir)
    serving.build_serving_table(archive.events, archive.mentions, target)


def export_serving_table(
    spark: SparkSession, serving_table: str, database_table: str
) -> None:
    """Append a stored serving table to a database table."""
    serving_df = serving.read_serving_table(spark, serving_table)
    Database.from_settings(spark).append(serving_df, database_table)


def store_live_matches(spark: SparkSession, archive_dir: str, target: str) -> None:
    """Store each archived post's match as of the time the post was received."""
    archive = Archive(spark, archive_dir)
    rematch.store_live_matches(archive.posts, archive.events, target)


def repair_matches(spark: SparkSession, archive_dir: str, path: str) -> None:
    """Update stored matches using an archive's current events."""
    archive = Archive(spark, archive_dir)
    rematch.repair_matches(archive.posts, archive.events, path)


def store_events(spark: SparkSession, archive_dir: str, event_store: str) -> None:
    """Add an archive's events to the event store read by match-live and consume."""
    add_events(Archive(spark, archive_dir).events, event_store)


def consume(
    spark: SparkSession, name: str, folder: str, posts_topic: Topic, event_store: str
) -> None:
    """Match the named consumer's unprocessed posts, storing its state in ``folder``."""
    Consumer(spark, folder, name).run(posts_topic, event_store)


def track_trends(
    spark: SparkSession,
    posts_table: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    max_disorder_hours: int | None = None,
) -> StreamingQuery:
    """Stream posts from a Parquet table and keep the trending links up to date."""
    posts = stream_parquet(spark, posts_table, SOCIAL_POSTS_SCHEMA)
    return activity.start_trending_links(
        posts, target, checkpoint, interval, max_disorder_hours
    )


def raise_alerts(
    spark: SparkSession,
    mentions_table: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream mentions from a Parquet table and alert once five outlets have reported an event."""
    mentions = stream_parquet(spark, mentions_table, NEWS_MENTIONS_SCHEMA)
    return alerts.start_corroboration_alerts(mentions, target, checkpoint, interval)


def match_waiting(
    spark: SparkSession,
    posts_table: str,
    events_table: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Match post and event streams, allowing an event to arrive up to six hours after the post."""
    posts = stream_parquet(spark, posts_table, SOCIAL_POSTS_SCHEMA)
    events = stream_parquet(spark, events_table, NEWS_EVENTS_SCHEMA)
    return live_matching.start_waiting_match(
        posts, events, target, checkpoint, interval
    )


COMMANDS: dict[str, Callable] = {
    "run": run_plan,
    "load-news": load_news,
    "load-posts": loading.load_posts,
    "build-catalog": catalog.build_catalog,
    "build-legacy-catalog": build_legacy_catalog,
    "build-serving-table": build_serving_table,
    "merge-delivery": serving.merge_delivery,
    "export-serving-table": export_serving_table,
    "look-up": serving.look_up_url,
    "look-up-exported": reading.look_up_exported_url,
    "preview-posts": reading.preview_posts,
    "preview-results": reading.preview_results,
    "timeline": reading.timeline_page,
    "event-detail": reading.event_detail,
    "event-sources": reading.event_sources,
    "store-live-matches": store_live_matches,
    "repair-matches": repair_matches,
    "ingest": ingest.start_ingest,
    "deduplicate": ingest.start_deduplication,
    "enrich": enrich.start_enricher,
    "save-matches": save.start_saving_matches,
    "store-events": store_events,
    "match-live": live_matching.start_live_matching,
    "consume": consume,
    "update-catalog": news.start_catalog_updates,
    "count-posts": activity.start_event_post_counts,
    "detect-bursts": activity.start_link_bursts,
    "track-trends": track_trends,
    "raise-alerts": raise_alerts,
    "match-waiting": match_waiting,
    "trace": chain.trace_posts_from_files,
}

_TOPIC = {"type": open_topic, "help": "a folder, or kafka://host:port/topic"}
_DAY = {"type": datetime.date.fromisoformat, "help": "as yyyy-MM-dd"}
_PREFIXES = {"nargs": "+", "help": "starts of file names, such as 201508"}
# Extra argparse settings for parameters that need more than a plain string option.
_OPTIONS = {
    "plan": {
        "choices": sorted(all_plans()),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
    "feed": {"choices": sorted(FEEDS)},
    "posts_topic": _TOPIC,
    "results_topic": _TOPIC,
    "first_day": _DAY,
    "last_day": _DAY,
    "prefixes": _PREFIXES,
    "periods": _PREFIXES,
    "mention_periods": _PREFIXES,
    "months": _PREFIXES,
    **dict.fromkeys(["count", "page", "event_id"], {"type": int}),
    "max_disorder_hours": {
        "type": int,
        "help": "release old state, and drop posts further behind",
    },
    "interval": {
        "help": "such as '1 minute'; without it, work off what has arrived and stop"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "storylink", description="Link posts to the news they cite."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS.get(parameter.name, {}),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failed job exits with a non-zero status."""
    options = vars(_build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    result = job(SparkSession.getActiveSession() or create_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=80, vertical=True)
