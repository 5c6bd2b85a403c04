"""Access to the archive, a directory with one Parquet table ``<name>.parquet`` per record type.

It also contains ``post_topic`` and ``result_topic``, which are snapshots of the two topics.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storylink.scratch import new_scratch_path
from storylink.sources.lines import restore_files
from storylink.sources.topics import FolderTopic

# news_events: an event between two actors on event_date, extracted from the article at url. The
# three counts are the feed's values when first seen; slice_ts identifies the slice it arrived in.
NEWS_EVENTS_SCHEMA = (
    "event_id bigint, event_date date, actor1 string, actor2 string, n_mentions bigint,"
    " n_sources bigint, n_articles bigint, url string, slice_ts timestamp"
)
# news_mentions: an outlet's article that, at mention_ts, mentioned an event first seen at event_ts.
NEWS_MENTIONS_SCHEMA = (
    "event_id bigint, event_ts timestamp, mention_ts timestamp, source_name string,"
    " mention_url string, slice_ts timestamp"
)
# social_posts: a post created at post_ts and ingested at received_at, with its links in order.
SOCIAL_POSTS_SCHEMA = (
    "post_id bigint, post_ts timestamp, urls array<string>, full_text string, user_id bigint,"
    " reply_to_id bigint, received_at timestamp"
)
# url_lookups: a user request to find the event for a URL, optionally within a date range.
URL_LOOKUPS_SCHEMA = "lookup_id bigint, url string, date_from date, date_to date"
# event_lines, mention_lines, post_lines: raw files that are not yet ingested, one row per line.
FILE_LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"


@dataclass(frozen=True)
class Archive:
    """Typed but uncleaned tables. Rows with the same event_id or post_id are exact duplicates."""

    spark: SparkSession
    folder: str

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    @property
    def events(self) -> DataFrame:
        return self._read("news_events", NEWS_EVENTS_SCHEMA)

    @property
    def mentions(self) -> DataFrame:
        return self._read("news_mentions", NEWS_MENTIONS_SCHEMA)

    @property
    def posts(self) -> DataFrame:
        return self._read("social_posts", SOCIAL_POSTS_SCHEMA)

    @property
    def lookups(self) -> DataFrame:
        return self._read("url_lookups", URL_LOOKUPS_SCHEMA)

    @property
    def event_lines(self) -> DataFrame:
        return self._read("event_lines", FILE_LINES_SCHEMA)

    @property
    def mention_lines(self) -> DataFrame:
        return self._read("mention_lines", FILE_LINES_SCHEMA)

    @property
    def post_lines(self) -> DataFrame:
        return self._read("post_lines", FILE_LINES_SCHEMA)

    @property
    def post_topic(self) -> FolderTopic:
        return FolderTopic(self._path("post_topic"))

    @property
    def result_topic(self) -> FolderTopic:
        return FolderTopic(self._path("result_topic"))

    def restore_event_files(self) -> str:
        """Restore the raw event files to a new scratch directory and return its path."""
        return restore_files(
            self.event_lines, new_scratch_path(self.spark, "event-files")
        )

    def restore_mention_files(self) -> str:
        """Restore the raw mention files to a new scratch directory and return its path."""
        return restore_files(
            self.mention_lines, new_scratch_path(self.spark, "mention-files")
        )

    def restore_news_files(self) -> tuple[str, str]:
        """Restore the raw event and mention files and return their scratch directories."""
        return self.restore_event_files(), self.restore_mention_files()

    def restore_post_files(self) -> str:
        """Restore the raw post files to a new scratch directory and return its path."""
        return restore_files(
            self.post_lines, new_scratch_path(self.spark, "post-files")
        )
