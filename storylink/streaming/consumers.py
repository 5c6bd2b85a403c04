"""Named consumers of the posts topic that run the enricher as a scheduled, incremental job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.operators.catalog import deduplicate_events
from storylink.sources.files import Folder
from storylink.sources.tables import Table
from storylink.sources.topics import Topic
from storylink.streaming.enrich import start_matching
from storylink.streaming.runner import MicroBatch

CONSUMED_SCHEMA = "msg_partition bigint, msg_offset bigint, run_no int, event_id bigint"


@dataclass(frozen=True)
class Consumer:
    """A consumer that stores its checkpoint, run history and matches in ``<folder>/<name>``.

    An existing consumer resumes from its checkpoint; a new one starts at the earliest offset.
    """

    spark: SparkSession
    folder: str
    name: str

    def _path(self, subdir: str) -> str:
        return f"{self.folder}/{self.name}/{subdir}"

    def run(self, posts_topic: Topic, event_store: str) -> int:
        """Match the messages received since the last run, then stop and return the run number."""
        runs_dir = Folder(self.spark, self._path("runs"))
        runs_dir.create()
        run_no = len(runs_dir.names()) + 1
        runs_dir.write_text(f"{run_no:06d}", "")
        table = Table.open_or_create(
            self.spark, self._path("matches"), CONSUMED_SCHEMA, "run_no"
        )

        def read_partitions(dates: set[str]) -> DataFrame:
            return deduplicate_events(Table.open(self.spark, event_store).read(dates))

        def append_matches(matches: DataFrame, batch: MicroBatch) -> None:
            if not batch.is_in(table):
                table.append(matches.withColumn("run_no", F.lit(run_no)), batch.note)

        checkpoint = self._path("checkpoint")
        start_matching(
            self.spark, posts_topic, read_partitions, append_matches, checkpoint
        ).awaitTermination()
        return run_no

    def matches(self) -> DataFrame:
        """Return all of this consumer's matches with their run numbers."""
        stored_matches = Table.open(self.spark, self._path("matches")).read()
        return stored_matches.select(F.lit(self.name).alias("consumer"), "*")
