"""Persist the enriched topic to a typed table for downstream queries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storylink.functions.times import utc_date
from storylink.sources.messages import ENRICHED_LAYOUT
from storylink.sources.tables import Table
from storylink.sources.topics import POSITION_COLUMNS, Topic
from storylink.streaming.runner import MicroBatch, start_staged_foreach_batch


def start_saving_matches(
    spark: SparkSession,
    results_topic: Topic,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write valid messages to ``target/matches`` and malformed ones to ``target/unreadable``.

    Messages whose partition and offset are already stored are skipped, so writes are idempotent
    even when the topic is replayed from a new checkpoint. Both tables are partitioned by message
    date, so the duplicate check reads only two columns from the batch's date partitions.
    """
    messages = results_topic.read_stream(spark).withColumn(
        "msg_date", utc_date("msg_time")
    )
    unreadable_value = F.when(~F.col("is_readable"), F.col("msg_value"))
    decoded = ENRICHED_LAYOUT.decode(messages).withColumn("msg_value", unreadable_value)

    def open_table(
        name: str, columns: Iterable[str], sort_columns: Sequence[str]
    ) -> Table:
        schema = decoded.select(*POSITION_COLUMNS, *columns, "msg_date").schema
        return Table.open_or_create(
            spark, f"{target}/{name}", schema, "msg_date", sort_columns
        )

    tables = {
        True: open_table(
            "matches", ENRICHED_LAYOUT.slots, ["event_id", *POSITION_COLUMNS]
        ),
        False: open_table("unreadable", ["msg_value"], POSITION_COLUMNS),
    }

    def save_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        for is_readable, dates in (
            batch_df.groupBy("is_readable").agg(F.collect_set("msg_date")).collect()
        ):
            existing_df = tables[is_readable].read(dates).select(*POSITION_COLUMNS)
            incoming_df = batch_df.filter(F.col("is_readable") == is_readable)
            tables[is_readable].append(
                incoming_df.join(existing_df, list(POSITION_COLUMNS), "left_anti")
            )

    return start_staged_foreach_batch(decoded, save_batch, checkpoint, interval)


def read_saved_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved enriched posts, with their topic partition and offset."""
    return Table.open(spark, f"{path}/matches").read().drop("msg_date")


def read_unreadable_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages that failed to decode, with their topic partition and offset."""
    return Table.open(spark, f"{path}/unreadable").read().drop("msg_date")
