"""Emit one alert per event as soon as enough distinct outlets have reported it.

The streaming query is stateless. Two append-only tables store the alerts and the outlets seen so
far for events below the threshold. Both are partitioned by blocks of event IDs. Active events have
nearby IDs, so each batch reads only a few partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storylink.operators.ranking import top_k
from storylink.scratch import Workspace
from storylink.sources.tables import Table
from storylink.streaming.runner import MicroBatch, start_staged_foreach_batch

MIN_OUTLETS = 5
ALERTS_SCHEMA = "event_id bigint, first_ts timestamp, alert_ts timestamp, block int"
OUTLETS_SCHEMA = "event_id bigint, source_name string, slice_ts timestamp, block int"
# Each block spans about a million IDs. Block numbers wrap around to bound the partition count.
_BLOCK_BITS = 20
_N_BLOCKS = 1_024


def start_corroboration_alerts(
    mentions: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    n_outlets: int = MIN_OUTLETS,
) -> StreamingQuery:
    """Append one alert per event, in the batch where it reaches ``n_outlets`` distinct outlets.

    Alerts are never updated, so their timestamps are the earliest ones only if mentions arrive in
    ``slice_ts`` order across batches. Replaying a batch is idempotent.
    """
    spark = mentions.sparkSession
    alerts_table = Table.open_or_create(
        spark, f"{target}/alerts", ALERTS_SCHEMA, "block", ["event_id"]
    )
    outlets_table = Table.open_or_create(
        spark, f"{target}/outlets", OUTLETS_SCHEMA, "block", ["event_id"]
    )

    def emit_alerts(reports: DataFrame, batch: MicroBatch) -> None:
        if batch.is_in(outlets_table):
            return
        blocks = [row.block for row in reports.select("block").distinct().collect()]
        known_outlets = outlets_table.read(blocks).join(
            reports.select("event_id").distinct(), "event_id"
        )
        earliest_outlets = _earliest_outlets(reports, known_outlets, n_outlets)
        with Workspace(spark, "alerts") as workspace:
            events = workspace.hold(
                earliest_outlets.join(
                    alerts_table.read(blocks), "event_id", "left_anti"
                )
            )
            meets_threshold = F.size("outlets") == n_outlets
            timestamps = F.col("outlets.slice_ts")
            alert_columns = {
                "first_ts": F.array_min(timestamps),
                "alert_ts": F.array_max(timestamps),
            }
            alerts_table.append(
                events.filter(meets_threshold).withColumns(alert_columns)
            )
            pending_outlets = events.filter(~meets_threshold).select(
                "event_id", "block", F.inline("outlets")
            )
            outlets_table.append(pending_outlets.filter("is_new"), batch.note)

    block = F.pmod(F.shiftright("event_id", _BLOCK_BITS), F.lit(_N_BLOCKS)).cast("int")
    valid_mentions = mentions.dropna(subset=["source_name"])
    reports = valid_mentions.select(
        "event_id", "source_name", "slice_ts", block.alias("block")
    )
    return start_staged_foreach_batch(reports, emit_alerts, checkpoint, interval)


def _earliest_outlets(
    reports: DataFrame, known_outlets: DataFrame, n_outlets: int
) -> DataFrame:
    """Collect each event's earliest ``outlets``; ``is_new`` flags new or earlier first-seen times."""
    first_seen_ts = F.min("slice_ts")
    outlet_times = (
        known_outlets.withColumn("known_ts", F.col("slice_ts"))
        .unionByName(reports, allowMissingColumns=True)
        .groupBy("event_id", "block", "source_name")
        .agg(
            first_seen_ts.alias("slice_ts"),
            (~first_seen_ts.eqNullSafe(F.min("known_ts"))).alias("is_new"),
        )
    )
    earliest = top_k(outlet_times, ["event_id"], ["slice_ts", "source_name"], n_outlets)
    return earliest.groupBy("event_id", "block").agg(
        F.collect_list(F.struct("source_name", "slice_ts", "is_new")).alias("outlets")
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read all alerts emitted so far."""
    return Table.open(spark, f"{path}/alerts").read().drop("block")
