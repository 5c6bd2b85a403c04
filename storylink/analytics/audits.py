"""Data quality audits of feeds and topics for malformed, missing, duplicate or conflicting data."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylink.functions.formats import parse_stamp
from storylink.functions.text import fingerprint
from storylink.functions.times import (
    MINUTE,
    QUARTER_HOUR,
    elapsed,
    floor_time,
    shift_time,
    utc_date,
)
from storylink.operators.catalog import deduplicate_events, latest_events, count_reports
from storylink.operators.ranking import exact_quantiles
from storylink.sources.messages import POST_LAYOUT, MessageLayout
from storylink.sources.news_files import EVENTS, Feed, check_lines

# For each batch granularity, a function that maps a delivery timestamp to its batch key.
BATCH_UNITS = {
    "year": lambda ts: F.year(utc_date(ts)),
    "month": lambda ts: F.trunc(utc_date(ts), "month"),
    "day": utc_date,
    "slice": lambda ts: floor_time(ts, QUARTER_HOUR),
}


def audit_feed_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count valid lines, rejected lines by reason, and duplicate lines per file."""
    is_valid = F.col("problem").isNull()
    rejected_counts = [
        F.count_if(F.col("problem") == reason).alias(f"n_{reason}")
        for reason in ("empty", "bad_width", "bad_id")
    ]
    n_distinct = F.count_distinct(F.when(is_valid, fingerprint("raw_line")))
    counts = (
        check_lines(lines, feed)
        .groupBy("file_name")
        .agg(
            F.col("file_name").endswith(feed.suffix).alias("is_loaded"),
            F.count("*").alias("n_lines"),
            *rejected_counts,
            F.count_if(is_valid).alias("n_good"),
            (F.count_if(is_valid) - n_distinct).alias("n_repeats"),
        )
    )
    return counts.select(F.lit(feed.name).alias("feed"), "*")


def find_missing_intervals(
    archived: DataFrame, lines: DataFrame, feed: Feed
) -> DataFrame:
    """Find ranges of 15-minute intervals with no delivery in either the archive or a new file."""
    file_names = lines.select("file_name").distinct()
    file_timestamps = file_names.filter(
        F.substr("file_name", F.lit(15)) == feed.suffix
    ).select(parse_stamp(F.substring("file_name", 1, 14)).alias("slice_ts"))
    delivered_intervals = (
        file_timestamps.dropna()
        .unionByName(archived.select("slice_ts"))
        .select(
            F.lit(feed.name).alias("feed"),
            floor_time("slice_ts", QUARTER_HOUR).alias("quarter"),
        )
        .distinct()
    )
    # The window sorts at most 96 rows per day, regardless of delivery size.
    next_interval = F.lead("quarter").over(
        Window.partitionBy("feed").orderBy("quarter")
    )
    gaps = delivered_intervals.withColumn("following", next_interval).select(
        "feed",
        shift_time("quarter", QUARTER_HOUR).alias("first_missing"),
        shift_time("following", -QUARTER_HOUR).alias("last_missing"),
        (elapsed("quarter", "following", QUARTER_HOUR) - 1).alias("n_missing"),
    )
    return gaps.filter(F.col("n_missing") > 0)


def audit_topic(topic: str, messages: DataFrame, layout: MessageLayout) -> DataFrame:
    """Count skipped offsets, unreadable messages and duplicate payloads per topic partition."""
    payload_hash = F.when(F.col("is_readable"), fingerprint("msg_value")).alias(
        "payload"
    )
    payload_stats = (
        layout.decode(messages)
        .groupBy(payload_hash, "msg_partition")
        .agg(
            F.count("*").alias("n"),
            F.min("msg_time").alias("first_time"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    # After aggregation a payload has one row per topic partition, however often it was resent.
    arrival_rank = F.row_number().over(
        Window.partitionBy("payload").orderBy("first_time", "msg_partition")
    )
    is_readable = F.col("payload").isNotNull()
    n_duplicates = F.col("n") - F.when(F.col("arrival") == 1, 1).otherwise(0)
    group_cols = [F.lit(topic).alias("topic"), "msg_partition"]
    return (
        payload_stats.withColumn("arrival", arrival_rank)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.max("last_offset") - F.min("first_offset") + 1 - F.sum("n")).alias(
                "n_skipped"
            ),
            _sum_if(~is_readable, F.col("n")).alias("n_unreadable"),
            _sum_if(is_readable, n_duplicates).alias("n_resent"),
        )
    )


def reconcile_catalog(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return events on which the two feeds disagree, each with the first applicable finding."""
    catalog = deduplicate_events(events).select(
        "event_id", "n_sources", F.lit(True).alias("is_known")
    )
    finding = (
        F.when(F.col("is_known").isNull(), "unknown_event")
        .when(F.col("n_reports") == 0, "no_mentions")
        .when(F.col("n_outlets") < F.col("n_sources"), "fewer_outlets")
    )
    return (
        catalog.join(count_reports(mentions), "event_id", "full")
        .fillna(0, ["n_outlets", "n_reports"])
        .select(
            "event_id", finding.alias("finding"), "n_sources", "n_outlets", "n_reports"
        )
        .dropna(subset=["finding"])
    )


def period_cutoff_loss(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count mentions that land in a different batch than their event, per batch granularity."""
    arrivals = deduplicate_events(events).select(
        "event_id", F.col("slice_ts").alias("event_slice")
    )
    deliveries = mentions.groupBy("event_id", "slice_ts").agg(F.count("*").alias("n"))
    loss_aggs = [
        _sum_if(batch_key("slice_ts") != batch_key("event_slice"), F.col("n")).alias(
            unit
        )
        for unit, batch_key in BATCH_UNITS.items()
    ]
    event_losses = (
        deliveries.join(arrivals, "event_id")
        .groupBy("event_id")
        .agg(F.sum("n").alias("n"), *loss_aggs)
    )
    totals = [
        F.struct(
            F.lit(unit).alias("batch_unit"),
            F.zeroifnull(F.sum("n")).alias("n_reports"),
            F.zeroifnull(F.sum(unit)).alias("n_lost"),
            F.count_if(F.col(unit) > 0).alias("n_events_cut"),
            F.count_if(F.col(unit) == F.col("n")).alias("n_events_emptied"),
        )
        for unit in BATCH_UNITS
    ]
    return event_losses.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def event_revisions(events: DataFrame, event_lines: DataFrame) -> DataFrame:
    """Return one row per redelivery of a known event, listing modified fields in ``changed``.

    ``previous_file`` is empty if the previous version came from the archive.
    """
    fields = [name for name in EVENTS.fields if name != "event_id"]
    # Keep one version per file, which bounds an event's history by the number of files.
    incoming = latest_events(event_lines, ["event_id", "file_name"])
    archived = deduplicate_events(events).withColumn("file_name", F.lit(""))
    versions = incoming.unionByName(archived, allowMissingColumns=True)
    version_window = Window.partitionBy("event_id").orderBy("file_name")
    changed = [
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name) for name in fields
    ]
    return (
        versions.withColumn(
            "before", F.lag(F.struct("file_name", *fields)).over(version_window)
        )
        .dropna(subset=["before"])
        .select(
            "event_id",
            "file_name",
            F.col("before.file_name").alias("previous_file"),
            F.concat_ws(",", *changed).alias("changed"),
        )
    )


def delivery_lateness(
    posts: DataFrame, mentions: DataFrame, messages: DataFrame
) -> DataFrame:
    """Summarize minutes from event time to arrival per feed, for tuning watermarks and timeouts."""

    def compute_delays(
        feed: str, df: DataFrame, event_ts_col: str, arrival_col: str
    ) -> DataFrame:
        delay = elapsed(event_ts_col, arrival_col, MINUTE)
        return df.select(F.lit(feed).alias("feed"), delay.alias("minutes"))

    all_delays = (
        compute_delays("posts", posts, "post_ts", "received_at")
        .union(compute_delays("mentions", mentions, "mention_ts", "slice_ts"))
        .union(
            compute_delays(
                "post_topic", POST_LAYOUT.readable(messages), "post_ts", "msg_time"
            )
        )
    )
    quantiles = {f"p{pct}_minutes": Fraction(pct, 100) for pct in (50, 95, 99, 100)}
    n_early = _sum_if(F.col("minutes") < 0, F.col("n")).alias("n_early")
    lateness = exact_quantiles(all_delays, ["feed"], "minutes", quantiles, [n_early])
    return lateness.withColumnRenamed("n_values", "n_rows")


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
