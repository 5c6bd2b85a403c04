"""Streaming activity metrics: hourly post counts per event, trending links and link bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storylink.functions.links import first_link
from storylink.functions.times import HOUR, MINUTE, floor_time, shift_time, utc_date
from storylink.operators.ranking import top_k
from storylink.scratch import staged
from storylink.sources.messages import ENRICHED_LAYOUT
from storylink.sources.tables import Table
from storylink.sources.topics import Topic
from storylink.streaming.enrich import stream_linked_posts
from storylink.streaming.runner import (
    MicroBatch,
    start_staged_foreach_batch,
    deduplicate_arrow_batches,
)

TREND_HOURS = 6
TREND_LINKS = 5
# Posts with a longer ingestion delay are too stale to count towards trends.
TREND_MAX_DELAY = 24 * HOUR
BURST_GAP = 30 * MINUTE

RANKING_SCHEMA = (
    "window_start timestamp, rank_no int, first_link string, n_posts bigint, day date"
)
# Bursts are partitioned by their end date.
BURSTS_SCHEMA = "first_link string, first_post_ts timestamp, last_post_ts timestamp, n_posts bigint, day date"


def start_event_post_counts(
    spark: SparkSession,
    results_topic: Topic,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain a table of enriched post counts per event and hour.

    By default there is no watermark, so all late posts are counted and state is never evicted.
    Setting ``max_lateness`` (e.g. ``"7 days"``) finalizes older windows and evicts their state.
    """
    posts = ENRICHED_LAYOUT.readable(results_topic.read_stream(spark))
    posts = posts.select("event_id", "post_ts", "n_reports").dropna(
        subset=["event_id", "post_ts"]
    )
    if max_lateness:
        posts = posts.withWatermark("post_ts", max_lateness)
    hourly_counts = posts.groupBy("event_id", F.window("post_ts", "1 hour")).agg(
        F.count("*").alias("n_posts"), F.max("n_reports").alias("max_reports")
    )
    window_start = F.col("window.start")
    counts = hourly_counts.select(
        "event_id",
        window_start.alias("window_start"),
        "n_posts",
        "max_reports",
        utc_date(window_start).alias("day"),
    )
    table = Table.open_or_create(spark, target, counts.schema, "day", ["event_id"])

    def upsert_counts(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.upsert(batch_df, ["event_id", "window_start"])

    return start_staged_foreach_batch(
        counts, upsert_counts, checkpoint, interval, "update"
    )


def read_event_post_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the current post counts per event and hour."""
    return Table.open(spark, path).read().drop("day")


def start_trending_links(
    posts: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    max_disorder_hours: int | None = None,
) -> StreamingQuery:
    """Maintain a ranking of the most posted links over six-hour windows that slide hourly.

    The stream aggregates hourly counts. Totals for the six windows containing each hour are summed
    from the stored counts, and only affected windows are re-ranked.

    By default posts may arrive in any order and state never expires. ``max_disorder_hours`` bounds
    how far out of ``received_at`` order a post may arrive. State is then evicted after a day plus
    that bound, and posts behind the watermark are dropped. The watermark uses the earlier of
    ``post_ts`` and ``received_at``, so a future-dated post cannot advance it prematurely.
    """
    spark = posts.sparkSession
    is_fresh = F.col("received_at") <= shift_time("post_ts", TREND_MAX_DELAY)
    fresh_posts = posts.filter(is_fresh & first_link().isNotNull()).select(
        "post_id",
        first_link().alias("first_link"),
        floor_time("post_ts", HOUR).alias("hour"),
        F.least("post_ts", "received_at").alias("clock"),
    )
    fresh_posts = deduplicate_arrow_batches(fresh_posts, "post_id")
    if max_disorder_hours is not None:
        watermark_delay = TREND_MAX_DELAY + max_disorder_hours * HOUR
        fresh_posts = fresh_posts.withWatermark("clock", f"{watermark_delay} seconds")
    counts = (
        fresh_posts.dropDuplicates(["post_id", "clock"])
        .groupBy("first_link", "hour", F.window("clock", "1 hour"))
        .agg(F.count("*").alias("n_posts"))
        .select(
            "first_link",
            "hour",
            F.col("window.start").alias("clock_hour"),
            "n_posts",
            utc_date("hour").alias("day"),
        )
    )
    hourly_table = Table.open_or_create(
        spark, f"{target}/hourly", counts.schema, "day", ["hour"]
    )
    ranking_table = Table.open_or_create(
        spark, f"{target}/ranking", RANKING_SCHEMA, "day", ["window_start"]
    )

    def update_rankings(batch_df: DataFrame, batch: MicroBatch) -> None:
        hourly_table.upsert(batch_df, ["first_link", "hour", "clock_hour"])
        with staged(spark, _rank_windows(hourly_table, batch_df)) as ranked:
            ranking_table.upsert(ranked, ["window_start"])

    return start_staged_foreach_batch(
        counts, update_rankings, checkpoint, interval, "update"
    )


def _rank_windows(hourly_table: Table, updated_counts: DataFrame) -> DataFrame:
    """Return the top links for each window containing an ``hour`` in ``updated_counts``."""
    offsets = [step * HOUR for step in range(TREND_HOURS)]
    window_start = F.explode(
        F.array(*(shift_time("hour", -offset) for offset in offsets))
    )
    # Small enough to broadcast: there are 24 windows per day regardless of post volume.
    windows = (
        updated_counts.select("hour")
        .distinct()
        .select(window_start.alias("window_start"))
    )
    date_bounds = F.array(
        utc_date("window_start"), utc_date(shift_time("window_start", offsets[-1]))
    )
    days = [
        day for (day,) in windows.select(F.explode(date_bounds)).distinct().collect()
    ]
    totals = (
        hourly_table.read(days)
        .withColumn("window_start", window_start)
        .join(F.broadcast(windows), "window_start", "left_semi")
        .groupBy("window_start", "first_link")
        .agg(F.sum("n_posts").alias("n_posts"))
    )
    top_links = top_k(
        totals, ["window_start"], [F.desc("n_posts"), "first_link"], TREND_LINKS
    )
    return top_links.withColumn("day", utc_date("window_start"))


def read_trending_links(spark: SparkSession, path: str) -> DataFrame:
    """Read the current top links for each window."""
    return Table.open(spark, f"{path}/ranking").read().drop("day")


def start_link_bursts(
    spark: SparkSession,
    posts_topic: Topic,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of bursts: per-link sessions of posts at most 30 minutes apart.

    Spark's session windows emit a session only after the watermark closes it, and drop late posts.
    This job uses the table as its state instead, merging each batch with adjacent stored bursts.
    Open bursts are therefore visible, and a late post can still merge two existing ones.
    """
    table = Table.open_or_create(spark, target, BURSTS_SCHEMA, "day", ["first_link"])

    def merge_batch(posts: DataFrame, batch: MicroBatch) -> None:
        if batch.is_in(table):
            return
        # Posts in the same half hour share a burst, so pre-aggregate to <= 48 rows per link and day.
        half_hour = floor_time("post_ts", BURST_GAP).alias("half_hour")
        partial_bursts = posts.groupBy("first_link", half_hour).agg(
            F.min("post_ts").alias("first_post_ts"),
            F.max("post_ts").alias("last_post_ts"),
            F.count("*").alias("n_posts"),
        )
        adjacent_bursts = _read_adjacent_bursts(table, posts)
        merged = _merge_bursts(
            partial_bursts.drop("half_hour").unionByName(adjacent_bursts.drop("day"))
        )
        with staged(spark, merged) as bursts:
            table.upsert(
                bursts, ["first_link", "first_post_ts"], adjacent_bursts, batch.note
            )

    linked_posts = stream_linked_posts(spark, posts_topic)
    posts = linked_posts.select(F.col("link").alias("first_link"), "post_ts")
    return start_staged_foreach_batch(posts, merge_batch, checkpoint, interval)


def _read_adjacent_bursts(table: Table, posts: DataFrame) -> DataFrame:
    """Read stored bursts within ``BURST_GAP`` of the time range of their link's new posts."""
    lower_bound = shift_time(F.min("post_ts"), -BURST_GAP)
    first_day = posts.select(utc_date(lower_bound).cast("string")).first()[0]
    time_ranges = posts.groupBy(F.col("first_link").alias("link")).agg(
        lower_bound.alias("since"),
        shift_time(F.max("post_ts"), BURST_GAP).alias("until"),
    )
    join_conditions = [
        F.col("first_link") == F.col("link"),
        F.col("last_post_ts") >= F.col("since"),
        F.col("first_post_ts") <= F.col("until"),
    ]
    candidates = table.read(table.partitions_between(first_day) if first_day else [])
    return candidates.join(time_ranges, join_conditions, "left_semi")


def _merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Merge each link's partial bursts that overlap or are at most ``BURST_GAP`` apart."""
    link_window = Window.partitionBy("first_link").orderBy(
        "first_post_ts", "last_post_ts"
    )
    previous_max_ts = F.max("last_post_ts").over(
        link_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.col("first_post_ts") > shift_time(previous_max_ts, BURST_GAP)
    return (
        partial_bursts.withColumn("is_new", is_new_burst)
        .withColumn("burst_no", F.count_if("is_new").over(link_window))
        .groupBy("first_link", "burst_no")
        .agg(
            F.min("first_post_ts").alias("first_post_ts"),
            F.max("last_post_ts").alias("last_post_ts"),
            F.sum("n_posts").alias("n_posts"),
        )
        .withColumn("day", utc_date("last_post_ts"))
    )


def read_link_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Read all bursts, including those that are still open."""
    return Table.open(spark, path).read().drop("day")
