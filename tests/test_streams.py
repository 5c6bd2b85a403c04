"""Test each streaming query on batches of the edge-case archive, restarting after each batch.

On the second batch, the query also crashes after writing its output but before committing, so the
batch is replayed. Rows arrive out of order unless the query depends on arrival order.
"""

import re

import pytest
from pyspark.sql import functions as F

from storylink.functions.formats import format_message_time
from storylink.functions.links import joined_links, link_count
from storylink.jobs.serving import build_serving_table
from storylink.operators.views import post_detail
from storylink.plans import streams
from storylink.plans.sql import expected_sql
from storylink.sources import tables
from storylink.sources.archive import (
    NEWS_EVENTS_SCHEMA,
    NEWS_MENTIONS_SCHEMA,
    SOCIAL_POSTS_SCHEMA,
    Archive,
)
from storylink.sources.files import stream_parquet
from storylink.sources.messages import ENRICHED_LAYOUT, POST_LAYOUT
from storylink.sources.tables import Table
from storylink.sources.topics import (
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    FolderTopic,
    to_messages,
)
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
from storylink.streaming.replay import Replay
from tests.odd_archive import make_tsv_line
from tests.support import (
    read_archive_files,
    assert_equals_sql,
    utc_timestamp,
    crashing,
    day,
    make_df,
    collect_sorted_rows,
    query_archive_rows,
    write_files,
)

NUM_DELIVERIES = 3


@pytest.fixture
def archive(spark, odd_archive) -> Archive:
    return Archive(spark, odd_archive)


@pytest.fixture
def inbox(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "inbox"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def make_shuffled_producer(path: str, df):
    """Return a function that appends one batch. Hashing the row index spreads duplicates across batches."""
    assigned_batch = F.pmod(F.hash("_metadata.row_index"), F.lit(NUM_DELIVERIES))
    return (
        lambda batch_index: df.filter(assigned_batch == batch_index)
        .write.mode("append")
        .parquet(path)
    )


def make_ordered_producer(replay: Replay):
    periods = replay.even_periods(NUM_DELIVERIES)
    return lambda batch_index: replay.deliver(periods[batch_index])


def deliver_and_run_stream(deliver_batch, start_query, crash_context=None) -> None:
    for batch_index in range(NUM_DELIVERIES):
        deliver_batch(batch_index)
        if crash_context and batch_index == 1:
            with crash_context:
                start_query().awaitTermination()
        start_query().awaitTermination()


def publish(spark, topic: FolderTopic, *timestamps: str) -> None:
    posts = make_df(
        spark,
        "post_ts timestamp, urls array<string>, text string",
        [(utc_timestamp(ts), ["u"], "") for ts in timestamps],
    )
    topic.publish(to_messages(posts, POST_LAYOUT.payload()))


def test_ingest(spark, archive, tmp_path, target, checkpoint):
    lines = "".join(read_archive_files(archive.folder, "post_lines").values()).split(
        "\n"
    )
    folder = tmp_path / "posts"
    topic = FolderTopic(target)
    deliver_and_run_stream(
        lambda batch_index: write_files(
            folder,
            {f"{batch_index}.jsonl": "\n".join(lines[batch_index::NUM_DELIVERIES])},
        ),
        lambda: ingest.start_ingest(spark, str(folder), topic, checkpoint),
        crashing(FolderTopic, "publish", after=True),
    )
    published_posts = POST_LAYOUT.decode(topic.read(spark)).select(
        format_message_time("post_ts"), link_count(), joined_links(), "text"
    )
    actual = published_posts.toDF("post_time", "n_links", "links", "text")
    assert_equals_sql(actual, archive.folder, expected_sql("stream_ingest_posts"))


def test_25_mb_url_list_is_preserved_end_to_end(
    spark, tmp_path, inbox, target, checkpoint
):
    serving_path = str(tmp_path / "serving")
    result_topic = FolderTopic(str(tmp_path / "results"))
    event = {"event_id": 1, "event_date": day("2015-08-01"), "url": "u"}
    mentions = make_df(spark, NEWS_MENTIONS_SCHEMA, [{"event_id": 1}]).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(250_000)))
    )
    mentions = mentions.withColumn(
        "mention_url", F.lpad(F.col("number").cast("string"), 99, "0")
    )
    build_serving_table(
        make_df(spark, NEWS_EVENTS_SCHEMA, [event]), mentions, serving_path
    )
    publish(spark, inbox, "2015-08-01")
    enrich.start_enricher(
        spark, inbox, serving_path, result_topic, checkpoint
    ).awaitTermination()
    save.start_saving_matches(
        spark, result_topic, target, f"{checkpoint}-save"
    ).awaitTermination()
    expected_urls = "\t".join(f"{number:099d}" for number in range(1, 250_001))
    for posts in (
        ENRICHED_LAYOUT.readable(result_topic.read(spark)),
        save.read_saved_matches(spark, target),
    ):
        [(n_urls, actual_urls)] = collect_sorted_rows(
            post_detail(posts), "n_urls", "mention_urls"
        )
        assert (n_urls, actual_urls == expected_urls) == (250_000, True)


def test_enricher_fails_on_incomplete_catalog_and_recovers_without_data_loss(
    spark, tmp_path, inbox, target, checkpoint
):
    serving_path = str(tmp_path / "serving")
    result_topic = FolderTopic(target)
    publish(spark, inbox, "2015-08-01")
    event = {"event_id": 1, "event_date": day("2015-08-01"), "url": "u"}
    news_tables = make_df(spark, NEWS_EVENTS_SCHEMA, [event]), make_df(
        spark, NEWS_MENTIONS_SCHEMA, []
    )
    with crashing(Table, "replace", after=False):
        build_serving_table(*news_tables, serving_path)
    with pytest.raises(Exception, match="FileNotFoundError"):
        enrich.start_enricher(
            spark, inbox, serving_path, result_topic, checkpoint
        ).awaitTermination()
    assert result_topic.read(spark).isEmpty()
    build_serving_table(*news_tables, serving_path)
    enrich.start_enricher(
        spark, inbox, serving_path, result_topic, checkpoint
    ).awaitTermination()
    assert result_topic.read(spark).count() == 1


def test_saving_matches_is_idempotent_even_with_new_checkpoint(
    spark, archive, inbox, target, checkpoint
):
    messages = archive.result_topic.read(spark)
    deliver_and_run_stream(
        make_shuffled_producer(inbox.path, messages),
        lambda: save.start_saving_matches(spark, inbox, target, checkpoint),
        crashing(Table, "append", after=True),
    )
    save.start_saving_matches(
        spark, inbox, target, f"{checkpoint}-new"
    ).awaitTermination()
    saved_matches = save.read_saved_matches(spark, target)
    actual = saved_matches.withColumn("urls", joined_links()).withColumnRenamed(
        "urls", "links"
    )
    assert_equals_sql(actual, archive.folder, expected_sql("save_matches"))
    rejected_messages = messages.join(
        saved_matches, list(POSITION_COLUMNS), "left_anti"
    )
    assert collect_sorted_rows(
        save.read_unreadable_messages(spark, target)
    ) == collect_sorted_rows(rejected_messages, *POSITION_COLUMNS, "msg_value")


def test_deduplication(spark, archive, inbox, target, checkpoint):
    deliver_and_run_stream(
        make_shuffled_producer(inbox.path, archive.post_topic.read(spark)),
        lambda: ingest.start_deduplication(spark, inbox, target, checkpoint),
    )
    input_rows = query_archive_rows(
        archive.folder,
        "SELECT msg_value, msg_partition, msg_offset FROM post_topic"
        " WHERE CASE WHEN json_valid(msg_value) THEN json_array_length(msg_value) = 3 END",
    )
    for result in (
        ingest.read_distinct_posts(spark, target),
        streams.stream_dedup_posts(spark, archive.folder),
    ):
        deduplicated_rows = collect_sorted_rows(result, "msg_value", *POSITION_COLUMNS)
        assert [row[0] for row in deduplicated_rows] == sorted(
            {row[0] for row in input_rows}
        )
        assert set(deduplicated_rows) < set(input_rows)


def test_consumer_recovers_from_crash_without_duplicate_matches(
    spark, archive, tmp_path
):
    event_store_path = str(tmp_path / "events")
    consumer = Consumer(spark, str(tmp_path), "reader")
    add_events(archive.events, event_store_path)
    with crashing(Table, "append", after=True):
        consumer.run(archive.post_topic, event_store_path)
    assert consumer.run(archive.post_topic, event_store_path) == 2
    all_consumers_sql = expected_sql("stream_resume")
    fresh_consumer_sql = f"SELECT * EXCLUDE (consumer) FROM ({all_consumers_sql}) WHERE consumer = 'fresh'"
    assert_equals_sql(
        consumer.matches().drop("consumer"), archive.folder, fresh_consumer_sql
    )


def test_live_matching(spark, archive, tmp_path, inbox, target, checkpoint):
    event_store_path = str(tmp_path / "events")
    add_events(archive.events, event_store_path)
    deliver_and_run_stream(
        make_shuffled_producer(inbox.path, archive.post_topic.read(spark)),
        lambda: live_matching.start_live_matching(
            spark, inbox, event_store_path, target, checkpoint
        ),
        crashing(Table, "append", after=True),
    )
    matches = live_matching.read_live_matches(spark, target)
    assert_equals_sql(
        matches, archive.folder, expected_sql("stream_enrich_live_catalog")
    )


def test_waiting_match(spark, archive, tmp_path, target, checkpoint):
    posts_path = str(tmp_path / "posts")
    events_path = str(tmp_path / "events")

    def deliver_batch(batch_index: int) -> None:
        make_shuffled_producer(posts_path, archive.posts)(batch_index)
        make_shuffled_producer(events_path, archive.events)(batch_index)

    def start_query():
        input_streams = stream_parquet(
            spark, posts_path, SOCIAL_POSTS_SCHEMA
        ), stream_parquet(spark, events_path, NEWS_EVENTS_SCHEMA)
        return live_matching.start_waiting_match(*input_streams, target, checkpoint)

    deliver_and_run_stream(
        deliver_batch, start_query, crashing(Table, "append", after=True)
    )
    matches = live_matching.read_waiting_matches(spark, target)
    assert_equals_sql(matches, archive.folder, expected_sql("stream_match_waiting"))


def test_catalog_updates(spark, archive, tmp_path, target, checkpoint, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PIECES", 2)
    folders = {table: tmp_path / table for table in ("event_lines", "mention_lines")}

    def deliver_batch(batch_index: int) -> None:
        for table, folder in folders.items():
            files = read_archive_files(archive.folder, table)
            write_files(folder, files, list(files)[batch_index::NUM_DELIVERIES])

    deliver_and_run_stream(
        deliver_batch,
        lambda: news.start_catalog_updates(
            spark, *map(str, folders.values()), target, checkpoint
        ),
        crashing(Table, "append", after=True),
    )
    assert_equals_sql(
        news.read_live_catalog(spark, target),
        archive.folder,
        expected_sql("stream_catalog_slices"),
    )


def test_late_mention_appends_one_row_to_live_catalog(
    spark, tmp_path, target, checkpoint
):
    events_tsv = "".join(
        make_tsv_line(61, {0: event_id, 1: "20150831"}) + "\n"
        for event_id in range(1, 6)
    )
    folders = write_files(tmp_path / "events", {"1.export.csv": events_tsv}), str(
        tmp_path / "mentions"
    )
    for mention_files in ({}, {"2.mentions.csv": make_tsv_line(16, {0: 3})}):
        write_files(tmp_path / "mentions", mention_files)
        news.start_catalog_updates(
            spark, *folders, target, checkpoint
        ).awaitTermination()
    assert Table.open(spark, target).read().count() == 6
    assert collect_sorted_rows(news.read_live_catalog(spark, target), "n_reports") == [
        (None,)
    ] * 4 + [(1,)]


def test_alert_fires_once_on_fifth_distinct_outlet(spark, inbox, target, checkpoint):
    alert_snapshots = []
    for hour, outlets in enumerate(
        [["a", "b", "b", None], ["a", "A", "c"], ["d", "e"], list("vwxyz")]
    ):
        mention_rows = [
            {
                "event_id": 1,
                "source_name": name,
                "slice_ts": utc_timestamp(f"2015-08-01 0{hour}:00"),
            }
            for name in outlets
        ]
        make_df(spark, NEWS_MENTIONS_SCHEMA, mention_rows).write.mode("append").parquet(
            inbox.path
        )
        mentions = stream_parquet(spark, inbox.path, NEWS_MENTIONS_SCHEMA)
        alerts.start_corroboration_alerts(
            mentions, target, checkpoint
        ).awaitTermination()
        alert_snapshots.append(collect_sorted_rows(alerts.read_alerts(spark, target)))
    expected_alert = (
        1,
        utc_timestamp("2015-08-01 00:00"),
        utc_timestamp("2015-08-01 02:00"),
    )
    assert alert_snapshots == [[], [], [expected_alert], [expected_alert]]


def test_event_post_counts(spark, archive, inbox, target, checkpoint):
    deliver_and_run_stream(
        make_shuffled_producer(inbox.path, archive.result_topic.read(spark)),
        lambda: activity.start_event_post_counts(spark, inbox, target, checkpoint),
        crashing(Table, "upsert", after=True),
    )
    counts = activity.read_event_post_counts(spark, target)
    assert_equals_sql(counts, archive.folder, expected_sql("stream_event_post_counts"))


def test_watermark_drops_late_posts_from_hourly_counts(
    spark, inbox, target, checkpoint
):
    for offset, date in enumerate(["20150801", "20150810", "20150811", "20150801"]):
        message = (
            0,
            offset,
            None,
            f'["{date} 10:00:00", [], "", 1{", null" * 9}]',
            utc_timestamp("2015-08-12"),
        )
        make_df(spark, MESSAGE_SCHEMA, [message]).write.mode("append").parquet(
            inbox.path
        )
        query = activity.start_event_post_counts(
            spark, inbox, target, checkpoint, max_lateness="2 days"
        )
        query.awaitTermination()
    assert (
        collect_sorted_rows(activity.read_event_post_counts(spark, target), "n_posts")
        == [(1,)] * 3
    )


@pytest.mark.parametrize("max_disorder_hours", [None, 1])
def test_trending_links(spark, archive, target, checkpoint, max_disorder_hours):
    replay = Replay(archive.posts, "received_at")
    deliver_and_run_stream(
        (
            make_ordered_producer(replay)
            if max_disorder_hours
            else make_shuffled_producer(replay.path, archive.posts)
        ),
        lambda: activity.start_trending_links(
            replay.stream(), target, checkpoint, max_disorder_hours=max_disorder_hours
        ),
        crashing(Table, "upsert", after=True),
    )
    ranking = activity.read_trending_links(spark, target)
    assert_equals_sql(ranking, archive.folder, expected_sql("stream_trending_links"))


def test_link_bursts(spark, archive, inbox, target, checkpoint):
    deliver_and_run_stream(
        make_shuffled_producer(inbox.path, archive.post_topic.read(spark)),
        lambda: activity.start_link_bursts(spark, inbox, target, checkpoint),
        crashing(Table, "upsert", after=True),
    )
    assert_equals_sql(
        activity.read_link_bursts(spark, target),
        archive.folder,
        expected_sql("stream_link_bursts"),
    )


def test_late_post_merges_bursts_across_midnight(spark, inbox, target, checkpoint):
    for timestamps in (
        ["2015-08-01 23:40:00", "2015-08-02 00:40:00", "2015-08-02 01:10:01"],
        ["2015-08-02 00:10:00"],
    ):
        publish(spark, inbox, *timestamps)
        activity.start_link_bursts(spark, inbox, target, checkpoint).awaitTermination()
    assert collect_sorted_rows(activity.read_link_bursts(spark, target)) == [
        (
            "u",
            utc_timestamp("2015-08-01 23:40:00"),
            utc_timestamp("2015-08-02 00:40:00"),
            3,
        ),
        (
            "u",
            utc_timestamp("2015-08-02 01:10:01"),
            utc_timestamp("2015-08-02 01:10:01"),
            1,
        ),
    ]


def test_starting_stream_preserves_spark_conf(spark, archive, target, checkpoint):
    original_conf = spark.conf.getAll
    ingest.start_deduplication(
        spark, archive.post_topic, target, checkpoint
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
