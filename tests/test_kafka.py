"""Tests for Kafka topics using a fake connector. The broker and its records are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from storylink.sources import topics
from storylink.sources.topics import MESSAGE_SCHEMA, KafkaTopic, to_messages
from tests.support import make_df, collect_sorted_rows, settings

TOPIC = KafkaTopic("broker.example:9092", "posts", {"kafka.security.protocol": "SSL"})
CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": "broker.example:9092",
    "kafka.security.protocol": "SSL",
}


@pytest.fixture
def connected(spark, tmp_path, monkeypatch):
    """A Spark session whose fake connector returns its read options as one record and logs writes."""
    log_path = tmp_path / "written.json"

    class FakeKafkaReader(DataSourceReader):
        def __init__(self, options):
            self.payload = json.dumps(options).encode()

        def read(self, partition):
            yield None, self.payload, 3, 7, None

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, records):
            sent_messages = [
                [record.key.decode(), record.value.decode()] for record in records
            ]
            log_path.write_text(json.dumps([self.options, sent_messages]))
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return FakeKafkaReader(dict(self.options))

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(dict(self.options))

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", FakeKafkaDataSource.name())
    return spark


def test_read_subscribes_from_earliest_offset(connected):
    messages_df = TOPIC.read(connected)
    assert messages_df.dtypes == make_df(connected, MESSAGE_SCHEMA, []).dtypes
    assert TOPIC.read_stream(connected).dtypes == messages_df.dtypes
    [(partition, offset, options)] = collect_sorted_rows(
        messages_df, "msg_partition", "msg_offset", "msg_value"
    )
    assert (partition, offset) == (3, 7)
    assert json.loads(options) == {
        **CONNECTION_OPTIONS,
        "subscribe": "posts",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "1000000",
    }


def test_publish_sends_bytes_with_acks_all(connected, tmp_path):
    TOPIC.publish(
        to_messages(connected.range(0, 1, numPartitions=1), F.lit("é"), F.col("id"))
    )
    options, sent_messages = json.loads((tmp_path / "written.json").read_text())
    assert options == {
        **CONNECTION_OPTIONS,
        "topic": "posts",
        "kafka.acks": "all",
        "kafka.compression.type": "zstd",
        "kafka.max.request.size": "67108864",
        "kafka.buffer.memory": "134217728",
    }
    assert sent_messages == [["0", "é"]]


def test_topic_opened_by_uri_passes_session_settings_to_connector(connected, tmp_path):
    topic = topics.open_topic("kafka://broker.example:9092/posts")
    overrides = {"maxOffsetsPerTrigger": "500", "kafka.max.request.size": "9000000"}
    with settings(
        connected,
        {f"spark.storylink.topics.{name}": overrides[name] for name in overrides},
    ):
        [(read_options,)] = collect_sorted_rows(topic.read(connected), "msg_value")
        topic.publish(
            to_messages(connected.range(0, 1, numPartitions=1), F.lit(""), F.col("id"))
        )
    write_options, _ = json.loads((tmp_path / "written.json").read_text())
    assert json.loads(read_options)["maxoffsetspertrigger"] == "500"
    assert write_options["kafka.max.request.size"] == "9000000"
