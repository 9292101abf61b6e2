"""Kafka topics: option building and the shapes a broker-less session can check."""

import pytest

from tallystream.schemas import ENVELOPE_COLUMNS
from tallystream.sources.topic import kafka_options, read_topic_stream
from tallystream.topics import DirectoryTopic, KafkaTopic


def test_stream_starts_at_latest_by_default():
    opts = kafka_options(KafkaTopic("broker:9092", "people_feed"))
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "people_feed", "startingOffsets": "latest"}


def test_batch_reads_from_earliest_and_options_pass_through():
    topic = KafkaTopic("b1:9092,b2:9092", "first_name_counts", {"kafka.security.protocol": "SSL"})
    opts = kafka_options(topic, stream=False, max_offsets_per_trigger=1000, min_partitions=64)
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["minPartitions"] == "64"
    assert opts["kafka.security.protocol"] == "SSL"


def test_explicit_start():
    assert kafka_options(KafkaTopic("b:1", "t"), starting='{"t":{"0":5}}')["startingOffsets"] == '{"t":{"0":5}}'


def test_directory_topic_name_and_envelope(spark, tmp_path):
    assert DirectoryTopic("/data/people_feed.parquet").name == "people_feed"
    assert DirectoryTopic("/data/topics/counts/").name == "counts"
    spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int").write.parquet(str(tmp_path / "t"))
    stream = read_topic_stream(spark, DirectoryTopic(str(tmp_path / "t")))
    assert stream.isStreaming and stream.columns == ENVELOPE_COLUMNS


def test_kafka_source_needs_the_connector(spark):
    with pytest.raises(Exception):
        read_topic_stream(spark, KafkaTopic("localhost:1", "t"))


def test_group_read_options_start_at_committed_positions():
    import json

    from tallystream.sources.groups import kafka_group_options

    positions = [
        {"group_id": "g1", "topic": "people_feed", "partition": 0, "committed": 390},
        {"group_id": "g1", "topic": "people_feed", "partition": 1, "committed": 12},
        {"group_id": "g2", "topic": "people_feed", "partition": 1, "committed": 7},
    ]
    opts = kafka_group_options(KafkaTopic("b:9092", "people_feed"), positions)
    assert set(opts) == {"g1", "g2"}
    assert json.loads(opts["g1"]["assign"]) == {"people_feed": [0, 1]}
    assert json.loads(opts["g1"]["startingOffsets"]) == {"people_feed": {"0": 390, "1": 12}}
    assert json.loads(opts["g2"]["assign"]) == {"people_feed": [1]}
    assert opts["g2"]["endingOffsets"] == "latest" and "subscribe" not in opts["g2"]
    assert opts["g2"]["kafka.bootstrap.servers"] == "b:9092"
