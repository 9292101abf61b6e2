"""Reading topics as tables and as streams in the message envelope schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream import workspace
from tallystream.schemas import ENVELOPE, ENVELOPE_COLUMNS
from tallystream.topics import DirectoryTopic, KafkaTopic


def kafka_options(topic: KafkaTopic, starting: str | None = None, *, stream: bool = True, max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> dict:
    """Options for Spark's Kafka source. A new stream starts at ``latest`` unless told otherwise."""
    opts = {"kafka.bootstrap.servers": topic.servers, "subscribe": topic.name}
    opts["startingOffsets"] = starting or ("latest" if stream else "earliest")
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update(topic.options)
    return opts


def _directory_reader(spark: SparkSession, topic: DirectoryTopic, reader):
    """A reader on the topic's folder; a single file is read through its folder and a filter."""
    path = topic.path.rstrip("/")
    if workspace.is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name), folder
    return reader, path


def _check_start(starting: str | None) -> None:
    if starting not in (None, "earliest"):
        raise ValueError("a folder topic is always read from its beginning; starting must be 'earliest'")


def read_topic(spark: SparkSession, topic, starting: str | None = None) -> DataFrame:
    """The whole topic as a table of envelope rows."""
    if isinstance(topic, KafkaTopic):
        return spark.read.format("kafka").options(**kafka_options(topic, starting, stream=False)).load().select(*ENVELOPE_COLUMNS)
    _check_start(starting)
    reader, path = _directory_reader(spark, topic, spark.read.schema(ENVELOPE))
    return reader.parquet(path)


def read_topic_stream(
    spark: SparkSession,
    topic,
    starting: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as an unbounded stream of envelope rows.

    Kafka topics start at ``latest`` by default; folder topics always start at the beginning
    and pick up new files as they appear (in modification-time order).
    """
    if isinstance(topic, KafkaTopic):
        opts = kafka_options(topic, starting, max_offsets_per_trigger=max_offsets_per_trigger, min_partitions=min_partitions)
        return spark.readStream.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
    _check_start(starting)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader, path = _directory_reader(spark, topic, reader)
    return reader.parquet(path)
