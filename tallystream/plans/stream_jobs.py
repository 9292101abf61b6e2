"""Streaming jobs over the person topic, read as a stream in whatever batches arrive.

Each job starts a Structured Streaming query on a fresh checkpoint in the shared folder,
drains the available input (``availableNow``), and returns what its sink holds. The same
functions, given a live topic and no drain, run until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import workspace
from tallystream.operators.changelog import compact
from tallystream.operators.messages import decode_messages
from tallystream.plans.flows import start_name_counts, name_counts
from tallystream.schemas import ENVELOPE
from tallystream.sources.topic import read_topic_stream
from tallystream.streaming.runner import fan_out, run_stream, start, stop_all
from tallystream.streaming.sinks import read_changelog, to_live_table, unique_name
from tallystream.tables import PERSON_MESSAGES, table_path
from tallystream.topics import DirectoryTopic


def person_topic(warehouse: str) -> DirectoryTopic:
    return DirectoryTopic(table_path(warehouse, PERSON_MESSAGES))


def topic_stream_source(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every message of the topic, as a stream drained into a Parquet sink, envelope unchanged."""
    out = workspace.new_folder(spark, "topic-copy")
    stream = read_topic_stream(spark, person_topic(warehouse))
    run_stream(spark, stream.writeStream.format("parquet").option("path", out), workspace.new_folder(spark, "topic-copy-checkpoint"), drain=True)
    return spark.read.schema(ENVELOPE).parquet(out)


def name_count_changelog(spark: SparkSession, warehouse: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Running counts per first name published as a changelog, reduced to the newest total per key."""
    sink = sink or workspace.new_folder(spark, "name-count-changelog")
    start_name_counts(
        spark, person_topic(warehouse), DirectoryTopic(sink), checkpoint=checkpoint, drain=True
    ).awaitTermination()
    return compact(read_changelog(spark, sink), order_by="batch_id").select("key", "value")


def memory_append_sink(spark: SparkSession, warehouse: str, path: str | None = None) -> DataFrame:
    """Every decoded message exposed as a named live table (file-backed), after draining."""
    path = path or workspace.new_folder(spark, "decoded-rows")
    stream = decode_messages(read_topic_stream(spark, person_topic(warehouse)))
    live = to_live_table(spark, stream, unique_name("person_rows"), "append", path=path, drain=True)
    live.query.awaitTermination()
    return live.read()


def stream_fan_out(spark: SparkSession, warehouse: str) -> DataFrame:
    """One decoded stream feeding a row table and a count table; rows per name beside the newest total."""
    stream = decode_messages(read_topic_stream(spark, person_topic(warehouse)))
    rows_path = workspace.new_folder(spark, "fan-out-rows")
    counts_path = workspace.new_folder(spark, "fan-out-counts")
    live = fan_out(
        stream,
        {
            "rows": lambda s: to_live_table(spark, s, unique_name("fan_out_rows"), "append", path=rows_path, drain=True),
            "counts": lambda s: to_live_table(
                spark, name_counts(s), unique_name("fan_out_counts"), "update", path=counts_path, drain=True
            ),
        },
    )
    try:
        for table in live.values():
            table.query.awaitTermination()
    finally:
        stop_all(live.values())
    seen = spark.read.parquet(rows_path).groupBy("first_name").agg(F.count("*").alias("rows_seen"))
    totals = compact(read_changelog(spark, counts_path), order_by="batch_id")
    totals = totals.select(F.col("key").alias("name"), F.col("value").cast("long").alias("total"))
    joined = seen.join(totals, seen["first_name"].eqNullSafe(totals["name"]), "full_outer")
    return joined.select(F.coalesce("first_name", "name").alias("first_name"), F.coalesce("rows_seen", F.lit(0)).alias("rows_seen"), "total")


def streaming_replay_dedup(spark: SparkSession, warehouse: str, out: str | None = None, checkpoint: str | None = None, rocksdb: bool = True) -> DataFrame:
    """Pass each (topic, partition, offset) once; the seen-keys state survives restarts."""
    out = out or workspace.new_folder(spark, "replay-dedup")
    checkpoint = checkpoint or workspace.new_folder(spark, "replay-dedup-checkpoint")
    stream = read_topic_stream(spark, person_topic(warehouse)).dropDuplicates(["topic", "partition", "offset"])
    writer = stream.writeStream.format("parquet").option("path", out).outputMode("append")
    run_stream(spark, writer, checkpoint, drain=True, rocksdb=rocksdb)
    return spark.read.schema(ENVELOPE).parquet(out)


def _day(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_name_counts_stream(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Counts per first name in one-day UTC event-time windows that never close.

    No watermark, so a late message still counts in its own day; each micro-batch publishes
    the windows that changed, and the result keeps the newest count per (day, name).
    """
    out = out or workspace.new_folder(spark, "daily-name-counts")
    decoded = decode_messages(read_topic_stream(spark, person_topic(warehouse)))
    counts = decoded.groupBy(F.window("timestamp", "1 day").alias("w"), "first_name").count()
    updates = counts.select(_day(F.col("w.start")).alias("day"), "first_name", "count")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        workspace.publish_once(spark, batch.write.parquet, f"{out}/batch_id={batch_id}")

    run_stream(
        spark,
        updates.writeStream.outputMode("update").foreachBatch(write_batch),
        workspace.new_folder(spark, "daily-name-counts-checkpoint"),
        drain=True,
    )
    rows = spark.read.schema("day date, first_name string, count long, batch_id long").parquet(out)
    newest = F.max_by(F.col("count"), F.col("batch_id"))
    return rows.groupBy("day", "first_name").agg(newest.alias("count"))


def hourly_name_counts(
    spark: SparkSession,
    source,
    out: str,
    checkpoint: str,
    *,
    window: str = "1 hour",
    delay: str = "1 hour",
    max_files_per_trigger: int | None = None,
    drain: bool = True,
    state_partitions: int | None = None,
):
    """Event-time counts per first name in ``window`` windows, dropping messages over ``delay`` late.

    The watermark trails the greatest create time seen in earlier micro-batches by
    ``delay``; a message older than that is dropped. Append mode: a window is written once,
    when the watermark passes its end, and its state is then freed, so state stays bounded
    however long the stream runs.
    """
    decoded = decode_messages(read_topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    counts = decoded.withWatermark("timestamp", delay).groupBy(F.window("timestamp", window).alias("w"), "first_name").count()
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "first_name", "count")
    writer = rows.writeStream.format("parquet").option("path", out).outputMode("append")
    return start(spark, writer, checkpoint, drain=drain, state_partitions=state_partitions)


def read_hourly_name_counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("window_start timestamp, window_end timestamp, first_name string, count long").parquet(out)


def windowed_name_counts_watermark(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Hourly counts per first name by event time, with a one-hour watermark, over the person topic."""
    out = out or workspace.new_folder(spark, "hourly-name-counts")
    checkpoint = workspace.new_folder(spark, "hourly-name-counts-checkpoint")
    hourly_name_counts(spark, person_topic(warehouse), out, checkpoint).awaitTermination()
    return read_hourly_name_counts(spark, out)


# ---------------------------------------------------------------- DuckDB statements of the same results

ALL_MESSAGES_SQL = "SELECT key, value, topic, \"partition\", \"offset\", \"timestamp\", timestampType FROM person_messages"

DISTINCT_POSITIONS_SQL = "SELECT DISTINCT key, value, topic, \"partition\", \"offset\", \"timestamp\", timestampType FROM person_messages"
