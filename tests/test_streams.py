"""Streaming jobs: real streams on small made-up topics, restarts, replays and laws."""

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tallystream.plans import changelog_reports as cl
from tallystream.plans import person_reports as pr
from tallystream.plans import stream_jobs as sj
from tallystream.schemas import ENVELOPE
from tallystream.sources.topic import read_topic_stream
from tallystream.topics import DirectoryTopic


def _stage(spark, folder, names, start_offset=0):
    """Append one file of made-up person messages (one per name) to a folder topic."""
    rows = []
    for i, n in enumerate(names):
        payload = None if n is None else ('{"first_name": "%s", "last_name": "X"}' % n).encode()
        if n == "<junk>":
            payload = b"not json"
        rows.append((None, payload, "people", 0, start_offset + i, None, 0))
    df = spark.createDataFrame(rows, ENVELOPE).withColumn("timestamp", F.current_timestamp())
    df.coalesce(1).write.mode("append").parquet(folder)
    return start_offset + len(names)


def test_name_count_changelog_matches_batch_count(spark, odd):
    got = {r["key"]: r["value"] for r in sj.name_count_changelog(spark, odd).collect()}
    expected = {r["first_name"]: str(r["count"]) for r in pr.running_count_by_key(spark, odd).collect()}
    assert got == expected


def test_fan_out_branches_agree(spark, odd):
    rows = sj.stream_fan_out(spark, odd).collect()
    assert all(r["rows_seen"] == r["total"] for r in rows)
    expected = {r["first_name"]: r["count"] for r in pr.running_count_by_key(spark, odd).collect()}
    assert {r["first_name"]: r["rows_seen"] for r in rows} == expected


def test_memory_append_sink_holds_every_row(spark, odd):
    got = sj.memory_append_sink(spark, odd)
    assert Counter(map(repr, got.collect())) == Counter(map(repr, pr.envelope_project(spark, odd).collect()))


def test_daily_counts_never_close(spark, odd):
    got = {(r["day"], r["first_name"]): r["count"] for r in sj.daily_name_counts_stream(spark, odd).collect()}
    expected = Counter()
    msgs = pr.messages(spark, odd).select(pr.utc_date().alias("day"), F.get_json_object(F.try_validate_utf8(F.col("value").cast("string")), "$.first_name").alias("n")).collect()
    for r in msgs:
        expected[(r["day"], r["n"])] += 1
    assert got == dict(expected)


def test_watermarked_counts_are_subset(spark, odd):
    got = sj.windowed_name_counts_watermark(spark, odd).collect()
    assert all(r["count"] > 0 and r["window_end"] > r["window_start"] for r in got)
    assert sum(r["count"] for r in got) <= pr.messages(spark, odd).count()


def test_replay_dedup_state_survives_restart(spark, tmp_path):
    topic, out, ck = str(tmp_path / "t"), str(tmp_path / "o"), str(tmp_path / "ck")
    off = _stage(spark, topic, ["A", "B"])
    from tallystream.sources.topic import read_topic_stream
    from tallystream.streaming.runner import run_stream

    def run():
        s = read_topic_stream(spark, DirectoryTopic(topic)).dropDuplicates(["topic", "partition", "offset"])
        run_stream(spark, s.writeStream.format("parquet").option("path", out), ck, drain=True)

    run()
    _stage(spark, topic, ["A", "B"], 0)
    _stage(spark, topic, ["C"], off)
    run()
    assert sorted(r["offset"] for r in spark.read.schema(ENVELOPE).parquet(out).collect()) == [0, 1, 2]


def test_folder_topic_rejects_latest(spark, sf0001):
    from tallystream.sources.topic import read_topic_stream

    with pytest.raises(ValueError):
        read_topic_stream(spark, sj.person_topic(sf0001), starting="latest")


def test_watermark_drops_messages_too_late(spark, tmp_path):
    import datetime as dt

    from tallystream.plans.stream_jobs import hourly_name_counts, read_hourly_name_counts

    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")

    def stage(rows):
        # Made-up messages: (first name, create time, offset).
        data = [(None, ('{"first_name": "%s"}' % n).encode(), "people", 0, o, t, 0) for n, t, o in rows]
        spark.createDataFrame(data, ENVELOPE).coalesce(1).write.mode("append").parquet(topic)

    base = dt.datetime(2026, 5, 1, 10, 0)
    stage([("Ann", base, 0), ("Bob", base + dt.timedelta(minutes=5), 1)])
    stage([("Ann", base + dt.timedelta(hours=3), 2)])
    stage([("Cy", base - dt.timedelta(hours=3), 3), ("Ann", base + dt.timedelta(hours=2, minutes=30), 4)])
    stage([("Dee", base + dt.timedelta(hours=6), 5)])
    hourly_name_counts(spark, DirectoryTopic(topic), out, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
    got = {(r["window_start"].hour, r["first_name"]): r["count"] for r in read_hourly_name_counts(spark, out).collect()}
    assert got[(10, "Ann")] == 1 and got[(10, "Bob")] == 1
    assert (7, "Cy") not in got
    assert got[(12, "Ann")] == 1


def test_replay_dedup_with_rocksdb_state(spark, sf0001):
    got = sj.streaming_replay_dedup(spark, sf0001, rocksdb=True)
    assert got.count() == pr.messages(spark, sf0001).select("topic", "partition", "offset").distinct().count()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
