"""JSON payloads that are almost an object, and group reads whose processing fails."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallystream import workspace
from tallystream.functions.payload import decode_json, json_field, json_field_kind
from tallystream.plans.group_reports import group_position_commit
from tallystream.plans.person_reports import daily_new_people_by_region, messages, quarantine_counts, quarantine_messages
from tallystream.sources.groups import consume_new, latest_commits, process_then_commit, read_ranges, pending_ranges
from tallystream.tables import read_table


def test_text_after_the_object_is_not_json(spark):
    # Made-up payloads: only the first two are one object.
    one = '{"first_name":"A"}'
    texts = [one, " {'first_name':'A'} ", f"{one} tail", f"{one}{one}", f"[{one}]", "x", None]
    texts += [f"{one}] tail", f"{one}, 5] tail", f"{one}}} tail", f"{one},{one}", f"{one},", '{"first_name":"A"', f"[{one}", "", " ", "null"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_field("t", "first_name").alias("n"), F.col("t").cast("binary").alias("value"))
    assert [r["n"] for r in rows.collect()] == ["A", "A"] + [None] * (len(texts) - 2)
    assert [r["first_name"] for r in decode_json(rows).collect()] == ["A", "A"] + [None] * (len(texts) - 2)
    for bad in (texts[2], texts[7], texts[8]):
        with pytest.raises(Exception, match="undecodable payload"):
            decode_json(spark.createDataFrame([(bad,)], "t string").select(F.col("t").cast("binary").alias("value")), strict=True).collect()


def test_reasons_tell_other_json_from_no_json(spark, tmp_path):
    # Made-up payloads with the reason each is kept back for.
    cases = {'{"first_name":"A"}': None, '{"first_name":"A"} tail': "not_json", '{"first_name":"A"}] tail': "not_json", "[1]": "not_object", "5": "not_object", "'a'": "not_object", "5 6": "not_json", "": "not_json"}
    rows = [(t.encode(), 0, i) for i, t in enumerate(cases)] + [(None, 0, 90), (b"\xff", 0, 91), (b'{"first_name":" "}', 0, 92), (b'{"x":1}', 0, 93)]
    out = f"{tmp_path}/checked"
    quarantine_messages(spark.createDataFrame(rows, "value binary, partition int, offset long"), out)
    got = {r["offset"]: r["reason"] for r in spark.read.parquet(out).collect()}
    assert got == dict(enumerate(cases.values())) | {90: "null_payload", 91: "not_utf8", 92: "bad_first_name", 93: "missing_first_name"}
    assert {r["reason"]: r["count"] for r in quarantine_counts(spark, out).collect()} == Counter(got.values())


def test_a_failed_step_commits_nothing(spark, sf0001):
    log = workspace.new_folder(spark, "commit-log")
    topic, commits = messages(spark, sf0001), read_table(spark, sf0001, "group_commits")
    with pytest.raises(Exception, match="made to fail"):
        consume_new(spark, topic, commits, log, "people_feed", process=lambda d: d.withColumn("x", F.raise_error(F.lit("made to fail"))))
    assert not workspace.exists(spark, log)
    first = consume_new(spark, topic, commits, log, "people_feed").count()
    assert first > 0 and consume_new(spark, topic, commits, log, "people_feed").count() == 0


def test_kind_of_a_field_is_not_guessed_from_the_text(spark):
    # Made-up payloads; the first two have the field's name elsewhere too.
    cases = [
        ('{"last_name":{"first_name":5},"first_name":"Ann"}', "string"),
        ('{"address":"x, \'first_name\': 5","first_name":"Ann"}', "string"),
        ('{"first_name":5}', "number"),
        ('{"first_name":null}', "null"),
        ('{"first_name":["x"]}', "array"),
        ('{"first_name":{"a":1}}', "object"),
        ('{"first_name":true}', "boolean"),
        ('{"last_name":"B"}', None),
    ]
    rows = spark.createDataFrame(cases, "t string, kind string").select("kind", json_field_kind("t", "first_name").alias("found"))
    assert [r["found"] for r in rows.collect()] == [kind for _, kind in cases]


def test_moving_topics_commit_what_was_written(spark, sf0001):
    log = workspace.new_folder(spark, "commit-log")
    topic, commits = messages(spark, sf0001), read_table(spark, sf0001, "group_commits")
    read = read_ranges(topic, pending_ranges(topic, commits, "people_feed"))
    with pytest.raises(Exception, match="made to fail"):
        process_then_commit(spark, read, commits, log, lambda d: d.withColumn("x", F.raise_error(F.lit("made to fail"))))
    assert not workspace.exists(spark, log)
    done = process_then_commit(spark, read, commits, log)
    ends = {(r["group_id"], r["partition"]): r["end"] for r in done.groupBy("group_id", "partition").agg((F.max("offset") + 1).alias("end")).collect()}
    assert ends and ends == {(r["group_id"], r["partition"]): r["committed"] for r in latest_commits(spark.read.parquet(log)).collect()}


def test_groups_continue_at_saved_positions(spark, sf0001):
    log = workspace.new_folder(spark, "commit-log")
    first = group_position_commit(spark, sf0001, log).collect()
    again = group_position_commit(spark, sf0001, log).collect()
    assert any(r["messages"] for r in first) and not any(r["messages"] for r in again)
    place = ["group_id", "topic", "partition", "committed_offset"]
    assert sorted(tuple(r[c] for c in place) for r in first) == sorted(tuple(r[c] for c in place) for r in again)


def test_commits_dated_ahead_of_the_clock(spark):
    topic = spark.createDataFrame([("t", 0, i) for i in range(4)], "topic string, partition int, offset long")
    ahead = spark.createDataFrame([("g", "t", 0, 1, "2099-01-01", None)], "g string, t string, p int, o long, at string, m string")
    commits = ahead.select(*(F.col(c).alias(n) for c, n in zip("gtpo", ("group_id", "topic", "partition", "committed_offset"))), F.to_timestamp("at").alias("committed_at"), F.col("m").alias("commit_metadata"))
    log, moving = workspace.new_folder(spark, "commit-log"), workspace.new_folder(spark, "commit-log")
    assert [consume_new(spark, topic, commits, log).count() for _ in range(2)] == [3, 0]
    more = topic.union(spark.createDataFrame([("t", 0, 4)], topic.schema))
    assert [r["offset"] for r in consume_new(spark, more, commits, log).collect()] == [4]
    process_then_commit(spark, read_ranges(topic, pending_ranges(topic, commits)), commits, moving)
    assert consume_new(spark, topic, commits, moving).count() == 0


def test_new_people_per_day_and_region(spark, tmp_path):
    # Made-up people: one moves and returns, one has no region, one repeats in other case.
    rows = [("2026-05-01", "A@x.test", "1 Road\nTown, AB 12345"), ("2026-05-01", " a@X.test ", "1 Road\nTown, AB 12345"), ("2026-05-02", "a@x.test", "2 Road\nTown, CD 12345"),
            ("2026-05-02", "b@x.test", "nowhere"), ("2026-05-02", " ", "Town, AB 12345"), ("1969-12-31", "b@x.test", None)]
    table = spark.createDataFrame(rows, "day string, email string, address string")
    table = table.select(F.to_json(F.struct("email", "address")).cast("binary").alias("value"), F.to_timestamp("day").alias("timestamp"))
    table.write.parquet(f"{tmp_path}/person_messages.parquet")
    got = {(str(r["day"]), r["region"]): (r["people"], r["new_people"]) for r in daily_new_people_by_region(spark, str(tmp_path)).collect()}
    assert got == {("2026-05-01", "AB"): (1, 1), ("2026-05-02", "CD"): (1, 0), ("2026-05-02", None): (1, 1)}
