"""Tables kept by streams: any batches and order of arrival, restarts, untouched buckets, and people's histories."""

import datetime as dt
import hmac
import json
import random

import pytest

from tallystream.plans import changelog_reports as cl
from tallystream.plans import people
from tallystream.schemas import ENVELOPE
from tallystream.streaming.upsert import KeyedTable, changelog_changes, current_values, read_current
from tests import brute_force as ref


def test_current_values_whatever_the_batches(spark, odd, tmp_path):
    raw = cl.read_table(spark, odd, cl.COUNT_CHANGELOG)
    expected = sorted(map(tuple, cl.compact_latest_by_key(spark, odd).collect()))
    table = current_values(spark, str(tmp_path / "table"), buckets=5)
    assert read_current(table).count() == 0
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=7)
    for i, part in enumerate(reversed(parts)):
        table.merge(changelog_changes(part), i)
    for _ in range(2):
        assert sorted((r["key"], r["value"]) for r in read_current(table).collect()) == expected
        table.merge(changelog_changes(parts[0]), 2)  # replayed


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ("k",), ("at",), buckets=8)
    table.merge(spark.createDataFrame([(i, 5, "old") for i in range(100)], "k long, at long, v string"), 0)
    before = set(table.read().inputFiles())
    table.merge(spark.createDataFrame([(7, 6, "new"), (7, 4, "late")], "k long, at long, v string"), 1)
    table.merge(spark.createDataFrame([(8, 4, "late")], "k long, at long, v string").limit(0), 2)
    after = set(table.read().inputFiles())
    assert len(before - after) == len(after - before) == 1 and len(after) == 8
    assert {(r["k"], r["v"]) for r in table.read().collect()} == {(i, "new" if i == 7 else "old") for i in range(100)}


def made_up_messages():
    """Invented people whose details change over time, some back again; repeats, equal times and bad payloads."""
    r, rows = random.Random(3), []
    for offset in range(400):
        record = {"email": r.choice(["a@x.test", " A@X.test ", "b@x.test", "c@x.test", "", None]), "first_name": r.choice(["Ann", "Bo", None])}
        if r.random() < 0.5:
            record["address"] = "1 Road"
        payload = json.dumps(record).encode() if r.random() < 0.95 else b'{"email":"a@x.test"} tail'
        rows.append((None, payload, "people", r.randrange(2), offset, dt.datetime(2026, 5, 1) + dt.timedelta(hours=r.randrange(300)), 0))
    return rows + rows[:30]


def expected_records(rows):
    """Per person, the record that counts at each time, in order."""
    found = {}
    for _, value, _, partition, offset, at, _ in rows:
        if ref.is_object(value):
            record = json.loads(value)
            email = (record["email"] or "").strip().lower()
            if email:
                details = tuple(record.get(c) for c in people.DETAILS)
                own = found.setdefault(email, {})
                own[at] = max(own.get(at, ((-1, -1), None)), ((offset, partition), details), key=lambda x: x[0])
    return {email: [(at, own[at][1]) for at in sorted(own)] for email, own in found.items()}


@pytest.mark.parametrize("shuffled", [False, True])
def test_directory_and_history(spark, tmp_path, shuffled):
    rows = made_up_messages()
    records = expected_records(rows)
    if shuffled:
        random.Random(1).shuffle(rows)
    paths = {name: (str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")) for name in ("directory", "history")}
    # Two runs, each with new files: the second goes on where the first ended.
    for part in (rows[:150], rows[150:]):
        spark.createDataFrame(part, ENVELOPE).repartition(3).write.mode("append").parquet(str(tmp_path / "person_messages.parquet"))
        directory = people.person_directory(spark, str(tmp_path), *paths["directory"]).collect()
        history = people.person_history(spark, str(tmp_path), *paths["history"]).collect()
    assert {tuple(r) for r in directory} == {(email, *own[-1][1], own[-1][0]) for email, own in records.items()}
    spans = set()
    for email, own in records.items():
        starts = [x for i, x in enumerate(own) if i == 0 or own[i - 1][1] != x[1]]
        spans |= {(email, *details, at, ends) for (at, details), ends in zip(starts, [*(s[0] for s in starts[1:]), None], strict=True)}
    assert {tuple(r) for r in history} == spans and len(history) == len(spans)


def test_directory_of_odd_messages(spark, odd):
    rows = people.person_directory(spark, odd).collect()
    assert rows and len({r["email"] for r in rows}) == len(rows)
    assert sum(r["valid_to"] is None for r in people.person_history(spark, odd).collect()) == len(rows)


def test_feed_without_personal_data(spark, tmp_path):
    rows = made_up_messages()
    spark.createDataFrame(rows, ENVELOPE).write.parquet(str(tmp_path / "person_messages.parquet"))
    feeds = [people.pseudonymous_people_feed(spark, str(tmp_path), secret, str(tmp_path / f"feed{i}")) for i, secret in enumerate(("one", "one", "x" * 99))]
    first, again, other = ({(r["partition"], r["offset"]): r for r in feed.collect()} for feed in feeds)
    known = {(r[3], r[4]): json.loads(r[1]) for r in rows if ref.is_object(r[1])}
    assert first == again and set(first) == set(other) == set(known)
    for field in ("first_name", "last_name", "email", "address"):
        values = [(v.strip().lower() if field == "email" and v else v) for v in (known[place].get(field) for place in first)]
        for feed in (first, other):
            pairs = {(v, feed[place][field]) for v, place in zip(values, first, strict=True)}
            assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
            assert all((a is None) == (b is None) for a, b in pairs)
        assert not {first[p][field] for p in first} & {other[p][field] for p in first} - {None}
    digest = hmac.new(b"one", b"first_name:Ann", "sha256").hexdigest()
    assert digest in {r["first_name"] for r in first.values()}
    assert spark.read.parquet(str(tmp_path / "feed0")).where("key IS NOT NULL").count() == 0


def test_a_first_batch_with_few_repeats_is_written_once(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(i % 90, i, f"v{i}") for i in range(100)], "k long, at long, v string")
    late = spark.createDataFrame([(3, 500, "new"), (4, 1, "late"), (1000, 1, "other")], "k long, at long, v string")
    found = []
    for few in (False, True):
        table = KeyedTable(spark, str(tmp_path / str(few)), ("k",), ("at",), buckets=8, few_repeats=few)
        with monkeypatch.context() as m:
            if few:
                m.setattr("tallystream.workspace.temporary_table", None)
            table.merge(rows, 0)
        table.merge(late, 1)
        found.append(sorted(map(tuple, table.read().collect())))
    assert found[0] == found[1] and len(found[0]) == 91


def test_stand_ins_are_made_after_repeats_are_gone(spark):
    messages = spark.createDataFrame(made_up_messages(), ENVELOPE)
    plan = people.without_personal_data(messages, "s", "t")._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange", 1)
    assert "sha2" in above and "sha2" not in below
