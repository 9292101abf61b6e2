"""Consumer groups (positions, commits, laws) and the synthetic person producer."""

import json

import pytest
from tallystream.plans import group_reports as gr
from tallystream.sources.groups import consume_new
from tallystream.tables import GROUP_COMMITS, PERSON_MESSAGES, read_table
from tests import brute_force as ref


def test_reading_again_after_commit_returns_nothing(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    msgs, commits = read_table(spark, sf0001, PERSON_MESSAGES), read_table(spark, sf0001, GROUP_COMMITS)
    first = consume_new(spark, msgs, commits, log, "people_feed")
    assert first.count() > 0
    assert consume_new(spark, msgs, commits, log, "people_feed").count() == 0


def test_groups_advance_independently(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    msgs, commits = read_table(spark, sf0001, PERSON_MESSAGES), read_table(spark, sf0001, GROUP_COMMITS)
    all_groups = consume_new(spark, msgs, commits, str(tmp_path / "other"), "people_feed")
    per_group = {g: n for g, n in all_groups.groupBy("group_id").count().collect()}
    consume_new(spark, msgs, commits, log, "people_feed", groups=["audit-sampler"])
    rest = consume_new(spark, msgs, commits, log, "people_feed")
    got = {g: n for g, n in rest.groupBy("group_id").count().collect()}
    assert "audit-sampler" not in got
    assert got == {g: n for g, n in per_group.items() if g != "audit-sampler"}


def test_console_consumer_decodes_new_messages(spark, sf0001):
    rows = gr.console_consumer(spark, sf0001).collect()
    commits = [c for c in ref.table(sf0001, "group_commits") if c["group_id"] == "person-console-reader"]
    pos = {}
    for c in sorted(commits, key=lambda c: (c["committed_at"], c["committed_offset"])):
        pos[c["partition"]] = c["committed_offset"]
    msgs = [m for m in ref.table(sf0001, "person_messages") if m["partition"] in pos and m["offset"] >= pos[m["partition"]]]
    assert len(rows) == len(msgs)
    expected = sorted(repr(tuple(ref.last_field(m["value"], f) for f in ref.FIVE)) for m in msgs)
    assert sorted(repr(tuple(r[:5])) for r in rows) == expected


def test_strict_console_reader_commits_nothing_on_a_bad_payload(spark, odd, tmp_path):
    import pytest

    from tallystream.sources.groups import commits_with_log

    log = str(tmp_path / "log")
    with pytest.raises(Exception, match="undecodable payload"):
        gr.console_consumer(spark, odd, strict=True, commit_log=log)
    commits = commits_with_log(spark, read_table(spark, odd, GROUP_COMMITS), log)
    assert commits.count() == read_table(spark, odd, GROUP_COMMITS).count()
