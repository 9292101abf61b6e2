"""Consumer groups over a topic: saved positions, reading what a group has not yet seen, committing.

A group's position in a partition is the ``committed_offset`` (the next offset to read) of
its newest commit there, by commit time and then by larger offset, even when that is lower
than earlier commits. Positions are kept as commit rows, so the commit log of a file topic is
an ordinary table with the columns of ``schemas.GROUP_COMMITS``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import workspace
from tallystream.operators.joins import broadcast_if_small
from tallystream.schemas import GROUP_COMMITS


def latest_commits(commits: DataFrame, topic: str | None = None, groups: list[str] | None = None) -> DataFrame:
    """One row per (group_id, topic, partition): ``committed`` and ``last_commit_at``."""
    if topic is not None:
        commits = commits.where(F.col("topic") == topic)
    if groups:
        commits = commits.where(F.col("group_id").isin(groups))
    newest = F.max(F.struct("committed_at", "committed_offset"))
    return commits.groupBy("group_id", "topic", "partition").agg(newest.alias("_n")).select(
        "group_id",
        "topic",
        "partition",
        F.col("_n.committed_offset").alias("committed"),
        F.col("_n.committed_at").alias("last_commit_at"),
    )


def pending_ranges(messages: DataFrame, commits: DataFrame, topic: str | None = None, groups: list[str] | None = None) -> DataFrame:
    """Per group and partition, the offsets ``[start_offset, end_offset)`` it has not yet read.

    ``end_offset`` is one past the partition's highest offset now. Partitions where a group
    has no commit, or nothing new, have no range. One row per group and partition.
    """
    positions = latest_commits(commits, topic, groups).select("group_id", "topic", "partition", "committed", "last_commit_at")
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return positions.join(ends, ["topic", "partition"]).where(F.col("end_offset") > F.col("committed")).select(
        "group_id", "topic", "partition", F.col("committed").alias("start_offset"), "end_offset", "last_commit_at"
    )


def read_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages inside each group's range, with the ``group_id`` first; repeated rows kept.

    The ranges table (groups x partitions) is broadcast after a size check, so the messages
    are filtered where they are read, without a shuffle.
    """
    m, r = messages.alias("m"), broadcast_if_small(ranges).alias("r")
    cond = (
        (F.col("m.topic") == F.col("r.topic"))
        & (F.col("m.partition") == F.col("r.partition"))
        & (F.col("m.offset") >= F.col("r.start_offset"))
        & (F.col("m.offset") < F.col("r.end_offset"))
    )
    return m.join(r, cond, "inner").select(F.col("r.group_id").alias("group_id"), *[F.col(f"m.{c}").alias(c) for c in messages.columns])


def range_commits(ranges: DataFrame, metadata: str | None = None) -> DataFrame:
    """Commit rows that move each group to the end of its range.

    A commit is dated now, but never before the group's newest one (``last_commit_at``), which may be ahead of
    this clock: the newest commit counts, and of equal times the one with the larger offset.
    """
    return ranges.select(
        "group_id",
        "topic",
        "partition",
        F.col("end_offset").alias("committed_offset"),
        F.greatest(F.current_timestamp(), "last_commit_at").alias("committed_at"),
        F.lit(metadata).cast("string").alias("commit_metadata"),
    )


def commits_with_log(spark: SparkSession, commits: DataFrame, commit_log: str) -> DataFrame:
    """The given commits plus those appended to ``commit_log`` by earlier reads."""
    cols = [f.name for f in GROUP_COMMITS.fields]
    base = commits.select(*cols)
    if workspace.exists(spark, commit_log):
        base = base.unionByName(spark.read.schema(GROUP_COMMITS).parquet(commit_log).select(*cols))
    return base


def consume_new(
    spark: SparkSession,
    messages: DataFrame,
    commits: DataFrame,
    commit_log: str,
    topic: str | None = None,
    groups: list[str] | None = None,
    process=None,
) -> DataFrame:
    """Read what each group has not yet processed, then commit the new positions.

    Starts from ``commits`` plus the commits already in ``commit_log``. ``process`` transforms the rows
    read. The processed rows are written to a new folder first; only then is one commit per group
    and partition appended to ``commit_log``. A read or a step that fails therefore commits
    nothing, and the next call gets the same messages again. Returns the rows written. Groups
    advance independently, and reading again returns only messages published since.
    """
    known = commits_with_log(spark, commits, commit_log)
    ranges = workspace.checkpoint_table(pending_ranges(messages, known, topic, groups), spark, "group-ranges")
    read = read_ranges(messages, ranges)
    if process is not None:
        read = process(read)
    read = workspace.checkpoint_table(read, spark, "group-messages")
    range_commits(ranges, metadata="tallystream").write.mode("append").parquet(commit_log)
    return read


def kafka_group_options(topic, positions) -> dict[str, dict]:
    """Kafka batch-source options that read, for each group, from its committed positions on.

    ``positions`` are rows of ``latest_commits`` (group_id, topic, partition, committed): one
    per group and partition, so they are metadata-sized and collected on the driver. Each
    group gets ``assign`` (its partitions), ``startingOffsets`` at its positions and
    ``endingOffsets`` at the latest offsets; partitions without a commit are not read.
    """
    from tallystream.sources.topic import kafka_options

    per_group: dict[str, dict[str, dict[str, int]]] = {}
    for row in positions:
        per_group.setdefault(row["group_id"], {}).setdefault(row["topic"], {})[str(row["partition"])] = int(row["committed"])
    out = {}
    for group, topics in per_group.items():
        opts = {k: v for k, v in kafka_options(topic, stream=False).items() if k != "subscribe"}
        opts["assign"] = json.dumps({t: sorted(int(p) for p in parts) for t, parts in topics.items()})
        opts["startingOffsets"] = json.dumps(topics)
        opts["endingOffsets"] = "latest"
        out[group] = opts
    return out


def read_kafka_backlog(spark: SparkSession, topic, commits: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """For each group, the Kafka messages from its committed positions to the current end.

    One batch read per group with ``kafka_group_options``; the result carries ``group_id``.
    The end moves while the topic grows, so write the result before committing: the new
    position of a group's partition is the greatest offset written plus one.
    """
    from tallystream.schemas import ENVELOPE_COLUMNS

    positions = latest_commits(commits, topic.name, groups).collect()
    reads = [
        spark.read.format("kafka").options(**opts).load().select(F.lit(group).alias("group_id"), *ENVELOPE_COLUMNS)
        for group, opts in sorted(kafka_group_options(topic, positions).items())
    ]
    if not reads:
        raise ValueError(f"no group has committed a position on {topic.name}")
    out = reads[0]
    for r in reads[1:]:
        out = out.unionByName(r)
    return out


def process_then_commit(spark: SparkSession, read: DataFrame, commits: DataFrame, commit_log: str, process=None) -> DataFrame:
    """Write the messages ``read`` (with ``group_id``), process and write them, then commit past them.

    For topics whose end moves while they are read: the new position of a group's partition is the
    greatest offset written plus one. ``commits`` are those known so far, besides ``commit_log``. A failure
    before the end commits nothing. Returns the processed rows.
    """
    written = workspace.checkpoint_table(read, spark, "group-messages")
    result = workspace.checkpoint_table(process(written), spark, "group-results") if process is not None else written
    of = ["group_id", "topic", "partition"]
    known = latest_commits(commits_with_log(spark, commits, commit_log)).select(*of, "last_commit_at")
    ends = written.groupBy(*of).agg((F.max("offset") + 1).alias("end_offset")).join(known, of, "left")
    range_commits(ends, metadata="tallystream").write.mode("append").parquet(commit_log)
    return result


def consume_kafka(spark: SparkSession, topic, commits: DataFrame, commit_log: str, groups: list[str] | None = None, process=None) -> DataFrame:
    """``consume_new`` for a Kafka topic: continue at the saved positions and save the new ones after the work is written."""
    backlog = read_kafka_backlog(spark, topic, commits_with_log(spark, commits, commit_log), groups)
    return process_then_commit(spark, backlog, commits, commit_log, process)
