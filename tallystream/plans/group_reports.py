"""Consumer-group reports: lag, rewinds, incremental reads and the console reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import workspace
from tallystream.operators.messages import inspect_messages
from tallystream.operators.scan import DEFAULT_BLOCK, previous_value, running_count
from tallystream.sources.groups import commits_with_log, consume_new, latest_commits
from tallystream.tables import COUNT_CHANGELOG, GROUP_COMMITS, PERSON_MESSAGES, read_table

PERSON_TOPIC = "people_feed"
MICROS_PER_DAY = 86_400_000_000
CONSOLE_GROUP = "person-console-reader"


def _positions(spark: SparkSession, warehouse: str) -> DataFrame:
    """(topic, partition, offset) of every message of the person and count topics."""
    cols = ["topic", "partition", "offset"]
    return read_table(spark, warehouse, PERSON_MESSAGES).select(*cols).unionByName(read_table(spark, warehouse, COUNT_CHANGELOG).select(*cols))


def pending_counts(offsets: DataFrame, marks: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """For each (topic, partition, committed) mark, the number of distinct offsets at or above it.

    Marks and distinct offsets are scanned together from the highest offset down (a blocked
    running count), so no partition of the topic lands in one task.
    """
    distinct = offsets.select("topic", "partition", "offset").distinct()
    units = distinct.select("topic", "partition", F.col("offset").alias("pos"), F.lit(0).alias("kind")).unionByName(
        marks.select("topic", "partition", F.col("committed").alias("pos"), F.lit(1).alias("kind")).distinct()
    )
    down = -F.col("pos")
    counted = running_count(
        units,
        ["topic", "partition"],
        {"_blk": F.floor(down / F.lit(block_size))},
        [down.asc(), F.col("kind").asc()],
        "pending",
        weight=F.when(F.col("kind") == 0, 1).otherwise(0),
    )
    return counted.where(F.col("kind") == 1).select("topic", "partition", F.col("pos").alias("committed"), F.col("pending").cast("long"))


def consumer_group_lag(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per group and partition: newest committed position, topic end, lag and pending messages."""
    latest = latest_commits(read_table(spark, warehouse, GROUP_COMMITS))
    offsets = _positions(spark, warehouse)
    ends = offsets.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    pending = pending_counts(offsets, latest)
    out = latest.join(ends, ["topic", "partition"], "left").join(pending, ["topic", "partition", "committed"], "left")
    return out.select(
        "group_id",
        "topic",
        "partition",
        "committed",
        "end_offset",
        (F.col("end_offset") - F.col("committed")).alias("lag"),
        F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
        "last_commit_at",
    )


def group_offset_rewinds(spark: SparkSession, warehouse: str) -> DataFrame:
    """Commits that moved a group's position backwards, and by how much.

    Each group's commits are scanned in one-day blocks of commit time, so a group that
    commits far more often than the others is still spread over many tasks.
    """
    commits = read_table(spark, warehouse, GROUP_COMMITS)
    prev = previous_value(
        commits,
        ["group_id", "topic", "partition"],
        ["committed_at", "committed_offset"],
        "committed_offset",
        "previous_offset",
        block_size=MICROS_PER_DAY,
    )
    rewinds = prev.where(F.col("committed_offset") < F.col("previous_offset"))
    return rewinds.select(
        "group_id",
        "topic",
        "partition",
        "committed_at",
        "committed_offset",
        "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewound_by"),
    )


def topic_incremental_read(spark: SparkSession, warehouse: str, topic: str = PERSON_TOPIC, commit_log: str | None = None) -> DataFrame:
    """For every group of ``topic``, the messages it has not processed; then commit past them."""
    commit_log = commit_log or workspace.new_folder(spark, "commit-log")
    read = consume_new(spark, read_table(spark, warehouse, PERSON_MESSAGES), read_table(spark, warehouse, GROUP_COMMITS), commit_log, topic)
    return read.select("group_id", "partition", "offset", "value")


def group_position_commit(spark: SparkSession, warehouse: str, commit_log: str | None = None) -> DataFrame:
    """Let every group process its unread messages, then save its positions; per group and partition, from where to where.

    ``messages`` counts distinct offsets. Positions go to ``commit_log``, where the next call with the same
    log continues; a group without new messages stays where it is.
    """
    commit_log = commit_log or workspace.new_folder(spark, "commit-log")
    commits, of = read_table(spark, warehouse, GROUP_COMMITS), ["group_id", "topic", "partition"]
    start = latest_commits(commits_with_log(spark, commits, commit_log)).select(*of, F.col("committed").alias("start_offset"))
    start = workspace.checkpoint_table(start, spark, "group-starts")
    messages = read_table(spark, warehouse, PERSON_MESSAGES).unionByName(read_table(spark, warehouse, COUNT_CHANGELOG))
    offsets = consume_new(spark, messages, commits, commit_log).select(*of, "offset").distinct()
    done = offsets.groupBy(*of).agg(F.count("*").alias("messages"), (F.max("offset") + 1).alias("end"))
    return start.join(done, of, "left").select(
        *of, "start_offset", F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("end", "start_offset").alias("committed_offset")
    )


def console_consumer(
    spark: SparkSession,
    warehouse: str,
    group: str = CONSOLE_GROUP,
    topic: str = PERSON_TOPIC,
    strict: bool = False,
    commit_log: str | None = None,
) -> DataFrame:
    """Resume a reader group at its committed positions and output each new message decoded.

    Strict mode decodes the whole range before committing and fails on the first
    undecodable payload, so nothing is committed then.
    """
    commit_log = commit_log or workspace.new_folder(spark, "commit-log")

    def decode(read: DataFrame) -> DataFrame:
        return inspect_messages(read.drop("group_id"), strict=strict).withColumn("group_id", F.lit(group))

    read = consume_new(
        spark,
        read_table(spark, warehouse, PERSON_MESSAGES),
        read_table(spark, warehouse, GROUP_COMMITS),
        commit_log,
        topic,
        groups=[group],
        process=decode,
    )
    return read.drop("group_id")


# ---------------------------------------------------------------- DuckDB statements of the same results

_LATEST_COMMITS = """
SELECT group_id, topic, "partition", committed_offset AS committed, committed_at AS last_commit_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM group_commits
) WHERE rn = 1
"""

GROUP_LAG_SQL = f"""
WITH latest AS ({_LATEST_COMMITS}),
offs AS (SELECT topic, "partition", "offset" FROM person_messages UNION ALL SELECT topic, "partition", "offset" FROM count_changelog),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM offs GROUP BY topic, "partition"),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM offs),
pend AS (
  SELECT l.group_id, l.topic, l."partition", count(d."offset") AS pending
  FROM latest l LEFT JOIN d ON d.topic = l.topic AND d."partition" = l."partition" AND d."offset" >= l.committed
  GROUP BY l.group_id, l.topic, l."partition"
)
SELECT l.group_id, l.topic, l."partition", l.committed, e.end_offset, e.end_offset - l.committed AS lag, p.pending, l.last_commit_at
FROM latest l LEFT JOIN ends e ON e.topic = l.topic AND e."partition" = l."partition"
JOIN pend p ON p.group_id = l.group_id AND p.topic = l.topic AND p."partition" = l."partition"
"""

OFFSET_REWINDS_SQL = """
WITH p AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, committed_offset) AS previous_offset
  FROM group_commits
)
SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset, previous_offset - committed_offset AS rewound_by
FROM p WHERE committed_offset < previous_offset
"""

UNREAD_MESSAGES_PER_GROUP_SQL = f"""
WITH latest AS ({_LATEST_COMMITS})
SELECT l.group_id, m."partition", m."offset", m.value
FROM person_messages m JOIN latest l ON l.topic = 'people_feed' AND m.topic = l.topic AND m."partition" = l."partition" AND m."offset" >= l.committed
"""
