"""Reports over the count topic (``count_changelog``): a compacted topic of running totals.

Keys and values are read as UTF-8 text and compared exactly (case, spaces and Unicode form
distinguish keys). Within a key, which always lives in one partition, a higher offset is
newer. Per-key scans use blocked scans, so one very frequent key is still spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import workspace
from tallystream.functions.text import nfc_trimmed
from tallystream.operators.changelog import changelog_text, compact
from tallystream.operators.ranking import leaderboard, top_k
from tallystream.operators.scan import previous_value
from tallystream.sources.topic import read_topic_stream
from tallystream.streaming.upsert import changelog_changes, current_values, read_current
from tallystream.tables import COUNT_CHANGELOG, read_table, table_path
from tallystream.topics import DirectoryTopic

def changelog(spark: SparkSession, warehouse: str) -> DataFrame:
    """The count topic with key and value as text."""
    return changelog_text(read_table(spark, warehouse, COUNT_CHANGELOG))


def compact_latest_by_key(spark: SparkSession, warehouse: str) -> DataFrame:
    """The newest value per key; keys whose newest message is a tombstone are gone."""
    return compact(changelog(spark, warehouse), order_by="offset").select("key", "value")


def changelog_top_k(spark: SparkSession, warehouse: str, k: int = 10) -> DataFrame:
    """The first ``k`` messages by value descending as text ("9" above "10"), ties by key, partition, offset."""
    rows = changelog(spark, warehouse).select("key", "value", "partition", "offset")
    return top_k(rows, "value", k, tie_break=("key", "partition", "offset"))


def current_top_k(spark: SparkSession, warehouse: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the largest current total as a number, after compaction."""
    return leaderboard(changelog(spark, warehouse), order_by="offset", k=k)


def changelog_counter_resets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Messages whose total is below the key's previous total (tombstones skipped)."""
    rows = changelog(spark, warehouse).select(
        "key", "topic", "partition", "offset", "timestamp", F.col("value").try_cast("bigint").alias("total")
    )
    scanned = previous_value(rows, ["key"], "offset", "total", "previous", skip_nulls=True, distinct_rows=True)
    resets = scanned.where(F.col("total") < F.col("previous"))
    return resets.select("key", "partition", "offset", "timestamp", "previous", F.col("total").alias("value"))


def changelog_redeliveries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per key, messages that repeat the key's previous message (two tombstones in a row count too)."""
    rows = changelog(spark, warehouse).select("key", "offset", "value")
    scanned = previous_value(rows, ["key"], "offset", "value", "previous", has_previous="has_previous")
    repeat = F.col("has_previous") & F.col("value").eqNullSafe(F.col("previous"))
    per_key = scanned.groupBy("key").agg(F.count("*").alias("messages"), F.count_if(repeat).alias("redeliveries"))
    return per_key.where(F.col("redeliveries") > 0)


def changelog_key_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per key: updates, tombstones, highest total, first and last time, partition."""
    rows = changelog(spark, warehouse)
    return rows.groupBy("key").agg(
        F.min("partition").alias("partition"),
        F.count("value").alias("updates"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.max(F.col("value").try_cast("bigint")).alias("max_value"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    ).select("key", "partition", "updates", "tombstones", "max_value", "first_at", "last_at")


def changelog_partition_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per partition of the count topic: messages, keys, tombstones, offset range, live keys.

    Two aggregation levels: per key first (combined map-side, so a hot key ships one row
    per task), then per partition over the small per-key table.
    """
    raw = read_table(spark, warehouse, COUNT_CHANGELOG)
    per_key = raw.groupBy("topic", "partition", "key").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("value").isNull()).alias("t"),
        F.min("offset").alias("lo"),
        F.max("offset").alias("hi"),
        F.max_by(F.col("value").isNotNull(), F.col("offset")).alias("live"),
    )
    return per_key.groupBy("topic", "partition").agg(
        F.sum("n").cast("long").alias("messages"),
        F.count("*").alias("keys"),
        F.sum("t").cast("long").alias("tombstones"),
        F.min("lo").alias("min_offset"),
        F.max("hi").alias("max_offset"),
        F.count_if("live").alias("live_keys"),
    )


def changelog_key_variants(spark: SparkSession, warehouse: str) -> DataFrame:
    """Keys that differ only by case, surrounding white space or Unicode form.

    A writer that does not normalise names splits one name's count over several keys. One
    row per raw key of such a group: the normalised key (trimmed, NFC, lower case), the raw
    key, its current total, the number of raw keys in the group and the group's total. The
    normalisation runs once per distinct key, after compaction.
    """
    from pyspark.sql import Window

    current = compact(changelog(spark, warehouse), order_by="offset")
    keyed = current.select("key", F.col("value").try_cast("bigint").alias("count"))
    normal = keyed.withColumn("normalized_key", F.lower(nfc_trimmed("key")))
    group = Window.partitionBy("normalized_key")
    rows = normal.select(
        "normalized_key", "key", "count", F.count("*").over(group).alias("variants"), F.sum("count").over(group).alias("group_total")
    )
    return rows.where(F.col("variants") > 1)


def count_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Published current totals beside totals recounted from the person topic, per name.

    Checks the running-count job end to end: ``published`` is the compacted count topic's
    current value, ``recounted`` the number of person messages with that first name (text
    compared exactly), ``difference`` published minus recounted. Names missing on one side
    have NULL there; messages without a first name are left out, as a keyed topic cannot
    hold a NULL key. Both sides are aggregated before the join, so the join sees one row per
    name.
    """
    from tallystream.operators.messages import with_names
    from tallystream.tables import PERSON_MESSAGES

    published = compact(changelog(spark, warehouse), order_by="offset").select(
        F.col("key").alias("name"), F.col("value").try_cast("bigint").alias("published")
    )
    people = with_names(read_table(spark, warehouse, PERSON_MESSAGES), ["first_name"]).where(F.col("first_name").isNotNull())
    recounted = people.groupBy(F.col("first_name").alias("name")).agg(F.count("*").alias("recounted"))
    both = published.join(recounted, "name", "full_outer")
    return both.select(
        F.col("name").alias("first_name"), "published", "recounted", (F.col("published") - F.col("recounted")).alias("difference")
    )


def changelog_upsert_table(spark: SparkSession, warehouse: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the count topic into a current-counts table (upsert newest, delete on tombstone)."""
    table = table or workspace.new_folder(spark, "current-counts")
    checkpoint = checkpoint or workspace.new_folder(spark, "current-counts-checkpoint")
    stream = read_topic_stream(spark, DirectoryTopic(table_path(warehouse, COUNT_CHANGELOG)))
    current = current_values(spark, table)
    current.follow(changelog_changes(stream), checkpoint, drain=True).awaitTermination()
    return read_current(current)


# ---------------------------------------------------------------- DuckDB statements of the same results

_TEXT = """SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp" FROM count_changelog"""

_NEWEST = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM ({_TEXT})) WHERE rn = 1 AND value IS NOT NULL"""

LATEST_VALUE_PER_KEY_SQL = f"SELECT key, value FROM ({_NEWEST})"

TOP_MESSAGES_BY_TEXT_VALUE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, key, "partition", "offset") AS INTEGER) AS rank,
         key, value, "partition", "offset" FROM ({_TEXT})
) WHERE rank <= 10
"""

TOP_KEYS_BY_CURRENT_COUNT_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(value AS BIGINT) DESC NULLS LAST, key) AS INTEGER) AS rank,
         key, TRY_CAST(value AS BIGINT) AS count FROM ({_NEWEST})
) WHERE rank <= 10
"""

COUNTER_RESETS_SQL = f"""
WITH d AS (SELECT DISTINCT key, "partition", "offset", "timestamp", TRY_CAST(value AS BIGINT) AS v FROM ({_TEXT})),
p AS (SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY key ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous FROM d)
SELECT key, "partition", "offset", "timestamp", previous, v AS value FROM p WHERE v < previous
"""

REDELIVERIES_PER_KEY_SQL = f"""
WITH p AS (
  SELECT key, value, lag(value) OVER w AS prev, row_number() OVER w AS rn
  FROM ({_TEXT}) WINDOW w AS (PARTITION BY key ORDER BY "offset")
)
SELECT key, count(*) AS messages, count(*) FILTER (WHERE rn > 1 AND value IS NOT DISTINCT FROM prev) AS redeliveries
FROM p GROUP BY key HAVING count(*) FILTER (WHERE rn > 1 AND value IS NOT DISTINCT FROM prev) > 0
"""

KEY_HISTORY_SQL = f"""
SELECT key, min("partition") AS "partition", count(value) AS updates, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       max(TRY_CAST(value AS BIGINT)) AS max_value, min("timestamp") AS first_at, max("timestamp") AS last_at
FROM ({_TEXT}) GROUP BY key
"""

PARTITION_SUMMARY_SQL = """
WITH k AS (
  SELECT topic, "partition", key, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS t,
         min("offset") AS lo, max("offset") AS hi, arg_max(value IS NOT NULL, "offset") AS live
  FROM count_changelog GROUP BY topic, "partition", key
)
SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS messages, count(*) AS keys, CAST(sum(t) AS BIGINT) AS tombstones, min(lo) AS min_offset,
       max(hi) AS max_offset, count(*) FILTER (WHERE live) AS live_keys
FROM k GROUP BY topic, "partition"
"""

CURRENT_COUNTS_TABLE_SQL = f"""
SELECT key, value, TRY_CAST(value AS BIGINT) AS count, "offset" AS updated_offset, "timestamp" AS updated_at FROM ({_NEWEST})
"""
