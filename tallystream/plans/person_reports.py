"""Batch reports over the person topic (``person_messages``: envelope rows of JSON payloads).

Names are read with ``json_field`` semantics throughout: the payload's top-level field of
that exact name, the first value when it repeats, NULL when the payload is NULL, not UTF-8
or not one JSON object. Every report is one scan plus built-in aggregates; none collects
rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream import workspace
from tallystream.functions.numbers import trimmed
from tallystream.functions.payload import (
    decode_json,
    encode_json,
    is_json_document,
    is_json_object,
    json_field,
    is_empty_string_head,
    json_field_head,
    json_field_kind,
    json_value_kind,
    payload_text,
    strict_text,
)
from tallystream.functions.text import nfc_trimmed
from tallystream.operators.aggregates import count_by
from tallystream.operators.dedup import drop_retries
from tallystream.operators.messages import decode_messages, field_of, inspect_messages, to_key_value, with_names
from tallystream.operators.ranking import preview, top_n_per_group
from tallystream.operators.scan import prior_max
from tallystream.schemas import ENVELOPE_COLUMNS, PERSON, PERSON_FIELDS
from tallystream.tables import PERSON_MESSAGES, read_table

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def messages(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, PERSON_MESSAGES)


def utc_date(ts: str = "timestamp"):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str = "timestamp"):
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


# ---------------------------------------------------------------- projections


def envelope_project(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decoded rows: payload text, first and last name, partition, offset and timestamp."""
    return decode_messages(messages(spark, warehouse))


def payload_to_string(spark: SparkSession, warehouse: str) -> DataFrame:
    """Payload bytes as UTF-8 text; invalid sequences become U+FFFD instead of failing."""
    return messages(spark, warehouse).select("partition", "offset", payload_text("value").alias("text"))


def json_field_extract(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ``$.first_name`` and ``$.last_name`` paths of every payload."""
    return with_names(messages(spark, warehouse)).select("partition", "offset", "first_name", "last_name")


def json_decode(spark: SparkSession, warehouse: str, strict: bool = False) -> DataFrame:
    """Whole payloads parsed into the five person columns (strict mode fails on a bad one)."""
    return decode_json(messages(spark, warehouse), PERSON, strict=strict)


def message_inspect(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each message's decoded record with partition, offset, epoch-ms time, key and topic."""
    return inspect_messages(messages(spark, warehouse))


def json_encode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decoded person records serialised back to JSON payloads, NULL fields kept."""
    return encode_json(inspect_messages(messages(spark, warehouse)), PERSON_FIELDS, keep=["partition", "offset"])


def limit_rows(spark: SparkSession, warehouse: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by (offset, partition), planned as a top-k; only those are decoded."""
    first = preview(messages(spark, warehouse), n, order_by=["offset", "partition"])
    return decode_messages(first).select("first_name", "partition", "offset")


def daily_new_people_by_region(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per UTC day and region, the different people seen, and those never seen on an earlier day.

    A person is an e-mail address without surrounding white space, in lower case. The region comes from the
    first address line that ends in two capital letters and five digits; it is NULL without one.
    Rows without an address of their own or with a time before 1970 are left out. Repeats are
    removed before people are numbered, so a person has at most one row per day and region.
    """
    email = F.lower(trimmed("email"))
    region = F.nullif(F.regexp_extract("address", r"(?md) ([A-Z]{2}) [0-9]{5}$", 1), F.lit(""))
    rows = decode_json(messages(spark, warehouse), keep=["timestamp"]).where(F.unix_micros("timestamp") >= 0)
    seen = rows.select(email.alias("person"), utc_date().alias("day"), region.alias("region")).where("person != ''").distinct()
    seen = seen.withColumn("first_day", F.min("day").over(Window.partitionBy("person")))
    return seen.groupBy("day", "region").agg(F.count("*").alias("people"), F.count_if(F.col("day") == F.col("first_day")).alias("new_people"))


# ---------------------------------------------------------------- counts by name


def running_count_by_key(spark: SparkSession, warehouse: str) -> DataFrame:
    """Messages per first name; repeats count and NULL is a group."""
    return count_by(with_names(messages(spark, warehouse), ["first_name"]).select("first_name"), ["first_name"])


def key_value_encode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Counts per first name as the string ``key`` and ``value`` of a keyed topic."""
    return to_key_value(running_count_by_key(spark, warehouse), "first_name", "count")


def last_name_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Messages per last name."""
    return count_by(with_names(messages(spark, warehouse), ["last_name"]).select("last_name"), ["last_name"])


def name_pair_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Messages per (first name, last name) pair; NULL is a value like any other."""
    named = with_names(messages(spark, warehouse)).select("first_name", "last_name")
    return count_by(named, ["first_name", "last_name"])


def email_domain_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Messages and distinct addresses per lower-cased e-mail domain (text after the last @)."""
    email = field_of("value", "email")
    rows = messages(spark, warehouse).select(email.alias("email"))
    domain = F.when(F.col("email").contains("@"), F.lower(F.substring_index("email", "@", -1)))
    return rows.groupBy(domain.alias("domain")).agg(F.count("*").alias("messages"), F.count_distinct("email").alias("addresses"))


def first_name_top3_per_partition(spark: SparkSession, warehouse: str) -> DataFrame:
    """The three most frequent first names of each topic partition (count desc, name asc).

    Counts are combined map-side; the ranking is spread over hash buckets of the names, so
    a topic partition is never ranked by a single task.
    """
    named = with_names(messages(spark, warehouse), ["first_name"]).where(F.col("first_name").isNotNull())
    counts = named.groupBy("partition", "first_name").count()
    top = top_n_per_group(counts, ["partition"], [F.col("count").desc(), F.col("first_name").asc()], 3, spread_by=["first_name"])
    return top.select("partition", "rank", "first_name", "count")


def name_first_last_seen(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per first name: messages, earliest and latest create time."""
    named = with_names(messages(spark, warehouse), ["first_name"])
    return named.groupBy("first_name").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def name_count_normalized(spark: SparkSession, warehouse: str) -> DataFrame:
    """Messages per first name after trimming and Unicode NFC, so spelling variants merge.

    Only string names count; anything else counts under NULL. Counting per raw name comes
    first (map-side combined), so the Python normalisation step sees one row per distinct
    raw name, not one per message.
    """
    text = strict_text("value")
    raw = F.when(json_field_kind(text, "first_name") == "string", json_field(text, "first_name"))
    per_raw = messages(spark, warehouse).select(raw.alias("raw")).groupBy("raw").count()
    normal = per_raw.withColumn("first_name", nfc_trimmed("raw"))
    merged = normal.groupBy("first_name").agg(F.sum("count").alias("count"), F.count("raw").alias("variants"))
    return merged.select(
        "first_name",
        F.col("count").cast("long").alias("count"),
        F.when(F.col("first_name").isNull(), F.lit(0)).otherwise(F.col("variants")).cast("long").alias("variants"),
    )


def send_keys(df: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per send: (topic, partition) and, for ``carry``, columns fixed by the payload.

    A send is identified by (partition, create time, payload length and digest), a NULL
    payload by its position; only those small keys are shuffled, never the payloads. The
    carried columns must be functions of the payload (such as a name read from it).
    """
    carry = list(carry or [])
    sends = df.where(F.col("value").isNotNull()).select(
        "topic", "partition", "timestamp", F.octet_length("value").alias("len"), F.sha2("value", 256).alias("digest"), *carry
    ).distinct()
    tombstones = df.where(F.col("value").isNull()).select("topic", "partition", "offset", *carry).distinct()
    return sends.select("topic", "partition", *carry).unionByName(tombstones.select("topic", "partition", *carry))


def deduplicated_name_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sends per first name, after removing replayed rows and producer retries.

    Sends are counted from small keys (see ``send_keys``); the payloads are never shuffled.
    """
    named = with_names(messages(spark, warehouse), ["first_name"])
    return count_by(send_keys(named, ["first_name"]).select("first_name"), ["first_name"])


def retry_rate_by_partition(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per topic partition: rows read, distinct messages, distinct sends, replays and the retry share.

    ``replayed_rows`` are extra reads of one (partition, offset); ``retries`` are further
    messages repeating a payload and create time already sent; ``retry_share`` is retries
    per message.
    """
    m = messages(spark, warehouse)
    reads = m.groupBy("topic", "partition").agg(F.count("*").alias("rows"), F.count_distinct("offset").alias("messages"))
    sends = send_keys(m).groupBy("topic", "partition").agg(F.count("*").alias("sends"))
    out = reads.join(sends, ["topic", "partition"], "left")
    return out.select(
        "topic",
        "partition",
        "rows",
        "messages",
        F.coalesce("sends", F.lit(0)).alias("sends"),
        (F.col("rows") - F.col("messages")).alias("replayed_rows"),
        (F.col("messages") - F.coalesce("sends", F.lit(0))).alias("retries"),
        ((F.col("messages") - F.coalesce("sends", F.lit(0))) / F.col("messages")).alias("retry_share"),
    )


# ---------------------------------------------------------------- delivery reports


def retry_dedup(spark: SparkSession, warehouse: str) -> DataFrame:
    """An exactly-once view of the topic: one row per send, all envelope columns."""
    return drop_retries(messages(spark, warehouse))


def replayed_message_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """(partition, offset) positions read more than once, and whether all copies are equal.

    Copies are counted with a hash aggregate over the positions alone; whole rows are
    compared only for the few positions read more than once (a semi-join that adaptive
    execution turns into a broadcast when they are few).
    """
    m = messages(spark, warehouse)
    repeated = m.groupBy("partition", "offset").agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    row = F.struct(*ENVELOPE_COLUMNS)
    copies = m.join(repeated.select("partition", "offset"), ["partition", "offset"], "left_semi")
    same = copies.groupBy("partition", "offset").agg(F.min(row).eqNullSafe(F.max(row)).alias("identical"))
    return repeated.join(same, ["partition", "offset"]).select("partition", "offset", "copies", "identical")


def partition_offset_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per topic partition: rows, distinct offsets, range, gaps, replayed rows, end offset."""
    agg = messages(spark, warehouse).groupBy("topic", "partition").agg(
        F.count("*").alias("rows"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return agg.select(
        "topic",
        "partition",
        "rows",
        "distinct_offsets",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("rows") - F.col("distinct_offsets")).alias("replayed_rows"),
        (F.col("max_offset") + 1).alias("end_offset"),
    )


def late_message_report(spark: SparkSession, warehouse: str, tolerance_seconds: int = 60) -> DataFrame:
    """Messages created more than ``tolerance_seconds`` before an earlier offset's create time.

    The running maximum over earlier offsets is a blocked scan, so each topic partition is
    spread over many tasks instead of one.
    """
    positions = messages(spark, warehouse).select("topic", "partition", "offset", "timestamp")
    scanned = prior_max(positions, ["partition"], "offset", "timestamp", "prior_max", distinct_rows=True)
    late = scanned.where(F.col("timestamp") < F.col("prior_max") - F.make_interval(secs=F.lit(tolerance_seconds)))
    return late.select(
        "partition",
        "offset",
        "timestamp",
        "prior_max",
        (F.unix_millis("prior_max") - F.unix_millis("timestamp")).alias("lateness_ms"),
    )


def late_message_share_by_day(spark: SparkSession, warehouse: str, tolerance_seconds: int = 60) -> DataFrame:
    """Per UTC day of create time and topic partition: messages, late messages and the late share.

    A message (distinct partition and offset) is late as in ``late_message_report``: created
    more than ``tolerance_seconds`` before the latest create time of an earlier offset in its
    partition. For watching producers whose clocks or buffers fall behind.
    """
    positions = messages(spark, warehouse).select("topic", "partition", "offset", "timestamp")
    scanned = prior_max(positions, ["partition"], "offset", "timestamp", "prior_max", distinct_rows=True)
    late = F.col("timestamp") < F.col("prior_max") - F.make_interval(secs=F.lit(tolerance_seconds))
    per_day = scanned.groupBy(utc_date().alias("day"), "partition").agg(
        F.count("*").alias("messages"), F.count_if(F.coalesce(late, F.lit(False))).alias("late")
    )
    return per_day.select("day", "partition", "messages", "late", (F.col("late") / F.col("messages")).alias("late_share"))


def hourly_message_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Messages, NULL payloads and payload bytes per partition and UTC hour of create time."""
    m = messages(spark, warehouse)
    return m.groupBy("partition", utc_hour().alias("hour")).agg(
        F.count("*").alias("messages"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("null_payloads"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("payload_bytes"),
    )


# ---------------------------------------------------------------- sketches


def approx_distinct_first_names(spark: SparkSession, warehouse: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct first names per partition and overall (partition NULL)."""
    named = with_names(messages(spark, warehouse), ["first_name"]).select("partition", "first_name")
    return named.rollup("partition").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("first_name", rsd).cast("double").alias("estimate")
    )


def approx_heavy_hitter_names(spark: SparkSession, warehouse: str, support: float = 0.01) -> DataFrame:
    """First names carrying at least ``support`` of all messages, with their counts and shares.

    Counts are combined map-side, so each task ships one row per name it saw; names below
    the support are dropped right after the merge.
    """
    m = messages(spark, warehouse)
    total = m.count()
    named = with_names(m, ["first_name"]).where(F.col("first_name").isNotNull())
    counts = named.groupBy("first_name").agg(F.count("*").alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(support * total)).select(
        "first_name", "est_count", (F.col("est_count") / F.lit(float(total))).alias("share")
    )


def approx_payload_size_quantiles(spark: SparkSession, warehouse: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile and exact maximum of payload bytes per partition."""
    sized = messages(spark, warehouse).where(F.col("value").isNotNull()).select("partition", F.octet_length("value").cast("long").alias("size"))
    agg = sized.groupBy("partition").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("size").alias("max_bytes"),
    )
    return agg.select(
        "partition", "rows", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])], "max_bytes"
    )


# ---------------------------------------------------------------- validation and profiling


def _reason(value, text, is_object, first, kind):
    return (
        F.when(value.isNull(), "null_payload")
        .when(text.isNull(), "not_utf8")
        .when(~is_object, F.when(is_json_document(text), "not_object").otherwise("not_json"))
        .when(first.isNull(), "missing_first_name")
        .when((kind != "string") | (trimmed(first) == ""), "bad_first_name")
    )


def quarantine_messages(df: DataFrame, out: str) -> None:
    """Write good messages to ``out/quarantined=false`` and bad ones with reason and raw payload to ``out/quarantined=true``.

    The number of messages per reason goes to ``out/_counts``, which readers of ``out`` skip.

    A first projection parses each payload once (validity, object keys, the two names and
    the first name's type); the reason and the outputs only reference those columns.
    """
    text = strict_text("value")
    parsed = df.select(
        "partition",
        "offset",
        "value",
        text.alias("_text"),
        is_json_object(text).alias("_object"),
        json_field(text, "first_name").alias("_first"),
        json_field_kind(text, "first_name").alias("_kind"),
        json_field(text, "last_name").alias("_last"),
    )
    checked = parsed.withColumn("reason", _reason(F.col("value"), F.col("_text"), F.col("_object"), F.col("_first"), F.col("_kind")))
    good = F.col("reason").isNull()
    rows = checked.select(
        "partition",
        "offset",
        "reason",
        F.when(good, F.col("_first")).alias("first_name"),
        F.when(good, F.col("_last")).alias("last_name"),
        F.when(~good, F.col("value")).alias("payload"),
        (~good).alias("quarantined"),
    )
    rows.write.partitionBy("quarantined").parquet(out)
    df.sparkSession.read.parquet(out).groupBy("reason").count().coalesce(1).write.parquet(f"{out}/_counts")


def quarantine_counts(spark: SparkSession, out: str) -> DataFrame:
    """Messages per reason, as reported in ``out/_counts`` (NULL reason = good)."""
    return spark.read.parquet(f"{out}/_counts")


def payload_quarantine(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Validate every message: good ones decoded, bad ones quarantined with a reason."""
    out = out or workspace.new_folder(spark, "quarantine")
    quarantine_messages(messages(spark, warehouse), out)
    return spark.read.parquet(out).select("partition", "offset", "reason", "first_name", "last_name")


def payload_field_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per person field over decodable payloads: present, null, empty and non-text counts.

    One scan: a first projection reads the key list (NULL for payloads that are not objects,
    which then count nowhere) and each field's value head once per payload, and one global
    aggregate (combined map-side) counts them; then one row per field. The ``_other`` row
    counts payloads with any field outside the five.
    """
    text = strict_text("value")
    objects = messages(spark, warehouse).select(text.alias("t")).select(F.when(is_json_object("t"), F.col("t")).alias("t"))
    keyed = objects.select("t", F.json_object_keys("t").alias("keys"))
    known = F.array(*[F.lit(f) for f in PERSON_FIELDS])
    heads = keyed.select("keys", *[json_field_head("t", f, "keys").alias(f"{f}__head") for f in PERSON_FIELDS])
    probes = heads.select(
        "keys",
        *[F.array_contains("keys", f).alias(f"{f}__has") for f in PERSON_FIELDS],
        *[json_value_kind(f"{f}__head").alias(f"{f}__kind") for f in PERSON_FIELDS],
        *[is_empty_string_head(f"{f}__head").alias(f"{f}__blank") for f in PERSON_FIELDS],
        F.exists("keys", lambda k: ~F.array_contains(known, k)).alias("_other__has"),
    )
    sums = [F.count("keys").alias("objects")]
    for f in PERSON_FIELDS:
        present, kind = F.col(f"{f}__has"), F.col(f"{f}__kind")
        sums += [
            F.count_if(present).alias(f"{f}__present"),
            F.count_if(present & (kind == "null")).alias(f"{f}__nulls"),
            F.count_if(present & (kind == "string") & F.col(f"{f}__blank")).alias(f"{f}__empty"),
            F.count_if(present & ~kind.isin("string", "null")).alias(f"{f}__non_text"),
        ]
    sums.append(F.count_if("_other__has").alias("_other__present"))
    totals = probes.agg(*sums)
    zero = F.lit(0).cast("long")
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"{f}__present").alias("present"),
            F.col(f"{f}__nulls").alias("nulls"),
            F.col(f"{f}__empty").alias("empty"),
            F.col(f"{f}__non_text").alias("non_text"),
        )
        for f in PERSON_FIELDS
    ]
    rows.append(F.struct(F.lit("_other").alias("field"), F.col("_other__present").alias("present"), zero.alias("nulls"), zero.alias("empty"), zero.alias("non_text")))
    return totals.select("objects", F.explode(F.array(*rows)).alias("r")).select(
        "r.field", "objects", "r.present", "r.nulls", "r.empty", "r.non_text"
    )


# ---------------------------------------------------------------- archive


def archive_messages(spark: SparkSession, df: DataFrame, archive: str) -> None:
    """Merge decoded messages into an archive partitioned by UTC ``event_date``.

    One row per (partition, offset): replayed reads are copies, so a hash-based distinct over
    the decoded rows removes them. Rows whose (event_date, partition, offset) is already
    archived are left out (an anti-join against the archive's folders for the input's dates
    only) and the rest are appended, so re-running the job, or replaying part of the input,
    leaves the same contents and nothing is ever deleted.
    """
    text = strict_text("value")
    rows = df.select(
        utc_date().alias("event_date"),
        "partition",
        "offset",
        "timestamp",
        payload_text("value").alias("payload"),
        json_field(text, "first_name").alias("first_name"),
        json_field(text, "last_name").alias("last_name"),
    ).distinct()
    if workspace.exists(spark, archive):
        # Only the archive's folders for dates in the input are read (dynamic partition pruning).
        dates = df.select(utc_date().alias("event_date")).distinct()
        archived = spark.read.parquet(archive).select("event_date", "partition", "offset").join(dates, "event_date", "left_semi")
        rows = rows.join(archived, ["event_date", "partition", "offset"], "left_anti")
    rows.write.mode("append").partitionBy("event_date").parquet(archive)


def message_archive_write(spark: SparkSession, warehouse: str, archive: str | None = None) -> DataFrame:
    """Archive the person topic by UTC date and return the archive's contents."""
    archive = archive or workspace.new_folder(spark, "archive")
    archive_messages(spark, messages(spark, warehouse), archive)
    return spark.read.parquet(archive).select("event_date", "partition", "offset", "timestamp", "payload", "first_name", "last_name")


# ---------------------------------------------------------------- DuckDB statements of the same results

OFFSET_SUMMARY_PER_PARTITION_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS replayed_rows, max("offset") + 1 AS end_offset
FROM person_messages GROUP BY topic, "partition"
"""

REPLAYED_POSITIONS_SQL = """
SELECT "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, topic, "partition", "offset", "timestamp", timestampType)) = 1 AS identical
FROM person_messages GROUP BY "partition", "offset" HAVING count(*) > 1
"""

HOURLY_COUNTS_SQL = """
SELECT "partition", to_timestamp(floor(epoch_us("timestamp") / 3600000000.0) * 3600) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_payloads, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes
FROM person_messages GROUP BY 1, 2
"""

LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM person_messages),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT "partition", "offset", "timestamp", prior_max, epoch_ms(prior_max) - epoch_ms("timestamp") AS lateness_ms
FROM p WHERE "timestamp" < prior_max - INTERVAL 60 SECOND
"""

RETRY_RATE_PER_PARTITION_SQL = """
WITH reads AS (SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS messages FROM person_messages GROUP BY ALL),
sends AS (
  SELECT topic, "partition", count(*) AS sends FROM (
    SELECT DISTINCT topic, "partition", "timestamp", value FROM person_messages WHERE value IS NOT NULL
    UNION ALL
    SELECT DISTINCT topic, "partition", "offset", NULL FROM person_messages WHERE value IS NULL
  ) GROUP BY ALL
)
SELECT r.topic, r."partition", rows, messages, coalesce(sends, 0) AS sends, rows - messages AS replayed_rows,
       messages - coalesce(sends, 0) AS retries, (messages - coalesce(sends, 0)) / messages AS retry_share
FROM reads r LEFT JOIN sends s ON r.topic = s.topic AND r."partition" = s."partition"
"""

LATE_SHARE_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM person_messages),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT CAST(to_timestamp(floor(epoch_us("timestamp") / 86400000000.0) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, "partition",
       count(*) AS messages, count(*) FILTER (WHERE "timestamp" < prior_max - INTERVAL 60 SECOND) AS late,
       count(*) FILTER (WHERE "timestamp" < prior_max - INTERVAL 60 SECOND) / count(*) AS late_share
FROM p GROUP BY 1, 2
"""

SENDS_WITHOUT_RETRIES_SQL = """
WITH s AS (SELECT * FROM person_messages WHERE value IS NOT NULL),
first_offsets AS (SELECT topic, "partition", "timestamp", value, min("offset") AS "offset" FROM s GROUP BY ALL),
kept AS (SELECT DISTINCT s.* FROM s JOIN first_offsets f USING (topic, "partition", "timestamp", value, "offset"))
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM kept
UNION ALL
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM person_messages WHERE value IS NULL
"""
