"""People known from the person topic: who they are now, and who they were before.

A person is an e-mail address, compared without surrounding white space and in lower case. Both jobs read
the topic as a stream and keep a table that every micro-batch updates, so they can run
without end or drain what there is, and the result depends neither on the batches nor on the order of arrival.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream import workspace
from tallystream.functions.numbers import trimmed
from tallystream.functions.payload import decode_json, encode_json, is_json_object, strict_text
from tallystream.operators.scan import previous_value
from tallystream.plans.stream_jobs import person_topic
from tallystream.sources.topic import read_topic, read_topic_stream
from tallystream.schemas import ENVELOPE, PERSON_FIELDS
from tallystream.streaming.upsert import KeyedTable
from tallystream.topics import DirectoryTopic

BLOCK_MICROS = 30 * 86_400_000_000
DETAILS = ("first_name", "last_name", "phone_number", "address")


def person_records(messages: DataFrame) -> DataFrame:
    """Decoded records of people with an e-mail address, and where and when they were sent."""
    rows = decode_json(messages, keep=["timestamp", "offset", "partition"])
    return rows.withColumn("email", F.lower(trimmed("email"))).where("email != ''").select("email", *DETAILS, "timestamp", "offset", "partition")


def directory_table(spark: SparkSession, path: str) -> KeyedTable:
    """One record per person, the newest one sent; of equal times, the greater offset and then partition."""
    return KeyedTable(spark, path, ("email",), ("timestamp", "offset", "partition"))


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """One record per person and time. All are kept, since a late one may divide a span of equal records."""
    return KeyedTable(spark, path, ("email", "timestamp"), ("offset", "partition"), few_repeats=True)


def versions(records: DataFrame) -> DataFrame:
    """Spans of time in which a person's details stayed the same, from one row per person and time.

    Persons with very many records are scanned in blocks of time.
    """
    rows = previous_value(records.select("email", "timestamp", F.struct(*DETAILS).alias("_own")), ["email"], "timestamp", "_own", "_before", has_previous="_follows", block_size=BLOCK_MICROS)
    starts = rows.where(~F.col("_follows") | ~F.col("_own").eqNullSafe(F.col("_before"))).select("email", "_own.*", F.col("timestamp").alias("valid_from"))
    backwards = starts.withColumn("_back", -F.unix_micros("valid_from"))
    return previous_value(backwards, ["email"], "_back", "valid_from", "valid_to", block_size=BLOCK_MICROS).drop("_back")


def _kept(spark: SparkSession, warehouse: str, table: KeyedTable, checkpoint: str | None) -> DataFrame:
    stream = person_records(read_topic_stream(spark, person_topic(warehouse)))
    table.follow(stream, checkpoint or workspace.new_folder(spark, "people-checkpoint"), drain=True).awaitTermination()
    rows = table.read()
    return rows if rows is not None else spark.createDataFrame([], stream.schema)


def person_directory(spark: SparkSession, warehouse: str, path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Everyone in the topic with their newest details; a field that their newest record lacks is NULL."""
    table = directory_table(spark, path or workspace.new_folder(spark, "directory"))
    return _kept(spark, warehouse, table, checkpoint).select("email", *DETAILS, F.col("timestamp").alias("updated_at"))


def person_history(spark: SparkSession, warehouse: str, path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every version of everyone's details, with the time from which and until which it held."""
    return versions(_kept(spark, warehouse, history_table(spark, path or workspace.new_folder(spark, "history")), checkpoint))


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits: without the secret it can't be computed, nor guessed values be tried."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def without_personal_data(messages: DataFrame, secret: str, name: str) -> DataFrame:
    """The messages as envelope rows of topic ``name``, with a stand-in for every personal value.

    Within a field, equal values have equal stand-ins, so counts and joins give the same results; e-mail
    addresses are compared as the directory does. A missing or null field stays null. Whatever may hold personal
    text otherwise is left out: undecodable payloads, unknown fields and message keys. Repeated rows count once.
    """
    place = ["partition", "offset", "timestamp", "timestampType"]
    text = strict_text("value")
    # Repeats go first, while the messages are short: stand-ins are longer than the values.
    messages = messages.where(is_json_object(text)).select(*place, "value").dropDuplicates(["partition", "offset"])
    people = decode_json(messages, keep=place).withColumn("email", F.lower(trimmed("email")))
    # The field's name is part of the text, so the same word in two fields can't be recognised.
    people = people.select(*place, *(keyed_digest(F.concat(F.lit(f"{f}:"), f), secret).alias(f) for f in PERSON_FIELDS))
    rows = encode_json(people, PERSON_FIELDS, out="value", keep=place)
    rows = rows.withColumns({"key": F.lit(None), "value": F.col("value").cast("binary"), "topic": F.lit(name)})
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields))


def pseudonymous_people_feed(spark: SparkSession, warehouse: str, secret: str | None = None, path: str | None = None) -> DataFrame:
    """Publish the person topic without personal data to a topic of its own, and return that topic decoded.

    Pass the same ``secret`` to get the same stand-ins as in another run. By default it is new and known to no one.
    """
    topic = DirectoryTopic(path or workspace.new_folder(spark, "people-feed-pseudonymous"))
    messages = read_topic(spark, person_topic(warehouse))
    without_personal_data(messages, secret or secrets.token_hex(32), topic.name).write.parquet(topic.path)
    return decode_json(read_topic(spark, topic), keep=["partition", "offset", "timestamp"])
