"""Projections of message envelopes: decoded rows, names, key/value encoding, inspection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.payload import decode_json, json_field, payload_text, strict_text
from tallystream.schemas import PERSON, PERSON_FIELDS


def field_of(payload: str, field: str) -> Column:
    """A top-level payload field as JSON text (first value wins; NULL when undecodable)."""
    return json_field(strict_text(payload), field)


def with_names(df: DataFrame, fields=("first_name", "last_name"), payload: str = "value") -> DataFrame:
    """Add the named payload fields as text columns."""
    return df.withColumns({f: field_of(payload, f) for f in fields})


def decode_messages(df: DataFrame, fields=("first_name", "last_name"), payload: str = "value") -> DataFrame:
    """Envelope rows to decoded rows: payload text, the fields, partition, offset and timestamp.

    Works on tables and streams alike; one projection, no shuffle.
    """
    return df.select(
        payload_text(payload).alias("value"),
        *[field_of(payload, f).alias(f) for f in fields],
        "partition",
        "offset",
        "timestamp",
    )


def to_key_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """Reshape a result into the string ``key`` and ``value`` columns of a keyed topic."""
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def inspect_messages(df: DataFrame, *, strict: bool = False) -> DataFrame:
    """The whole decoded person record with partition, offset, epoch-ms time, key and topic."""
    decoded = decode_json(df, PERSON, strict=strict, keep=["partition", "offset", "timestamp", "key", "topic"])
    return decoded.select(
        *PERSON_FIELDS,
        "partition",
        "offset",
        F.unix_millis("timestamp").alias("timestamp_ms"),
        payload_text("key").alias("key"),
        "topic",
    )
