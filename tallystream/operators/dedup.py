"""Exactly-once views of a topic: replayed rows and producer retries removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.schemas import ENVELOPE_COLUMNS


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a replayed read is the same message again."""
    return df.dropDuplicates(["topic", "partition", "offset"])


def drop_retries(df: DataFrame) -> DataFrame:
    """Remove replayed rows and producer retries, keeping each send's lowest offset.

    A retry repeats a payload and its create time in the same partition. Payloads are
    compared by length and SHA-256 digest, so the shuffle key stays small whatever the
    payload size. NULL payloads (tombstones) are never retries of each other; each distinct
    (topic, partition, offset) of them is kept. Applying it again changes nothing.
    """
    rest = [c for c in ENVELOPE_COLUMNS if c not in ("topic", "partition", "timestamp", "offset")]
    sends = (
        df.where(F.col("value").isNotNull())
        .groupBy("topic", "partition", "timestamp", F.octet_length("value").alias("_len"), F.sha2("value", 256).alias("_digest"))
        .agg(F.min(F.struct("offset", *rest)).alias("_first"))
        .select("topic", "partition", "timestamp", *[F.col("_first").getField(c).alias(c) for c in ["offset", *rest]])
    )
    tombstones = distinct_messages(df.where(F.col("value").isNull()))
    return sends.select(*ENVELOPE_COLUMNS).unionByName(tombstones.select(*ENVELOPE_COLUMNS))
