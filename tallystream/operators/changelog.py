"""Keyed changelogs: reading count topics and compacting them to the newest value per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.payload import payload_text


def changelog_text(df: DataFrame) -> DataFrame:
    """A keyed topic with ``key`` and ``value`` read as UTF-8 text (NULL stays NULL)."""
    return df.withColumns({"key": payload_text("key"), "value": payload_text("value")})


def compact(df: DataFrame, key: str = "key", value: str = "value", order_by: str = "offset", keep: list[str] | None = None) -> DataFrame:
    """The newest value per key, as log compaction leaves it.

    Newest means the highest ``order_by`` (the offset within the key's partition, or the
    batch id of a changelog folder). A key whose newest value is NULL is deleted. One
    shuffle on the key, with map-side partial aggregation, so a hot key costs one row per
    task. ``keep`` carries further columns of the newest message.
    """
    carried = [value, *(keep or [])]
    newest = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order_by))
    latest = df.groupBy(key).agg(newest.alias("_newest"))
    return latest.select(key, *[F.col("_newest").getField(c).alias(c) for c in carried]).where(F.col(value).isNotNull())
