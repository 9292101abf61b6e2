"""Ordered scans (prefix maximum, previous value, running count) that stay parallel under skew.

A plain window ``partitionBy(group).orderBy(order)`` sends a whole group to one task. With a
handful of topic partitions, or one key that carries a third of all rows, that is one task
for most of the data. These scans split each group into blocks of the order column
(``floor(order / block_size)``), scan every block in its own task, summarise each block in
one row, scan the small table of block summaries, and combine the two. The results equal
the plain window's exactly.

Each scan hash-partitions the rows once on (group, block); the in-block window and the
block summaries both read that one shuffle. ``distinct_rows`` drops repeated rows inside the
same partitioning, without a shuffle of its own.

Group columns must not be NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16

_BLOCK = "_scan_block"


def _blocked(df: DataFrame, group: list[str], order: str, block_size: int, distinct_rows: bool) -> DataFrame:
    d = df.withColumn(_BLOCK, F.floor(F.col(order) / F.lit(block_size))).repartition(*group, _BLOCK)
    return d.distinct() if distinct_rows else d


def prior_max(
    df: DataFrame, group: list[str], order: str, value: str, out: str, *, block_size: int = DEFAULT_BLOCK, distinct_rows: bool = False
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows (lower ``order``) of the group.

    NULL for the first row of a group. Rows must be unique in (group, order), after
    ``distinct_rows`` if set.
    """
    d = _blocked(df, group, order, block_size, distinct_rows)
    inside = Window.partitionBy(*group, _BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_scan_in", F.max(value).over(inside))
    blocks = d.groupBy(*group, _BLOCK).agg(F.max(value).alias("_scan_b"))
    earlier = Window.partitionBy(*group).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*group, _BLOCK, F.max("_scan_b").over(earlier).alias("_scan_before"))
    return (
        d.join(blocks, on=[*group, _BLOCK], how="left")
        .withColumn(out, F.greatest("_scan_in", "_scan_before"))
        .drop(_BLOCK, "_scan_in", "_scan_before")
    )


def previous_value(
    df: DataFrame,
    group: list[str],
    order: str | list[str],
    value: str,
    out: str,
    *,
    skip_nulls: bool = False,
    has_previous: str | None = None,
    block_size: int = DEFAULT_BLOCK,
    distinct_rows: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the group's previous row in ``order`` (a lag by one).

    With ``skip_nulls`` it is the nearest earlier non-NULL value instead. ``has_previous``
    names an optional flag telling a previous NULL value from no previous row. ``order`` may
    list several columns (later ones break ties); blocks are cut on the first, which must be
    numeric (a timestamp is read as epoch microseconds).
    """
    cols = [order] if isinstance(order, str) else list(order)
    lead = cols[0]
    if dict(df.dtypes)[lead] in ("timestamp", "timestamp_ntz"):
        df = df.withColumn("_scan_order", F.unix_micros(F.col(lead).cast("timestamp")))
        lead = "_scan_order"
    d = _blocked(df, group, lead, block_size, distinct_rows)
    inside = Window.partitionBy(*group, _BLOCK).orderBy(*cols)
    earlier = Window.partitionBy(*group).orderBy(_BLOCK)
    # A single order column keeps the block summary a hash aggregate; several need a struct.
    position = F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])
    if skip_nulls:
        d = d.withColumn("_scan_in", F.last(value, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
        last_in_block = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), position))
        blocks = d.groupBy(*group, _BLOCK).agg(last_in_block.alias("_scan_b"))
        before = F.last("_scan_b", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
        blocks = blocks.select(*group, _BLOCK, before.alias("_scan_before"))
        prev: Column = F.coalesce("_scan_in", "_scan_before")
        exists = prev.isNotNull()
    else:
        boxed = F.struct(F.col(value).alias("v"))
        d = d.withColumn("_scan_in", F.lag(boxed, 1).over(inside))
        blocks = d.groupBy(*group, _BLOCK).agg(F.max_by(boxed, position).alias("_scan_b"))
        blocks = blocks.select(*group, _BLOCK, F.lag("_scan_b", 1).over(earlier).alias("_scan_before"))
        box = F.coalesce("_scan_in", "_scan_before")
        prev = box.getField("v")
        exists = box.isNotNull()
    joined = d.join(blocks, on=[*group, _BLOCK], how="left").withColumn(out, prev)
    if has_previous:
        joined = joined.withColumn(has_previous, exists)
    return joined.drop(_BLOCK, "_scan_in", "_scan_before", "_scan_order")


def running_count(
    df: DataFrame,
    group: list[str],
    blocks: dict[str, Column],
    order: list[Column],
    out: str,
    *,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``out``: the running sum of ``weight`` (default 1) up to and including each row.

    ``blocks`` are coarse columns that never decrease along ``order`` within a group (for
    example a partition and ``floor(offset / n)``); each block is numbered in its own task.
    An empty ``group`` numbers the whole table.
    """
    w = weight if weight is not None else F.lit(1)
    names = list(blocks)
    d = df.withColumns(blocks).withColumn("_scan_w", w).repartition(*group, *names)
    inside = Window.partitionBy(*group, *names).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_scan_in", F.sum("_scan_w").over(inside))
    totals = d.groupBy(*group, *names).agg(F.sum("_scan_w").alias("_scan_b"))
    spec = Window.partitionBy(*group) if group else Window
    earlier = spec.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, *names, F.coalesce(F.sum("_scan_b").over(earlier), F.lit(0)).alias("_scan_before"))
    return (
        d.join(totals, on=[*group, *names], how="left")
        .withColumn(out, F.col("_scan_in") + F.col("_scan_before"))
        .drop(*names, "_scan_w", "_scan_in", "_scan_before")
    )
