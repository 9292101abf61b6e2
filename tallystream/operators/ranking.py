"""Sorts, previews and top-k lists.

Top-k is always ``orderBy(...).limit(k)``, which Spark plans as a per-task top-k followed by
a merge of k rows per task (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.operators.changelog import compact


def sort_by(df: DataFrame, keys: list) -> DataFrame:
    """Global ascending sort; NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys])


def preview(df: DataFrame, n: int = 20, order_by: list | None = None) -> DataFrame:
    """``n`` rows: any ``n`` rows, or the first ``n`` in the given order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def ranked(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank as the first column."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)


def top_k(df: DataFrame, by: str, k: int = 10, tie_break: tuple = ()) -> DataFrame:
    """Rows by ``by`` descending in its own type's order (text order for text)."""
    order = [F.col(by).desc_nulls_last(), *[F.col(c).asc() if isinstance(c, str) else c for c in tie_break]]
    return ranked(df, order, k)


def leaderboard(changelog: DataFrame, order_by: str = "offset", k: int = 10, key: str = "key", value: str = "value") -> DataFrame:
    """The ``k`` keys with the largest current total: compact first, then rank numerically."""
    current = compact(changelog, key=key, value=value, order_by=order_by)
    counts = current.select(F.col(key).alias("key"), F.col(value).try_cast("bigint").alias("count"))
    return ranked(counts, [F.col("count").desc_nulls_last(), F.col("key").asc()], k)


def top_n_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    *,
    spread_by: list[str],
    rank: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (a total order), with their rank.

    Each group is first split into ``buckets`` by a hash of ``spread_by``; the top ``n`` of
    every bucket are kept, and the final ranking runs over those few candidates. So a group
    holding most of the rows is still ranked by many tasks, and the result equals a plain
    ranking window over the whole group.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
    local = Window.partitionBy(*group, "_top_bucket").orderBy(*order)
    candidates = df.withColumn("_top_bucket", bucket).withColumn("_top_local", F.row_number().over(local)).where(F.col("_top_local") <= n)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked_rows = candidates.withColumn(rank, F.row_number().over(final).cast("int")).where(F.col(rank) <= n)
    return ranked_rows.drop("_top_bucket", "_top_local")
