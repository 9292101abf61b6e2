"""Grouped totals and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.numbers import as_number


def sum_by(df: DataFrame, keys: list[str], measure: str, out: str = "total") -> DataFrame:
    """Sum a text measure per key, skipping cells that are not numbers.

    NULL keys form a group and a group with no number sums to NULL. Planned as a partial
    (map-side) and a final hash aggregate, so a hot key shrinks to one row per task before
    the shuffle.
    """
    return df.groupBy(*keys).agg(F.sum(as_number(measure)).alias(out))


def count_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key; NULL is a group. On a stream this is a running count kept in state."""
    return df.groupBy(*keys).count()
