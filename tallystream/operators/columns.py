"""Column-name transforms."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping order and values.

    Raises ``ValueError`` naming the columns when two names become equal.
    """
    groups: dict[str, list[str]] = defaultdict(list)
    for name in df.columns:
        groups[name.lower()].append(name)
    clashes = {low: names for low, names in groups.items() if len(names) > 1}
    if clashes:
        detail = "; ".join(f"{', '.join(names)} -> {low}" for low, names in clashes.items())
        raise ValueError(f"column names clash after lower-casing: {detail}")
    return df.toDF(*[c.lower() for c in df.columns])
