"""SQL over named tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a session view and run ``text`` on them.

    ``text`` refers to a table as ``{name}``; each gets a view name unique to this call, so
    concurrent jobs in one session do not see each other's tables.
    """
    views = {}
    for name, df in tables.items():
        view = f"{name}_{uuid.uuid4().hex[:12]}"
        df.createOrReplaceTempView(view)
        views[name] = view
    return spark.sql(text.format(**views))
