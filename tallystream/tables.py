"""Layout of a warehouse folder: one Parquet dataset per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSON_MESSAGES = "person_messages"
COUNT_CHANGELOG = "count_changelog"
EMPLOYMENT_MEASURES = "employment_measures"
GROUP_COMMITS = "group_commits"
PEOPLE_VOCAB = "people_vocab"


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(warehouse, table))
