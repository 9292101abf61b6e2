"""CSV files with a header row, read as all-text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Read a CSV file into a table whose columns are all strings, named by the header.

    No type is inferred, so ``2021.10`` stays distinct from ``2021.1``. An empty cell reads as
    NULL; spaces in and around values are kept; quoted cells may hold the separator and
    doubled quotes. Set ``multi_line`` only for files whose quoted cells hold line breaks:
    it reads each file in one task.
    """
    return (
        spark.read.option("header", header)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a table as header-bearing CSV that ``read_csv`` reads back unchanged.

    NULL is written as an empty cell; cells holding the separator or quotes are quoted with
    doubled quotes; surrounding spaces are kept.
    """
    (
        df.write.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(path)
    )
