"""From raw documents to packed training sequences.

Toxic documents go, then boilerplate lines, near copies and passages repeated from earlier
documents; what is left is tokenized and packed. Every stage is written before the next
reads it, so a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.llm.boilerplate import without_boilerplate
from tallystream.llm.packing import packed_stage
from tallystream.llm.passages import without_repeated_passages
from tallystream.llm.shingle_join import one_of_each_group
from tallystream.llm.toxicity import without_toxic
from tallystream.tables import read_table
from tallystream.workspace import checkpoint_table

# Every function takes (spark, docs, warehouse); all but the last return the columns of docs.
STAGES = [
    ("toxicity", without_toxic),
    ("repeated lines", without_boilerplate),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_stage),
]


def run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns each piece's place in the sequences."""
    docs = read_table(spark, warehouse, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, warehouse), spark, name.replace(" ", "-"))
    return docs
