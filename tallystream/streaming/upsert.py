"""Tables that a stream keeps up to date: one row per key, always the newest.

Rows are dealt into buckets by their key. A micro-batch rewrites only the buckets it touches, and they are
written to a folder of their own, ``batch=N/``, published once. A small file there names the
newest version of every bucket, so a reader finds the whole table without listing older batches, and
untouched buckets keep their files. A batch replayed after a restart finds its folder complete.
Late rows change nothing: a row replaces another only if it is newer in ``order``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallystream import workspace
from tallystream.operators.changelog import changelog_text
from tallystream.streaming.runner import start

BUCKETS = 64
VERSIONS = "_versions.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with one row per ``keys``, the one that is greatest in ``order``.

    One task writes a bucket, so take enough ``buckets`` for the size the table will reach; a
    table keeps the number it was made with. Old versions of buckets stay until someone removes their folders.
    With ``few_repeats``, most rows of a batch have a key of their own, so the first batch goes to its buckets as it is.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    buckets: int = BUCKETS
    few_repeats: bool = False

    def _versions(self, before: int | None = None) -> dict | None:
        """Newest complete batch (below ``before``): its number, the table's schema, and the batch each bucket was last written in."""
        names = [n for n in workspace.list_subfolders(self.spark, self.path) if n.startswith("batch=")]
        for batch in sorted((int(n.removeprefix("batch=")) for n in names), reverse=True):
            folder = f"{self.path}/batch={batch}"
            if (before is None or batch < before) and workspace.exists(self.spark, f"{folder}/_SUCCESS"):
                return json.loads(workspace.read_text(self.spark, f"{folder}/{VERSIONS}")) | {"batch": batch}
        return None

    def _rows(self, versions: dict, buckets: list[str]) -> DataFrame:
        schema = StructType.fromJson(versions["schema"])
        paths = [f"{self.path}/batch={versions['written'][b]}/_bucket={b}" for b in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _newest(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in self.keys and c != "_bucket"]
        newest = F.max_by(F.struct(*rest), F.struct(*self.order)).alias("_newest")
        return rows.groupBy("_bucket", *self.keys).agg(newest).select("_bucket", *self.keys, *(F.col("_newest")[c].alias(c) for c in rest))

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge rows (keys, order and any other columns) as batch ``batch_id``; only buckets they fall in are read and written."""
        known = self._versions(before=batch_id)
        n = known["buckets"] if known else self.buckets
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(n)).cast("int").alias("_bucket")
        if known is None and self.few_repeats:
            self._merge_first(rows.select("*", bucket), rows.schema, batch_id)
            return
        changes, remove = workspace.temporary_table(self._newest(rows.select("*", bucket)), self.spark, "changes")
        touched = [str(r[0]) for r in changes.select("_bucket").distinct().collect()]
        written = (known["written"] if known else {}) | dict.fromkeys(touched, batch_id)
        merged = changes
        if known:
            current = self._rows(known, [b for b in touched if b in known["written"]])
            merged = changes.unionByName(current.select("*", bucket))
        facts = {"buckets": n, "schema": rows.schema.jsonValue(), "written": written}

        def write(folder: str) -> None:
            self._newest(merged.repartition("_bucket")).write.partitionBy("_bucket").parquet(folder)
            workspace.write_text(self.spark, f"{folder}/{VERSIONS}", json.dumps(facts))

        workspace.publish_once(self.spark, write, f"{self.path}/batch={batch_id}")
        remove()

    def _merge_first(self, rows: DataFrame, schema: StructType, batch_id: int) -> None:
        """Write the first batch, moving its rows once."""

        def write(folder: str) -> None:
            self._newest(rows.repartition("_bucket")).write.partitionBy("_bucket").parquet(folder)
            touched = [n.removeprefix("_bucket=") for n in workspace.list_subfolders(self.spark, folder)]
            facts = {"buckets": self.buckets, "schema": schema.jsonValue(), "written": dict.fromkeys(touched, batch_id)}
            workspace.write_text(self.spark, f"{folder}/{VERSIONS}", json.dumps(facts))

        workspace.publish_once(self.spark, write, f"{self.path}/batch={batch_id}")

    def follow(self, stream: DataFrame, checkpoint: str, *, drain: bool = False) -> StreamingQuery:
        """Merge every micro-batch of a stream; a restart on ``checkpoint`` goes on with the first batch not merged."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.merge(batch, batch_id)

        return start(self.spark, stream.writeStream.foreachBatch(write_batch), checkpoint, drain=drain)

    def read(self) -> DataFrame | None:
        """The table after the newest complete batch; None before the first."""
        known = self._versions()
        return self._rows(known, sorted(known["written"], key=int)) if known else None


def current_values(spark: SparkSession, path: str, *, buckets: int = BUCKETS) -> KeyedTable:
    """A table of the newest message per key of a changelog.

    Deletions stay in it as rows with a NULL value, so that an older message can't bring a key back.
    """
    return KeyedTable(spark, path, ("key",), ("updated_offset",), buckets)


def changelog_changes(messages: DataFrame) -> DataFrame:
    """Changelog messages as rows of a ``current_values`` table."""
    return changelog_text(messages).select("key", "value", F.col("offset").alias("updated_offset"), F.col("timestamp").alias("updated_at"))


def read_current(table: KeyedTable) -> DataFrame:
    """The keys that are not deleted: ``key, value, count, updated_offset, updated_at``."""
    rows = table.read()
    if rows is None:
        return table.spark.createDataFrame([], "key string, value string, count long, updated_offset long, updated_at timestamp")
    return rows.where(F.col("value").isNotNull()).select("key", "value", F.col("value").try_cast("bigint").alias("count"), "updated_offset", "updated_at")
