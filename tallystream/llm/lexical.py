"""Ranked lexical search: the best documents for each of many query texts.

Documents are indexed in shards of bounded size. A term's posting list holds its documents with
their impact on a score, and a sparse table over it answers which document has the greatest impact
in any interval. The sum of those answers over a query's terms bounds every score in the interval. The search
opens the most promising intervals first, scores the document that has the greatest impact there, and
goes on with the intervals before and after it, until none can reach the documents already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.tokens import small_batches
from tallystream.tables import read_table
from tallystream.workspace import checkpoint_table

BEST = 50
SHARD = 8192
OPENED_AT_ONCE = 64
TERMS_AT_ONCE = 200_000
MERGED_PARTS = 256

_SEEN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def split_terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, in order, with A-Z lower-cased."""
    return text.encode().translate(_SEEN).split() if text else []


def query_blocks(queries: DataFrame, *, key: str, text: str, most: int = TERMS_AT_ONCE) -> Iterator[list[tuple]]:
    """The queries as lists of (key, distinct terms), each list with about ``most`` terms at most."""
    rows = queries.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            terms = pa.array([sorted(set(split_terms(t.as_py()))) for t in batch.column(1)], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), terms], ["key", "terms"])

    found = rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, terms array<binary>")
    found = found.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms")).where("size(terms) > 0")
    block, size = [], 0
    for row in checkpoint_table(found, queries.sparkSession, "query-terms").toLocalIterator():
        if block and size + len(row["terms"]) > most:
            yield block
            block, size = [], 0
        block.append((row["key"], [bytes(t) for t in row["terms"]]))
        size += len(row["terms"])
    if block:
        yield block


def postings(docs: DataFrame, numbers: dict[bytes, int], *, key: str, text: str) -> DataFrame:
    """(key, n, terms, times): each document's length in terms, and which of the numbered terms it has how often."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, terms, times = [], [], []
            for t in batch.column(1):
                words = split_terms(t.as_py())
                own = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                found, seen = np.unique(own[own >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                times.append(seen)
            ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(np.int32))) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["key", "n", "terms", "times"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n long, terms array<int>, times array<int>")


class Shard:
    """Posting lists of up to ``SHARD`` documents, one after the other, with their range-maximum tables."""

    def __init__(self, sizes: np.ndarray, terms: pa.ListArray, times: pa.ListArray, weights: np.ndarray, n_docs: int, n_terms: int):
        self.docs = len(sizes)
        doc = np.repeat(np.arange(self.docs), np.diff(terms.offsets.to_numpy()))
        term, seen = terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
        order = np.argsort(term, kind="stable")
        doc, term, seen = doc[order], term[order], seen[order]
        length = 50 + 50 * sizes * n_docs // n_terms
        self.places = np.append(term * self.docs + doc, np.int64(len(weights)) * self.docs)
        self.impacts = np.append(weights[term] * (1_000_000_000 * seen // (1000 * seen + 20 * length[doc])), 0)
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        level = np.arange(len(doc), dtype=np.int32)
        self.tops = np.zeros((longest.bit_length(), len(doc) + 1), np.int32)
        self.tops[0, : len(doc)] = level
        for k in range(1, len(self.tops)):
            a, b = level[: -(1 << k - 1)], level[1 << k - 1 :]
            level = np.where(self.impacts[a] >= self.impacts[b], a, b)
            self.tops[k, : len(level)] = level

    def greatest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the greatest impact lies between ``first`` and ``end`` in the lists; the last, empty place for no entries."""
        size = np.maximum(end - first, 1)
        k = np.frexp(size)[1] - 1
        a, b = self.tops[k, first], self.tops[k, first + size - (1 << k)]
        return np.where(end > first, np.where(self.impacts[a] >= self.impacts[b], a, b), len(self.impacts) - 1)

    def best(self, terms: np.ndarray, floor: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the up to ``most`` best with a score of ``floor`` or more, equal ones in document order."""
        first, end = self.starts[terms][None], self.starts[terms + 1][None]
        top = self.greatest(first, end)
        bound = self.impacts[top].sum(1)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            open_ = bound >= max(floor, 1)
            if not open_.any():
                break
            first, end, top, bound = first[open_], end[open_], top[open_], bound[open_]
            chosen = np.argpartition(-bound, OPENED_AT_ONCE)[:OPENED_AT_ONCE] if len(bound) > OPENED_AT_ONCE else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[chosen] = False
            a, z, t = first[chosen], end[chosen], top[chosen]
            split = self.places[t[np.arange(len(t)), self.impacts[t].argmax(1)]] % self.docs
            wanted = terms * self.docs + split[:, None]
            at = np.searchsorted(self.places, wanted)
            has = self.places[at] == wanted
            docs, scores = np.append(docs, split), np.append(scores, np.where(has, self.impacts[at], 0).sum(1))
            if len(scores) > most:
                kept = np.lexsort((docs, -scores))[:most]
                docs, scores = docs[kept], scores[kept]
                floor = max(floor, int(scores[-1]))
            first, end = np.concatenate([first[rest], a, at + has]), np.concatenate([end[rest], at, z])
            new = self.greatest(first[-2 * len(a) :], end[-2 * len(a) :])
            top, bound = np.concatenate([top[rest], new]), np.concatenate([bound[rest], self.impacts[new].sum(1)])
        good = scores >= max(floor, 1)
        order = np.lexsort((docs[good], -scores[good]))
        return docs[good][order], scores[good][order]


def _search(docs: DataFrame, block: list[tuple], *, key: str, text: str, most: int) -> DataFrame:
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(sorted({t for _, terms in block for t in terms}))}
    wanted = [np.array(sorted(numbers[t] for t in terms)) for _, terms in block]
    index = checkpoint_table(postings(docs, numbers, key=key, text=text), spark, "postings")
    n_docs, n_terms = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, found in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors, tops = np.zeros(len(wanted), np.int64), [np.zeros(0, np.int64)] * len(wanted)
        for batch in small_batches(batches, SHARD, 32 << 20):
            batch = batch.take(pc.sort_indices(batch.column(0)))
            shard = Shard(batch.column(1).to_numpy(), batch.column(2), batch.column(3), weights, n_docs, n_terms)
            numbers_, rows, scores = [], [], []
            for i, terms in enumerate(wanted):
                found, own = shard.best(terms, int(floors[i]), most)
                numbers_.append(np.full(len(found), i, np.int32))
                rows.append(found)
                scores.append(own)
                tops[i] = -np.sort(-np.append(tops[i], own))[:most]
                if len(tops[i]) == most:
                    floors[i] = tops[i][-1]
            keys = batch.column(0).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(numbers_)), keys, pa.array(np.concatenate(scores))], ["query", "found", "score"])

    kind = index.schema["key"].dataType.simpleString()
    return index.mapInArrow(run, f"query int, found {kind}, score long")


def search(
    docs: DataFrame, queries: DataFrame, *, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text", most: int = BEST
) -> DataFrame:
    """(query key, rank, key, score): the ``most`` best documents for every query, from rank 1.

    A term is a run of letters, digits and non-ASCII characters. Rare terms weigh more, repeats in a
    document add less and less, and in long documents each counts less. Scores are whole numbers and the same on
    every run and partitioning. Documents without a common term are left out; of equal scores, the
    lesser key comes first and a NULL key last. NULL texts have no terms. Rows that repeat a query's key are one
    query with the terms of all. Repeated rows of ``docs`` are documents of their own.

    Queries are taken in blocks of about ``TERMS_AT_ONCE`` terms, which tasks hold; each block reads
    the documents once. Only the terms' frequencies reach the driver.
    """
    spark, results = docs.sparkSession, []
    names = (query_key, "rank", key, "score")
    order = [F.desc("score"), F.asc_nulls_last("found")]
    for block in query_blocks(queries, key=query_key, text=query_text):
        found = _search(docs, block, key=key, text=text, most=most).withColumn("part", F.spark_partition_id() % MERGED_PARTS)
        # Best of some tasks first, so that no task meets the finds of all for one query.
        for group in (["query", "part"], ["query"]):
            rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
            found = found.withColumn("rank", rank).where(F.col("rank") <= most)
        kind = queries.schema[query_key].dataType.simpleString()
        ids = spark.createDataFrame([(i, k) for i, (k, _) in enumerate(block)], f"query int, item {kind}")
        results.append(found.join(ids, "query").select("item", "rank", "found", "score").toDF(*names))
    if not results:
        kinds = (queries.schema[query_key].dataType.simpleString(), "int", docs.schema[key].dataType.simpleString(), "long")
        return spark.createDataFrame([], ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))
    return reduce(DataFrame.unionAll, results)


def best_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """The 50 best of all documents for every benchmark item."""
    return search(read_table(spark, warehouse, "documents"), read_table(spark, warehouse, "benchmark"))
