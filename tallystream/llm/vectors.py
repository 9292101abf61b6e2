"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest pivots, in order. Vectors at a small angle share most of
them, so candidates come from inverted lists, which hold the vectors that have two given pivots
among their nearest; the number of pivots shared ranks them, and the exact cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.components import connected
from tallystream.tables import read_table
from tallystream.workspace import checkpoint_table

MOST_PIVOTS = 2048
NEAREST = 6
LEAST_SHARED = 3
SAMPLED_PER_PIVOT = 4
CLOSE_PIVOTS = 0.9


def distinct_vectors(rows: DataFrame, *, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector, copies): each different usable vector of a label once, under its least key.

    Usable means: a key and a label, and a vector that is not NULL, empty or zero and has only finite components.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    usable = rows.where(F.col("key").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    return usable.groupBy("label", "vector").agg(F.min("key").alias("id"), F.count("*").alias("copies"))


def _scaled(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All components in double precision, each vector's largest being 1 or -1; where vectors start; their lengths."""
    values, sizes = np.asarray(vectors.flatten(), np.float64), np.asarray(vectors.value_lengths(), np.int64)
    starts = np.cumsum(sizes) - sizes
    return values / np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes), starts, sizes


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Unit rows of ``width`` components. A vector of another length is folded: components ``width`` apart are added up."""
    values, starts, sizes = _scaled(vectors)
    if (sizes == width).all():
        m = values.reshape(-1, width)
    else:
        place = (np.arange(len(values)) - np.repeat(starts, sizes)) % width
        m = np.bincount(np.repeat(np.arange(len(sizes)) * width, sizes) + place, values, len(sizes) * width).reshape(-1, width)
    norm = np.linalg.norm(m, axis=1, keepdims=True)
    return m / np.where(norm > 0, norm, 1)


def cosines(x: pa.Array, y: pa.Array) -> np.ndarray:
    """Cosine of each vector of ``x`` with the one of ``y`` in its place, which has the same length."""
    (a, starts, _), (b, _, _) = _scaled(x), _scaled(y)
    return np.add.reduceat(a * b, starts) / np.sqrt(np.add.reduceat(a * a, starts) * np.add.reduceat(b * b, starts))


def spread_pivots(sample: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` rows of a sample of unit vectors, none within a cosine of ``CLOSE_PIVOTS`` of another.

    Each next one is the vector farthest from those taken, so a large group of near copies gives one pivot.
    Several there would be the nearest of all its members, in an order that only noise decides.
    """
    taken, closest = [0], sample @ sample[0]
    while len(taken) < most and closest.min() < CLOSE_PIVOTS:
        taken.append(int(closest.argmin()))
        closest = np.maximum(closest, sample @ sample[taken[-1]])
    return sample[taken]


def pivot_sample(vectors: DataFrame, size: int) -> pa.Array:
    """The vectors whose ids have the ``size`` least hashes.

    Every task sends its own least rows to the driver, so the ids are chosen first, without their vectors.
    """
    order = [F.xxhash64("id"), F.col("id")]
    last = vectors.select("id").orderBy(*order).limit(size).select(F.max(F.struct(order[0].alias("hash"), "id")).alias("last"))
    chosen = vectors.join(F.broadcast(last), F.struct(order[0].alias("hash"), "id") <= F.col("last"))
    return chosen.orderBy(*order).select("vector").limit(size).toArrow()["vector"].combine_chunks()


def nearest_pivots(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """(id, label, nearest): the numbers of each vector's nearest pivots, nearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_matrix(batch.column(2), pivots.shape[1]) @ pivots.T), axis=1, kind="stable")[:, :nearest]
                lists = pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["id", "label", "nearest"])

    schema = vectors.select("id", "label").schema.add("nearest", T.ArrayType(T.IntegerType()))
    return vectors.select("id", "label", "vector").mapInArrow(run, schema)


def candidates(described: DataFrame, *, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Pairs (a, b) of one label that share at least ``least_shared`` of their nearest pivots."""
    size = len(described.select("nearest").first()[0]) if not described.isEmpty() else 0
    ordered = F.array_sort("nearest")
    # With a single pivot, all vectors are in its list.
    lists = [F.struct(*(ordered[i].alias(f"p{n}") for n, i in enumerate(own))) for own in combinations(range(size), min(2, size))]
    if not size:
        return described.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    postings = described.select("id", "label", "nearest", F.explode(F.array(*lists)).alias("list"))
    x, y = postings.alias("x"), postings.alias("y")
    # Spark doesn't count the rows that explode adds, so without the hint it may send all lists through the driver.
    met = x.hint("merge").join(y, (F.col("x.label") == F.col("y.label")) & (F.col("x.list") == F.col("y.list")) & (F.col("x.id") < F.col("y.id")))
    shared = F.size(F.array_intersect("x.nearest", "y.nearest"))
    return met.where(shared >= min(least_shared, size)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def verified(pairs: DataFrame, vectors: DataFrame, least_cosine: float) -> DataFrame:
    """The pairs (a, b, cosine) whose cosine in double precision is at least ``least_cosine``."""
    a = vectors.select(F.col("id").alias("a"), F.col("vector").alias("x"))
    b = vectors.select(F.col("id").alias("b"), F.col("vector").alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = cosines(batch.column(2), batch.column(3))
                found = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cosine)], ["a", "b", "cosine"])
                yield found.filter(pa.array(cosine >= least_cosine))

    both = pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y")
    return both.mapInArrow(run, both.select("a", "b").schema.add("cosine", "double"))


def near_duplicates(
    rows: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label", least_cosine: float = 0.98, nearest: int = NEAREST
) -> DataFrame:
    """(key, n_links, component_id, kept) per row: linked vectors, and the one to keep of each group.

    Vectors of one label link at a cosine of at least ``least_cosine``. n_links counts the vectors linked
    directly, component_id is the least key reachable, kept marks that vector. Vectors that are
    NULL, zero or not finite, and those without a label, link with nothing. Vectors link only with
    others of their length. Equal vectors are indexed once.

    There are up to as many pivots as the square root of the number of vectors, at most
    ``MOST_PIVOTS``, taken far apart from a larger sample; every vector is indexed.
    """
    spark = rows.sparkSession
    vectors = checkpoint_table(distinct_vectors(rows, key=key, vector=vector, label=label), spark, "vectors")
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n_pivots = min(MOST_PIVOTS, max(32, int(vectors.count() ** 0.5)))
    sample = pivot_sample(vectors, n_pivots * SAMPLED_PER_PIVOT)
    if len(sample):
        pivots = spread_pivots(_matrix(sample, lengths["n"]), n_pivots)
        alike = vectors.withColumn("label", F.struct("label", F.size("vector").alias("n")))
        described = checkpoint_table(nearest_pivots(alike, pivots, nearest), spark, "nearest-pivots")
        links = checkpoint_table(verified(candidates(described), vectors, least_cosine), spark, "vector-links")
    else:
        links = vectors.select(F.col("id").alias("a"), F.col("id").alias("b"))
    found = connected(links, "a", "b").withColumnRenamed("node", "id")
    both = links.select("a", "b").union(links.select("b", "a"))
    linked = both.join(vectors.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("linked"))
    facts = vectors.join(linked, "id", "left").join(found, "id", "left")
    facts = facts.select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))

    rows = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    joined = rows.join(facts, ["label", "vector"], "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    links_of = F.when(F.col("key").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0)
    result = joined.select("key", links_of.cast("long").alias("n_links"), component.alias("component_id"))
    return result.select(F.col("key").alias(key), "n_links", "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))


def embeddings_by_similarity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Links and groups of all embeddings with equal labels and a cosine of at least 0.98."""
    return near_duplicates(read_table(spark, warehouse, "embeddings"))
