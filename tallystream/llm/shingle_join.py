"""Exact Jaccard self-join of documents' word shingles, by regions around pivots.

Jaccard distance obeys the triangle inequality, so a region's members need comparing only when
their distances to the region's pivot differ by at most the radius. Regions around pivots
drawn from the whole corpus don't work for texts: unrelated texts are all at distance 1 from
every pivot and from each other. So a region starts from shared content: the shingles are
dealt into slots by their hash, and the texts whose slot has the same content form a region.
With one slot more than a pair within the radius can differ in, no such pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.components import connected
from tallystream.llm.tokens import small_batches
from tallystream.llm.words import mixed, shingles, word_hashes
from tallystream.tables import read_table
from tallystream.workspace import checkpoint_table, temporary_table

SMALL_SET = 16
SMALL_REGION = 32
BLOCK = 1000
SKETCH = 16


def slot_keys(sets: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set of shingle hashes; sets at least ``percent`` alike share one or more.

    Sets of n and m shingles that alike differ in at most (1-t)/(1+t) (n+m) of them, with t the similarity.
    Each set is dealt into slots, whose number depends on its size class, and its first
    non-empty slots, one more than it can differ in, give the keys. Of the slots up to the
    first one that is equal in both sets, every earlier one holds a difference, so both sets
    include it. A set whose partner may be in the next size class has keys for both. Small
    sets have a slot for every shingle.
    """
    n, t = len(sets), percent / 100
    if not n:
        return sets
    differ = int((1 - t) / (1 + t) * (n + n / t) + 1e-6)
    step = -3 * np.log(t) if t < 1 else 1.0
    keys = []
    for size_class in sorted({int(np.log(n) / step), int(np.log(n / t + 1e-6) / step)}):
        largest = np.exp((size_class + 1) * step)
        seed = mixed(np.array([size_class + 1], np.uint64))
        if np.exp(size_class * step) < SMALL_SET:
            keys.append(mixed(np.sort(sets)[: differ + 1] ^ seed))
            continue
        slots = np.uint64(np.ceil(1.25 * (1 - t) / (1 + t) * (1 + 1 / t) * largest) + 4)
        slot = sets % slots
        order = np.argsort(slot, kind="stable")
        starts = np.flatnonzero(np.diff(slot[order], prepend=np.uint64(slots)))
        contents = np.add.reduceat(mixed(sets[order]), starts)
        keys.append(mixed(contents ^ seed)[: differ + 1])
    return np.unique(np.concatenate(keys))


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in small_batches(batches, 1000):
        yield batch, [np.unique(shingles(word_hashes(t.as_py()), size)) for t in batch.column(1)]


def _content(own: np.ndarray) -> int | None:
    """A hash of a whole set; None for an empty one."""
    return int(mixed(np.add.reduce(mixed(own), keepdims=True))[0].astype(np.int64)) if len(own) else None


def shingle_sets(docs: DataFrame, *, key: str, text: str, size: int, percent: int) -> DataFrame:
    """(key, n_shingles, content, keys): set size, a hash of the set (NULL when empty), and its slot keys.

    A set seen before in the same batch has no keys again, so copies add nothing to the join. Nor has a
    row without a key, which joins with nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, size):
            seen, contents, keys = set(), [], []
            for own, named in zip(sets, batch.column(0).is_valid().to_pylist(), strict=True):
                content = _content(own)
                joins = named and content is not None and content not in seen
                keys.append(slot_keys(own, percent).astype(np.int64) if joins else [])
                contents.append(content)
                if joins:
                    seen.add(content)
            counts = pa.array([len(own) for own in sets], pa.int64())
            columns = [batch.column(0), counts, pa.array(contents, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_shingles", "content", "keys"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n_shingles long, content long, keys array<long>")


def _parts_seen(own: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * SKETCH, np.uint8)
    bits[own % np.uint64(64 * SKETCH)] = 1
    return np.packbits(bits).view(np.int64)


def _with_sets(docs: DataFrame, wanted: DataFrame, *, key: str, text: str, size: int) -> DataFrame:
    """(content, shingles, n, seen) for the ``wanted`` documents (key, content); other texts under the same key are passed over.

    ``n`` is the size of the set, ``seen`` tells which of ``64 * SKETCH`` equal parts of the hashes occur in it, one
    bit for each. Equal sets in a batch are returned once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, size):
            once = {content: own for own, content in zip(sets, batch.column(0).to_pylist(), strict=True) if _content(own) == content}
            lists = pa.array([own.astype(np.int64) for own in once.values()], pa.list_(pa.int64()))
            sizes = pa.array(map(len, once.values()), pa.int32())
            seen = pa.array([_parts_seen(own) for own in once.values()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(once, pa.int64()), lists, sizes, seen], ["content", "shingles", "n", "seen"])

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(wanted, "key").select("content", "text")
    return texts.mapInArrow(run, "content long, shingles array<long>, n int, seen array<long>")


def _named(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets that pairs (a, b) name.

    Their names are written first, so Spark knows how few they are before it plans the join.
    """
    named = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()
    return sets.join(checkpoint_table(named, pairs.sparkSession, "sets-to-compare"), "content", "left_semi")


def _not_ruled_out(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may be alike by the first 16 bits of their shingles' hashes.

    That is a quarter of the sets' size, and rules out nearly all that aren't alike, also among large sets.
    """
    starts = F.transform("shingles", lambda s: F.shiftright(s, 48).cast("short"))
    starts = _named(pairs, sets).select("content", "n", starts.alias("starts"))
    a = starts.select(F.col("content").alias("a"), F.struct("n", "starts").alias("x"))
    b = starts.select(F.col("content").alias("b"), F.struct("n", "starts").alias("y"))
    # Looked at from one side only, as that takes half the time.
    allowed = _sizes_allow("x", "y", F.size(F.array_except("x.starts", "y.starts")), F.lit(0), percent)
    return pairs.join(a, "a").join(b, "b").where(allowed).select("a", "b")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``shared`` and ``either``, the sizes of intersection and union, to the pairs (a, b) that may be alike.

    Whole sets are shuffled only for pairs that shorter hashes don't rule out. The others are left out.
    """
    spark = pairs.sparkSession
    pairs = checkpoint_table(pairs, spark, "pairs-to-compare")
    pairs = checkpoint_table(_not_ruled_out(pairs, sets, percent), spark, "pairs-not-ruled-out")
    sets = _named(pairs, sets)
    a = sets.select(F.col("content").alias("a"), F.col("shingles").alias("_a"))
    b = sets.select(F.col("content").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    joined = pairs.join(a, "a").join(b, "b").withColumn("shared", shared)
    return joined.withColumn("either", F.size("_a") + F.size("_b") - F.col("shared")).drop("_a", "_b")


def _alike(percent: int) -> Column:
    return F.col("shared") * 100 >= F.col("either") * percent


def _sizes_allow(a: str, b: str, alone_a: Column, alone_b: Column, percent: int) -> Column:
    """False for sets that can't be alike, as at least ``alone_a`` and ``alone_b`` of their ``n`` shingles aren't shared."""
    sizes = F.col(f"{a}.n"), F.col(f"{b}.n")

    def allows(most: Column) -> Column:
        return most * 100 >= (sizes[0] + sizes[1] - most) * percent

    # The sizes alone rule out many, without a look at the rest.
    return allows(F.least(*sizes)) & allows(sizes[0] - alone_a) & allows(sizes[1] - alone_b)


def _may_be_alike(a: str, b: str, percent: int) -> Column:
    """False for sets that can't be alike, judged by columns ``n`` and ``seen`` of ``a`` and ``b``.

    Each part of the hashes that occurs in one set alone stands for a shingle that isn't shared.
    """

    def alone(own: str, other: str) -> Column:
        parts = [F.bit_count(F.col(f"{own}.seen")[i].bitwiseAND(F.bitwise_not(F.col(f"{other}.seen")[i]))) for i in range(SKETCH)]
        return reduce(Column.__add__, parts)

    return _sizes_allow(a, b, alone(a, b), alone(b, a), percent)


def _with_possible_links(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The members (slot, i, j, content) of each pair of blocks that may be alike to one of another component there.

    Sketches are a small part of the size of sets, and most members of a large region have only a common phrase in common.
    """

    def possible(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.unpackbits(np.stack(rows["seen"].to_list()).view(np.uint8), axis=1).astype(np.float32)
        n, component = rows["n"].to_numpy(np.float32), rows["component"].to_numpy()
        most = bits @ bits.T + (n - bits.sum(1))[:, None]
        most = np.minimum(most, most.T)
        alike = (most * 100 >= (n[:, None] + n - most) * percent) & (component[:, None] != component)
        return rows.loc[alike.any(1), ["slot", "i", "j", "content"]]

    return members.join(sketches, "content").groupBy("slot", "i", "j").applyInPandas(possible, "slot long, i int, j int, content long")


def _links_in_blocks(regions: DataFrame, sets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect each region's alike members, for regions of any size.

    Members of a region's largest component are linked already, so they only meet the rest. Both
    parts are cut into blocks of about ``BLOCK`` members, and every two blocks that have to meet do so in
    a task of their own, which counts shared shingles by a matrix product. Only members that may have a link by
    their sketches are sent there with their sets. It returns a link to the
    least alike member reachable there, so as many rows as members and not as pairs.
    """
    sizes = regions.groupBy("slot", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("slot").agg(F.max(F.struct("n", "component")).alias("largest"))
    linked_blocks = F.ceil(F.col("largest.n") / BLOCK).cast("int")
    blocks = linked_blocks + F.ceil((F.col("members") - F.col("largest.n")) / BLOCK).cast("int")
    is_linked = F.col("component") == F.col("largest.component")
    first = F.when(is_linked, 0).otherwise(linked_blocks)
    last = F.when(is_linked, linked_blocks).otherwise(blocks) - 1
    own = (first + F.pmod(F.xxhash64("content", F.lit(1)), last - first + 1)).cast("int")
    others = F.sequence(F.when(is_linked, linked_blocks).otherwise(0), blocks - 1)
    members = regions.join(largest, "slot").select("slot", "content", "component", own.alias("own"), F.explode(others).alias("other"))
    members = members.select("slot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "content", "component")
    members = checkpoint_table(_with_possible_links(members, sketches, percent), regions.sparkSession, "block-members")
    named = checkpoint_table(members.select("content").distinct(), regions.sparkSession, "sets-in-blocks")
    met = members.join(sets.select("content", "shingles").join(named, "content", "left_semi"), "content")

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        contents, n = rows["content"].to_numpy(), len(rows)
        sizes = rows["shingles"].map(len).to_numpy()
        _, columns, seen = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(n), sizes)[seen[columns] > 1]
        columns = (np.cumsum(seen > 1) - 1)[columns[seen[columns] > 1]]
        shared = np.zeros((n, n), np.float32)
        for at in range(0, int((seen > 1).sum()), 4096):
            part = (columns >= at) & (columns < at + 4096)
            has = np.zeros((n, 4096), np.float32)
            has[owner[part], columns[part] - at] = 1
            shared += has @ has.T
        alike = shared * 100 >= (sizes[:, None] + sizes - shared) * percent
        np.fill_diagonal(alike, True)
        least, before = np.where(alike, np.arange(n), n).min(1), None
        while before is None or (least != before).any():
            before, least = least, np.where(alike, least, n).min(1)
        return pd.DataFrame({"a": contents, "b": contents[least]})[least != np.arange(n)]

    return met.groupBy("slot", "i", "j").applyInPandas(linked, "a long, b long")


def similar_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id): documents linked, directly or through others, by alike shingle sets.

    Two documents link when their sets of ``size``-word shingles share at least ``percent`` of their
    union. component_id is the least key reachable. Shorter texts are one shingle; NULL, empty
    and blank texts link with nothing. Rows repeating a key are copies; a NULL key gives a
    NULL component. Copies are joined once, by the hash of their set.

    Each region compares its members with its pivot, unless their sketches rule a link out. Regions left in several components are joined
    again: in small ones, members of different components whose distances to the pivot differ by no
    more than the radius are compared as pairs; large ones are compared in blocks.
    """
    spark = docs.sparkSession
    keyed, remove_keys = temporary_table(shingle_sets(docs, key=key, text=text, size=size, percent=percent), spark, "slot-keys")
    rows = checkpoint_table(keyed.drop("keys"), spark, "shingle-sets")
    counted = rows.where("content IS NOT NULL AND key IS NOT NULL").groupBy("content", "key").agg(F.count("*").alias("times"))
    first = counted.groupBy("content").agg(F.min(F.struct("key", "times")).alias("first")).select("content", "first.*")

    slots = keyed.where("key IS NOT NULL").select(F.explode("keys").alias("slot"), "content")
    pivots = slots.groupBy("slot").agg(F.min("content").alias("pivot"), F.max("content").alias("last")).where("pivot != last").drop("last")
    # Written first, the pivots are a plain table, and Spark can split a slot that very many texts have in the join.
    pivots = checkpoint_table(pivots, spark, "pivots")
    met, remove_met = temporary_table(slots.join(pivots, "slot"), spark, "slot-members")
    remove_keys()
    regions = checkpoint_table(met.distinct(), spark, "regions")
    remove_met()
    members = checkpoint_table(regions.select("content").distinct().join(first, "content"), spark, "region-members")
    # Only rows that occur several times can give a set twice; the others need no shuffle.
    once, repeated = (_with_sets(docs, members.where(times), key=key, text=text, size=size) for times in ("times = 1", "times > 1"))
    sets, remove_sets = temporary_table(once.union(repeated.dropDuplicates(["content"])), spark, "region-sets")

    sketches = checkpoint_table(sets.select("content", "n", "seen"), spark, "set-sketches")
    to_pivot = regions.where("content != pivot").select(F.col("content").alias("a"), F.col("pivot").alias("b")).distinct()
    x, y = sketches.alias("x"), sketches.alias("y")
    to_pivot = to_pivot.join(x, F.col("a") == F.col("x.content")).join(y, F.col("b") == F.col("y.content")).where(_may_be_alike("x", "y", percent)).select("a", "b")
    to_pivot = checkpoint_table(_compared(to_pivot, sets, percent), spark, "pivot-distances")
    links = to_pivot.where(_alike(percent)).select("a", "b")
    away = to_pivot.select(F.col("a").alias("content"), F.col("b").alias("pivot"), (1 - F.col("shared") / F.col("either")).alias("away"))
    regions = regions.join(away, ["content", "pivot"], "left").withColumn("away", F.when(F.col("content") == F.col("pivot"), 0.0).otherwise(F.col("away")))
    found = connected(links, "a", "b").withColumnRenamed("node", "content")
    placed = regions.join(found, "content", "left").withColumn("component", F.coalesce("component", "content"))
    facts = placed.groupBy("slot").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"), F.bit_xor(F.xxhash64("content")).alias("who"))
    # Near copies share many slots: of regions with the same members, one is enough.
    once = facts.where("low != high").groupBy("members", "who").agg(F.min("slot").alias("slot")).drop("who")
    open_regions = checkpoint_table(placed.join(once, "slot"), spark, "open-regions")

    small = open_regions.where(F.col("members") <= SMALL_REGION).join(sketches, "content")
    x, y = small.alias("x"), small.alias("y")
    # A member that can't be like the pivot has no distance.
    near = F.coalesce(F.abs(F.col("x.away") - F.col("y.away")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    near = (F.col("x.component") < F.col("y.component")) & near & _may_be_alike("x", "y", percent)
    rest = x.join(y, (F.col("x.slot") == F.col("y.slot")) & near).select(F.col("x.content").alias("a"), F.col("y.content").alias("b")).distinct()
    # Written one after the other, so that the sets are shuffled for one at a time.
    more = checkpoint_table(_compared(rest, sets, percent).where(_alike(percent)).select("a", "b"), spark, "links-in-small-regions")
    large = _links_in_blocks(open_regions.where(F.col("members") > SMALL_REGION), sets, sketches, percent)
    large = checkpoint_table(large, spark, "links-in-large-regions")
    found = connected(links.union(more).union(large), "a", "b")
    remove_sets()

    groups = first.drop("times").join(found.withColumnRenamed("node", "content"), "content", "left").withColumn("component", F.coalesce("component", "content"))
    least = groups.groupBy("component").agg(F.min("key").alias("component_id"))
    named = groups.join(least, "component").select("content", "component_id")
    result = rows.select("key", "n_shingles", "content").join(named, "content", "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    return result.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"))


def documents_by_similarity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group all documents whose 4-word shingles are at least 85 percent alike."""
    return similar_groups(read_table(spark, warehouse, "documents"), size=4, percent=85)


def one_of_each_group(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id.

    Different texts under one id are different documents; a repeated row stays once. Rows without an id
    can't be named in a group and all stay.
    """
    named = docs.where("doc_id IS NOT NULL").withColumn("_own", F.struct("doc_id", F.xxhash64("text").alias("text")))
    kept = similar_groups(named, key="_own").where("_own = component_id").select("_own").distinct()
    named = named.join(kept, "_own", "left_semi").dropDuplicates(["_own"]).drop("_own")
    return named.unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)
