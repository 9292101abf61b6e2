"""Finding and cutting passages that an earlier document already has, also when slightly changed.

Texts are sampled for word k-mers (seeds). Every document is matched with the first document that
has a seed too, so a passage in thousands of documents gives thousands of matches, not millions.
Short seeds also find changed passages, but the first document with a common phrase may have nothing
else in common. So long runs of words are sampled too, and matched with the first document that has them.
Where several documents have a long run, whole passages of the least length around it are matched as well,
so none that is repeated word for word is missed.
Matches in the same order in both documents are chained, the words along a chain are aligned, and
the chain is divided where they differ.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.tokens import small_batches
from tallystream.llm.words import mixed, shingles, word_hashes
from tallystream.tables import read_table
from tallystream.workspace import checkpoint_table, temporary_table

SEED_WORDS = 5
WINDOW = 12
GAP_COST = 0.1
MARGIN = SEED_WORDS + WINDOW
LEAST_WORDS = 50
LEAST_ALIKE = 0.8
PART_COST = 17
# Every run of LEAST_WORDS equal words has a full window of these runs, so one of them is sampled.
LONG_WORDS = LEAST_WORDS - WINDOW + 1
# A long run counts as short seeds at these places in it, close enough to chain.
IN_LONG = np.array([0, 11, 22, LONG_WORDS - SEED_WORDS])

_SPACE = r"[ \t\n\x0B\f\r]+"


def sampled(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the least hash in every window, so that equal runs are sampled alike."""
    if len(hashes) <= window:
        return np.array([int(hashes.argmin())] if len(hashes) else [], np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(views.argmin(1) + np.arange(len(views)))


def long_runs(every: np.ndarray, size: int = LONG_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` words, from the hashes of all runs of ``SEED_WORDS``."""
    parts = [*range(0, size - SEED_WORDS, SEED_WORDS), size - SEED_WORDS]
    n = len(every) - parts[-1]
    total = np.zeros(n, np.uint64)
    for at in parts:
        total = mixed(total + every[at : at + n])
    return total


def occurrence(values: np.ndarray) -> np.ndarray:
    """How often each value has come before in the array, plus one."""
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.diff(values[order], prepend=~values[order[:1]]))
    result = np.empty(len(values), np.int64)
    result[order] = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values))) + 1
    return result


def seeds(docs: DataFrame, *, key: str, text: str) -> DataFrame:
    """(seed, id, place, nth, long): sampled runs of words, where they start, and how often they came up so far.

    Runs have ``SEED_WORDS`` words, long ones ``LONG_WORDS``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1000):
            found, places, nth, long, rows = [], [], [], [], []
            for row, t in enumerate(batch.column(1)):
                words = word_hashes(t.as_py())
                for size in (SEED_WORDS, LONG_WORDS):
                    if len(words) < size:
                        break
                    every = shingles(words, size) if size == SEED_WORDS else long_runs(every)
                    own = sampled(every)
                    found.append(every[own].astype(np.int64))
                    places.append(own.astype(np.int32))
                    nth.append(occurrence(every[own]).astype(np.int32))
                    long.append(np.full(len(own), size == LONG_WORDS))
                    rows.append(np.full(len(own), row))
            if rows:
                ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                columns = [pa.array(np.concatenate(found)), ids, *(pa.array(np.concatenate(c)) for c in (places, nth, long))]
                yield pa.RecordBatch.from_arrays(columns, ["seed", "id", "place", "nth", "long"])

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"seed long, id {rows.schema['id'].dataType.simpleString()}, place int, nth int, long boolean")


def whole_runs(docs: DataFrame, crowded: DataFrame, *, key: str, text: str) -> DataFrame:
    """(run, id, place): every run of ``LEAST_WORDS`` words around the ``places`` of long seeds in ``crowded`` (id, places)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1000):
            found, starts, rows = [], [], []
            for row, (t, places) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                words = word_hashes(t.as_py())
                if len(words) >= LEAST_WORDS:
                    every = long_runs(shingles(words, SEED_WORDS), LEAST_WORDS)
                    own = np.unique(np.asarray(places.values)[:, None] - np.arange(WINDOW))
                    own = own[(own >= 0) & (own < len(every))]
                    found.append(every[own].astype(np.int64))
                    starts.append(own.astype(np.int32))
                    rows.append(np.full(len(own), row))
            if rows:
                ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), ids, pa.array(np.concatenate(starts))], ["run", "id", "place"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(crowded, "id").select("id", "text", "places")
    return rows.mapInArrow(run, f"run long, id {rows.schema['id'].dataType.simpleString()}, place int")


def chains(places: np.ndarray, others: np.ndarray) -> list[list[int]]:
    """Chain matches (place in one text, place in the other) that run forward in both.

    A chain scores the words of its seeds less a cost for the gaps between them. A Fenwick tree over
    the places in the other text gives each match its best predecessor. Returns the matches of each
    chain in order, best chains first; a match is in one chain.
    """
    order = np.lexsort((others, places))
    costs = (GAP_COST * (places + others)).tolist()
    score, before = [0.0] * len(places), [-1] * len(places)
    ahead = others - places
    if (ahead == ahead[0]).all():
        # Every match follows the one before it, which is its best predecessor.
        best, last = -1e18, -1
        for i in order.tolist():
            gain = best - costs[i]
            if gain > 0:
                before[i] = last
            score[i] = SEED_WORDS + max(0.0, gain)
            best, last = score[i] + costs[i], i
    else:
        _best_predecessors(order.tolist(), places.tolist(), others, costs, score, before)
    used, result = bytearray(len(places)), []
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            result.append(chain[::-1])
    return result


def _best_predecessors(order: list[int], places: list[int], others: np.ndarray, costs: list[float], score: list[float], before: list[int]) -> None:
    """Fill in ``score`` and ``before`` for matches whose distances between both texts differ."""
    ranks = (np.searchsorted(np.unique(others), others) + 1).tolist()
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (max(ranks) + 1)
    waiting: list[int] = []
    for n, i in enumerate(order):
        best, at = (-1e18, -1), ranks[i] - 1
        while at:
            if tree[at] > best:
                best = tree[at]
            at &= at - 1
        gain = best[0] - costs[i]
        if gain > 0:
            before[i] = best[1]
        score[i] = SEED_WORDS + max(0.0, gain)
        waiting.append(i)
        # Matches at one place don't follow each other: they enter the tree together.
        if n + 1 == len(order) or places[order[n + 1]] != places[i]:
            for j in waiting:
                entry, at = (score[j] + costs[j], j), ranks[j]
                while at < len(tree):
                    if entry > tree[at]:
                        tree[at] = entry
                    at += at & -at
            waiting = []


def _grown(a: list[str], b: list[str], i: int, j: int, step: int) -> tuple[int, int, int]:
    """Walk on from words i and j while they agree; one differing word is passed if three agree after it."""
    same = 0
    while 0 <= i < len(a) and 0 <= j < len(b):
        if a[i] == b[j]:
            same += 1
        elif not all(0 <= i + k * step < len(a) and 0 <= j + k * step < len(b) and a[i + k * step] == b[j + k * step] for k in (1, 2, 3)):
            break
        i, j = i + step, j + step
    return i, j, same


def align(a: list[str], b: list[str], matches: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Align two word lists along a chain: runs of equal words as (start in a, start in b, length), in order."""
    runs: list[tuple[int, int, int]] = []

    def add(i: int, j: int, n: int) -> None:
        if runs and runs[-1][0] + runs[-1][2] == i and runs[-1][1] + runs[-1][2] == j:
            i, j, n = runs[-1][0], runs[-1][1], runs.pop()[2] + n
        if n:
            runs.append((i, j, n))

    def side_by_side(i: int, j: int, n: int) -> None:
        if a[i : i + n] == b[j : j + n]:
            add(i, j, n)
            return
        for k in range(n):
            if a[i + k] == b[j + k]:
                add(i + k, j + k, 1)

    i, j = matches[0]
    start_a, start_b, _ = _grown(a, b, i - 1, j - 1, -1)
    side_by_side(start_a + 1, start_b + 1, i - start_a - 1)
    for x, y in matches:
        if x > i or y > j:
            if x - i == y - j:
                side_by_side(i, j, x - i)
            elif x >= i and y >= j:
                for m in difflib.SequenceMatcher(None, a[i:x], b[j:y], autojunk=False).get_matching_blocks():
                    add(i + m.a, j + m.b, m.size)
            else:
                continue
            i, j = x, y
        # Seeds may overlap; the words from here to the next one are counted with it.
    end_a, _, _ = _grown(a, b, i, j, 1)
    side_by_side(i, j, end_a - i)
    return runs


def alike_parts(runs: list[tuple[int, int, int]], least_words: int, least_alike: float) -> list[tuple[int, int, int, int, float]]:
    """The parts of an alignment that are long and alike enough: (start, end) in each text, and the share agreeing.

    Of all ways to divide the runs, the one with the most agreeing words less the differing ones is
    taken. Every change inside a part costs one word more, and every part ``PART_COST``, so a part goes
    on over small changes and ends where the texts go different ways.
    """
    if not runs:
        return []
    x, y, n = np.array(runs, np.int64).T
    before = np.cumsum(n) - n
    best, came = np.zeros(len(runs) + 1), np.full(len(runs) + 1, -1)
    for e in range(len(runs)):
        own = x[e] + n[e] - x[: e + 1]
        longer = np.maximum(own, y[e] + n[e] - y[: e + 1])
        same = before[e] + n[e] - before[: e + 1]
        value = best[: e + 1] + 2 * same - longer - np.arange(e, -1, -1) - PART_COST
        value[(own < least_words) | (same < least_alike * longer)] = -1
        s = int(value.argmax())
        best[e + 1] = best[e]
        if value[s] > best[e]:
            best[e + 1], came[e + 1] = value[s], s
    parts, e = [], len(runs)
    while e:
        if came[e] < 0:
            e -= 1
            continue
        s, last = int(came[e]), e - 1
        end, other_end = int(x[last] + n[last]), int(y[last] + n[last])
        same = int(before[last] + n[last] - before[s])
        parts.append((int(x[s]), end, int(y[s]), other_end, same / max(end - int(x[s]), other_end - int(y[s]))))
        e = s
    return parts[::-1]


def _words(text: Column) -> Column:
    return F.split(F.regexp_replace(text, f"^{_SPACE}", ""), _SPACE)


def repeated_passages(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS, least_alike: float = LEAST_ALIKE
) -> DataFrame:
    """One row per passage that a document with a lesser key has too.

    Columns: key, start and end (word positions, end excluded), first_id, first_start and first_end
    (where the earlier document has it), and alike, the share of words that agree. Passages have
    ``least_words`` or more words. Words are divided by ASCII white space and compared without regard to
    case. NULL keys, and NULL or short texts, have no passages. Rows repeating a key are one document.
    """
    spark = docs.sparkSession
    # Least and greatest ids are combined before the shuffle, and the join splits a seed that very many texts have.
    found, remove_found = temporary_table(seeds(docs, key=key, text=text), spark, "seeds")
    ends = found.groupBy("seed").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("times"))
    shared = checkpoint_table(found.join(ends.where("first_id != last_id").drop("last_id"), "seed"), spark, "shared-seeds")
    remove_found()
    # Where a seed repeats inside documents, as in a refrain, the nth occurrence matches the nth, starting over at the end.
    there = shared.where("id = first_id").groupBy("seed").agg(F.array_sort(F.collect_set("place")).alias("others"))
    later = shared.where("id != first_id").join(there, "seed").withColumn("other", F.element_at("others", (F.col("nth") - 1) % F.size("others") + 1))
    later = later.select("id", "first_id", "place", "other", "long")

    # The first document with a long seed may have too few words around it, and a later one all of them. So where
    # more than two places have a seed, every whole run there is matched with the first document that has it.
    crowded = checkpoint_table(shared.where("long AND times > 2").groupBy("id").agg(F.collect_set("place").alias("places")), spark, "crowded-seeds")
    runs, remove_runs = temporary_table(whole_runs(docs, crowded, key=key, text=text), spark, "whole-runs")
    firsts = runs.groupBy("run").agg(F.min(F.struct("id", "place")).alias("first"), F.max("id").alias("last_id")).where("first.id != last_id")
    whole = runs.join(firsts, "run").where(F.col("id") != F.col("first.id"))
    whole = whole.select("id", F.col("first.id").alias("first_id"), "place", (F.col("first.place") - F.col("place")).alias("ahead"))
    # Runs side by side in both documents overlap, so the first and last of a few stand for all.
    whole = whole.groupBy("id", "first_id", "ahead", F.floor(F.col("place") / WINDOW)).agg(F.array_distinct(F.array(F.min("place"), F.max("place"))).alias("places"))
    whole = whole.select("id", "first_id", "ahead", F.explode("places").alias("place"))
    whole = whole.select("id", "first_id", "place", (F.col("place") + F.col("ahead")).alias("other"), F.lit(True).alias("long"))
    whole = checkpoint_table(whole, spark, "whole-matches")
    remove_runs()
    later = later.unionByName(whole)
    # Seeds closer together than this are no part of a passage, even with the words around them.
    apart = least_words - SEED_WORDS - 2 * MARGIN
    matched = later.groupBy("id", "first_id").agg(
        F.collect_set(F.struct("place", "other", "long")).alias("matches"), (F.max("long") | (F.max("place") - F.min("place") >= apart)).alias("apart")
    )
    matched = matched.where("apart").drop("apart")

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lists, bounds = [], [], []
            fields = batch.column(2).flatten().flatten()
            # Both places in one number, as these sort much faster than pairs.
            every = (fields[0].to_numpy().astype(np.int64) << 32) + fields[1].to_numpy()
            every_long = fields[2].to_numpy(zero_copy_only=False).astype(bool)
            offsets = batch.column(2).offsets.to_numpy()
            for row, (start, end) in enumerate(zip(offsets - offsets[0], offsets[1:] - offsets[0], strict=False)):
                ends, long = every[start:end], every_long[start:end]
                if long.any():
                    ends = np.concatenate([ends[~long], (ends[long][:, None] + ((IN_LONG << 32) + IN_LONG)).ravel()])
                ends = np.unique(ends)
                places, others = ends >> 32, ends & 0xFFFFFFFF
                if len(places) < 2:
                    continue
                for chain in chains(places, others):
                    x, y = places[chain], others[chain]
                    if x[-1] - x[0] + SEED_WORDS + 2 * MARGIN >= least_words and len(chain) > 1:
                        rows.append(row)
                        bounds.append([max(0, x[0] - MARGIN), x[-1] + SEED_WORDS + MARGIN, max(0, y[0] - MARGIN), y[-1] + SEED_WORDS + MARGIN])
                        lists.append(np.stack([x - bounds[-1][0], y - bounds[-1][2]], 1).ravel().astype(np.int32))
            a, b, c, d = np.array(bounds, np.int32).reshape(-1, 4).T
            own = batch.take(pa.array(rows, pa.int64()))
            columns = [own.column(0), own.column(1), *map(pa.array, (a, b, c, d)), pa.array(lists, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "first_id", "a", "a_end", "b", "b_end", "matches"])

    kind = matched.schema["id"].dataType.simpleString()
    chain_rows = matched.mapInArrow(chained, f"id {kind}, first_id {kind}, a int, a_end int, b int, b_end int, matches array<int>")
    chain_rows = checkpoint_table(chain_rows, spark, "chains")

    # The words around both ends of every chain. A text is divided into words once for all of its chains.
    own = F.struct(F.col("id").alias("of"), F.col("a").alias("from"), F.col("a_end").alias("to"))
    there = F.struct(F.col("first_id").alias("of"), F.col("b").alias("from"), F.col("b_end").alias("to"))
    wanted = chain_rows.select(F.explode(F.array(own, there)).alias("side")).select("side.*")
    wanted = checkpoint_table(wanted.groupBy("of").agg(F.collect_set(F.struct("from", "to")).alias("sides")), spark, "wanted-words")
    texts = docs.select(F.col(key).alias("of"), F.lower(text).alias("text")).where("of IS NOT NULL")
    cut = wanted.join(texts, "of").select("of", "sides", _words(F.col("text")).alias("all")).select("of", "all", F.explode("sides").alias("side"))
    words = F.slice("all", F.col("side.from") + 1, F.col("side.to") - F.col("side.from"))
    cut = checkpoint_table(cut.select("of", "side.from", "side.to", words.alias("words")), spark, "passage-words")
    x = cut.select(F.col("of").alias("id"), F.col("from").alias("a"), F.col("to").alias("a_end"), F.col("words").alias("x"))
    y = cut.select(F.col("of").alias("first_id"), F.col("from").alias("b"), F.col("to").alias("b_end"), F.col("words").alias("y"))
    pairs = chain_rows.join(x, ["id", "a", "a_end"]).join(y, ["first_id", "b", "b_end"]).select("id", "first_id", "a", "b", "matches", "x", "y")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = [], []
            for row in range(batch.num_rows):
                at_a, at_b = (batch.column(c)[row].as_py() for c in (2, 3))
                matches, x, y = (batch.column(c)[row].values.to_numpy(zero_copy_only=False).tolist() for c in (4, 5, 6))
                runs = align(x, y, list(zip(matches[::2], matches[1::2], strict=True)))
                for start, end, other, other_end, alike in alike_parts(runs, least_words, least_alike):
                    rows.append(row)
                    values.append((at_a + start, at_a + end, at_b + other, at_b + other_end, alike))
            own = batch.take(pa.array(rows, pa.int64()))
            a, b, c, d, alike = np.array(values, float).reshape(-1, 5).T
            columns = [own.column(0), *(pa.array(v.astype(np.int32)) for v in (a, b)), own.column(1), *(pa.array(v.astype(np.int32)) for v in (c, d)), pa.array(alike)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "end", "first_id", "first_start", "first_end", "alike"])

    result = pairs.mapInArrow(aligned, f"key {kind}, start int, end int, first_id {kind}, first_start int, first_end int, alike double")
    return result.distinct().withColumnRenamed("key", key)


def cut_passages(docs: DataFrame, passages: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows and columns, with the words of ``passages`` (key, start, end) cut out of ``text``.

    White space around what stays is kept. Documents without passages, NULL keys included, don't change.
    """
    spans = passages.groupBy(key).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    spans = checkpoint_table(spans, docs.sparkSession, "passage-spans")
    joined = docs.join(spans, key, "left")
    names, position = joined.columns, joined.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for t, spans in zip(batch.column(position), batch.column(len(names) - 1), strict=True):
                t = t.as_py()
                if t and spans.is_valid:
                    words = [m.span() for m in re.finditer(r"[^ \t\n\x0b\f\r]+", t)]
                    kept, at = [], 0
                    for span in sorted((s["start"], s["end"]) for s in spans.as_py()):
                        start, end = words[span[0]][0], words[span[1] - 1][1]
                        kept.append(t[at : max(at, start)])
                        at = max(at, end)
                    t = "".join([*kept, t[at:]])
                texts.append(t)
            columns = [pa.array(texts, pa.string()) if i == position else batch.column(i) for i in range(len(names) - 1)]
            yield pa.RecordBatch.from_arrays(columns, names[:-1])

    return joined.mapInArrow(run, joined.drop("_spans").schema).select(*docs.columns)


def passages_of_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every passage of 50 or more words that a document repeats from an earlier one."""
    return repeated_passages(read_table(spark, warehouse, "documents"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """The documents without passages that earlier ones have, and ``n_chars`` set to the new length.

    Documents of which nothing is left are dropped, as an earlier document has all their words.
    """
    cut = cut_passages(docs, repeated_passages(docs))
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    emptied = (F.trim("text") == "") & (F.coalesce("n_chars", F.lit(0)) > 0)
    return cut.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.coalesce(size, "n_chars")).select(*docs.columns)
