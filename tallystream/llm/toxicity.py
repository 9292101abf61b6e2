"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.tokens import kept_by_worker, small_batches
from tallystream.tables import read_table

TRAINING_ROWS = 20_000
REMEMBERED_WORDS = 150_000
TERMS = 4096
LEAST_STRENGTH = 15.0
FACTORS = 8
THRESHOLD = 0.7

_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


class Terms:
    """Turns texts into hashed terms: lower-cased words and the stems they begin with.

    A stem is a word's first 4 or 6 letters, so that inflected forms of one word count together.
    A term that occurs again is another term (once, twice, three times or more). The words seen
    are remembered with their hashes, up to a bound.
    """

    def __init__(self):
        self.rows: dict[str, int] = {}
        self.hashes = np.zeros((1024, 3), np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint64)
        words = text.lower().encode().translate(_LETTERS).decode().split()
        if len(self.rows) > REMEMBERED_WORDS:
            self.rows.clear()
        for word in set(words).difference(self.rows):
            row = self.rows[word] = len(self.rows)
            if row >= len(self.hashes):
                self.hashes = np.concatenate([self.hashes, np.zeros_like(self.hashes)])
            self.hashes[row] = [xxhash.xxh3_64_intdigest(x) for x in (word, f"{word[:4]}-", f"{word[:6]}--")]
        own = self.hashes[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]
        found, times = np.unique(own, return_counts=True)
        return np.concatenate([found[times > k] + np.uint64(k) for k in range(3)])


@dataclass
class FactorizationMachine:
    """Score = sigmoid(bias + sum of weights + sum over pairs of the dot product of their factors)."""

    terms: np.ndarray  # sorted hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: np.ndarray, columns: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Logits of ``n`` texts whose known terms are given as (row, column) pairs, and their factor sums."""
        own = self.factors[columns]
        sums = np.stack([np.bincount(rows, own[:, f], n) for f in range(own.shape[1])], 1)
        squares = np.bincount(rows, (own**2).sum(1), n)
        return self.bias + np.bincount(rows, self.weights[columns], n) + ((sums**2).sum(1) - squares) / 2, sums

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        if not len(self.terms):
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        flat = np.concatenate([*texts, np.zeros(0, np.uint64)])
        rows = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        columns = np.searchsorted(self.terms, flat).clip(max=len(self.terms) - 1)
        known = self.terms[columns] == flat
        return 1 / (1 + np.exp(-self.logits(rows[known], columns[known], len(texts))[0].clip(-40, 40)))


def term_blocks(texts: list[np.ndarray], size: int = 250) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms of ``size`` texts at a time, in one array, and the row of the text that each is from."""
    for at in range(0, len(texts), size):
        block = texts[at : at + size]
        yield np.concatenate(block), np.repeat(np.arange(at, at + len(block), dtype=np.int32), [len(x) for x in block])


def fit(texts: list[np.ndarray], labels: np.ndarray, *, terms: int = TERMS, factors: int = FACTORS, epochs: int = 20, seed: int = 7) -> FactorizationMachine:
    """Fit by AdaGrad on the terms most associated with either label.

    Association is the chi-squared of a term's texts; weak ones would only be learned by heart.
    """
    share = labels.mean() if len(labels) else 0.0
    known, strength = [np.zeros(0, np.uint64)], [np.zeros(0)]
    # Terms are counted in ranges of their hashes, as holding or sorting all at once takes many times their memory.
    for part in range(16):
        found, positive = [np.zeros(0, np.uint64)], [np.zeros(0)]
        for flat, rows in term_blocks(texts):
            own = np.flatnonzero(flat >> np.uint64(60) == part)
            found.append(flat[own])
            positive.append(labels[rows[own]])
        found, columns, seen = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        positive = np.bincount(columns, np.concatenate(positive), len(found))
        known.append(found[seen >= 3])
        strength.append(((positive - seen * share) ** 2 / (seen * max(share * (1 - share), 1e-9)))[seen >= 3])
    known, strength = np.concatenate(known), np.concatenate(strength)
    kept = np.argsort(-strength, kind="stable")[:terms]
    kept = np.sort(kept[strength[kept] >= LEAST_STRENGTH])
    used, columns = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for flat, rows in term_blocks(texts):
        first, end = (np.searchsorted(known[kept], flat, side) for side in ("left", "right"))
        own = np.flatnonzero(end > first)
        used.append(rows[own])
        columns.append(first[own])
    rows, columns = np.concatenate(used), np.concatenate(columns)
    random = np.random.default_rng(seed)
    odds = np.log((share + 1e-3) / (1 - share + 1e-3))
    model = FactorizationMachine(known[kept], float(odds), np.zeros(len(kept)), random.normal(0, 0.01, (len(kept), factors)))
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    past_w, past_v, past_b = np.full(len(kept), 1e-6), np.full((len(kept), factors), 1e-6), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), 256):
            batch = order[at : at + 256]
            lengths = bounds[batch + 1] - bounds[batch]
            own = columns[np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in batch])]
            row = np.repeat(np.arange(len(batch)), lengths)
            logits, sums = model.logits(row, own, len(batch))
            error = 1 / (1 + np.exp(-logits.clip(-40, 40))) - labels[batch]
            touched, inverse = np.unique(own, return_inverse=True)
            slope_w = np.bincount(inverse, error[row], len(touched)) + 0.02 * model.weights[touched]
            pair = error[row, None] * (sums[row] - model.factors[own])
            slope_v = np.stack([np.bincount(inverse, pair[:, f], len(touched)) for f in range(factors)], 1) + 0.1 * model.factors[touched]
            past_w[touched] += slope_w**2
            past_v[touched] += slope_v**2
            past_b += error.sum() ** 2
            model.weights[touched] -= 0.1 * slope_w / np.sqrt(past_w[touched])
            model.factors[touched] -= 0.02 * slope_v / np.sqrt(past_v[touched])
            model.bias -= 0.1 * error.sum() / np.sqrt(past_b)
    return model


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on about ``max_rows`` of the labelled rows, chosen by the hash of their key.

    Rows without a label are left out. The chosen labels are few enough to broadcast, so no text is
    shuffled. Terms are hashed where the texts are; one task fits the model on the bounded sample,
    and the model (``TERMS`` terms) comes to the driver.
    """
    labels = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("text", "label")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed_terms = kept_by_worker(Terms)
        for batch in small_batches(batches):
            terms = [hashed_terms(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"terms": pa.array(terms, pa.binary()), "label": batch.column(1)})

    def fitted(rows: pa.Table) -> pa.Table:
        # The terms stay where they are, as a sorted table would be a second copy of them.
        order = pc.sort_indices(rows, [("label", "ascending"), ("terms", "ascending")]).to_numpy()
        texts = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["terms"]]
        m = fit([texts[i] for i in order], rows["label"].to_numpy()[order])
        return pa.table({"bias": [m.bias], "terms": [m.terms.tobytes()], "weights": [m.weights.tobytes()], "factors": [m.factors.tobytes()]})

    model = sample.mapInArrow(hashed, "terms binary, label double").withColumn("all", F.lit(0)).groupBy("all").applyInArrow(fitted, "bias double, terms binary, weights binary, factors binary").first()
    if model is None:
        return fit([], np.zeros(0))
    factors = np.frombuffer(model["factors"])
    return FactorizationMachine(np.frombuffer(model["terms"], np.uint64), model["bias"], np.frombuffer(model["weights"]), factors.reshape(-1, FACTORS))


def score(docs: DataFrame, model: FactorizationMachine, *, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``: how likely each whole text is toxic, from 0 to 1. Texts without known terms get the base rate."""
    names, position = docs.columns, docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed_terms = kept_by_worker(Terms)
        for batch in small_batches(batches):
            scores = model.scores([hashed_terms(t.as_py()) for t in batch.column(position)])
            columns = {n: batch.column(i) for i, n in enumerate(names) if n != out}
            yield pa.RecordBatch.from_pydict(columns | {out: scores})

    return docs.mapInArrow(run, docs.drop(out).schema.add(out, "double"))


def held_out(key: str = "doc_id") -> Column:
    """Rows kept from training: those whose key's crc32, as text, leaves remainder 1 by 3."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def train_on_labels(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on the documents that ``labels`` marks, without the held-out third."""
    return train(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every document's toxicity score and prediction, learned from two thirds of the labels."""
    docs = read_table(spark, warehouse, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, warehouse, "labels"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted)


def without_toxic(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """The documents that score below the threshold, all columns unchanged."""
    model = train_on_labels(docs, read_table(spark, warehouse, "labels"))
    columns = docs.columns
    return score(docs, model, out="_toxicity").where(F.col("_toxicity") < THRESHOLD).select(*columns)
