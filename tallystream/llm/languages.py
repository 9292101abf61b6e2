"""Languages of texts, as mixtures whose proportions expectation maximisation finds.

Every language has a distribution over hashed runs of three letters. A text may mix languages: its
likelihood is that of the proportions that fit best, and each further language has to raise it by more
than a penalty. Most texts are in one language, and a bound on the likelihood of any mixture proves
that after one or two steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.tokens import small_batches
from tallystream.tables import read_table

BINS = 1 << 15
SMOOTHING = 0.5
GAIN_PER_RUN = 0.01
GAIN_PER_SIZE = 1.5
MOST_STEPS = 60
UNKNOWN = "und"

_KNOWN_LETTERS = 1 << 16


def letter_runs(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bins, text numbers): the hashed run around every letter, where anything but letters is one space.

    ``letters`` tells which characters are letters, for the first 65,536; later ones all count as letters.
    """
    codes = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le"), np.uint32) for t in texts]
    number = np.repeat(np.arange(len(texts), dtype=np.int32), [len(c) for c in codes])
    flat = np.concatenate([*codes, np.zeros(0, np.uint32)])
    flat = np.where(letters[np.minimum(flat, _KNOWN_LETTERS - 1)] | (flat >= _KNOWN_LETTERS), flat, np.uint32(0))
    kept = np.flatnonzero((flat[1:] != 0) | (flat[:-1] != 0)) + 1 if len(flat) else np.zeros(0, np.int64)
    flat, number = np.append(flat[:1], flat[kept]), np.append(number[:1], number[kept])
    middle = np.flatnonzero(flat[1:-1]) + 1
    mixed = (flat[middle - 1] * np.uint32(0x9E3779B1)) ^ (flat[middle] * np.uint32(0x85EBCA77) + np.uint32(0x27D4EB2F)) ^ (flat[middle + 1] * np.uint32(0xC2B2AE3D))
    return ((mixed * np.uint32(0x165667B1)) >> np.uint32(17)).astype(np.int32), number[middle]


def known_letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(_KNOWN_LETTERS)), bool, _KNOWN_LETTERS)


class Languages:
    """Learned languages with the probability of every bin."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        self.shares = ((counts + SMOOTHING) / (counts + SMOOTHING).sum(1, keepdims=True)).T

    def _mixture(self, own: np.ndarray, times: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, float]:
        """Best proportions of some languages for one text's runs, and the log-likelihood they reach."""
        own = own[:, languages]
        parts = np.full(len(languages), 1 / len(languages))
        for _ in range(MOST_STEPS if len(languages) > 1 else 0):
            gain = (times / (own @ parts)) @ own / times.sum()
            parts = parts * gain
            if gain.max() < 1 + 1e-4:
                break
        return parts, float(times @ np.log(own @ parts))

    def selected(self, own: np.ndarray, times: np.ndarray) -> tuple[int, float]:
        """Drop languages, the least first, while the penalised likelihood rises; returns the main one left and its part.

        ``own`` has the probabilities of a text's different runs, ``times`` how often each occurs.
        """
        price = GAIN_PER_RUN * times.sum() + GAIN_PER_SIZE * np.log(times.sum() + 1)
        single = times @ np.log(own)
        best = (single.max() - price, -int(single.argmax()), 1.0)
        languages = np.arange(own.shape[1])
        while len(languages) > 1:
            parts, likelihood = self._mixture(own, times, languages)
            best = max(best, (likelihood - price * len(languages), -int(languages[parts.argmax()]), float(parts.max())))
            languages = np.delete(languages, parts.argmin())
        return -best[1], min(1.0, best[2])

    def main_language(self, bins: np.ndarray, number: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``n`` texts its main language (-1 without letters) and the part of the text in it.

        A text's equal runs are counted first, so even a very long text has ``BINS`` of them at most.
        """
        main, part = np.full(n, -1), np.zeros(n)
        ends = np.searchsorted(number, np.arange(n + 1))
        has = np.flatnonzero(np.diff(ends))
        if not len(has) or not self.names:
            return main, part
        counted = [np.unique(bins[ends[i] : ends[i + 1]], return_counts=True) for i in has]
        own, times = self.shares[np.concatenate([c[0] for c in counted])], np.concatenate([c[1] for c in counted])
        distinct, size = np.array([len(c[0]) for c in counted]), np.diff(ends)[has]
        starts = np.cumsum(distinct) - distinct
        alone = np.add.reduceat(np.log(own) * times[:, None], starts)
        main[has], part[has] = alone.argmax(1), 1.0
        if len(self.names) == 1:
            return main, part
        # Near the best single language, the slopes bound what any mixture can reach.
        parts = np.full((len(has), len(self.names)), 0.02 / (len(self.names) - 1))
        parts[np.arange(len(has)), alone.argmax(1)] = 0.98
        mixed = np.einsum("ij,ij->i", own, np.repeat(parts, distinct, axis=0))
        slopes = np.add.reduceat(own * (times / mixed)[:, None], starts) / size[:, None]
        most = np.add.reduceat(times * np.log(mixed), starts) + size * np.log(slopes.max(1))
        unclear = most - alone.max(1) > GAIN_PER_RUN * size + GAIN_PER_SIZE * np.log(size + 1)
        for i in np.flatnonzero(unclear):
            at = slice(starts[i], starts[i] + distinct[i])
            main[has[i]], part[has[i]] = self.selected(own[at], times[at])
        return main, part


def learn(docs: DataFrame, *, text: str = "text", language: str = "lang") -> Languages:
    """Count the runs of letters of every text that has a language.

    Tasks add up their counts first; the driver gets ``BINS`` counts for each language.
    """
    rows = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(language).cast("string").alias("language"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, counts = known_letters(), {}
        for batch in small_batches(batches):
            bins, number = letter_runs(batch.column(0).to_pylist(), letters)
            own = batch.column(1).dictionary_encode()
            of = own.indices.to_numpy()[number]
            for i, name in enumerate(own.dictionary.to_pylist()):
                counts[name] = counts.get(name, 0) + np.bincount(bins[of == i], minlength=BINS)
        for name, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(n[seen])], ["language", "bin", "n"])

    found = rows.mapInArrow(run, "language string, bin int, n long").groupBy("language", "bin").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["language"].unique())
    counts = np.zeros((len(names), BINS))
    counts[np.searchsorted(names, found["language"]) if names else [], found["bin"].to_numpy(int)] = found["n"]
    return Languages(names, counts)


def predict(docs: DataFrame, model: Languages, *, text: str = "text", out: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add ``out``, the main language of each whole text, and ``score``, the part of the text that is in it.

    A text that is NULL or has no letter is ``und`` with a score of 0, and so is every text when no language
    was learned. Columns of these names are replaced.
    """
    docs = docs.drop(*({out, score} - {text}))
    names, position = docs.columns, docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, labels = known_letters(), np.array([*model.names, UNKNOWN], object)
        for batch in small_batches(batches):
            bins, number = letter_runs([t or "" for t in batch.column(position).to_pylist()], letters)
            main, part = model.main_language(bins, number, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels[main], pa.string()), pa.array(part)], [*names, out, score])

    return docs.mapInArrow(run, docs.select("*", F.lit("").alias(out), F.lit(0.0).alias(score)).schema)


def held_out(key: str = "doc_id") -> Column:
    """Rows kept from learning: those whose key's crc32, as text, is a multiple of 5."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every document's main language, learned from four fifths of the documents."""
    docs = read_table(spark, warehouse, "documents")
    model = learn(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
