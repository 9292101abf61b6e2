"""Encoding texts with a tokenizer file through a table of distinct words.

The tokenizer treats the words between spaces and line breaks independently, so a text's ids
are its words' ids in order. A Python worker keeps one table for all tasks it runs: a batch of texts is split into
words, those not in the table are encoded, and the ids are joined back by word position. A full table
keeps its frequent words, so these are encoded once for each worker and only rare ones again.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

REMEMBERED_WORDS = 500_000
ENCODED_AT_ONCE = 5_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... for every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def byte_letters() -> list[str]:
    """The character by which byte-level tokenizers write each byte: printable ones as they are, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Pieces(dict):
    """Maps a piece of a word to its ids, as unsigned 32-bit integers in bytes; forgets everything when full."""

    def __init__(self, tokenizer: Tokenizer):
        self.model, self.letters = tokenizer.model, byte_letters()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        written = piece if piece.isascii() and piece.isprintable() else "".join(map(self.letters.__getitem__, piece.encode()))
        ids = self[piece] = array("I", [token.id for token in self.model.tokenize(written)]).tobytes()
        return ids


class WordEncoder:
    """Encodes single words as the tokenizer does, to unsigned 32-bit integers in bytes.

    A byte-level tokenizer that cuts words into pieces by a pattern encodes each different piece
    once, without the bookkeeping of whole encodings. Words that hold a special token, and those of any other
    kind of tokenizer, are encoded by the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        facts = json.loads(self.tokenizer.to_str())
        self.special = [t["content"] for t in facts["added_tokens"]]
        self.pattern = None
        match facts:
            case {
                "normalizer": {},
                "post_processor": None,
                "pre_tokenizer": {
                    "type": "Sequence",
                    "pretokenizers": [
                        {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
                    ],
                },
            }:
                # This module's \s has four control characters more than the tokenizer's.
                self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.pieces = Pieces(self.tokenizer)

    def __call__(self, words: list[str]) -> list[bytes]:
        if self.pattern is None:
            return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        normalized, joined = self.tokenizer.normalizer.normalize_str, " ".join(words)
        plain = normalized(joined).split(" ")
        if len(plain) != len(words):  # some have white space inside
            plain = [normalized(w) for w in words]
        known, cut = self.pieces.__getitem__, self.pattern.findall
        ids = [b"".join(map(known, cut(w))) for w in plain]
        if any(s in joined for s in self.special):
            for row, word in enumerate(words):
                if any(s in word for s in self.special):
                    ids[row] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return ids


class WordTable:
    """Distinct words with their ids; when it has grown full, the less frequent half goes."""

    def __init__(self, tokenizer_file: str):
        self.encoder = WordEncoder(tokenizer_file)
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.lengths = self.starts = self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: REMEMBERED_WORDS // 2])
        words = list(self.rows)
        self.rows = {words[row]: i for i, row in enumerate(kept.tolist())}
        self.ids = self.ids[spread(self.starts[kept], self.lengths[kept])]
        self.lengths, self.uses = self.lengths[kept], self.uses[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _rows_of(self, words: list[str]) -> np.ndarray:
        if len(self.rows) > REMEMBERED_WORDS:
            self._forget()
        new = [w for w in words if w not in self.rows]
        ids, lengths = [self.ids], [self.lengths]
        for at in range(0, len(new), ENCODED_AT_ONCE):
            found = self.encoder(new[at : at + ENCODED_AT_ONCE])
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)) // 4)
            ids.append(np.frombuffer(b"".join(found), np.uint32))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
            self.starts = np.cumsum(self.lengths) - self.lengths
            self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        self.uses[rows] += 1
        return rows

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text (NULL: none) as unsigned 32-bit integers."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        rows = self._rows_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        for a, b in zip(bounds, bounds[1:], strict=False):
            own = rows[a:b]
            yield self.ids[spread(self.starts[own], self.lengths[own])]


@lru_cache(maxsize=1)
def kept_by_worker(make: Callable, *arguments):
    """``make(*arguments)``, made once in this Python worker for all its tasks.

    A worker keeps one such table. It outlives the job that made it, so the next job's table takes its place.
    """
    return make(*arguments)


def word_table(tokenizer_file: str) -> WordTable:
    """The table of this Python worker, which serves all its tasks until another kind of table is needed."""
    return kept_by_worker(WordTable, tokenizer_file)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 250, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of at most ``rows`` rows and, unless one row is larger, about ``size`` bytes."""
    for batch in batches:
        waiting = [batch.slice(at, rows) for at in range(0, batch.num_rows, rows)][::-1]
        while waiting:
            part = waiting.pop()
            half = part.num_rows // 2
            if half and part.nbytes > size:
                waiting += [part.slice(half), part.slice(0, half)]
            else:
                yield part
