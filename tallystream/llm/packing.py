"""Packing documents into fixed-length training sequences by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.tokens import default_tokenizer, small_batches, word_table
from tallystream.operators.scan import running_count
from tallystream.tables import read_table
from tallystream.workspace import checkpoint_table

SEQUENCE_LENGTH = 4096
END_ID = 1
RANK_BLOCKS = 256


def token_pieces(
    docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Cut every document's ids, followed by ``end_id``, into pieces of at most ``length`` ids.

    One row per piece: key, piece (from 0), start (ids before it), length, ids_crc32 (checksum of
    its ids as little-endian unsigned 32-bit integers). A NULL or empty text is the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_file)
        for batch in small_batches(batches, 1000):
            rows = []
            for row, ids in enumerate(table.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, at in enumerate(range(0, len(ids), length)):
                    own = ids[at : at + length]
                    rows.append((row, piece, at, len(own), zlib.crc32(own.tobytes())))
            row, piece, start, size, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), pa.array(crc)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", key)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``.

    Subset-sum dynamic programming on the bits of an integer: bit s is set when some
    combination sums to s. Long items come first, so short ones remain for later bins.
    """
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left and not reached >> room:
            part = min(part, left)
            steps.append((length, part, reached))
            reached |= (reached << (length * part)) & mask
            left, part = left - part, part * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + part
            total -= length * part
    return chosen


def fill_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Bins as (times, {length: pieces}): each holds the longest piece left and the fullest addition to it.

    A combination is used as often as the counts allow, so the work depends on the number of
    different lengths, which the capacity bounds, and not on the number of pieces.
    """
    counts, bins = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        chosen = fullest({k: v for k, v in rest.items() if v}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in chosen.items())
        bins.append((times, chosen))
        for k, n in chosen.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return bins


def pack(pieces: DataFrame, *, order: list[str], capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id and offset: where each piece lies among sequences of at most ``capacity`` ids.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; ``order`` names columns that identify a
    piece (repeated rows get places of their own). Only the count of each length, at most
    ``capacity`` numbers, reaches the driver, which chooses the combinations. Pieces of one length
    are interchangeable: each is numbered within its length, in blocks, and its number gives its
    place. An empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    used, first, rows = dict.fromkeys(counts, 0), 0, []
    for times, chosen in fill_bins(counts, capacity):
        at = 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, first, at))
            used[length] += n * times
            at += length * n
        first += times
    places = np.array(sorted(rows), np.int64).reshape(-1, 5)
    from_number = places[:, 0] << 48 | places[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            number = rows["_number"].to_numpy() - 1
            length = rows["length"].to_numpy()
            _, start, n, sequence, at = places[np.searchsorted(from_number, length << 48 | number, "right") - 1].T
            turn, slot = np.divmod(number - start, np.maximum(n, 1))
            yield rows.drop(columns="_number").assign(sequence_id=sequence + turn, offset=at + slot * length)

    block = {"_block": F.pmod(F.xxhash64(*order), F.lit(RANK_BLOCKS))}
    numbered = running_count(pieces, ["length"], block, [F.col(c) for c in order], "_number")
    return numbered.mapInPandas(place, pieces.select(*[c for c in numbered.columns if c != "_number"]).schema.add("sequence_id", "long").add("offset", "long"))


def packed_documents(spark: SparkSession, warehouse: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's pieces with their places in 4096-token training sequences."""
    return pack_texts(read_table(spark, warehouse, "documents"), tokenizer_file)


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text); the pieces are written once, so texts are encoded once."""
    pieces = checkpoint_table(token_pieces(docs, tokenizer_file or default_tokenizer()), docs.sparkSession, "pieces")
    return pack(pieces, order=["doc_id", "piece"])


def packed_stage(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """The documents' pieces with their places in 4096-token sequences."""
    return pack_texts(docs)
