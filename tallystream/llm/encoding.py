"""Encoding texts to token ids and decoding ids back to text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystream.llm.tokens import default_tokenizer, small_batches, word_table
from tallystream.tables import read_table


def encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """Turn batches of (key, text) into (key, ids)."""
    table = word_table(tokenizer_file)
    for batch in small_batches(batches, 1000):
        ids = pa.array([x.astype("<u4").tobytes() for x in table.encode(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["key", "ids"])


def encode(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) per row: the text's token ids, without special tokens added.

    ``ids`` holds them as little-endian unsigned 32-bit integers, one after the other. A NULL or empty
    text has no ids. Rows are independent: repeated rows and NULL keys stay. Words are encoded
    through a table of distinct ones and joined back by position, so no text is shuffled.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids binary"
    return rows.mapInArrow(lambda batches: encoded_batches(batches, tokenizer_file), schema).withColumnRenamed("key", key)


def pieces_by_id(tokenizer_file: str) -> pa.Array:
    """The vocabulary as an array: position i holds the piece of id i (NULL where an id is unused)."""
    by_id = {i: piece for piece, i in Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_string())


def decoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """Turn batches of (key, ids) into (key, ids, decoded)."""
    pieces = pieces_by_id(tokenizer_file)
    for batch in small_batches(batches, 1000):
        own = [np.frombuffer(x.as_py() or b"", "<u4") for x in batch.column(1)]
        found = pc.take(pieces, pa.array(np.concatenate([*own, np.zeros(0, np.uint32)])))
        lists = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, own)]), found)
        texts = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["key", "ids", "decoded"])


def decode(encoded: DataFrame, tokenizer_file: str, *, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, ids, decoded) per row: the pieces of the ids joined by spaces, special tokens included.

    For tokenizer files without a decoder, whose decoded form is just that. NULL ids give an empty text.
    The vocabulary has a fixed size, so every task joins ids to pieces by position in it.
    """
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids binary, decoded string"
    return rows.mapInArrow(lambda batches: decoded_batches(batches, tokenizer_file), schema).withColumnRenamed("key", key)


def round_trip(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded) per row: ``encode`` and ``decode`` in one pass of the same tasks."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids binary, decoded string"
    both = rows.mapInArrow(lambda batches: decoded_batches(encoded_batches(batches, tokenizer_file), tokenizer_file), schema)
    return both.withColumnRenamed("key", key)


def encoded_document_digests(spark: SparkSession, warehouse: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the number of ids and digests of ids and decoded text."""
    return round_trip(read_table(spark, warehouse, "documents"), tokenizer_file or default_tokenizer()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
