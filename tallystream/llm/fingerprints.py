"""SimHash fingerprints of texts, and a search for all fingerprints within a Hamming radius.

Everything here is DataFrame functions: terms are exploded, vote on the bits through sums that
are combined on the map side, and one short row per text is shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.tables import read_table
from tallystream.workspace import checkpoint_table

BITS = 128
RADIUS = 6
BLOCKS = 8
IDS_PER_BLOCK = 1024

_TWO_COUNTERS = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], *, text: str = "text") -> DataFrame:
    """(keys, high, low): each text's 128-bit fingerprint as two integers.

    A text's terms are its distinct lower-cased words. Each word's hash votes for the bits it has set
    and against the others, with the word's length as weight, so that the short words of every
    text count little. One sum counts two bits, 32 binary digits each. Equal texts have equal
    fingerprints; a NULL, empty or blank text has every bit set. Rows equal in all keys (NULLs
    included) are one text.
    """
    words = F.array_distinct(F.split(F.lower(text), r"\s+"))
    votes = texts.select(*keys, F.explode_outer(words).alias("_word"))
    votes = votes.select(*keys, F.char_length("_word").cast("long").alias("_weight"), F.xxhash64("_word").alias("_h0"), F.xxhash64("_word", F.lit(1)).alias("_h1"))
    sums = [
        F.sum(F.shiftrightunsigned(f"_h{half}", i).bitwiseAND(F.lit(_TWO_COUNTERS)) * F.col("_weight")).alias(f"_s{half}_{i}")
        for half in range(2)
        for i in range(32)
    ]
    counted = votes.groupBy(*keys).agg(F.sum("_weight").alias("_total"), *sums)

    def bits(half: int) -> Column:
        result = F.lit(0).cast("long")
        for i in range(32):
            both = F.coalesce(F.col(f"_s{half}_{i}"), F.lit(0))
            for place, count in ((i, both.bitwiseAND(F.lit(0xFFFFFFFF))), (i + 32, F.shiftrightunsigned(both, 32))):
                won = count * 2 >= F.coalesce("_total", F.lit(0))
                result = result.bitwiseOR(F.shiftleft(won.cast("long"), place))
        return result

    return counted.select(*keys, bits(0).alias("high"), bits(1).alias("low"))


def as_text(high: str, low: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(a: str, b: str) -> Column:
    """Number of bits in which the fingerprints of structs ``a`` and ``b`` differ."""
    return F.bit_count(F.col(f"{a}.high").bitwiseXOR(F.col(f"{b}.high"))) + F.bit_count(F.col(f"{a}.low").bitwiseXOR(F.col(f"{b}.low")))


def within_radius(queries: DataFrame, corpus: DataFrame, *, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Every (query, found, distance) with fingerprints (high, low) at most ``radius`` bits apart.

    A fingerprint is cut into ``blocks`` equal blocks (a divisor of 32 above ``radius``). Up to ``radius``
    different bits leave ``blocks - radius`` blocks untouched, so there is a table for every choice
    of that many blocks, keyed by their contents, and each pair meets in at least one table.
    Distinct fingerprints are compared, so copies of a text cost nothing; NULLs are ignored.
    """
    if not radius < blocks or 32 % blocks:
        raise ValueError("blocks must divide 32 and exceed the radius")
    width = 32 // blocks

    def tables(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.where("high IS NOT NULL AND low IS NOT NULL").select("high", "low").distinct()
        digits = as_text("high", "low")
        keys = [
            F.concat(F.lit(f"{i}:"), *[F.substring(digits, b * width + 1, width) for b in chosen])
            for i, chosen in enumerate(combinations(range(blocks), blocks - radius))
        ]
        return rows.select(F.struct("high", "low").alias(name), F.explode(F.array(*keys)).alias("_key"))

    # Spark doesn't count the rows that explode adds, so without the hint it may send a table of all keys through the driver.
    met = tables(queries, "query").hint("merge").join(tables(corpus, "found"), "_key").withColumn("distance", distance("query", "found"))
    return met.where(F.col("distance") <= radius).select("query", "found", "distance").distinct()


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_id, next_text): each document beside the next by id; the first follows the last.

    Ids are cut into blocks that are ordered in tasks of their own; each block also gets a copy of
    the next block's first document. NULL texts count as empty. Ids must not be NULL.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.floor(F.col("doc_id") / IDS_PER_BLOCK).alias("block"))
    heads = docs.groupBy("block").agg(F.min("doc_id").alias("doc_id"))
    after = F.coalesce(F.lag("block").over(Window.orderBy("block")), F.max("block").over(Window.partitionBy()))
    heads = checkpoint_table(heads.select("doc_id", after.alias("block")), docs.sparkSession, "block-heads")
    copies = docs.drop("block").join(heads, "doc_id").select("doc_id", "text", "block", F.lit(True).alias("copy"))
    order = Window.partitionBy("block").orderBy("copy", "doc_id")
    rows = docs.withColumn("copy", F.lit(False)).unionByName(copies)
    rows = rows.withColumns({"next_id": F.lead("doc_id").over(order), "next_text": F.lead("text").over(order)})
    return rows.where(~F.col("copy")).select("doc_id", "text", "next_id", "next_text")


def document_fingerprints(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and tell how alike they are.

    The edited text has its last quarter replaced by the beginning of the next document. Documents
    whose id is a multiple of 20 are also looked up among all fingerprints: n_near is the number
    of other documents within the radius, NULL for the rest.
    """
    docs = read_table(spark, warehouse, "documents")
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = with_next_text(docs).select("doc_id", "next_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    rows = rows.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    forms = F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"))))
    rows = rows.select("doc_id", "next_id", "n_chars", "edited_sha256", forms.alias("form")).select("*", "form.*").drop("form")
    both = checkpoint_table(fingerprints(rows, ["doc_id", "next_id", "n_chars", "edited_sha256", "is_edited"]), spark, "fingerprints")

    own = both.where("NOT is_edited").select("doc_id", "next_id", "n_chars", "edited_sha256", F.struct("high", "low").alias("own"))
    changed = both.where("is_edited").select("doc_id", F.struct("high", "low").alias("changed"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))

    prints = own.groupBy("own").agg(F.count("*").alias("copies"))
    found = within_radius(own.where("doc_id % 20 = 0").select("own.*"), own.select("own.*"))
    near = found.join(prints.withColumnRenamed("own", "found"), "found").groupBy(F.col("query").alias("own")).agg((F.sum("copies") - 1).alias("n_near"))

    return (
        own.join(changed, "doc_id")
        .join(following, "next_id")
        .join(near, "own", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text("own.high", "own.low").alias("fingerprint"),
            as_text("changed.high", "changed.low").alias("edited_fingerprint"),
            (1 - distance("own", "changed") / BITS).alias("near_edited"),
            (1 - distance("own", "following") / BITS).alias("near_next"),
            F.when(F.col("doc_id") % 20 == 0, F.col("n_near")).alias("n_near"),
        )
    )
