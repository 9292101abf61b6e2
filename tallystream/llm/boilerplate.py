"""Dropping lines that many pages of the same site share.

A line goes when it is on more than a given share of its site's pages. Copies and near copies of a page
must count as one page, or a text that was copied often would be taken for boilerplate. They are told by
the lines' edges, their first and last few words, which mostly survive small edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.tables import read_table
from tallystream.workspace import checkpoint_table

MAX_SHARE = 0.1
LEAST_PAGES = 5
NEAR_COPY = 0.8
EDGE_WORDS = 5


def _line(line: Column) -> Column:
    return F.xxhash64(F.trim(line), F.char_length(line))


def _hashed_pages(pages: DataFrame, host: str, text: str) -> DataFrame:
    """(host, copy, lines) of every different text of a host: hashes of its lines and their edges, and their sizes."""

    def facts(line: Column) -> Column:
        head, tail = (F.xxhash64(F.substring_index(F.trim(line), " ", n)) for n in (EDGE_WORDS, -EDGE_WORDS))
        return F.struct(_line(line).alias("line"), head.alias("head"), tail.alias("tail"), F.char_length(line).alias("size"))

    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: F.trim(line) != ""), facts)
    own = pages.select(F.col(host).alias("host"), F.xxhash64(text).alias("copy"), F.coalesce(lines, F.array().cast("array<struct<line:long,head:long,tail:long,size:int>>")).alias("lines"))
    return own.dropDuplicates(["host", "copy"])


def _common(pages: DataFrame, keys: Column, max_share: float, least_pages: int) -> DataFrame:
    """(host, common): the ``keys`` that are on more than ``max_share`` of the host's different ``page`` values."""
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    found = pages.select("host", "page", F.explode(keys).alias("key")).distinct().groupBy("host", "key").agg(F.count("*").alias("on_pages"))
    found = found.where(F.col("on_pages") >= least_pages).alias("f").join(totals.alias("t"), F.expr("f.host <=> t.host"))
    often = found.where(F.col("on_pages") > F.col("pages") * max_share)
    return checkpoint_table(often.groupBy("t.host").agg(F.collect_set("key").alias("common")), pages.sparkSession, "common-lines")


def _one_page_per_copy(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``page``: near copies share a value, any other text has its own.

    A text is a near copy when lines with common edges make up ``NEAR_COPY`` of it. The least of those
    edges stands for it.
    """
    common = F.coalesce("common", F.array().cast("array<long>"))
    shared = F.filter("lines", lambda x: F.array_contains(common, x["head"]) | F.array_contains(common, x["tail"]))

    def size(lines: str) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["size"])

    rows = pages.alias("p").join(edges.alias("e"), F.expr("p.host <=> e.host"), "left").select("p.*", shared.alias("shared"), common.alias("common"))
    edge = F.array_min(F.filter(F.flatten(F.transform("shared", lambda x: F.array(x["head"], x["tail"]))), lambda x: F.array_contains("common", x)))
    near = (F.size("shared") > 0) & (size("shared") >= NEAR_COPY * size("lines"))
    return rows.select("host", "copy", "lines", F.when(near, edge).otherwise(F.col("copy")).alias("page"))


def repeated_lines(pages: DataFrame, *, host: str, text: str, max_share: float = MAX_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, lines): per host, the hashes of lines on more than ``max_share`` of its pages.

    A line must also be on ``least_pages`` pages. Copies and near copies count as one page, both for the line
    and for the host. With them counted once, other lines may turn out common, so near copies are looked for
    until no new edges are found. A site whose pages differ in less than a fifth of their text is taken
    for copies of one page and keeps its lines. Blank lines don't count. NULL is a host like any other.

    Texts are read once; after that only hashes are. Counts are combined before the shuffle, so a host with a third
    of all pages is no burden, and a host's list is short: its pages' mean number of lines, divided by ``max_share``, bounds it.
    """
    spark = pages.sparkSession
    own = checkpoint_table(_hashed_pages(pages, host, text), spark, "page-lines")
    edges_of = F.array_union(F.col("lines.head"), F.col("lines.tail"))
    placed, known = own.withColumn("page", F.col("copy")), None
    while True:
        edges = _common(placed, edges_of, max_share, least_pages)
        if known is not None:
            both = edges.alias("e").join(known.alias("k"), F.expr("e.host <=> k.host"), "left")
            more = F.array_except("e.common", F.coalesce("k.common", F.array().cast("array<long>")))
            if both.where(F.size(more) > 0).isEmpty():
                break
            edges = known.union(edges).groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("common"))).alias("common"))
            edges = checkpoint_table(edges, spark, "common-edges")
        known = edges
        placed = checkpoint_table(_one_page_per_copy(own, known), spark, "pages-without-copies")
    return _common(placed, F.array_distinct("lines.line"), max_share, least_pages).withColumnRenamed("common", "lines")


def drop_repeated_lines(
    pages: DataFrame, *, host: str = "source", text: str = "text", max_share: float = MAX_SHARE, least_pages: int = LEAST_PAGES, dropped: str | None = None
) -> DataFrame:
    """The same rows and columns, with repeated lines of the row's host taken out of ``text``.

    ``dropped`` names an optional column for how many lines were taken out. A NULL text stays NULL; a
    text of nothing but repeated lines becomes empty. The lists are written first, so that Spark
    knows their true size when it decides whether to broadcast them.
    """
    lists = repeated_lines(pages, host=host, text=text, max_share=max_share, least_pages=least_pages)
    lists = lists.select(F.col("host").alias("_host"), F.col("lines").alias("_repeated"))
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_repeated", _line(line)))
    joined = pages.join(lists, F.col(host).eqNullSafe(F.col("_host")), "left")
    new = {text: F.when(F.col("_repeated").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))}
    if dropped:
        new[dropped] = F.when(F.col("_repeated").isNull() | F.col(text).isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    return joined.withColumns(new).drop("_host", "_repeated")


def documents_without_boilerplate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every document with its text without the lines that over a tenth of its source's documents share."""
    docs = read_table(spark, warehouse, "documents").select("doc_id", "source", "text")
    return drop_repeated_lines(docs, dropped="n_dropped").select("doc_id", "source", "n_dropped", "text")


def without_boilerplate(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """The documents with repeated lines taken out and ``n_chars`` set to the new length."""
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return drop_repeated_lines(docs).withColumn("n_chars", F.coalesce(size, "n_chars")).select(*docs.columns)
