"""Quality scores from a sparse rule ensemble over text statistics.

Shallow trees propose rules (the path to a node is a conjunction of comparisons), a logistic
regression with an L1 penalty keeps few of them, and the kept rules are compiled into one Spark
column expression, so scoring runs without Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.tables import read_table
from tallystream.workspace import checkpoint_table

TRAINING_ROWS = 50_000
THRESHOLD = 0.3
TREES = 20
DEPTH = 3
PENALTY = 0.001

_NODE = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")

Rule = tuple[tuple[int, str, float], ...]


def text_statistics(text: Column) -> Column:
    """Statistics of a whole text as one array of doubles; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.char_length(text)
    length = F.greatest(size, F.lit(1))
    words = F.split(text, r"\s+")
    n_words = F.greatest(F.size(words), F.lit(1))

    def share(characters: str) -> Column:
        return (size - F.char_length(F.regexp_replace(text, f"[{characters}]+", ""))) / length

    return F.array(
        F.log1p(size),
        size / n_words,
        F.size(F.array_distinct(words)) / n_words,
        share("A-Z"),
        share("0-9"),
        share(".,;:?"),
        share("!"),
        share("|"),
        share("#$%&*@^~_=+<>{}\\\\\\[\\]"),
        share("\n") * length / n_words,
    )


@dataclass
class RuleEnsemble:
    """Kept rules with their weights."""

    bias: float
    rules: list[tuple[float, Rule]]

    def column(self, statistics: Column) -> Column:
        """The score, from 0 to 1, as a column expression over the statistics array."""
        total = F.lit(self.bias)
        for weight, rule in self.rules:
            total = total + F.when(holds(statistics, rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(statistics: Column, rule: Rule) -> Column:
    parts = [statistics[i] <= x if sign == "<=" else statistics[i] > x for i, sign, x in rule]
    result = parts[0]
    for part in parts[1:]:
        result = result & part
    return result


def paths(tree: str) -> list[Rule]:
    """Every path from the root to a node, read from a tree model's printed form."""
    found, path = [], []
    for indent, feature, sign, limit in _NODE.findall(tree):
        path = [*(p for p in path if p[0] < len(indent)), (len(indent), (int(feature), sign, float(limit)))]
        found.append(tuple(p[1] for p in path))
    return found


def fit(rows: DataFrame, *, seed: int = 7) -> RuleEnsemble:
    """Fit on rows of (statistics, label 0 or 1). With one label only, or no rows, the score is constant."""
    totals = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("ones")).first()
    if not 0 < totals["ones"] < totals["n"]:
        return RuleEnsemble(0.0 if not totals["n"] else 5.0 if totals["ones"] else -5.0, [])
    data = rows.select(array_to_vector("statistics").alias("features"), "statistics", "label")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, subsamplingRate=0.5).fit(data)
    rules = sorted({rule for tree in forest.trees for rule in paths(tree.toDebugString)})
    if not rules:
        return RuleEnsemble(0.0, [])
    fired = F.array(*[holds(F.col("statistics"), rule).cast("double") for rule in rules])
    data = data.select(array_to_vector(fired).alias("features"), "label")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=50, standardization=False).fit(data)
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(lasso.intercept, [(w, rule) for w, rule in zip(weights, rules, strict=True) if w])


def train(measured: DataFrame, labels: DataFrame, *, key: str = "doc_id", label: str = "quality", max_rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on about ``max_rows`` labelled rows, chosen by the hash of their key.

    ``measured`` holds each key's statistics. Rows without a label are left out.
    """
    labels = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))
    rows = measured.join(F.broadcast(chosen), key).select("statistics", "label")
    return fit(checkpoint_table(rows, measured.sparkSession, "quality-sample"))


def held_out(key: str = "doc_id") -> Column:
    """Rows kept from training: those whose key's crc32, as text, is a multiple of 5."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every document's quality score and prediction, learned from four fifths of the labels.

    The statistics are computed once and written, a few numbers per document.
    """
    docs = read_table(spark, warehouse, "documents")
    measured = checkpoint_table(docs.select("doc_id", text_statistics(F.col("text")).alias("statistics")), spark, "text-statistics")
    model = train(measured, read_table(spark, warehouse, "labels").where(~held_out()))
    scored = measured.select("doc_id", held_out().alias("held_out"), model.column(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
