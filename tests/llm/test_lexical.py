"""Ranked search against scoring every document plainly."""

import math
import random
import re
from collections import Counter

from tallystream.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, most):
    own = [(key, terms(text)) for key, text in docs]
    holders = Counter(t for _, words in own for t in set(words))
    n_docs, n_terms = sum(bool(t) for _, t in own), sum(len(t) for _, t in own)
    result = []
    for query, text in queries:
        scores = []
        for key, words in own:
            score = 0
            for term in set(terms(text)):
                df, tf = holders[term], words.count(term)
                length = 50 + 50 * len(words) * n_docs // n_terms
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 20 * length)) if tf else 0
            if score:
                scores.append((-score, key is None, key or 0, key))
        result += [(query, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:most])]
    return result


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical, "SHARD", 70)
    monkeypatch.setattr(lexical, "OPENED_AT_ONCE", 4)
    r = random.Random(1)
    words = [f"w{int(r.paretovariate(0.6))}" for _ in range(3000)] + ["Zoë", "ΣΑΣ", "É9"]
    docs = [(i, " ".join(r.choice(words) for _ in range(r.randint(1, 40)))) for i in range(400)]
    docs += [(i + 400, docs[7][1]) for i in range(30)] + [(900, None), (901, ""), (902, "?!"), (None, docs[7][1]), (903, "w1-W2_w3\x7fw4 " * 3000)]
    queries = [(i, " ".join(r.choice(words) for _ in range(8))) for i in range(25)] + [(50, docs[7][1]), (51, None), (52, "unknown"), (53, "W1, w1; Zoë!")]
    frame = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double").repartition(3)
    got = lexical.search(frame, spark.createDataFrame(queries, "item_id long, text string"), most=20)
    assert sorted(map(tuple, got.collect())) == ranked(docs, queries, 20)
    # In blocks of few terms the result is the same.
    whole = lexical.query_blocks
    monkeypatch.setattr(lexical, "query_blocks", lambda *a, **b: whole(*a, **b, most=60))
    again = lexical.search(frame, spark.createDataFrame(queries, "item_id long, text string"), most=20)
    assert sorted(map(tuple, again.collect())) == ranked(docs, queries, 20)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical.search(docs, queries).count() == 0
    assert lexical.search(docs, queries.limit(0)).count() == 0
