"""Language identification on invented languages, mixtures of them, odd texts, and held-out documents."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tallystream.llm import languages

SOUNDS = {"aa": "ba da ga la ma na", "bb": "ek el em en er es", "cc": "tish tosh tash plu plo pli"}


def text(language, n, seed):
    r = random.Random(f"{language}{seed}")
    return " ".join("".join(r.choice(SOUNDS[language].split()) for _ in range(r.randint(1, 3))) for _ in range(n))


def test_mixtures_and_odd_texts(spark):
    known = [(text(name, 50, i), name) for name in SOUNDS for i in range(20)] + [(None, "aa"), (text("aa", 9, 99), None), ("", "bb")]
    model = languages.learn(spark.createDataFrame(known, "text string, lang string").repartition(3))
    assert model.names == sorted(SOUNDS)
    texts = [text("aa", 3, "x").upper(), f"{text('bb', 70, 1)} {text('cc', 30, 1)}", None, "", "12 -- 3?", text("cc", 40_000, 2), "ba"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, score long")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.predict(docs, model).collect()}
    assert [got[i][0] for i in range(7)] == ["aa", "bb", "und", "und", "und", "cc", "aa"]
    assert got[0][1] == got[5][1] == 1 and got[2][1] == got[3][1] == got[4][1] == 0
    assert 0.5 < got[1][1] < 0.8
    nothing = languages.learn(docs.limit(0).withColumn("lang", F.lit("aa")))
    assert {r["lang_pred"] for r in languages.predict(docs, nothing).collect()} == {"und"}


def test_a_text_judged_single_gains_too_little_from_any_mixture():
    r = np.random.default_rng(2)
    counts = r.integers(0, 50, (3, languages.BINS))
    model = languages.Languages(["a", "b", "c"], counts)
    for seed in range(40):
        share = r.choice([0, 0.1, 0.3, 0.5])
        of = (r.random(300) < share).astype(int)
        bins = np.array([r.choice(languages.BINS, p=model.shares[:, i]) for i in of])
        main, part = model.main_language(bins, np.zeros(300, np.int32), 1)
        assert (main[0], round(part[0], 9)) == tuple(np.round(model.selected(model.shares[bins], np.ones(300)), 9))


def test_held_out_documents(spark, data_root):
    warehouse = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{warehouse}/documents.parquet")
    rows = languages.document_languages(spark, warehouse).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.98
