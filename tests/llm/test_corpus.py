"""Corpus operators on small made-up rows, against brute force, exact round trips and held-out labels."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystream.llm import boilerplate, encoding, fingerprints, licenses, packing, passages, quality, shingle_join, toxicity, vectors
from tallystream.workspace import checkpoint_table

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "nu") for b in ("ra", "so", "ti", "vu") for c in ("n", "s", "lt", "m", "rk")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, "en", f"site{i % 2}", len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_rows(spark):
    """Rows with NULLs everywhere, empty and blank texts, a repeated row and a very long text."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n ", "en", "a", 3), (None, prose(1, 80), None, "a", 5)]
    rows += [(4, prose(2, 90), "en", None, 9)] * 2 + [(5, prose(3, 30_000), "en", "a", None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return encoding.default_tokenizer()


def test_round_trip_equals_the_tokenizer(spark, tokenizer_file):
    texts = [None, "", " ", "It's ÉCOLE école\tΣΑΣ 123!\n\n<|endoftext|>x  İ 你好 \x1c\x85z", prose(1, 5000)]
    t = Tokenizer.from_file(tokenizer_file)
    rows = {r["doc_id"]: r for r in encoding.round_trip(documents(spark, texts), tokenizer_file).collect()}
    again = {r["doc_id"]: r["decoded"] for r in encoding.decode(encoding.encode(documents(spark, texts), tokenizer_file), tokenizer_file).collect()}
    for i, text in enumerate(texts):
        ids = t.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids
        assert rows[i]["decoded"] == again[i] == t.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_complete_and_tight(spark, tokenizer_file):
    docs = documents(spark, [None, "", *(prose(i, random.Random(i).randint(1, 3000)) for i in range(60))])
    rows = packing.pack_texts(docs, tokenizer_file).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 4096
    assert rows["doc_id"].nunique() == 62
    assert rows["sequence_id"].nunique() <= rows["length"].sum() / 4096 + 2
    assert packing.pack_texts(docs.limit(0), tokenizer_file).count() == 0


def test_fullest_combination_is_the_best():
    for seed in range(30):
        r = random.Random(seed)
        counts = {r.randint(1, 40): r.randint(1, 3) for _ in range(5)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, 60)
        assert all(n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 60)


@pytest.mark.parametrize("block, small_region", [(1000, 32), (5, 3)])
def test_similar_groups_equal_brute_force(spark, monkeypatch, block, small_region):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "SMALL_REGION", small_region)
    base, texts = prose(0, 160).split(), [None, "", "one two", "One  TWO"]
    for i in range(150):  # near copies with zero to nine changed words, in one large region
        r, words = random.Random(i), list(base)
        for _ in range(i % 10):
            words[r.randrange(160)] = f"w{r.random()}"
        texts.append(" ".join(words))
    texts += [prose(i, 3 + i * 4) for i in range(20)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    got = shingle_join.similar_groups(documents(spark, texts), size=4, percent=85).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == [(i, len(sets[i]), group[i]) for i in range(len(texts))]


def test_groups_keep_different_texts_of_one_key_apart(spark):
    a, b = prose(1, 100), prose(2, 100)
    rows = [(1, a), (1, b), (2, a + " end"), (3, b + " end"), (4, prose(3, 100))]
    got = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["component_id"]) for r in got.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_a_copy_without_a_key_does_not_hide_links(spark):
    text = prose(1, 100)
    docs = spark.createDataFrame([(None, text), (1, text), (2, text + " end")], "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.similar_groups(docs).collect()}
    assert got == {None: None, 1: 1, 2: 1}


def test_one_of_each_group_keeps_every_text_of_a_reused_id(spark):
    a, b = prose(1, 100), prose(2, 100)
    rows = [(1, a), (1, b), (1, b), (1, b + " more"), (2, a + " end"), (3, b + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], r["text"][:400]) for r in shingle_join.one_of_each_group(spark, docs, "").collect()]
    assert sorted(got) == sorted([(1, a[:400]), (1, b[:400])])


def test_vectors_find_planted_links_and_ignore_unusable_ones(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(40, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i] + r.normal(size=16) * 0.01).tolist(), i % 2) for i in range(10)] + [(200, base[0].tolist(), 0)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, base[0].tolist(), None), (304, [None] * 16, 0)]
    got = {x["vec_id"]: x for x in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    assert [got[100 + i]["component_id"] for i in range(10)] == list(range(10))
    assert got[0]["n_links"] == 2 and got[200]["component_id"] == 0 and not got[200]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(300, 305))


def test_vectors_link_with_others_of_their_length(spark):
    r = np.random.default_rng(4)
    base = [r.normal(size=n) for n in (16,) * 30 + (5, 5, 40, 40)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(base)] + [(100 + i, (v + r.normal(size=len(v)) * 0.01).tolist(), 0) for i, v in enumerate(base)]
    rows += [(200, base[30].tolist(), 0), (201, [*base[0].tolist(), 0.0], 0), (202, base[32].tolist(), 1)]
    got = {x["vec_id"]: x for x in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[100 + i]["component_id"] for i in range(len(base))] == list(range(len(base)))
    assert got[30]["n_links"] == 2 and got[200]["component_id"] == 30
    assert got[0]["n_links"] == 1 and got[201]["n_links"] == got[202]["n_links"] == 0


def test_vectors_of_a_large_group_of_near_copies_find_each_other(spark):
    r = np.random.default_rng(5)
    v = r.normal(size=(1800, 64))
    v[:600] = v[0] + r.normal(size=(600, 64)) * 0.12
    v[600:800] = v[1000:1200] + r.normal(size=(200, 64)) * 0.12
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(1) - 1
    rows = spark.createDataFrame([(i, x.tolist(), 0) for i, x in enumerate(v)], "vec_id long, embedding array<double>, label int")
    got = {x["vec_id"]: x["n_links"] for x in vectors.near_duplicates(rows).collect()}
    found = np.array([got[i] for i in range(len(v))])
    assert (found <= expected).all()
    assert found[:600].sum() >= 0.99 * expected[:600].sum() > 100_000
    assert found[600:].sum() >= 0.95 * expected[600:].sum() > 100


def test_fingerprint_search_equals_brute_force(spark):
    texts = [prose(0, 300)] + [prose(0, 300).replace(WORDS[i], "x", 1) for i in range(20)] + [prose(i, 50) for i in range(1, 20)]
    prints = fingerprints.fingerprints(documents(spark, [*texts, texts[0]]), ["doc_id"]).cache()
    values = {r["doc_id"]: ((r["high"] & (2**64 - 1)) << 64) | (r["low"] & (2**64 - 1)) for r in prints.collect()}
    assert values[0] == values[len(texts)]
    distinct = set(values.values())
    expected = sum((a ^ b).bit_count() <= 6 for a in distinct for b in distinct)
    assert fingerprints.within_radius(prints, prints).count() == expected > len(distinct)


def test_repeated_lines_go_by_site(spark):
    texts = [f"{prose(i, 8)}\nshared on site0\n{'rare' if i < 4 else prose(i, 3)}" if i % 2 == 0 else f"{prose(i, 8)}\nshared on site0 {i}" for i in range(40)]
    got = {r["doc_id"]: r["text"] for r in boilerplate.drop_repeated_lines(documents(spark, texts)).collect()}
    assert got == {i: t.replace("\nshared on site0\n", "\n") if i % 2 == 0 else t for i, t in enumerate(texts)}


def test_copies_of_a_page_count_once(spark):
    page = [prose(99, 40), prose(98, 40), prose(97, 40)]
    copies = ["\n".join(page)] * 10 + ["\n".join([page[0], page[1], f"{page[2]} edited {i}"]) for i in range(10)]
    texts = [*copies, *(f"{prose(i, 30)}\nshared footer" for i in range(20))]
    rows = spark.createDataFrame([(i, t, "one site") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in boilerplate.drop_repeated_lines(rows).collect()}
    assert got == {i: t.replace("\nshared footer", "") for i, t in enumerate(texts)}


def test_a_site_of_mostly_boilerplate_loses_it(spark):
    frame = [prose(i, 30) for i in (71, 72, 73)]
    texts = ["\n".join([*frame, prose(i, 35)]) for i in range(100, 130)] + ["\n".join([*frame, prose(99, 35)])] * 9
    rows = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, host string")
    got = boilerplate.drop_repeated_lines(rows, dropped="n")
    assert {r["doc_id"]: (r["text"], r["n"]) for r in got.collect()} == {i: (t.rsplit("\n", 1)[1], 3) for i, t in enumerate(texts)}
    plan = got._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_two_groups_of_copies_on_one_site(spark):
    # Without the first group's copies, the second is over a tenth of the site.
    page = {s: [prose(s, 30), prose(s + 1, 30), prose(s + 2, 30)] for s in (300, 400)}
    texts = [f"{page[s][0]}\n{page[s][1]} edit {i}\n{page[s][2]}" for s, n in ((300, 60), (400, 9)) for i in range(n)] + [prose(i, 30) for i in range(31)]
    rows = spark.createDataFrame([(i, t, "one site") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in boilerplate.drop_repeated_lines(rows).collect()} == dict(enumerate(texts))


def test_changed_passage_is_found_and_cut(spark):
    shared = prose(7, 70).split()
    changed = [*shared[:30], "changed", *shared[31:]]
    texts = [f"{prose(1, 60)} {' '.join(shared)}", prose(2, 200), f"{prose(3, 40)} {' '.join(changed)} {prose(4, 40)}", None, "short"]
    docs = documents(spark, texts)
    found = passages.repeated_passages(docs)
    (row,) = found.collect()
    assert (row["doc_id"], row["first_id"], row["start"], row["end"], row["first_start"]) == (2, 0, 40, 110, 60)
    cut = {r["doc_id"]: r["text"] for r in passages.cut_passages(docs, found).collect()}
    assert cut == {**dict(enumerate(texts)), 2: f"{prose(3, 40)}  {prose(4, 40)}"}


def test_passages_with_other_words_between_them_are_both_found(spark):
    one, two = prose(11, 60), prose(12, 60)
    texts = [f"{one} {prose(13, 60)} {two}", f"{one} {prose(14, 62)} {two}", f"{one} {prose(15, 60)} {two}"]
    got = passages.repeated_passages(documents(spark, texts)).collect()
    found = sorted((r["doc_id"], r["start"], r["end"], r["first_id"], r["first_start"], r["alike"]) for r in got)
    assert found == [(1, 0, 60, 0, 0, 1.0), (1, 122, 182, 0, 120, 1.0), (2, 0, 60, 0, 0, 1.0), (2, 120, 180, 0, 120, 1.0)]


def test_earlier_owners_of_its_phrases_do_not_hide_a_passage(spark):
    shared = prose(21, 60).split()
    halves = [" ".join(shared[:30]), " ".join(shared[30:])]
    texts = [f"{halves[0]} {prose(22, 50)}", f"{prose(23, 50)} {halves[1]}", *(f"{prose(i, 40)} {' '.join(shared)} {prose(i + 9, 40)}" for i in (24, 25))]
    (row,) = passages.repeated_passages(documents(spark, texts)).collect()
    assert (row["doc_id"], row["first_id"], row["start"], row["end"], row["first_start"]) == (3, 2, 40, 100, 40)


def test_license_wording(spark):
    texts = [None, "", f"{prose(1, 9)}\nReleased under the MIT License.", "Licensed under the\nApache License, Version 2.1.", "My driving licence is lost."]
    got = {r["doc_id"]: r for r in licenses.license_notices(documents(spark, texts)).collect()}
    assert set(got) == {2, 3}
    assert (got[2]["license"], got[2]["line"], got[2]["missing"], got[2]["added"]) == ("MIT", 1, [], [])
    assert (got[3]["license"], got[3]["missing"], got[3]["added"]) == ("Apache-2.0", ["2.0"], ["2.1"])


def test_license_notices_anywhere_in_a_line(spark):
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    texts = [
        f"Copyright (c) 2024 Jane Doe. {mit}",  # made up for this test, like the other notices here
        "This file is licensed under the Apache License, Version 2.0.",
        f"{prose(1, 50)} {mit} {prose(2, 50)}\n{prose(3, 9)} {apache} {mit}",
        "This Source Code Form is subject to the terms\nof the Mozilla Public License, v. 2.0.",
    ]
    got = [(r["doc_id"], r["line"], r["license"], r["missing"], r["added"]) for r in licenses.license_notices(documents(spark, texts)).collect()]
    expected = [(0, 0, "MIT"), (1, 0, "Apache-2.0"), (2, 0, "MIT"), (2, 1, "Apache-2.0"), (2, 1, "MIT"), (3, 0, "MPL-2.0")]
    assert sorted(got) == [(*row, [], []) for row in expected]


def test_license_notices_without_the_usual_words(spark):
    notice = "This is free and unencumbered software released into the public domain."
    changed = notice.replace("unencumbered", "unrestricted")  # made up for this test
    texts = [f"{prose(1, 30)} {notice}", f"{prose(2, 30)}\n{changed}", prose(3, 30), "Software for the public domain."]
    got = licenses.license_notices(documents(spark, texts), notices=[("Unlicense", notice)]).collect()
    assert sorted((r["doc_id"], r["line"], r["missing"]) for r in got) == [(0, 0, []), (1, 1, ["unencumbered"])]


@pytest.mark.parametrize("query", [toxicity.toxicity_scores, quality.quality_scores])
def test_held_out_accuracy(spark, data_root, query):
    warehouse, label = os.path.join(data_root, "sf0.1"), "toxic" if query is toxicity.toxicity_scores else "quality"
    rows = query(spark, warehouse).where("held_out").join(spark.read.parquet(f"{warehouse}/labels.parquet"), "doc_id").toPandas()
    assert (rows["predicted"] == rows[label]).mean() > 0.95


def test_odd_and_empty_tables(spark, data_root):
    import corpus_pipeline

    warehouse = os.path.join(data_root, "sf0.001")
    for docs in (odd_rows(spark), odd_rows(spark).limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, warehouse)
            rows = out.count()
            if name != "packing":
                assert out.columns == docs.columns and rows <= docs.count()
        docs = docs.withColumn("score", docs["doc_id"]).withColumn("key", docs["text"])
        assert toxicity.score(docs, toxicity.fit([], np.zeros(0))).count() == docs.count()
        fingerprints.fingerprints(docs, ["doc_id"]).collect()
        licenses.license_notices(docs).collect()
        passages.repeated_passages(docs).collect()


def final_plan(rows):
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_tables_are_not_sent_through_the_driver(spark):
    prints = spark.range(300).select(F.xxhash64("id").alias("high"), F.xxhash64("id", F.lit(1)).alias("low"))
    assert "Broadcast" not in final_plan(fingerprints.within_radius(prints.where("high % 20 = 0"), prints))


def test_inverted_lists_are_not_sent_through_the_driver(spark):
    described = spark.range(300).select("id", F.lit(1).alias("label"), F.array(*((F.col("id") + n).cast("int") for n in range(6))).alias("nearest"))
    described = checkpoint_table(described, spark, "described")
    assert "Broadcast" not in final_plan(vectors.candidates(described))


def test_pivot_sample_has_the_vectors_of_the_least_hashes(spark):
    rows = spark.range(500).select("id", F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    expected = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(40).collect()]
    assert vectors.pivot_sample(rows, 40).to_pylist() == expected
    assert len(vectors.pivot_sample(rows.limit(0), 40)) == 0


def test_fitting_toxicity_takes_little_more_memory_than_its_terms():
    random = np.random.default_rng(1)
    texts = [np.unique(random.integers(0, 1 << 63, 1000, np.uint64)) * np.uint64(2) for _ in range(2000)]
    tracemalloc.start()
    toxicity.fit(texts, random.integers(0, 2, len(texts)).astype(float), epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3.5 * sum(t.nbytes for t in texts)


def test_fitting_toxicity_makes_no_second_copy_of_its_terms():
    random = np.random.default_rng(2)
    texts = [np.unique(random.integers(0, 1 << 63, 1000, np.uint64)) * np.uint64(2) for _ in range(6000)]
    tracemalloc.start()
    toxicity.fit(texts, random.integers(0, 2, len(texts)).astype(float), epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(t.nbytes for t in texts)


def test_large_sets_that_are_not_alike_are_ruled_out_before_they_are_compared(spark):
    every = np.random.default_rng(7).integers(-(2**63), 2**63, 5000)
    # Set 1 has most of set 0, set 2 has half of it. Sets this large have some shingle in every part that sketches tell apart.
    own = [every[:3000], every[100:3000], every[1500:4500]]
    sets = spark.createDataFrame([(i, [int(x) for x in s], len(s)) for i, s in enumerate(own)], "content long, shingles array<long>, n int")
    pairs = spark.createDataFrame([(1, 0), (2, 0)], "a long, b long")
    found = shingle_join._compared(pairs, sets, 85).collect()
    assert [(r["a"], r["b"], r["shared"], r["either"]) for r in found] == [(1, 0, 2900, 3000)]


def test_only_members_that_may_be_alike_are_compared_in_blocks(spark):
    own = [np.sort(np.random.default_rng(seed).integers(0, 1 << 63, 200, np.uint64)) for seed in range(50)]
    own += [np.append(own[7][:-5], own[8][:5])]
    rows = [(i, [int(x) for x in shingle_join._parts_seen(s)], len(s)) for i, s in enumerate(own)]
    sketches = spark.createDataFrame(rows, "content long, seen array<long>, n int")
    members = sketches.select(F.lit(1).cast("long").alias("slot"), F.lit(0).alias("i"), F.lit(0).alias("j"), "content", F.col("content").alias("component"))
    found = shingle_join._with_possible_links(members, sketches, 85).collect()
    assert {r["content"] for r in found} == {7, 50}
    together = members.withColumn("component", F.lit(7).cast("long"))
    assert shingle_join._with_possible_links(together, sketches, 85).count() == 0


def test_passages_are_found_though_earlier_documents_have_most_of_their_words(spark):
    texts = []
    for n in range(4):
        run = prose(900 + n, 50).split()
        for m, part in enumerate((run[:45], run[5:], run, run)):
            texts.append(" ".join([prose(1000 + 10 * n + m, 60), *part, prose(2000 + 10 * n + m, 60)]))
    found = passages.repeated_passages(documents(spark, texts)).collect()
    for n in range(4):
        last = 4 * n + 3
        assert any(r["doc_id"] == last and r["first_id"] == last - 1 and r["start"] <= 60 and r["end"] >= 110 for r in found), n


def test_repeated_words_are_cut_though_earlier_documents_have_most_of_them(spark):
    run = prose(950, 50)
    words = run.split()
    texts = [" ".join([prose(3000 + n, 60), *part, prose(4000 + n, 60)]) for n, part in enumerate((words[:45], words[5:], words, words))]
    left = {r["doc_id"]: r["text"] for r in passages.without_repeated_passages(spark, documents(spark, texts), "").collect()}
    assert run in left[2] and not any(" ".join(words[at : at + 25]) in left[3] for at in (0, 25))


def test_a_text_is_divided_into_words_once_for_all_its_passages(spark, monkeypatch):
    tables = {}

    def kept(df, session, label):
        tables[label] = checkpoint_table(df, session, label)
        return tables[label]

    monkeypatch.setattr(passages, "checkpoint_table", kept)
    runs = [prose(5000 + n, 60) for n in range(5)]
    texts = [f" {prose(5100, 80)} ".join(runs), *(f"{prose(5200 + n, 40)} {run} {prose(5300 + n, 40)}" for n, run in enumerate(runs))]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"] for r in found} >= {1, 2, 3, 4, 5}
    assert tables["wanted-words"].count() == len(texts)


def test_matches_at_one_distance_are_chained_as_all_others():
    random = np.random.default_rng(4)
    for _ in range(200):
        places = np.unique(random.integers(0, 400, 25))
        # A match far behind all others is a chain of its own and makes the distances differ.
        far = np.append(places, 5000), np.append(places + 30, 1)
        assert [c for c in passages.chains(*far) if c != [len(places)]] == passages.chains(places, places + 30)
