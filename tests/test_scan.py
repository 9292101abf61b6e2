"""Blocked scans equal the plain single-task scan on random inputs, blocks of any size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystream.operators.scan import previous_value, prior_max, running_count

rows_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 60), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=60,
    unique_by=lambda t: (t[0], t[1]),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _brute(rows):
    by = {}
    for g, o, v in sorted(rows, key=lambda t: (t[0], t[1])):
        by.setdefault(g, []).append((o, v))
    return by


@SETTINGS
@given(rows=rows_st, block=st.sampled_from([1, 3, 7, 100]))
def test_prior_max(spark, rows, block):
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r["g"], r["o"]): r["m"] for r in prior_max(df, ["g"], "o", "v", "m", block_size=block).collect()}
    for g, items in _brute(rows).items():
        seen = []
        for o, v in items:
            vals = [x for x in seen if x is not None]
            assert got[(g, o)] == (max(vals) if vals else None)
            seen.append(v)


@SETTINGS
@given(rows=rows_st, block=st.sampled_from([1, 4, 100]))
def test_previous_value(spark, rows, block):
    df = spark.createDataFrame(rows, "g string, o long, v long")
    plain = {(r["g"], r["o"]): (r["p"], r["h"]) for r in previous_value(df, ["g"], "o", "v", "p", has_previous="h", block_size=block).collect()}
    skip = {(r["g"], r["o"]): r["p"] for r in previous_value(df, ["g"], "o", "v", "p", skip_nulls=True, block_size=block).collect()}
    for g, items in _brute(rows).items():
        for i, (o, v) in enumerate(items):
            assert plain[(g, o)] == ((items[i - 1][1], True) if i else (None, False))
            earlier = [x for _, x in items[:i] if x is not None]
            assert skip[(g, o)] == (earlier[-1] if earlier else None)


@SETTINGS
@given(rows=rows_st, block=st.sampled_from([1, 5, 100]))
def test_running_count_global_and_grouped(spark, rows, block):
    df = spark.createDataFrame(rows, "g string, o long, v long")
    numbered = running_count(df, [], {"_g": F.col("g"), "_b": F.floor(F.col("o") / block)}, [F.col("g"), F.col("o")], "n")
    order = sorted(rows, key=lambda t: (t[0], t[1]))
    got = {(r["g"], r["o"]): r["n"] for r in numbered.collect()}
    assert [got[(g, o)] for g, o, _ in order] == list(range(1, len(order) + 1))
    weighted = running_count(df, ["g"], {"_b": F.floor(F.col("o") / block)}, [F.col("o")], "n", weight=F.coalesce("v", F.lit(0)))
    got = {(r["g"], r["o"]): r["n"] for r in weighted.collect()}
    for g, items in _brute(rows).items():
        total = 0
        for o, v in items:
            total += v or 0
            assert got[(g, o)] == total


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["g", "h"]), st.integers(0, 5), st.integers(0, 3), st.integers(-9, 9)), min_size=1, max_size=40),
    block=st.sampled_from([1, 2_000_000, 10**12]),
)
def test_previous_value_with_tie_break_and_timestamps(spark, rows, block):
    import datetime as dt

    base = dt.datetime(2026, 5, 1)
    data = [(g, base + dt.timedelta(seconds=t), k, v) for g, t, k, v in rows]
    data = list({(g, t, k): (g, t, k, v) for g, t, k, v in data}.values())
    df = spark.createDataFrame(data, "g string, t timestamp, k long, v long")
    got = {(r["g"], r["t"], r["k"]): r["p"] for r in previous_value(df, ["g"], ["t", "k"], "v", "p", block_size=block).collect()}
    for g in {d[0] for d in data}:
        items = sorted((d for d in data if d[0] == g), key=lambda d: (d[1], d[2]))
        for i, (_, t, k, _v) in enumerate(items):
            assert got[(g, t, k)] == (items[i - 1][3] if i else None)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "cold"]), st.text("abc", min_size=1, max_size=3), st.integers(0, 4)), min_size=1, max_size=50, unique_by=lambda t: (t[0], t[1])),
    n=st.integers(1, 4),
    buckets=st.sampled_from([1, 3, 16]),
)
def test_top_n_per_group_equals_full_ranking(spark, rows, n, buckets):
    from tallystream.operators.ranking import top_n_per_group

    df = spark.createDataFrame(rows, "g string, name string, c long")
    got = sorted(tuple(r) for r in top_n_per_group(df, ["g"], [F.col("c").desc(), F.col("name").asc()], n, spread_by=["name"], buckets=buckets).select("g", "rank", "name", "c").collect())
    expected = []
    for g in {r[0] for r in rows}:
        items = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1].encode()))[:n]
        expected += [(g, i + 1, name, c) for i, (_, name, c) in enumerate(items)]
    assert got == sorted(expected)
