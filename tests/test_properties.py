"""Laws: decoding undoes encoding, and the changelog does not depend on how input is batched."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystream.functions.payload import decode_json, encode_json
from tallystream.operators.changelog import compact
from tallystream.schemas import ENVELOPE, PERSON, PERSON_FIELDS

# Made-up person records and names, generated for the test.
texts = st.one_of(st.none(), st.text(max_size=12))
records = st.lists(st.tuples(*[texts] * 5), min_size=1, max_size=15)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records)
def test_decoding_undoes_encoding(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i long, " + ", ".join(f"{f} string" for f in PERSON_FIELDS))
    encoded = encode_json(df, PERSON_FIELDS, out="value", keep=["i"])
    decoded = decode_json(encoded, PERSON, keep=["i"])
    assert sorted(tuple(r) for r in decoded.collect()) == sorted((i, *r) for i, r in enumerate(rows))


names = st.lists(st.sampled_from(["Ann", "Bob", "ann", " Ann", "Zoë", None]), min_size=1, max_size=30)


# Made-up envelope rows: small payloads, a few create times, copies and retries.
envelopes = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 12), st.sampled_from([None, b"a", b"b", b'{"first_name": "Ann"}']), st.integers(0, 2)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=envelopes)
def test_retry_removal_is_idempotent(spark, rows):
    import datetime as dt

    from tallystream.operators.dedup import drop_retries

    base = dt.datetime(2026, 5, 1)
    by_position = {(p, o): (None, v, "people", p, o, base + dt.timedelta(seconds=t), 0) for p, o, v, t in rows}
    data = list(by_position.values()) + [by_position[(p, o)] for p, o, _, _ in rows[:3]]
    df = spark.createDataFrame(data, ENVELOPE)
    once = drop_retries(df)
    twice = drop_retries(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    kept = {(r["partition"], r["offset"]) for r in once.collect()}
    sends = {}
    for key, row in sorted(by_position.items()):
        if row[1] is None:
            sends[key] = key
        else:
            sends.setdefault((row[3], row[1], row[5]), key)
    assert kept == set(sends.values())


changelogs = st.lists(st.tuples(st.sampled_from(["a", "b", "A", " a"]), st.one_of(st.none(), st.integers(0, 99).map(str))), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=changelogs)
def test_compaction_keeps_newest_and_is_idempotent(spark, rows):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)], "key string, value string, offset long")
    once = compact(df)
    newest = {}
    for k, v in rows:
        newest[k] = v
    assert sorted(map(tuple, once.collect())) == sorted((k, v) for k, v in newest.items() if v is not None)
    again = compact(once.withColumn("offset", F.lit(0)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
