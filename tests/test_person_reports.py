"""Person topic jobs against brute-force Python versions on the small and odd tables."""

from collections import Counter, defaultdict

import pytest

from tallystream.plans import person_reports as pr
from tests import brute_force as ref

WAREHOUSES = ["sf0001", "odd"]


@pytest.fixture(params=WAREHOUSES)
def wh(request):
    return request.getfixturevalue(request.param)


def _msgs(wh):
    return ref.table(wh, "person_messages")


def test_running_count_by_key(spark, wh):
    expected = Counter(ref.first_field(m["value"], "first_name") for m in _msgs(wh))
    got = {r["first_name"]: r["count"] for r in pr.running_count_by_key(spark, wh).collect()}
    assert got == dict(expected)


def test_key_value_encode(spark, wh):
    expected = {k: str(v) for k, v in Counter(ref.first_field(m["value"], "first_name") for m in _msgs(wh)).items()}
    got = {r["key"]: r["value"] for r in pr.key_value_encode(spark, wh).collect()}
    assert got == expected


def test_last_name_and_pairs(spark, wh):
    msgs = _msgs(wh)
    assert {r["last_name"]: r["count"] for r in pr.last_name_count(spark, wh).collect()} == dict(
        Counter(ref.first_field(m["value"], "last_name") for m in msgs)
    )
    pairs = Counter((ref.first_field(m["value"], "first_name"), ref.first_field(m["value"], "last_name")) for m in msgs)
    assert {(r[0], r[1]): r[2] for r in pr.name_pair_count(spark, wh).collect()} == dict(pairs)


def test_email_domain_count(spark, wh):
    msgs, addresses = Counter(), defaultdict(set)
    for m in _msgs(wh):
        e = ref.first_field(m["value"], "email")
        d = e.rsplit("@", 1)[1].lower() if e is not None and "@" in e else None
        msgs[d] += 1
        if e is not None:
            addresses[d].add(e)
    got = {r["domain"]: (r["messages"], r["addresses"]) for r in pr.email_domain_count(spark, wh).collect()}
    assert got == {d: (n, len(addresses[d])) for d, n in msgs.items()}


def test_first_name_top3_per_partition(spark, wh):
    per = defaultdict(Counter)
    for m in _msgs(wh):
        n = ref.first_field(m["value"], "first_name")
        if n is not None:
            per[m["partition"]][n] += 1
    expected = []
    for p, c in per.items():
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:3]
        expected += [(p, i + 1, n, k) for i, (n, k) in enumerate(top)]
    got = [tuple(r) for r in pr.first_name_top3_per_partition(spark, wh).collect()]
    assert sorted(got) == sorted(expected)


def test_name_first_last_seen(spark, wh):
    seen = {}
    for m in _msgs(wh):
        n = ref.first_field(m["value"], "first_name")
        c, lo, hi = seen.get(n, (0, m["timestamp"], m["timestamp"]))
        seen[n] = (c + 1, min(lo, m["timestamp"]), max(hi, m["timestamp"]))
    got = {r[0]: (r[1], r[2], r[3]) for r in pr.name_first_last_seen(spark, wh).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in seen.items()}
    for k, (c, lo, hi) in seen.items():
        assert got[k][1] == lo.replace(tzinfo=None) and got[k][2] == hi.replace(tzinfo=None)


def test_name_count_normalized(spark, wh):
    counts, variants = Counter(), defaultdict(set)
    for m in _msgs(wh):
        raw = ref.first_field(m["value"], "first_name") if ref.first_kind(m["value"], "first_name") == "string" else None
        key = ref.normalized(raw)
        counts[key] += 1
        if raw is not None and key is not None:
            variants[key].add(raw)
    got = {r[0]: (r[1], r[2]) for r in pr.name_count_normalized(spark, wh).collect()}
    assert got == {k: (n, len(variants[k]) if k is not None else 0) for k, n in counts.items()}


def _sends(msgs):
    distinct = {(m["partition"], m["offset"]): m for m in msgs}
    kept = {}
    for (p, o), m in sorted(distinct.items()):
        if m["value"] is None:
            kept[(p, o)] = m
            continue
        sig = (p, m["value"], m["timestamp"])
        if sig not in kept:
            kept[sig] = m
    return list(kept.values())


def test_retry_dedup_and_dedup_count(spark, wh):
    sends = _sends(_msgs(wh))
    got = pr.retry_dedup(spark, wh)
    assert sorted((r["partition"], r["offset"]) for r in got.collect()) == sorted((m["partition"], m["offset"]) for m in sends)
    counts = Counter(ref.first_field(m["value"], "first_name") for m in sends)
    assert {r[0]: r[1] for r in pr.deduplicated_name_count(spark, wh).collect()} == dict(counts)
    total = {r[0]: r[1] for r in pr.running_count_by_key(spark, wh).collect()}
    assert all(counts[k] <= total[k] for k in counts)


def test_json_field_extract_and_envelope(spark, wh):
    msgs = _msgs(wh)
    expected = Counter((m["partition"], m["offset"], ref.first_field(m["value"], "first_name"), ref.first_field(m["value"], "last_name")) for m in msgs)
    assert Counter(tuple(r) for r in pr.json_field_extract(spark, wh).collect()) == expected
    env = pr.envelope_project(spark, wh)
    assert env.columns == ["value", "first_name", "last_name", "partition", "offset", "timestamp"]
    assert Counter((r["partition"], r["offset"], r["first_name"], r["last_name"]) for r in env.collect()) == expected


def test_json_decode_and_inspect(spark, wh):
    msgs = _msgs(wh)
    expected = Counter(tuple(ref.last_field(m["value"], f) for f in ref.FIVE) for m in msgs)
    assert Counter(tuple(r) for r in pr.json_decode(spark, wh).collect()) == expected
    inspect = pr.message_inspect(spark, wh).collect()
    assert Counter(tuple(r[:5]) for r in inspect) == expected
    assert sum(1 for r in inspect if r["timestamp_ms"] == -1) == sum(1 for m in msgs if m["timestamp"].year < 1970)


def test_json_decode_strict_fails(spark, odd):
    with pytest.raises(Exception, match="undecodable payload"):
        pr.json_decode(spark, odd, strict=True).collect()


def test_json_encode_round_trip(spark, wh):
    import json

    records = {(r["partition"], r["offset"]): tuple(r[:5]) for r in pr.message_inspect(spark, wh).collect()}
    for r in pr.json_encode(spark, wh).collect():
        obj = json.loads(r["payload"])
        assert list(obj) == ref.FIVE
        assert tuple(obj[f] for f in ref.FIVE) == records[(r["partition"], r["offset"])]


def test_payload_to_string(spark, wh):
    by_pos = defaultdict(list)
    for m in _msgs(wh):
        by_pos[(m["partition"], m["offset"])].append(m["value"])
    for r in pr.payload_to_string(spark, wh).collect():
        raw = by_pos[(r["partition"], r["offset"])][0]
        if raw is None:
            assert r["text"] is None
        else:
            assert r["text"] == raw.decode("utf-8", errors="replace")


def test_limit_rows(spark, wh):
    rows = [tuple(r) for r in pr.limit_rows(spark, wh).collect()]
    decoded = sorted(((ref.first_field(m["value"], "first_name"), m["partition"], m["offset"]) for m in _msgs(wh)), key=lambda t: (t[2], t[1]))
    assert rows == decoded[:10]


def test_payload_quarantine(spark, wh):
    def reason(v):
        if v is None:
            return "null_payload"
        t = ref.text_of(v)
        if t is None:
            return "not_utf8"
        if not ref.is_object(v):
            return "not_json_or_object"
        first, kind = ref.first_field(v, "first_name"), ref.first_kind(v, "first_name")
        if first is None:
            return "missing_first_name"
        if kind != "string" or not first.strip():
            return "bad_first_name"
        return None

    got = pr.payload_quarantine(spark, wh).collect()
    by_pos = {(m["partition"], m["offset"]): m["value"] for m in _msgs(wh)}
    assert len(got) == len(_msgs(wh))
    for r in got:
        want = reason(by_pos[(r["partition"], r["offset"])])
        have = "not_json_or_object" if r["reason"] in ("not_json", "not_object") else r["reason"]
        assert have == want
        if want is None:
            assert r["first_name"] == ref.first_field(by_pos[(r["partition"], r["offset"])], "first_name")


def test_payload_field_profile(spark, wh):
    objects = [m["value"] for m in _msgs(wh) if ref.is_object(m["value"])]
    got = {r["field"]: tuple(r[1:]) for r in pr.payload_field_profile(spark, wh).collect()}
    for f in ref.FIVE:
        kinds = [ref.first_kind(v, f) for v in objects]
        empty = sum(1 for v, k in zip(objects, kinds) if k == "string" and ref.first_field(v, f) == "")
        expected = (len(objects), sum(k is not None for k in kinds), kinds.count("null"), empty, kinds.count("other"))
        assert got[f] == expected, f


def test_sketches_within_bounds(spark, wh):
    msgs = _msgs(wh)
    names = [ref.first_field(m["value"], "first_name") for m in msgs]
    exact = len({n for n in names if n is not None})
    rows = {r["partition"]: r for r in pr.approx_distinct_first_names(spark, wh).collect()}
    assert rows[None]["rows"] == len(msgs)
    assert abs(rows[None]["estimate"] - exact) <= 0.05 * exact
    counts = Counter(n for n in names if n is not None)
    heavy = {r["first_name"]: r["est_count"] for r in pr.approx_heavy_hitter_names(spark, wh).collect()}
    for n, c in counts.items():
        if c >= 0.01 * len(msgs):
            assert n in heavy and abs(heavy[n] - c) <= 0.005 * len(msgs)
        if c < 0.005 * len(msgs):
            assert n not in heavy
    sizes = defaultdict(list)
    for m in msgs:
        if m["value"] is not None:
            sizes[m["partition"]].append(len(m["value"]))
    for r in pr.approx_payload_size_quantiles(spark, wh).collect():
        s = sorted(sizes[r["partition"]])
        assert r["rows"] == len(s) and r["max_bytes"] == s[-1]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = s.index(v), len(s) - 1 - s[::-1].index(v)
            target = q * len(s)
            assert lo - 0.01 * len(s) - 1 <= target <= hi + 0.01 * len(s) + 1


def test_archive_is_idempotent(spark, wh, tmp_path):
    archive = str(tmp_path / "archive")
    first = sorted(map(repr, pr.message_archive_write(spark, wh, archive).collect()))
    second = sorted(map(repr, pr.message_archive_write(spark, wh, archive).collect()))
    assert first == second
    assert len(first) == len({(m["partition"], m["offset"]) for m in _msgs(wh)})


def test_key_variants_group_spellings(spark, wh):
    from tallystream.plans import changelog_reports as cl

    current = {}
    for m in sorted(ref.table(wh, "count_changelog"), key=lambda m: m["offset"]):
        current[m["key"].decode()] = None if m["value"] is None else int(m["value"])
    groups = defaultdict(list)
    for k, v in current.items():
        if v is not None:
            groups[(ref.normalized(k) or "").lower() or None].append((k, v))
    expected = {
        (norm, k): (v, len(items), sum(x for _, x in items)) for norm, items in groups.items() if len(items) > 1 for k, v in items
    }
    got = {(r["normalized_key"], r["key"]): (r["count"], r["variants"], r["group_total"]) for r in cl.changelog_key_variants(spark, wh).collect()}
    assert got == expected


def test_count_reconciliation(spark, wh):
    from tallystream.plans import changelog_reports as cl

    current = {}
    for m in sorted(ref.table(wh, "count_changelog"), key=lambda m: m["offset"]):
        current[m["key"].decode()] = None if m["value"] is None else int(m["value"])
    published = {k: v for k, v in current.items() if v is not None}
    recounted = Counter(n for n in (ref.first_field(m["value"], "first_name") for m in _msgs(wh)) if n is not None)
    got = {r["first_name"]: (r["published"], r["recounted"], r["difference"]) for r in cl.count_reconciliation(spark, wh).collect()}
    names = set(published) | set(recounted)
    assert got == {
        n: (published.get(n), recounted.get(n), None if n not in published or n not in recounted else published[n] - recounted[n]) for n in names
    }


def test_quarantine_layout(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    out = str(tmp_path / "q")
    pr.payload_quarantine(spark, odd, out)
    good = spark.read.parquet(f"{out}/quarantined=false")
    bad = spark.read.parquet(f"{out}/quarantined=true")
    assert good.where(F.col("first_name").isNull() | F.col("reason").isNotNull()).count() == 0
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert bad.where((F.col("reason") != "null_payload") & F.col("payload").isNull()).count() == 0
    counts = {r["reason"]: r["count"] for r in pr.quarantine_counts(spark, out).collect()}
    assert sum(counts.values()) == len(_msgs(odd)) and counts[None] == good.count()


def test_typed_measures_layout(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    from tallystream.plans import measures_reports as mr

    out = str(tmp_path / "typed")
    rows = mr.measures_typed_load(spark, odd, out).collect()
    good = spark.read.parquet(f"{out}/quarantined=false")
    assert "year" in good.columns and good.where(F.col("year").isNull()).count() == 0
    assert good.count() == sum(1 for r in rows if r["reason"] is None)
    assert {r["reason"] for r in spark.read.parquet(f"{out}/quarantined=true").select("reason").distinct().collect()} <= {"bad_period", "bad_value"}


def test_archive_merges_a_partial_replay(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    archive = str(tmp_path / "archive")
    m = pr.messages(spark, sf0001)
    first_days = m.where(F.col("timestamp") < F.lit("2026-05-10").cast("timestamp"))
    pr.archive_messages(spark, first_days, archive)
    pr.archive_messages(spark, m, archive)
    pr.archive_messages(spark, first_days, archive)
    got = spark.read.parquet(archive)
    assert got.count() == got.select("partition", "offset").distinct().count() == m.select("partition", "offset").distinct().count()
