"""Small hand-made cases for the semantics that are easy to get wrong."""

import pytest
from pyspark.sql import functions as F

from tallystream.functions.numbers import as_number
from tallystream.functions.payload import decode_json, json_field, payload_text, strict_text
from tallystream.operators.changelog import compact
from tallystream.operators.columns import lowercase_columns
from tallystream.schemas import PERSON
from tallystream.sql import run_sql

# A made-up measures CSV with junk cells, a quoted comma and look-alike periods.
DIRTY_CSV = """Series,Period,Data_value,Note
A,2021.03,10,x
B,2021.03,2.5,"a, b"
A,2021.06,,
A,2021.09,n/a,x
B,2021.09, 4 ,x
A,2021.10,1e2,x
A,2021.1,7,x
A,,3,x
"""


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_numbers_whatever_ansi(spark, ansi):
    cases = {
        "10": 10.0, " 4 ": 4.0, "1e2": 100.0, "-3.5": -3.5, "+.5": 0.5, "1.474e+03": 1474.0,
        "Infinity": float("inf"), "inf": float("inf"), "-INF": float("-inf"),
        "n/a": None, "..": None, "-": None, "C": None, "x": None, "1,000": None, "": None, "1d": None, "0x10": None,
    }
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(k,) for k in cases] + [(None,), ("NaN",)], "v string")
        got = {r["v"]: r["n"] for r in df.select("v", as_number("v").alias("n")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None
    assert got["NaN"] != got["NaN"]


# Made-up payloads covering each decoding edge case.
PAYLOADS = [
    (b'{"n":"Ann"}', "Ann", "Ann"),
    (b"{'n':'Ann'}", "Ann", "Ann"),
    (b'{"m":"x"}', None, None),
    (b'{"n":null}', None, None),
    (b'{"N":"Ann"}', None, None),
    (b'{"n":""}', "", ""),
    (b'{"n":42}', "42", "42"),
    (b'{"n":{"a": 1}}', '{"a":1}', '{"a":1}'),
    ('{"n":"Zoë"}'.encode(), "Zoë", "Zoë"),
    (b'{"n":"A","n":"B"}', "A", "B"),
    (b"not json", None, None),
    (b'{"n":"Ann","m":', None, None),
    (b'[{"n":"A"}]', None, None),
    (b"\xff\xfe", None, None),
    (None, None, None),
]


def test_payload_edge_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(PAYLOADS)], "i int, value binary")
    first = {r["i"]: r["n"] for r in df.select("i", json_field(strict_text("value"), "n").alias("n")).collect()}
    schema = PERSON.__class__([PERSON.fields[0].__class__("n", PERSON.fields[0].dataType)])
    last = {r["i"]: r["n"] for r in decode_json(df, schema, keep=["i"]).collect()}
    for i, (_, f, l) in enumerate(PAYLOADS):
        assert first[i] == f, PAYLOADS[i]
        assert last[i] == l, PAYLOADS[i]
    text = {r["i"]: r["t"] for r in df.select("i", payload_text("value").alias("t")).collect()}
    assert text[13] == "��" and text[14] is None


def test_compaction_deletes_and_is_idempotent(spark):
    df = spark.createDataFrame([("a", "1", 0), ("a", None, 1), ("b", "2", 2), ("c", "5", 3), ("c", "3", 4)], "key string, value string, offset long")
    once = compact(df)
    assert sorted(tuple(r) for r in once.collect()) == [("b", "2"), ("c", "3")]
    again = compact(once.withColumn("offset", F.lit(0)))
    assert sorted(tuple(r) for r in again.collect()) == [("b", "2"), ("c", "3")]


def test_lowercase_columns_refuses_clash(spark):
    df = spark.createDataFrame([(1, 2)], "A int, b int")
    assert lowercase_columns(df).columns == ["a", "b"]
    with pytest.raises(ValueError, match="A, a"):
        lowercase_columns(spark.createDataFrame([(1, 2)], "A int, B int").toDF("A", "a"))


def test_run_sql_by_position(spark):
    df = spark.createDataFrame([("x", 1), ("y", None), ("x", 3), (None, 4)], "period string, v int")
    out = run_sql(spark, "SELECT period, count(*) AS n, count(v) AS m FROM {t} GROUP BY 1 ORDER BY 1", t=df)
    assert [tuple(r) for r in out.collect()] == [(None, 1, 1), ("x", 2, 2), ("y", 1, 0)]
