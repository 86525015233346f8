"""Record rendering on small made-up records of every value class (keys, names and values
are invented for the tests, including the unknown class)."""

import json

import pytest
from pyspark.sql import functions as F

from charseq.operators import records as R
from charseq.plans.export_jobs import json_records

ENTRY = ("name string, name_class string, value_class string, long_value long, int_value int, "
         "float_value float, double_value double, bool_value boolean, text_value string, bytes_value binary")
SCHEMA = (f"rec_id long, key string, fields array<struct<{ENTRY}, entries array<struct<{ENTRY}, "
          f"entries array<struct<{ENTRY}>>>>>>")


def e(name, cls, entries=None, name_class="Text", **slots):
    base = dict(name=name, name_class=name_class, value_class=cls, long_value=None, int_value=None,
                float_value=None, double_value=None, bool_value=None, text_value=None, bytes_value=None)
    base.update(slots)
    base["entries"] = entries
    return base


RECORDS = [
    (1, "k2", [e("id", "LongWritable", long_value=5), e("qty", "IntWritable", int_value=5),
               e("url", "Text", text_value="a/b")]),
    (2, "k1", [e("id", "LongWritable", long_value=2 ** 63 - 1)]),
    (3, "k1", [e("b", "BooleanWritable", bool_value=True), e("d", "DoubleWritable", double_value=1e7),
               e("f", "FloatWritable", float_value=0.1)]),
    (4, "k10", []),
    (5, "k3", [e("n", "NullWritable"), e("raw", "BytesWritable", bytes_value=bytes([1, 255]))]),
    (6, "k4", [e("m", "MapWritable", entries=[e("x", "LongWritable", long_value=1),
                                              e("y", "MapWritable", entries=[e("q", "Text", text_value="r")])])]),
    (7, "k5", [e("5", "LongWritable", name_class="LongWritable", long_value=-1),
               e("s", "DoubleWritable", double_value=-0.0), e("t", "DoubleWritable", double_value=1e-5)]),
    (8, "k6", [e("cash", "com.example.io.MoneyWritable")]),
]


@pytest.fixture(scope="module")
def recs(spark):
    def inner(entries):
        return [tuple(x.get(k) for k in x) for x in entries] if entries is not None else None

    def to_row(x):
        vals = [x[k] for k in list(x)[:-1]]
        sub = x["entries"]
        return tuple(vals) + ((None if sub is None else [
            tuple(s[k] for k in list(s)[:-1]) + ((None if s["entries"] is None else inner(
                [{k: v for k, v in t.items() if k != "entries"} for t in s["entries"]])),)
            for s in sub]),)
    rows = [(i, k, [to_row(x) for x in f]) for i, k, f in RECORDS]
    return spark.createDataFrame(rows, SCHEMA)


def test_json(recs):
    got = {r.rec_id: r.json for r in json_records(recs).collect()}
    assert json.loads(got[1]) == {"id": 5, "qty": "5", "url": "a/b"}
    assert json.loads(got[2]) == {"id": 9223372036854775807}
    assert json.loads(got[3]) == {"b": "true", "d": "1.0E7", "f": "0.1"}
    assert json.loads(got[4]) == {}
    assert json.loads(got[5]) == {"n": "(null)", "raw": "01 ff"}
    assert json.loads(got[6]) == {"m": "{x=1, y={q=r}}"}
    assert json.loads(got[7]) == {"5": -1, "s": "-0.0", "t": "1.0E-5"}
    assert got[8] is None


def test_dump_lines(recs):
    elem = R.element_type(recs)
    df = R.with_number_texts(recs)
    got = {r.rec_id: r.line for r in df.select("rec_id", R.dump_line(F.col("key"), F.col("fields"), elem)
                                               .alias("line")).collect()}
    assert got[1] == "k2\tid=5\tqty=5\turl=a/b"
    assert got[2] == "k1\tid=9223372036854775807"
    assert got[3] == "k1\tb=true\td=1.0E7\tf=0.1"
    assert got[4] == "k10\t"
    assert got[5] == "k3\tn=(null)\traw=01 ff"
    assert got[6] == "k4\tm=x:1,y:q:r"


@pytest.mark.parametrize("names,shift,expected", [
    (["url", "id"], False, "k2\ta/b\t5"),
    (["id", "id"], False, "k2\t5\t5"),
    (["id", "nope", "qty"], False, "k2\t5\t\t5"),
    (["nope", "id"], False, "k2\t\t5"),
    (["nope", "nada"], False, "k2\t\t"),
    (["nope", "id"], True, "k2\t5"),
    (["nope", "nada"], True, "k2\t"),
])
def test_projection(recs, names, shift, expected):
    elem = R.element_type(recs)
    df = R.with_number_texts(recs.where("rec_id = 1"))
    vals = [R.field_value(F.col("fields"), elem, n) for n in names]
    assert df.select(R.projected_line(F.col("key"), vals, shift)).first()[0] == expected


def test_quarantine_and_depth(recs):
    from charseq.plans.export_jobs import quarantined
    bad = {(r.rec_id, r.reason, r.bad_class) for r in quarantined(recs).collect()}
    assert bad == {(8, "unknown_class", "com.example.io.MoneyWritable")}
    elem = R.element_type(recs)
    depths = {r.rec_id: r.d for r in recs.select("rec_id", R.record_depth(F.col("fields"), elem).alias("d")).collect()}
    assert depths == {1: 1, 2: 1, 3: 1, 4: 0, 5: 1, 6: 3, 7: 1, 8: 1}


def test_flatten_fields(recs):
    df = R.with_number_texts(recs.where("rec_id in (1, 6)"))
    got = {r.rec_id: r.flat for r in R.flatten_fields(df).collect()}
    assert got[1] == {"id": "5", "qty": "5", "url": "a/b"}
    assert got[6] == {"m": "x:1,y:q:r"}
