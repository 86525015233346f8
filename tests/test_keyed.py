"""Keyed operators on the small keyed fixture, with one and with several partitions."""

import pytest

from charseq.operators import keyed as K
from charseq.operators.asof import with_latest_state
from charseq.sinks.batches import BatchTable

ROWS = [("b", 7), ("a", 10), ("a", 9), ("b", 7), ("a", 99), ("B", 0)]


@pytest.fixture(params=[1, 4])
def kv(spark, request):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(ROWS)], "kv_id long, key string, sort_value long")
    return df.repartition(request.param)


def test_distinct_and_count(kv):
    assert sorted(r.key for r in K.distinct_keys(kv, "key").collect()) == ["B", "a", "b"]
    assert {r.key: r.n for r in K.count_by_key(kv, "key").collect()} == {"B": 1, "a": 3, "b": 2}


def test_group_ordered_values(kv):
    got = {r.key: (r["values"], r.n) for r in K.group_ordered_values(kv, "key", "sort_value").collect()}
    assert got == {"B": ([0], 1), "a": ([9, 10, 99], 3), "b": ([7, 7], 2)}


def test_group_first_row(kv):
    got = {(r.key, r.sort_value) for r in K.group_first_row(kv, "key", ["sort_value", "kv_id"]).collect()}
    assert got == {("B", 0), ("a", 9), ("b", 7)}


def test_secondary_sort_single_partition(kv):
    rows = K.secondary_sort(kv, "key", ["sort_value"], 1).orderBy("pos").collect()
    assert [(r.key, r.sort_value) for r in rows] == [("B", 0), ("a", 9), ("a", 10), ("a", 99), ("b", 7), ("b", 7)]
    assert [r.pos for r in rows] == [1, 2, 3, 4, 5, 6]


def test_secondary_sort_keeps_keys_together(kv):
    rows = K.secondary_sort(kv, "key", ["sort_value"], 3).collect()
    parts = {}
    for r in rows:
        parts.setdefault(r.key, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    for p in {r.part for r in rows}:
        inside = sorted((r.pos, r.key.encode(), r.sort_value) for r in rows if r.part == p)
        assert [x[1:] for x in inside] == sorted(x[1:] for x in inside)
        assert [x[0] for x in inside] == list(range(1, len(inside) + 1))


def test_sort_by_key_positions(kv):
    rows = sorted(K.sort_by_key(kv, "key", ["kv_id"]).collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, 7))
    assert [r.key for r in rows] == ["B", "a", "a", "a", "b", "b"]


def test_rank_extremes_head(kv):
    ranks = {(r.kv_id, r.rank, r.group_size) for r in K.rank_within_key(kv, "key", "sort_value").collect()}
    assert ranks == {(0, 1, 2), (3, 1, 2), (1, 2, 3), (2, 1, 3), (4, 3, 3), (5, 1, 1)}
    ext = {r.key: tuple(r)[1:] for r in K.key_extremes(kv, "key", "sort_value").collect()}
    assert ext == {"B": (0, 0, 1, 1, 0), "a": (9, 99, 1, 1, 0), "b": (7, 7, 2, 2, 0)}
    head = {r.key: (r.n, r.head, r.n_at_head) for r in K.count_and_head(kv, "key", "sort_value").collect()}
    assert head == {"B": (1, 0, 1), "a": (3, 9, 1), "b": (2, 7, 2)}


def test_random_value_is_stable(spark):
    df = spark.range(100000).withColumnRenamed("id", "kv_id")
    a = {r.kv_id: r.random_value for r in K.with_random_value(df.repartition(3), "kv_id").collect()}
    b = {r.kv_id: r.random_value for r in K.with_random_value(df.repartition(7), "kv_id").collect()}
    assert a == b
    counts = [0] * 100
    for v in a.values():
        counts[v] += 1
    assert all(900 <= c <= 1100 for c in counts)
    c = {r.kv_id: r.random_value for r in K.with_random_value(df, "kv_id", seed=7).collect()}
    assert c != a


def test_variant_groups(spark):
    df = spark.createDataFrame([("Ab",), ("ab ",), ("　AB",), ("x",), ("",), (" ",)], "key string")
    got = {r.norm: (r.variants, r.n_rows) for r in K.key_variant_groups(df).collect()}
    assert got == {"ab": (["Ab", "ab ", "　AB"], 3), "": (["", " "], 2)}


def test_batch_table(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "log"), "key string, n long")
    assert table.read().count() == 0
    assert table.append(spark.createDataFrame([("a", 1), ("b", 1)], "key string, n long"), 0)
    assert not table.append(spark.createDataFrame([("a", 99)], "key string, n long"), 0)
    assert table.append(spark.createDataFrame([("a", 2)], "key string, n long"), 1)
    assert {r.key: r.n for r in table.newest(["key"]).collect()} == {"a": 2, "b": 1}
    assert {tuple(r) for r in table.read().collect()} == {("a", 1, 0), ("b", 1, 0), ("a", 2, 1)}


def test_latest_state(spark):
    states = [("a", 10, "a10"), ("a", 20, "a20"), ("c", 5, "c5"), (None, 1, "none"), ("d", None, "never")]
    events = [("a", 9), ("a", 10), ("a", 19), ("a", 500), ("b", 7), ("c", 4), ("c", 6), (None, 3), ("a", None), ("d", 3)]
    events += [("c", 100 + i) for i in range(2000)]  # more than one range
    got = with_latest_state(
        spark.createDataFrame([(i, *e) for i, e in enumerate(events)], "id long, k string, t long").repartition(5),
        spark.createDataFrame(states, "k string, since long, name string"), "k", "t", "since", "id").collect()
    want = [max(((s, n) for k, s, n in states if None not in (k, s, t) and k == key and s <= t), default=(None, None))
            for key, t in events]
    assert sorted((r.id, r.since, r.name) for r in got) == [(i, *w) for i, w in enumerate(want)]
