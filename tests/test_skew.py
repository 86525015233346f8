"""A key holding a third of all rows: results stay exact and sorted output splits the key."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from charseq.operators import keyed as K

N = 30000


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(N):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(2000)}"
        value = rnd.choice([rnd.randrange(100), rnd.randrange(-2 ** 63, 2 ** 63)])
        rows.append((i, key, value))
    return rows, spark.createDataFrame(rows, "kv_id long, key string, sort_value long").repartition(8)


def test_hot_key_aggregates(skewed):
    rows, df = skewed
    values = {}
    for _, k, v in rows:
        values.setdefault(k, []).append(v)
    got = {r.key: (r["values"], r.n) for r in K.group_ordered_values(df, "key", "sort_value").collect()}
    assert got == {k: (sorted(v), len(v)) for k, v in values.items()}
    med = {r.key: r.median_est for r in K.median_per_key(df, "key", "sort_value").collect()}
    assert all(med[k] == sorted(v)[(len(v) + 1) // 2 - 1] for k, v in values.items())


def test_sorted_output_splits_the_hot_key(spark, skewed):
    rows, df = skewed
    # Small test data would otherwise be merged into one partition by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = K.sort_by_key(df, "key", tiebreak=["kv_id"])
        sizes = Counter(r.p for r in out.select(F.spark_partition_id().alias("p")).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 1 and max(sizes.values()) < N / 3
    pos = sorted((r.pos, r.key) for r in out.collect())
    assert [p for p, _ in pos] == list(range(1, N + 1))
    assert [k for _, k in pos] == sorted((k for _, k, _ in rows), key=lambda s: s.encode())
