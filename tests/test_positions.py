"""Global positions and running totals over many partitions, against plain Python."""

import random

from charseq.functions.positions import with_global_position, with_running_total


def test_positions_and_running_totals(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rnd = random.Random(3)
        rows = [(rnd.choice("abcde"), rnd.randrange(50), rnd.randrange(1, 9)) for _ in range(5000)]
        df = spark.createDataFrame(rows, "k string, v long, w long").repartition(7)
        got = sorted((r.pos, r.k, r.v) for r in with_global_position(df, ["k", "v"]).collect())
        assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
        assert [(k, v) for _, k, v in got] == sorted((k, v) for k, v, _ in rows)
        distinct = sorted({(k, v): None for k, v, _ in rows})
        weights = {}
        for k, v, w in rows:
            weights[(k, v)] = weights.get((k, v), 0) + w
        table = spark.createDataFrame([(k, v, weights[(k, v)]) for k, v in distinct], "k string, v long, w long")
        totals = {(r.k, r.v): r.before for r in with_running_total(table.repartition(5), ["k", "v"], "w").collect()}
        running, exp = 0, {}
        for kv in distinct:
            exp[kv] = running
            running += weights[kv]
        assert totals == exp
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
