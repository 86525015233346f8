"""Approximate queries against exact answers, within their stated error bounds."""

from collections import Counter

from charseq.plans import keyed, records, text
from charseq.sources.tables import read_table


def _kv(spark, data_dir):
    return [(r.key, r.sort_value, r.src_file) for r in read_table(spark, data_dir, "key_values").collect()]


def test_distinct_estimates(spark, data_dir):
    rows = _kv(spark, data_dir)
    n = len({k for k, _, _ in rows})
    est = keyed.approx_distinct_keys(spark, data_dir).first().n_est
    assert abs(est - n) <= 0.05 * n
    per_file = {}
    for k, _, f in rows:
        per_file.setdefault(f, set()).add(k)
    for r in keyed.approx_distinct_keys_per_file(spark, data_dir).collect():
        exact = len(per_file[r.src_file])
        assert abs(r.n_keys_est - exact) <= 0.05 * exact + 1
    alphabet = text.distinct_chars_job(spark, data_dir).count()
    est = text.approx_distinct_chars(spark, data_dir).first().n_est
    assert abs(est - alphabet) <= 0.05 * alphabet


def test_heavy_keys(spark, data_dir):
    rows = _kv(spark, data_dir)
    total = len(rows)
    exact = Counter(k for k, _, _ in rows)
    got = {r.key: r.n_est for r in keyed.approx_heavy_keys(spark, data_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.009 * total and abs(v - exact[k]) <= 0.0005 * total for k, v in got.items())


def test_median(spark, data_dir):
    values = {}
    for k, v, _ in _kv(spark, data_dir):
        if v is not None:
            values.setdefault(k, []).append(v)
    for r in keyed.approx_median_per_key(spark, data_dir).collect():
        vs = sorted(values[r.key])
        assert r.n == len(vs)
        positions = [i + 1 for i, v in enumerate(vs) if v == r.median_est]
        assert any(abs(p - len(vs) / 2) <= 0.01 * len(vs) + 1 for p in positions)


def test_top_chars(spark, data_dir):
    freq = {r.ch: r.n for r in text.char_frequency_job(spark, data_dir).collect()}
    total = sum(freq.values())
    kth = sorted(freq.values(), reverse=True)[19]
    got = {r.ch: r.n_est for r in text.approx_top_chars(spark, data_dir).collect()}
    assert len(got) <= 20
    assert all(abs(v - freq[c]) <= 0.001 * total for c, v in got.items())
    assert {c for c, n in freq.items() if n >= kth + 0.002 * total} <= set(got)
    assert all(freq[c] >= kth - 0.002 * total for c in got)


def test_explode_chars_law(spark, data_dir):
    rows = records.explode_chars(spark, data_dir).collect()
    per = {}
    for r in rows:
        per.setdefault(r.pair_id, []).append((r.idx, r.ch))
    values = {r.pair_id: r.value_text for r in read_table(spark, data_dir, "seq_pairs").collect()
              if r.value_text}
    assert {p: "".join(c for _, c in sorted(v)) for p, v in per.items()} == values
