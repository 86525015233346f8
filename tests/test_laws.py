"""Laws of the ordering, export and census queries, checked on the whole tables."""

import json
from collections import Counter

from charseq.plans import keyed, records, text
from charseq.sources.tables import read_table
from tests import brute_records as B
from tests.brute import char_counts, readable_files


def _b(s):
    return s.encode("utf-8")


def test_sort_by_key_laws(spark, data_dir):
    rows = sorted(keyed.sort_by_key(spark, data_dir).collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert all(_b(a.key) <= _b(b.key) for a, b in zip(rows, rows[1:]))
    src = Counter((r.kv_id, r.key, r.sort_value) for r in read_table(spark, data_dir, "key_values").collect())
    assert Counter((r.kv_id, r.key, r.sort_value) for r in rows) == src


def test_secondary_sort_laws(spark, data_dir):
    rows = keyed.secondary_sort(spark, data_dir).collect()
    part_of = {}
    for r in rows:
        assert part_of.setdefault(r.key, r.part) == r.part
        assert 0 <= r.part < 8
    for p in set(part_of.values()):
        inside = sorted((r for r in rows if r.part == p), key=lambda r: r.pos)
        assert [r.pos for r in inside] == list(range(1, len(inside) + 1))
        keys = [(_b(r.key), r.sort_value) for r in inside]
        assert keys == sorted(keys)
    src = [r for r in read_table(spark, data_dir, "key_values").collect() if r.sort_value is not None]
    assert len(rows) == len(src)


def test_random_value_law(spark, data_dir):
    rows = keyed.with_random_value(spark, data_dir).collect()
    by_id = {}
    for r in rows:
        assert 0 <= r.random_value < 100
        assert by_id.setdefault(r.kv_id, r.random_value) == r.random_value
    assert len(rows) == read_table(spark, data_dir, "key_values").count()


def test_seqfile_to_json_order(spark, data_dir):
    rows = sorted(records.seqfile_to_json_job(spark, data_dir).collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert all(_b(a.key) <= _b(b.key) for a, b in zip(rows, rows[1:]))
    unordered = records.seqfile_to_json_unordered_job(spark, data_dir).collect()
    assert Counter(json.dumps(json.loads(r.json), sort_keys=True) for r in rows) == \
        Counter(json.dumps(json.loads(r.json), sort_keys=True) for r in unordered)


def test_json_per_directory(spark, data_dir):
    rows = records.json_export_per_directory(spark, data_dir).collect()
    by_dir = {}
    for r in rows:
        by_dir.setdefault(r.dir, []).append(r)
    for rs in by_dir.values():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(1, len(rs) + 1))
    assert {r.rec_id for r in rows} == {r.rec_id for r in records.seqfile_to_json_unordered_job(spark, data_dir)
                                        .collect()}


def test_ordered_values_json(spark, data_dir):
    lines = {r.key: json.loads(r.line) for r in keyed.ordered_values_json_export(spark, data_dir).collect()}
    groups = {r.key: r["values"] for r in keyed.group_ordered_values(spark, data_dir).collect()}
    assert {k: v["values"] for k, v in lines.items()} == groups
    assert all(v["key"] == k for k, v in lines.items())


def test_pairs_scan(spark, data_dir):
    files = {r.file_id: r for r in read_table(spark, data_dir, "seq_files").collect()}
    got = {r.pair_id: r for r in records.scan_seqfile_pairs(spark, data_dir).collect()}
    lines = {r.pair_id: r.line for r in records.format_pairs(spark, data_dir).collect()}
    for p in read_table(spark, data_dir, "seq_pairs").collect():
        row = got[p.pair_id]
        assert (row.key_class, row.value_class) == (files[p.file_id].key_class, files[p.file_id].value_class)
        assert lines[p.pair_id] == f"{row.key}\t{row.value}"


def test_record_text_alphabet(spark, data_dir):
    recs = [r.asDict(recursive=True) for r in read_table(spark, data_dir, "seller_records").collect()]
    exp = Counter()
    for r in recs:
        strings = [r["key"]] + [e["name"] for e in B.all_entries(r["fields"])] + \
            [e["text_value"] for e in B.all_entries(r["fields"]) if e["value_class"] == "Text"]
        for s in strings:
            exp.update(set(s))
    got = {r.ch: r.n_strings for r in records.distinct_chars_of_record_text(spark, data_dir).collect()}
    assert got == dict(exp)


def test_pair_value_frequency(spark, data_dir):
    vals = [r.value_text for r in read_table(spark, data_dir, "seq_pairs").collect() if r.value_text is not None]
    exp = char_counts([v.replace("\r", "").replace("\n", "") for v in vals])
    rows = records.char_frequency_of_pair_values(spark, data_dir).collect()
    assert {r.ch: r.n for r in rows} == dict(exp)
    assert [r.ch for r in sorted(rows, key=lambda r: r.pos)] == sorted(exp, key=_b)


def test_directory_alphabets_and_first_days(spark, data_dir):
    files = readable_files([r.asDict() for r in read_table(spark, data_dir, "text_files").collect()])
    per_dir = {}
    for f in files:
        per_dir.setdefault(f["dir"], set()).update("".join(f["lines"]))
    got = {}
    for r in text.distinct_chars_per_directory(spark, data_dir).collect():
        got.setdefault(r.dir, []).append((r.pos, r.ch))
    assert {d: [c for _, c in sorted(v)] for d, v in got.items()} == \
        {d: sorted(c, key=_b) for d, c in per_dir.items() if c}
    first = {r.ch: r.first_day for r in text.new_chars_per_day(spark, data_dir).collect()}
    assert set(first) == set().union(*per_dir.values())


def test_record_quarantine(spark, data_dir):
    recs = [r.asDict(recursive=True) for r in read_table(spark, data_dir, "seller_records").collect()]

    def collide(entries):
        names = [e["name"] for e in entries]
        return len(set(names)) < len(names) or any(collide(e.get("entries") or []) for e in entries)

    exp = {}
    for r in recs:
        if B.has_unknown(r["fields"]):
            bad = next(e["value_class"] for e in B.all_entries(r["fields"]) if e["value_class"] not in B.KNOWN)
            exp[r["rec_id"]] = ("unknown_class", bad)
        elif collide(r["fields"]):
            exp[r["rec_id"]] = ("name_collision", None)
    got = {r.rec_id: (r.reason, r.bad_class) for r in records.seqfile_record_quarantine(spark, data_dir).collect()}
    assert got == exp
