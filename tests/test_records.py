import json
from collections import Counter

import pytest

from charseq.plans import records as Q
from charseq.sources.tables import read_table
from tests import brute_records as B


@pytest.fixture(scope="module")
def recs(spark, data_dir):
    return [r.asDict(recursive=True) for r in read_table(spark, data_dir, "seller_records").collect()]


@pytest.fixture(scope="module")
def files(spark, data_dir):
    return [r.asDict() for r in read_table(spark, data_dir, "seq_files").collect()]


def test_records_to_json(spark, data_dir, recs):
    got = {r.rec_id: r.json for r in Q.records_to_json(spark, data_dir).collect()}
    assert len(got) == len(recs)
    for r in recs:
        js = got[r["rec_id"]]
        if B.has_unknown(r["fields"]):
            assert js is None
            continue
        obj = json.loads(js)
        cands = B.json_candidates(r["fields"])
        assert set(obj) == set(cands)
        for k, v in obj.items():
            assert v in cands[k], (r["rec_id"], k, v, cands[k])


def test_format_records(spark, data_dir, recs):
    got = {r.rec_id: r.line for r in Q.format_records(spark, data_dir).collect()}
    assert got == {r["rec_id"]: B.dump_line(r["key"], r["fields"]) for r in recs}


def test_flatten_nested_maps(spark, data_dir, recs):
    got = Counter((r.rec_id, r.name, r.value) for r in Q.flatten_nested_maps(spark, data_dir).collect())
    exp = Counter((r["rec_id"], e["name"], B.text(e, "dump")) for r in recs for e in r["fields"])
    assert got == exp


def test_select_fields(spark, data_dir, recs):
    got = {r.rec_id: r for r in Q.select_fields(spark, data_dir).collect()}
    for r in recs:
        row = got[r["rec_id"]]
        for i, name in enumerate(Q.SELECT_NAMES, 1):
            assert row[f"f{i}"] in B.field_values(r["fields"], name)


def test_scan_seqfile_records(spark, data_dir, recs):
    got = Counter(tuple(r) for r in Q.scan_seqfile_records(spark, data_dir).collect())
    exp = Counter()
    for r in recs:
        for i, e in enumerate(r["fields"], 1):
            is_long = e["value_class"] == "LongWritable"
            exp[(r["rec_id"], i, r["key"], e["name"], is_long, e["long_value"] if is_long else None,
                 None if is_long else B.text(e, "java"), e["value_class"] not in B.KNOWN)] += 1
    assert got == exp


def test_leaf_paths_and_depth(spark, data_dir, recs):
    got = Counter(tuple(r) for r in Q.nested_fields_to_paths(spark, data_dir).collect())
    exp = Counter((r["rec_id"], *p) for r in recs for p in B.leaf_paths(r["fields"]))
    assert got == exp
    depths = {r.depth: r.n for r in Q.nested_map_depth_census(spark, data_dir).collect()}
    assert depths == dict(Counter(B.depth(r["fields"]) for r in recs))


def _dump_files(files):
    subdirs = {f["path"] for f in files if f["is_dir"]}
    return {f["file_id"]: f for f in files if not f["is_dir"] and f["dir"] not in subdirs
            and not f["path"].endswith("_SUCCESS") and not f["name"].startswith(".")}


def test_seqfile_dump_job(spark, data_dir, recs, files):
    chosen = _dump_files(files)
    got = Counter((r.rec_ref, r.line) for r in Q.seqfile_dump_job(spark, data_dir).collect())
    exp = Counter((f"r{r['rec_id']}", B.dump_line(r["key"], r["fields"])) for r in recs
                  if r["file_id"] in chosen and not B.has_unknown(r["fields"]))
    pairs = read_table(spark, data_dir, "seq_pairs").collect()
    for p in pairs:
        if p.file_id in chosen:
            key = next((str(v) for v in (p.key_long, p.key_int, p.key_text) if v is not None), "(null)")
            if p.value_long is not None:
                val = str(p.value_long)
            elif p.value_text is not None:
                val = p.value_text
            elif p.value_bytes is not None:
                val = " ".join(f"{b:02x}" for b in p.value_bytes)
            else:
                val = "(null)"
            exp[(f"p{p.pair_id}", f"{key}\t{val}")] += 1
    assert got == exp


def test_shifted_dump(spark, data_dir, recs, files):
    chosen = _dump_files(files)
    got = {r.rec_id: r.line for r in Q.seqfile_dump_shifted_job(spark, data_dir).collect()}
    for r in recs:
        if r["file_id"] not in chosen:
            assert r["rec_id"] not in got
            continue
        body = ""
        for name in Q.SHIFTED_NAMES:
            vals = B.field_values(r["fields"], name)
            assert len(vals) == 1, "test data has one value per asked name"
            v = vals.pop()
            body = v if body == "" else body + "\t" + v
        assert got[r["rec_id"]] == r["key"] + "\t" + body


def test_duplicates(spark, data_dir, recs):
    groups = {}
    for r in recs:
        canon = repr(sorted(repr(sorted((k, v if not isinstance(v, list) else repr(v)) for k, v in e.items()))
                            for e in r["fields"]))
        groups.setdefault((r["key"], canon), []).append(r["rec_id"])
    exp = {min(g): sorted(g) for g in groups.values() if len(g) > 1}
    got = {r.first_rec_id: r.rec_ids for r in Q.duplicate_records(spark, data_dir).collect()}
    assert got == exp


def test_seller_snapshot_upsert(spark, data_dir, recs, files):
    subdirs = {f["path"] for f in files if f["is_dir"]}
    direct = {f["file_id"]: f for f in files if not f["is_dir"] and f["dir"] not in subdirs}
    by_dir = {}
    for r in recs:
        f = direct.get(r["file_id"])
        if f is not None:
            by_dir.setdefault(f["dir"], []).append((f["modified"], r["pos"], r["rec_id"], r["key"]))
    latest = {}
    for f in direct.values():
        latest[f["dir"]] = max(latest.get(f["dir"], f["modified"]), f["modified"])
    snap, versions = {}, {}
    for d in sorted(by_dir, key=lambda d: (latest[d], d)):
        newest = {}
        for m, pos, rid, key in by_dir[d]:
            newest[key] = max(newest.get(key, (m, pos, rid)), (m, pos, rid))
        for key, (_, _, rid) in newest.items():
            snap[key] = (rid, d)
            versions[key] = versions.get(key, 0) + 1
    got = {r.key: (r.rec_id, r.dir, r.n_versions) for r in Q.seller_snapshot_upsert(spark, data_dir).collect()}
    assert got == {k: (*v, versions[k]) for k, v in snap.items()}


def test_projected_dump(spark, data_dir, recs, files):
    chosen = _dump_files(files)
    got = {r.rec_ref: r.line for r in Q.seqfile_dump_projected_job(spark, data_dir).collect()
           if r.rec_ref.startswith("r")}
    exp = {}
    for r in recs:
        if r["file_id"] in chosen:
            values = []
            for name in Q.PROJECTED_NAMES:
                vals = B.field_values(r["fields"], name)
                assert len(vals) == 1, "test data has one value per asked name"
                values.append(vals.pop())
            exp[f"r{r['rec_id']}"] = r["key"] + "\t" + "\t".join(values)
    assert got == exp
