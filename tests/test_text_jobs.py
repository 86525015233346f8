from collections import Counter

import pytest

from charseq.plans import text
from charseq.sources.tables import read_table
from tests.brute import char_counts, readable_files


@pytest.fixture(scope="module")
def listing(spark, data_dir):
    rows = read_table(spark, data_dir, "text_files").collect()
    return readable_files([r.asDict() for r in rows])


def test_scan_text_lines(spark, data_dir, listing):
    got = Counter((r.file_id, r.line_no, r.line) for r in text.scan_text_lines(spark, data_dir).collect())
    exp = Counter((f["file_id"], i + 1, ln) for f in listing for i, ln in enumerate(f["lines"]))
    assert got == exp


def test_lines_with_source(spark, data_dir, listing):
    got = Counter((r.source_file, r.line_no, r.line)
                  for r in text.scan_text_lines_with_source(spark, data_dir).collect())
    exp = Counter((f["path"], i + 1, ln) for f in listing for i, ln in enumerate(f["lines"]))
    assert got == exp


@pytest.mark.parametrize("utf16", [False, True])
def test_char_frequency_job(spark, data_dir, listing, utf16):
    job = text.char_frequency_utf16_job if utf16 else text.char_frequency_job
    rows = job(spark, data_dir).collect()
    exp = char_counts([ln for f in listing for ln in f["lines"]], utf16)
    assert {r.ch: r.n for r in rows} == dict(exp)
    order = sorted(exp, key=lambda c: c.encode("utf-8"))
    assert sorted((r.pos, r.ch) for r in rows) == list(enumerate(order, 1))
    assert all(r.line == f"{r.ch}\t{r.n}" for r in rows)


@pytest.mark.parametrize("utf16", [False, True])
def test_distinct_chars_job(spark, data_dir, listing, utf16):
    job = text.distinct_chars_utf16_job if utf16 else text.distinct_chars_job
    rows = job(spark, data_dir).collect()
    exp = sorted(char_counts([ln for f in listing for ln in f["lines"]], utf16), key=lambda c: c.encode())
    assert sorted((r.pos, r.ch) for r in rows) == list(enumerate(exp, 1))
    assert all(r.line == r.ch + "\t" for r in rows)
    if utf16:
        assert all(len(r.ch) == 1 and not (0xD800 <= ord(r.ch) <= 0xDFFF) for r in rows)


def test_per_file_and_day(spark, data_dir, listing):
    per_file = Counter({(r.path, r.ch): r.n for r in text.char_frequency_per_file(spark, data_dir).collect()})
    exp = Counter()
    for f in listing:
        for ch, n in char_counts(f["lines"]).items():
            exp[(f["path"], ch)] += n
    assert per_file == exp
    per_day = text.char_frequency_per_day(spark, data_dir).collect()
    total = Counter()
    for r in per_day:
        total[r.ch] += r.n
    assert total == char_counts([ln for f in listing for ln in f["lines"]])


def test_line_counts(spark, data_dir, listing):
    got = {r.path: (r.n_lines, r.n_blank, r.n_chars) for r in text.text_line_count_per_file(spark, data_dir).collect()}
    exp = {f["path"]: (len(f["lines"]), sum(1 for x in f["lines"] if x == ""), sum(len(x) for x in f["lines"]))
           for f in listing}
    assert got == exp


def test_upsert_totals_equal_frequency(spark, data_dir, listing):
    rows = text.char_frequency_upsert(spark, data_dir).collect()
    assert {r.ch: r.n for r in rows} == dict(char_counts([ln for f in listing for ln in f["lines"]]))
    dirs = {}
    for f in listing:
        for ch in set("".join(f["lines"])):
            dirs.setdefault(ch, set()).add(f["dir"])
    assert {r.ch: (r.n_batches, r.last_dir) for r in rows} == {
        ch: (len(d), max(d, key=lambda s: s.encode())) for ch, d in dirs.items()}


def test_alphabet_merge_first_runs(spark, data_dir, listing):
    runs = [r for r in read_table(spark, data_dir, "job_runs").collect()
            if r.job == "distinct_chars" and r.state == "SUCCEEDED"]
    all_dirs = {r.dir for r in read_table(spark, data_dir, "text_files").collect()}
    chars_of = {}
    for f in listing:
        chars_of.setdefault(f["dir"], set()).update("".join(f["lines"]))
    exp = {}
    for r in sorted(runs, key=lambda r: r.run_id):
        if r.input_dir not in all_dirs:
            continue
        for ch in chars_of.get(r.input_dir, ()):
            exp.setdefault(ch, (r.run_id, r.input_dir))
    got = {r.ch: (r.first_run_id, r.first_dir) for r in text.alphabet_merge(spark, data_dir).collect()}
    assert got == exp


def test_duplicate_text_files(spark, data_dir, listing):
    import hashlib
    groups = {}
    for f in listing:
        groups.setdefault(hashlib.sha256(f["text"].encode("utf-8")).hexdigest(), []).append(f["path"])
    got = {r.text_sha256: (r.n_files, r.paths) for r in text.duplicate_text_files(spark, data_dir).collect()}
    assert got == {h: (len(p), sorted(p)) for h, p in groups.items() if len(p) > 1}


def test_text_file_quarantine(spark, data_dir):
    import re

    from tests.brute import file_bytes
    rows = [r.asDict() for r in read_table(spark, data_dir, "text_files").collect()]
    subdirs = {r["path"] for r in rows if r["is_dir"]}
    exp = {}
    for r in rows:
        if r["is_dir"]:
            continue
        data = file_bytes(r["name"], r["content"])
        if r["name"].startswith("_"):
            status = "skipped_marker"
        elif r["name"].startswith("."):
            status = "skipped_hidden"
        elif r["dir"] in subdirs:
            status = "skipped_subdir"
        elif not r["content"]:
            status = "empty"
        elif data is None:
            status = "unreadable"
        else:
            status = "ok"
        bad = 0
        if status == "ok":
            body = re.sub(rb"(\r\n|\r|\n)\Z", b"", data)
            for line in re.split(rb"\r\n|\r|\n", body):
                try:
                    line.decode("utf-8")
                except UnicodeDecodeError:
                    bad += 1
        exp[r["file_id"]] = (r["path"], status, bad, bool(data and data.startswith(b"\xef\xbb\xbf")))
    got = {r.file_id: (r.path, r.status, r.bad_lines, r.has_bom)
           for r in text.text_file_quarantine(spark, data_dir).collect()}
    assert got == exp
