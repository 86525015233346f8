"""Text rules on small made-up files: terminators, BOM, invalid bytes, markers, gzip.

The invalid UTF-8 bytes and the truncated gzip streams below are corrupted on purpose for
these tests.
"""

import gzip

import pytest

from charseq.functions.chars import UTF16
from charseq.operators.chars import char_frequency, distinct_chars
from charseq.sources.text_files import list_text_files, text_lines, unreadable_files

SCHEMA = "file_id long, path string, dir string, name string, is_dir boolean, content binary"


def listing(spark, files):
    rows = []
    for i, (name, data) in enumerate(files.items()):
        d, _, n = ("/in/" + name).rpartition("/")
        rows.append((i, "/in/" + name, d, n, data is None, data))
    return spark.createDataFrame(rows, SCHEMA)


def counts(spark, files, unit="codepoint"):
    lines = text_lines(listing(spark, files), keep=[])
    return {r.ch: r.n for r in char_frequency(lines, unit=unit).collect()}


@pytest.mark.parametrize("content,expected", [
    (b"", {}),
    (b"\n\n", {}),
    (b"ab\r\nb\rc\n", {"a": 1, "b": 2, "c": 1}),
    (b"\xef\xbb\xbfab", {"a": 1, "b": 1}),
    (b"g\xffh", {"g": 1, "h": 1, "�": 1}),
    (b"a\ta", {"\t": 1, "a": 2}),
    ("éaZ ".encode(), {" ": 1, "Z": 1, "a": 1, "é": 1}),
    ("a😀?".encode(), {"?": 1, "a": 1, "😀": 1}),
    (b"123 456 789 987", {" ": 3, "1": 1, "2": 1, "3": 1, "4": 1, "5": 1, "6": 1, "7": 2, "8": 2, "9": 2}),
])
def test_char_counts(spark, content, expected):
    assert counts(spark, {"f.txt": content}) == expected


def test_utf16_rule(spark):
    assert counts(spark, {"f.txt": "a😀?".encode()}, UTF16) == {"?": 3, "a": 1}


def test_lines_keep_blank_lines(spark):
    rows = text_lines(listing(spark, {"f.txt": b"x\n\ny\r\n"}), keep=[]).collect()
    assert sorted((r.line_no, r.line) for r in rows) == [(1, "x"), (2, ""), (3, "y")]


def test_file_selection_and_gzip(spark):
    files = {"a.txt": b"ab", "b.txt.gz": gzip.compress(b"cd"), "_SUCCESS": b"zz", ".hidden": b"yy",
             "empty.txt": b"", "sub": None, "sub/deep.txt": b"ww", "bad.gz": gzip.compress(b"qq")[:-6]}
    assert counts(spark, files) == {"a": 1, "b": 1, "c": 1, "d": 1}
    bad = [r.path for r in unreadable_files(listing(spark, files)).collect()]
    assert bad == ["/in/bad.gz"]


def test_alphabet_is_byte_ordered(spark):
    lines = text_lines(listing(spark, {"f.txt": "éaZ B".encode()}), keep=[])
    assert [r.ch for r in distinct_chars(lines).orderBy("ch").collect()] == [" ", "B", "Z", "a", "é"]


def test_real_directory(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"ab\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"b\r\n"))
    (tmp_path / "_SUCCESS").write_bytes(b"")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "c.txt").write_bytes(b"zzz")
    files = list_text_files(spark, str(tmp_path))
    lines = text_lines(files, keep=[])
    assert {r.ch: r.n for r in char_frequency(lines).collect()} == {"a": 1, "b": 2}


def test_directory_jobs_match_listing_jobs(spark, tmp_path):
    from charseq.plans.char_jobs import (char_frequency_of_directories, read_frequencies,
                                         run_char_frequency_job)
    src = tmp_path / "in"
    src.mkdir()
    files = {"a.txt": "﻿ab\r\ncé\rd\n\n".encode(), "b.txt.gz": gzip.compress("😀 x\n".encode()),
             "c.txt": b"g\xffh", "d.gz": gzip.compress(b"lost")[:-6], "_SUCCESS": b"", "e.txt": b""}
    for name, data in files.items():
        (src / name).write_bytes(data)
    (src / "sub").mkdir()
    (src / "sub" / "f.txt").write_bytes(b"zz")
    out = char_frequency_of_directories(spark, str(src), str(tmp_path / "runs"), run_id=1)
    got = {r.ch: r.n for r in read_frequencies(spark, out).collect()}
    exp_listing = listing(spark, {**files, "sub": None, "sub/f.txt": b"zz"})
    ref = run_char_frequency_job(exp_listing, str(tmp_path / "runs2"), run_id=1)
    assert got == {r.ch: r.n for r in read_frequencies(spark, ref).collect()}
    assert got["�"] == 1 and "z" not in got and "l" not in got
    bad = spark.read.text(str(tmp_path / "runs" / "_quarantine" / "1")).collect()
    assert [r.value.rsplit("/", 1)[1] for r in bad] == ["d.gz"]


def test_command_line(spark, tmp_path):
    from charseq.__main__ import main
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_bytes("ab😀\n".encode())
    out = main(["char-frequency", str(src), str(tmp_path / "runs"), "--utf16"])
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["?\t2", "a\t1", "b\t1"]


@pytest.mark.parametrize("content,expected", [
    (b"123456789987", b"".join(f"{d}\t\n".encode() for d in range(1, 10))),
    (b"123 456 789 987", b" \t\n" + b"".join(f"{d}\t\n".encode() for d in range(1, 10))),
])
def test_alphabet_output_bytes(spark, tmp_path, content, expected):
    from charseq.plans.char_jobs import run_distinct_chars_job
    out = run_distinct_chars_job(listing(spark, {"test.txt": content}), str(tmp_path / "runs"), run_id=7)
    parts = sorted((tmp_path / "runs" / "7").glob("part-*"))
    assert b"".join(p.read_bytes() for p in parts) == expected
    assert (tmp_path / "runs" / "7" / "_SUCCESS").exists() and out.endswith("/7")


def test_frequency_output_bytes(spark, tmp_path):
    from charseq.plans.char_jobs import run_char_frequency_job
    run_char_frequency_job(listing(spark, {"t.txt": b"11 22 33 44 11 22 33 11 22 11"}), str(tmp_path / "r"), run_id=1)
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "r" / "1").glob("part-*")))
    assert data == b" \t9\n1\t8\n2\t6\n3\t4\n4\t2\n"


def test_streaming_directory(spark, tmp_path):
    from charseq.streaming.jobs import char_frequency_stream, text_file_stream
    src = tmp_path / "landing"
    src.mkdir()
    (src / "a.txt").write_bytes(b"ab\n")
    (src / "b.txt.gz").write_bytes(gzip.compress(b"bc"))
    (src / "_SUCCESS").write_bytes(b"")
    no_subdirs = spark.createDataFrame([], "path string")
    work = str(tmp_path / "work")
    first = {r.ch: r.n for r in char_frequency_stream(spark, text_file_stream(spark, str(src)), no_subdirs, work)
             .collect()}
    assert first == {"a": 1, "b": 2, "c": 1}
    (src / "c.txt").write_bytes(b"cc")
    again = {r.ch: r.n for r in char_frequency_stream(spark, text_file_stream(spark, str(src)), no_subdirs, work)
             .collect()}
    assert again == {"a": 1, "b": 2, "c": 3}
