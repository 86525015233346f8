"""Text sinks: no quoting, last-tab parsing, run directories that never overwrite, publishing."""

import pytest

from charseq.sinks.text import (complete_runs, publish, read_key_value_text, read_runs, write_json_lines,
                                write_key_value_text, write_run_directory, key_value_line)


def test_key_value_text_round_trip(spark, tmp_path):
    rows = [("\t", 1), ("a b ", 2), ("", 3), ('q"uote,', 4)]
    df = spark.createDataFrame(rows, "key string, n long").coalesce(1)
    path = write_key_value_text(df, str(tmp_path / "kv"), "key", "n")
    lines = sorted(p.read_text() for p in (tmp_path / "kv").glob("part-*"))
    assert "".join(lines).splitlines() == ["\t\t1", "a b \t2", "\t3", 'q"uote,\t4']
    back = {(r.key, r.value) for r in read_key_value_text(spark, path).collect()}
    assert back == {(k, str(n)) for k, n in rows}


def test_empty_value_keeps_the_tab(spark, tmp_path):
    df = spark.createDataFrame([("a",)], "ch string")
    path = write_key_value_text(df, str(tmp_path / "alpha"), "ch")
    assert [r.value for r in spark.read.text(path).collect()] == ["a\t"]


def test_run_directories_never_overwrite(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], "key string, n long")
    base = str(tmp_path / "runs")
    write_run_directory(df, base, key_value_line("key", "n"), run_id=1)
    write_run_directory(df, base, key_value_line("key", "n"), run_id=2)
    with pytest.raises(Exception):
        write_run_directory(df, base, key_value_line("key", "n"), run_id=1)
    assert [rid for rid, _ in complete_runs(spark, base)] == [1, 2]
    assert sorted((r.run_id, r.line) for r in read_runs(spark, base).collect()) == [(1, "a\t1"), (2, "a\t1")]


def test_json_lines_fail_on_existing_path(spark, tmp_path):
    df = spark.createDataFrame([('{"a":1}',)], "json string")
    path = write_json_lines(df, str(tmp_path / "j"))
    with pytest.raises(Exception):
        write_json_lines(df, path)


def test_publish_is_all_or_nothing(spark, tmp_path):
    df = spark.createDataFrame([("x",), ("y",)], "line string")
    out = str(tmp_path / "pub")
    publish(df, out, "line")
    assert (tmp_path / "pub" / "_SUCCESS").exists()
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["x", "y"]
    with pytest.raises(FileExistsError):
        publish(df, out, "line")
