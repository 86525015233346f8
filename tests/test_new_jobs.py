"""Jobs over whole tables against plain Python: words, backfills, typed tables, change logs, byte contents."""

import gzip
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from charseq.operators.records import fields_type
from charseq.plans import records, text
from charseq.plans.export_jobs import  exported_rows, run_json_export
from charseq.plans.text import backfill_char_frequency
from charseq.sinks.batches import BatchTable
from charseq.sinks.text import complete_runs, is_complete, publish, publish_rows, read_lines, written_rows
from charseq.sources.files import move_new
from charseq.sources.tables import read_table
from charseq.sources.text_files import lines_or_unreadable, read_text_lines
from tests.brute import char_counts, readable_files


@pytest.fixture(scope="module")
def files(spark, data_dir):
    return readable_files([r.asDict() for r in read_table(spark, data_dir, "text_files").collect()])


def test_word_frequency(spark, data_dir, files):
    want = Counter(w for f in files for line in f["lines"] for w in re.split(r"[ \t\f]+", line) if w)
    assert {r.word: r.n for r in text.word_frequency_job(spark, data_dir).collect()} == want


def test_top_characters_per_directory(spark, data_dir, files):
    lines = defaultdict(list)
    for f in files:
        lines[f["dir"]] += f["lines"]
    want = {(d, c, n) for d, ls in lines.items()
            for c, n in sorted(char_counts(ls).items(), key=lambda x: (-x[1], x[0].encode()))[:20]}
    assert {tuple(r) for r in text.approx_top_chars_per_directory(spark, data_dir).collect()} == want


def test_characters_per_day(spark, data_dir, files):
    days = defaultdict(list)
    for f in files:
        day = re.search(r"dt=(\d{4}-\d{2}-\d{2})", f["dir"])
        days[day and day[1]] += f["lines"]
    counts = {d: char_counts(ls) for d, ls in days.items()}
    got = {(r.day and str(r.day), r.ch): r.n for r in text.char_frequency_per_day(spark, data_dir).collect()}
    assert got == {(d, c): n for d, cs in counts.items() for c, n in cs.items()}
    first = {c: min(d for d, cs in counts.items() if d and c in cs) for cs in counts.values() for c in cs}
    new = {r.ch: (str(r.first_day), r.n_first_day) for r in text.new_chars_per_day(spark, data_dir).collect()}
    assert new == {c: (d, counts[d][c]) for c, d in first.items()}


def test_backfill_leaves_nothing_pending(spark, data_dir, files, tmp_path):
    listing, runs = read_table(spark, data_dir, "text_files"), read_table(spark, data_dir, "job_runs")
    done = {r.input_dir for r in runs.collect()
            if r.job == "char_frequency" and r.state == "SUCCEEDED" and r.has_success_marker}
    want = defaultdict(Counter)
    for f in files:
        if f["dir"] not in done:
            want[f["dir"]] += char_counts(f["lines"])
    base = str(tmp_path / "runs")
    counts, history = backfill_char_frequency(listing, runs, base)
    assert {(r.dir, r.ch): r.n for r in counts.collect()} == {(d, c): n for d, cs in want.items() for c, n in cs.items()}
    new = {r.input_dir: r.output_dir for r in history.collect() if r.output_dir and r.output_dir.startswith(base)}
    assert set(new) == {f["dir"] for f in files} - done
    assert len(complete_runs(spark, base)) == len(new)
    for directory, output in new.items():
        lines = [r.line for r in read_lines(spark, output).orderBy("pos").collect()] if want[directory] else []
        assert lines == [f"{c}\t{n}" for c, n in sorted(want[directory].items(), key=lambda x: x[0].encode())]
    again, _ = backfill_char_frequency(listing, history, base)
    assert again.count() == 0


def exported(spark, data_dir):
    listing = read_table(spark, data_dir, "seq_files").collect()
    dirs = {r.path for r in listing if r.is_dir}
    chosen = {r.file_id: r for r in listing if not r.is_dir and r.dir not in dirs and not r.name.startswith(".")}
    rows = [r for r in read_table(spark, data_dir, "seller_records").collect() if r.file_id in chosen]
    return chosen, rows


def test_seller_table(spark, data_dir):
    chosen, rows = exported(spark, data_dir)
    got = {r.rec_id: r for r in records.seller_table_export_job(spark, data_dir).collect()}
    assert len(got) == len(rows)
    for row in rows:
        entries, r, rejected = {}, got[row.rec_id], 0
        for e in row.fields:
            entries.setdefault(e.name, e)
        for name in ("seller_id", "item_count"):
            e, want = entries.get(name), None
            if e is not None and e.value_class == "Text" and e.text_value is not None:
                if re.fullmatch("-?[0-9]+", e.text_value) and -2 ** 63 <= int(e.text_value) < 2 ** 63:
                    want = int(e.text_value)
                else:
                    rejected += 1
            elif e is not None:
                want = e.long_value if e.value_class == "LongWritable" else e.int_value
            assert r[name] == want
        nick = entries.get("nick")
        assert r.nick == (nick.text_value if nick is not None else None)
        assert r.n_rejected >= rejected
        day = re.search(r"dt=(\d{4}-\d{2}-\d{2})", chosen[row.file_id].dir)
        assert (str(r.day) if r.day else None) == (day and day[1])


def frozen(value):
    """Entries as sets, so that their order doesn't matter, and floats as text."""
    if isinstance(value, list):
        return frozenset(Counter(frozen(v) for v in value).items())
    if isinstance(value, tuple):
        return tuple(frozen(v) for v in value)
    return repr(value) if isinstance(value, float) else bytes(value) if isinstance(value, bytearray) else value


def test_seller_changes(spark, data_dir):
    chosen, rows = exported(spark, data_dir)
    by_key, want = defaultdict(list), set()
    for r in rows:
        by_key[r.key].append(r)
    for key, group in by_key.items():
        group.sort(key=lambda r: (chosen[r.file_id].modified, r.pos, r.rec_id))
        for before, after in zip(group, group[1:]):
            old, new = ({(e.name, e.name_class): frozen(tuple(e)) for e in r.fields} for r in (before, after))
            for field in old.keys() | new.keys():
                if old.get(field) != new.get(field):
                    change = "added" if field not in old else "removed" if field not in new else "changed"
                    want.add((key, after.rec_id, before.rec_id, *field, change))
    assert {tuple(r) for r in records.seller_change_log_job(spark, data_dir).collect()} == want


def entry(name, cls, **slots):
    return {"name": name, "name_class": "Text", "value_class": cls, **slots}


def test_byte_contents_of_every_compression(spark, data_dir):
    got = records.seqfile_bytes_dump_job(spark, data_dir).collect()
    contents = read_table(spark, data_dir, "seq_contents").collect()
    assert {r.content_id for r in got} <= {r.content_id for r in contents}
    per_file = Counter(r.content_id for r in got)
    assert all(sorted(r.pos for r in got if r.content_id == i) == list(range(n)) for i, n in per_file.items())
    assert sum(r.line is None for r in got) < 0.02 * len(got)
    exported_json = records.seqfile_bytes_to_json_job(spark, data_dir).collect()
    keys = [r.key.encode() for r in sorted(exported_json, key=lambda r: r.line_no)]
    assert keys == sorted(keys) and all(isinstance(json.loads(r.json), dict) for r in exported_json)


def test_written_lines_are_what_is_read(spark, data_dir, tmp_path):
    df = spark.range(5000).selectExpr("cast(id as string) AS line").repartition(7).orderBy("line")
    path = publish(df, str(tmp_path / "out"))
    rows = read_lines(spark, path).collect()
    assert [r.line for r in sorted(rows, key=lambda r: r.pos)] == sorted(map(str, range(5000)))
    with pytest.raises(FileExistsError):
        publish(df, path)
    # A second writer that finished meanwhile: the rename itself refuses.
    (tmp_path / "late").mkdir()
    with pytest.raises(FileExistsError):
        move_new(spark, str(tmp_path / "late"), path)
    assert is_complete(spark, path)


def test_json_lines_read_back(spark, data_dir):
    want = {r.rec_id: r.json for r in records.records_to_json(spark, data_dir).collect() if r.json is not None}
    got = {r.rec_id: r.line for r in records.sink_json_lines(spark, data_dir).collect()}
    assert got.keys() == want.keys() and all(json.loads(got[i]) == json.loads(want[i]) for i in want)


def test_a_changed_output_line_is_seen(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, line string")
    path = publish(rows.coalesce(1).orderBy("id"), str(tmp_path / "out"))
    (part,) = (tmp_path / "out").glob("part-*")
    (tmp_path / "out" / f".{part.name}.crc").unlink()
    part.write_text("a\nchanged\n")
    assert [r.line for r in written_rows(rows.select("id"), ["id"], path).orderBy("id").collect()] == ["a", "changed"]
    part.write_text("a\n")
    with pytest.raises(Exception, match="one line for each row"):
        written_rows(rows.select("id"), ["id"], path).collect()


def test_rows_keep_their_order_and_are_computed_once(spark, tmp_path):
    runs = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def slow(i):
        runs.add(1)
        return f"line {i}"

    rows = spark.range(1000, numPartitions=7).orderBy(F.desc("id")).select("id", slow("id").alias("text"))
    got = publish_rows(rows, str(tmp_path / "out"), "text").orderBy("pos").collect()
    assert [(r.id, r.pos, r.line) for r in got] == [(999 - i, i + 1, f"line {999 - i}") for i in range(1000)]
    assert runs.value == 1000
    with pytest.raises(FileExistsError):
        publish_rows(rows, str(tmp_path / "out"), "text")


def test_sorted_exports_compute_each_record_once(spark, tmp_path):
    runs = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def slow(key):
        runs.add(1)
        return key

    good = [(i, f"k{i % 7}", [{"name": "n", "value_class": "LongWritable", "long_value": i}]) for i in range(100)]
    good += [good[5], (100, None, []), (101, "", [])]  # a record that comes twice, and one without a key
    other = [(102, "k1", [{"name": "n", "value_class": "org.example.Money"}]), (103, "k1", None)]
    schema = T.StructType([T.StructField("rec_id", T.LongType()), T.StructField("key", T.StringType()), T.StructField("fields", fields_type(1))])
    table = spark.createDataFrame(good + other, schema).withColumn("key", slow("key"))
    out = run_json_export(table, str(tmp_path / "out"), quarantine=str(tmp_path / "unknown"))
    assert runs.value == len(good) + 1  # and the one of unknown class
    rows = exported_rows(table, out)
    assert runs.value == 2 * len(good) + 1
    want = sorted(good, key=lambda r: (r[1] is not None, r[1] or "", r[0]))
    assert [(r.pos, r.rec_id, r.key, json.loads(r.json)) for r in rows.orderBy("pos").collect()] == \
        [(i, r[0], r[1], {e["name"]: e["long_value"] for e in r[2]}) for i, r in enumerate(want, 1)]
    assert [r.value for r in spark.read.text(str(tmp_path / "unknown")).collect()] == ["102\tk1"]


def test_one_pass_finds_lines_and_unreadable_files(spark):
    files = [("/d/a.txt", b"ab\ncd"), ("/d/b.gz", b"no gzip data"), ("/d/c.gz", gzip.compress(b"ef")), ("/d/e.txt", b"")]
    listing = spark.createDataFrame([(p, "/d", p[3:], False, bytearray(c)) for p, c in files],
                                    "path string, dir string, name string, is_dir boolean, content binary")
    lines = lines_or_unreadable(listing)
    assert lines._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(map(tuple, lines.collect()), key=str) == [("/d/b.gz", " "), (None, "ab"), (None, "cd"), (None, "ef")]


def test_dump_with_source(spark, data_dir):
    paths = {r.file_id: r.path for r in read_table(spark, data_dir, "seq_files").collect()}
    places = Counter((r.path, r.pos) for r in records.seqfile_dump_with_source(spark, data_dir).collect())
    known = Counter((paths.get(r.file_id), r.pos) for t in ("seller_records", "seq_pairs")
                    for r in read_table(spark, data_dir, t).select("file_id", "pos").collect())
    assert places and all(n <= known[k] for k, n in places.items())


def test_unfinished_attempts_are_not_read(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "log"), "k string, v int")

    @F.udf("int")
    def stop(v):
        raise RuntimeError("stopped by the test")

    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(Exception, match="stopped by the test"):
        table.append(rows.withColumn("v", stop("v")), 0)
    assert table.read().count() == 0
    assert table.append(rows, 0)
    assert [tuple(r) for r in table.read().collect()] == [("a", 1, 0)]


def test_file_names_with_pattern_characters(spark, tmp_path):
    (tmp_path / "a[1]*.txt").write_bytes(b"\xef\xbb\xbfone\ntwo")
    (tmp_path / "b{x}.txt").write_text("three")
    lines, bad = read_text_lines(spark, str(tmp_path))
    assert sorted(r.line for r in lines.collect()) == ["one", "three", "two"] and bad.count() == 0


def test_times_beyond_all_timestamps_are_rejected(spark, data_root):
    fields = read_table(spark, f"{data_root}/sf0.001", "seller_records").schema["fields"]
    entry = dict.fromkeys(fields.dataType.elementType.fieldNames()) | {"name": "last_login", "name_class": "Text", "value_class": "LongWritable"}
    rows = [(i, [entry | {"long_value": v}]) for i, v in enumerate([0, 2 ** 63 - 1, -2 ** 63, 10 ** 16])]
    table = spark.createDataFrame(rows, T.StructType([T.StructField("rec_id", T.LongType()), fields]))
    got = records.typed_sellers(table).orderBy("rec_id").select("last_login", "rejected").collect()
    assert [r.last_login is None for r in got] == [False, True, True, True]
    assert [r.rejected for r in got] == [[], *[["last_login"]] * 3]


def test_word_totals_per_directory(spark, data_dir, files):
    dirs = defaultdict(Counter)
    for f in files:
        dirs[f["dir"]].update(w for line in f["lines"] for w in re.split(r"[ \t\f]+", line) if w)
    want = {}
    for d in sorted(dirs, key=str.encode):
        for w, n in dirs[d].items():
            total, batches, _ = want.get(w, (0, 0, None))
            want[w] = total + n, batches + 1, d
    got = {r.word: (r.n, r.n_batches, r.last_dir) for r in text.word_frequency_upsert(spark, data_dir).collect()}
    assert got == want


def test_merged_directories_are_skipped(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "totals"), "ch string, n long", "string")
    counts = spark.createDataFrame([("/a", "x", 2), ("/b", "x", 3), ("/b", "y", 1)], "dir string, ch string, n long")
    for _ in range(2):
        assert {tuple(r) for r in text.merge_counts(counts, "ch", table).collect()} == {("x", 5, 2, "/b"), ("y", 1, 1, "/b")}


def test_a_batch_reads_the_counts_of_its_directory_only(spark, tmp_path):
    plans = []

    class Watched(BatchTable):
        def append(self, rows, batch):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return super().append(rows, batch)

    counts = spark.createDataFrame([("/a", "x", 2), ("/b", "x", 3)], "dir string, ch string, n long")
    text.merge_counts(counts, "ch", Watched(spark, str(tmp_path / "totals"), "ch string, n long", "string"))
    assert len(plans) == 2 and all(re.search(r"PartitionFilters: \[[^]]*_dir_hash", p) for p in plans)


def test_totals_of_oddly_named_directories(spark, tmp_path):
    dirs = ["", "07", "7", "a b=%", "ä" * 300, None]  # counts without a directory belong to no batch
    counts = spark.createDataFrame([(d, k, 1) for d in dirs for k in ("x", None)], "dir string, ch string, n long")
    table = BatchTable(spark, str(tmp_path / "totals"), "ch string, n long", "string")
    assert {tuple(r) for r in text.merge_counts(counts, "ch", table).collect()} == {(k, 5, 5, "ä" * 300) for k in ("x", None)}
    assert text.merge_counts(counts.limit(0), "ch", BatchTable(spark, str(tmp_path / "none"), "ch string, n long", "string")).count() == 0


def test_word_index(spark, data_dir, files):
    want = defaultdict(list)
    for f in files:
        for i, line in enumerate(f["lines"]):
            for w in re.split(r"[ \t\f]+", line):
                if w:
                    want[w, f["file_id"]].append(i + 1)
    got = {(r.word, r.file_id): (r.n, r.line_numbers) for r in text.word_index_job(spark, data_dir).collect()}
    assert got == {k: (len(v), sorted(set(v))) for k, v in want.items()}


def test_looking_up_a_word_reads_one_folder(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1, "to be or not"), (1, 2, ""), (1, 3, "to\tbe to"), (2, 1, "be")], "file_id long, line_no long, line string")
    text.write_word_index(text.word_index(lines), str(tmp_path / "index"))
    found = text.look_up_word(spark, str(tmp_path / "index"), "to")
    assert [tuple(r) for r in found.collect()] == [("to", 1, 3, [1, 3])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket", plan) and re.search(r"PushedFilters: \[[^]]*word", plan)


@pytest.fixture(scope="module")
def exports(spark, data_dir):
    """Records with their file, of files that exports read."""
    listed = read_table(spark, data_dir, "seq_files").collect()
    subdirs = {f.path for f in listed if f.is_dir}
    readable = {f.file_id: f for f in listed if not f.is_dir and f.dir not in subdirs and not f.name.startswith(".")}
    rows = read_table(spark, data_dir, "seller_records").select("rec_id", "file_id", "pos", "key").collect()
    return [(r, readable[r.file_id]) for r in rows if r.file_id in readable]


def test_sellers_as_of_each_row(spark, data_dir, exports):
    by_key = defaultdict(list)
    for r, f in exports:
        by_key[r.key].append((f.modified, r.pos, r.rec_id))
    want = {}
    for r in read_table(spark, data_dir, "key_values").collect():
        at, _, rec = max((x for x in by_key[r.key] if x[0] <= r.emitted_at), default=(None, None, None))
        want[r.kv_id] = r.key, r.sort_value, r.value, r.emitted_at, rec, at
    got = records.seller_asof_join_job(spark, data_dir).collect()
    assert len(got) == len(want) and {r.kv_id: tuple(r)[1:] for r in got} == want
    assert any(w[4] for w in want.values())


def test_seller_presence(spark, data_dir, exports):
    present = defaultdict(set)
    for r, f in exports:
        if day := re.search(r"dt=(\d{4}-\d{2}-\d{2})", f.dir):
            present[r.key].add(day[1])
    days = sorted(set().union(*present.values()))
    want = set()
    for key, on in present.items():
        for i, day in enumerate(days):
            if day in on and (i == 0 or days[i - 1] not in on):
                n = next((n for n, d in enumerate(days[i:]) if d not in on), len(days) - i)
                want.add((key, day, days[i + n - 1], n, days[i + n] if i + n < len(days) else None))
    got = records.seller_presence_job(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {(r.key, str(r.first_day), str(r.last_day), r.n_days, r.missing_from and str(r.missing_from)) for r in got} == want
