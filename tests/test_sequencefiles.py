"""Real SequenceFiles: write map records, then read, dump and export them from the directory."""

import json

import pytest
from pyspark.sql import functions as F
from charseq.operators import records as R
from charseq.plans.export_jobs import dump_directory, dump_lines, export_directory_json, json_records
from charseq.sinks.sequencefile import write_map_records
from charseq.sources.sequencefile import read_header, read_map_records, read_pair_records
from charseq.sources.tables import read_table


@pytest.fixture(scope="module")
def sample(spark, data_root):
    recs = read_table(spark, f"{data_root}/sf0.01", "seller_records")
    elem = R.element_type(recs)
    return recs.where(~R.has_unknown_class(F.col("fields"), elem)).where(F.col("rec_id") % 7 == 0) \
        .withColumn("_f", F.lit(0)).withColumn("pos", F.row_number().over(
            __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("rec_id")) - 1)


@pytest.mark.parametrize("compression,codec", [("NONE", None), ("BLOCK", "DefaultCodec"), ("BLOCK", "GzipCodec")])
def test_write_read_dump(spark, sample, tmp_path, compression, codec):
    out = str(tmp_path / "export")
    write_map_records(sample, out, "_f", 1, compression, codec)
    (tmp_path / "export" / "old_SUCCESS").write_bytes(b"")
    path = f"{out}/part-r-00000"
    assert read_header(spark, path)[:3] == ("Text", "MapWritable", compression)
    back = read_map_records(spark, [(0, path)], sample.schema["fields"].dataType)
    elem = R.element_type(sample)
    orig = {r.pos: (r.key, r.c) for r in sample.select("pos", "key", R.canonical_entries(F.col("fields"), elem)
                                                       .alias("c")).collect()}
    got = {r.pos: (r.key, r.c) for r in back.select("pos", "key", R.canonical_entries(F.col("fields"), elem)
                                                    .alias("c")).collect()}
    assert got == orig
    dumped = str(tmp_path / "dump")
    dump_directory(spark, out, dumped, ordered=True)
    lines = [r.value for r in spark.read.text(dumped).collect()]
    files = spark.createDataFrame([(0, "p")], "file_id long, path string")
    pairs = spark.createDataFrame([], "pair_id long, file_id long, pos long, key_long long, key_int int, "
                                      "key_text string, value_long long, value_text string, value_bytes binary")
    exp = [r.line for r in dump_lines(files, sample.withColumn("file_id", F.lit(0).cast("long")), pairs)
           .orderBy("pos").collect()]
    assert sorted(lines) == sorted(exp)
    exported = spark.read.text(export_directory_json(spark, out, str(tmp_path / "json"))).collect()
    canonical = lambda lines: sorted(json.dumps(json.loads(x), sort_keys=True) for x in lines)
    assert canonical(r.value for r in exported) == canonical(r.json for r in json_records(sample).collect())


def test_mixed_directory_dump(spark, sample, tmp_path):
    out = tmp_path / "mixed"
    write_map_records(sample.where(F.col("pos") < 3), str(out / "maps"), "_f", 1)
    spark.sparkContext.parallelize([(1, "x"), (2, "")], 1).saveAsNewAPIHadoopFile(
        str(out / "pairs"), "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        "org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.Text")
    flat = tmp_path / "flat"
    flat.mkdir()
    (out / "maps" / "part-r-00000").rename(flat / "part-r-00000")
    (out / "pairs" / "part-r-00000").rename(flat / "pairs-m-00000")
    for name in ("_SUCCESS", "old_SUCCESS", ".part-r-00000.crc"):
        (flat / name).write_bytes(b"")
    (flat / "sub").mkdir()
    dumped = str(tmp_path / "dump")
    dump_directory(spark, str(flat), dumped, ordered=True)
    lines = [r.value for r in spark.read.text(dumped).collect()]
    assert lines[:2] == ["1\tx", "2\t"]
    assert len(lines) == 5


@pytest.mark.parametrize("compression", ["NONE", "BLOCK"])
def test_a_large_file_is_read_in_splits(spark, sample, tmp_path, compression):
    many = sample.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(60)))).withColumn("pos", F.col("pos") * 61 + F.col("copy"))
    write_map_records(many.drop("copy"), str(tmp_path / "one"), "_f", 1, compression, "DefaultCodec" if compression == "BLOCK" else None)
    files, kind = [(7, str(tmp_path / "one" / "part-r-00000"))], sample.schema["fields"].dataType
    whole = read_map_records(spark, files, kind)
    split = read_map_records(spark, files, kind, split_bytes=200_000)
    columns = ["file_id", "pos", "key", F.xxhash64(F.to_json("fields")).alias("fields")]
    rows = sorted(tuple(r) for r in split.select(*columns).collect())
    assert rows == sorted(tuple(r) for r in whole.select(*columns).collect())
    assert [r[1] for r in rows] == list(range(many.count()))
    if compression == "NONE":  # the compressed records fit one block
        assert len(split.inputFiles()) > 1  # one file for each task that read a split


def test_pairs_keep_their_positions_over_splits(spark, tmp_path):
    spark.sparkContext.parallelize([(i, f"value {i}") for i in range(50_000)], 1).saveAsNewAPIHadoopFile(
        str(tmp_path / "pairs"), "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        "org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.Text")
    files = [(3, str(tmp_path / "pairs" / "part-r-00000"))]
    got = read_pair_records(spark, files, split_bytes=100_000)
    assert got.count() == 50_000
    assert got.where("key <> cast(pos as string) or value <> concat('value ', key)").isEmpty()
