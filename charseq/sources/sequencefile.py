"""Reading SequenceFiles into rows: map records shaped like the record table, and pairs as text.

Hadoop's input formats split and decompress the files and hand over each record; a large file is
read by as many tasks as it has splits. Records are counted per split, and running totals of these
counts give every record its exact position in its file.

The Writable bytes of map records are decoded inside the tasks, batch by batch (see
:mod:`charseq.functions.writables`). Classes are told apart exactly as stored: a LongWritable
stays a long and an IntWritable an int, which a generic ``sequenceFile`` read would blur.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from charseq.functions.writables import decode_map, decode_text
from charseq.operators.joins import checked_broadcast
from charseq.session import materialize
from charseq.sources.files import hadoop_fs, list_directory
from charseq.sources.record_bytes import RAW, UNREADABLE

BINARY_INPUT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileAsBinaryInputFormat"
BYTES = "org.apache.hadoop.io.BytesWritable"
HEADERS_AT_ONCE = 32
"""File headers that are open at the same time."""


def schema_depth(fields_schema: T.ArrayType) -> int:
    """How many map levels a ``fields`` array type can hold."""
    depth, t = 1, fields_schema.elementType
    while "entries" in t.fieldNames():
        depth += 1
        t = t["entries"].dataType.elementType
    return depth


def _placed_records(spark: SparkSession, files: DataFrame, input_format: str, cls: str, schema: str,
                    split_bytes: int | None = None) -> DataFrame:
    """All records of ``files`` (``path`` and further columns) with their ``pos``, from 0, in their file.

    ``schema`` describes the columns of key and value. Splits are as large as Hadoop's settings and
    the file system make them, or at most ``split_bytes``.
    """
    paths = [r.path for r in files.select("path").distinct().collect()]  # a listing, not data
    conf = {"mapreduce.input.fileinputformat.split.maxsize": str(split_bytes)} if split_bytes else {}
    rdd = spark.sparkContext.newAPIHadoopFile(",".join(paths), input_format, cls, cls, conf=conf)
    is_text = cls == TEXT
    rows = rdd.mapPartitions(lambda records: (
        (i, k, v) if is_text else (i, bytearray(k), bytearray(v)) for i, (k, v) in enumerate(records)))
    # Written once, so that counting and reading see the same records and files are unpacked once.
    read = materialize(spark.createDataFrame(rows, f"row long, {schema}", verifySchema=False).select(
        F.input_file_name().alias("path"), F.input_file_block_start().alias("split"), "*"), "seqfile_records")
    counts = read.groupBy("path", "split").agg(F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("path", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = starts.join(files, "path")  # one row for each split
    return read.join(checked_broadcast(placed), ["path", "split"]).withColumn("pos", F.col("start") + F.col("row"))


def _listed(spark: SparkSession, files: list[tuple], schema: str) -> DataFrame:
    """``files`` (id, path, ...) as a table whose ``path`` is written as Spark reports it."""
    def full(path: str) -> str:
        fs, p = hadoop_fs(spark, path)
        return fs.makeQualified(p).toString()

    return spark.createDataFrame([(f[0], full(f[1]), *f[2:]) for f in files], schema)


def read_map_records(spark: SparkSession, files: list[tuple[int, str]], fields_schema: T.ArrayType,
                     split_bytes: int | None = None) -> DataFrame:
    """Records of the given ``(file_id, path)`` SequenceFiles as ``file_id, pos, key, fields, problem``.

    ``fields_schema`` is the array type of the record table's ``fields``. A record that can't be
    decoded, or that nests deeper than this type can hold, has null ``fields`` and a ``problem``
    that says why; all others are read.
    """
    schema = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("pos", T.LongType()),
                           T.StructField("key", T.StringType()), T.StructField("fields", fields_schema),
                           T.StructField("problem", T.StringType())])
    if not files:
        return spark.createDataFrame([], schema)
    limit, fields_type = schema_depth(fields_schema), to_arrow_type(fields_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, fields, problems = [], [], []
            for key, value in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                name = entries = problem = None
                try:
                    name = decode_text(memoryview(key), 0)[0]
                    entries = decode_map(memoryview(value), max_depth=limit)[0]
                except UNREADABLE as e:
                    problem = f"{type(e).__name__}: {e}"
                keys.append(name)
                fields.append(entries)
                problems.append(problem)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.string()), pa.array(fields, fields_type),
                 pa.array(problems, pa.string())], schema.names)

    records = _placed_records(spark, _listed(spark, files, "file_id long, path string"), BINARY_INPUT, BYTES,
                              "key binary, value binary", split_bytes)
    return records.select("file_id", "pos", "key", "value").mapInArrow(decode, schema)


def read_raw_records(spark: SparkSession, files: list[tuple[int, str, str]]) -> DataFrame:
    """Map records of ``(file_id, path, key class)`` SequenceFiles as stored: ``file_id``, ``pos``, classes
    and bytes, for :func:`charseq.sources.record_bytes.with_record_text`."""
    if not files:
        return spark.createDataFrame([], f"file_id long, pos long, {RAW}")
    listed = _listed(spark, files, "file_id long, path string, key_class string")
    records = _placed_records(spark, listed, BINARY_INPUT, BYTES, "key binary, value binary")
    return records.select("file_id", "pos", "key_class", F.lit("MapWritable").alias("value_class"), "key", "value")


TEXT_INPUT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileAsTextInputFormat"
TEXT = "org.apache.hadoop.io.Text"


def read_pair_records(spark: SparkSession, files: list[tuple[int, str]], split_bytes: int | None = None) -> DataFrame:
    """Records of SequenceFiles of any key and non-map value class, as text.

    Hadoop's text input format prints each key and value with its ``toString``: numbers in
    decimal, Text as is, bytes as hex pairs, NullWritable as ``(null)``. Returns
    ``file_id, pos, key, value``.
    """
    if not files:
        return spark.createDataFrame([], "file_id bigint, pos bigint, key string, value string")
    records = _placed_records(spark, _listed(spark, files, "file_id long, path string"), TEXT_INPUT, TEXT,
                              "key string, value string", split_bytes)
    return records.select("file_id", "pos", "key", "value")


def _short(class_name: str) -> str:
    return class_name.rsplit(".", 1)[-1]


def read_header(spark: SparkSession, path: str) -> tuple[str, str, str, str | None]:
    """``(key class, value class, compression, codec)`` from a SequenceFile's header.

    Only the header is read, on the driver: this is file metadata, like a listing.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    gateway = spark.sparkContext._gateway
    option = jvm.org.apache.hadoop.io.SequenceFile.Reader.Option
    options = gateway.new_array(option, 1)
    options[0] = jvm.org.apache.hadoop.io.SequenceFile.Reader.file(jvm.org.apache.hadoop.fs.Path(path))
    reader = jvm.org.apache.hadoop.io.SequenceFile.Reader(conf, options)
    try:
        kind = "BLOCK" if reader.isBlockCompressed() else ("RECORD" if reader.isCompressed() else "NONE")
        codec = _short(reader.getCompressionCodec().getClass().getName()) if reader.isCompressed() else None
        return _short(reader.getKeyClassName()), _short(reader.getValueClassName()), kind, codec
    finally:
        reader.close()


def scan_export_directory(spark: SparkSession, directory: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read one export directory like the dump tool: files directly in it, skipping
    subdirectories, paths ending in ``_SUCCESS``, hidden and empty files. Each file's header
    decides how it is read.

    Returns ``(files, maps, pairs)``: the listing (``file_id``, ``path``, ``dir``, ``name``,
    header classes), map records as stored (see :func:`read_raw_records`) and pair records as
    text (``file_id, pos, key, value``). File ids number the files in path order.
    """
    chosen = [e for e in list_directory(spark, directory)
              if not e.is_dir and not e.path.endswith("_SUCCESS") and not e.name.startswith(".")
              and e.length > 0]
    rows, maps, pairs = [], [], []
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda e: read_header(spark, e.path), chosen))
    for fid, (e, (key_class, value_class, kind, codec)) in enumerate(zip(chosen, headers)):
        rows.append((fid, e.path, e.dir, e.name, key_class, value_class, kind, codec))
        if value_class == "MapWritable":
            maps.append((fid, e.path, key_class))
        else:
            pairs.append((fid, e.path))
    files = spark.createDataFrame(rows, "file_id bigint, path string, dir string, name string, "
                                        "key_class string, value_class string, compression string, codec string")
    return files, read_raw_records(spark, maps), read_pair_records(spark, pairs)
