"""Text inputs: a file listing with contents, turned into lines the way the text jobs read them.

The input is a directory listing with file bytes: one row per directory entry with ``path``,
``dir``, ``name``, ``is_dir`` and ``content`` (Spark's ``binaryFile`` source gives the same
shape for files on any Hadoop file system; see :func:`list_text_files`). Rules:

* only files directly inside a listed directory are read: a file whose parent is itself a
  subdirectory entry is not, nor are names starting with ``_`` (markers) or ``.`` (hidden);
* ``*.gz`` files are gunzipped; a file that does not gunzip completely is unreadable and
  skipped (and reported by :func:`unreadable_files`);
* bytes are decoded as UTF-8 with each maximal invalid subpart replaced by U+FFFD, a leading
  byte order mark is dropped, and lines end at LF, CRLF or lone CR. A final terminator starts no
  further line, an empty file has no line, and blank lines are kept as empty strings.

Everything but gunzip is a native column expression; gunzip is a vectorised pandas UDF applied
only to ``.gz`` rows.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charseq.operators.joins import checked_broadcast
from charseq.sources.files import exact_path, hadoop_fs, readable_entries

TERMINATOR = r"\r\n|\r|\n"
FINAL_TERMINATOR = r"(?:\r\n|\r|\n)\z"
BOM = "﻿"


def _gunzip_one(data: bytes | None) -> bytes | None:
    if data is None:
        return None
    try:
        return gzip.decompress(data)
    except (EOFError, OSError, zlib.error):
        return None


def _gunzip_batch(content: pd.Series) -> pd.Series:
    return content.map(_gunzip_one)


# Marked non-deterministic so that the optimizer evaluates it once per row instead of copying
# it into a pushed-down null filter.
gunzip = F.pandas_udf(_gunzip_batch, T.BinaryType()).asNondeterministic()
gunzip.__doc__ = "Whole-member gunzip of each value; null when the data is not a complete gzip stream."


def list_text_files(spark: SparkSession, root: str) -> DataFrame:
    """A listing of every file under ``root`` with its bytes, in the shape the text jobs read.

    Directory entries are derived from the parents of the files found, so files of nested
    subdirectories are recognised and left out like any other subdirectory content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.col("path"), F.col("modificationTime").alias("modified"),
                     F.col("length").alias("size_bytes"), "content"))
    files = files.select(
        "path", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dir"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("name"), F.lit(False).alias("is_dir"),
        "size_bytes", "modified", "content")
    fs, jroot = hadoop_fs(spark, root)
    top = fs.makeQualified(jroot).toString().rstrip("/")
    dirs = (files.select(F.col("dir").alias("path")).distinct()
            .where(F.col("path") != F.lit(top)).where(F.col("path").startswith(top + "/"))
            .select("path", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dir"),
                    F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
                    F.lit(True).alias("is_dir"), F.lit(None).cast("long").alias("size_bytes"),
                    F.lit(None).cast("timestamp").alias("modified"),
                    F.lit(None).cast("binary").alias("content")))
    return files.unionByName(dirs)


def _is_marker_or_hidden(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


def in_listed_directory(listing: DataFrame) -> DataFrame:
    """Files whose parent directory is not itself a subdirectory entry of the listing."""
    subdirs = checked_broadcast(listing.where(F.col("is_dir")).select(F.col("path").alias("_sub")))
    files = listing.where(~F.col("is_dir"))
    return files.join(subdirs, files["dir"] == subdirs["_sub"], "left_anti")


def selected_text_files(listing: DataFrame) -> DataFrame:
    """The files the text jobs read: directly in a listed directory, no marker, not hidden."""
    return in_listed_directory(listing).where(~_is_marker_or_hidden(F.col("name")))


def with_file_bytes(files: DataFrame) -> DataFrame:
    """Adds ``data``: the file's bytes, gunzipped for ``*.gz`` names (null when unreadable).

    One scan serves both kinds; the gunzip helper receives the bytes of ``.gz`` rows only
    (null for the others), so plain files never cross into Python.
    """
    is_gz = F.col("name").endswith(".gz")
    unpacked = gunzip(F.when(is_gz, F.col("content")))
    return files.withColumn("data", F.when(is_gz, unpacked).otherwise(F.col("content")))


def decode_utf8(data: Column) -> Column:
    """UTF-8 text with invalid subparts replaced by U+FFFD and one leading BOM removed."""
    text = F.make_valid_utf8(data.cast("string"))
    return F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)


def readable_text(listing: DataFrame) -> DataFrame:
    """Selected, readable files with their decoded ``text``; unreadable files dropped."""
    files = with_file_bytes(selected_text_files(listing))
    return (files.where(F.col("data").isNotNull())
            .withColumn("text", decode_utf8(F.col("data"))).drop("data", "content"))


def unreadable_files(listing: DataFrame) -> DataFrame:
    """Selected files that cannot be read (gzip data that does not decompress completely)."""
    packed = selected_text_files(listing).where(F.col("name").endswith(".gz"))  # plain files can always be read
    return with_file_bytes(packed).where(F.col("data").isNull()).drop("data", "content")


def split_lines(text: Column) -> Column:
    """The lines of a text: terminators dropped, no extra line after a final terminator.

    An empty text has no lines at all.
    """
    body = F.regexp_replace(text, FINAL_TERMINATOR, "")
    return F.when(text == F.lit(""), F.array().cast("array<string>")) \
        .otherwise(F.split(body, TERMINATOR, -1))


def explode_lines(files: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per line with its 1-based ``line_no``; ``keep`` columns are carried along."""
    keep = keep if keep is not None else [c for c in files.columns if c not in (text_col, "content")]
    return files.select(*keep, F.posexplode(split_lines(F.col(text_col))).alias("line_no", "line")) \
        .withColumn("line_no", F.col("line_no").cast("long") + 1)


def text_lines(listing: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every line of every readable file of the listing, with the file's columns in ``keep``."""
    return explode_lines(readable_text(listing), keep=keep)


def lines_or_unreadable(listing: DataFrame) -> DataFrame:
    """Every ``line`` of every readable file, and for each other file one blank with its path in
    ``unreadable``. So one pass over the files serves both."""
    files = with_file_bytes(selected_text_files(listing))
    failed = F.col("data").isNull()
    files = files.select(F.when(failed, F.col("path")).alias("unreadable"),
                         F.when(failed, F.lit(" ")).otherwise(decode_utf8(F.col("data"))).alias("text"))
    return explode_lines(files, keep=["unreadable"]).drop("line_no")


def widen(table: DataFrame) -> DataFrame:
    """Spread a table over the session's parallelism when its scan gives fewer partitions.

    Small inputs often sit in one Parquet row group while the per-row work (characters, record
    rendering) is heavy; a round-robin repartition then lets every core take part. On large
    inputs the scan already has more partitions than cores and nothing changes. Give it a table
    as read, before any join: counting the partitions of a plan with a shuffle would run it.
    """
    target = table.sparkSession.sparkContext.defaultParallelism
    if table.rdd.getNumPartitions() < target:
        return table.repartition(target)
    return table


def read_text_lines(spark: SparkSession, directories: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Lines (``path``, ``line``) of the text files directly in ``directories``, and the
    unreadable files (``path``).

    Plain files go through Spark's splittable text reader (which already drops a leading BOM
    and ends lines at LF, CRLF or CR), so one large file is read by many tasks. Gzip files,
    which no reader can split, are read whole and only kept when they decompress completely.
    """
    entries = readable_entries(spark, directories)
    plain = [e.path for e in entries if not e.name.endswith(".gz") and e.length > 0]
    packed = [e.path for e in entries if e.name.endswith(".gz")]
    schema = "path string, line string"
    lines = spark.createDataFrame([], schema)
    bad = spark.createDataFrame([], "path string")
    if plain:
        lines = lines.unionByName(spark.read.text([exact_path(p) for p in plain]).select(
            F.col("_metadata.file_path").alias("path"), F.make_valid_utf8("value").alias("line")))
    if packed:
        raw = spark.read.format("binaryFile").load([exact_path(p) for p in packed]).select(
            "path", F.regexp_extract("path", r"([^/]*)$", 1).alias("name"), "content")
        files = with_file_bytes(raw)
        bad = bad.unionByName(files.where(F.col("data").isNull()).select("path"))
        text = files.where(F.col("data").isNotNull()).withColumn("text", decode_utf8(F.col("data")))
        lines = lines.unionByName(explode_lines(text, keep=["path"]).select("path", "line"))
    return lines, bad
