"""Plain text sinks with the classic job's formats, and their readers.

Nothing is quoted or escaped: a line is ``key TAB value`` (the tab kept when the value is
empty) or one JSON object. Spark's file committer writes a ``_SUCCESS`` marker only after every
part file is in place, so a directory with the marker holds a complete result and one without
it must not be read. Writers never overwrite: an existing path is an error.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charseq.functions.positions import with_global_position, written_position
from charseq.session import materialize
from charseq.sources.files import hadoop_fs, move_new

SUCCESS = "_SUCCESS"


def key_value_line(key: Column | str, value: Column | str | None = None) -> Column:
    """``key TAB value`` with the value in its string form; an empty or absent value keeps the tab."""
    k = F.col(key) if isinstance(key, str) else key
    if value is None:
        return F.concat(k, F.lit("\t"))
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k, F.lit("\t"), F.coalesce(v.cast("string"), F.lit("")))


def write_lines(df: DataFrame, path: str, line: Column | str = "line") -> str:
    """Write one text line per row to exactly ``path``; fails if the path exists."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)
    return path


def publish(df: DataFrame, path: str, line: Column | str = "line") -> str:
    """Write one text line per row, in the current order, to a staging folder, then rename it to ``path``.

    ``path`` appears at once and complete, success marker included, or not at all. A stopped
    writer leaves only its staging folder, so the same path can be written again. Fails if
    ``path`` exists, also if another writer finished in the meantime.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent or '.'}/_{name}.staging-{uuid.uuid4().hex}"
    write_lines(df, staging, line)
    move_new(spark, staging, path)
    return path


def publish_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished folder to ``target``, which must be new, with a success marker in it. An absent
    ``source``, as of a partitioned write without rows, gives an empty folder."""
    fs, src = hadoop_fs(spark, source)
    fs.mkdirs(src)
    fs.create(hadoop_fs(spark, f"{source}/{SUCCESS}")[1]).close()
    fs.mkdirs(hadoop_fs(spark, target)[1].getParent())
    move_new(spark, source, target)


def read_lines(spark: SparkSession, path: str, name: str = "pos") -> DataFrame:
    """The lines of a text output (``line``) with their 1-based place ``name`` in it, part after part.

    Places come from line counts of file blocks, a few bytes for each, not from a sort of lines.
    """
    lines = materialize(spark.read.text(path).select(
        F.col("value").alias("line"), F.regexp_extract("_metadata.file_path", r"([^/]*)$", 1).alias("_part"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id")), "lines")
    blocks = lines.groupBy("_part", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = Window.orderBy("_part", "_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return lines.join(blocks, ["_part", "_start"]).select(
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias(name), "line")


def written_rows(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` (narrow columns that were written to ``path`` in ``order``, one line each) with their
    ``pos`` and ``line`` as the output holds them. A row without a line, or a line without a row,
    fails the read."""
    return _with_lines(with_global_position(rows, order).select(*rows.columns, "pos"), path)


def publish_rows(df: DataFrame, path: str, line: str) -> DataFrame:
    """:func:`publish` the column ``line``, and return the other columns with ``pos`` and ``line`` as the
    output holds them. A row without a line, or a line without a row, fails the read.

    Rows keep the order they have. They are computed once and held on the executors' disks until their
    places are noted; what a lost executor held is computed again, in the same order.
    """
    held = df.persist(StorageLevel.DISK_ONLY)
    try:
        publish(held, path, line)
        placed = written_position(held.drop(line))
    finally:
        held.unpersist()
    return _with_lines(placed, path)


def write_lines_and_keep(df: DataFrame, path: str, line: str = "line") -> DataFrame:
    """:func:`write_lines`, and the rows of ``df`` from the same computation. Lines may hold line breaks."""
    held = df.persist(StorageLevel.DISK_ONLY)
    try:
        write_lines(held, path, line)
        return materialize(held, "written_rows")
    finally:
        held.unpersist()


def _with_lines(placed: DataFrame, path: str) -> DataFrame:
    found = placed.withColumn("_row", F.lit(True)).join(read_lines(placed.sparkSession, path), "pos", "full")
    whole = F.col("_row").isNotNull() & F.col("line").isNotNull()
    return found.withColumn("line", F.when(whole, F.col("line")).otherwise(
        F.raise_error(F.lit(f"{path} doesn't hold one line for each row")))).drop("_row")


def write_key_value_text(df: DataFrame, path: str, key: str, value: str | None = None) -> str:
    """Write ``key TAB value`` lines to ``path``, in the frame's current order."""
    return write_lines(df, path, key_value_line(key, value))


def read_key_value_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a key-tab-value output: ``key`` before the last tab, ``value`` after it."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.select(F.regexp_extract("line", r"(?s)^(.*)\t[^\t]*$", 1).alias("key"),
                        F.regexp_extract("line", r"\t([^\t]*)$", 1).alias("value"), "line")


def write_json_lines(df: DataFrame, path: str, json_col: str = "json") -> str:
    """Write one JSON object per line, nothing else on the line, to exactly ``path``."""
    return write_lines(df, path, json_col)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` carries the committer's success marker."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds any committed file other than hidden or marker files."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return False
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (name.startswith("_") or name.startswith(".")):
            return True
    return False


def new_run_id() -> int:
    """A run id: the current time in epoch milliseconds."""
    return int(time.time() * 1000)


def run_directory(base: str, run_id: int) -> str:
    return f"{base.rstrip('/')}/{run_id}"


def write_run_directory(df: DataFrame, base: str, line: Column | str = "line",
                        run_id: int | None = None) -> str:
    """Write the lines of one run under ``base/<run id>``; earlier runs are never touched.

    The run id defaults to the current epoch milliseconds. Writing to an existing run id
    fails before anything is written. A stopped run leaves no run directory, so its id can be
    used again.
    """
    rid = new_run_id() if run_id is None else int(run_id)
    return publish(df, run_directory(base, rid), line)


def complete_runs(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """``(run id, path)`` of every run directory under ``base`` that carries a success marker.

    This lists directory names only (metadata on the driver), never the data.
    """
    fs, p = hadoop_fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.isdigit():
            path = run_directory(base, int(name))
            if is_complete(spark, path):
                out.append((int(name), path))
    return sorted(out)


def read_runs(spark: SparkSession, base: str) -> DataFrame:
    """Lines of all complete runs under ``base`` with the run id taken from the directory name."""
    runs = complete_runs(spark, base)
    if not runs:
        raise FileNotFoundError(f"no complete run under {base}")
    lines = spark.read.text([p for _, p in runs]).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"))
    rid = F.regexp_extract("_file", r"/(\d+)/[^/]*$", 1).cast("long")
    return lines.select(rid.alias("run_id"), "line")
