"""SequenceFile exports as tables: the file listing, map records and pair records.

``seq_files`` lists the entries of export directories (files with their header classes,
markers, hidden checksum files and subdirectories). Map records (Text key, MapWritable value)
and pair records (any other value class) reference their file by ``file_id`` and keep their
position ``pos`` in it. The selections below are the file rules of the readers:

* the dump tool lists one directory without recursion, skips subdirectories, paths ending in
  ``_SUCCESS`` (so ``old_SUCCESS`` too) and hidden ``.`` files;
* the JSON export reads files directly in the directory and skips hidden files;
* a directory scan treats every directory, subdirectories included, as an export of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charseq.operators.joins import checked_broadcast


def direct_files(seq_files: DataFrame) -> DataFrame:
    """File entries whose parent directory is not itself a subdirectory entry."""
    subdirs = checked_broadcast(seq_files.where(F.col("is_dir")).select(F.col("path").alias("_sub")))
    files = seq_files.where(~F.col("is_dir"))
    return files.join(subdirs, files["dir"] == subdirs["_sub"], "left_anti")


def dump_files(seq_files: DataFrame) -> DataFrame:
    """Files the dump tool reads from an export directory."""
    return direct_files(seq_files).where(
        ~F.col("path").endswith("_SUCCESS") & ~F.col("name").startswith("."))


def export_files(seq_files: DataFrame) -> DataFrame:
    """Files the JSON export reads: directly in the directory and not hidden."""
    return direct_files(seq_files).where(~F.col("name").startswith("."))


def directory_files(seq_files: DataFrame) -> DataFrame:
    """Files of every directory, each read as its own export, markers and hidden files skipped."""
    return seq_files.where(~F.col("is_dir") & ~F.col("path").endswith("_SUCCESS")
                           & ~F.col("name").startswith("."))


def records_of(records: DataFrame, files: DataFrame, cols: tuple[str, ...] = ()) -> DataFrame:
    """Records whose file is among ``files``, with the listed file columns attached.

    The file listing (one row per file) is broadcast once counted small enough; otherwise the
    join is a shuffle join planned at run time.
    """
    f = checked_broadcast(files.select(F.col("file_id").alias("_fid"), *cols))
    return records.join(f, records["file_id"] == f["_fid"], "inner").drop("_fid")
