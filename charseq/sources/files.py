"""Directory listings on any Hadoop file system (metadata only, read on the driver)."""

from __future__ import annotations

import re
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    dir: str
    name: str
    is_dir: bool
    length: int
    modified: int


def hadoop_fs(spark: SparkSession, path: str):
    """``(file system, path)`` Hadoop handles for ``path``, with the session's configuration."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``; fails if ``target`` exists, also if it appeared just now."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, src = hadoop_fs(spark, source)
    _, dst = hadoop_fs(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    no_options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(src), fs.makeQualified(dst), no_options)
    except Py4JJavaError as e:
        if "FileAlreadyExists" in str(e) or fs.exists(dst):
            raise FileExistsError(f"output path already exists: {target}") from e
        raise


def exact_path(path: str) -> str:
    """``path`` with pattern characters escaped, for readers that take patterns."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def list_directory(spark: SparkSession, directory: str) -> list[Entry]:
    """The entries directly inside ``directory`` (no recursion), sorted by path."""
    fs, p = hadoop_fs(spark, directory)
    parent = fs.makeQualified(p).toString().rstrip("/")
    out = []
    for st in fs.listStatus(p):
        q = st.getPath()
        out.append(Entry(q.toString(), parent, q.getName(), bool(st.isDirectory()), int(st.getLen()),
                         int(st.getModificationTime())))
    return sorted(out, key=lambda e: e.path)


def readable_entries(spark: SparkSession, directories: str | list[str]) -> list[Entry]:
    """Files directly in the directories, without markers (``_``) and hidden (``.``) names."""
    dirs = [directories] if isinstance(directories, str) else list(directories)
    return [e for d in dirs for e in list_directory(spark, d)
            if not e.is_dir and not e.name.startswith(("_", "."))]
