"""The distinct-characters and character-frequency jobs, writing run directories.

A job reads a text listing (see :mod:`charseq.sources.text_files`), writes the paths of
unreadable files to ``<base>/_quarantine/<run id>``, then writes its sorted result as
``ch TAB`` or ``ch TAB n`` lines to ``<base>/<run id>``. The committer adds ``_SUCCESS`` only
after all parts are in place, and the run directory appears by a rename after that; an existing
one is never overwritten. A stopped run leaves no run directory, so it can start again with the
same id, and readers never see a partial or doubled result.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charseq.functions.chars import CODEPOINT
from charseq.operators.chars import char_frequency, distinct_chars
from charseq.session import materialize
from charseq.sinks.text import (complete_runs, key_value_line, new_run_id, path_exists, publish,
                                read_key_value_text, run_directory, write_lines)
from charseq.sources.text_files import lines_or_unreadable, read_text_lines, widen


def _one_sorted_part(chars: DataFrame) -> DataFrame:
    """The per-character result in one sorted part file.

    The result has at most one row per Unicode code point (about 1.1 million), so one task
    sorts it; this spares the sampling pass of a range sort and writes a single part file.
    """
    return chars.repartition(1).sortWithinPartitions("ch")


def _quarantine_path(spark: SparkSession, base: str, run_id: int) -> str:
    """``<base>/_quarantine/<run id>``, or with ``.2`` and so on behind it after stopped attempts."""
    path = f"{base.rstrip('/')}/_quarantine/{run_id}"
    names = itertools.chain([path], (f"{path}.{n}" for n in itertools.count(2)))
    return next(p for p in names if not path_exists(spark, p))


def _write_characters(chars: DataFrame, unreadable: DataFrame, base: str, run_id: int | None) -> str:
    """Write the unreadable paths to ``<base>/_quarantine/<run id>``, then ``chars`` (``ch`` and perhaps
    ``n``) in order to ``<base>/<run id>``; returns the run directory."""
    rid = new_run_id() if run_id is None else run_id
    write_lines(unreadable.select("path").coalesce(1), _quarantine_path(unreadable.sparkSession, base, rid), "path")
    return publish(_one_sorted_part(chars), run_directory(base, rid), key_value_line(*chars.columns))


def _write_found(found: DataFrame, base: str, run_id: int | None) -> str:
    """:func:`_write_characters` for characters and unreadable paths that came from one pass."""
    found = materialize(found, "characters")
    return _write_characters(found.where("unreadable is null").drop("unreadable"),
                             found.where("unreadable is not null").select(F.col("unreadable").alias("path")), base, run_id)


def run_distinct_chars_job(listing: DataFrame, base: str, run_id: int | None = None,
                           unit: str = CODEPOINT) -> str:
    """The alphabet job over a text listing (directory entries with file bytes)."""
    return _write_found(distinct_chars(lines_or_unreadable(widen(listing)), by=["unreadable"], unit=unit), base, run_id)


def run_char_frequency_job(listing: DataFrame, base: str, run_id: int | None = None,
                           unit: str = CODEPOINT) -> str:
    """The character-frequency job over a text listing (directory entries with file bytes)."""
    return _write_found(char_frequency(lines_or_unreadable(widen(listing)), by=["unreadable"], unit=unit), base, run_id)


def distinct_chars_of_directories(spark: SparkSession, directories: str | list[str], base: str,
                                  run_id: int | None = None, unit: str = CODEPOINT) -> str:
    """The alphabet job over text files in directories of any Hadoop file system."""
    lines, bad = read_text_lines(spark, directories)
    return _write_characters(distinct_chars(lines.select("line"), unit=unit), bad, base, run_id)


def char_frequency_of_directories(spark: SparkSession, directories: str | list[str], base: str,
                                  run_id: int | None = None, unit: str = CODEPOINT) -> str:
    """The character-frequency job over text files in directories of any Hadoop file system."""
    lines, bad = read_text_lines(spark, directories)
    return _write_characters(char_frequency(lines.select("line"), unit=unit), bad, base, run_id)


def rank_characters(chars: DataFrame, name: str = "pos") -> DataFrame:
    """Adds the 1-based rank of ``ch`` in UTF-8 byte order.

    One window without partitions ranks the rows in a single task; its input is an alphabet,
    at most one row per Unicode code point (about 1.1 million), whatever the text size.
    """
    return chars.withColumn(name, F.row_number().over(Window.orderBy("ch")).cast("long"))


def read_alphabet(spark: SparkSession, run_path: str) -> DataFrame:
    """A distinct-characters output read back: ``ch``, its rank ``pos`` and the written ``line``."""
    rows = read_key_value_text(spark, run_path).select(F.col("key").alias("ch"), "line")
    return rank_characters(rows).select("ch", "pos", "line")


def read_frequencies(spark: SparkSession, run_path: str) -> DataFrame:
    """A character-frequency output read back: ``ch``, ``n``, rank ``pos`` and ``line``."""
    rows = read_key_value_text(spark, run_path).select(
        F.col("key").alias("ch"), F.col("value").cast("long").alias("n"), "line")
    return rank_characters(rows).select("ch", "n", "pos", "line")


def latest_complete_run(spark: SparkSession, base: str) -> str:
    """The newest run directory under ``base`` that carries a success marker."""
    runs = complete_runs(spark, base)
    if not runs:
        raise FileNotFoundError(f"no complete run under {base}")
    return runs[-1][1]
