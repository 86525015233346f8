"""Named text queries over a folder of input tables: each takes ``(spark, data_dir)``.

The text inputs are the ``text_files`` listing (directory entries with file bytes). Jobs that
write output put it in a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charseq.functions.chars import UTF16, explode_chars
from charseq.operators.chars import char_frequency, distinct_chars
from charseq.operators.joins import checked_broadcast
from charseq.plans.char_jobs import (read_alphabet, read_frequencies, run_char_frequency_job,
                                     run_distinct_chars_job)
from charseq.session import fresh_path, materialize
from charseq.sinks.batches import BatchTable
from charseq.sinks.text import (key_value_line, new_run_id, publish_folder, read_key_value_text, run_directory,
                                write_run_directory)
from charseq.sources.tables import read_table
from charseq.sources.text_files import (readable_text, split_lines, text_lines, widen,
                                        with_file_bytes)

DAY = r"dt=(\d{4}-\d{2}-\d{2})"


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every readable text file, with file id and 1-based line number."""
    return text_lines(_listing(spark, data_dir), keep=["file_id"]).select("file_id", "line_no", "line")


def scan_text_lines_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line tagged with the full path of its file."""
    return text_lines(_listing(spark, data_dir), keep=["path"]).select(
        F.col("path").alias("source_file"), "line_no", "line")


def distinct_chars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alphabet job: written to a new run directory, read back with ranks."""
    path = run_distinct_chars_job(_listing(spark, data_dir), fresh_path(spark, "distinct_chars"))
    return read_alphabet(spark, path)


def char_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The character-frequency job: written to a new run directory, read back with ranks."""
    path = run_char_frequency_job(_listing(spark, data_dir), fresh_path(spark, "char_frequency"))
    return read_frequencies(spark, path)


def distinct_chars_utf16_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alphabet job under the UTF-16 code-unit rule."""
    path = run_distinct_chars_job(_listing(spark, data_dir), fresh_path(spark, "distinct_chars16"),
                                  unit=UTF16)
    return read_alphabet(spark, path)


def char_frequency_utf16_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The character-frequency job counting UTF-16 code units."""
    path = run_char_frequency_job(_listing(spark, data_dir), fresh_path(spark, "char_frequency16"),
                                  unit=UTF16)
    return read_frequencies(spark, path)


def _all_lines(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    return text_lines(widen(_listing(spark, data_dir)), keep=keep)


def char_frequency_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character counts of each readable file separately."""
    lines = _all_lines(spark, data_dir, ["path"])
    return char_frequency(lines, by=["path"]).select("path", "ch", "n")


def distinct_chars_per_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alphabet of each directory with the rank of each character inside it.

    The rank window is partitioned by directory; a directory's alphabet is bounded by the
    Unicode code space, whatever the amount of text.
    """
    lines = _all_lines(spark, data_dir, ["dir"])
    chars = distinct_chars(lines, by=["dir"])
    return chars.select("dir", "ch", F.row_number().over(Window.partitionBy("dir").orderBy("ch"))
                        .cast("long").alias("pos"))


def _with_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("day", F.regexp_extract("dir", DAY, 1).try_cast("date"))


def char_frequency_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character counts per export day, the day read from the directory's ``dt=`` part."""
    lines = _with_day(_all_lines(spark, data_dir, ["dir"])).drop("dir")
    return char_frequency(lines, by=["day"]).select("day", "ch", "n")


def new_chars_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each character's first export day and its count on that day."""
    lines = _with_day(_all_lines(spark, data_dir, ["dir"])).drop("dir")
    per_day = char_frequency(lines, by=["day"])
    first = per_day.groupBy("ch").agg(F.min(F.struct("day", "n")).alias("_f"))
    return first.select("ch", F.col("_f.day").alias("first_day"), F.col("_f.n").alias("n_first_day"))


def text_line_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, blank lines and code points per readable file, from each file's line array in
    place: no explode, no shuffle, and files without lines count zero."""
    files = readable_text(_listing(spark, data_dir))
    lines = split_lines(F.col("text"))
    return files.select(
        "path", F.size(lines).cast("long").alias("n_lines"),
        F.size(F.filter(lines, lambda ln: ln == "")).cast("long").alias("n_blank"),
        F.aggregate(lines, F.lit(0).cast("long"), lambda acc, ln: acc + F.length(ln)).alias("n_chars"))


def text_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every text file entry, invalid-UTF-8 line counts and BOM flags.

    The list is written as Parquet beside the job outputs and returned read back.
    """
    listing = _listing(spark, data_dir)
    subdirs = checked_broadcast(listing.where(F.col("is_dir")).select(F.col("path").alias("_sub")))
    files = listing.where(~F.col("is_dir"))
    files = with_file_bytes(files.join(subdirs, files["dir"] == subdirs["_sub"], "left"))
    status = (F.when(F.col("name").startswith("_"), "skipped_marker")
              .when(F.col("name").startswith("."), "skipped_hidden")
              .when(F.col("_sub").isNotNull(), "skipped_subdir")
              .when(F.coalesce(F.length("content"), F.lit(0)) == 0, "empty")
              .when(F.col("data").isNull(), "unreadable")
              .otherwise("ok"))
    files = files.withColumn("status", status)
    # Latin-1 maps every byte to one character, so splitting it keeps each line's exact bytes.
    raw_lines = F.split(F.regexp_replace(F.decode(F.col("data"), "ISO-8859-1"), r"(?:\r\n|\r|\n)\z", ""),
                        r"\r\n|\r|\n", -1)
    bad = F.size(F.filter(raw_lines, lambda ln: ~F.is_valid_utf8(F.encode(ln, "ISO-8859-1").cast("string"))))
    out = files.select(
        "file_id", "path", "status",
        F.when(F.col("status") == "ok", bad).otherwise(0).cast("long").alias("bad_lines"),
        F.coalesce(F.substring("data", 1, 3) == F.lit(bytes.fromhex("efbbbf")), F.lit(False)).alias("has_bom"))
    path = fresh_path(spark, "text_quarantine")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def approx_distinct_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the alphabet size (1% relative standard deviation)."""
    lines = _all_lines(spark, data_dir, [])
    chars = explode_chars(lines, "line", keep=[], idx_name=None)
    return chars.agg(F.approx_count_distinct("ch", 0.01).cast("long").alias("n_est"))


def approx_top_chars(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent characters with their counts.

    Per-character counts are exact and their state is bounded by the alphabet, not the text:
    each task keeps one counter per distinct character it saw.
    """
    lines = _all_lines(spark, data_dir, [])
    counts = char_frequency(lines)
    return counts.orderBy(F.col("n").desc(), F.col("ch")).limit(k).select("ch", F.col("n").alias("n_est"))


def approx_top_chars_per_directory(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent characters of each directory. Counts are exact; the window holds one
    directory's alphabet, which the Unicode code space bounds."""
    counts = char_frequency(_all_lines(spark, data_dir, ["dir"]), by=["dir"])
    best = Window.partitionBy("dir").orderBy(F.desc("n"), "ch")
    return counts.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k).select(
        "dir", "ch", F.col("n").alias("n_est"))


def words_of(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row for each ``word`` of each ``line``: a run of characters without space, tab or form feed."""
    return lines.select(*keep, F.explode(F.split("line", r"[ \t\f]+")).alias("word")).where("word <> ''")


def word_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-frequency job: ``word TAB n`` lines in byte order in a new run directory, read back."""
    counts = words_of(_all_lines(spark, data_dir, []), []).groupBy("word").agg(F.count("*").alias("n"))
    path = write_run_directory(counts.orderBy("word"), fresh_path(spark, "word_frequency"), key_value_line("word", "n"))
    return read_key_value_text(spark, path).select(F.col("key").alias("word"), F.col("value").cast("long").alias("n"))


def pending_directories(listing: DataFrame, runs: DataFrame, job: str) -> DataFrame:
    """Directories (``dir``) with a readable file that no trusted run of ``job`` covers."""
    trusted = runs.where((F.col("job") == job) & (F.col("state") == "SUCCEEDED") & F.col("has_success_marker"))
    return readable_text(listing).select("dir").distinct().join(
        trusted.select(F.col("input_dir").alias("dir")), "dir", "left_anti")


def backfill_char_frequency(listing: DataFrame, runs: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Run the character-frequency job for every pending directory, each into its own new run directory
    under ``base``. Returns the counts (``dir``, ``ch``, ``n``) and the run history with the new runs.

    All directories are counted in one pass; the partitioned write then gives each its folder.
    """
    spark = listing.sparkSession
    pending = materialize(pending_directories(listing, runs, "char_frequency"), "pending_directories")
    first_id = max(new_run_id(), (runs.agg(F.max("run_id")).first()[0] or 0) + 1)
    # One row per directory; their number is that of a listing.
    numbered = pending.select("dir", (F.row_number().over(Window.orderBy("dir")) - 1 + first_id).cast("long").alias("run_id"))
    numbered = materialize(numbered, "new_runs")
    spread = widen(listing)
    wanted = spread.join(numbered.select("dir"), "dir", "left_semi").unionByName(spread.where("is_dir"))
    counts = char_frequency(text_lines(wanted, keep=["dir"]), by=["dir"])
    counts = materialize(counts, "backfill_counts")
    lines = counts.join(numbered, "dir").select("run_id", "ch", key_value_line("ch", "n").alias("line"))
    started = F.current_timestamp()
    staging = fresh_path(spark, "backfill")
    (lines.repartition("run_id").sortWithinPartitions("run_id", "ch").select("run_id", "line")
     .write.partitionBy("run_id").text(staging))
    for r in numbered.collect():  # renames of folders, one for each directory
        source, target = f"{staging}/run_id={r['run_id']}", run_directory(base, r["run_id"])
        publish_folder(spark, source, target)
    done = numbered.select(
        "run_id", F.lit("char_frequency").alias("job"), F.col("dir").alias("input_dir"),
        F.concat(F.lit(f"{base.rstrip('/')}/"), F.col("run_id").cast("string")).alias("output_dir"),
        started.alias("started_at"), started.alias("ended_at"), F.lit("SUCCEEDED").alias("state"),
        F.lit(True).alias("has_success_marker"))
    return counts, runs.unionByName(done.select(*(F.col(f.name).cast(f.dataType) for f in runs.schema)))


def char_frequency_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character counts of every directory without a trusted run; the extended history is written."""
    base = fresh_path(spark, "char_frequency_backfill")
    counts, history = backfill_char_frequency(_listing(spark, data_dir), read_table(spark, data_dir, "job_runs"), base)
    history.write.parquet(f"{base}/_history")
    return counts.select("dir", "ch", "n")


def merge_counts(counts: DataFrame, key: str, table: BatchTable) -> DataFrame:
    """Add each directory's counts (``dir``, ``key``, ``n``) to ``table`` as a batch, in order of ``dir``, and
    return the totals. Directories that the table has already are skipped.

    Only directory names come to the driver. Each batch reads the counts of its directory alone.
    """
    counts = materialize(counts.select("dir", key, "n", F.xxhash64("dir").alias("_dir_hash")), "counts_per_dir",
                         by="_dir_hash")
    for r in counts.select("dir").distinct().orderBy("dir").collect():
        own = counts.where((F.col("_dir_hash") == F.xxhash64(F.lit(r["dir"]))) & (F.col("dir") == r["dir"]))
        table.append(own.select(key, "n"), r["dir"])
    return table.read().groupBy(key).agg(
        F.sum("n").alias("n"), F.count("*").alias("n_batches"), F.max("batch").alias("last_dir"))


def char_frequency_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character totals kept up to date directory by directory, one commit each."""
    table = BatchTable(spark, fresh_path(spark, "char_totals"), "ch string, n bigint", "string")
    return merge_counts(char_frequency(_all_lines(spark, data_dir, ["dir"]), by=["dir"]), "ch", table)


def word_frequency_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals kept up to date directory by directory, one commit each."""
    table = BatchTable(spark, fresh_path(spark, "word_totals"), "word string, n bigint", "string")
    words = words_of(_all_lines(spark, data_dir, ["dir"]), ["dir"])
    return merge_counts(words.groupBy("dir", "word").agg(F.count("*").alias("n")), "word", table)


def merge_new_chars(table: BatchTable, chars: DataFrame, run_id: int, run_dir: str) -> bool:
    """Insert the characters of one run that the alphabet table does not hold yet."""
    fresh = chars.select("ch").distinct().join(table.read().select("ch"), "ch", "left_anti")
    return table.append(fresh.withColumn("first_dir", F.lit(run_dir)), run_id)


def alphabet_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply successful distinct-characters runs in run order to a master alphabet table."""
    listing = _listing(spark, data_dir)
    runs = read_table(spark, data_dir, "job_runs")
    lines = _all_lines(spark, data_dir, ["dir"])
    per_dir = materialize(distinct_chars(lines, by=["dir"]), "alphabet_per_dir")
    dirs = listing.select("dir").distinct()
    todo = (runs.where((F.col("job") == "distinct_chars") & (F.col("state") == "SUCCEEDED"))
            .join(dirs, runs["input_dir"] == dirs["dir"], "left_semi")
            .select("run_id", "input_dir").orderBy("run_id").collect())
    table = BatchTable(spark, fresh_path(spark, "alphabet"), "ch string, first_dir string")
    for r in todo:
        merge_new_chars(table, per_dir.where(F.col("dir") == r["input_dir"]), r["run_id"], r["input_dir"])
    return table.read().select("ch", F.col("batch").alias("first_run_id"), "first_dir")


WORD_BUCKETS = 16


def word_index(lines: DataFrame) -> DataFrame:
    """Where each word of ``lines`` (``file_id``, ``line_no``, ``line``) occurs: one row for each word and
    file, with the number of occurrences and the numbers of the lines that hold it."""
    places = words_of(lines, ["file_id", "line_no"])
    return places.groupBy("word", "file_id").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_set("line_no")).alias("line_numbers"))


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_word_index(index: DataFrame, path: str, buckets: int = WORD_BUCKETS) -> None:
    """Write a word index in ``buckets`` folders by word, sorted, so that a look-up opens one of them and
    skips the row groups of other words. A frequent word's rows are shared among tasks."""
    rows = index.withColumn("bucket", _bucket(F.col("word"), buckets))
    (rows.repartitionByRange("bucket", "word", "file_id").sortWithinPartitions("bucket", "word", "file_id")
     .write.partitionBy("bucket").parquet(path))


def look_up_word(spark: SparkSession, path: str, word: str, buckets: int = WORD_BUCKETS) -> DataFrame:
    """The rows of ``word`` in an index written with as many ``buckets``."""
    index = spark.read.parquet(path)
    return index.where((F.col("bucket") == _bucket(F.lit(word), buckets)) & (F.col("word") == word)).drop("bucket")


def word_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A search index over the text files, written by word and read back."""
    lines = text_lines(widen(_listing(spark, data_dir)), keep=["file_id"])
    path, index = fresh_path(spark, "word_index"), word_index(lines)
    write_word_index(index, path)
    return spark.read.schema(index.schema).parquet(path).drop("bucket")


def duplicate_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable files whose decoded text repeats another file's (under another name or codec),
    which the character jobs count once per copy: one row per group of two or more files with
    the text's SHA-256, the number of files and their paths in byte order.

    Only a 32-byte digest per file is shuffled, never the text.
    """
    files = readable_text(_listing(spark, data_dir)).select(
        "path", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"))
    g = files.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("n_files"),
                                         F.sort_array(F.collect_list("path")).alias("paths"))
    return g.where(F.col("n_files") >= 2)
