"""Streaming jobs: text files, map records and keyed rows processed as they arrive.

Each job reads a streaming DataFrame (new listing rows, records or keyed rows landing in a
folder), keeps its aggregate in Spark's checkpointed state store and, per micro-batch, appends
the changed rows (update mode) to a :class:`~charseq.sinks.batches.BatchTable`, whose
current view is the newest row per key. A micro-batch replayed after a restart finds its batch
already committed and is skipped: the stream's checkpoint guarantees no input is read twice or
skipped, and the table takes each batch exactly once. Writes grow with the batch, not
with the table. Jobs run with ``trigger(availableNow=True)``: they process all
input present, then stop; run them again (or with a processing-time trigger) to follow a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charseq.functions.chars import explode_chars
from charseq.operators.joins import checked_broadcast
from charseq.plans.export_jobs import json_records
from charseq.session import materialize
from charseq.sinks.batches import BatchTable
from charseq.sinks.text import path_exists, publish
from charseq.sources.text_files import decode_utf8, explode_lines, with_file_bytes


def append_changes(table: BatchTable):
    """A ``foreachBatch`` function adding each micro-batch's changed rows to ``table`` once."""
    return lambda batch, epoch: table.append(batch, epoch)


def run_available(stream: DataFrame, checkpoint: str, sink, mode: str = "update") -> None:
    """Process everything available now through ``sink`` (a foreachBatch function), then stop."""
    q = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def text_file_stream(spark: SparkSession, directory: str, max_files_per_batch: int = 1000) -> DataFrame:
    """Files arriving in ``directory`` as a stream shaped like a text listing (``path``,
    ``dir``, ``name``, ``is_dir``, ``modified``, ``content``), oldest first; files in
    subdirectories are not watched."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = (spark.readStream.format("binaryFile").schema(schema)
             .option("maxFilesPerTrigger", max_files_per_batch).load(directory))
    return files.select(
        "path", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dir"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("name"), F.lit(False).alias("is_dir"),
        F.col("modificationTime").alias("modified"), "content")


def text_lines_stream(listing: DataFrame, subdirs: DataFrame) -> DataFrame:
    """Lines of arriving text files, with the batch jobs' file rules.

    ``subdirs`` (a static frame of subdirectory paths) tells which parents are subdirectories;
    the stream-static anti join keeps no state.
    """
    files = listing.where(~F.col("is_dir") & ~F.col("name").startswith("_") & ~F.col("name").startswith("."))
    sub = checked_broadcast(subdirs.select(F.col("path").alias("_sub")))
    files = files.join(sub, F.col("dir") == F.col("_sub"), "left_anti")
    files = with_file_bytes(files).where(F.col("data").isNotNull()) \
        .withColumn("text", decode_utf8(F.col("data"))).drop("data", "content")
    return explode_lines(files, keep=["path", "modified"])


def char_frequency_stream(spark: SparkSession, listing: DataFrame, subdirs: DataFrame, work: str) -> DataFrame:
    """Running character counts of arriving text files; returns the table after the run."""
    lines = text_lines_stream(listing, subdirs)
    counts = explode_chars(lines, "line", keep=[], idx_name=None).groupBy("ch").agg(F.count(F.lit(1)).alias("n"))
    table = BatchTable(spark, f"{work}/table", "ch string, n bigint")
    run_available(counts, f"{work}/checkpoint", append_changes(table))
    return table.newest(["ch"])


def first_times(chars: DataFrame) -> DataFrame:
    """Each ``ch`` with ``first_seen``, its earliest ``modified`` time; an unknown time counts as the earliest.

    Times alone fit a hash aggregate, so memory follows the alphabet; with file paths beside them
    every occurrence would be sorted. Files of the same time give the same result.
    """
    return chars.groupBy("ch").agg(
        F.when(F.every(F.col("modified").isNotNull()), F.min("modified")).alias("first_seen"))


def distinct_chars_stream(spark: SparkSession, listing: DataFrame, subdirs: DataFrame, work: str) -> DataFrame:
    """The growing alphabet of arriving files: each batch inserts only characters not seen yet,
    stamped with the modified time of the earliest file holding them."""
    lines = text_lines_stream(listing, subdirs)
    chars = explode_chars(lines, "line", keep=["modified"], idx_name=None)

    def merge(batch: DataFrame, epoch: int) -> None:
        table.append(first_times(batch).join(table.read().select("ch"), "ch", "left_anti"), epoch)

    table = BatchTable(spark, f"{work}/table", "ch string, first_seen timestamp")
    run_available(chars, f"{work}/checkpoint", merge, mode="append")
    return table.read().drop("batch")


def seqfile_to_json_stream(spark: SparkSession, records: DataFrame, files: DataFrame, work: str) -> DataFrame:
    """JSON Lines of arriving map records: each batch is published as its own folder of lines
    (``<work>/json/epoch=<k>``); unknown-class records go to the ``<work>/quarantine`` log.

    ``files`` is the static listing of readable export files; records of other files are not
    read. A replayed batch skips every output it already committed. Returns ``rec_id, json``
    of everything exported, from the ``<work>/index`` log written beside the lines.
    """
    f = checked_broadcast(files.select(F.col("file_id").alias("_fid")))
    recs = records.join(f, records["file_id"] == f["_fid"], "left_semi")
    index = BatchTable(spark, f"{work}/index", "rec_id bigint, json string")
    quarantine = BatchTable(spark, f"{work}/quarantine", "rec_id bigint, key string")

    def sink(batch: DataFrame, epoch: int) -> None:
        out = f"{work}/json/epoch={epoch}"
        if path_exists(spark, out):
            return
        js = materialize(json_records(batch).select("rec_id", "key", "json"), "json_batch")
        quarantine.append(js.where(F.col("json").isNull()).select("rec_id", "key"), epoch)
        good = js.where(F.col("json").isNotNull()).select("rec_id", "json")
        index.append(good, epoch)
        publish(good, out, "json")

    run_available(recs, f"{work}/checkpoint", sink, mode="append")
    return index.read().select("rec_id", "json")


def count_by_key_stream(spark: SparkSession, rows: DataFrame, work: str) -> DataFrame:
    """Running row counts per key."""
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    table = BatchTable(spark, f"{work}/table", "key string, n bigint")
    run_available(counts, f"{work}/checkpoint", append_changes(table))
    return table.newest(["key"])


def first_row_per_key_stream(spark: SparkSession, rows: DataFrame, work: str) -> DataFrame:
    """The running head of each key: the row with the smallest (sort value, row id)."""
    heads = rows.where(F.col("sort_value").isNotNull()).groupBy("key").agg(
        F.min(F.struct("sort_value", "kv_id", "value")).alias("_h")).select(
        "key", F.col("_h.kv_id").alias("kv_id"), F.col("_h.sort_value").alias("sort_value"),
        F.col("_h.value").alias("value"))
    table = BatchTable(spark, f"{work}/table", "key string, kv_id bigint, sort_value bigint, value int")
    run_available(heads, f"{work}/checkpoint", append_changes(table))
    return table.newest(["key"])


def seller_snapshot_stream(spark: SparkSession, records: DataFrame, files: DataFrame, work: str) -> DataFrame:
    """The current record per seller key: the largest (file modified, pos, rec_id) seen, so an
    older version arriving late never replaces a newer one."""
    f = checked_broadcast(files.select(F.col("file_id").alias("_fid"), "modified"))
    recs = records.join(f, records["file_id"] == f["_fid"], "inner")
    newest = recs.groupBy("key").agg(F.max(F.struct("modified", "pos", "rec_id", "file_id")).alias("_m")).select(
        "key", F.col("_m.rec_id").alias("rec_id"), F.col("_m.file_id").alias("file_id"))
    table = BatchTable(spark, f"{work}/table", "key string, rec_id bigint, file_id bigint")
    run_available(newest, f"{work}/checkpoint", append_changes(table))
    return table.newest(["key"])


def hourly_key_counts_stream(spark: SparkSession, rows: DataFrame, work: str,
                             allowance: str | None = None) -> DataFrame:
    """Rows per key and UTC hour of ``emitted_at``.

    Without ``allowance`` every late row is still added to its own hour (windows already
    written are updated). With an allowance such as ``"2 hours"`` a watermark closes each hour
    once the stream has moved that far past it; later rows for a closed hour are dropped, and
    only closed hours are written.
    """
    src = rows if allowance is None else rows.withWatermark("emitted_at", allowance)
    counts = src.groupBy("key", F.window("emitted_at", "1 hour")).agg(F.count(F.lit(1)).alias("n")) \
        .select("key", F.col("window.start").alias("hour_start"), "n")
    table = BatchTable(spark, f"{work}/table", "key string, hour_start timestamp, n bigint")
    mode = "update" if allowance is None else "append"
    run_available(counts, f"{work}/checkpoint", append_changes(table), mode=mode)
    return table.newest(["key", "hour_start"])
