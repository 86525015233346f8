"""Named queries over the keyed table ``key_values``: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charseq.operators import keyed as K
from charseq.session import fresh_path, materialize
from charseq.sinks.text import (read_key_value_text, read_runs, write_json_lines,
                                write_key_value_text, write_run_directory, key_value_line)
from charseq.sources.tables import read_table


def _kv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_values")


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct byte-exact key."""
    return K.distinct_keys(_kv(spark, data_dir), "key")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key, every delivery counted."""
    return K.count_by_key(_kv(spark, data_dir), "key")


def group_ordered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's non-null sort values ascending, duplicates kept, and their number."""
    return K.group_ordered_values(_kv(spark, data_dir), "key", "sort_value")


def group_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the row with the smallest sort value (ties: smallest row id)."""
    out = K.group_first_row(_kv(spark, data_dir), "key", ["sort_value", "kv_id"], ["value"])
    return out.select("key", "kv_id", "sort_value", "value")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows in key order with their output position; the row id breaks ties."""
    rows = _kv(spark, data_dir).select("kv_id", "key", "sort_value")
    return K.sort_by_key(rows, "key", tiebreak=["kv_id"]).select("kv_id", "key", "sort_value", "pos")


def secondary_sort(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Rows hash-partitioned by key into ``partitions`` parts, sorted by key and sort value."""
    rows = _kv(spark, data_dir).where(F.col("sort_value").isNotNull()).select("kv_id", "key", "sort_value")
    return K.secondary_sort(rows, "key", ["sort_value"], partitions).select(
        "kv_id", "key", "sort_value", "part", "pos")


def with_random_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible uniform integer 0..99 per row from seed 42 and the row id."""
    rows = _kv(spark, data_dir).select("kv_id", "key")
    return K.with_random_value(rows, "kv_id", bound=100, seed=42)


def key_count_and_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, its row count, smallest sort value and rows tied at that value."""
    return K.count_and_head(_kv(spark, data_dir), "key", "sort_value")


def key_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, smallest and largest sort values, ties at both ends and null rows."""
    return K.key_extremes(_kv(spark, data_dir), "key", "sort_value")


def ordered_values_with_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with its rank in its key's ascending sort-value order and the group size."""
    out = K.rank_within_key(_kv(spark, data_dir).select("kv_id", "key", "sort_value"), "key", "sort_value")
    return out.select("kv_id", "key", "sort_value", "rank", "group_size")


def key_value_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row id with its copy count, written as a table and read back."""
    out = K.dedup_by_id(_kv(spark, data_dir), "kv_id")
    path = fresh_path(spark, "key_values_dedup")
    out.write.mode("errorifexists").parquet(path)
    return out.sparkSession.read.parquet(path).select(
        "kv_id", "key", "sort_value", "value", "src_file", "emitted_at", "n_copies")


def distinct_keys_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map-output file: rows, distinct keys and the top key's share of rows."""
    return K.keys_per_group(_kv(spark, data_dir), "src_file", "key")


def key_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of both keyed tables that differ only in case or surrounding white space."""
    keys = _kv(spark, data_dir).select("key").unionByName(
        read_table(spark, data_dir, "seller_records").select("key"))
    return K.key_variant_groups(keys).select("norm", "variants", "n_rows")


def ordered_values_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's ascending sort values as one JSON object per line, written and read back."""
    groups = K.group_ordered_values(_kv(spark, data_dir), "key", "sort_value")
    lines = groups.select(F.to_json(F.struct("key", "values")).alias("json"))
    path = write_json_lines(lines, fresh_path(spark, "ordered_values"))
    back = spark.read.text(path).select(F.col("value").alias("line"))
    return back.select(F.get_json_object("line", "$.key").alias("key"), "line")


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct key count (1% relative standard deviation)."""
    return _kv(spark, data_dir).agg(F.approx_count_distinct("key", 0.01).cast("long").alias("n_est"))


def approx_distinct_keys_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map-output file: exact rows and an estimate of distinct keys."""
    return _kv(spark, data_dir).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("key", 0.01).cast("long").alias("n_keys_est"))


def approx_heavy_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counts are combined map-side per key and written once; the table's row count is the sum
    of those counts, so the large table is read a single time and only one number comes to the
    driver to set the threshold.
    """
    counts = materialize(K.count_by_key(_kv(spark, data_dir), "key", "n_est"), "heavy_key_counts")
    total = counts.agg(F.sum("n_est")).first()[0] or 0
    return counts.where(F.col("n_est") >= F.lit(share * total)).select("key", "n_est")


def approx_median_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: the non-null row count and a median sort value (the lower median)."""
    return K.median_per_key(_kv(spark, data_dir), "key", "sort_value").select("key", "n", "median_est")


def sink_key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key row counts written as ``key TAB n`` text and read back."""
    counts = K.count_by_key(_kv(spark, data_dir), "key")
    path = write_key_value_text(counts, fresh_path(spark, "key_counts"), "key", "n")
    return read_key_value_text(spark, path)


def sink_run_directory(spark: SparkSession, data_dir: str,
                       run_ids: tuple[int, int] = (1767225600000, 1767225600001)) -> DataFrame:
    """Two runs of the per-key counts, each under ``base/<run id>``, read back per run."""
    counts = materialize(K.count_by_key(_kv(spark, data_dir), "key"), "key_counts")
    base = fresh_path(spark, "key_count_runs")
    for rid in run_ids:
        write_run_directory(counts, base, key_value_line("key", "n"), run_id=rid)
    rows = read_runs(spark, base)
    return rows.select("run_id",
                       F.regexp_extract("line", r"(?s)^(.*)\t[^\t]*$", 1).alias("key"),
                       F.regexp_extract("line", r"\t([^\t]*)$", 1).cast("long").alias("n"))
