"""Global 1-based positions along a total order, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charseq.session import materialize

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """Sort ``df`` by ``order`` and add ``name``, the 1-based rank of each row in that order.

    The sort is a range-partitioned ``orderBy``; within each sorted partition the row index comes
    from ``monotonically_increasing_id`` (partition id in the high bits, row index in the low 33
    bits). A one-row-per-partition count table gives each partition its offset, so no step ever
    holds more than one partition of rows, whatever the size of the input. The sorted rows are
    written once to the shared work folder first, so that both passes see the same rows with
    the same ids.
    """
    return written_position(df.orderBy(*order), name)


def written_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """``df``, written once, with ``name``: the 1-based place of each row, partition after partition."""
    sorted_df = materialize(df.withColumn("_mid", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright(F.col("_mid"), 33)
    counts = (sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")))
    # One row per partition: the running total is tiny whatever the data size.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = (sorted_df.join(F.broadcast(offsets), part == F.col("_part"), "left")
           .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0))
                       + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
           .drop("_mid", "_part", "_offset"))
    return out


def with_partition_position(df: DataFrame, part_name: str = "part", pos_name: str = "pos") -> DataFrame:
    """Tag rows with their partition number and 1-based position inside it, in current order."""
    return (df.withColumn("_mid", F.monotonically_increasing_id())
            .withColumn(part_name, F.spark_partition_id())
            .withColumn(pos_name, F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
            .drop("_mid"))


def with_running_total(df: DataFrame, order: list[Column | str], weight: str,
                       name: str = "before") -> DataFrame:
    """Sort ``df`` by ``order`` and add ``name``: the sum of ``weight`` over all rows before
    each row in that order (0 for the first).

    Like :func:`with_global_position`, but weighted and without any window whose partition
    could grow with one key: the running sum inside each range partition is a window over that
    partition alone (range partitions are balanced by sampling), and partition totals give the
    offsets.
    """
    sorted_df = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()),
                            "sorted_weighted")
    part = F.shiftright(F.col("_mid"), 33)
    sorted_df = sorted_df.withColumn("_part", part)
    inside = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    totals = sorted_df.groupBy("_part").agg(F.sum(weight).alias("_t"))
    offsets = totals.select(
        "_part", F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"))
    out = (sorted_df.withColumn("_run", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
           .join(F.broadcast(offsets), "_part", "left")
           .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_run"))
           .drop("_mid", "_part", "_offset", "_run"))
    return out
