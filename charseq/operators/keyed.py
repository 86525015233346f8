"""Operators on keyed rows: a text grouping key and a 64-bit ordering value.

Keys compare byte-exact (Spark's default binary collation orders strings by UTF-8 bytes), and
every aggregate here is built so that a hot key, one holding a large share of all rows, never
has to sit whole in one task: rows are first combined per (key, value) on the map side, and
only those partial counts are shuffled by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charseq.functions.positions import with_global_position, with_partition_position, with_running_total
from charseq.session import materialize


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def distinct_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per distinct key; Spark combines map-side before the shuffle."""
    return df.select(*_cols(keys)).distinct()


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key as a 64-bit count; any ordering part of a composite key is ignored."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Rows per (key, value): the map-side pre-aggregate that the other group operators share.

    Shuffling on (key, value) spreads a hot key over many partitions, and repeated values
    (sort values are mostly small integers with many ties) collapse before any per-key step.
    """
    return df.groupBy(*_cols(keys), value).agg(F.count(F.lit(1)).alias("_c"))


def group_ordered_values(df: DataFrame, keys: str | Sequence[str], value: str,
                         values_name: str = "values", n_name: str = "n") -> DataFrame:
    """Each key's non-null values in ascending order, duplicates kept, with the list length.

    Only distinct (value, count) pairs are collected per key; the list is expanded from them
    at the end, so the per-key state grows with the number of distinct values, not rows.
    """
    keys = _cols(keys)
    counts = value_counts(df.where(F.col(value).isNotNull()), keys, value)
    grouped = counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_c").alias("c"))))
        .alias("_vc"),
        F.sum("_c").alias(n_name))
    expanded = F.flatten(F.transform("_vc", lambda x: F.array_repeat(x["v"], x["c"].cast("int"))))
    return grouped.select(*keys, expanded.alias(values_name), n_name)


def group_first_row(df: DataFrame, keys: str | Sequence[str], order: Sequence[str],
                    payload: Sequence[str] = ()) -> DataFrame:
    """The head of each ordered group: per key, the row with the smallest ``order`` tuple.

    Rows with a null in the first ordering column are ignored. ``min`` over a struct is a
    partial aggregate, so each map task forwards one candidate per key.
    """
    keys, order, payload = _cols(keys), list(order), list(payload)
    head = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_h")
    grouped = df.where(F.col(order[0]).isNotNull()).groupBy(*keys).agg(head)
    return grouped.select(*keys, *[F.col("_h")[c].alias(c) for c in order + payload])


def count_and_head(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Per key: all rows ``n``, the smallest non-null value ``head`` and ``n_at_head``."""
    keys = _cols(keys)
    counts = value_counts(df, keys, value)
    live = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_c").alias("c")))
    g = counts.groupBy(*keys).agg(F.sum("_c").alias("n"), F.min(live).alias("_lo"))
    return g.select(*keys, "n", F.col("_lo.v").alias("head"),
                    F.coalesce(F.col("_lo.c"), F.lit(0)).alias("n_at_head"))


def key_extremes(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Per key: smallest and largest non-null value, rows tied at each end, and null rows."""
    keys = _cols(keys)
    counts = value_counts(df, keys, value)
    live = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_c").alias("c")))
    g = counts.groupBy(*keys).agg(
        F.min(live).alias("_lo"), F.max(live).alias("_hi"),
        F.sum(F.when(F.col(value).isNull(), F.col("_c")).otherwise(0)).alias("n_null"))
    return g.select(*keys,
                    F.col("_lo.v").alias("min_value"), F.col("_hi.v").alias("max_value"),
                    F.coalesce(F.col("_lo.c"), F.lit(0)).alias("n_min"),
                    F.coalesce(F.col("_hi.c"), F.lit(0)).alias("n_max"),
                    F.col("n_null").cast("long").alias("n_null"))


def rank_within_key(df: DataFrame, keys: str | Sequence[str], value: str,
                    rank_name: str = "rank", size_name: str = "group_size") -> DataFrame:
    """Each row with its rank among its key's values (ties share a rank, next rank skips).

    The rank is 1 + the number of the key's rows with a smaller value. Rows are first counted
    per (key, value); a running total over those counts in (key, value) order, computed over
    balanced range partitions, minus the total where the key starts, gives the rank. No step
    groups a key's distinct values in one task, and the rows join back on (key, value), which
    spreads even a hot key.
    """
    keys = _cols(keys)
    rows = df.where(F.col(value).isNotNull())
    counts = value_counts(rows, keys, value)
    ranked = with_running_total(counts, [*keys, value], "_c", "_before")
    # Written first, so that a hot key's side of the join below comes straight from its exchange
    # and adaptive execution can split it.
    per_key = materialize(ranked.groupBy(*keys).agg(
        F.min("_before").alias("_start"), F.sum("_c").alias(size_name)), "per_key")
    ranks = ranked.join(per_key, keys).select(
        *keys, value, (F.col("_before") - F.col("_start") + 1).alias(rank_name), size_name)
    return rows.join(ranks, [*keys, value], "inner")


def sort_by_key(df: DataFrame, keys: str | Sequence[str], tiebreak: Sequence[str] = (),
                pos_name: str = "pos") -> DataFrame:
    """All rows in ascending key order with their 1-based output position.

    Rows with equal keys may come in any order; a ``tiebreak`` column lets the range
    partitioner split a hot key over several partitions instead of one.
    """
    return with_global_position(df, [*_cols(keys), *tiebreak], pos_name)


def secondary_sort(df: DataFrame, keys: str | Sequence[str], order: Sequence[str],
                   partitions: int | None = None) -> DataFrame:
    """Hash-partition on the key alone and sort each partition by key, then ``order``.

    This is the shuffle of a secondary sort: every row of a key lands in one partition, so a
    hot key makes one partition as large as the key itself, by the definition of the operator.
    Adds ``part`` (0-based partition) and ``pos`` (1-based position inside it); the partition
    count defaults to ``spark.sql.shuffle.partitions``.
    """
    keys = _cols(keys)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = df.repartition(partitions, *keys).sortWithinPartitions(*keys, *order)
    return with_partition_position(shuffled, "part", "pos")


def with_random_value(df: DataFrame, id_cols: str | Sequence[str] | None, bound: int = 100,
                      seed: int | None = 42, name: str = "random_value") -> DataFrame:
    """A uniform integer in [0, bound) per row.

    With ``id_cols`` the value is xxhash64 of the seed and the row id: it survives
    repartitioning, reruns and lost executors, and repeated deliveries of a row get the same
    value. Without ``id_cols`` it is ``rand(seed)``, which depends on the partitioning.
    """
    if id_cols is None:
        return df.withColumn(name, F.floor(F.rand(seed) * bound).cast("int"))
    h = F.xxhash64(F.lit(seed or 0).cast("long"), *[F.col(c) for c in _cols(id_cols)])
    return df.withColumn(name, F.pmod(h, F.lit(bound)).cast("int"))


def dedup_by_id(df: DataFrame, id_col: str, copies_name: str = "n_copies") -> DataFrame:
    """One row per id, for rows whose repeats are whole copies; counts the copies."""
    others = [c for c in df.columns if c != id_col]
    return df.groupBy(id_col).agg(*[F.any_value(c).alias(c) for c in others],
                                  F.count(F.lit(1)).alias(copies_name))


def keys_per_group(df: DataFrame, group: str, key: str) -> DataFrame:
    """Per group: rows, distinct keys and the largest single key's share of the rows."""
    counts = df.groupBy(group, key).agg(F.count(F.lit(1)).alias("_c"))
    g = counts.groupBy(group).agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
                                  F.max("_c").alias("_top"))
    return g.select(group, "n_rows", "n_keys", (F.col("_top") / F.col("n_rows")).alias("hot_share"))


def normalized_key(col: Column | str) -> Column:
    """A key without surrounding white space (Unicode White_Space, so U+3000 too), lower-cased.

    Each character is mapped alone: capital sigma to the usual small one also at the end of a
    word, and dotted capital I to i, unlike what ``lower`` does with whole words."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.lower(F.translate(trimmed, "\u03a3\u0130", "\u03c3i"))


def key_variant_groups(keys: DataFrame, key: str = "key") -> DataFrame:
    """Norms shared by two or more byte-distinct keys, with the variants and their row count."""
    per_key = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    g = (per_key.groupBy(normalized_key(key).alias("norm"))
         .agg(F.sort_array(F.collect_list(key)).alias("variants"), F.sum("_c").alias("n_rows")))
    return g.where(F.size("variants") >= 2)


def median_per_key(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Per key: the non-null row count ``n`` and ``median_est``, the key's lower median value.

    Built on the (key, value) count table and the same balanced running total as
    :func:`rank_within_key`: the median is the value whose counts first reach half the key's
    rows. The result is an actual value of the key with all 64 bits (a quantile sketch would
    pass values through doubles), and no step holds a key's distinct values in one task.
    """
    keys = _cols(keys)
    counts = value_counts(df.where(F.col(value).isNotNull()), keys, value)
    ranked = with_running_total(counts, [*keys, value], "_c", "_before")
    per_key = materialize(ranked.groupBy(*keys).agg(F.min("_before").alias("_start"), F.sum("_c").alias("n")), "per_key")
    j = ranked.join(per_key, keys)
    inside = F.col("_before") - F.col("_start")
    hit = j.where((inside * 2 < F.col("n")) & ((inside + F.col("_c")) * 2 >= F.col("n")))
    return hit.select(*keys, "n", F.col(value).alias("median_est"))
