"""Shards of near equal size, cut from the key order of all documents at sampled splitters.

Documents are ordered by the hash of their text, then by id, so equal texts are neighbours.
The steps:

1. one pass over the texts writes a small row for each document (hash, id, size);
2. keys are drawn with a chance in proportion to the size of their row, and quantiles of the
   draws split the key order into ranges that a task can sort;
3. the exact size of every range is measured; ranges that turn out overfull (a text with very
   many copies, or an unlucky sample) are divided again, now by id as well;
4. exact running totals inside the few ranges where a shard ends give the cuts between shards;
5. every range of texts is sorted by one task and written to its shard.

What the driver holds is in proportion to the number of ranges, at most ``max_ranges``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charseq.session import fresh_path, materialize

ROW_BYTES = 8
"""What a row weighs besides its text."""

_FIRST_ID = -(1 << 63)
DRAWS_PER_RANGE = 32


def row_size(text: Column) -> Column:
    """UTF-8 bytes of ``text`` (none for null) plus ``ROW_BYTES``."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


class Splitters:
    """Sorted keys (hash, id); range r holds the rows from splitter r - 1 up to before splitter r."""

    def __init__(self, keys: list[tuple[int, int]]):
        self.keys = sorted(set(keys))
        self.hashes = np.array([k for k, _ in self.keys], dtype=np.int64)
        self.ids = np.array([i for _, i in self.keys], dtype=np.int64)

    def __len__(self) -> int:
        return len(self.keys) + 1

    def locate(self, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Number of the range that each row falls into."""
        first = np.searchsorted(self.hashes, hashes, "left")
        after = np.searchsorted(self.hashes, hashes, "right")
        for h in np.unique(hashes[first < after]):  # hashes that are splitters themselves
            at = np.flatnonzero(hashes == h)
            lo, hi = first[at[0]], after[at[0]]
            first[at] = lo + np.searchsorted(self.ids[lo:hi], ids[at], "right")
        return first.astype(np.int32)

    def column(self, df: DataFrame, hash_col: str, id_col: str) -> Column:
        shared = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("int")
        def locate(hashes: pd.Series, ids: pd.Series) -> pd.Series:
            return pd.Series(shared.value.locate(hashes.to_numpy(), ids.to_numpy()))

        return locate(F.col(hash_col), F.col(id_col))


def _draw(keys: DataFrame, step: float, seed: int, names: list[str]) -> list:
    """Keys drawn once for each ``step`` bytes on average, with what each stands for.

    The draw depends on the key and the seed alone, so a repeated task draws the same rows.
    """
    chance = F.shiftrightunsigned(F.xxhash64("hash", "id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    weight = F.greatest(F.col("size").cast("double"), F.lit(step))
    return keys.where(chance * step < F.col("size")).select(*names, weight.alias("weight")).collect()


def _quantiles(draws: list, n_ranges: int) -> list[tuple[int, int]]:
    """Up to ``n_ranges - 1`` of the drawn keys that divide their weight evenly."""
    if not draws or n_ranges < 2:
        return []
    draws = sorted(draws)
    total = np.cumsum([w for _, _, w in draws])
    at = np.searchsorted(total, total[-1] * np.arange(1, n_ranges) / n_ranges)
    return [draws[i][:2] for i in np.minimum(at, len(draws) - 1)]


def split_keys(keys: DataFrame, n_shards: int, range_bytes: int = 64 << 20, max_ranges: int = 50_000,
               seed: int = 0, slack: float = 0.01) -> tuple[Splitters, list[tuple[int, int]]]:
    """Splitters for rows (``hash``, ``id``, ``size``), and the first key of every shard but shard 0.

    A shard ends where its share of all bytes is reached. The cut moves to the nearest edge of a
    group of equal texts if that moves at most ``slack`` of a share.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total:
        return Splitters([]), []
    n_ranges = int(min(max_ranges, max(4 * n_shards, total // range_bytes)))
    draws = _draw(keys, total / (n_ranges * DRAWS_PER_RANGE), seed, ["hash"])
    splitters = Splitters(_quantiles([(h, _FIRST_ID, w) for h, w in draws], n_ranges))

    def measured() -> dict[int, int]:
        return dict(keys.groupBy(splitters.column(keys, "hash", "id").alias("range")).agg(F.sum("size")).collect())

    sizes = measured()
    for attempt in range(1, 5):  # each round divides what is overfull by the number of ranges it should be
        overfull = {r: n for r, n in sizes.items() if n > 2 * total / n_ranges}
        if not overfull:
            break
        inside = keys.where(splitters.column(keys, "hash", "id").isin(list(overfull)))
        draws = _draw(inside, total / (n_ranges * DRAWS_PER_RANGE), seed + attempt, ["hash", "id"])
        at = splitters.locate(np.array([d[0] for d in draws], np.int64), np.array([d[1] for d in draws], np.int64))
        more = [k for r, n in overfull.items() for k in _quantiles(
            [tuple(d) for d, i in zip(draws, at, strict=True) if i == r], 1 + int(n * n_ranges // total))]
        if not set(more) - set(splitters.keys):
            break  # what is left are single long rows
        splitters = Splitters(splitters.keys + more)
        sizes = measured()

    ends = np.cumsum([sizes.get(r, 0) for r in range(len(splitters))])
    targets = [total * s // n_shards for s in range(1, n_shards)]
    by_range: dict[int, list[int]] = {}
    for t in targets:
        by_range.setdefault(int(np.searchsorted(ends, t)), []).append(t)
    wanted = keys.sparkSession.createDataFrame(
        [(r, int(ends[r] - sizes.get(r, 0)), t) for r, ts in by_range.items() for t in ts],
        "range int, before long, target long")
    inside = keys.withColumn("range", splitters.column(keys, "hash", "id")).where(F.col("range").isin(list(by_range)))
    order = Window.partitionBy("range").orderBy("hash", "id")
    running = inside.select(
        "range", "hash", "id", (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))).alias("run"),
        (F.lag("hash").over(order).eqNullSafe(F.col("hash"))).alias("same"))
    off = F.abs(F.coalesce("run", F.lit(0)) + F.col("before") - F.col("target"))
    # An edge within the slack wins against every cut through a group.
    cost = F.when(F.col("same"), off + F.lit(int(slack * total / n_shards))).otherwise(off)
    cuts = (running.join(F.broadcast(wanted), "range").groupBy("target")
            .agg(F.min_by(F.struct("hash", "id"), F.struct(cost, "hash", "id")).alias("cut")).collect())
    found = {target: (cut["hash"], cut["id"]) for target, cut in cuts}
    starts = [found[t] for t in targets]
    return Splitters(splitters.keys + starts), starts


def write_shards(docs: DataFrame, path: str, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                 **options) -> DataFrame:
    """Write ``docs`` to ``path`` as ``n_shards`` folders ``shard=N`` whose texts have near equal
    bytes, and return the written rows.

    Rows get ``shard`` (from 0) and ``slot`` (their place in the shard, from 0 without gaps).
    Input columns with these names are left out. ``options`` go to :func:`split_keys`.

    Null texts weigh as much as empty ones and stay null. Null ids come first among equal texts.
    Rows that repeat both id and text always share a shard. Fewer rows than shards leave shards
    empty, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.drop("shard", "slot")
    key = {"_hash": F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))),
           "_id": F.coalesce(F.col(id_col).cast("long"), F.lit(_FIRST_ID))}
    keys = materialize(rows.select(key["_hash"].alias("hash"), key["_id"].alias("id"),
                                   row_size(F.col(text_col)).alias("size")), "shard_keys")
    splitters, starts = split_keys(keys, n_shards, **options)

    counts = dict(keys.groupBy(splitters.column(keys, "hash", "id").alias("range")).count().collect())
    first = splitters.locate(np.array([h for h, _ in starts], np.int64), np.array([i for _, i in starts], np.int64))
    plan, before = [], {}
    for r in range(len(splitters)):
        shard = int(np.searchsorted(first, r, "right"))
        plan.append((r, shard, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + counts.get(r, 0)
    ranges = spark.createDataFrame(plan, "_range int, shard int, _before long")

    keyed = rows.withColumns(key)
    ranged = keyed.withColumn("_range", splitters.column(keyed, "_hash", "_id")).join(F.broadcast(ranges), "_range")
    in_order = ranged.repartitionById(len(splitters), F.col("_range")).sortWithinPartitions("shard", "_hash", "_id")
    in_range = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # a task's rows are one range
    (in_order.withColumn("slot", F.col("_before") + in_range).drop("_hash", "_id", "_range", "_before")
     .write.partitionBy("shard").parquet(path))
    written = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return spark.read.schema(f"{written}, slot long, shard int").parquet(path)


def sharded(docs: DataFrame, n_shards: int, **options) -> DataFrame:
    """:func:`write_shards` into a new folder of the shared work folder."""
    return write_shards(docs, fresh_path(docs.sparkSession, "shards"), n_shards, **options)
