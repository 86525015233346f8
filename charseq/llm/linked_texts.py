"""Groups of things that hang together: components of a graph, and links between texts confirmed in tasks
of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charseq.session import materialize

BLOCK_TEXTS = 3000
BLOCK_WORDS = 4_000_000
"""Texts, and words in them, that a task takes from one cluster. A longer text is a block of its own."""

MAX_BITS = 1 << 27

Linker = Callable[[pd.DataFrame], np.ndarray]
"""For texts (``id``, ``text`` and further columns), the position of one text of each text's group."""


def connected(pairs: DataFrame) -> DataFrame:
    """``id``, ``label`` for rows ``id``, ``hub``: ids that meet at a hub, directly or through others, get
    one of these ids as their common label, and ids that meet no other have themselves.

    In each round every id follows the id that comes first among those it meets, in an order drawn
    anew for the round. Those that lead stand for the others from then on, so that even a long chain
    loses half of its ids in every round. Hubs with a single id left are done. It ends when no hub is
    left.
    """
    def open_hubs(rows: DataFrame, turn: int) -> DataFrame:
        first = F.min_by("id", F.struct(F.xxhash64("id", F.lit(turn)), "id"))
        return rows.groupBy("hub").agg(first.alias("lead"), F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("hub", "lead")

    turn = 0
    labels = materialize(pairs.select("id").distinct().withColumn("label", F.col("id")), "labels")
    rows = materialize(pairs.join(open_hubs(pairs, turn), "hub"), "hub_pairs")
    while not rows.isEmpty():
        leads = materialize(rows.groupBy("id").agg(
            F.min_by("lead", F.struct(F.xxhash64("lead", F.lit(turn)), "lead")).alias("to")), "leads")
        labels = materialize(labels.join(leads.select(F.col("id").alias("label"), "to"), "label", "left").select(
            "id", F.coalesce("to", "label").alias("label")), "labels")
        turn += 1
        rest = rows.join(leads, "id").select(F.col("to").alias("id"), "hub").distinct()
        rows = materialize(rest.join(open_hubs(rest, turn), "hub"), "hub_pairs")
    return labels


def likely_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` isn't among ``members``, so that few texts are shuffled
    to the join that decides.

    Ids are hashed to a bitmap with 32 bits for each member, at most ``MAX_BITS``, which every task
    gets. Beyond some hundred million members it lets ever more rows pass, but never loses one.
    """
    bits = min(MAX_BITS, 1 << max(15, (32 * members.count()).bit_length()))
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    part, bit = F.expr("place div 32768"), F.col("place") % 32768  # a bitmap of Spark has 32768 bits
    maps = members.select(place.alias("place")).groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("map"))
    found = rows.withColumn("place", place).withColumn("part", part).join(F.broadcast(maps), "part")
    byte = F.conv(F.hex(F.substr("map", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)


def _in_blocks(members: DataFrame, by: str, turn: int) -> DataFrame:
    """``members`` (``id``, ``n``, ...) with the number of ``blocks`` of their ``by`` and the ``block`` each is in."""
    sizes = members.groupBy(by).agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_WORDS)).cast("int").alias("blocks"))
    return members.join(sizes, by).withColumn("block", F.pmod(F.xxhash64("id", F.lit(turn)), F.col("blocks")).cast("int"))


def _linked(texts: DataFrame, groups: DataFrame, link: Linker) -> DataFrame:
    """``id``, ``hub`` for the texts that ``link`` finds in each group (``id``, ``key``, ...)."""
    def solve(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values("id", ignore_index=True)
        return pd.DataFrame({"id": group["id"], "key": group["key"], "first": group["id"].to_numpy()[link(group)]})

    kind = groups.schema["key"].dataType.simpleString()
    found = likely_members(texts, groups.select("id")).join(groups, "id").groupBy("key").applyInPandas(solve, f"id long, key {kind}, first long")
    return found.select("id", F.xxhash64("key", "first").alias("hub"))


def confirmed_groups(texts: DataFrame, clusters: DataFrame, link: Linker) -> DataFrame:
    """``id``, ``label`` of the texts that hang together over links inside their cluster.

    ``texts`` has ``id`` and ``text``; ``clusters`` has ``id``, ``label``, ``n`` (the size of the text) and what else
    ``link`` needs. Most clusters fit one block, where all texts are compared. Larger ones take three
    steps, so that the texts of one large group of near copies don't all meet each other:

    1. Texts are compared inside each block.
    2. One text of each group found there is compared with those of other blocks.
    3. The largest group of each cluster by now is compared with the texts outside it, and these
       with each other, in pairs of blocks.
    """
    more = [c for c in clusters.columns if c not in ("id", "label", "n")]
    own = materialize(_in_blocks(clusters, "label", 0), "blocks")
    key = F.struct("label", "block", F.lit(-1).alias("other")).alias("key")
    hubs = materialize(_linked(texts, own.select("id", key, *more), link), "links")
    large = own.where("blocks > 1").select("id", "label", "n", *more)
    if large.isEmpty():
        return connected(hubs)

    first = hubs.join(large, "id").groupBy("label", "hub").agg(F.min(F.struct("id", "n", *more)).alias("first")).select("label", "first.*")
    firsts = _in_blocks(first, "label", 1).select("id", key, *more)
    hubs = materialize(hubs.union(_linked(texts, firsts, link)), "links")
    labels = connected(hubs)

    groups = materialize(large.join(labels.withColumnRenamed("label", "group"), "id"), "groups")
    sizes = groups.groupBy("label", "group").agg(F.count("*").alias("size"))
    main = sizes.groupBy("label").agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    if main.isEmpty():
        return labels
    rest = groups.join(main, "label").select("id", "n", *more, F.struct("label", (F.col("group") == F.col("main")).alias("inside")).alias("side"))
    rest = materialize(_in_blocks(rest, "side", 2).select("id", "side.*", "block", "blocks", *more), "sides")
    outside = rest.where("not inside").groupBy("label").agg(F.max("blocks").alias("outer"))
    inside = rest.where("inside").groupBy("label").agg(F.max("blocks").alias("inner"))
    # Blocks of the main group come first. Each pair of blocks is one task, but for two of the main group.
    numbered = rest.join(outside, "label").join(inside, "label").withColumn(
        "block", F.col("block") + F.when(F.col("inside"), 0).otherwise(F.col("inner")))
    every = F.sequence(F.when(F.col("inside"), F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    pairs = numbered.select("*", F.explode(every).alias("with")).select("id", *more, F.struct(
        "label", F.least("block", "with").alias("block"), F.greatest("block", "with").alias("other")).alias("key"))
    return connected(materialize(hubs.union(_linked(texts, pairs, link)), "links"))
