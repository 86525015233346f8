"""Texts that share most of their five-word shingles, found by filtering under several token orders.

Two texts link if their sets of shingles have a Jaccard similarity of at least ``LINK``. If they
do, then under *every* total order of shingles they share one near the front of both sets. Each
order is therefore a filter that loses no link, and candidates must pass all of them:

1. **Hash order.** Every text shows some 30 % of its shingles, those with the smallest hashes.
   Linked texts have at least 8 % of all in common there, so texts whose shown shingles are mostly
   their own drop out at once: nearly all of them.
2. **Rare first, ties broken by different hashes.** Of the shown shingles, each text keeps the
   rarest prefix under each order. Texts that share prefix shingles, directly or through others,
   form a cluster; clusters of one order are split by the next. Frequent lines and passages come
   last in these orders, so they don't bring texts together.
3. **Verification.** Inside a cluster all shingles of the whole texts are compared exactly, in blocks
   of bounded size. Each task returns only which texts hang together, never pairs.

Texts with the same set of shingles are represented by the one with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charseq.llm.linked_texts import confirmed_groups, connected
from charseq.llm.words import ASCII_SPACE, WordRule, mix
from charseq.session import materialize

SHINGLE_WORDS = 5
LINK = (4, 5)
"""The similarity from which texts link, as a fraction."""

TIE_BREAKS = 2
TEXTS_AT_ONCE = 1000

_WORDS = WordRule(ASCII_SPACE)
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
"""Odd factors, so that a shingle depends on the order of its words."""


def least_overlap(n: np.ndarray) -> np.ndarray:
    """Shingles that a set of ``n`` has in common with any linked set, at least."""
    return -(-n * LINK[0] // LINK[1])


def shared_at_front(n: np.ndarray) -> np.ndarray:
    """How many shingles a set of ``n`` must share at its front with a linked set that isn't smaller.

    Small sets are held to all that they must have in common, since a single frequent phrase is
    a good part of them."""
    return np.maximum(n // 10, np.minimum(least_overlap(n), 50))


def shown(n: np.ndarray) -> np.ndarray:
    """How many of the smallest shingles a set shows, so that linked sets share at least
    ``shared_at_front`` of the smaller set's size there."""
    return n - least_overlap(n) + shared_at_front(n)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The sorted set of shingle hashes (54 bits) of each text, one after another, and their offsets,
    for ``TEXTS_AT_ONCE`` texts at a time. The first number tells which text comes first.

    A text with fewer than five words has its whole sequence of words as its only shingle."""
    for begin in range(0, len(texts), TEXTS_AT_ONCE):
        words, at = _WORDS.hashes(texts.slice(begin, TEXTS_AT_ONCE))
        n = np.diff(at)
        count = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, 0)
        hashes = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
        for i in range(SHINGLE_WORDS):
            hashes += words[i:i + len(hashes)] * _PLACES[i]
        starts = np.zeros(len(words) + 1, np.int8)  # 1 where a text's shingles start, -1 behind them
        np.add.at(starts, at[:-1][count > 0], 1)
        np.add.at(starts, (at[:-1] + count)[count > 0], -1)
        hashes = hashes[np.cumsum(starts[:len(hashes)], dtype=np.int8) > 0]
        of = np.repeat(np.arange(len(n), dtype=np.uint64), count)
        short = np.flatnonzero((n > 0) & (count == 0))
        whole = [sum((int(w) * int(c) for w, c in zip(words[at[t]:at[t + 1]], _PLACES)), int(n[t])) % 2 ** 64 for t in short]
        keys = np.concatenate([of, short.astype(np.uint64)]) << np.uint64(54)
        keys |= mix(np.concatenate([hashes, np.array(whole, np.uint64)])) >> np.uint64(10)
        keys.sort()
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        offsets = np.searchsorted(keys, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(54))
        yield begin, keys & np.uint64((1 << 54) - 1), offsets


def _set_table(rows: DataFrame) -> DataFrame:
    """``id``, size and fingerprint (two sums over the set) of every text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, hashes, at in shingle_sets(batch.column(1)):
                sums = [np.append(np.uint64(0), np.cumsum(h)) for h in (mix(hashes), mix(~hashes))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(at) - 1), pa.array(np.diff(at)),
                     *(pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums)], ["id", "n", "a", "b"])

    return rows.mapInArrow(read, "id long, n long, a long, b long")


def _shown_shingles(rows: DataFrame) -> DataFrame:
    """``id``, ``token`` for the shingles that each text shows. Of equal sets that a task reads at once,
    only the one with the smallest id shows any."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for begin, hashes, at in shingle_sets(batch.column(1)):
                ids, n = all_ids[begin:begin + len(at) - 1], np.diff(at)
                total = np.append(np.uint64(0), np.cumsum(mix(hashes)))
                total = total[at[1:]] - total[at[:-1]]
                order = np.lexsort((ids, total, n))
                first = np.ones(len(n), bool)
                first[order[1:]] = (total[order[1:]] != total[order[:-1]]) | (n[order[1:]] != n[order[:-1]])
                kept = np.where(first & (n > 0), shown(n), 0)
                place = np.arange(kept.sum()) - np.repeat(np.cumsum(kept) - kept, kept) + np.repeat(at[:-1], kept)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, kept), pa.int64()), pa.array(hashes[place].view(np.int64))], ["id", "token"])

    return rows.mapInArrow(read, "id long, token long")


def _common(of: np.ndarray, token: np.ndarray, n: int) -> np.ndarray:
    """How many tokens each two of ``n`` sets share, for (set, token) rows sorted by token.

    Tokens of a few sets count pair by pair, all others with a matrix product."""
    seen = np.bincount(token)
    start = np.cumsum(seen) - seen
    common = np.zeros(n * n, np.int64)
    for size in range(2, 9):
        sets = of[start[seen == size][:, None] + np.arange(size)]
        if len(sets):
            common += np.bincount((sets[:, :, None] * n + sets[:, None, :]).ravel(), minlength=n * n)
    common = common.reshape(n, n)
    many = np.flatnonzero(seen > 8)
    number = np.cumsum(seen > 8) - 1
    rows = (seen > 8)[token]
    of, token = of[rows], number[token[rows]]
    for at in range(0, len(many), 2048):
        lo, hi = np.searchsorted(token, [at, at + 2048])
        has = np.zeros((n, min(2048, len(many) - at)), np.float32)
        has[of[lo:hi], token[lo:hi] - at] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the position of the first one it hangs together with over links."""
    n = np.array([len(s) for s in sets], np.int64)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    overlap = _common(np.repeat(np.arange(len(sets)), n)[order], token[order], len(sets))
    np.fill_diagonal(overlap, n)
    links = LINK[1] * overlap >= LINK[0] * (n[:, None] + n[None, :] - overlap)
    group = np.full(len(sets), -1)
    for i in range(len(sets)):
        if group[i] < 0:
            group[i], front = i, np.array([i])
            while len(front):
                front = np.flatnonzero(links[front].any(0) & (group < 0))
                group[front] = i
    return group


def _linked(group: pd.DataFrame) -> np.ndarray:
    return linked_groups([h[a:b] for _, h, at in shingle_sets(pa.array(group["text"], pa.string())) for a, b in zip(at, at[1:])])


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id
    that can be reached over links, its own included.

    Words stand between ASCII white space, with A-Z in lower case. Null, empty and blank texts have
    no shingles and link with nothing. Rows with a null id get a null component and link with
    nothing. Rows that repeat an id should repeat the text as well; they get the same component.
    Other columns aren't read. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = materialize(_set_table(rows), "shingle_sets")
    same = ["n", "a", "b"]
    classes = materialize(sets.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first")), "set_classes")

    known = rows.where("id is not null")
    repeated = materialize(_shown_shingles(known).groupBy("token").agg(F.count("*").alias("df")).where("df > 1"), "repeated")
    overlap = lambda size: F.ceil(size * LINK[0] / LINK[1])
    smallest = overlap(F.col("n"))  # of all sets that could link
    shared = F.greatest(F.floor(smallest / 10), F.least(overlap(smallest), F.lit(50)))  # shared_at_front
    fronts = (_shown_shingles(known).join(repeated, "token").groupBy("id")
              .agg(F.collect_set(F.struct("df", "token")).alias("front"))
              .join(classes.select(F.col("first").alias("id"), "n"), "id")
              .withColumn("prefix", F.size("front") - shared.cast("int") + 1).where("prefix > 0").drop("n"))
    fronts = materialize(fronts, "fronts")

    clusters = fronts.select("id", F.lit(0).cast("long").alias("label"))
    for order in range(TIE_BREAKS):
        in_order = F.array_sort(F.transform("front", lambda t: F.struct(
            t["df"].alias("df"), F.xxhash64(t["token"], F.lit(order)).alias("place"))))
        prefixes = fronts.join(clusters, "id").select(
            "id", "label", F.explode(F.slice(in_order, F.lit(1), F.col("prefix"))).alias("t"))
        hubs = prefixes.select("id", F.xxhash64("label", "t.place").alias("hub"))
        clusters = connected(hubs)
        sizes = clusters.groupBy("label").count().where("count > 1")
        clusters = materialize(clusters.join(sizes, "label", "left_semi"), "clusters")

    groups = confirmed_groups(known, clusters.join(classes.select(F.col("first").alias("id"), "n"), "id"), _linked)
    smallest = groups.groupBy("label").agg(F.min("id").alias("component"))
    members = groups.join(smallest, "label").select(F.col("id").alias("first"), "component")
    found = classes.join(members, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    return sets.join(found, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
