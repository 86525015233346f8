"""Near copies found with b-bit MinHash.

Of each text's set of five-word shingles, ``MINIMA`` hash functions each keep the smallest value. Two
sets agree in a minimum as often as they are alike, which serves twice:

1. **Bands.** Every ``BAND`` minima in a row are one key. Texts that share any key, directly or through
   others, are candidates. A pair at the threshold is missed three times in a million.
2. **Signatures.** Of each minimum only the lowest ``BITS`` bits are kept, packed so that counting the
   bits of a few words tells how many minima agree. Different minima agree by chance once in
   ``2 ** BITS``; the estimate is corrected for that, and pairs far below the threshold are dropped.
3. **Confirmation.** What is left is compared on the full sets.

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
from charseq.llm.similar_texts import shingle_sets
from charseq.llm.words import mix
from charseq.session import materialize

LINK = (17, 20)
"""The similarity from which texts link, as a fraction."""

BAND = 8
MINIMA = 320
BITS = 2
SLACK = 0.15
"""Estimates may be so much too low: over six times their standard deviation at the threshold."""

_FACTORS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ``MINIMA`` minima (rows) of each set (columns); sets begin at ``starts`` and aren't empty."""
    values = (hashes >> np.uint64(22)).astype(np.uint32)  # the upper 32 of 54 bits
    product, found = np.empty_like(values), np.empty((MINIMA, len(starts)), np.uint32)
    for i, factor in enumerate(_FACTORS):
        np.multiply(values, factor, out=product)
        found[i] = np.minimum.reduceat(product, starts)
    return found


def bands(found: np.ndarray) -> np.ndarray:
    """For each set (rows) a key for every ``BAND`` minima."""
    keys = np.zeros((MINIMA // BAND, found.shape[1]), np.uint64)
    for i in range(BAND):
        keys = mix(keys + found[i::BAND] + np.uint64(i + 1))
    return mix(keys + np.arange(len(keys), dtype=np.uint64)[:, None]).T


def signatures(found: np.ndarray) -> np.ndarray:
    """For each set (rows) the lowest bits of its minima: all first bits, then all second ones."""
    low = mix(found.astype(np.uint64))
    planes = [np.packbits((low >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=0) for b in range(BITS)]
    return np.ascontiguousarray(np.concatenate(planes).T)


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How alike a set and each of ``others`` are, by their signatures."""
    differ = (one ^ others).reshape(len(others), BITS, -1)
    agree = 1 - np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(1, dtype=np.int64) / MINIMA
    by_chance = 0.5 ** BITS
    return (agree - by_chance) / (1 - by_chance)


def linked(group: pd.DataFrame) -> np.ndarray:
    """For each text (``text``, ``signature``) the position of the first one it hangs together with over links."""
    sets = [hashes[a:b] for _, hashes, at in shingle_sets(pa.array(group["text"], pa.string())) for a, b in zip(at, at[1:])]
    packed = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(sets), -1)
    sizes = np.array([len(s) for s in sets], np.int64)
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    tokens = np.split(tokens, np.cumsum(sizes)[:-1])
    marked = np.zeros(sum(map(len, sets)) + 1, bool)
    first, left = np.full(len(sets), -1), np.arange(len(sets))
    for start in range(len(sets)):
        if first[start] >= 0:
            continue
        first[start], front = start, [start]
        left = left[left != start]
        while front and len(left):
            text = front.pop()
            likely = left[estimates(packed[text], packed[left]) >= LINK[0] / LINK[1] - SLACK]
            if not len(likely):
                continue
            marked[tokens[text]] = True
            common = np.array([np.count_nonzero(marked[tokens[i]]) for i in likely])
            marked[tokens[text]] = False
            found = likely[LINK[1] * common >= LINK[0] * (sizes[text] + sizes[likely] - common)]
            first[found] = start
            front += found.tolist()
            left = left[first[left] < 0]
    return first


def _sketches(rows: DataFrame) -> DataFrame:
    """``id``, size, fingerprint (two sums over the set), bands and signature of every text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, hashes, at in shingle_sets(batch.column(1)):
                n = np.diff(at)
                full = np.flatnonzero(n)
                found = minima(hashes, at[full]) if len(full) else np.zeros((MINIMA, 0), np.uint32)
                keys, packed = np.zeros(len(n), object), np.zeros(len(n), object)
                keys[:], packed[:] = None, None
                for i, k, s in zip(full, bands(found).view(np.int64), signatures(found)):
                    keys[i], packed[i] = k, s.tobytes()
                sums = [np.append(np.uint64(0), np.cumsum(h)) for h in (mix(hashes), mix(~hashes))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(n)), pa.array(n), *(pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(packed, pa.binary())], ["id", "n", "a", "b", "bands", "signature"])

    return rows.mapInArrow(read, "id long, n long, a long, b long, bands array<long>, signature binary")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``n_shingles``, ``component_id``, the smallest id that can be
    reached over links, its own included, and ``kept``, whether that is its own.

    Words stand between ASCII white space, with A-Z in lower case. Texts of fewer than five words have
    all of them as their only shingle. Null, empty and blank texts have none and link with nothing.
    Rows with a null id get a null component, link with nothing and are kept. Rows that repeat an id
    should repeat the text as well; they get the same component. Other columns aren't read. An
    empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    same = ["n", "a", "b"]
    sketches = materialize(_sketches(rows), "sketches")
    classes = materialize(sketches.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first")), "set_classes")

    firsts = sketches.join(classes.select("first"), F.col("id") == F.col("first"), "left_semi").dropDuplicates(["id"])
    keys = firsts.select("id", F.explode("bands").alias("hub"))
    shared = keys.groupBy("hub").agg(F.count("*").alias("texts")).where("texts > 1").select("hub")
    clusters = connected(materialize(keys.join(shared, "hub"), "shared_bands"))
    groups = confirmed_groups(rows, clusters.join(firsts.select("id", "n", "signature"), "id"), linked)
    smallest = groups.groupBy("label").agg(F.min("id").alias("component"))
    members = groups.join(smallest, "label").select(F.col("id").alias("first"), "component")
    found = classes.join(members, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.join(found, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))
