"""Stretches of text that repeat themselves word by word, found by recompression.

A run is a stretch of at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods that can't be made
longer. Every run of period q covers ``MIN_PERIODS`` multiples of q in a row, so looking at all
multiples of all periods (a harmonic series of places) misses none:

1. **Candidates.** Places on the grid of a period whose words recur one and two periods on.
   Texts without any are done, which is nearly all ordinary prose.
2. **Grammar.** The other texts are compressed by turns: equal neighbours become one block, then
   pairs of neighbours one symbol. Equal stretches get equal symbols but for their ends, and a
   repetition shrinks to a single block.
3. **Extension.** How far two places agree is read off the grammar from the top down, in as many
   steps as it has levels. A candidate and its successor, followed to both sides, give the run.

Each task handles the texts it reads, some hundred at a time; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charseq.llm.words import ASCII_SPACE, WordRule, mix

MIN_WORDS = 24
MIN_PERIODS = 3
TEXTS_AT_ONCE = 500
SMALL = 32
"""A level with so few symbols isn't compressed further."""

_RULE = WordRule(ASCII_SPACE, keep_case=True)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """A sequence of numbers, compressed level by level.

    ``symbols[k]`` is the sequence at level k, ``parent[k]`` the place on the next level of each of
    its symbols, and ``child[k]`` the first place on level k of each symbol of the next level.
    """

    def __init__(self, sequence: np.ndarray):
        self.symbols, self.parent, self.child = [sequence], [], []
        while len(self.symbols[-1]) > SMALL:
            now, level = self.symbols[-1], len(self.parent)
            first = np.ones(len(now), bool)
            if self.in_blocks(level):
                first[1:] = now[1:] != now[:-1]
                starts = np.flatnonzero(first)
                more = np.diff(np.append(starts, len(now)))
            else:
                left = mix(now.astype(np.uint64) + np.uint64(level << 40)) & np.uint64(1) > 0
                pairs = left[:-1] & ~left[1:]
                if 2 * pairs.sum() < (left[:-1] != left[1:]).sum():
                    pairs = ~left[:-1] & left[1:]
                first[1:] = ~pairs
                starts = np.flatnonzero(first)
                more = np.where(np.append(pairs, False)[starts], now[np.minimum(starts + 1, len(now) - 1)] + 1, 0)
            self.parent.append(np.cumsum(first) - 1)
            self.child.append(np.append(starts, len(now)))
            self.symbols.append(np.unique(now[starts] * (int(more.max()) + 1) + more, return_inverse=True)[1])

    @staticmethod
    def in_blocks(level: int) -> bool:
        """Whether the symbols of ``level`` are joined as blocks of equal ones, not as pairs."""
        return level % 2 == 0

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each two places, how many symbols from there on are equal. The sequence must end with
        a symbol that occurs only there."""
        start, a, b = a, a.copy(), b.copy()
        top = np.full(len(a), len(self.parent))
        up = np.arange(len(a))
        for level, parent in enumerate(self.parent):  # up, as long as the places agree
            child, x, y = self.child[level], a[up], b[up]
            agree = self.symbols[level][x] == self.symbols[level][y]
            inside = agree & ((child[parent[x]] != x) | (child[parent[y]] != y))
            # What is left of both parents is equal as far as the shorter one goes.
            step = np.where(inside, np.minimum(child[parent[x] + 1] - x, child[parent[y] + 1] - y), 0)
            x, y = x + step, y + step
            go = agree & (child[parent[x]] == x) & (child[parent[y]] == y)
            a[up], b[up] = np.where(go, parent[x], x), np.where(go, parent[y], y)
            top[up[~go]] = level
            up = up[go]
        for level in range(len(self.parent), -1, -1):  # down, to where they differ
            symbols = self.symbols[level]
            if level < len(self.parent):
                lower = top > level
                a[lower], b[lower] = self.child[level][a[lower]], self.child[level][b[lower]]
            at = np.flatnonzero(top >= level)
            while len(at := at[symbols[a[at]] == symbols[b[at]]]):
                step = 1
                if level < len(self.parent) and self.in_blocks(level):
                    child, parent = self.child[level], self.parent[level]
                    step = np.minimum(child[parent[a[at]] + 1] - a[at], child[parent[b[at]] + 1] - b[at])
                a[at] += step
                b[at] += step
        return a - start


def candidates(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, by period and place, that may lie in runs of texts with ``lengths`` words, the
    longest first. Each text has one more number behind its words, which occurs nowhere else."""
    ends = np.cumsum(lengths + 1)
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, int(lengths.max(initial=0)) // MIN_PERIODS + 1):
        texts = np.searchsorted(-lengths, -max(MIN_WORDS, MIN_PERIODS * period), "right")
        if not texts:
            break
        grid = words[:ends[texts - 1]:period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[1:] & same[:-1]) * period
        for ahead in (1, period // 2, period // 3, period - 1):  # from here to the next place, all recur
            if len(found) and ahead < period:
                found = found[words[found + ahead] == words[found + ahead + period]]
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate(periods)


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each list of words its runs as rows (start, length, smallest period), by start and period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    numbers: dict[bytes, int] = {}
    words = np.array([n for i in order for n in (*(numbers.setdefault(w, len(numbers)) for w in texts[i]), -1)], np.int64)
    borders = np.flatnonzero(words < 0)
    words[borders] = len(numbers) + np.arange(len(borders))
    place, period = candidates(words, lengths)
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    if not len(place):
        return out

    last = int(words.max()) + 1
    ahead, back = Grammar(np.append(words, last)), Grammar(np.append(words[::-1], last))
    found = []
    while len(place):
        # One run mostly covers several neighbours on the grid; only the first of them is followed.
        head = np.append(True, (np.diff(period) > 0) | (place[1:] != place[:-1] + period[:-1]))
        of = np.cumsum(head) - 1
        at, q = place[head], period[head]
        start = at - back.agreement(len(words) - at - q, len(words) - at)
        end = at + q + ahead.agreement(at, at + q)
        found.append(np.stack([start, end, q], 1))
        rest = ~head & ((place < start[of]) | (place + period >= end[of]))
        place, period = place[rest], period[rest]
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch that repeats after q words also does so after 2 * q.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(borders, runs[:, 0])
    runs = np.stack([runs[:, 0] - np.append(0, borders + 1)[text], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    for i, number in enumerate(order):
        out[number] = runs[text == i]
    return out


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that any run contains behind its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def _suspects(texts: pa.Array) -> np.ndarray:
    """Positions of the texts that have a candidate. Words count as equal by hash, which adds some but loses none."""
    hashes, at = _RULE.hashes(texts)
    order = np.argsort(-np.diff(at), kind="stable")
    order = order[np.diff(at)[order] >= MIN_WORDS]
    lengths = np.diff(at)[order]
    border = np.arange(len(order), dtype=np.uint64)[:, None]
    words = np.concatenate([x for i, b in zip(order, border) for x in (hashes[at[i]:at[i + 1]], b)] or [hashes[:0]])
    place, _ = candidates(words, lengths)
    return order[np.unique(np.searchsorted(np.cumsum(lengths + 1), place, "right"))]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``runs`` (an array of ``start``, ``length`` and
    ``period`` in words, by start and period), ``strongest`` (the run with the most periods; of
    equal ones the first, then the one with the smaller period) and ``collapsed``, the words of
    the text with one space between them, where each run is cut to its first period.

    Words stand between ASCII white space and must be equal in case. Null, empty and blank texts have
    no runs, a null ``strongest`` and an empty ``collapsed``. Null ids and rows that repeat an id are
    kept. Other columns aren't read. An empty table gives an empty result.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                texts = part.column(1)
                words = [t.as_buffer().to_pybytes().split() if t.is_valid else [] for t in texts]
                runs = [[]] * len(words)
                strongest = [None] * len(words)
                suspects = _suspects(texts).tolist()
                for i, found in zip(suspects, runs_of([words[i] for i in suspects])):
                    if len(found):
                        runs[i] = [dict(zip(("start", "length", "period"), r)) for r in found.tolist()]
                        strongest[i] = max(runs[i], key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]))
                        words[i] = without_repeats(words[i], found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(runs, pa.list_(_RUN)), pa.array(strongest, _RUN),
                     pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())],
                    ["id", "runs", "strongest", "collapsed"])

    kind, run = docs.schema[id_col].dataType.simpleString(), "struct<start:long,length:long,period:long>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(read, f"id {kind}, runs array<{run}>, strongest {run}, collapsed string").withColumnRenamed("id", id_col)
