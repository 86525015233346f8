"""Removal of passages that repeat earlier ones, found through windows of three lines.

Two kinds of passages go, wherever in the corpus they occurred before: three lines in a row, and any
``PASSAGE`` words in a row, even if they begin or end inside a line or are broken into other lines.
Overlapping ones merge, so a long passage goes as a whole.

1. For passages of words, texts are cut into short lines whose borders depend on the nearby words
   alone, so that a repeated passage is cut alike in all places but for its ends. Every three
   consecutive short lines form a window, overlapping the next.
2. Windows that occur more than once are noted: in a bitmap, or beside each text once they are too many
   for one. A passage can only be a repeated one if all windows inside it are noted, which leaves few
   others. Later copies of whole texts hold nothing new and take no part.
3. These, and all windows of three lines as written, are compared through two 64-bit hashes with
   different bases. The first place of each stays; the words of all later ones go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charseq.llm.words import ASCII_SPACE, BASE, INVERSE, WordRule, mix, powers, utf8
from charseq.operators.joins import checked_broadcast
from charseq.session import materialize

WINDOW = 3
PASSAGE = 51
CONTEXT = 3
"""So many words decide how well a place suits as a border."""
REACH = (PASSAGE - CONTEXT + 1) // (WINDOW + 1)
"""The best of so many places is a border: every passage then holds the borders of a whole window."""
BITS = 1 << 28
MOST_NOTED = BITS >> 3
"""With more windows than this, the bitmap would let too many passages pass."""
TEXTS_AT_ONCE = 500

_RULE = WordRule(ASCII_SPACE, keep_case=True)
_WORD = re.compile(r"[^\t-\r ]+")
_PLACE = np.uint64((1 << 31) - 1)
_CHECK_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_CHECK_INVERSE = np.uint64(pow(int(_CHECK_BASE), -1, 1 << 64))


class _Words:
    """The words of some texts in a row, and hashes of any stretch of them."""

    def __init__(self, texts: pa.Array):
        self.words, self.starts, self.offsets = _RULE.located(texts)
        self.texts = texts
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.ends = self.offsets[1:][self.text_of]
        self.total, self.down = self._running(BASE, INVERSE)

    def _running(self, base: np.uint64, inverse: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.words)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.words * powers(base, n + 1)[:n], out=total[1:])
        return total, powers(inverse, n + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])

    def checks(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes that don't depend on :meth:`hashes`."""
        total, down = self._running(_CHECK_BASE, _CHECK_INVERSE)
        return mix((total[end] - total[start]) * down[start])

    def line_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words, ends and hashes of every three lines in a row that have words."""
        offsets, data = utf8(self.texts)
        breaks = np.searchsorted(np.flatnonzero(data[offsets[0]:offsets[-1]] == 10), self.starts - offsets[0])
        new = np.ones(len(self.words), bool)
        new[1:] = (np.diff(breaks) > 0) | (np.diff(self.text_of) > 0)
        first = np.flatnonzero(new)
        end = np.append(first[1:], len(self.words))
        lines, n = self.hashes(first, end), max(0, len(first) - WINDOW + 1)
        found = np.zeros(n, np.uint64)
        for i in range(WINDOW):
            found = mix(found * BASE + lines[i:i + n])
        first, end = first[:n], end[WINDOW - 1:]
        whole = self.text_of[first] == self.text_of[end - 1] if n else np.zeros(0, bool)
        return first[whole], end[:n][whole], found[whole]

    def short_line_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First words of all passages; for each, its first window and the one behind its last; first words and
        hashes of the windows."""
        n = len(self.words)
        passages = np.flatnonzero(np.arange(n) + PASSAGE <= self.ends)
        if not len(passages):
            return passages, passages, passages, passages, np.zeros(0, np.uint64)
        at = np.arange(n - CONTEXT + 1)
        # The lowest hash, and of equal ones the first, is the best place.
        best = self.hashes(at, at + CONTEXT) & ~_PLACE | at.astype(np.uint64)
        width = 1
        while width < REACH:
            step = min(width, REACH - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        best = (best & _PLACE).astype(np.int64)
        last = passages + PASSAGE - CONTEXT + 1 - REACH
        long = np.diff(self.offsets)[self.text_of] >= PASSAGE
        inside = np.zeros(n, bool)
        inside[best[np.flatnonzero(long & (np.arange(n) + CONTEXT - 1 + REACH <= self.ends))]] = True
        borders = np.flatnonzero(inside)
        rank = np.cumsum(inside) - 1
        hashes = self.hashes(borders[:-WINDOW], borders[WINDOW:])
        return passages, rank[best[passages]], rank[best[last]] - WINDOW + 1, borders[:-WINDOW], hashes


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(i, TEXTS_AT_ONCE)


def _windows(rows: DataFrame, of_texts: bool = False) -> DataFrame:
    """The hash of each ``window`` of short lines; ``of_texts`` adds ``id`` and ``text_key``."""
    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            words = _Words(batch.column(2))
            *_, starts, hashes = words.short_line_windows()
            columns = {"window": pa.array(hashes.view(np.int64))}
            if of_texts:
                texts = pa.array(words.text_of[starts])
                columns |= {"id": batch.column(0).take(texts), "text_key": batch.column(1).take(texts)}
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"window long, id {kind}, text_key long" if of_texts else "window long"
    return rows.select("id", "text_key", "text").mapInArrow(list_windows, schema)


def _bitmap(repeated: DataFrame) -> np.ndarray:
    place = F.col("window").bitwiseAND(F.lit(BITS - 1))
    maps = repeated.groupBy(F.shiftright(place, 15).alias("part")).agg(  # a bitmap of Spark has 32768 bits
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("map"))
    found = np.zeros((BITS >> 15, 4096), np.uint8)
    for part, bits in maps.toLocalIterator():
        found[part] = np.frombuffer(bits, np.uint8)
    return found.reshape(-1)


def _places(rows: DataFrame) -> DataFrame:
    """All windows of three lines, and all passages of words that may be repeated ones, as
    (``hash``, ``check``, ``id``, ``text_key``, ``start``, ``end``)."""
    repeated = materialize(_windows(rows).groupBy("window").count().where("count > 1").select("window"), "repeated_windows")
    noted = None
    if repeated.count() <= MOST_NOTED:
        noted = rows.sparkSession.sparkContext.broadcast(_bitmap(repeated))
        rows = rows.select("id", "text_key", "text", F.lit(None).cast("array<long>").alias("noted"))
    else:
        of_text = _windows(rows, of_texts=True).join(repeated, "window").groupBy(
            F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_set("window").alias("noted"))
        rows = rows.join(of_text, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
            "id", "text_key", "text", "noted")

    def list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            words = _Words(batch.column(2))
            start, end, hashes = words.line_windows()
            passages, first, behind, _, windows = words.short_line_windows()
            if noted is None:
                unknown = ~np.isin(windows, batch.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            else:
                bit = (windows & np.uint64(BITS - 1)).astype(np.int64)
                unknown = noted.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 0
            new = np.append(0, np.cumsum(unknown))
            passages = passages[new[behind] == new[first]]
            start, end = np.append(start, passages), np.append(end, passages + PASSAGE)
            hashes = np.append(hashes, words.hashes(passages, passages + PASSAGE))
            texts = words.text_of[start]
            begin = words.offsets[texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(words.checks(start, end).view(np.int64)),
                 batch.column(0).take(pa.array(texts)), batch.column(1).take(pa.array(texts)),
                 pa.array(start - begin), pa.array(end - begin)], ["hash", "check", "id", "text_key", "start", "end"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(list_places, f"hash long, check long, id {kind}, text_key long, start long, end long")


def later_places(places: DataFrame) -> DataFrame:
    """Places that repeat an earlier one, with the ``first`` of these; equal ones agree in ``hash`` and ``check``."""
    place = F.struct("id", "text_key", "start")
    # Written first, so that the places of a very common passage come straight from their exchange and the
    # join can be split.
    repeated = materialize(places.groupBy("hash", "check").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"), "repeated_places")
    return places.join(repeated, ["hash", "check"]).where(place != F.col("first"))
def without_repeats(text: str) -> tuple[str, list[int]]:
    """What :func:`without_words` leaves of a later copy of a whole text."""
    lines = text.split("\n")
    full = [i for i, line in enumerate(lines) if _WORD.search(line)]
    if len(full) < WINDOW and len(_WORD.findall(text)) < PASSAGE:
        return text, []
    gone = set(full)
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), full


def merged(ranges: np.ndarray) -> np.ndarray:
    """Ranges of words (the first word times 2 ** 32, plus the end) in order, those that touch as one."""
    ranges = np.sort(np.asarray(ranges, np.int64))
    start, end = ranges >> 32, np.maximum.accumulate(ranges & 0xFFFFFFFF)
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1])[:len(ranges)])
    return (start[new] << 32) + end[np.append(new[1:], len(ranges))[:len(new)] - 1]


def without_words(text: str, ranges: list[int]) -> tuple[str, list[int]]:
    """``text`` without the words in ``ranges``, as from :func:`merged`, and the numbers of the lines that went whole."""
    ranges = iter([(x >> 32, x & 0xFFFFFFFF) for x in ranges])
    start, end = next(ranges)
    kept, gone, n = [], [], 0
    for number, line in enumerate(text.split("\n")):
        words = [m.span() for m in _WORD.finditer(line)]
        stay = []
        for i in range(n, n + len(words)):
            while end <= i:
                start, end = next(ranges, (float("inf"), float("inf")))
            stay.append(i < start)
        n += len(words)
        if words and not any(stay):
            gone.append(number)
            continue
        if not all(stay):
            last = max(i for i, x in enumerate(stay) if x)
            # A word goes with the space behind it, at the end of a line with that before it.
            parts = [line[:words[0][0]]]
            parts += [line[a:b if i == last else words[i + 1][0]] for i, (a, b) in enumerate(words) if stay[i]]
            line = "".join(parts) + line[words[-1][1]:]
        kept.append(line)
    return "\n".join(kept), gone


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each text freed of later occurrences of three lines or ``PASSAGE`` words in a row.

    The first occurrence, by id and place, stays whole. Words stand between ASCII white space and
    must be equal in case; white space and blank lines don't count. Adds ``n_lines`` and
    ``removed_lines`` (the numbers, from 0, of lines that went whole); input columns with these
    names are left out. Of other lines, the words that aren't repeated stay. Kept lines stay as
    they are, blank ones too.

    Null texts stay null, with 0 lines. Null ids come before all others. Rows that repeat id and text
    are taken as one document and cleaned alike. An empty table gives an empty result.
    """
    rows = docs.drop("n_lines", "removed_lines")
    texts = rows.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"),
                        F.xxhash64(F.lit(1), text_col).alias("text_check"))
    copied = materialize(texts.where("text is not null").groupBy("text_key", "text_check").agg(
        F.min(F.struct("id")).alias("first"), F.max(F.struct("id")).alias("last")).where("first <> last")
        .select("text_key", "text_check", F.col("first.id").alias("first_id"), F.lit(True).alias("copied")), "copied_texts")
    texts = texts.join(checked_broadcast(copied), ["text_key", "text_check"], "left")
    is_copy = F.col("copied").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    places = materialize(_places(texts.where(~is_copy)), "passages")

    later = later_places(places)
    # A passage that overlaps its own first occurrence marks only what lies beyond it.
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key"))
    beyond = F.when(same, F.greatest("start", F.col("first.start") + F.col("end") - F.col("start"))).otherwise(F.col("start"))
    # A range of words is one number: the first word and, in the lower half, the end.
    ranges = later.select("id", "text_key", (F.shiftleft(beyond, 32) + F.col("end")).alias("range"))
    copies = texts.where(is_copy).select("id", "text_key", F.lit(None).cast("long").alias("range"))

    @F.pandas_udf("array<long>")
    def merge(ranges: pd.Series) -> pd.Series:
        return ranges.map(merged)

    removed = ranges.unionByName(copies).groupBy("id", "text_key").agg(F.collect_set("range").alias("ranges"))
    removed = materialize(removed.select("id", "text_key", merge("ranges").alias("ranges")), "removed_words")

    @F.pandas_udf("text string, removed_lines array<int>")
    def clean(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        found = [(None, None) if r is None else without_words(t, r.tolist()) if len(r) else without_repeats(t)
                 for t, r in zip(texts, ranges, strict=True)]
        return pd.DataFrame(found, columns=["text", "removed_lines"])

    # Rows travel as one value, so that their columns may have any name. They stay where they are as
    # long as the list of ranges is small enough to send around.
    found = rows.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_key")).join(
        checked_broadcast(removed), F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key")), "left")
    text, marked = F.col("row")[text_col], F.col("ranges").isNotNull()
    found = found.select("row", marked.alias("marked"), clean(F.when(marked, text), "ranges").alias("cleaned"))
    cleaned = F.when(F.col("marked"), F.col("cleaned.text")).otherwise(text)
    return found.select(
        *((cleaned if c == text_col else F.col("row")[c]).alias(c) for c in rows.columns),
        F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).alias("n_lines"),
        F.coalesce("cleaned.removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
