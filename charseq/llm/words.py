"""Words of whole Arrow string columns as 64-bit hashes, computed with numpy.

A :class:`WordRule` says which bytes of UTF-8 text belong to words. Bytes are read in blocks of
about a megabyte, so memory beyond the hashes themselves doesn't grow with the length of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2 ** 64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that lets each bit depend on all others."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordRule:
    """Words are longest runs of bytes other than ``separators``, with A-Z in lower case unless ``keep_case``."""

    def __init__(self, separators: bytes, keep_case: bool = False):
        values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
        if not keep_case:
            values[65:91] = values[97:123]
        values[list(separators)] = 0
        self.values = values
        self.inside = values != 0
        self.up, self.down = powers(BASE, 2 * BLOCK), powers(INVERSE, 2 * BLOCK)

    def hashes(self, texts: pa.Array, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words of all ``texts`` in order, and ``len(texts) + 1`` offsets into
        them. Null texts have no words. With ``first_bytes``, only the beginnings of words count."""
        words, _, first_words = self.located(texts, first_bytes)
        return words, first_words

    def located(self, texts: pa.Array, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`hashes`, with the first byte of each word in the array's data between the two."""
        offsets, data = utf8(texts)
        found, places, first_words, done, at = [], [], np.zeros(len(offsets), np.int64), 0, int(offsets[0])
        end = int(offsets[-1])
        while at < end:
            stop = self._break(data, offsets, min(at + BLOCK, end), end)
            words, starts = self._block(data[at:stop], offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at,
                                        first_bytes)
            lo, hi = np.searchsorted(offsets, at), np.searchsorted(offsets, stop)
            first_words[lo:hi] = done + np.searchsorted(starts, offsets[lo:hi] - at)
            found.append(words)
            places.append(starts + at)
            done += len(words)
            at = stop
        first_words[np.searchsorted(offsets, end):] = done
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), first_words
        return np.concatenate(found), np.concatenate(places), first_words

    def words(self, text: str) -> list[int]:
        """The hashes of the words of one text."""
        return self.hashes(pa.array([text], pa.string()))[0].tolist()

    def _break(self, data: np.ndarray, offsets: np.ndarray, at: int, end: int) -> int:
        """The first place from ``at`` on that isn't inside a word."""
        text_end = int(offsets[np.searchsorted(offsets, at)])
        while at < text_end:
            outside = np.flatnonzero(~self.inside[data[at:min(at + 4096, text_end)]])
            if len(outside):
                return at + int(outside[0])
            at = min(at + 4096, text_end)
        return min(at, end)

    def _block(self, data: np.ndarray, text_starts: np.ndarray, first_bytes: int | None) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if n > len(self.up):  # a single word longer than a block
            self.up, self.down = powers(BASE, 2 * n), powers(INVERSE, 2 * n)
        edge = np.zeros(n + 1, bool)
        edge[text_starts] = True
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = self.inside[data]
        starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
        ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
        if first_bytes:
            ends = np.minimum(ends, starts + first_bytes)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * self.down[starts]), starts


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array, without copying them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if pa.types.is_null(texts.type):
        texts = texts.cast(pa.string())
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32, len(texts) + 1, texts.offset * (8 if wide else 4))
    return at.astype(np.int64), np.frombuffer(data, np.uint8)


ASCII_SPACE = bytes([32, *range(9, 14)])
"""Separators of words written between white space."""

ASCII_OTHER = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
"""Separators of words made of ASCII letters, digits and all characters beyond ASCII."""
