"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file is compiled once, on Spark's driver, into three transducers that tasks compose with
each text:

* the **normaliser** rewrites spaces to the model's space mark and puts one in front;
* the **pieces** are arcs from one place of the text to a later one, weighted by their scores;
* **byte fallback** spells characters that no piece covers as UTF-8 bytes.

The encoding is the shortest path in the tropical semiring (weights add along a path, and the
smallest total wins). A unigram model needs nothing else. For a BPE model, the paths are also
composed with an acceptor of neighbouring pieces: two pieces may follow each other only if merging
by rank would never have joined across their border. Exactly one path of a text passes it, the
one that BPE gives, so the result equals that of the model's own library.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

SPACE_MARK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_NEVER = float("inf")
ROWS_AT_ONCE = 500


def default_model_file() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTransducer:
    """A compiled model. Spaces stand for the model's space mark throughout."""

    CACHED_WORDS = 250_000
    CACHED_LENGTH = 48
    AHEAD = 5

    def __init__(self, pieces: list[tuple[str, float, int]], bpe: bool, dummy_prefix: bool = True):
        self.bpe, self.prefix = bpe, " " if dummy_prefix else ""
        self.ids = {p.replace(SPACE_MARK, " "): i for i, (p, _, kind) in enumerate(pieces) if kind == _NORMAL}
        self.weight = {p: -pieces[i][1] for p, i in self.ids.items()}
        self.heaviest = max(self.weight.values(), default=0.0)
        self.unknown = next((i for i, x in enumerate(pieces) if x[2] == _UNKNOWN), 0)
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == _BYTE}
        self.surface = [
            p.replace(SPACE_MARK, " ").encode() if kind == _NORMAL else bytes([int(p[3:5], 16)]) if kind == _BYTE
            else " ⁇ ".encode() if kind == _UNKNOWN else b"" for p, _, kind in pieces]
        self.parts: dict[str, tuple[str, str]] = {}
        self.pairs: dict[int, bool] = {}
        if bpe:
            self._derive()
        self.begins = {p[:n] for p in self.weight for n in range(1, len(p) + 1)}
        # No piece reaches over these borders, so the words between them can be solved one by one.
        if any(" " in p.lstrip(" ") for p in self.weight):
            raise ValueError("pieces with a space behind other characters aren't supported")
        alone = re.escape("".join(c for c in "\n\t\r" if not any(c in p and p != c for p in self.weight)))
        self.words = re.compile(f"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +")
        self.arc_of = {p: (self.ids[p], len(p)) for p in self.weight}
        self.longest = max(map(len, self.weight), default=1)
        self.cache: dict[str, bytes] = {}
        self.text_of = {i: p for p, i in self.ids.items()}
        self.ahead: dict[str, tuple[tuple[int, int], ...] | None] = {}

    @classmethod
    def load(cls, model_file: str) -> PieceTransducer:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules, kind = model.normalizer_spec, model.trainer_spec.model_type
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and spaces as they are can be decoded exactly")
        if kind not in (1, 2) or any(p.type not in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE) for p in model.pieces):
            raise ValueError("only unigram and BPE models without user-defined pieces are supported")
        return cls([(p.piece, p.score, p.type) for p in model.pieces], kind == 2, rules.add_dummy_prefix)

    # The acceptor of neighbouring pieces of a BPE model.

    def _derive(self) -> None:
        """The two parts that each piece is merged from. Pieces that merging can't reach are dropped."""
        self.runs = sorted(len(p) for p in self.weight if not p.strip(" "))
        self.parts = {" " * n: (" " * m, " " * (n - m)) for m, n in zip(self.runs, self.runs[1:])}
        for piece in sorted(self.weight, key=lambda p: (self.weight[p], len(p))):
            if len(piece) == 1 or piece in self.parts:
                continue
            for n in range(1, len(piece)):
                left, right = piece[:n], piece[n:]
                if all(len(p) == 1 or p in self.parts for p in (left, right)) and self._apart(
                        left, right, self.weight[piece]):
                    self.parts[piece] = (left, right)
                    break
        self.weight = {p: w for p, w in self.weight.items() if len(p) == 1 or p in self.parts}

    def _edge(self, piece: str, side: int, until: float) -> list[tuple[str, float, float]]:
        """The symbols at one end of ``piece`` while it is being merged: text, and from when to when."""
        found = []
        while len(piece) > 1:
            found.append((piece, self.weight[piece], until))
            until = self.weight[piece]
            piece = self.parts[piece][side]
        return [*found, (piece, -_NEVER, until)]

    def _apart(self, left: str, right: str, until: float = _NEVER) -> bool:
        """Whether no merge before ``until`` joins the end of ``left`` with the start of ``right``.
        Of merges with the same weight, the leftmost comes first; runs of spaces, which all weigh
        the same, thus grow from the left for as long as there is a piece for them."""
        if not left.strip(" ") and not right.strip(" "):
            return not any(len(left) < n <= len(left) + len(right) for n in self.runs)
        for a, a_from, a_until in self._edge(left, 1, until):
            for b, b_from, b_until in self._edge(right, 0, until):
                merged = self.weight.get(a + b)
                if merged is None or a_from >= b_until or b_from >= a_until:
                    continue
                if merged < a_until and (merged < b_until or (merged == b_until and b is not right)):
                    return False
        return True

    # Composition with a text.

    def _arcs(self, word: str, at: int) -> list[str]:
        """Pieces that start at ``at``, shortest first; a character without one stands for its bytes."""
        found, begins, weight, end = [], self.begins, self.weight, at + 1
        while (piece := word[at:end]) in begins:
            if piece in weight:
                found.append(piece)
            end += 1
            if end > len(word):
                break
        return found if found and len(found[0]) == 1 else [word[at], *found]

    def _lightest(self, word: str) -> list[str]:
        """Shortest path where weights decide, place by place."""
        size = len(word)
        total, last = [0.0] + [_NEVER] * size, [""] * (size + 1)
        for at in range(size):
            for piece in self._arcs(word, at):
                end = at + len(piece)
                # Bytes are a last resort, so they weigh more than any piece.
                cost = total[at] + self.weight.get(piece, self.heaviest + 10)
                if cost < total[end]:
                    total[end], last[end] = cost, piece
        path = []
        while size:
            path.append(last[size])
            size -= len(last[size])
        return path[::-1]

    def _next(self, word: str, at: int) -> tuple[tuple[int, int], ...] | None:
        """Arcs from ``at`` as (id, length), longest first; None if a character has no piece.

        A few characters usually tell all arcs, so they are remembered by these."""
        key = word[at:at + self.AHEAD]
        if len(key) == self.AHEAD and key in self.begins:  # longer pieces may start here
            key = word[at:at + self.longest]
        if key not in self.ahead:
            if len(self.ahead) >= 2 * self.CACHED_WORDS:
                self.ahead.clear()
            pieces = self._arcs(key, 0)
            self.ahead[key] = None if pieces[0] not in self.weight else tuple(
                self.arc_of[p] for p in reversed(pieces))
        return self.ahead[key]

    def _fits(self, pair: int) -> bool:
        if len(self.pairs) >= 2 * self.CACHED_WORDS:
            self.pairs.clear()
        self.pairs[pair] = fits = self._apart(self.text_of[pair >> 32], self.text_of[pair & 0xFFFFFFFF])
        return fits

    def _known_path(self, word: str) -> list[int] | None:
        """:meth:`_accepted` for a short word whose arcs are all known ahead, as ids."""
        path, at, size, n, ahead, pairs, before = [], 0, len(word), self.AHEAD, self.ahead, self.pairs, -1
        trail = []  # for each piece of the path: the arcs it was chosen from, and how many were tried
        key = word[:n]
        arcs, tried = ahead[key] if key in ahead else self._next(word, 0), 0
        while arcs is not None:
            for piece, length in arcs[tried:] if tried else arcs:
                tried += 1
                pair = before << 32 | piece
                if before < 0 or (pairs[pair] if pair in pairs else self._fits(pair)):
                    break
            else:  # back to the piece before
                if not path:
                    return None
                path.pop()
                arcs, tried = trail.pop()
                at -= arcs[tried - 1][1]
                before = path[-1] if path else -1
                continue
            path.append(piece)
            at += length
            if at == size:
                return path
            trail.append((arcs, tried))
            before = piece
            key = word[at:at + n]
            arcs, tried = ahead[key] if key in ahead else self._next(word, at), 0
        return None

    def _accepted(self, word: str) -> list[str]:
        """Shortest path where the acceptor lets only one path pass: long pieces first, and back
        from places where no piece fits."""
        size, at = len(word), 0
        path, open_arcs, dead = [""], [self._arcs(word, 0)], set()
        while at < size:
            before, arcs = path[-1], open_arcs[-1]
            while arcs:
                piece = arcs.pop()
                end = at + len(piece)
                # Nothing merges with the start of the text or with bytes.
                fits = before not in self.weight or piece not in self.weight
                if not fits:
                    pair = self.ids[before] << 32 | self.ids[piece]
                    fits = self.pairs[pair] if pair in self.pairs else self._fits(pair)
                if fits and (end, piece) not in dead:
                    path.append(piece)
                    at = end
                    if at < size:
                        open_arcs.append(self._arcs(word, at))
                    break
            else:
                dead.add((at, before))
                at -= len(path.pop())
                open_arcs.pop()
        return path[1:]

    def _shortest_path(self, word: str) -> bytes:
        """Ids of the pieces of ``word`` as 32-bit numbers."""
        if self.bpe and len(word) <= self.CACHED_LENGTH and (path := self._known_path(word)):
            return struct.pack(f"={len(path)}i", *path)
        found = []
        for piece in self._accepted(word) if self.bpe else self._lightest(word):
            if piece in self.weight:
                found.append(self.ids[piece])
            else:
                found += [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
        return struct.pack(f"={len(found)}i", *found)

    def encode(self, text: str) -> bytes:
        """Ids of the pieces of ``text`` as 32-bit numbers."""
        if not text:
            return b""
        found, cache = [], self.cache
        for word in self.words.findall(self.prefix + text.replace(SPACE_MARK, " ")):
            ids = cache.get(word)
            if ids is None:
                ids = self._shortest_path(word)
                if len(word) <= self.CACHED_LENGTH:
                    if len(cache) >= self.CACHED_WORDS:
                        cache.clear()
                    cache[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: the same transducers read from output to input."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(self.prefix)


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the pieces of each text as ``ids_col``, an array of ids of the model in ``model_file``.

    Only Spark's driver reads the file. A null text gives null and an empty one an empty array.
    All other columns and rows are kept as they are; an input column named like ``ids_col`` is
    replaced. The model's space mark counts as a space. An empty table gives an empty result.
    """
    def encode(transducer: PieceTransducer, texts: pa.Array) -> pa.Array:
        ids = [None if t is None else transducer.encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(x or b"") // 4 for x in ids)])
        missing = pa.array([x is None for x in ids], pa.bool_())
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(x or b"" for x in ids), np.int32)), mask=missing)

    return _map_column(docs, text_col, ids_col, ArrayType(IntegerType()), model_file, encode)


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of the ids in ``ids_col`` as ``text_col``; null ids give null. An input
    column named like ``text_col`` is replaced."""
    def decode(transducer: PieceTransducer, ids: pa.Array) -> pa.Array:
        values, ends = ids.values.to_numpy(), ids.offsets.to_pylist()
        return pa.array([transducer.decode(values[a:b].tolist()) if known else None for a, b, known in zip(
            ends, ends[1:], ids.is_valid().to_pylist(), strict=False)], pa.string())

    return _map_column(docs, ids_col, text_col, StringType(), model_file, decode)


def _map_column(docs: DataFrame, source: str, target: str, kind: DataType, model_file: str,
                change: Callable[[PieceTransducer, pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with the column ``target``, made from ``source`` batch by batch."""
    kept = [c for c in docs.columns if c != target]
    shared = docs.sparkSession.sparkContext.broadcast(PieceTransducer.load(model_file))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                # The broadcast value lasts as long as the Python process, and so does its cache of words.
                made = change(shared.value, rows.column(source))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), made], [*kept, target])

    return docs.mapInArrow(add, StructType([*(docs.schema[c] for c in kept), StructField(target, kind)]))
