"""License wording in texts, matched by templates compiled into word automata.

A template is wording with two kinds of markup:

* ``[ ... ]``  words that may be missing, as a whole; they may nest;
* ``{m,n}``    any ``m`` to ``n`` words, such as a name, a year or an address.

All other words are mandatory and must appear exactly, in order, apart from case, punctuation
and line breaks. A plain phrase is a template without markup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charseq.llm.words import ASCII_OTHER, WordRule

PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
"""Names of licenses, as (label, phrase)."""

TEMPLATES = [
    ("apache-2.0", "licensed under the apache [software] license [version] 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the "
                   "license at {0,8} apache.org licenses license-2.0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met {0,1} redistributions of source code must retain the above copyright notice "
            "this list of conditions and the following disclaimer {0,1} redistributions in binary form must reproduce the "
            "above copyright notice this list of conditions and the following disclaimer in the documentation and or other "
            "materials provided with the distribution "
            "[{0,1} all advertising materials mentioning features or use of this software must display the following "
            "acknowledgement this product includes software developed by {1,12}] "
            "[{0,1} neither the name of {1,12} nor the names of its contributors may be used to endorse or promote products "
            "derived from this software without specific prior written permission] "
            "[{0,1} the name of the author may not be used to endorse or promote products derived from this software "
            "without specific prior written permission] "
            "this software is provided by {1,12} as is and any express or implied warranties including but not limited to "
            "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event "
            "shall {1,12} be liable for any direct indirect incidental special exemplary or consequential damages including "
            "but not limited to procurement of substitute goods or services loss of use data or profits or business "
            "interruption however caused and on any theory of liability whether in contract strict liability or tort "
            "including negligence or otherwise arising in any way out of the use of this software even if advised of the "
            "possibility of such damage"),
    ("cc-by-nc-4.0", "licensed under [a] [the] [creative commons] {0,2} cc by-nc [version] 4.0"),
    ("cc-by-nc-4.0", "licensed under [a] [the] creative commons attribution-noncommercial 4.0 international [public] license"),
    ("gpl-3.0", "licensed under the [terms of the] gnu general public license [as published by the free software "
                "foundation] [either] version 3 [of the license] [or any later version]"),
    ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation [either] "
                "version 3 [of the license]"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation "
            "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
            "permit persons to whom the software is furnished to do so subject to the following conditions the above "
            "copyright notice and this permission notice [including the next paragraph] shall be included in all copies "
            "or substantial portions of the software the software is provided as is without warranty of any kind express "
            "or implied including but not limited to the warranties of merchantability fitness for a particular purpose "
            "and noninfringement in no event shall {1,12} be liable for any claim damages or other liability whether in an "
            "action of contract tort or otherwise arising from out of or in connection with the software or the use or "
            "other dealings in the software"),
    ("mit", "[released] [licensed] under the mit license"),
    ("cc-by-4.0", "licensed under [a] [the] creative commons attribution 4.0 international [public] license"),
    ("cc-by-sa-4.0", "licensed under [a] [the] creative commons attribution-sharealike 4.0 international [public] license"),
    ("cc0-1.0", "to the extent possible under law {1,12} waived all copyright and related or neighboring rights to"),
    ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation "
                "[either] version 2 [of the license]"),
    ("gpl-2.0", "under the terms of the gnu general public license version 2 [only] as published by the free software foundation"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies the software "
            "is provided as is and {1,12} disclaims all warranties with regard to this software including all implied "
            "warranties of merchantability and fitness in no event shall {1,12} be liable for any special direct indirect or "
            "consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action "
            "of contract negligence or other tortious action arising out of or in connection with the use or performance of "
            "this software"),
    ("lgpl-2.1", "under the terms of the gnu lesser general public license as published by the free software foundation "
                 "[either] version 2.1 [of the license]"),
    ("lgpl-3.0", "under the terms of the gnu lesser general public license as published by the free software foundation "
                 "[either] version 3 [of the license]"),
    ("mpl-2.0", "subject to the terms of the mozilla public license [v] [version] 2.0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
"""Notices of common licenses, and the whole texts of the short ones, as (label, template)."""

TEMPLATES += [(label, f"spdx-license-identifier {name}") for label, name in [
    *((x, x) for x in ("apache-2.0", "cc-by-4.0", "cc-by-nc-4.0", "cc-by-sa-4.0", "cc0-1.0", "gpl-2.0", "gpl-3.0", "isc",
                       "lgpl-2.1", "lgpl-3.0", "mit", "mpl-2.0", "unlicense")),
    ("bsd", "bsd-2-clause"), ("bsd", "bsd-3-clause")]]

_RULE = WordRule(ASCII_OTHER)


class Automaton:
    """An acyclic automaton over word hashes: ``arcs[state]`` lists (hash or None for any word or
    -1 for no word, next state). States are numbered so that arcs lead to higher numbers."""

    EMPTY = -1

    def __init__(self, template: str):
        self.arcs: list[list[tuple[int | None, int]]] = [[]]
        opened = []
        for token in re.findall(r"\{\d+,\d+\}|\[|\]|[^\[\]{}\s]+", template):
            if token == "[":
                opened.append(self._state())
            elif token == "]":
                start, end = opened.pop(), len(self.arcs) - 1
                self.arcs[start].append((self.EMPTY, end))
            elif token[0] == "{":
                least, most = map(int, token[1:-1].split(","))
                states = [self._state()]
                for _ in range(most):
                    states.append(self._step(None))
                for s in states[least:-1]:
                    self.arcs[s].append((self.EMPTY, states[-1]))
            else:
                for word in _RULE.words(token):
                    self._step(word)
        if opened:
            raise ValueError(f"a bracket isn't closed: {template}")

    def _state(self) -> int:
        """The current state; a new one behind it, so that a jump from here can't be confused with an earlier one."""
        self.arcs[-1].append((self.EMPTY, len(self.arcs)))
        self.arcs.append([])
        return len(self.arcs) - 1

    def _step(self, word: int | None) -> int:
        self.arcs[-1].append((word, len(self.arcs)))
        self.arcs.append([])
        return len(self.arcs) - 1

    def spans(self, words: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """All accepted places as rows (first word, end), each with its shortest end.

        ``text_ends`` has, for each word, where its text ends. All places advance together,
        state by state; only those whose first mandatory word matches are ever stored.
        """
        everywhere = None  # stands for all places, as long as no word was read
        reached: list[list] = [[] for _ in self.arcs]
        reached[0].append(everywhere)
        for state, arcs in enumerate(self.arcs[:-1]):
            places = reached[state]
            unread = any(p is everywhere for p in places)
            read = [p for p in places if p is not everywhere]
            pairs = np.unique(np.concatenate(read), axis=0) if read else None
            reached[state] = []
            for word, target in arcs:
                if word == self.EMPTY:
                    reached[target] += [everywhere] * unread + ([pairs] if pairs is not None else [])
                    continue
                if unread:
                    if word is None:
                        raise ValueError("a template can't start with replaceable words")
                    at = np.flatnonzero(words == np.uint64(word))
                    if len(at):
                        reached[target].append(np.stack([at, at + 1], axis=1))
                if pairs is not None:
                    more = pairs[pairs[:, 1] < text_ends[pairs[:, 0]]]
                    if word is not None:
                        more = more[words[more[:, 1]] == np.uint64(word)]
                    if len(more):
                        reached[target].append(more + [0, 1])
        found = [p for p in reached[-1] if p is not everywhere]
        if not found:
            return np.zeros((0, 2), np.int64)
        pairs = np.unique(np.concatenate(found), axis=0)
        return pairs[np.unique(pairs[:, 0], return_index=True)[1]]


_SPAN = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())]))


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: list[tuple[str, str]] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License wording in each text of ``docs``: one row (``id_col``, ``n_words``, ``spans``) for each.

    A span has its ``label``, whether a plain ``phrase`` was found, its first word ``start``
    (words count from 0) and its ``end``. Words are runs of ASCII letters, digits and characters
    beyond ASCII. Spans may overlap, also between labels.

    Null and empty texts have no words and no spans. Ids are passed on as they are, null or
    repeated. Other columns aren't read. An empty table gives an empty result.
    """
    automata = [(label, True, Automaton(x)) for label, x in phrases] + [
        (label, False, Automaton(x)) for label, x in templates]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = _RULE.hashes(batch.column(1))
            text_ends = np.repeat(offsets[1:], np.diff(offsets))
            spans = [[] for _ in range(len(offsets) - 1)]
            for label, phrase, automaton in automata:
                found = automaton.spans(words, text_ends)
                texts = np.searchsorted(offsets, found[:, 0], "right") - 1
                for text, (start, end) in zip(texts.tolist(), (found - offsets[texts, None]).tolist(), strict=True):
                    spans[text].append({"label": label, "phrase": phrase, "start": start, "end": end})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(spans, _SPAN)], ["id", "n_words", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        match, f"id {kind}, n_words long, spans array<struct<label:string,phrase:boolean,start:long,end:long>>")
    return found.withColumnRenamed("id", id_col)


def license_summary(spans: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text: labels, the number and range of plain phrases, and the share of words that are
    part of some license wording (``score``)."""
    base = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    # Spans in order; each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], s["end"]).alias("end")),
        lambda acc: acc["n"])
    return spans.select(
        id_col, "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        (covered / F.greatest(F.col("n_words"), F.lit(1))).alias("score"))
