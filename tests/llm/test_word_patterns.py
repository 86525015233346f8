"""Periodic runs and spelling variants against plain statements of their rules."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from charseq.llm.periodic_runs import periodic_runs
from charseq.llm.spelling_variants import spelling_variants, text_words

DOCS = "doc_id long, text string, id string, word string, runs int"  # columns named like those inside


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def periodic_text(rng):
    """Random words of a small alphabet with some stretches made periodic for the test."""
    words = [rng.choice("abcdefghij"[:rng.choice([1, 2, 3, 10])]) for _ in range(rng.choice([0, 3, 23, 24, 25, 60, 200]))]
    for _ in range(rng.randint(0, 3) if words else 0):
        a = rng.randrange(len(words))
        p = rng.randint(1, max(1, (len(words) - a) // 3))
        for i in range(a, rng.randint(a, len(words))):
            words[i] = words[a + (i - a) % p]
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_against_all_periods(spark):
    rng = random.Random(3)
    texts = [periodic_text(rng) for _ in range(2000)] + [None, "", " \n", "x " * 30_000, "y" * 100_000, "A a " * 12, "  " * 24]
    rows = [(None if i == 5 else i // 2, t, "x", "y", 0) for i, t in enumerate(texts)]
    got = Counter((r.doc_id, tuple(tuple(x) for x in r.runs), r.strongest, r.collapsed)
                  for r in periodic_runs(spark.createDataFrame(rows, DOCS)).collect())
    want = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        want[doc_id, tuple(runs), best, " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert got == want
    assert sum(len(k[1]) > 1 for k in want) > 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert periodic_runs(none).collect() == []
    assert spelling_variants(text_words(none)).collect() == []


def edits(word, letters):
    for i in range(len(word) + 1):
        yield word[:i] + word[i + 1:]
        for c in letters:
            yield word[:i] + c + word[i:]
            yield word[:i] + c + word[i + 1:]


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_against_all_edits(spark, seed):
    rng = random.Random(seed)
    letters = "abÉé"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(150)]
    words += [rng.choice(list(edits(w, letters))) for w in words]
    texts = [" 7".join(rng.choices(words, [1 / (1 + i % 150) for i in range(300)], k=400)).replace("a", rng.choice("aA"))
             for _ in range(20)] + [None, "", "-", "Z" * 50_000]
    rows = [(i // 2 if i else None, t, "x", "y", 0) for i, t in enumerate(texts)]

    n = Counter(w.replace("A", "a") for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: {x for x in edits(w, letters) if x in n and x != w} for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: x if x and n[x] >= 2 * n[w] else None for w, x in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = [tuple(r) for r in spelling_variants(text_words(spark.createDataFrame(rows, DOCS))).collect()]
    assert sorted(got, key=str) == sorted(((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n), key=str)
    assert sum(f is not None for f in form.values()) > 20


def test_forms_are_followed_to_the_last(spark):
    chain = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "bbbbb": 96, "ccccc": 200}
    words = spark.createDataFrame([(w,) for w, n in chain.items() for _ in range(n)] + [(None,), ("",)], "word string")
    got = {r.word: r.root for r in spelling_variants(words).collect()}
    assert got == {w: "ccccc" if w == "ccccc" else "bbbbb" for w in chain}
