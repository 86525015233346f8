"""Components, and near copies of large and small groups against a comparison of all pairs."""

import random
import re

import pytest

from charseq.llm import linked_texts
from charseq.llm.linked_texts import connected
from charseq.llm.minhash_copies import near_copies
from charseq.llm.similar_texts import similar_texts


def components(n, links):
    first = list(range(n))
    for a, b in links:
        a, b = first[a], first[b]
        first = [min(a, b) if x in (a, b) else x for x in first]
    return first


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    write = linked_texts.materialize
    monkeypatch.setattr(linked_texts, "materialize", lambda df, name: rounds.append(name) or write(df, name))
    pairs = spark.range(1000).selectExpr("id", "explode(array(id, id + 1)) as hub")
    labels = connected(pairs).collect()
    assert len(labels) == 1000 and len({r.label for r in labels}) == 1
    assert rounds.count("hub_pairs") <= 12


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def changed(rng, words, share):
    """A copy with one stretch of new words, made up for the test."""
    n = round(len(words) * share)
    at = rng.randrange(len(words) - n + 1)
    return words[:at] + [f"w{rng.randrange(10 ** 9)}" for _ in range(n)] + words[at + n:]


@pytest.mark.parametrize("find, percent", [(near_copies, 85), (similar_texts, 80)])
def test_groups_against_all_pairs(spark, monkeypatch, find, percent):
    monkeypatch.setattr(linked_texts, "BLOCK_TEXTS", 12)  # the large group takes many blocks
    rng = random.Random(percent)
    texts = []
    for size in (90, 6, 3, 2, 1, 1):
        base = [f"w{rng.randrange(10 ** 9)}" for _ in range(rng.randint(60, 200))]
        texts += [changed(rng, base, rng.choice([0, 0.02, 0.05, 0.1, 0.2])) for _ in range(size)]
    versions = [[f"v{i}" for i in range(100)]]
    while len(versions) < 30:  # each is like the one before, the last is unlike the first
        versions.append(versions[-1][4:] + [f"v{rng.randrange(10 ** 9)}" for _ in range(4)])
    texts = [" ".join(t) for t in texts + versions] + ["one two", "One  two", "two one", "", " ", None, "x " * 50_000, "x x x x x"]
    order = rng.sample(range(len(texts)), len(texts))
    rows = [(i, texts[k], "x", 0, "y") for i, k in enumerate(order)]
    sets = [shingles(t) for _, t, *_ in rows]
    links = [(i, k) for i, a in enumerate(sets) for k, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    want = components(len(sets), links)
    rows += [(None, rows[0][1], "x", 0, "y"), rows[3]]
    table = spark.createDataFrame(rows, "doc_id long, text string, label string, n int, signature string")
    got = find(table).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None) == \
        sorted((i, len(sets[i]), want[i]) for i in [*range(len(sets)), 3])
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    if find is near_copies:
        assert all(r.kept == (r.component_id == r.doc_id) for r in got)
    assert max(map(want.count, want)) > 30
    assert find(table.limit(0)).collect() == []
