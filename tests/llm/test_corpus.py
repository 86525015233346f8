"""Operations on whole corpora against brute force: copies, shards, search, mixing."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from charseq.llm import queries, repeated_lines, vector_search
from charseq.llm.exact_duplicates import bucket_directory, exact_duplicates, owned_texts
from charseq.llm.linked_texts import likely_members
from charseq.llm.mixing import mix_documents
from charseq.llm.repeated_lines import remove_repeated_lines
from charseq.llm.sharding import sharded
from charseq.llm.similar_texts import linked_groups, similar_texts
from charseq.llm.vector_search import top_products
from charseq.session import materialize
from charseq.sources.tables import read_table

SCHEMA = "doc_id long, text string, id long, hash string, label string"


def documents(spark, texts, ids=None):
    """Rows with columns whose names the operations use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, 7, "x", "y") for i, t in zip(ids, texts, strict=True)], SCHEMA)


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {r.doc_id: r.text for r in read_table(spark, data_dir, "documents").collect()}


def test_exact_copies(spark, data_dir, texts):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in normal.items():
        groups[t].append(i)
    got = queries.exact_duplicate_documents(spark, data_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        group = groups[normal[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest()


def test_exact_copies_of_odd_rows(spark):
    texts = [None, "", " ", "\n", "a b", "a \t b", "a b", "a b", "x" * 1_000_000, "x" * 1_000_000, "a b"]
    got = exact_duplicates(documents(spark, texts, [1, 2, 3, 4, 5, 6, 7, None, 9, 10, 5]), bucket_bytes=10).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in got) == [
        (0, 5, 4, False), (1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 4, True),
        (5, 5, 4, True), (6, 5, 4, False), (7, 7, 1, True), (9, 9, 2, True), (10, 9, 2, False)]
    assert exact_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_buckets_have_owners(spark):
    # 500 different texts, and 500 copies of one more.
    texts = spark.range(1000).select("id", F.when(F.col("id") < 500, F.concat(F.lit("text "), "id")).otherwise("copy").alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    entries = texts.select("id", "hash", F.octet_length("text").alias("n_bytes"))
    owners = {}
    for size in (100, 1000, 1 << 20):
        owned = owned_texts(texts, bucket_directory(entries, size))
        found = owned.withColumn("task", F.spark_partition_id()).groupBy("bucket", "owner").agg(
            F.countDistinct("task").alias("tasks"), F.count("*").alias("n")).collect()
        assert all(r.tasks == 1 for r in found) and sum(r.n for r in found) == 1000
        owners[size] = len(found)
        # The owner compares texts where they are: they aren't sent on again.
        plan = owned.groupBy("bucket", "owner", "hash", "text").count()._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\([^)]*text", plan)
    assert owners[100] > owners[1000] > owners[1 << 20] == 1


def test_shards(spark, data_dir, texts):
    got = queries.document_shards(spark, data_dir).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(sizes.values()) / 24
    assert max(abs(n - share) for n in sizes.values()) <= max(r.size for r in got)


def test_shards_split_a_hot_text(spark):
    texts = ["the same text"] * 3000 + [f"text {i}" for i in range(3000)] + [None, "", "y" * 5000]
    got = sharded(documents(spark, texts), 8)
    sizes = [r[0] for r in got.groupBy("shard").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 8)).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 6000
    assert got.count() == len(texts) and got.where("text is null").count() == 1
    assert {"id", "hash", "label"} <= set(got.columns)
    few = sharded(documents(spark, ["a", "b"], [None, None]), 8)
    assert few.count() == 2
    assert sharded(few.drop("shard", "slot").limit(0), 8).count() == 0


def components(sets):
    parent, seen = {k: k for k in sets}, defaultdict(list)

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for k in sorted(sets):
        for other, n in Counter(o for s in sets[k] for o in seen[s]).items():
            if 100 * n >= 80 * (len(sets[k]) + len(sets[other]) - n):
                a, b = sorted((find(k), find(other)))
                parent[b] = a
        for s in sets[k]:
            seen[s].append(k)
    return {k: find(k) for k in sets}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(spark, data_dir, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    got = queries.similar_document_groups(spark, data_dir).collect()
    assert {r.doc_id: r.component_id for r in got} == components(sets)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_similar_texts_in_a_large_group(spark):
    """Copies of one text, each with a few words changed, so that links form chains; several blocks."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(1700):
        words = list(base)
        for i in rng.integers(0, 60, rng.integers(0, 4)):
            words[i] = f"v{rng.integers(0, 3)}"
        texts.append(" ".join(words))
    texts += [None, "", " ", "a", "A", "a b", "a b c d", "a b c d e", "a b c d e", "z " * 100_000]
    got = {r.doc_id: r.component_id for r in similar_texts(documents(spark, texts)).collect()}
    assert got == components({i: shingles(t) for i, t in enumerate(texts)})


def test_similar_texts_of_odd_ids(spark):
    got = similar_texts(documents(spark, ["a b c"] * 4, [5, 5, None, 3])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (3, 3), (5, 3), (5, 3)]
    assert similar_texts(documents(spark, ["a"]).limit(0)).count() == 0


def test_likely_members_loses_none(spark):
    rows = spark.range(20_000).withColumn("text", F.lit("x"))
    members = spark.range(0, 20_000, 100)
    passed = {r.id for r in likely_members(rows, members).collect()}
    assert set(range(0, 20_000, 100)) <= passed and len(passed) < 2500
    assert likely_members(rows, members.limit(0)).count() == 0


def test_linked_groups_of_equal_sets():
    a, b = np.arange(10, dtype=np.uint64), np.arange(100, 110, dtype=np.uint64)
    assert linked_groups([a, a, b]).tolist() == [0, 0, 2]
    assert linked_groups([a, b, a]).tolist() == [0, 1, 0]


def test_nearest_embeddings(spark, data_dir):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, data_dir, "embeddings").collect()]
    rows = [(i, v) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    ids, v = np.array([i for i, _ in rows]), np.floor(np.array([v for _, v in rows], float) * 256).astype(np.int64)
    want = set()
    for i in np.flatnonzero(ids % 50 == 0):
        scores = v @ v[i]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:5]
        want |= {(int(ids[i]), r, int(ids[j]), int(scores[j])) for r, j in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_embeddings(spark, data_dir).collect()} == want


def test_vector_search_with_ties_and_odd_rows(spark):
    rows = [(i, [1.0, 1.0], "x") for i in range(400)]
    rows += [(500, None, "x"), (501, [1.0, None], "x"), (502, [float("nan"), 1.0], "x"), (None, [9.0, 9.0], "x"), (503, [2.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, pivot string")
    got = top_products(vectors, F.col("id").isin(0, 7, 502), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(q, n, i, s) for q, near in ((0, (1, 2, 3)), (7, (0, 1, 2)))
                                       for n, (i, s) in enumerate(((j, 2 * 256 ** 2) for j in near), 1)]
    assert top_products(vectors.where("vec_id = 7"), F.col("id") == 7, k=3).count() == 0
    assert top_products(vectors.limit(0), F.col("id") == 7, k=3).count() == 0


def test_vector_search_in_many_small_parts(spark, data_root, monkeypatch):
    vectors = read_table(spark, f"{data_root}/sf0.001", "embeddings")
    twice = vectors.union(vectors.where("vec_id = 0"))
    is_query = F.col("id") % 3 == 0
    want = {tuple(r) for r in top_products(vectors, is_query, k=4).collect()}
    for name, size in (("GROUP_QUERIES", 20), ("SLICE_QUERIES", 7), ("BLOCK_ROWS", 30)):
        monkeypatch.setattr(vector_search, name, size)
    assert {tuple(r) for r in top_products(vectors, is_query, k=4).collect()} == want
    # A repeated id is searched for once.
    got = top_products(twice, F.col("id") == 0, k=4).collect()
    assert sorted(tuple(r) for r in got) == sorted(r for r in want if r[0] == 0)


def repeated_words(texts):
    """For each text, which of its words belong to three lines or 51 words in a row that occurred before."""
    first, removed = {}, {}
    for i in sorted(texts):
        lines = [line for line in (re.findall(r"[^\t-\r ]+", x) for x in (texts[i] or "").split("\n")) if line]
        words, starts = [w for line in lines for w in line], np.cumsum([0, *map(len, lines)]).tolist()
        removed[i] = np.zeros(len(words), bool)
        runs = [(starts[n], starts[n + 3], hash(tuple(map(tuple, lines[n:n + 3])))) for n in range(len(lines) - 2)]
        runs += [(n, n + 51, hash(tuple(words[n:n + 51]))) for n in range(len(words) - 50)]
        for start, end, run in runs:
            doc, place = first.setdefault(run, (i, start))
            if (doc, place) != (i, start):
                removed[i][max(start, place + end - start if doc == i else 0):end] = True
    return removed


def check_removed(got, texts):
    removed = repeated_words(texts)
    assert len(got) == len(texts)
    for r in got:
        at, kept, gone = 0, [], set()
        for n, line in enumerate((texts[r.doc_id] or "").split("\n")):
            words = re.findall(r"[^\t-\r ]+", line)
            marks = removed[r.doc_id][at:at + len(words)]
            at += len(words)
            if words and marks.all():
                gone.add(n)
            else:
                kept.append([w for w, mark in zip(words, marks, strict=True) if not mark] if marks.any() else line)
        assert set(r.removed_lines) == gone
        if texts[r.doc_id] is None:
            assert r.text is None
            continue
        lines = r.text.split("\n") if kept else [r.text]
        assert [re.findall(r"[^\t-\r ]+", x) if isinstance(k, list) else x for x, k in zip(lines, kept or [""], strict=True)] == (kept or [""])
    return removed


def test_repeated_lines(spark, data_dir, texts):
    check_removed(queries.documents_without_repeated_lines(spark, data_dir).collect(), texts)


def test_passages_inside_lines(spark):
    """Passages of 49 to 120 words between own words, in one line or broken into others."""
    draw = random.Random(5)
    own = lambda n: [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]
    texts, passages = {}, [own(n) for n in (49, 50, 51, 52, 60, 75, 120)]
    for i in range(70):
        words = own(draw.randrange(40)) + passages[i % 7] + own(draw.randrange(40))
        texts[i] = "".join(w + ("\n" if draw.random() < 0.05 * (i % 3) else " ") for w in words)
    removed = check_removed(remove_repeated_lines(documents(spark, texts.values())).collect(), texts)
    assert all(removed[i].sum() >= len(passages[i % 7]) for i in range(7, 70) if i % 7 > 1)


def test_more_windows_than_a_bitmap_holds(spark, data_root, monkeypatch):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").select("doc_id", "text")
    want = {tuple(r) for r in remove_repeated_lines(docs).select("doc_id", "text").collect()}
    monkeypatch.setattr(repeated_lines, "MOST_NOTED", 0)
    assert {tuple(r) for r in remove_repeated_lines(docs).select("doc_id", "text").collect()} == want


def test_places_with_colliding_hashes(spark):
    places = spark.createDataFrame([(7, 1, 1, 0), (7, 2, 2, 0), (8, 3, 3, 0), (8, 3, 4, 5)], "hash long, check long, id long, start long")
    later = repeated_lines.later_places(places.withColumns({"text_key": F.lit(0), "end": F.col("start") + 51}))
    assert [(r.id, r.start, r.first.id) for r in later.collect()] == [(4, 5, 3)]


def test_places_of_a_common_passage_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    n = F.col("id")
    places = materialize(spark.range(0, 100000, 1, 16).select(
        F.when(n % 2 == 0, 0).otherwise(n).alias("hash"), F.lit(0).alias("check"), "id", F.xxhash64("id").alias("text_key"),
        F.lit(0).alias("start"), F.lit(51).alias("end")), "places")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        later = repeated_lines.later_places(places)
        assert len(later.collect()) == 49999
        assert "skew=true" in later._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_repeated_lines_of_odd_rows(spark):
    texts = [None, "", "a\na", "a\na\na\na\na\n\na", "a\n b \n\nc", "x\na\nb\nc\nd", "x\na\nb\nc\nd", "b\nc\nd\n"]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: None, 1: "", 2: "a\na", 3: "a\na\na\n", 4: "a\n b \n\nc", 5: "x\nd", 6: "", 7: ""}
    assert remove_repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_mix_gives_shortages_to_siblings_first(spark):
    # Words by leaf: en/a 100, en/b 1000, de/c 1000, de/d 1000.
    rows = [(i, "w " * 10, *leaf, 1) for i, leaf in enumerate(
        [("en", "a")] * 10 + [("en", "b")] * 100 + [("de", "c")] * 100 + [("de", "d")] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")
    levels = {"lang": "lang", "source": "source"}

    def mixed(weights, share, epochs=1):
        got = mix_documents(docs, levels, weights, share, epochs)
        return {(r.lang, r.source): 10 * r["count"] for r in got.groupBy("lang", "source").count().collect()}

    assert mixed({}, 1000 / 3100) == {("en", "a"): 100, ("en", "b"): 400, ("de", "c"): 250, ("de", "d"): 250}
    assert mixed({"lang": {"en": 9}}, 2000 / 3100) == {
        ("en", "a"): 100, ("en", "b"): 1000, ("de", "c"): 450, ("de", "d"): 450}
    assert mixed({"lang": {"de": 0}}, 1000 / 3100, 3) == {("en", "a"): 300, ("en", "b"): 700}
    assert mixed({}, 5.0) == {("en", "a"): 100, ("en", "b"): 1000, ("de", "c"): 1000, ("de", "d"): 1000}
    again = mix_documents(docs, levels, {}, 0.5, 2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, again.repartition(3).collect()))


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", None), (1, None, None), (1, "", ""), (2, "c d", "en"), (2, "c d", "en")],
                                 "doc_id long, text string, lang string")
    got = mix_documents(docs, {"lang": "lang"}, {}, 1.0)
    assert got.count() == 5
    assert mix_documents(docs.limit(0), {"lang": "lang"}, {}, 1.0).count() == 0
