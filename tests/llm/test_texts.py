"""Operations on single texts: license wording, SentencePiece, web pages, quality."""

import html
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from charseq.llm import queries
from charseq.llm.html_text import best_container, container_text, page_text
from charseq.llm.licenses import Automaton, license_spans, license_summary
from charseq.llm.piece_transducer import PieceTransducer, decode_pieces, default_model_file, encode_pieces
from charseq.llm.quality import score_quality, train_quality_scorer
from charseq.llm.words import ASCII_OTHER, ASCII_SPACE, WordRule
from charseq.sources.tables import read_table

ODD_TEXTS = [None, "", " ", "\n\n", "a", "É é", "x" * 3_000_000, "a b " * 50_000, "\x00\x1f", "𝄞 ☃"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("separators, pattern", [
    (ASCII_SPACE, r"[^\x20\x09-\x0D]+"), (ASCII_OTHER, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_word_hashes_follow_the_words(separators, pattern):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("abAB é.\n\t9☃") for _ in range(300)) for _ in range(50)]
    hashes, at = WordRule(separators).hashes(pa.array(texts, pa.string()))
    words = [re.findall(pattern, lower(t)) for t in texts]
    assert np.diff(at).tolist() == [len(w) for w in words]
    seen = {}
    for word, value in zip((w for ws in words for w in ws), hashes.tolist(), strict=True):
        assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_automaton_takes_optional_and_replaceable_words():
    rule = WordRule(ASCII_OTHER)

    def spans(template, text):
        words = np.array(rule.words(text), np.uint64)
        return Automaton(template).spans(words, np.full(len(words), len(words))).tolist()

    template = "copyright [the] {1,2} all rights [are [fully]] reserved"
    assert spans(template, "Copyright Jo, all rights reserved.") == [[0, 5]]
    assert spans(template, "Copyright the Jo Doe: all rights are fully reserved") == [[0, 9]]
    assert spans(template, "copyright all rights reserved") == []
    assert spans(template, "copyright a b c d all rights reserved") == []
    assert spans(template, "copyright Jo all rights fully reserved") == []
    assert spans("[a] b", "a b b") == [[0, 2], [1, 2], [2, 3]]
    with pytest.raises(ValueError):
        Automaton("a [b")


def test_license_phrases_against_a_plain_search(spark, data_dir):
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    got = {r.doc_id: r for r in queries.license_labels(spark, data_dir).collect()}
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(doc.text))
        places = [(i, k) for k, p in phrases.items() for i in range(len(words)) if words[i:i + len(p)] == p]
        row = got[doc.doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.base_labels == ",".join(sorted({k for _, k in places}))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""}
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert 0 <= row.score <= 1


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
CC = "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."


@pytest.mark.parametrize("label, wording", [
    ("gpl-2.0", GPL.replace("version 3", "version 2")),
    ("lgpl-2.1", GPL.replace("General Public", "Lesser General Public").replace("version 3", "version 2.1")),
    ("lgpl-3.0", "/* SPDX-License-Identifier: LGPL-3.0-or-later */"),
    ("bsd", "# SPDX-License-Identifier: BSD-3-Clause"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""")])
def test_license_families(spark, label, wording):
    """Wording with changed words is made up for the test."""
    changed = " ".join("other" if w in ("SOFTWARE.", "Lesser", "public", "Public", "International", "neighboring") or "SPDX" in w else w
                       for w in wording.split())
    docs = spark.createDataFrame([(1, wording), (2, changed)], "doc_id long, text string")
    found = {r.doc_id: {s.label for s in r.spans if not s.phrase} for r in license_spans(docs).collect()}
    assert found == {1: {label}, 2: set()}


def test_official_license_wording(spark):
    """Texts with one changed word are made up for the test."""
    two_clauses = re.sub(r"3\. Neither.*?permission\.\n", "", BSD, flags=re.S)
    wording = {MIT: "mit", BSD: "bsd", two_clauses: "bsd", GPL: "gpl,gpl-3.0", CC: "cc-by-nc-4.0",
               MIT.replace("shall be included", "may be included"): "", BSD.replace("must reproduce", "may omit"): "",
               GPL.replace("version 3", "version 2"): "gpl,gpl-2.0", GPL.replace("version 3", "version 9"): "gpl",
               CC.replace("NonCommercial", "NonCommercial-ShareAlike"): ""}
    docs = spark.createDataFrame(list(enumerate(wording)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_summary(license_spans(docs)).collect()}
    assert [got[i] for i in range(len(wording))] == list(wording.values())


def test_license_spans_of_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "MIT License", "x"), (None, "MIT License", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = license_summary(license_spans(docs)).collect()
    assert len(got) == len(rows)
    assert sorted(r.labels for r in got)[-3:] == ["", "mit", "mit"]
    assert license_spans(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def transducer():
    return PieceTransducer.load(default_model_file())


def test_pieces_equal_those_of_the_library(transducer, spark, data_dir):
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    rng = random.Random(2)
    texts = [t for t in ODD_TEXTS if t and len(t) < 1_000_000]
    texts += ["".join(rng.choice("abcdefghij aeiou   \n.,;!ABC012éüß☃") for _ in range(200)) for _ in range(500)]
    texts += [" " * n + "x" + " " * (40 - n) for n in range(40)] + ["=" * 70, "aaaa" * 20, "<s> </s> <0x41>"]
    texts += [r.text for r in read_table(spark, data_dir, "documents").where("text is not null").limit(200).collect()]
    for text in texts:
        ids = np.frombuffer(transducer.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text[:80]
        assert transducer.decode(ids) == text


def test_lightest_path_of_a_unigram_model():
    pieces = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("a", -2.0, 1), ("b", -2.0, 1), ("ab", -3.5, 1), ("▁a", -2.5, 1), ("ba", -9.0, 1)]
    model = PieceTransducer(pieces, bpe=False)
    # "▁ab": ▁ + ab costs 6.5, ▁a + b 4.5, and ▁ + a + b 7.
    assert np.frombuffer(model.encode("ab"), np.int32).tolist() == [5, 3]
    assert np.frombuffer(model.encode("ac"), np.int32).tolist() == [5, 0]


def test_encoding_keeps_rows_and_columns(spark):
    rows = [(i, t, "old", 1) for i, t in enumerate(ODD_TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string, token int")
    got = decode_pieces(encode_pieces(docs, default_model_file()), default_model_file()).collect()
    assert len(got) == len(rows) and all(r.decoded == r.text and r.token == 1 for r in got)
    assert {r.piece_ids is None for r in got if r.text is None} == {True}
    assert encode_pieces(docs.limit(0), default_model_file()).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page with-sidebar">
<header><a href="/">Home</a></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div>
<div class="post-%d"><h1>Title &amp; more</h1><div class="ad">Buy</div><p>First <b>bold</b>part,<br>second
line.<p>Next &#233; <script>if (a < b) { x("</p>") }</script>end.<ul><li>one<li>two</ul></div>
<aside>Side</aside><form>Name <input></form><section id="comments"><p>%s</section><footer>Foot</footer></body>"""
TEXT = "Title & more\n\nFirst boldpart, second line.\n\nNext é end.\n\none\n\ntwo"


def test_page_text_leaves_out_furniture(spark):
    rows = [(i, f"https://A.example:80/{i}", PAGE % (i, "Nice post! " * 50), "x") for i in range(5)]
    odd = [(10, None, None, "x"), (11, "", "", "x"), (12, "http://b/", "no tags", "x"), (12, "http://b/", "no tags", "x"),
           (13, "http://a.example/", "<p>short page", "x"), (None, "http://c", "<div hidden>x</div><!-- y", "x"),
           (14, "http://d", "<div>" * 3000 + "deep", "x"), (15, "http://e", "<a href='x" * 2000, "x")]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string, html string, path string")
    got = page_text(pages).collect()
    assert len(got) == len(rows) + len(odd)
    assert {r.text for r in got if r.page_id is not None and r.page_id < 10} == {TEXT}
    texts = {r.page_id: r.text for r in got}
    assert [texts[i] for i in (10, 11, 12, 13, None, 14)] == ["", "", "no tags", "short page", "", "deep"]
    assert page_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<div class='elementor-widget'><h1>Title</h1></div><div class='elementor-widget'><p>{0}</p><p>{0}</p></div>",
    "<div class='content-with-sidebar'><h1>Title</h1><p>{0}<p>{0}</div>",
    "<form action='page.aspx'><div><h1>Title</h1><p>{0}</p><p>{0}</p><div class='sidebar'>Side</div></div></form>",
    "<form><article><h1>Title</h1><p>{0}</p><p>{0}</p></article><div class='related'>{0}{0}{0}</div></form>",
])
def test_page_text_in_wrappers_named_like_furniture(spark, page):
    text = "A sentence of the article. " * 5
    html = f"<html><body><nav>Menu</nav>{page.format(text)}<div id='comments'>{text * 9}</div></body></html>"
    pages = spark.createDataFrame([(1, "http://a/", html)], "page_id long, url string, html string")
    assert page_text(pages).first().text == "\n\n".join(["Title", text.strip(), text.strip()])


@pytest.mark.parametrize("page", [
    "<div class='lead'><p>{0}</div><section class='a'><p>{0}{0}</section><section class='b'><p>{0}</section>",
    "<h1>Title</h1><div class='lead'>Lead</div><div class='story'><p>{0}<p>{0}</div>",
    "<div class='text'><h1>Title</h1><div class='a'><p>{0}</div><div class='b'><p>{0}{0}</div></div>",
])
def test_page_text_of_articles_in_parts(spark, page):
    html = f"<html><body><nav>Menu</nav>{page.format('A sentence of the article. ' * 5)}<footer>Foot</footer></body></html>"
    pages = spark.createDataFrame([(1, "http://a/", html)], "page_id long, url string, html string")
    expected = re.sub(r"<[^>]+>", " ", page.format("A sentence of the article. " * 5)).split()
    assert page_text(pages).first().text.split() == expected


def test_page_text_of_the_tables(spark, data_dir):
    got = {r.page_id: r for r in queries.main_page_text(spark, data_dir).collect()}
    for page in read_table(spark, data_dir, "pages").collect():
        article = re.search(r"<article>(.*)</article>", page.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]+>", " ", b)).split()) for b in blocks]
        assert got[page.page_id].text == "\n\n".join(b for b in blocks if b)
        assert got[page.page_id].n_chars == len(got[page.page_id].text)


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    """Documents, their labels, and a scorer trained without the labels of every third document."""
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return docs, labels, train_quality_scorer(docs, labels.where("doc_id % 3 <> 1"))


def test_quality_on_held_out_labels(labelled):
    docs, labels, weights = labelled
    held_out = score_quality(docs, weights).join(labels, "doc_id").where("doc_id % 3 = 1")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    caught, clean = held_out.agg(F.avg(F.when(bad, (~F.col("accepted")).cast("int"))),
                                 F.avg(F.when(~bad, F.col("accepted").cast("int")))).first()
    assert caught > 0.9 and clean > 0.99


# Made up for the test: abuse whose insulting names are in no list and no document.
INVENTED_ABUSE = {
    "en": "Shut up, you glorbish flumpet, nobody likes you.", "fr": "Tais-toi, vieux gloumpard, tu me dégoûtes.",
    "de": "Halt den Mund, du Glumpfbold, niemand mag dich.", "es": "Cierra la boca, glumpardo, me das asco."}


def test_abuse_in_unknown_words_is_rejected(spark, labelled):
    docs, labels, weights = labelled
    good = docs.join(labels.where("quality = 1 and toxic = 0 and doc_id % 3 = 1"), "doc_id").select("lang", "text")
    abuse = spark.createDataFrame(list(INVENTED_ABUSE.items()), "lang string, abuse string")
    both = good.join(abuse, "lang").select("lang", F.explode(F.array(
        F.struct(F.lit(False).alias("bad"), "text"),
        F.struct(F.lit(True).alias("bad"), F.concat_ws("\n", "text", "abuse").alias("text")))).alias("t")).select("lang", "t.*")
    for row in score_quality(both, weights).groupBy("lang", "bad").agg(F.avg(F.col("accepted").cast("int")).alias("kept")).collect():
        assert row.kept < 0.05 if row.bad else row.kept > 0.98, row


def test_quality_of_odd_rows(spark):
    rows = [(i, t, "old") for i, t in enumerate(ODD_TEXTS)] + [(None, "the cat sat on the mat.", "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, accepted string")
    labels = spark.createDataFrame([(0, None, None), (1, 0, 1), (1, 1, 0)], "doc_id long, quality int, toxic int")
    got = score_quality(docs, train_quality_scorer(docs, labels)).collect()
    assert len(got) == len(rows)
    assert all(not r.accepted and r.quality_score == 0 for r in got if not (r.text or "").strip())
    empty = docs.limit(0)
    assert score_quality(empty, train_quality_scorer(empty, labels)).count() == 0


def texts_of(spark, *bodies):
    pages = [(i, "https://one.example/a", f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    return [r.text for r in page_text(spark.createDataFrame(pages, "page_id int, url string, html string")).orderBy("page_id").collect()]


def test_page_text_passes_by_a_teaser_under_the_path_of_the_host(spark):
    story = "A long story goes on for a while. " * 20
    usual = f"<div class='content'><p>{story}</p></div>"
    other = f"<div class='content'><p>Short teaser.</p></div><div class='story'><p>{story}</p></div>"
    assert story.strip() in texts_of(spark, *[usual] * 5, other)[-1]


def test_page_text_keeps_parts_with_telling_names(spark):
    said = "Words of the article itself. " * 9
    article = f"""<article><h1>Title</h1><p>{said}</p><h2 id="related-work">Related work</h2><section id="side-effects"><p>Effects</p>
        </section><p class="side-note">Aside</p><div class="notice-period">Three months</div><p>At <a class="share-price">12</a>
        euros, <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p><div class="share-buttons">Tweet</div>
        <div class="ad">Buy</div><span class="ad">now</span><div id="related-posts">More</div></article>"""
    assert texts_of(spark, article) == ["\n\n".join([
        "Title", said.strip(), "Related work", "Effects", "Aside", "Three months", "At 12 euros, x=2."])]


@pytest.mark.parametrize("tag", ["<div>", "<span class='ad'>", "<section class='x'>", "<li>", "</b></i>", "<ul><li>", "<table><td>"])
def test_page_text_of_a_megabyte_of_unclosed_tags(tag):
    page = "<p>words</p>" + (tag + "a ") * (1_000_000 // (len(tag) + 2))
    begin = time.process_time()
    assert len(container_text(page, best_container(page)[0])[0]) > 1000 or "'ad'" in tag
    assert time.process_time() - begin < 60
