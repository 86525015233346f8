"""Spelling variants in the vocabulary of a corpus, found with asymmetric chunks.

Two words are near if they differ by one inserted, deleted or replaced character. To find all such
pairs, a word plays two parts:

* as **chunks** it shows two disjoint pieces of half its length, its beginning and its end. One
  edit changes at most one of them;
* as **grams** it shows all its pieces that are as long as a near word's chunks can be.

Near words therefore share a piece, at places that are at most one apart (as far as their lengths
differ). Pairs that do are verified by edit distance. Pieces are half a word long, so that common endings alone seldom
bring two words together.

Words are counted before anything else, so all later steps work on the vocabulary and not on the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charseq.session import materialize

MIN_CHARS = 5
MIN_COUNT = 3
DOMINANCE = 2
"""A near word must be so many times as frequent to count as the usual form."""

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``word`` for every run of Latin letters in the texts of ``docs``, with A-Z in lower
    case. Null texts have none."""
    words = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return docs.select(id_col, F.explode(words).alias("word"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs of near words of ``vocabulary`` (``word``, ``n``) as (``word``, ``near``, ``near_n``)."""
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    # A near word is ``shift`` characters longer. It has the unchanged chunk at the same distance from its own
    # beginning or end.
    chunks = vocabulary.select("word", "n", F.explode(F.array(*(F.lit(d) for d in (-1, 0, 1)))).alias("shift")).select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), (size + F.col("shift")).alias("size"),
        F.explode(F.array(
            F.struct(F.lit(1).alias("place"), F.substr("word", F.lit(1), half).alias("piece")),
            F.struct((size - half + 1 + F.col("shift")).alias("place"), F.substr("word", size - half + 1, half).alias("piece"))
        )).alias("chunk")).select("near", "near_n", "size", "chunk.*")
    # The halves of words that are at most one character shorter or longer.
    halves = F.array_distinct(F.array(F.floor((size - 1) / 2).cast("int"), F.floor((size + 1) / 2).cast("int")))
    grams = (vocabulary.select("word", size.alias("size"), F.explode(halves).alias("half"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("half") + 1)).alias("place"))
             .select("word", "size", "place", F.substr("word", "place", "half").alias("piece")))
    pairs = grams.join(chunks, ["piece", "place", "size"]).where(F.levenshtein("word", "near", 1) == 1)
    return pairs.select("word", "near", "near_n").distinct()


def spelling_variants(words: DataFrame) -> DataFrame:
    """The vocabulary of ``words``, each with its usual spelling.

    ``words`` has a row with the column ``word`` for each occurrence, as from :func:`text_words`; other
    columns aren't read. Words with fewer than ``MIN_CHARS`` characters or ``MIN_COUNT`` occurrences are
    left out. Returns ``word``; ``form``, its most frequent near word (of equal ones the first in
    code-point order), null unless that is ``DOMINANCE`` times as frequent; ``root``, reached from the
    word by following forms; ``n``, its occurrences; ``n_near``, its near words; and ``form_n``.

    Null and empty words don't count. An empty table gives an empty result.
    """
    vocabulary = materialize(words.where(F.length("word") >= MIN_CHARS).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    usual = -F.col("best.minus_n") >= DOMINANCE * F.col("n")
    forms = materialize(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n")), "forms")

    # Each round doubles how far a word sees. A form is twice as frequent as its word, so few are needed.
    roots = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = materialize(further.select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
