"""Quality classifier trained on weak labels.

1. **Labellers** are cheap rules that call a document good or bad, or abstain. They overlap and
   err. Some judge whether a text is junk, others whether it is abusive: by names for people, words of
   contempt, coarse words and hostile phrases. Human labels of some documents are one more labeller
   of either kind.
2. **Expectation-maximisation** estimates, for each kind, how every labeller votes on good and on
   bad documents, from how often each pattern of votes occurs over all documents. There are at
   most a few thousand patterns, so the driver works on their counts alone.
3. The posterior of each pattern labels a bounded sample of documents, which trains a **linear
   scorer** on hashed words, marks and binned statistics.
4. The scorer reads every document whole and accepts or rejects it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from charseq.llm.words import ASCII_OTHER, WordRule, mix
from charseq.session import materialize

FEATURE_BITS = 18
TELLING = 4.0
PENALTY = 1e-5
BINS = 16 * 10
STEM_BYTES = 4
"""Beginnings of words are features too, so that inflected forms count together."""

TEXTS_AT_ONCE = 1000
TRAINING_DOCUMENTS = 20_000
"""Most documents that the scorer is trained on."""

BELIEF = 5.0
"""As many documents would outweigh what is believed of a labeller at first."""

INSULTS = (
    "clown cretin dimwit idiot idiots imbecile jerk loser losers moron morons scum trash weirdo "
    "abruti abrutis bouffon connard connards connasse crétin idiote imbécile raclure salaud salope "
    "abschaum arschloch blödmann depp dummkopf idioten miststück schwachkopf trottel versager vollidiot "
    "cabrón escoria gilipollas idiotas imbécil tarado").split()
"""Names for people that insult, in English, French, German and Spanish."""

CONTEMPT = (
    "brainless despicable disgusting gutless pathetic repulsive stupid worthless "
    "débile dégoûtant dégueulasse méprisable minable pathétique répugnant stupide "
    "armselig bescheuert dummer ekelhaft erbärmlich jämmerlich widerlich wertlos "
    "asqueroso asquerosa despreciable estúpido estúpida patético patética repugnante").split()
"""Words of contempt in these languages."""

PROFANITY = (
    "asshole bastard bitch bullshit fuck fucked fucking shit shitty "
    "foutre merde putain scheiß scheiße scheisse verfickt coño joder mierda puta puto").split()
"""Coarse words in these languages."""

HOSTILITY = (
    "shut up", "hate you", "despise you", "go kill yourself", "nobody likes you", "nobody wants you", "go to hell",
    "you make me sick", "ashamed of yourself",
    "ta gueule", "tais-toi", "te déteste", "te hais", "casse-toi", "va te faire foutre", "personne ne t'aime", "tu me dégoûtes",
    "halt die klappe", "halt's maul", "halt dein maul", "halt den mund", "hasse dich", "verpiss dich", "hau ab",
    "niemand mag dich", "schäm dich", "fahr zur hölle",
    "cierra la boca", "cállate ya", "te odio", "me das asco", "vete a la mierda", "nadie te quiere", "hijo de puta")
"""Turns of phrase that attack the person spoken to, whatever they are called."""

STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "au dans de des du en est et la le les par pas pour que qui sur un une "
    "als auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "con del el en es la las los no para por que se su un una y").split()
"""Frequent function words of English, French, German and Spanish."""

_WORDS = WordRule(ASCII_OTHER)
_MARKS = WordRule(bytes(x for x in range(256) if x <= 32 or x >= 127 or chr(x).isalnum()))
_UPPER = np.zeros(256, np.uint8)
_UPPER[65:91] = 1
_LETTER = np.zeros(256, np.uint8)
_LETTER[65:91] = _LETTER[97:123] = 1

JUNK_RULES = ("marks", "capitals", "repetition", "stutter", "stop_words", "sentences")
ABUSE_RULES = ("insults", "contempt", "profanity", "hostility")
RULES = JUNK_RULES + ABUSE_RULES
GOOD, BAD, ABSTAIN = 0, 1, 2

SCALES = {"odd_marks": (20, 15), "capitals": (10, 15), "variety": (15, 15), "stutter": (10, 15), "stop_words": (20, 15),
          "sentences": (50, 15), **{rule: (1, 1) for rule in ABUSE_RULES}}
"""Statistics that are features: factor and highest bin. Of abuse, only its presence counts."""

LESSONS = 60
"""One in so many training texts is also shown with the marks of each labeller of abuse."""


def _per_text(hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


class _WordSet:
    """Fast look-up of a few hashes among many."""

    def __init__(self, hashes: list[int]):
        self.hashes = np.array(hashes, np.uint64)
        self.table = np.zeros(1 << 16, bool)
        self.table[self.hashes >> np.uint64(48)] = True

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = self.table[hashes >> np.uint64(48)]
        likely = np.flatnonzero(found)
        found[likely] = np.isin(hashes[likely], self.hashes)
        return found


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """ASCII capitals and ASCII letters of each text."""
    found = []
    for t in texts:
        data = np.frombuffer(t.as_buffer(), np.uint8) if t.is_valid else np.zeros(0, np.uint8)
        found.append((int(np.count_nonzero(_UPPER[data])), int(np.count_nonzero(_LETTER[data]))))
    upper, letters = np.array(found, np.int64).reshape(-1, 2).T
    return upper, letters


_INSULTS, _CONTEMPT, _PROFANITY, _STOP_WORDS = (
    _WordSet(_WORDS.words(" ".join(x))) for x in (INSULTS, CONTEMPT, PROFANITY, STOP_WORDS))
_PHRASES = [np.array(_WORDS.words(x), np.uint64) for x in HOSTILITY]
_PHRASE_STARTS = _WordSet([int(x[0]) for x in _PHRASES])
_PLAIN_MARKS = _WordSet(_MARKS.words(", . ; : ? ! ' \" - ( ) ., ), ). .) .\" ,\" \". \","))
_SENTENCE_ENDS = _WordSet(_MARKS.words(". ? ! ). .) .\" \"."))


def _hostile(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many phrases of ``HOSTILITY`` stand in each text."""
    starts = np.flatnonzero(_PHRASE_STARTS.has(words))
    text = np.searchsorted(offsets, starts, "right") - 1
    found = np.zeros(len(offsets) - 1, np.int64)
    for phrase in _PHRASES:
        fits = starts + len(phrase) <= offsets[text + 1]
        at, of = starts[fits], text[fits]
        same = np.all([words[at + i] == word for i, word in enumerate(phrase)], axis=0)
        found += np.bincount(of[same], minlength=len(found))
    return found


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches, ``TEXTS_AT_ONCE`` at a time, which bounds the memory for features."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


@dataclass
class Batch:
    """What rules and scorer see of a batch of texts: statistics, and distinct features per text.

    Features below ``BINS`` are binned statistics, all others are hashed words, beginnings of words
    and marks."""

    statistics: dict[str, np.ndarray]
    text: np.ndarray
    feature: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> Batch:
        words, at = _WORDS.hashes(texts)
        stems, _ = _WORDS.hashes(texts, STEM_BYTES)
        marks, marks_at = _MARKS.hashes(texts)
        n, n_marks = np.diff(at), np.diff(marks_at)
        of = np.repeat(np.arange(len(n), dtype=np.int64), n)
        shift = np.uint64(64 - FEATURE_BITS)
        pairs = np.sort(of << FEATURE_BITS | (words >> shift).astype(np.int64))
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
        distinct = np.bincount(pairs >> FEATURE_BITS, minlength=len(n))
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        again[at[:-1][n > 0]] = False
        upper, letters = _letters(texts)
        some = np.maximum(n, 1)
        statistics = {
            "words": n,
            "odd_marks": _per_text(~_PLAIN_MARKS.has(marks), marks_at) / some,
            "capitals": upper / np.maximum(letters, 1),
            "variety": np.log(np.maximum(distinct, 1)) / np.log(np.maximum(n, 2)),
            "stutter": _per_text(again, at) / some,
            "insults": _per_text(_INSULTS.has(words), at),
            "contempt": _per_text(_CONTEMPT.has(words), at),
            "profanity": _per_text(_PROFANITY.has(words), at),
            "hostility": _hostile(words, at),
            "stop_words": _per_text(_STOP_WORDS.has(words), at) / some,
            "sentences": _per_text(_SENTENCE_ENDS.has(marks), marks_at) / some,
        }
        marks_of = np.repeat(np.arange(len(n), dtype=np.int64), n_marks)
        more = [np.unique(o << FEATURE_BITS | (mix(h) >> shift).astype(np.int64)) for o, h in ((of, stems), (marks_of, marks))]
        pairs = np.concatenate([pairs, *more])
        pairs = pairs[(pairs & ((1 << FEATURE_BITS) - 1)) >= BINS]
        binned = [np.arange(len(n)) << FEATURE_BITS | np.minimum(scale * statistics[s], most).astype(np.int64) + 16 * i
                  for i, (s, (scale, most)) in enumerate(SCALES.items())]
        pairs = np.sort(np.concatenate([pairs, *binned]))
        return cls(statistics, pairs >> FEATURE_BITS, (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32))

    def votes(self) -> np.ndarray:
        """One row for each text, one column for each of ``RULES``."""
        s = self.statistics
        long = s["words"] >= 20
        none = np.zeros(len(long), bool)
        bad = [s["odd_marks"] > 0.1, (s["capitals"] > 0.5) & (s["words"] > 3), (s["variety"] < 0.6) & long,
               s["stutter"] > 0.15,
               (s["stop_words"] < 0.05) & long, (s["sentences"] < 0.005) & (s["words"] >= 200),
               *(s[rule] > 0 for rule in ABUSE_RULES)]
        good = [none, none, none, none, s["stop_words"] > 0.15, (s["sentences"] > 0.02) & (s["sentences"] < 0.3),
                *[none] * len(ABUSE_RULES)]
        return np.stack([np.where(b, BAD, np.where(g, GOOD, ABSTAIN)) for b, g in zip(bad, good, strict=True)], 1)


def posterior_of_patterns(votes: np.ndarray, counts: np.ndarray, trusted: np.ndarray,
                          rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Chance that documents with each pattern of ``votes`` are bad, and the labellers' votes.

    ``votes`` has a row for each pattern and a column for each labeller; ``counts`` says how many
    documents have the pattern. Abstaining is evidence as well, but for ``trusted`` labellers:
    people, who didn't see every document and are right in 99 of 100 cases. Where they voted,
    the silence of rules says nothing, as that of several would outvote a person. The second result
    gives, by class, labeller and vote, how often the labeller votes so. Labellers are taken to be
    right more often than not at first, and for good if just one of them votes. This belief weighs as
    much as ``BELIEF`` documents, so it also stands for labellers that hardly ever vote.
    """
    n_labellers = votes.shape[1]
    shares = np.full((2, n_labellers, 3), 0.1)
    shares[GOOD, :, GOOD], shares[BAD, :, BAD] = 0.3, 0.3
    shares[GOOD, :, BAD], shares[:, :, ABSTAIN] = 0.02, 0.6
    believed = shares.copy()
    people = np.array([[0.99, 0.01, 1.0], [0.01, 0.99, 1.0]])
    shares[:, trusted] = people[:, None]
    prior, labeller = np.array([0.8, 0.2]), np.arange(n_labellers)
    heard = ~(trusted[None, :] & (votes == ABSTAIN))
    asked = heard & (trusted[None, :] | (votes != ABSTAIN) | ~(heard & trusted[None, :]).any(1, keepdims=True))
    for _ in range(rounds):
        likelihood = np.log(prior)[None, :] + np.stack(
            [(np.log(shares[c][labeller[None, :], votes]) * asked).sum(1) for c in (GOOD, BAD)], 1)
        chance = np.exp(likelihood - likelihood.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        if (heard & (votes != ABSTAIN)).any(0).sum() < 2:
            break
        weight = chance * counts[:, None]
        before, prior = prior, (weight.sum(0) + 1) / (counts.sum() + 2)
        for c in (GOOD, BAD):
            for v in (GOOD, BAD, ABSTAIN):
                shares[c, :, v] = ((votes == v) * heard * weight[:, c:c + 1]).sum(0) + BELIEF * believed[c, :, v]
            shares[c] /= shares[c].sum(1, keepdims=True)
            shares[c][trusted] = people[c]
        if np.abs(prior - before).max() < 1e-9:
            break
    return chance[:, BAD], shares


def fit_scorer(text: np.ndarray, feature: np.ndarray, bad: np.ndarray, rounds: int = 120) -> np.ndarray:
    """Weights of a logistic regression on features that texts have or lack, the last one constant.

    ``bad`` may lie between 0 and 1. Words and marks take part only if good and bad texts differ in
    them by more than ``TELLING`` standard errors; others would only learn the training texts by
    heart. Fitted with Adam over all rows, so the result is the same each time.
    """
    n, size = len(bad), (1 << FEATURE_BITS) + 1
    seen, seen_bad, share = np.zeros(size), np.zeros(size), bad.mean()
    for at in range(0, len(feature), 1 << 20):  # slices keep the temporary arrays small
        some = feature[at:at + (1 << 20)]
        seen += np.bincount(some, minlength=size)
        seen_bad += np.bincount(some, bad[text[at:at + (1 << 20)]], minlength=size)
    error = np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    telling = np.abs(seen_bad - seen * share) > TELLING * error
    telling[:BINS] = True
    kept = telling[feature]
    text, feature = text[kept], feature[kept]
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for i in range(1, rounds + 1):
        margin = np.bincount(text, weights[feature], minlength=n) + weights[-1]
        error = (1 / (1 + np.exp(-margin.clip(-30, 30))) - bad) / n
        slope = np.append(np.bincount(feature, error[text], minlength=size - 1), error.sum())
        slope[:-1] += PENALTY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return weights


def with_lessons(text: np.ndarray, feature: np.ndarray, bad: np.ndarray,
                 chances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training texts, and some of the good ones again as if one labeller of abuse had found something.

    ``chances`` says, for each of ``ABUSE_RULES``, how likely a text is bad that only this labeller
    objects to. So the scorer heeds labellers that hardly any training text concerns.
    """
    texts, features, labels = [text], [feature], [bad]
    good = np.flatnonzero(bad < 0.1)
    for i, rule in enumerate(ABUSE_RULES):
        absent = 16 * list(SCALES).index(rule)
        chosen = good[i::LESSONS]
        number = np.full(len(bad), -1)
        number[chosen] = np.arange(len(chosen)) + sum(map(len, labels))
        rows = number[text] >= 0
        texts.append(number[text[rows]])
        features.append(np.where(feature[rows] == absent, absent + 1, feature[rows]))
        labels.append(np.maximum(bad[chosen], chances[i]))
    return np.concatenate(texts), np.concatenate(features), np.concatenate(labels)


def train_quality_scorer(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id",
                         text_col: str = "text", training_documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the scorer for the documents in ``docs``.

    ``labels`` (``id_col``, ``quality`` 0 or 1, ``toxic`` 0 or 1) may cover some of them. A document
    is bad if it is junk or abusive. Null labels say nothing, and of repeated
    labels the worst counts. Labelled documents make up the training sample, and others join it
    only where there are fewer than a tenth of ``training_documents``: rules miss what people see,
    such as abuse in other languages. Without documents the weights are zero.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            pattern = Batch.read(batch.column(1)).votes() @ (3 ** np.arange(len(RULES)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pattern.astype(np.int32))], ["id", "pattern"])

    votes = rows.mapInArrow(vote, f"id {kind}, pattern int")
    said = {"junk": F.lit(ABSTAIN), "abuse": F.lit(ABSTAIN)}
    if labels is not None:
        votes = votes.join(labels.groupBy(F.col(id_col).alias("id")).agg(
            F.max(1 - F.col("quality")).cast("int").alias("junk"), F.max("toxic").cast("int").alias("abuse")), "id", "left")
        said = {c: F.coalesce(c, F.lit(ABSTAIN)) for c in said}
    patterns = materialize(votes.select("id", "pattern", *(v.alias(c) for c, v in said.items())), "votes")
    counted = patterns.groupBy("pattern", "junk", "abuse").count().toPandas()  # at most 2 ** 8 * 3 ** 4 rows
    if counted.empty:
        return np.zeros((1 << FEATURE_BITS) + 1)
    rules = {r: counted["pattern"].to_numpy() // 3 ** i % 3 for i, r in enumerate(RULES)}
    good, count = np.ones(len(counted)), counted["count"].to_numpy(float)
    for kind, names in (("junk", JUNK_RULES), ("abuse", ABUSE_RULES)):
        table = np.stack([*(rules[r] for r in names), counted[kind].to_numpy()], 1)
        chance, shares = posterior_of_patterns(table, count, np.array([False] * len(names) + [True]))
        good *= 1 - chance
    # How likely a text is abusive if one rule objects and nothing is known of the others.
    odds = (chance @ count + 1) / ((1 - chance) @ count + 1) * (shares[BAD, :-1, BAD] / shares[GOOD, :-1, BAD])
    chances = odds / (1 + odds)
    posterior = docs.sparkSession.createDataFrame(counted[["pattern", "junk", "abuse"]].assign(bad=1 - good))

    seen = (counted["junk"] != ABSTAIN) | (counted["abuse"] != ABSTAIN)
    n_seen, n_unseen = (int(counted["count"][x].sum()) for x in (seen, ~seen))
    few = max(0, training_documents // 10 - n_seen)
    chance = F.when((F.col("junk") != ABSTAIN) | (F.col("abuse") != ABSTAIN),
                    min(1.0, training_documents / max(n_seen, 1))).otherwise(min(1.0, few / max(n_unseen, 1)))
    drawn = F.pmod(F.xxhash64(F.lit("train"), "id"), F.lit(1 << 30)) < chance * (1 << 30)
    sample = patterns.where(drawn).join(F.broadcast(posterior), ["pattern", "junk", "abuse"]).select("id", "bad")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            read = Batch.read(batch.column(0))
            ends = np.searchsorted(read.text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(read.feature)), batch.column(1)],
                ["features", "bad"])

    # At most about training_documents rows, sent to every task.
    chosen = rows.join(F.broadcast(sample), "id").select("text", "bad").mapInArrow(
        features, "features array<int>, bad double").toArrow()
    listed = chosen["features"].combine_chunks()
    lengths = listed.value_lengths().to_numpy()
    return fit_scorer(*with_lessons(np.repeat(np.arange(len(listed), dtype=np.int32), lengths), listed.flatten().to_numpy(),
                                    chosen["bad"].to_numpy(), chances))


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", limit: float = 0.5,
                  score_col: str = "quality_score", accepted_col: str = "accepted") -> DataFrame:
    """``docs`` with ``score_col``, the chance that a document is good, and ``accepted_col``.

    Documents score 0 if they have no words, as null and empty texts do. Those below ``limit``
    aren't accepted. All other columns and rows are kept as they are; input columns with these
    two names are replaced. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in (score_col, accepted_col)]
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            w, read = shared.value, Batch.read(batch.column(text_col))
            n = batch.num_rows
            margin = np.bincount(read.text, w[read.feature], minlength=n) + w[-1]
            good = np.where(read.statistics["words"] > 0, 1 / (1 + np.exp(margin)), 0.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(good), pa.array(good >= limit)],
                                             [*kept, score_col, accepted_col])

    return docs.mapInArrow(score, StructType([
        *(docs.schema[c] for c in kept), StructField(score_col, DoubleType()), StructField(accepted_col, BooleanType())]))
