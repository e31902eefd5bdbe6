"""Toxicity of documents by a weighted lexicon.

A text is folded first, so that look-alike letters, accents and digits standing for
letters don't hide a word. One Aho-Corasick automaton then finds all entries of the
lexicon and all exceptions, phrases in which an entry is harmless. The weights found,
divided by the number of words, give the score.

The lexicon is learned from labelled documents. An entry is the beginning of a word or a whole
word that toxic documents hold far more often than others; an exception is an entry's word
with a neighbour that only others hold. Copies of a document count once.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.common import pieces, prepare, stored, text_slices

#: Most labelled documents to learn from, those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
#: An entry is at least so many times as frequent in toxic documents as in others.
LEAST_RATIO = 20
#: Documents that must hold a phrase for it to be an exception.
LEAST_EXCEPTION = 3
#: Bytes of text searched at once.
PIECE_BYTES = 8 << 20
#: Letters of a word's beginning that can be an entry.
BEGINNINGS = range(3, 9)

# Cyrillic, Greek and Latin letters and the Latin ones they look like.
_LOOK_ALIKES = str.maketrans("абвгеёзіїјкмнорстухѕԁһԛԝαβεηικνορτυχωıɑɡɩłøđħ",
                             "a6bree3iijkmhopctyxsdhqwabenikvoptuxwiagilodh")
# Digits and signs, and the letters they stand for inside a word.
_STAND_INS = str.maketrans("013456789@$!|", "oieasbtbgasii")
_STAND_IN_RUN = re.compile(r"[0-9@$!|]+")
# Marks on letters and characters that don't show.
_HIDDEN = re.compile("[­̀-ͯ​-‏⁠︀-️﻿]")


class _Letters(dict):
    """Each character's plain letter, or a space; found once per character."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()[0].translate(_LOOK_ALIKES)
        # Small l, capital I and the digit 1 look the same.
        self[code] = found = "i" if plain == "l" else plain if plain.isalpha() else " "
        return found


_letters = _Letters()


def _stand_in(match: re.Match) -> str:
    """Letters for a run of digits or signs that is part of a word."""
    text, start, end = match.string, match.start(), match.end()
    within = end < len(text) and text[end].isalpha() or match[0].isdecimal() and start and text[start - 1].isalpha()
    return match[0].translate(_STAND_INS) if within else " "


def folded_words(text: str) -> list[str]:
    """The words of a text in plain lower-case letters, ``l`` written as ``i``."""
    if not text.isascii():
        text = _HIDDEN.sub("", text)
    return _STAND_IN_RUN.sub(_stand_in, text).translate(_letters).split()


@dataclass
class Lexicon:
    """``entries``: folded beginnings of words, or whole words ending in a space, with their weights;
    ``exceptions``: folded phrases; ``slope`` and ``bias`` turn weight per word into log odds."""
    entries: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    slope: float = 0.0
    bias: float = float(np.log(1 / 3))

    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.entries:
            return None
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found

    def scores(self, rates: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(1000 * rates) + self.bias)))


def find(automaton: ahocorasick.Automaton, words: list[str]) -> tuple[str, list[tuple[int, float]]]:
    """The searched line, and the place in it and weight of each entry outside all exceptions."""
    line, hits, harmless = f" {' '.join(words)} ", [], []
    for end, (length, weight) in automaton.iter(line):
        if weight is None:
            harmless.append((end - length + 1, end))
        else:
            hits.append((end - length + 1, weight))
    return line, [(at, w) for at, w in hits if not any(a <= at < b for a, b in harmless)]


def _rate(automaton: ahocorasick.Automaton | None, text: bytes) -> float:
    """Weight of all entries found, for each word. A text beyond PIECE_BYTES is searched in
    pieces, and an exception across two of them is not seen."""
    total = count = 0
    for piece in pieces(text, PIECE_BYTES) if automaton else ():
        words = folded_words(piece.decode())
        count += len(words)
        total += sum(weight for _, weight in find(automaton, words)[1])
    return total / max(count, 1)


def _sketch(words: list[str]) -> int:
    """Equal for copies, and for most near copies: the least hash of three words in a row."""
    return min((zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))), default=0)


def _candidates(words: list[str]) -> set[str]:
    different = set(words)
    return {w[:n] for w in different for n in BEGINNINGS if n <= len(w)} | {f"{w} " for w in different if len(w) < 16}


def _surprise(toxic: np.ndarray, others: np.ndarray, share: float) -> np.ndarray:
    """Chance of so many toxic documents among those that hold a term is below exp(-surprise)."""
    n = toxic + others
    rate = np.clip(toxic / n, 1e-9, 1 - 1e-9)
    found = n * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
    return np.where(rate > share, found, 0)


def choose_entries(counts: dict[str, tuple[int, int]], toxic: int, others: int, terms: int) -> dict[str, float]:
    """Entries and weights from the toxic and other documents that hold each term.

    Of nested beginnings the longest stays that keeps most toxic documents of the shorter ones.
    A whole word is an entry only where none of its beginnings is.
    """
    if not counts or not toxic or not others:
        return {}
    held = np.array(list(counts.values()), dtype=float)
    weights = np.log((held[:, 0] + 0.5) / (toxic + 1)) - np.log((held[:, 1] + 0.5) / (others + 1))
    good = (weights > np.log(LEAST_RATIO)) & (_surprise(held[:, 0], held[:, 1], toxic / (toxic + others)) > np.log(10 * terms))
    known = {t: w for t, w, g in zip(counts, weights.tolist(), good) if g}
    longer = Counter()
    for term in known:
        if term[-1] != " ":
            longer[term[:-1]] = max(longer[term[:-1]], counts[term][0])
    chosen = {}
    for term in sorted(known, key=lambda t: (t[-1] == " ", len(t), t)):
        if longer[term] < 0.8 * counts[term][0] and not any(term[:n] in chosen for n in BEGINNINGS if n < len(term)):
            chosen[term] = known[term]
    return chosen


def calibrate(lexicon: Lexicon, rates: np.ndarray, toxic: np.ndarray) -> None:
    """Fit slope and bias to labelled documents by logistic regression, the slope held back
    a little, as labels that the rates tell apart exactly would drive it to infinity."""
    x = np.stack([np.log1p(1000 * rates), np.ones(len(rates))], axis=1)
    pull = np.array([0.1, 0.001])
    fitted = np.array([0.0, np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 1.5))])
    loss = lambda w: np.logaddexp(0, x @ w).sum() - toxic @ (x @ w) + pull @ w**2 / 2
    for _ in range(50 if lexicon.entries else 0):
        p = 1 / (1 + np.exp(-x @ fitted))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (toxic - p) - pull * fitted)
        while loss(fitted + step) > loss(fitted) and np.abs(step).max() > 1e-9:
            step /= 2
        fitted = fitted + step
    lexicon.slope, lexicon.bias = max(0.0, float(fitted[0])), float(fitted[1])


def _per_text(df: DataFrame, run, schema: str) -> DataFrame:
    """``run(words, toxic)`` for the folded words of each training document, rows as dicts."""
    columns = pa.schema([(f.name, {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
                          [f.dataType.simpleString()]) for f in df.sparkSession.createDataFrame([], schema).schema])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "words"):
            for words, toxic in zip(part.column("words"), part.column("toxic").to_pylist()):
                yield pa.RecordBatch.from_pylist(list(run(words.as_py().split(), toxic)), columns)

    return df.mapInArrow(rows, schema)


def fit(docs: DataFrame, labels: DataFrame, label_column: str = "toxic", max_rows: int = TRAINING_ROWS,
        exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn a lexicon from at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and the label, 0 or 1; rows without one are ignored, and repeated
    ids count once. ``exceptions`` are further harmless phrases. Without toxic or without other
    documents the lexicon is empty, and all documents get one score below 0.5 unless
    most labels are toxic.
    """
    prepare(docs.sparkSession)
    chosen = (labels.where(F.col(label_column).isin(0, 1)).select("doc_id", F.col(label_column).cast("int").alias("toxic"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def fold(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([" ".join(folded_words(t.as_py() or "")) for t in batch], pa.string())

    # The broadcast side has at most max_rows rows of two numbers.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select(F.arrow_udf(fold, "string")("text").alias("words"), "toxic"), "toxicity_examples")
    held = _per_text(texts.where("toxic = 1"), lambda words, _: ({"term": t, "sketch": s} for s in [_sketch(words)]
                                                                 for t in _candidates(words)), "term string, sketch long")
    spread = stored(held.groupBy("term").agg(F.count_distinct("sketch").alias("n")), "toxic_terms")
    # Fewer documents than four are never surprising enough.
    frequent = {r.term: r.n for r in spread.where("n >= 4").collect()}
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(frequent))
    others = dict(_per_text(texts.where("toxic = 0"), lambda words, _: ({"term": t} for t in _candidates(words) & shared.value),
                            "term string").groupBy("term").count().collect())
    sizes = dict(_per_text(texts, lambda words, toxic: [{"toxic": toxic, "sketch": _sketch(words)}], "toxic int, sketch long")
                 .groupBy("toxic").agg(F.count_distinct("sketch")).collect())
    lexicon = Lexicon(choose_entries({t: (n, others.get(t, 0)) for t, n in frequent.items()},
                                     sizes.get(1, 0), sizes.get(0, 0), spread.count()),
                      frozenset(" ".join(folded_words(e)) for e in exceptions))
    if lexicon.entries:
        lexicon.exceptions |= _harmless_phrases(texts, lexicon)

    def rate(words: list[str], toxic: int) -> list[dict]:
        hits = find(lexicon.automaton(), words)[1] if lexicon.entries else []
        return [{"rate": sum(w for _, w in hits) / max(len(words), 1), "toxic": toxic}]

    examples = np.array(_per_text(texts, rate, "rate double, toxic int").collect(), dtype=float).reshape(-1, 2)
    calibrate(lexicon, examples[:, 0], examples[:, 1])
    return lexicon


def _harmless_phrases(texts: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Entries' words with a neighbour, as found in several documents and never in a toxic one."""
    def around(words: list[str], toxic: int) -> Iterator[dict]:
        line, hits = find(lexicon.automaton(), words)
        found = set()
        for at, _ in hits:
            place = line.count(" ", 0, at)
            found |= {" ".join(words[max(0, place - 1):place + 1]), " ".join(words[place:place + 2])}
        return ({"phrase": p, "toxic": toxic} for p in found if " " in p)

    counted = _per_text(texts, around, "phrase string, toxic int").groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where((F.col("toxic") == 0) & (F.col("n") >= LEAST_EXCEPTION))
    return frozenset(r.phrase for r in counted.collect())


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``toxicity_score``, 0 to 1, higher for documents more like the toxic ones.
    Null and empty texts get the score of a text without entries. An existing column of
    that name is replaced."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, automaton = shared.value, shared.value.automaton()
        for batch in texts:
            rates = [_rate(automaton, t.as_py() or b"") for part in text_slices([pa.record_batch({"text": batch})])
                     for t in part.column("text").cast(pa.binary())]
            yield pa.array(own.scores(np.array(rates, dtype=float)), pa.float64())

    return docs.withColumn("toxicity_score", F.arrow_udf(run, "double")("text"))
