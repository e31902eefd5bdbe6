"""Languages of a document as a mixture, inferred from n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.common import (beside_own_row, byte_windows, prepare, row_sums, text_slices, utf8_view,
                                  word_spans)

UNDETERMINED = "und"
BUCKETS = 1 << 16
SMOOTHING = 0.5
EM_STEPS = 8

#: Letters that count as explained, and as many as not, before any is read: a few
#: unusual words say little about a text.
PRIOR_LETTERS = 10

FOUND = "struct<languages:map<string,double>, lang_pred:string, lang_score:double, lang_explained:double>"

# Letters in lower case; everything else below 128 separates words.
_FOLD = np.full(256, 0x20, dtype=np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes with ASCII and Latin-1 capitals folded and ASCII non-letters blanked."""
    folded = _FOLD[data]
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    folded[1:][capital] += 0x20
    return folded


def _buckets(letters: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashed trigram at each letter, and ``BUCKETS``, which says nothing, at each blank."""
    grams = (byte_windows(letters, rows, 3) * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int32)
    grams[letters == 0x20] = BUCKETS
    return grams


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "ignore")))


@dataclass
class LanguageModel:
    """``languages`` in order, and for each hashed trigram its log-probability in
    each (a last row of zeros stands for positions without a trigram)."""
    languages: list[str]
    log_likelihood: np.ndarray

    def infer(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportion of each language in each text, by expectation maximisation, and
        the share of each text's letters in words that a language explains: one that
        makes the word's trigrams likelier than if all trigrams were equally frequent.

        Each word is drawn from one language of the document. The number of
        languages is the one with the highest likelihood after a penalty of half
        the logarithm of the word count for each further language.
        """
        languages = len(self.languages)
        letters = _letters(data)
        starts, ends, words = word_spans(letters, rows)
        if not len(starts):
            return np.full((len(rows) - 1, languages), 1 / languages), np.full(len(rows) - 1, 0.5)
        # A trigram counts for the word it starts in.
        grams = np.add.reduceat(self.log_likelihood[_buckets(letters, rows)], starts, axis=0)
        highest = grams.max(axis=1)
        sizes = ends - starts
        known = row_sums(sizes * (highest > -np.log(BUCKETS) * sizes), words)
        explained = (known + PRIOR_LETTERS) / (row_sums(sizes, words) + 2 * PRIOR_LETTERS)
        likely = np.exp(grams - highest[:, None])
        counts = np.diff(words)
        owner = np.repeat(np.arange(len(counts)), counts)
        share = np.full((len(counts), languages), 1 / languages)
        for _ in range(EM_STEPS):
            share = self._step(likely, owner, words, counts, share)
        order = np.argsort(-share, axis=1, kind="stable")
        best = np.full(len(counts), -np.inf)
        chosen = share
        for size in range(1, languages + 1):
            part = np.zeros_like(share)
            np.put_along_axis(part, order[:, :size], np.take_along_axis(share, order[:, :size], 1), 1)
            part += 1e-9
            part /= part.sum(axis=1, keepdims=True)
            fit = row_sums(np.log((likely * part[owner]).sum(axis=1)), words)
            fit -= (size - 1) * 0.5 * np.log(np.maximum(counts, 2))
            better = fit > best
            best = np.where(better, fit, best)
            chosen = np.where(better[:, None], part, chosen)
        chosen[counts == 0] = 1 / languages
        return chosen, explained

    @staticmethod
    def _step(likely, owner, words, counts, share):
        # A trace of a word per language keeps every proportion above zero.
        blame = likely * share[owner]
        blame /= blame.sum(axis=1, keepdims=True)
        return ((row_sums(blame, words) + 0.01)
                / (np.maximum(counts, 0) + 0.01 * share.shape[1])[:, None])


def fit(docs: DataFrame, language_column: str = "lang") -> LanguageModel:
    """Learn from the whole text of every row whose language is not null.

    Each task sends one count for each trigram bucket and language it met, so
    what reaches the driver is bounded by the number of languages.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            data, rows = utf8_view(part.column("text"))
            letters = _letters(data)
            found = _buckets(letters, rows)
            names = part.column("lang").to_pylist()
            for name in set(names):
                own = np.repeat(np.array([n == name for n in names]), np.diff(rows))
                counts[name] = (counts.get(name, 0)
                                + np.bincount(found[own], minlength=BUCKETS + 1)[:BUCKETS])
        for name, table in counts.items():
            met = np.flatnonzero(table)
            yield pa.record_batch({"lang": pa.array([name] * len(met), pa.string()),
                                   "bucket": met, "n": table[met]})

    labelled = docs.select("text", F.col(language_column).alias("lang")).where("lang is not null")
    found = (labelled.mapInArrow(run, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(found.column("lang").to_pylist()))
    counts = np.zeros((BUCKETS, len(languages)))
    at = np.searchsorted(languages, found.column("lang").to_pylist()) if languages else []
    counts[np.asarray(found.column("bucket")), at] = np.asarray(found.column("n"))
    counts += SMOOTHING
    likelihood = np.zeros((BUCKETS + 1, len(languages)), dtype=np.float32)
    likelihood[:BUCKETS] = np.log(counts / counts.sum(axis=0))
    return LanguageModel(languages, likelihood)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``languages``, a map of the document's languages to their
    proportions (only those selected), ``lang_pred``, the largest, ``lang_score``, its
    proportion, and ``lang_explained``, the share of the text that any language explains,
    near a half for very short texts.

    A null text, or one without any letter, has an empty map, language ``und`` and
    scores 0, as has every text when no language was learned. Existing columns with
    these names are replaced.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_likelihood))
    kind = pa.struct({"languages": pa.map_(pa.string(), pa.float64()), "lang_pred": pa.string(),
                      "lang_score": pa.float64(), "lang_explained": pa.float64()})

    def rows_of(own: LanguageModel, texts: pa.Array) -> list[dict]:
        data, rows = utf8_view(texts)
        ascii_letters = row_sums((_FOLD[data] != 0x20) & (data < 128), rows) > 0
        found = []
        shares, explained = own.infer(data, rows) if own.languages else ([None] * len(texts), None)
        for i, share in enumerate(shares):
            if share is None or not (ascii_letters[i] or _has_letter(data[rows[i]:rows[i + 1]].tobytes())):
                found.append({"languages": [], "lang_pred": UNDETERMINED, "lang_score": 0.0,
                              "lang_explained": 0.0})
                continue
            top = int(share.argmax())
            found.append({"languages": [(own.languages[k], float(share[k]))
                                        for k in np.flatnonzero(share > 1e-6)],
                          "lang_pred": own.languages[top], "lang_score": float(share[top]),
                          "lang_explained": float(explained[i])})
        return found

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = LanguageModel(*shared.value)
        for batch in texts:
            parts = text_slices([pa.record_batch({"text": batch})])
            yield pa.array([row for part in parts for row in rows_of(own, part.column("text"))], kind)

    added = ("languages", "lang_pred", "lang_score", "lang_explained")
    return beside_own_row(docs, {"text": "text"}, added, lambda rows: rows.select(
        "own_row", F.arrow_udf(run, FOUND)("text").alias("found")).select("own_row", "found.*"))
