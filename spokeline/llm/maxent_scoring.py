"""Log-probabilities of texts under a hashed maximum-entropy model.

A word's probability is that of its class after the words before it, times the word's
share of its class. The class comes from a softmax over hashed n-gram features and skip
features; the share from counts of the whole training corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.common import prepare, row_sums, span_hashes, stored, text_slices, utf8_view, word_spans

#: Classes of the softmax. The most frequent words are one each, the other words are
#: put together by their first two bytes.
CLASSES = 96
SINGLE_WORDS = 48
#: Rows of hashed weights for the word before, and for the two words before.
GRAM_ROWS = 2048
#: Words before that add a weight wherever they stand.
SKIP_WORDS = 8
#: Words whose counts every task holds. Those of all others are joined in Spark.
HELD_WORDS = 1 << 18
#: Parts of the training texts after each of which the tasks' weights are averaged.
ROUNDS = 4
STEP_TOKENS = 4096
RATE = 0.1
#: Task results summed at once.
SUMMED = 64

END = np.uint64(0x5EED)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Tokens:
    """Tokens of several texts: a 64-bit hash and the first two bytes of each word, an
    end token after each text, and the place of each text's first token."""
    words: np.ndarray
    heads: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        data, rows = utf8_view(texts)
        data = _LOWER[data]
        starts, ends, before = word_spans(data, rows)
        own = np.arange(len(before))
        places = np.arange(len(starts)) + np.repeat(own[:-1], np.diff(before))
        words = np.full(len(starts) + len(rows) - 1, END)
        heads = np.zeros(len(words), dtype=np.int64)
        words[places] = span_hashes(data, starts, ends)
        second = np.append(data, 0)[starts + 1].astype(np.int64)
        heads[places] = data[starts] + (second * (ends - starts > 1) << 8)
        return cls(words, heads, before + own)


@dataclass
class Model:
    """``single``: sorted hashes of the words that are a class, and ``single_class``;
    ``head_class``: the class of other words by their first two bytes. ``gram``, ``skip``
    and ``bias`` are weights; ``class_mass`` the log10 of all smoothed counts of a class.
    ``held`` and ``held_counts``: sorted hashes and counts of frequent words."""
    single: np.ndarray
    single_class: np.ndarray
    head_class: np.ndarray
    class_mass: np.ndarray
    gram: np.ndarray
    skip: np.ndarray
    bias: np.ndarray
    held: np.ndarray
    held_counts: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def classes(self, tokens: Tokens) -> np.ndarray:
        found = self.head_class[tokens.heads]
        at = np.minimum(np.searchsorted(self.single, tokens.words), max(0, len(self.single) - 1))
        if len(self.single):
            known = self.single[at] == tokens.words
            found[known] = self.single_class[at[known]]
        return found

    def counts(self, words: np.ndarray) -> np.ndarray:
        """Training counts of frequent words, 0 for all others."""
        if not len(self.held):
            return np.zeros(len(words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.held, words), len(self.held) - 1)
        return np.where(self.held[at] == words, self.held_counts[at], 0)


def _windows(values: np.ndarray) -> np.ndarray:
    """Sums of every ``SKIP_WORDS`` rows in a row, a power of two."""
    width = 1
    while width < SKIP_WORDS:
        values = values[width:] + values[:-width]
        width *= 2
    return values


class _Contexts:
    """Features of every token of some texts, and the probabilities they give."""

    def __init__(self, model: Model, tokens: Tokens) -> None:
        self.model, self.classes = model, model.classes(tokens)
        place = np.arange(len(tokens.words))
        first = np.repeat(tokens.rows[:-1], np.diff(tokens.rows))
        # The same tokens with room before each text, so that no window reaches into another one.
        self.spaced = place + SKIP_WORDS * np.repeat(np.arange(1, len(tokens.rows)), np.diff(tokens.rows))
        self.spaced_classes = np.full(len(place) + SKIP_WORDS * len(tokens.rows), CLASSES)
        self.spaced_classes[self.spaced] = self.classes
        one, two = (np.zeros(len(place), dtype=np.uint64) for _ in range(2))
        one[1:], two[2:] = tokens.words[:-1], tokens.words[:-2]
        one[place < first + 1] = 0
        two[place < first + 2] = 0
        shift = np.uint64(64 - GRAM_ROWS.bit_length() + 1)
        multiplier = np.uint64(0x9E3779B97F4A7C15)
        self.grams = ((one * multiplier >> shift).astype(np.int64),
                      ((one * multiplier ^ two) * multiplier >> shift).astype(np.int64) + GRAM_ROWS)

    def steps(self) -> Iterator[tuple[int, int]]:
        """Ranges of at most ``STEP_TOKENS`` tokens."""
        for low in range(0, len(self.classes), STEP_TOKENS):
            yield low, min(low + STEP_TOKENS, len(self.classes))

    def probabilities(self, low: int, high: int) -> np.ndarray:
        """Probability of each class at the tokens from ``low`` to ``high``."""
        model, spaced = self.model, self.spaced[low:high] - SKIP_WORDS
        weights = np.append(model.skip, np.zeros((1, CLASSES), np.float32), axis=0)
        felt = _windows(weights.take(self.spaced_classes[spaced[0]:spaced[-1] + SKIP_WORDS], axis=0))
        found = felt.take(spaced - spaced[0], axis=0)
        found += model.bias
        for grams in self.grams:
            found += model.gram.take(grams[low:high], axis=0)
        np.clip(found, -80, 80, out=found)
        np.exp(found, out=found)
        found /= found @ np.ones((CLASSES, 1), np.float32)
        return found

    def skipped(self, low: int, high: int, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes of the tokens that these tokens look back at, and the errors each had a part in."""
        start = max(0, low - SKIP_WORDS)
        spaced = self.spaced[start:high] - self.spaced[start]
        ahead = np.zeros((spaced[-1] + SKIP_WORDS + 1, CLASSES), np.float32)
        ahead[spaced[low - start:]] = errors
        return self.classes[start:high], _windows(ahead).take(spaced + 1, axis=0)

    def log_probabilities(self) -> np.ndarray:
        """Log10 probability of each token's class."""
        return np.concatenate([np.log10(np.maximum(1e-30, self.probabilities(a, b)[
            np.arange(b - a), self.classes[a:b]])) for a, b in self.steps()] or [np.zeros(0)])


def _row_totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys.astype(np.uint16), kind="stable")  # there are fewer rows of weights
    keys = keys.take(order)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(values.take(order, axis=0), starts, axis=0)


class _Trainer:
    """Gradient steps, each weight's size falling with the root of its squared gradients."""

    def __init__(self, model: Model) -> None:
        self.model, self.tokens = model, 0
        self.past = {name: np.full_like(getattr(model, name), 1.0) for name in ("gram", "skip", "bias")}

    def _move(self, name: str, rows: np.ndarray | slice, gradient: np.ndarray) -> None:
        past = self.past[name][rows] + gradient * gradient
        self.past[name][rows] = past
        getattr(self.model, name)[rows] -= RATE * gradient / np.sqrt(past)

    def learn(self, tokens: Tokens) -> None:
        contexts = _Contexts(self.model, tokens)
        self.tokens += len(tokens.words)
        for low, high in contexts.steps():
            errors = contexts.probabilities(low, high)
            errors[np.arange(high - low), contexts.classes[low:high]] -= 1
            self._move("bias", slice(None), np.ones(high - low, np.float32) @ errors)
            for grams in contexts.grams:
                self._move("gram", *_row_totals(grams[low:high], errors))
            self._move("skip", *_row_totals(*contexts.skipped(low, high, errors)))


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Stored table of every token's hash, ``word``, its first two bytes, ``head``, and
    its count ``n`` in the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in text_slices(batches):
            tokens = Tokens.of(part.column("text"))
            words, first, times = np.unique(tokens.words, return_index=True, return_counts=True)
            held.append((words, tokens.heads[first], times))
            size += len(words)
            if size > 1 << 20:
                held = [_merged(held)]
                size = 0
        if held:
            words, heads, times = _merged(held)
            for a in range(0, len(words), 1 << 16):
                yield pa.record_batch({"word": words[a:a + (1 << 16)].view(np.int64),
                                       "head": heads[a:a + (1 << 16)], "n": times[a:a + (1 << 16)]})

    return stored(docs.select(F.col(text_column).alias("text")).mapInArrow(run, "word long, head long, n long")
                  .groupBy("word").agg(F.min("head").alias("head"), F.sum("n").alias("n")), "word_counts")


def _merged(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, heads, times = (np.concatenate(part) for part in zip(*held))
    found, first, at = np.unique(words, return_index=True, return_inverse=True)
    return found, heads[first], np.bincount(at, weights=times).astype(np.int64)


def start_model(counts: DataFrame) -> Model:
    """Classes and counts from the word counts; all weights but the classes' own are zero.

    The driver receives the ``HELD_WORDS`` most frequent words and one row for each pair
    of first bytes, however large the corpus.
    """
    held = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).select("word", "n").toArrow()
    words, times = np.asarray(held.column("word")).view(np.uint64), np.asarray(held.column("n"))
    single = words[np.lexsort((words, -times))[:SINGLE_WORDS]]
    others = counts.where(~F.col("word").isin(single.view(np.int64).tolist()))
    heads = others.groupBy("head").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    head_class = np.full(1 << 16, CLASSES - 1)
    heads.sort(key=lambda r: (-r.n, r.head))
    for place, row in enumerate(heads[:CLASSES - SINGLE_WORDS - 1]):
        head_class[row.head] = SINGLE_WORDS + place
    # Every class of several words also has room for one word that was never seen.
    mass = np.append(np.zeros(SINGLE_WORDS), np.full(CLASSES - SINGLE_WORDS, 0.5))
    for row in heads:
        mass[head_class[row.head]] += row.n + 0.5 * row.words
    own = dict(zip(words.tolist(), times.tolist()))
    mass[:len(single)] = [own[w] + 0.5 for w in single.tolist()]
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    order, by_word = np.argsort(single), np.argsort(words)
    bias = np.where(mass > 0, np.log(np.maximum(mass, 1e-9) / mass.sum()), -30).astype(np.float32)
    return Model(single[order], order, head_class, np.log10(np.maximum(mass, 1e-9)),
                 np.zeros((2 * GRAM_ROWS, CLASSES), np.float32), np.zeros((CLASSES, CLASSES), np.float32), bias,
                 words[by_word], times[by_word], int(totals[0]), int(totals[1]))


def train(docs: DataFrame, model: Model, text_column: str = "text") -> Model:
    """One pass of gradient updates over all texts, in ``ROUNDS`` parts.

    In each part every task updates its own copy of the weights. The mean of the copies,
    each counted by its tokens, starts the next part. Copies are summed in steps of
    ``SUMMED``, so no task or driver holds more than that many.
    """
    names = ("gram", "skip", "bias")
    session, text = docs.sparkSession, F.col(text_column)
    for part in range(ROUNDS):
        sent = session.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own = sent.value
            trainer = _Trainer(Model(**{**vars(own), **{n: getattr(own, n).copy() for n in names}}))
            for slice_ in text_slices(batches):
                trainer.learn(Tokens.of(slice_.column("text")))
            if trainer.tokens:
                table = np.concatenate([getattr(trainer.model, n).ravel() for n in names])
                yield pa.record_batch({"task": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                       "tokens": pa.array([trainer.tokens], pa.int64()),
                                       "weights": pa.array([(table * np.float32(trainer.tokens)).tobytes()], pa.binary())})

        chosen = docs.where(F.pmod(F.xxhash64(text), F.lit(ROUNDS)) == part).select(text.alias("text"))
        copies = stored(chosen.mapInArrow(run, "task long, tokens long, weights binary"), "weights")
        while copies.count() > 1:
            copies = stored(copies.withColumn("task", F.floor(F.col("task") / SUMMED)).groupBy("task")
                            .applyInArrow(_sum_copies, "task long, tokens long, weights binary"), "weights")
        if found := copies.first():
            table = np.frombuffer(found.weights, np.float32) / np.float32(found.tokens)
            sizes = np.cumsum([getattr(model, n).size for n in names])[:-1]
            parts = [p.reshape(getattr(model, n).shape) for n, p in zip(names, np.split(table, sizes))]
            model = Model(**{**vars(model), **dict(zip(names, parts))})
        sent.unpersist()
    return model


def _sum_copies(copies: pa.Table) -> pa.Table:
    total = 0
    for weights in copies.column("weights"):
        total = total + np.frombuffer(weights.as_buffer(), np.float32)
    tokens = sum(copies.column("tokens").to_pylist())
    return pa.table({"task": copies.column("task")[:1], "tokens": pa.array([tokens], pa.int64()),
                     "weights": pa.array([total.tobytes()], pa.binary())})


def score(docs: DataFrame, model: Model, counts: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``n_known``, the tokens that training
    saw, ``base_score`` and ``score``, log10 probabilities of the whole text.

    The base is the smoothed frequency of each token by itself. A null or empty text is
    one end token. Existing columns with these names are replaced.
    """
    added = ("n_tokens", "n_known", "base_score", "score")
    kept = [c for c in docs.columns if c != text_column and c.lower() not in added]
    sent = docs.sparkSession.sparkContext.broadcast(model)
    unseen = float(np.log10(0.5))

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, place = sent.value, TaskContext.get().partitionId() << 33
        for batch in texts:
            parts = []
            for part in text_slices([pa.record_batch({"text": batch})]):
                tokens = Tokens.of(part.column("text"))
                times = own.counts(tokens.words)
                contexts = _Contexts(own, tokens)
                inside = contexts.log_probabilities() - own.class_mass[contexts.classes]
                rare = np.flatnonzero(times == 0)
                rows = np.append(0, np.searchsorted(rare, tokens.rows[1:]))
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(place + np.arange(part.num_rows)), pa.array(np.diff(tokens.rows)),
                     pa.array(row_sums(times > 0, tokens.rows).astype(np.int64)),
                     pa.array(row_sums(np.log10(times + 0.5), tokens.rows)), pa.array(row_sums(inside, tokens.rows)),
                     pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(tokens.words[rare].view(np.int64)))],
                    ["row", "n_tokens", "n_known", "frequency", "inside", "rare"]))
                place += part.num_rows
            yield pa.concat_arrays(parts)

    kind = "struct<row:long, n_tokens:long, n_known:long, frequency:double, inside:double, rare:array<long>>"
    scored = stored(docs.select(F.struct(*kept).alias("own"), F.arrow_udf(run, kind)(text_column).alias("found"))
                    .select("own", "found.*"), "scored")
    # What rare words add once their counts are known; those never seen add nothing.
    more = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 0.5) - unseen).alias("more")))
    total = F.log10(F.lit(model.train_tokens + 0.5 * (model.distinct_tokens + 1)))
    frequency = F.col("frequency") + F.coalesce("more", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "own.*", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (frequency - F.col("n_tokens") * total).alias("base_score"), (frequency + F.col("inside")).alias("score"))


def fit(docs: DataFrame, text_column: str = "text") -> tuple[Model, DataFrame]:
    """The trained model and the word counts that scoring needs."""
    prepare(docs.sparkSession)
    counts = count_words(docs, text_column)
    return train(docs, start_model(counts), text_column), counts
