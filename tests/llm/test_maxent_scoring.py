import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spokeline.llm import maxent_scoring as M

SCHEMA = "doc_id long, text string, score string"
WORDS = {True: ["gear", "chain", "wheel", "brake", "the", "of"], False: ["rad", "kette", "der", "und", "öl", "sattel"]}


def made(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS[seed % 2 == 0], k=words)) + f" rare{seed}"


@pytest.fixture(scope="module")
def texts():
    return [made(i) for i in range(120)] + [None, "", "The\x0bGEAR  of", "Öl öl", made(2), "x " * 9000]


@pytest.fixture(scope="module")
def fitted(spark, texts):
    return M.fit(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA))


def scored(spark, fitted, rows):
    return {r.doc_id: r for r in M.score(spark.createDataFrame(rows, SCHEMA), *fitted).collect()}


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("held_words", [M.HELD_WORDS, 5])
def test_base_score_follows_its_definition(spark, texts, monkeypatch, held_words):
    monkeypatch.setattr(M, "HELD_WORDS", held_words)
    monkeypatch.setattr(M, "SINGLE_WORDS", 4)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    counts = M.count_words(docs)
    found = scored(spark, (M.start_model(counts), counts),
                   [(0, texts[0], None), (1, None, None), (2, "unseen the WORD", None), (3, texts[-1], None)])
    times = Counter(t for text in texts for t in tokens(text))
    total = sum(times.values())
    for i, text in enumerate([texts[0], None, "unseen the WORD", texts[-1]]):
        own = tokens(text)
        expected = sum(math.log10((times[t] + 0.5) / (total + 0.5 * (len(times) + 1))) for t in own)
        assert found[i].base_score == pytest.approx(expected)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(times[t] > 0 for t in own))


def test_model_beats_frequencies_on_unseen_texts(spark, fitted):
    found = scored(spark, fitted, [(i, made(i), None) for i in range(1000, 1030)])
    assert all(r.score > r.base_score for r in found.values())


def test_probabilities_of_classes_sum_to_one(fitted, texts):
    model = fitted[0]
    contexts = M._Contexts(model, M.Tokens.of(pa.array(texts)))
    sums = np.concatenate([contexts.probabilities(a, b).sum(axis=1) for a, b in contexts.steps()])
    assert np.allclose(sums, 1, atol=1e-4)
    assert sum(10.0 ** model.class_mass) == pytest.approx(
        model.train_tokens + 0.5 * (model.distinct_tokens + M.CLASSES - M.SINGLE_WORDS), rel=1e-6)


def test_score_does_not_depend_on_neighbouring_rows(fitted, texts):
    together = M.Tokens.of(pa.array(texts))
    sums = M.row_sums(M._Contexts(fitted[0], together).log_probabilities(), together.rows)
    for i in (0, 3, 120, 121, 123, 125):
        alone = M._Contexts(fitted[0], M.Tokens.of(pa.array([texts[i]], pa.string())))
        assert sums[i] == pytest.approx(alone.log_probabilities().sum(), abs=1e-3, rel=1e-4)


def test_empty_tables(spark, fitted):
    empty = spark.createDataFrame([], SCHEMA)
    assert M.score(empty, *fitted).count() == 0
    found = scored(spark, M.fit(empty), [(1, "word", None), (2, None, None)])
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in found.values())


def test_score_follows_its_definition(spark, fitted, texts):
    """Token by token: weights of the classes up to eight words before, of the word before
    and of the two words before, then a softmax and the word's share of its class."""
    model, counts = fitted
    times = {np.uint64(r.word & (1 << 64) - 1): r.n for r in counts.collect()}
    chosen = [texts[0], None, "unseen the GEAR", texts[121], made(5, 20), " x"]
    found = scored(spark, fitted, [(i, t, None) for i, t in enumerate(chosen)])
    together = M.Tokens.of(pa.array(chosen))
    contexts = M._Contexts(model, together)
    for i in range(len(chosen)):
        total = 0.0
        for at in range(together.rows[i], together.rows[i + 1]):
            weights = model.bias.astype(float) + sum(model.gram[g[at]] for g in contexts.grams)
            for before in range(max(together.rows[i], at - 8), at):
                weights = weights + model.skip[contexts.classes[before]]
            own = contexts.classes[at]
            total += math.log10(math.exp(weights[own]) / np.exp(weights).sum())
            total += math.log10(times.get(together.words[at], 0) + 0.5) - model.class_mass[own]
        assert found[i].score == pytest.approx(total, rel=1e-4, abs=1e-3)
