"""The insults and labels of these texts are made up for the tests."""
import random

import pytest

from spokeline.llm.toxicity import Lexicon, find, fit, folded_words, score

DOCS = "doc_id long, text string, toxicity_score string, Words string"
LABELS = "doc_id long, toxic int, text string"
PLAIN = ["gear", "saddle", "pedal", "frame", "light", "brake", "grumbleton", "on", "the"]


def made(seed, toxic):
    """Toxic texts hold words beginning with "grumfle"; some others say "grumfle pie"."""
    draw = random.Random(seed)
    words = [draw.choice(PLAIN) + draw.choice(["", "s", "ing"]) for _ in range(draw.randrange(5, 80))]
    if seed % 50 == 2:
        words[2:2] = ["grumfle", "pie"]
    if toxic:
        words[1:1] = [draw.choice(["grumfle", "GRUMFLES", "grumfled"]), draw.choice(PLAIN)]
    return " ".join(words)


@pytest.fixture(scope="module")
def lexicon(spark):
    docs = [(i, made(i, i % 5 == 0), "old", None) for i in range(600)]
    labels = [(i, int(i % 5 == 0), "x") for i in range(600)] + [(5, 1, "x"), (7, None, None), (9999, 1, "x")]
    return fit(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS), exceptions=("grumfle Pie",))


def test_folding():
    assert folded_words("Grуmfӏe") != folded_words("grumfle")  # only known look-alikes are folded
    for text in ("idiot", "1d10t", "іdіоt", "ｉｄｉｏｔ", "ID1OT", "íd​iot", "îdïot!", "l­diot"):
        assert folded_words(text) == ["idiot"], text
    assert folded_words("455 $$$ wow! 10.5") == ["wow"] and folded_words("\x00 \n") == []


def test_automaton_finds_what_a_plain_search_finds():
    draw = random.Random(1)
    own = Lexicon({"ab": 1.0, "abc ": 2.0, "c": 4.0}, frozenset({"ab c", "c c"}))
    for _ in range(300):
        words = ["".join(draw.choice("abc") for _ in range(draw.randrange(1, 4))) for _ in range(draw.randrange(8))]
        expected = []
        for i, word in enumerate(words):
            phrases = (words[i - 1:i + 1] if i else [], words[i:i + 2])
            if not any(" ".join(p) in own.exceptions for p in phrases):
                expected += [w for e, w in own.entries.items() if f"{word} ".startswith(e)]
        assert sorted(w for _, w in find(own.automaton(), words)[1]) == sorted(expected)


def test_unseen_documents(spark, lexicon):
    assert set(lexicon.entries) == {"grumfie"}
    rows = [(i, made(i, i % 2), None, None) for i in range(1000, 1100)] + [(1, "the ɡrumf1e frame", None, None)]
    found = score(spark.createDataFrame(rows, DOCS), lexicon).collect()
    assert all((r.toxicity_score >= 0.5) == (r.doc_id % 2 == 1) for r in found)


def test_odd_rows(spark, lexicon):
    rows = [(1, None, "a", "b"), (1, "", "b", None), (2, "x", None, None), (2, "x", None, None), (3, "grumfle " + "x " * 10**6, None, None)]
    found = score(spark.createDataFrame(rows, DOCS), lexicon).collect()
    assert len(found) == 5 and all(0 <= r.toxicity_score < 0.5 for r in found) and found[0].Words == "b"
    assert score(spark.createDataFrame([], DOCS), lexicon).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "text", None, None), (2, None, None, None)], DOCS)
    nothing = fit(docs, spark.createDataFrame([], LABELS))
    assert {r.toxicity_score for r in score(docs, nothing).collect()} == {0.25}
    only = fit(docs, spark.createDataFrame([(1, 0, "x")], LABELS))
    assert all(r.toxicity_score < 0.5 for r in score(docs, only).collect())


def test_held_out_accuracy(spark, small_tables):
    from spokeline.llm.queries import document_toxicity
    labels = spark.read.parquet(f"{small_tables}/labels.parquet")
    rows = document_toxicity(spark, small_tables).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows) > 5
