import random
from itertools import permutations

import pytest

from spokeline.llm import filter_audit
from spokeline.llm.filter_audit import audit, count_words

DOCS = "doc_id long, text string, lang string, documents string, Failed int"
LABELS = "doc_id long, quality int, toxic int"


def plain_audit(docs, labels):
    """The definition, order by order and document by document."""
    texts = [(i, t or "", p or "") for i, t, p in docs]

    def fails(i, text):
        words = text.encode().split()
        return {f for f, yes in (
            ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
            ("C", 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text)), ("D", set(text) & set("#$%&*|")),
            ("E", i is not None and any(j is not None and j < i and text == t for j, t, _ in texts))) if yes}

    quality, toxic = ({i: row[k] for i, *row in labels} for k in (0, 1))
    judged = [(i, p, fails(i, t)) for i, t, p in texts]
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    found = {}
    for part in {p for _, p, _ in judged}:
        whole = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in judged if d[1] == part]
            everyone = left
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[2]]
                left = [d for d in left if f not in d[2]]
                whole[f] += len(gone)
                found[part, order, step] = dict(zip(names, (
                    len(left), len(gone), sum(f in d[2] for d in everyone) - len(gone), sum(d[2] == {f} for d in everyone),
                    sum(quality.get(d[0]) == 1 for d in gone), sum(toxic.get(d[0]) == 1 for d in gone))))
        for (p, order, step), row in found.items():
            if p == part:
                row["shapley"] = whole[order[step - 1]]
    return found


def made_documents():
    """Texts made up so that they fail any combination of filters."""
    draw = random.Random(3)
    docs = [(None, "no id", "en"), (None, "no id", "en"), (7, None, None), (8, "", None), (9, " É Ab c", "fr")]
    for i in range(10, 90):
        words = [f"w{draw.randrange(400 if i % 3 else 60)}" for _ in range(draw.choice((20, 99, 100, 150)))]
        text = draw.choice((" ", "\n", "\x0b")).join(words)
        docs.append((i, text.upper() if i % 5 == 0 else text + " 5%" if i % 7 == 0 else text, draw.choice(("en", "fr"))))
    docs += [(draw.randrange(200), draw.choice(docs)[1], "en") for _ in range(60)]
    return docs + docs[-3:]


@pytest.mark.parametrize("limits", [{}, {"COPIES_PER_TASK": 2, "BROADCAST_HASHES": 0}])
def test_equals_the_definition(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(filter_audit, name, value)
    docs, labels = made_documents(), [(i, i % 2, None if i % 3 else 1) for i in range(0, 100, 2)]
    found = audit(spark.createDataFrame([(*d, "own", 3) for d in docs], DOCS), spark.createDataFrame(labels, LABELS))
    rows = {(r.part, r.filter_order, r.step): r.asDict() for r in found.collect()}
    expected = plain_audit(docs, labels)
    assert rows.keys() == expected.keys() and len(rows) == 3 * 600
    for key, row in expected.items():
        assert {k: rows[key][k] for k in row} == row, key


def test_no_documents(spark):
    assert audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


@pytest.mark.parametrize("piece", [1, 7, 1000])
def test_long_texts_are_counted_in_pieces(piece):
    text = b"  one two\none\x0bthree-and-a-half \t two" * 9
    assert count_words(text, piece) == (len(text.split()), len(set(text.split())))
