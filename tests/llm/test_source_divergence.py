import random
import re
from collections import Counter

import numpy as np
import pytest

from spokeline.llm.source_divergence import audit, shares, term_frequencies

DOCS = "text string, lang string, source string, rank int, Terms string"


def plain_audit(docs, least=10, best=10):
    """The definition over all terms, sources and pairs, with Python's own integers."""
    found = set()
    docs = [tuple(x or "" for x in d) for d in docs]
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for t, _, _ in docs]
    for lang in {d[1] for d in docs}:
        own = [(w, d[2]) for w, d in zip(words, docs) if d[1] == lang]
        spread = Counter(t for w, _ in own for t in set(w))
        kept = [t for t, n in spread.items() if n >= least]
        count = {s: Counter(t for w, x in own if x == s for t in w if spread[t] >= least) for s in {s for _, s in own}}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in count.items()}, share(sum(count.values(), Counter()))
        differ = lambda a, b: (a - b) ** 2 // (a + b)
        for s in count:
            parts = {"pair": [(sum(differ(p[s][t], p[o][t]) for t in kept), o) for o in count if o != s],
                     "term": [(differ(p[s][t], q[t]), t) for t in kept if count[s][t] and p[s][t] > q[t]]}
            for part, values in parts.items():
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))
                found |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)
                          if part == "pair" or rank <= best}
    return found


def made_documents():
    """Texts made up of few words, so that sources share some of them."""
    draw = random.Random(5)
    vocabulary = [draw.choice(("Ab", "c", "é", "Éa", " ", "Ü", "zz")) * draw.randrange(1, 5) for _ in range(60)]
    docs = [(draw.choice((" ", "-", "\n1")).join(draw.choice(vocabulary[i % 4 * 10:]) for _ in range(draw.randrange(30))),
             draw.choice(("en", "fr", None)), f"s{int(draw.expovariate(0.5))}") for i in range(300)]
    return docs + docs[:5] + [(None, None, None), ("", "de", "only"), ("seldom", "pt", "a"), (None, "pt", "b"), ("x", "pt", None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*d, 1, "own") for d in made_documents()], DOCS).repartition(5)


def test_equals_the_definition(documents):
    rows = audit(documents).select("lang", "source", "part", "item", "value", "rank").collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows) and found == plain_audit(made_documents())


def test_small_blocks_give_the_same_frequencies(documents):
    plain = lambda df: {(r.lang, r.term): dict(zip(r.sources, r.counts)) for r in df.collect()}
    whole = plain(term_frequencies(documents))
    assert plain(term_frequencies(documents, block_counts=3)) == whole and len(whole) > 50


def test_no_documents(spark):
    assert audit(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, total = [2, 7, 8 * 10**14, 9 * 10**15 - 1, 9 * 10**15], 9 * 10**15
    assert shares(np.array(counts), np.int64(total)).tolist() == [1 + 10**9 * c // total for c in counts]
