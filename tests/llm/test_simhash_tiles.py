import random

import numpy as np
import pytest
import xxhash

from spokeline.llm.simhash_tiles import close_pairs, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string"


def by_definition(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def groups_by_definition(prints, max_bits):
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= max_bits and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


@pytest.mark.parametrize("text", ["", " \t", "one", "One two THREE", "a b c d e", "É é A-Z\x0bx y z",
                                  "a b c d " * 6000])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text.encode(), 4) == by_definition(text)


def test_groups_equal_all_pairs_comparison(spark):
    draw = random.Random(3)
    texts = [None, "", " \n ", "short text"]
    for _ in range(12):
        words = [draw.choice(["red", "bike", "hill", "road", "wheel", "chain", "rim"]) + str(draw.randrange(40))
                 for _ in range(150)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[draw.randrange(150)] = "changed"
    rows = [(i * 7 % 101, text, "taken") for i, text in enumerate(texts)]
    rows.append(rows[10])
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = groups_by_definition([(i, by_definition(t)) for i, t, _ in rows], 4)
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert 1 < len(set(expected.values())) < len(texts) - 3


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tiles_link_what_all_pairs_link():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 2**64, 3000, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, 3000, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, base ^ flips]))
    nodes, roots = close_pairs(prints, prints, 4)
    group = {int(p): int(p) for p in prints.view(np.int64)}
    group.update(zip(nodes.tolist(), roots.tolist()))
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    signed = prints.view(np.int64).tolist()
    assert all(group[signed[a]] == group[signed[b]] for a, b in near)
