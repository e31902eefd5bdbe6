"""Every operator on rows that repeat, lack an id, or carry columns named like its own."""

import os

import pytest

from spokeline.llm import (byte_bpe, exact_fit_packing, grid_join, language_mixture, maxent_scoring, norm_buckets,
                           record_chunks, subword_quality, toxicity, url_filter)

TEXTS = [(1, "the gear and the wheel", "en", 0), (1, "the gear and the wheel", "en", 0), (None, None, None, None), (3, "", "fr", 1)]


def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def scored_by_maxent(docs):
    return maxent_scoring.score(docs, *maxent_scoring.fit(docs))


OPERATORS = {
    "judge": (lambda d: url_filter.judge(d, [url_filter.Rule(url_filter.ALLOW, "com", "/")], "text"),
              ("host", "path", "rule", "verdict", "difference"), ("judged_url", "fitting", "row", "url", "action")),
    "identify": (lambda d: language_mixture.identify(d, language_mixture.fit(d)),
                 ("languages", "lang_pred", "lang_score", "lang_explained"), ("lang_found", "found")),
    "encode": (lambda d: byte_bpe.encode(d, ranks()), ("token_ids", "token_offsets"), ("encoded", "own_row")),
    "pack": (lambda d: exact_fit_packing.pack(d.selectExpr("*", "5L AS length")), ("sequence_id", "offset"),
             ("before", "slot", "pack_task", "pack_rank", "own_row", "n")),
    "score": (scored_by_maxent, ("n_tokens", "n_known", "base_score", "score"), ("own", "found", "word", "more", "known", "row")),
    "quality": (lambda d: subword_quality.score(d, subword_quality.train([])), ("quality_score",), ("wanted", "buckets")),
    "toxicity": (lambda d: toxicity.score(d, toxicity.Lexicon()), ("toxicity_score",), ("words", "toxic")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_named_like_the_operators_own(spark, name):
    work, added, inner = OPERATORS[name]
    replaced = [a.title() for a in added]
    docs = spark.createDataFrame([(*t, *["old"] * len(replaced), *range(len(inner))) for t in TEXTS],
                                 ", ".join(["doc_id long", "text string", "lang string", "label int", *[f"{c} string" for c in replaced],
                                            *[f"{c} int" for c in inner]]))
    found = work(docs)
    assert {c.lower() for c in docs.columns} | {c.lower() for c in added} <= {c.lower() for c in found.columns} | {"text"}
    assert len({c.lower() for c in found.columns}) == len(found.columns)
    rows = found.collect()
    assert len(rows) == len(TEXTS) and all([r[c] for c in inner] == list(range(len(inner))) for r in rows)
    assert all(r[a] != "old" for r in rows for a in added)


def test_a_query_that_occurs_twice_gets_each_match_once(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in (1, 2, 3, 4)], "vec_id long, embedding array<double>")
    queries = table.where("vec_id = 1")
    found = norm_buckets.top_k(queries.union(queries), table, 2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 4, 5.0), (1, 2, 3, 4.0)]


def test_vectors_without_an_id_link_with_nothing(spark):
    same = [1.0, 2.0, 3.0]
    rows = [(None, same, "a"), (None, same, "a"), (7, same, "a"), (5, same, "a"), (None, [9.0, 0.0, 1.0], "b")]
    found = grid_join.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert sorted(map(tuple, found.collect()), key=str) == [(5, 1, 5), (7, 1, 5)] + [(None, 0, None)] * 3


def test_pages_without_an_id_are_archived(spark):
    page = "w" * 2000
    rows = spark.createDataFrame([(None, "u", page), (None, "u", None), (4, "u", page), (2, "u", page)], "page_id long, url string, html string")
    found = record_chunks.record_summary(record_chunks.archive_and_read(rows)).collect()
    assert sorted(((r.record_id, r.record_type, r.payload_bytes) for r in found), key=str) == [
        (2, "revisit", 2000), (4, "response", 2000), (None, "response", 0), (None, "response", 2000)]
