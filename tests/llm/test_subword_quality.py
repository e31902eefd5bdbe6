import random

import pytest

from spokeline.llm.subword_quality import fit, score

DOCS = "doc_id long, text string, quality_score string"
LABELS = "doc_id long, quality int, text string"


def made(seed, good):
    draw = random.Random(seed)
    words = [draw.choice(["gear", "saddle", "pedal", "frame", "light", "brake"]) for _ in range(60)]
    return " ".join(words) if good else "$$$ ".join(words).upper()


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame([(i, made(i, i % 3), "old") for i in range(90)] + [(90, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), "x") for i in range(90)]
                                   + [(90, 1, None), (91, None, None), (5, 1, "x")], LABELS)
    return fit(docs, labels)


def test_unseen_documents(spark, model):
    rows = [(i, made(i, i % 2), None) for i in range(1000, 1040)]
    found = score(spark.createDataFrame(rows, DOCS), model).collect()
    assert all((r.quality_score > 0.5) == (r.doc_id % 2 == 1) for r in found)


def test_odd_rows(spark, model):
    rows = [(1, None, "a"), (1, "", "b"), (2, "x", None), (2, "x", None), (3, made(1, True) * 5000, None)]
    found = score(spark.createDataFrame(rows, DOCS), model).collect()
    by_id = {}
    for r in found:
        by_id.setdefault(r.doc_id, set()).add(r.quality_score)
    assert len(found) == 5 and all(len(v) == 1 and 0 <= min(v) <= 1 for v in by_id.values())
    assert score(spark.createDataFrame([], DOCS), model).count() == 0


def test_without_labels_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, None)], DOCS)
    nothing = fit(docs, spark.createDataFrame([], LABELS))
    assert {r.quality_score for r in score(docs, nothing).collect()} == {0.5}


def test_held_out_accuracy(spark, small_tables):
    from spokeline.llm.queries import document_quality
    labels = spark.read.parquet(f"{small_tables}/labels.parquet")
    rows = document_quality(spark, small_tables).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows) > 5
