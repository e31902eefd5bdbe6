import numpy as np
import pytest

from spokeline.llm.common import utf8_view
from spokeline.llm.language_mixture import UNDETERMINED, fit, identify

ENGLISH = "the chain of the bike runs over this wheel and that wheel with the oil from the shop "
GERMAN = "die kette des rades läuft über dieses rad und jenes rad mit dem öl aus der werkstatt "
SCHEMA = "doc_id long, text string, lang string, languages int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, ENGLISH * 3, "en", 0), (2, GERMAN * 3, "de", 0), (3, ENGLISH.title(), "en", 0),
            (4, None, "en", 0), (5, "unlabelled", None, 0)]
    return fit(spark.createDataFrame(rows, SCHEMA))


def test_single_and_mixed_documents(spark, model):
    texts = {1: ENGLISH, 2: GERMAN.upper(), 3: ENGLISH * 3 + GERMAN, 4: ENGLISH * 4000}
    found = {r.doc_id: r for r in identify(
        spark.createDataFrame([(i, t, "xx", 0) for i, t in texts.items()], SCHEMA), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "en", "en"]
    assert set(found[1].languages) == set(found[4].languages) == {"en"}
    assert set(found[3].languages) == {"en", "de"}
    assert found[3].lang_score == pytest.approx(0.75, abs=0.05)


def test_texts_without_letters(spark, model):
    rows = [(1, None, None, None), (2, "", None, None), (3, "12 + 3 = 15 ✓", None, None),
            (4, "ж", None, None), (1, None, None, None)]
    found = identify(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert [r.lang_pred == UNDETERMINED for r in sorted(found, key=lambda r: r.doc_id)] == [
        True, True, True, True, False]
    assert all(r.lang_score == 0 and not r.languages for r in found if r.lang_pred == UNDETERMINED)


def test_nothing_learned_and_empty_table(spark, model):
    empty = spark.createDataFrame([], SCHEMA)
    assert identify(empty, model).count() == 0
    nothing = fit(empty)
    row = identify(spark.createDataFrame([(1, ENGLISH, "en", 0)], SCHEMA), nothing).first()
    assert (row.lang_pred, row.lang_score) == (UNDETERMINED, 0.0)


def test_result_does_not_depend_on_neighbouring_rows(model):
    import pyarrow as pa
    texts = [ENGLISH, "  " + GERMAN, "", "the", "und der"]
    together = model.infer(*utf8_view(pa.array(texts)))
    alone = [model.infer(*utf8_view(pa.array([t]))) for t in texts]
    for found, parts in zip(together, zip(*alone)):
        assert np.allclose(found, np.concatenate(parts))


def test_held_out_accuracy(spark, small_tables):
    from spokeline.llm.queries import document_languages
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, small_tables).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows) > 20


def test_a_document_may_mix_all_languages(spark):
    # Six made-up languages without a common word.
    draw = np.random.default_rng(4)
    words = [["".join(draw.choice(list(letters), 5)) for _ in range(12)]
             for letters in ("abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx")]
    texts = [" ".join(draw.choice(own, 60)) for own in words]
    model = fit(spark.createDataFrame([(i, t, f"l{i}", 0) for i, t in enumerate(texts)], SCHEMA))
    found = identify(spark.createDataFrame([(9, " ".join(texts), None, 0)], SCHEMA), model).first()
    assert found.languages == pytest.approx({f"l{i}": 1 / 6 for i in range(6)}, abs=0.02)
