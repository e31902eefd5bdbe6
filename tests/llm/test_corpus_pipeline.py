import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Invented documents: good ones, copies, shouted ones that labels reject, and odd rows."""
    folder, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(6)
    words = ["gear", "saddle", "pedal", "frame", "light", "brake", "the", "of", "hill", "tyre"]
    good = [" ".join(draw.choices(words, k=80)) for _ in range(60)]
    texts = [*good, *good[:20], *(" ".join(draw.choices(words, k=80)).upper().replace(" ", "!! ") for _ in range(60))]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)] + [(900, None, None, None, None), (901, "42 17", None, None, 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 80)) for i in range(0, 140, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_once(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, data_dir).cache()
        assert docs.columns == columns
    assert sorted(r.doc_id for r in docs.collect()) == [*range(60)]


def test_run_packs_what_is_kept(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    assert {r.doc_id for r in packed.collect()} == {*range(60)}


def test_stages_accept_an_empty_table(spark, data_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0


# Invented sentences, one for each language.
SENTENCES = {
    "en": "the chain of this bike runs over the wheel with oil from the shop ",
    "de": "die kette des rades läuft über jenes zahnrad mit öl aus der werkstatt ",
    "es": "la cadena de esta bicicleta pasa por el piñón con aceite del taller ",
    "fr": "les chaînes du vélo passent sur une roue avec quelques gouttes d'huile ",
}


def test_documents_in_equal_parts_of_languages_stay(spark):
    rows = [(i, text * 5, lang, "s", 0) for i, (lang, text) in enumerate(SENTENCES.items())]
    mixed = ["".join(text * 3 for text in [*SENTENCES.values()][:n]) for n in (3, 4)]
    # The last three are made up: nothing but rare letters, one such word, and no letter.
    rows += [(10 + i, text, None, "s", 0) for i, text in enumerate([*mixed, "qxzj wvkq jjxq " * 20, "qxzj", "4 2"])]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 10, 11, 13]


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(i, text, None, "s", 0) for i, text in enumerate(SENTENCES.values())], SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == len(SENTENCES)


def test_rows_without_an_id_or_with_a_repeated_one_stay(spark):
    draw = random.Random(8)
    a, b, c, d = (" ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(60)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (3, d), (None, c)]
    docs = spark.createDataFrame([(i, text, "en", "s", 0) for i, text in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, b), (7, c), (3, d)])
