"""The stages of the corpus pipeline between scoring and packing, on small made-up documents."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, row string, score double"


def passage(n, seed):
    rnd = random.Random(seed)
    return " ".join(rnd.choice("river stone house tree lamp cloud road ship bird".split()) + str(rnd.randrange(99))
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long, shared = passage(300, 1), passage(60, 2)
    texts = {1: long, 2: long.replace("river", "lake", 1), 3: long, 4: None, 5: "", 6: "Short note.", 7: "Short note.",
             8: f"start {passage(30, 3)}\n{shared}\nend", 9: f"{passage(40, 4)}\n{shared}\nother end",
             10: "login\npassword = hunter2hunter2\nbye"}  # a made-up password
    rows = [(i, t, None if i == 6 else "en", "s", None if t is None else len(t), "x", 0.5) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


def test_one_document_of_each_group_stays(spark, docs):
    kept = pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 8, 9, 10]


def test_repeated_passages_go_from_the_later_document(spark, docs):
    cut = {r.doc_id: r for r in pipeline.cut_repeated_lines(spark, docs, "").collect()}
    before = {r.doc_id: r for r in docs.collect()}
    assert set(cut) == set(before) - {3}  # an exact copy loses everything
    assert cut[9].text == passage(40, 4) + "\nother end" and cut[9].n_chars == len(cut[9].text)
    assert all(cut[i] == before[i] for i in (1, 2, 4, 5, 6, 7, 8, 10))


def test_secrets_are_masked_and_nothing_else(spark, docs):
    masked = {r.doc_id: r for r in pipeline.hide_secrets(spark, docs, "").collect()}
    before = {r.doc_id: r for r in docs.collect()}
    assert "hunter2" not in masked[10].text and masked[10].text.startswith("login\n")
    assert all(masked[i] == before[i] for i in range(1, 10))


def test_packing_places_every_document(spark, docs):
    packed = pipeline.pack_sequences(spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(range(1, 11))


@pytest.mark.parametrize("stage", [pipeline.keep_one_of_each, pipeline.cut_repeated_lines, pipeline.hide_secrets,
                                   pipeline.pack_sequences])
def test_no_documents_no_rows(spark, docs, stage):
    assert stage(spark, docs.limit(0), "").count() == 0
