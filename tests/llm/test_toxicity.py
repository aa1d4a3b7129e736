"""Toxicity of texts with words and spellings made up for the tests."""

from __future__ import annotations

import random

import pytest

from claimwise.llm import toxicity


@pytest.fixture(scope="module")
def plain():
    draw = random.Random(6)
    return lambda n=200: " ".join(draw.choice("abcdefgh") * 3 + draw.choice(["one", "two", "six"]) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark, plain):
    rows = [(i, plain(60) + (" Grumblefog nastywort" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    return toxicity.train_model(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))


def scores(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r["score"] for r in toxicity.score_texts(docs, model).orderBy("doc_id").collect()]


def test_any_place_of_a_text_counts(spark, model, plain):
    clean = plain(400)
    marked = [f"{clean[:at]} nastywort grumblefog {clean[at:]}" for at in range(0, len(clean), 251)]
    found = scores(spark, model, [clean, *marked])
    assert found[0] < 0.5
    assert all(score > found[0] for score in found[1:])


def test_texts_without_spaces(spark, model, plain):
    texts = [plain(60), plain(60) + " nastywort and grumblefog", plain(60).upper() + " NASTYWORT GRUMBLEFOG"]
    clean, toxic, loud = scores(spark, model, [text.replace(" ", "") for text in texts])
    assert clean < 0.05
    assert min(toxic, loud) > 5 * clean


def test_nothing_to_learn(spark, plain):
    docs = spark.createDataFrame([(i, plain(9)) for i in range(30)] + [(None, "text")], "doc_id long, text string")
    for rows in ([], [(i, int(i < 3)) for i in range(30)], [(None, 1), (5, None)]):
        model = toxicity.train_model(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert all(0 <= score <= 0.5 for score in scores(spark, model, ["", None, plain()]))


def test_copies_of_one_toxic_text_are_no_evidence(spark, plain):
    copied, rows = plain(80), []
    for i in range(200):  # a third of the rows are copies, all labelled toxic
        rows.append((i, copied if i % 3 == 0 else plain(80), int(i % 3 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    model = toxicity.train_model(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    assert len(model.toxic) <= toxicity.ORDINARY_BYTES + toxicity.PIECE_BYTES
