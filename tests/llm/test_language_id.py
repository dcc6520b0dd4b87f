"""Language mixtures on made-up sentences, and held-out accuracy."""

import random

import pytest

from mrrkit.llm.language_id import identified, train_language_model, with_known_language

WORDS = {
    "en": "the quick brown fox jumps over lazy dogs while they were thinking about nothing much".split(),
    "de": "der schnelle braune Fuchs springt über faule Hunde während sie nicht darüber nachdachten".split(),
    "fr": "le renard brun rapide saute par-dessus les chiens paresseux qui ne pensaient à rien".split(),
}


def sentences(pick, lang, n):
    return " ".join(pick.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(2)
    return [(i, sentences(pick, lang, pick.randint(8, 60)), lang)
            for i in range(400) for lang in [pick.choice(list(WORDS))]]


def test_held_out_documents_are_recognised(spark, rows):
    odd = [(1000, None, "en"), (1001, "", "de"), (1002, "12 – 34 ½", "fr"), (1003, "fox the", None),
           (None, "der Hunde über", "de"), (1004, "the dogs " * 30_000, "en")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows + odd],
                                 "doc_id long, text string, lang string, score string")
    truth = {i: lang for i, _, lang in rows}
    found = {r.doc_id: r for r in identified(docs).collect()}
    assert len(found) == len(rows) + len(odd)
    judged = [found[i].lang_pred == truth[i] for i in truth if found[i].held_out]
    assert len(judged) > 50 and sum(judged) / len(judged) > 0.98
    assert [(found[i].lang_pred, found[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert found[1003].lang_pred == found[1004].lang_pred == "en" and found[None].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = with_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == len(found) - 3


def test_mixture_names_the_languages_of_a_document(spark, rows):
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    pick = random.Random(9)
    text = sentences(pick, "en", 120) + " " + sentences(pick, "fr", 60)
    lang, share, mixture = model.languages_of(text)
    assert lang == "en" and set(mixture) == {"en", "fr"} and 0.5 < share < 0.8
    assert set(model.languages_of(sentences(pick, "de", 100))[2]) == {"de"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in identified(docs).collect()] == [("und", 0.0)]
    assert identified(docs.limit(0)).count() == 0
