"""The language network: held-out accuracy, whole texts, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from ledgerline.llm.language import LanguageModel, fit_language, predict_language, probabilities, train
from ledgerline.llm.words import text_bytes

PARTS = {"en": "the and of ing tion er th wh", "fr": "le que é aux ment ai oi è", "de": "der sch ung ein ß keit zu ü"}


def made_up_text(lang, pick, words):
    return " ".join("".join(pick.choices(PARTS[lang].split(), k=3)) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark):
    pick = random.Random(2)
    langs = [pick.choice(list(PARTS)) for _ in range(400)]
    rows = [(i, made_up_text(g, pick, pick.choice([6, 40, 900])), g, "x") for i, g in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    model = fit_language(docs.where("doc_id % 2 = 0"), per_language=40)
    odd = spark.createDataFrame([(900, None, None, None), (901, "", "en", None), (902, "12 ?!\n", None, None), (None, "THE thing of", None, None)], docs.schema)
    found = {r.doc_id: r for r in predict_language(docs.union(odd), model).collect()}
    held_out = [i for i in range(400) if i % 2]
    assert np.mean([found[i].lang_pred == langs[i] for i in held_out]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"} and found[None].lang_pred in PARTS


def test_language_of_few_texts_with_many_copies(spark):
    pick = random.Random(6)
    rows = [(made_up_text("en", pick, 40), "en") for _ in range(300)]
    rows += [(text, "de") for text in [made_up_text("de", pick, 40) for _ in range(3)] for _ in range(4000)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language(docs, per_language=10)
    assert model.languages == ["de", "en"]
    new = spark.createDataFrame([(i, made_up_text("de", pick, 200)) for i in range(20)], "doc_id long, text string")
    assert sum(r.lang_pred == "de" for r in predict_language(new, model).collect()) >= 18


def test_without_labels_all_is_unknown(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert fit_language(docs) is None
    assert predict_language(docs, None).first().lang_pred == "und"
    assert predict_language(docs.limit(0), None).count() == 0


def test_every_window_counts():
    pick = random.Random(4)
    model = train([(made_up_text(g, pick, 60), g) for g in PARTS for _ in range(20)], steps=150)
    assert isinstance(model, LanguageModel)
    mixed = made_up_text("en", pick, 300) + " " + made_up_text("de", pick, 900)
    chance = probabilities(*text_bytes(pa.array([mixed])), model, model.pairs())[0]
    assert model.languages[int(chance.argmax())] == "de" and chance[model.languages.index("en")] > 0.1
