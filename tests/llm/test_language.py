import random

from tests.llm import made_up
from tickbook.llm import language


def test_held_out_texts_get_their_language_and_odd_ones_none(spark):
    draw = random.Random(5)
    rows = [(i, made_up.text(draw, draw.choice([20, 60, 200]), lang), lang) for i in range(400) for lang in [draw.choice("aa bb cc".split())]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language.labelled_sample(docs.where("doc_id < 250"), most=200)
    assert 150 < len(sample) < 250 and max(len(t) for t, _ in sample) <= 1000
    net = language.fit([t for t, _ in sample], [x for _, x in sample], steps=150)
    found = language.predict_language(docs.where("doc_id >= 250"), net, ["doc_id", "lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 --- 3"), (4, "ka"), (5, "schu ei ng " * 3000), (5, "schu ei ng " * 3000)], "doc_id long, text string")
    out = {r["doc_id"]: r for r in language.predict_language(odd, net, ["doc_id", "text"]).collect()}
    assert [out[i]["lang_pred"] for i in (1, 2, 3, 5)] == ["und", "und", "und", "bb"] and out[1]["score"] == 0 and out[1]["text"] is None
    assert all(0 <= r["score"] <= 1 for r in out.values())
    assert language.predict_language(odd.limit(0), net, ["doc_id"]).collect() == []


def test_without_labels_every_text_is_unknown(spark):
    docs = spark.createDataFrame([(1, "ka lo", None)], "doc_id long, text string, lang string")
    assert language.labelled_sample(docs) == []
    assert [r["lang_pred"] for r in language.predict_language(docs, language.fit([], []), ["doc_id"]).collect()] == ["und"]


def test_rare_languages_are_learned_too(spark):
    draw = random.Random(7)
    langs = ["aa"] * 2000 + ["bb"] * 2000 + ["cc"] * 5
    docs = spark.createDataFrame([(i, made_up.text(draw, 40, x), x) for i, x in enumerate(langs)], "doc_id long, text string, lang string")
    sample = language.labelled_sample(docs, most=100)
    assert len(sample) == 100 and sum(x == "cc" for _, x in sample) == 5
    net = language.fit([t for t, _ in sample], [x for _, x in sample], steps=150)
    new = spark.createDataFrame([(i, made_up.text(draw, 40, "cc")) for i in range(50)], "doc_id long, text string")
    assert sum(r["lang_pred"] == "cc" for r in language.predict_language(new, net, ["doc_id"]).collect()) >= 45
