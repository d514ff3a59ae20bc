"""Held-out accuracy of language identification and the quality classifier."""

import numpy as np
import pandas as pd
from corpus_rows import odd_documents

from sentimill.llm import language, quality
from sentimill.llm.tables import held_out


def test_languages_of_held_out_documents(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out and lang is not null").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.97


def test_language_of_odd_texts(spark):
    samples = pd.DataFrame({"lang": ["en", "de"] * 3, "text": ["the thing with this", "die Sache mit diesem"] * 3})
    learned = language.fit(samples)
    docs = odd_documents(spark, ["this thing", "diese Sache", "12 + 3"])
    found = language.identify_languages(docs, learned).collect()
    assert len(found) == docs.count() and all(0 <= r["score"] <= 1 for r in found)
    predicted = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [predicted[k] for k in (0, 1, 2, 7, 8, 9)] == ["und", "und", "und", "en", "de", "und"]
    assert language.LanguageFilter([]).finish().predict("text") == ("und", 0.0)


def test_letters_and_symbols_beyond_the_basic_plane():
    learned = language.fit(pd.DataFrame({"lang": ["en", "zh"], "text": ["the thing", "𠀀𠀁𠀂𠀃"]}))
    assert learned.predict("🙂🙂 🎉\U000e0067\U0010fffd") == ("und", 0.0)
    assert learned.predict("🙂𠀀𠀁𠀂𠀃")[0] == "zh"


def test_more_languages_than_bits():
    names = [f"l{i:03}" for i in range(70)]
    texts = ["".join(chr(0x4E00 + 40 * i + k) for k in range(30)) for i in range(70)]
    learned = language.fit(pd.DataFrame({"lang": names, "text": texts}))
    assert [learned.predict(text)[0] for text in texts] == names


def test_quality_of_held_out_documents(spark, data_root):
    found = quality.document_quality(spark, f"{data_root}/sf0.01").where("held_out")
    rows = found.join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id").toPandas()
    assert (rows["quality"] == rows["predicted"]).mean() > 0.93


def test_pair_scores_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.1, rng.normal(size=quality.SIZE), rng.normal(size=(quality.RANK, quality.SIZE)))
    ids, values = np.array([3, 50, 900, 1200]), np.array([1.0, 0.5, 2.0, -1.0])
    odds, _ = model.sums(np.zeros(4, int), ids, values, 1)
    pairs = sum(model.vectors[:, ids[i]] @ model.vectors[:, ids[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    assert np.isclose(odds[0], 0.1 + model.weights[ids] @ values + pairs)


def test_quality_of_odd_texts_and_one_label(spark):
    docs = odd_documents(spark)
    labels = docs.selectExpr("doc_id", "1 quality").where(~held_out("doc_id"))
    scores = [r[0] for r in docs.select(quality.quality_score(spark, quality.learn_quality(docs, labels))).collect()]
    assert len(scores) == docs.count() and all(0 < s < 1 for s in scores)
