"""Toxicity scores: accuracy on held-out documents, and odd inputs. Insults here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from erario.llm import jobs, toxicity


def test_toxicity_of_held_out_documents(spark, data_dir):
    found = jobs.document_toxicity(spark, f"{data_dir}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    of_label = found.join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("called_toxic"))
    shares = {r["toxic"]: r["called_toxic"] for r in of_label.collect()}
    assert shares[1] > 0.8 and shares[0] < 0.01


def test_odd_documents_and_labels(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(4, 0), (5, 1), (None, 1), (6, None), (999, 1)], "doc_id long, toxic int")
    few = toxicity.train(odd_documents, labels)
    unknown = toxicity.train(no_documents, labels)
    assert {r["score"] for r in toxicity.with_toxicity(odd_documents, unknown).collect()} == {0.5}
    assert all(0 <= r["score"] <= 1 for r in toxicity.with_toxicity(odd_documents, few).collect())


def test_small_corpus_with_all_columns_kept(spark, odd_documents, no_documents):
    toxic = [(i, f"you are a gronk, such a gronk number{i}", 1) for i in range(60)]
    clean = [(i, f"the weather is fine at place{i}", 0) for i in range(60, 200)]
    rows = spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int")
    model = toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert "gronk" in model.lexicon and "weather" not in model.lexicon
    new = spark.createDataFrame([("What a GRONK you are!", 1, 2), ("The weather is fine.", 1, 2)], "text string, features int, raw int")
    scored = toxicity.with_toxicity(new, model)
    assert scored.columns == ["text", "features", "raw", "score"]
    assert [r["score"] >= 0.5 for r in scored.collect()] == [True, False]
    scored = toxicity.with_toxicity(odd_documents, model)
    assert scored.columns == odd_documents.columns
    assert scored.count() == odd_documents.count()
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    assert toxicity.with_toxicity(no_documents, model).count() == 0


@pytest.mark.parametrize("text", [None, "", " \n", "...!!"])
def test_texts_without_words_have_no_features(text):
    assert toxicity.features(text, {"gronk": 5.0}) == [0.0] * toxicity.FEATURES


def test_features_see_disguised_words_and_who_is_addressed():
    plain = toxicity.features("the gronk walks home on a long road and you do too", {"gronk": 5.0})
    near = toxicity.features("you gronk " + "and so on " * 3, {"gronk": 5.0})
    hidden = toxicity.features("what a gr0nk", {"gronk": 5.0})
    assert plain[0] > 0 and plain[4] == 0 and near[4] > 0
    assert hidden[0] == 0 and hidden[8] > 0 and hidden[9] > 0
