"""Language identification: accuracy on texts that were not learnt from, and its order of evidence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vinoscope.llm import jobs, languages

# Made-up training rows: one language's words are known, a row each has no language or no text.
ROWS = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "猫と犬と人", "ja"), (4, None, "fr"), (5, "le chat", None)]


def classified(spark, texts, model):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    found = docs.select("doc_id", languages.language_of(F.col("text"), model).alias("f")).orderBy("doc_id").collect()
    return [(r.f.language, r.f.score) for r in found]


def test_words_then_pieces_and_odd_texts(spark):
    docs = spark.createDataFrame([(*r, "x", 0) for r in ROWS], "doc_id long, text string, lang string, language string, word int")
    model = languages.train_languages(docs)
    assert model.languages == ("de", "en", "ja")
    texts = ["THE dog", "Hunde, Katzen!", "犬と", None, "", "12 -- 3", "the " * 200_000, "x" * 300_000, "жук"]
    found = classified(spark, texts, model)
    assert [x for x, _ in found[:7]] == ["en", "de", "ja", None, None, None, "en"]
    assert found[3:6] == [(None, 0.0)] * 3 and all(0 <= s <= 1 for _, s in found)
    assert found[8] == ("de", 1 / 3)  # no evidence: the first language, and a score that says so


def test_longer_pieces_come_first():
    import zlib

    import numpy as np
    entries = {"0cat": (-1, -2), "2ca": (-1, -5), "3cab": (-5, -1)}
    model = languages.LanguageModel(("a", "b"), zlib.compress("\n".join(entries).encode()),
                                    zlib.compress(np.array(list(entries.values()), np.float32).tobytes()))
    scorer = languages.Scorer(model)
    assert scorer["cat"] == (-1, -2) and scorer["cabs"] == (-5, -1) and scorer["cax"] == (-1, -5)
    assert scorer["zzz"] == (languages.UNSEEN,) * 2


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(languages, "PART", 5)
    assert sum(languages._words("Aa bbbbbbb c ddd e"), []) == ["aa", "bbbbbbb", "c", "ddd", "e"]


def test_nothing_learnt(spark):
    model = languages.train_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert classified(spark, ["the cat"], model) == [(None, 0.0)]


def test_held_out_accuracy(spark, mid_dir):
    truth = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "lang")
    held = jobs.languages_job(spark, mid_dir).filter("held_out").join(truth.dropna(), "doc_id")
    right, n = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.98 * n
