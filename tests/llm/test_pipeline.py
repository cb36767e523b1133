"""The corpus pipeline on small tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from feedback_digest.llm import language_id

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    return {lang: ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(400)]
            for lang, letters in {"aa": "abcdefghil", "oo": "mnopqrstuv", "cy": "абвгдежзик"}.items()}


def texts(words, lang, n, length=60):
    rng = random.Random(lang)
    return [" ".join(rng.choice(words[lang]) for _ in range(length)) for _ in range(n)]


def test_texts_in_unknown_languages_go(spark, words):
    known = texts(words, "aa", 60) + texts(words, "oo", 60) + texts(words, "aa", 9, 3)
    junk = texts(words, "cy", 8) + ["12 34 / 567", "", None]
    rows = [(k, t, ("aa" if t[0] < "m" else "oo") if k < 120 else None, "web", len(t)) for k, t in enumerate(known)]
    rows += [(1000 + k, t, None, "web", 1) for k, t in enumerate(junk)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(known)))


def test_report_counts_what_each_stage_kept(spark, words, tmp_path):
    docs = texts(words, "aa", 40)
    rows = [(k, t, "aa", "web" if k % 2 else None, len(t)) for k, t in enumerate(docs + docs[:7])]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {}
    for r in corpus_pipeline.report(spark, str(tmp_path)).collect():
        documents, tokens = got.get(r.stage, (0, 0))
        got[r.stage] = documents + r.documents, tokens + r.tokens
    names = ["given", *(name for name, _ in corpus_pipeline.STAGES[:-1])]
    assert [got[name][0] for name in names] == [47, 47, 40, 40, 40]
    assert got["given"][1] > got["near duplicates"][1] > 0


def test_languages_are_told_apart_on_held_out_texts(spark, words):
    rows = [(k, t, lang, "web", 1) for lang in words for k, t in enumerate(texts(words, lang, 90, 12))]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = language_id.identify(docs, language_id.fit(docs, docs.doc_id < 60), ["doc_id", "lang"]).filter("doc_id >= 60")
    assert found.filter("lang = lang_pred").count() == 90
