"""Every operator and pipeline stage on odd tables: nulls in all columns, repeated rows, no rows, and
extra columns named like those that operators use inside. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedback_digest.llm import (
    edited_copies, fingerprints, jaccard_join, language_id, license_scan, repeated_text, sharding, toxicity, url_filter,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ("row n ids lane at range copied own head target place bucket band size first component node words base found "
            "label term key anchor start windows _text _spans _id _lowered _has_letter kept removed kept_text score "
            "virtual_slot shard slot host path rule verdict domain part item_id").split()


def odd_documents(spark, full, rows=60):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghijklmn") for _ in range(4)) for _ in range(500)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice((0, 1, 4, 40, 300)))) for _ in range(rows)]
    table = [(k, t, "xx", "s", len(t)) for k, t in enumerate(texts)]
    table += [(None, texts[3], "xx", "s", 1), (None, None, None, None, None), (rows, None, None, None, None),
              (rows + 1, "", None, "s", 0), table[5], table[5], (7, "another text with the id seven", "xx", "s", 30)]
    docs = spark.createDataFrame(table if full else [], COLUMNS)
    return docs.withColumns({name: F.lit(None).cast("string") for name in CLASHING})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    items = [(1, "what is the name of this made up benchmark item here. it is called item one."), (None, None), (2, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("full", [True, False])
def test_stages_keep_columns_and_clean_documents(spark, folder, full):
    docs = odd_documents(spark, full)
    clean = docs.filter(F.length("text") > 1000).select("doc_id").distinct().count()
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "packing":
            assert out.dtypes == docs.dtypes, name
            assert out.filter(F.length("text") > 900).select("doc_id").distinct().count() >= clean - 1, name
        assert (out.count() > 0) == full, name


@pytest.mark.parametrize("full", [True, False])
@pytest.mark.parametrize("operator", [
    edited_copies.compare, jaccard_join.link_documents, repeated_text.remove_repeats, license_scan.scan,
    lambda d: language_id.identify(d, language_id.fit(d, F.lit(True))),
    lambda d: toxicity.score(d, toxicity.fit(d, d.select("doc_id", (F.col("doc_id") % 2).alias("toxic")), "toxic")),
    lambda d: url_filter.match_rules(d.select("doc_id", F.col("text").alias("url")),
                                     url_filter.rule_table(d.sparkSession, [("block", "org/")])),
])
def test_operators_return_a_row_for_each_row(spark, full, operator):
    docs = odd_documents(spark, full)
    assert operator(docs).count() == docs.count()


def test_equal_rows_do_not_remove_each_other(spark):
    text = "a passage of more than one hundred bytes that is here twice, " * 2 + "with one id or with two"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    kept = [(r.doc_id, len(r.kept)) for r in repeated_text.remove_repeats(docs).collect()]
    assert kept.count((1, len(text))) == 2 and (2, 0) in kept


def test_texts_without_words_have_fingerprints():
    import pyarrow as pa

    a, b, c, d = fingerprints.signatures(pa.array(["...", "...", "!?", None]))
    assert (a == b).all() and (a != c).any() and len(d) == fingerprints.SAMPLES


def test_slots_of_null_keys(spark):
    slots = spark.createDataFrame([(None,), (1,), (1,)], "k long").select(sharding.virtual_slot(F.col("k")).alias("s")).collect()
    assert slots[1] == slots[2] and all(0 <= r.s < sharding.SLOTS for r in slots)
