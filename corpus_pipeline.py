"""From raw documents to training sequences.

Five stages, each one operator applied to all documents that the stage before kept: documents
in no known language go, one document of each group of near duplicates stays, passages
that repeat earlier text are cut out, documents that hold benchmark items go, and the rest is packed
into sequences. Every stage's result is written and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedback_digest.llm import decontamination, jaccard_join, language_id, packing, repeated_text, tokens
from feedback_digest.llm.jobs import END_ID, tokenizer_ranks
from feedback_digest.llm.tables import read, small_batches, stored, without


#: Texts score this share of what labelled texts of known languages do at least, or go.
LEAST_SHARE = 0.25
#: So many of the labelled texts may score less than that least.
OUTLIERS = 0.001


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that labels name, such as tables of numbers or
    texts in another script. A fifth of the labelled documents is not learnt from; how sure the
    classifier is where it gets those right tells what is too little. Documents without id stay."""
    small_batches(spark)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = language_id.fit(docs, ~held_out)
    found = stored(language_id.identify(docs, model, ["doc_id", "lang"]), "languages")
    usual = found.filter(held_out & (F.col("lang") == F.col("lang_pred"))).approxQuantile("score", [OUTLIERS], OUTLIERS / 4)
    least = LEAST_SHARE * usual[0] if usual else 0.0
    return without(docs, found.filter((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < least)))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.link_documents(docs)
    return without(docs, groups.filter(F.col("doc_id") != F.col("component_id")))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that start earlier in the corpus; drop documents of which nothing is left."""
    given = [name for name in docs.columns if name != "text"]
    # Numbers stand for the names of columns, which may be called like a result.
    left = repeated_text.remove_repeats(docs, given, ("kept_text", "removed")) \
        .toDF(*[f"column_{k}" for k in range(len(given))], "kept_text", "removed")
    now = {name: F.col(f"column_{k}") for k, name in enumerate(given)} | {
        "text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return (left.filter((F.length("kept_text") > 0) | (F.size("removed") == 0))
            .select([now[name].cast(kind).alias(name) for name, kind in docs.dtypes]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without(docs, decontamination.find_contaminated(docs, read(spark, sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: every piece of a document with its token ids and its place."""
    return packing.pack(docs, tokenizer_ranks(), END_ID)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark items", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source and language, how many documents and tokens each stage but the last kept, to spot a
    stage that removes too much. The first rows, stage ``given``, tell what there was."""
    docs, counts = read(spark, sf_dir, "documents"), []
    for place, (name, stage) in enumerate([("given", None), *STAGES[:-1]]):
        if stage:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        counts.append(tokens.count(docs, tokenizer_ranks()).groupBy("source", "lang").agg(
            F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
            .select(F.lit(place).alias("place"), F.lit(name).alias("stage"), "source", "lang", "documents", "tokens"))
    return functools.reduce(DataFrame.unionByName, counts)
