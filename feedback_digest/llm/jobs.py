"""Corpus jobs over whole tables: each applies one operator of this package to the table that it is
meant for and returns one row per document, piece or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedback_digest import session
from feedback_digest.llm import (
    decontamination, edited_copies, jaccard_join, language_id, license_scan, packing, repeated_text,
    secret_scan, sharding, toxicity, url_filter, whitening,
)
from feedback_digest.llm.tables import read, stored

#: Rules of the corpus' own crawl: whole domains that may be used, and sections that may not.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]

#: Least score of a document that counts as toxic.
TOXIC_FROM = 0.7

#: Token that ends a document in a packed sequence.
END_ID = 1

SHARDS = 40
#: Bytes that a record takes in a shard besides its text.
RECORD_OVERHEAD = 16


def tokenizer_ranks() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or grants."""
    return license_scan.scan(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for the address of each web page."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    rules = url_filter.rule_table(spark, URL_RULES)
    return url_filter.match_rules(pages, rules).drop("url")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and place in it; shards hold near-equal numbers of bytes."""
    text = F.coalesce("text", F.lit(""))
    records = stored(read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.virtual_slot(F.col("doc_id")).alias("virtual_slot")), "shard-records")
    load, rows = sharding.slot_loads(records, "size")
    path = f"{session.new_work_dir(spark, 'slot-map')}"
    owners = sharding.initial_map(SHARDS)
    sharding.save_map(spark, path, 1, owners)
    sharding.save_map(spark, path, 2, sharding.rebalanced(owners, load, SHARDS))
    placed = sharding.assign(records, sharding.load_map(spark, path), rows, "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def _id_remainder(divisor: int):
    """CRC-32 of the id as text, modulo ``divisor``: fixed folds for learning and evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the labels is held out of training."""
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").filter(_id_remainder(3) != 1)
    model = toxicity.fit(documents, labels, "toxic")
    return toxicity.score(documents, model).select(
        "doc_id", (_id_remainder(3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a fifth of the labels is held out of training."""
    documents = read(spark, folder, "documents")
    model = language_id.fit(documents, _id_remainder(5) != 0)
    return language_id.identify(documents, model).select(
        "doc_id", (_id_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of each document with its place in a training sequence."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer_ranks(), END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of a half-edited copy, and how near they are."""
    return edited_copies.compare(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    return decontamination.find_contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.link_documents(read(spark, folder, "documents"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that start earlier in the corpus."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"])
    return repeated_text.remove_repeats(read(spark, folder, "documents"), results=("kept", "removed")).select(
        "doc_id", (F.octet_length("kept") + size).cast("long").alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each known form, their places, and all places with those
    of strings that only look random."""
    known = F.col("known")
    counts = [F.size(F.filter(known, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.BASE_KINDS]
    return secret_scan.find_secrets(read(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(secret_scan.listed(secret_scan.by_place(known)), 256).alias("base_sha256"),
        secret_scan.listed(secret_scan.by_place(F.concat(known, "random"))).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading principal components of each embedding, each scaled to unit variance."""
    return whitening.whiten(read(spark, folder, "embeddings"), "vec_id", "embedding")
