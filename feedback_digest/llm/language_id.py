"""Language identification with a string kernel.

A text is the set of its byte n-grams of two to four bytes, a blended spectrum, and the kernel of
two texts is the cosine of their presence vectors. A bounded sample of labelled texts trains one
kernel ridge regression for each language against the rest. Nystroem landmarks, some texts of the
sample, stand for the whole kernel matrix. The kernel is a product of vectors, so landmarks and
coefficients fold into one weight per n-gram and language, and a batch of texts is scored by one
matrix product.

Texts that are null or have no letter are ``und``, score 0. So is every text if no row has a label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedback_digest.llm.byte_words import text_blocks

BUCKET_BITS = 14
SIZES = (2, 3, 4)
#: Bounds of the training sample and of the landmarks, for each language.
SAMPLE_PER_LANGUAGE = 800
LANDMARKS_PER_LANGUAGE = 80
RIDGE = 1e-3
#: Texts whose presence vectors are held at once.
BATCH = 256

UNKNOWN = "und"

#: Lower-case letters stay, and so do bytes beyond ASCII; all else is a space.
LETTERS = np.full(256, 32, dtype=np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # n-gram bucket by language


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, which n-gram buckets it has."""
    n, pad = len(offsets) - 1, max(SIZES)
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(n), sizes)
    padded = np.full(len(data) + pad * (n + 1), 32, dtype=np.uint32)
    padded[np.arange(len(data)) + pad * (text + 1)] = LETTERS[data]
    # An n-gram belongs to the text of its first byte; a text owns the space before it.
    owner = np.repeat(np.arange(n), sizes + pad)
    found = np.zeros((n, 1 << BUCKET_BITS), dtype=bool)
    gram = padded[pad - 1:].copy()
    for size in range(2, pad + 1):
        gram = gram[:-1] * np.uint32(257) + padded[pad - 1 + size - 1:]
        if size in SIZES:
            bucket = (gram + np.uint32(size)) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
            m = min(len(owner), len(bucket))
            found[owner[:m], bucket[:m]] = True
    return found


def _unit(found: np.ndarray) -> np.ndarray:
    length = np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
    return found.astype(np.float32) / length.astype(np.float32)


def _packed_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch["text"]):
            for k in range(0, last - first, BATCH):
                own = offsets[k:k + BATCH + 1]
                bits = np.packbits(presence(data[own[0]:own[-1]], own - own[0]), axis=1)
                yield pa.record_batch([batch["lang"].slice(first + k, len(bits)),
                                       pa.array([x.tobytes() for x in bits], pa.binary())], ["lang", "bits"])


def fit(documents: DataFrame, learn: Column, per_language: int = SAMPLE_PER_LANGUAGE,
        landmarks: int = LANDMARKS_PER_LANGUAGE) -> Model:
    """Train on at most ``per_language`` rows of each language for which ``learn`` holds, chosen by
    a hash of their id. The driver gets one bit per n-gram bucket of each."""
    place = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (documents.filter(learn & F.col("lang").isNotNull()).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(place)).filter(F.col("place") <= per_language)
              .select("doc_id").distinct())
    # At most per_language ids for each language.
    sample = documents.filter(learn & F.col("lang").isNotNull()).select("doc_id", "lang", F.lower("text").alias("text")) \
        .join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    rows = sorted(tuple(r) for r in sample.mapInArrow(_packed_presence, "lang string, bits binary").collect())
    if not rows:
        return Model([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    label = np.array([r[0] for r in rows])
    bits = np.array([np.frombuffer(r[1], np.uint8) for r in rows])
    languages = sorted(set(label))
    random = np.random.default_rng(7)
    marks = np.concatenate([random.permutation(np.flatnonzero(label == x))[:landmarks] for x in languages])
    mark = _unit(np.unpackbits(bits[marks], axis=1))
    kernel = np.concatenate([_unit(np.unpackbits(bits[k:k + BATCH], axis=1)) @ mark.T
                             for k in range(0, len(bits), BATCH)]).astype(np.float64)
    wanted = (label[:, None] == np.array(languages)).astype(np.float64)
    # Every language weighs the same, however many rows it has.
    weight = 1 / (wanted.sum(axis=0) @ wanted.T)[:, None]
    left = kernel.T @ (kernel * weight) + RIDGE * (mark @ mark.T) + 1e-8 * np.eye(len(marks))
    coefficients = np.linalg.solve(left, kernel.T @ (wanted * weight))
    return Model(languages, mark.T @ coefficients.astype(np.float32))


def identify(documents: DataFrame, model: Model, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The given ``columns`` of every document with lang_pred and score."""
    # Numbered names keep the given columns apart from the others.
    numbered = [f"column_{k}" for k in range(len(columns))]
    given = documents.select(*columns).toDF(*numbered)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                for k in range(0, last - first, BATCH):
                    own = offsets[k:k + BATCH + 1]
                    n = len(own) - 1
                    known = batch["has_letter"].slice(first + k, n).to_numpy(zero_copy_only=False)
                    best, score = np.full(n, len(names) - 1), np.zeros(n)
                    if model.languages:
                        values = _unit(presence(data[own[0]:own[-1]], own - own[0])) @ model.weights
                        best = np.where(known, values.argmax(axis=1), best)
                        score = np.where(known, np.clip(values.max(axis=1), 0, 1), 0.0)
                    yield pa.record_batch([*(c.slice(first + k, n) for c in batch.columns[2:]),
                                           pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                                          [*numbered, "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    schema = StructType([*given.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    carried = [F.col(name).alias(number) for name, number in zip(columns, numbered)]
    return documents.select(F.lower("text").alias("text"), has_letter, *carried).mapInArrow(predict, schema) \
        .toDF(*columns, "lang_pred", "score")
