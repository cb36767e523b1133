"""Toxicity scores from a factorisation machine over hashed terms.

Terms are a text's words and the beginnings of words, which catch a stem with endings never seen in
training. A factorisation machine weighs each term and, by the product of two short vectors, each
pair of terms, so it learns that an insult beside a group's name is worse than either alone.

Training takes a bounded sample of labelled texts. Two kinds of terms enter the model: those whose own
link with the label can't be chance, and common words that are linked with it beside another word, though
they may be neutral alone. Both are found by counting over the whole sample. A term's input is its log
odds ratio, so rare and common terms start on one scale, or 1 where that ratio says little. All texts are
scored whole.

A null or empty text has no terms and gets the score of the bias alone. Repeated rows each get a score.
Without labelled rows of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_digest.llm.byte_words import ALPHANUMERIC, text_blocks, word_hashes

#: Bound of the training sample.
SAMPLE_ROWS = 30_000
#: Lengths in bytes of the word beginnings that are terms; whole words are terms too.
PREFIXES = (4, 5, 6, 7, 8)
BUCKET_BITS = 20
#: Bits of a term's number: its bucket, and whether it is a word or which beginning.
TERM_BITS = BUCKET_BITS + 3
#: Least rows with a term or a pair, and least log-likelihood ratio of either and the label.
MIN_ROWS, MIN_RATIO = 8, 30.0
#: Least share of the sample's texts with a word for its pairs to be counted.
COMMON = 0.02
FACTORS, EPOCHS, BATCH, RATE, DECAY = 8, 15, 512, 0.1, 1e-4


class Model(NamedTuple):
    terms: np.ndarray    # buckets, ascending
    inputs: np.ndarray   # value of a present term
    bias: float
    linear: np.ndarray
    factors: np.ndarray  # term by factor


def text_terms(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) \
        -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs of a block of texts; of the terms in ``known`` if it is given."""
    words, before, starts = word_hashes(data, offsets, ALPHANUMERIC, PREFIXES)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(before)) << np.uint64(TERM_BITS)
    pairs = []
    for kind, hashes in enumerate([words, *starts]):
        term = (hashes >> np.uint64(64 - BUCKET_BITS)) + np.uint64(kind << BUCKET_BITS)
        use = slice(None) if known is None else known[term] >= 0
        pairs.append(text[use] + term[use])
    pairs = np.unique(np.concatenate(pairs))
    return ((pairs >> np.uint64(TERM_BITS)).astype(np.int64),
            (pairs & np.uint64((1 << TERM_BITS) - 1)).astype(np.int32))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch["label"].to_numpy(zero_copy_only=False).astype(np.int64)
        for first, last, data, offsets in text_blocks(batch["text"]):
            text, term = text_terms(data, offsets)
            terms, at = np.unique(term, return_inverse=True)
            rows = np.bincount(at, minlength=len(terms))
            hits = np.bincount(at, weights=label[first:last][text], minlength=len(terms)).astype(np.int64)
            yield pa.record_batch([pa.array(terms, pa.int32()), pa.array(rows, pa.int64()), pa.array(hits)],
                                  ["term", "n", "hits"])


def _candidate_terms(sample: DataFrame, rows: int, hits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms that tell of the label alone and all common words: number, log odds ratio, and whether the
    term tells of the label alone."""
    def part(seen, all_seen, share):
        return F.when(seen > 0, seen * F.log(seen / (all_seen * F.lit(share)))).otherwise(0.0)

    share, n, y = hits / rows, F.col("n"), F.col("hits")
    # Log-likelihood ratio of "the label depends on the term" over the two halves of the sample.
    ratio = 2 * (part(y, n, share) + part(n - y, n, 1 - share)
                 + part(hits - y, rows - n, share) + part((rows - n) - (hits - y), rows - n, 1 - share))
    odds = F.log((y + 0.5) / (n - y + 0.5)) - F.log((hits - y + 0.5) / ((rows - n) - (hits - y) + 0.5))
    common = (F.col("term") < 1 << BUCKET_BITS) & (n >= COMMON * rows)
    found = (sample.mapInArrow(_count, "term int, n long, hits long").groupBy("term")
             .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).filter(n >= MIN_ROWS)
             .select("term", odds.alias("odds"), (ratio >= MIN_RATIO).alias("alone"), common.alias("common"))
             .filter("alone OR common").collect())
    found.sort()
    return (np.array([r.term for r in found], np.int32), np.array([r.odds for r in found], np.float32),
            np.array([r.alone for r in found], bool))


def _telling_in_pairs(x: list[np.ndarray], label: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which of ``words`` (places of terms) have a partner beside which texts bear the label more or less
    often than the two words' own odds add up to."""
    place = np.full(int(words.max(initial=-1)) + 1, -1)
    place[words] = np.arange(len(words))
    both = np.zeros((2, len(words), len(words)), np.float32)  # texts with both words, and those with the label
    for k in range(0, len(x), BATCH):
        dense = np.zeros((len(x[k:k + BATCH]), len(words)), np.float32)
        for row, terms in enumerate(x[k:k + BATCH]):
            own = place[terms[terms < len(place)]]
            dense[row, own[own >= 0]] = 1
        both[0] += dense.T @ dense
        marked = dense[label[k:k + BATCH] > 0]
        both[1] += marked.T @ marked
    found = np.zeros(len(words), bool)
    alone = np.log((np.diagonal(both[1]) + 0.5) / (np.diagonal(both[0]) - np.diagonal(both[1]) + 0.5))
    base = np.log(label.sum() / (len(label) - label.sum()))
    for i in range(len(words)):
        n, y = both[0, i].astype(float), both[1, i].astype(float)
        expected = 1 / (1 + np.exp(-np.clip(alone[i] + alone - base, -30, 30)))
        ratio = 2 * (y * np.log(np.maximum(y, 1e-9) / np.maximum(n * expected, 1e-9))
                     + (n - y) * np.log(np.maximum(n - y, 1e-9) / np.maximum(n * (1 - expected), 1e-9)))
        partners = (ratio >= MIN_RATIO) & (n >= MIN_ROWS)
        partners[i] = False
        found |= partners
    return found


def _positions(terms: np.ndarray) -> np.ndarray:
    """For each bucket its place among ``terms``, or -1."""
    table = np.full(1 << TERM_BITS, -1, np.int32)
    table[terms] = np.arange(len(terms))
    return table


def _inputs(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    text, term = text_terms(data, offsets, table)
    return text, table[term]


def _train(x: list[np.ndarray], label: np.ndarray, inputs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Logistic loss, AdaGrad over shuffled batches."""
    random = np.random.default_rng(7)
    bias, linear = np.zeros(1, np.float32), np.zeros(len(inputs), np.float32)
    factors = random.normal(0, 0.01, (len(inputs), FACTORS)).astype(np.float32)
    seen = [np.full_like(p, 1e-6) for p in (bias, linear, factors)]
    for _ in range(EPOCHS):
        order = random.permutation(len(x))
        for k in range(0, len(order), BATCH):
            own = order[k:k + BATCH]
            dense = np.zeros((len(own), len(inputs)), np.float32)
            for row, i in enumerate(own):
                dense[row, x[i]] = inputs[x[i]]
            summed = dense @ factors
            error = (1 / (1 + np.exp(-_logit(dense, summed, bias, linear, factors))) - label[own]) / len(own)
            gradients = (error.sum(keepdims=True), dense.T @ error + DECAY * linear,
                         dense.T @ (error[:, None] * summed)
                         - ((dense ** 2).T @ error)[:, None] * factors + DECAY * factors)
            for p, g, s in zip((bias, linear, factors), gradients, seen):
                s += g * g
                p -= RATE * g / np.sqrt(s)
    return float(bias[0]), linear, factors


def _logit(dense, summed, bias, linear, factors):
    pairs = 0.5 * ((summed ** 2).sum(axis=1) - (dense ** 2) @ (factors ** 2).sum(axis=1))
    return np.clip(bias + dense @ linear + pairs, -30, 30)


def fit(documents: DataFrame, labels: DataFrame, label: str, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Train on at most ``sample_rows`` labelled rows, chosen by a hash of their id."""
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # At most sample_rows ids.
    sample = documents.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows, hits = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < hits < rows:
        return None
    terms, odds, alone = _candidate_terms(sample, rows, hits)
    table = _positions(terms)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                text, place = _inputs(data, offsets, table)
                cuts = np.searchsorted(text, np.arange(1, last - first))
                own = [part.tobytes() for part in np.split(place, cuts)]
                yield pa.record_batch([batch["label"].slice(first, last - first), pa.array(own, pa.binary())],
                                      ["label", "terms"])

    data = sorted((r.label, bytes(r.terms)) for r in sample.mapInArrow(vectors, "label int, terms binary").collect())
    x = [np.frombuffer(own, np.int32) for _, own in data]
    label = np.array([mark for mark, _ in data], np.float32)
    words = np.flatnonzero(terms < 1 << BUCKET_BITS)
    use = alone.copy()
    use[words] |= _telling_in_pairs(x, label, words)
    place = np.where(use, np.cumsum(use) - 1, -1)
    x = [own[own >= 0] for own in (place[terms_of] for terms_of in x)]
    inputs = np.where(np.abs(odds) < 1, np.float32(1), odds)[use]
    return Model(terms[use], inputs, *_train(x, label, inputs))


def score(documents: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score) of every document, scored over its whole text."""
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _positions(model.terms)
        linear = model.linear * model.inputs
        vectors = model.factors * model.inputs[:, None]
        squares = (vectors ** 2).sum(axis=1)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                text, place = _inputs(data, offsets, table)
                n = last - first
                total = np.bincount(text, weights=linear[place] - 0.5 * squares[place], minlength=n).astype(float)
                for k in range(vectors.shape[1]):
                    total += 0.5 * np.bincount(text, weights=vectors[place, k], minlength=n) ** 2
                value = 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))
                yield pa.record_batch([batch["doc_id"].slice(first, n), pa.array(value, pa.float64())],
                                      ["doc_id", "score"])

    return documents.select("doc_id", F.lower("text").alias("text")).mapInArrow(predict, "doc_id long, score double")
