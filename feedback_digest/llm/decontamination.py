"""Documents that hold benchmark items, word for word or paraphrased.

An item is found where the longest common subsequence of words covers most of it, or a good part of
it while its last sentence, its answer, stands there as it is. A text with so many words of an item
also has some of its rarest ones, so only places with enough of these are compared. This loses no
match, whatever stands around it and however frequent words are. A copy may be longer than the item
by half of its words, or by ``STEP`` words if that is less.

How near a match is in meaning is told by cosine: items and documents are cut into overlapping
passages, each a TF-IDF vector of its words with document frequencies from the whole corpus, and a
distributed randomised SVD of the benchmark's passages gives the latent space in which they are
compared. The cosine rules nothing out.

Documents never meet in a join or shuffle, so an item copied into a third of them costs the same
everywhere. What each task holds grows with the benchmark alone; a benchmark of more than
``ITEMS_AT_ONCE`` items is searched for in several passes. Null and empty texts match nothing, nor
do items without words. Equal items are reported each.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_digest.llm.byte_words import ALPHANUMERIC, text_blocks, word_hashes

WIDTH, STEP = 32, 16
BUCKET_BITS = 17
RANK = 256
ITEMS_AT_ONCE = 20_000
#: Least part of an item's words in common: alone, and if its answer is there too.
MIN_COMMON, MIN_COMMON_WITH_ANSWER = 0.75, 0.5

FOUND = "doc_id long, item_id long, cosine double, common double, answer boolean"


class Item(NamedTuple):
    item_id: int
    words: np.ndarray
    answer: np.ndarray


class Index(NamedTuple):
    items: list[Item]
    weight: np.ndarray    # idf of each bucket
    known: np.ndarray     # row of each bucket in ``space``, or -1
    space: np.ndarray     # known bucket by latent dimension
    passages: np.ndarray  # item passage by latent dimension, unit length
    owner: np.ndarray     # item of each passage
    rare: np.ndarray      # rare words of items, ascending, one entry for each item that has the word
    holder: np.ndarray    # item of each entry of ``rare``
    least: np.ndarray     # rare words that every match of an item has
    reach: np.ndarray     # words before and after a rare one that may belong to the same copy


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _starts(n: int) -> np.ndarray:
    """First words of the passages of a text with ``n`` words; the last one reaches its end."""
    return np.append(np.arange(0, max(n - WIDTH, 0), STEP), max(n - WIDTH, 0))


def _words(text: str) -> np.ndarray:
    blocks = [word_hashes(data, offsets, ALPHANUMERIC)[0] for _, _, data, offsets in text_blocks(pa.array([text]))]
    return np.concatenate(blocks)


def _item(item_id: int, text: str | None) -> Item:
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n+", text or "") if s.strip()]
    return Item(item_id, _words(text or ""), _words(sentences[-1] if len(sentences) > 1 else ""))


def document_frequencies(documents: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and how many have each hashed word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                words, before, _ = word_hashes(data, offsets, ALPHANUMERIC)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
                pairs = np.unique((text << BUCKET_BITS) + _bucket(words))
                total += np.bincount(pairs & ((1 << BUCKET_BITS) - 1), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    # A fixed number of rows, however large the corpus is.
    for bucket, n in documents.select("text").mapInArrow(count, "bucket long, n long") \
            .groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return documents.count(), counts


def _vectors(words: np.ndarray, weight: np.ndarray, known: np.ndarray, size: int) -> np.ndarray:
    """TF-IDF vectors of a text's passages over the known buckets."""
    starts = _starts(len(words))
    out = np.zeros((len(starts), size), np.float32)
    bucket = _bucket(words)
    for k, s in enumerate(starts):
        own = bucket[s:s + WIDTH]
        np.add.at(out[k], known[own], weight[own])
    return out


def _summed(rows: DataFrame, multiply: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum over all texts of ``rows`` of what ``multiply`` makes of their words, added up per task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            for text in batch["text"].to_pylist():
                if len(words := _words(text or "")):
                    total += multiply(words)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = rows.select("text").mapInArrow(add, "total binary").toLocalIterator()
    return functools.reduce(np.add, (np.frombuffer(p.total, np.float32).reshape(shape) for p in parts),
                            np.zeros(shape, np.float32))


def latent_space(texts: DataFrame, weight: np.ndarray, known: np.ndarray, size: int, rank: int) -> np.ndarray:
    """Right singular vectors of the texts' TF-IDF passages, by the randomised range finder of
    Halko, Martinsson and Tropp with one power iteration. Each task multiplies its own rows."""
    basis = np.random.default_rng(7).normal(size=(size, min(rank, size))).astype(np.float32)
    for _ in range(2):

        def multiply(words: np.ndarray, basis: np.ndarray = basis) -> np.ndarray:
            rows = _vectors(words, weight, known, size)
            return rows.T @ (rows @ basis)

        basis = np.linalg.qr(_summed(texts, multiply, basis.shape))[0].astype(np.float32)
    return basis


def build_index(benchmark: DataFrame, weight: np.ndarray, rank: int = RANK) -> Index | None:
    items = [x for x in (_item(*r) for r in benchmark.select("item_id", "text").collect()) if len(x.words)]
    if not items:
        return None
    vocabulary = np.unique(_bucket(np.concatenate([x.words for x in items])))
    known = np.full(1 << BUCKET_BITS, -1, np.int32)
    known[vocabulary] = np.arange(len(vocabulary))
    space = latent_space(benchmark, weight, known, len(vocabulary), rank)
    passages = [_vectors(x.words, weight, known, len(vocabulary)) @ space for x in items]
    owner = np.repeat(np.arange(len(items)), [len(p) for p in passages])
    return Index(items, weight, known, space, _unit(np.concatenate(passages)), owner, *_rare_words(items, weight))


def _rare_words(items: list[Item], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The last four fields of the index.

    A match has at least ``need`` of an item's n words, so it lacks n - need at most, and has
    ``least`` of any n - need + least of them.
    """
    rare, least, reach = [], [], []
    for item in items:
        n = len(item.words)
        need = math.ceil(n * (MIN_COMMON_WITH_ANSWER if len(item.answer) else MIN_COMMON))
        least.append(-(-need // 4))
        reach.append(n + min(n // 2, STEP))
        by_weight = np.argsort(-weight[_bucket(item.words)], kind="stable")
        rare.append(np.unique(item.words[by_weight[:n - need + least[-1]]]))
    holder = np.repeat(np.arange(len(items)), [len(r) for r in rare])
    words = np.concatenate(rare)
    order = np.argsort(words, kind="stable")
    return words[order], holder[order], np.array(least), np.array(reach)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one big-integer step for each word of ``text``."""
    return _common(_places(item), len(item), text.tolist())


def _places(item: np.ndarray) -> dict[int, int]:
    """For each word of an item, the bits of its places."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    return places


def _common(places: dict[int, int], length: int, text: list[int]) -> int:
    full = (1 << length) - 1
    row = full
    for word in text:
        if word in places and (hit := row & places[word]):
            row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


def _contains(text: np.ndarray, part: np.ndarray) -> bool:
    if not 0 < len(part) <= len(text):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(text, len(part)) == part).all(axis=1).any())


def _candidates(words: np.ndarray, before: np.ndarray, index: Index, rare: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, item, first word and word after the last of each place with enough rare words of an
    item. ``rare`` tells the buckets that have such words."""
    at = np.flatnonzero(rare[_bucket(words)])
    first, last = (np.searchsorted(index.rare, words[at], side=side) for side in ("left", "right"))
    n = last - first
    at = np.repeat(at, n)
    item = index.holder[np.arange(len(at)) + np.repeat(first - np.cumsum(n) + n, n)]
    key = np.sort(item * len(words) + at)
    item, at = np.divmod(key, max(len(words), 1))
    text = np.searchsorted(before, at, side="right") - 1
    # A copy has ``least`` rare words or more in a row, so every ``least``-th of a text is enough.
    new = np.ones(len(key), bool)
    new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1])
    rank = np.arange(len(key)) - np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    chosen = (rank + 1) % index.least[item] == 0
    item, at, text = item[chosen], at[chosen], text[chosen]
    start = np.maximum(at - index.reach[item], before[text])
    end = np.minimum(at + index.reach[item] + 1, before[text + 1])
    base = item * len(words)
    enough = np.searchsorted(key, base + end) - np.searchsorted(key, base + start) >= index.least[item]
    return text[enough], item[enough], start[enough], end[enough]


def _cosine(words: np.ndarray, which: int, index: Index) -> float:
    """Greatest cosine between a passage of ``words`` and one of an item."""
    width = min(WIDTH, len(index.items[which].words))
    bucket = _bucket(words)
    known = index.known[bucket]
    latent = np.where(known >= 0, index.weight[bucket], 0)[:, None] * index.space[known]
    sums = np.concatenate([np.zeros((1, latent.shape[1])), np.cumsum(latent, axis=0, dtype=np.float64)])
    width = min(width, len(words))
    return float((_unit(sums[width:] - sums[:-width]) @ index.passages[index.owner == which].T).max())


def _search(documents: DataFrame, index: Index) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = np.zeros(1 << BUCKET_BITS, bool)
        rare[_bucket(index.rare)] = True
        places = functools.cache(lambda which: _places(index.items[which].words))
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            out = []
            for first, _, data, offsets in text_blocks(batch["text"]):
                words, before, _ = word_hashes(data, offsets, ALPHANUMERIC)
                best: dict[tuple[int, int], tuple[float, bool, int, int]] = {}
                for text, which, a, b in zip(*(c.tolist() for c in _candidates(words, before, index, rare))):
                    item = index.items[which]
                    common = _common(places(which), len(item.words), words[a:b].tolist()) / len(item.words)
                    if common < (MIN_COMMON_WITH_ANSWER if len(item.answer) else MIN_COMMON):
                        continue
                    answer = _contains(words[a:b], item.answer)
                    if answer or common >= MIN_COMMON:
                        best[text, which] = max(best.get((text, which), (0.0, False, 0, 0)), (common, answer, a, b))
                out += [(ids[first + text], index.items[which].item_id, _cosine(words[a:b], which, index), common, answer)
                        for (text, which), (common, answer, a, b) in best.items()]
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], ["doc_id", "item_id", "cosine", "common", "answer"])

    return documents.select("doc_id", "text").mapInArrow(search, FOUND)


def find_contaminated(documents: DataFrame, benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """One row for each document and benchmark item found in it: cosine of the nearest passages,
    part of the item's words in common, and whether the item's last sentence is there."""
    spark = documents.sparkSession
    documents = documents.select("doc_id", F.lower("text").alias("text"))
    benchmark = benchmark.select("item_id", F.lower("text").alias("text"))
    rows, counts = document_frequencies(documents)
    weight = np.log((rows + 1) / (counts + 1)).astype(np.float32) + np.float32(0.01)
    parts = -(-max(benchmark.count(), 1) // items_at_once)
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    indexes = [build_index(benchmark.filter(part == k) if parts > 1 else benchmark, weight) for k in range(parts)]
    found = [_search(documents, index) for index in indexes if index is not None]
    return functools.reduce(DataFrame.unionAll, found, spark.createDataFrame([], FOUND))
