"""Groups of documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Documents with equal sets are folded into one representative first. Bands of min-hashes then bring
similar sets into common buckets. Each set in a bucket is compared with the bucket's first one, and
true links join them into components: a family of thousands of near copies costs one comparison for
each copy. What is left are pairs of a bucket's other members that aren't yet in one component. They
go through a token-group matrix: similar sets form groups, each group keeps the union of its
members' tokens, and a set is compared with the members of a group only if enough of its own tokens
are in that union. Tokens here are sampled: one min-hash of the set for each of ``TOKENS`` hash
functions. A large bucket is split into blocks and every pair of blocks is a task of its own.

Every link is verified on the full sets. A pair at the threshold fails to meet in a bucket, or fails
the bound, with a probability below 1e-6, and other pairs are less likely to.

A document with fewer words than a shingle has its whole sequence as its only shingle. One without
words, or null, has an empty set and is linked with nothing. Rows with equal ids are one document: they
share the group of the smallest id that any of them reaches. A row without an id is in no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_digest.llm.byte_words import mix, shingles, text_blocks, word_hashes
from feedback_digest.llm.grouped import groups
from feedback_digest.llm.tables import small, stored
from feedback_digest.operators.graphs import connected_components

WORDS = 5
#: Least similarity, in hundredths.
PERCENT = 80
BANDS, BAND_ROWS = 48, 5
TOKENS = 480
#: Least number of common tokens: five standard deviations below the mean at the threshold.
MIN_COMMON = int(TOKENS * 0.8 - 5 * (TOKENS * 0.8 * 0.2) ** 0.5)
GROUP = 32
BLOCK = 2048

SIGNED = "doc_id long, n long, low long, high long, tokens binary, marks binary, bands array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(3)
    factor = random.integers(0, 1 << 31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    mask = random.integers(0, 1 << 32, TOKENS, dtype=np.uint32)
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch["text"]):
            words, before, _ = word_hashes(data, offsets)
            sets, at = shingles(words, before, WORDS)
            n = np.diff(at)
            full = np.flatnonzero(n)
            tokens = np.zeros((len(n), TOKENS), np.uint8)
            bands = np.zeros((len(n), BANDS), np.uint64)
            low, high = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
            if len(full):
                starts, short = at[full], (sets >> np.uint64(32)).astype(np.uint32)
                low[full] = np.add.reduceat(sets, starts)
                high[full] = np.add.reduceat(mix(sets), starts)
                for k in range(TOKENS):
                    least = np.minimum.reduceat((short ^ mask[k]) * factor[k], starts)
                    tokens[full, k] = mix(least.astype(np.uint64)) >> np.uint64(56)
                    if k < BANDS * BAND_ROWS:
                        band = k // BAND_ROWS
                        bands[full, band] = mix(bands[full, band] + least + np.uint64(k + 1))
            marks = (bands >> np.uint64(32)).astype("<u4")
            yield pa.record_batch([
                batch["doc_id"].slice(first, last - first), pa.array(n, pa.int64()),
                pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                pa.array([x.tobytes() for x in tokens], pa.binary()), pa.array([x.tobytes() for x in marks], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel())],
                [c.split()[0] for c in SIGNED.split(", ")])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch["text"]):
            words, before, _ = word_hashes(data, offsets)
            found, at = shingles(words, before, WORDS)
            yield pa.record_batch([batch["doc_id"].slice(first, last - first),
                                   pa.ListArray.from_arrays(at.astype(np.int32), found.view(np.int64))],
                                  ["doc_id", "shingles"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(one, "a").join(two, "b").filter(100 * common >= PERCENT * union).select("a", "b")


def _open_groups(tokens: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of similar rows of ``tokens`` with the queries that may be linked to a member."""
    order = np.lexsort(tokens[:, :8].T[::-1])
    place = np.arange(TOKENS)
    for first in range(0, len(order), GROUP):
        members = order[first:first + GROUP]
        if len(order) <= GROUP:
            yield members, np.arange(len(queries))
            continue
        union = np.zeros((TOKENS, 256), bool)
        union[place, tokens[members]] = True
        bound = union[place, queries].sum(axis=1)
        yield members, np.flatnonzero(bound >= MIN_COMMON)


def _pairs_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different components with enough common tokens, each from its first common band."""
    for rows in groups(batches, ["bucket", "one", "two"]):
        ids, part, n, band, block, one, two = (
            rows[c].to_numpy() for c in ("doc_id", "component", "n", "band", "block", "one", "two"))
        tokens = np.frombuffer(b"".join(rows["tokens"].to_pylist()), np.uint8).reshape(-1, TOKENS)
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), "<u4").reshape(-1, BANDS)
        left, right = np.flatnonzero(block == one[0]), np.flatnonzero(block == two[0])
        found: list[np.ndarray] = []
        for members, near in _open_groups(tokens[left], tokens[right]):
            members, near = left[members], right[near]
            for m in members:
                other = near[(part[near] != part[m]) & (100 * np.minimum(n[near], n[m]) >= PERCENT * np.maximum(n[near], n[m]))]
                if one[0] == two[0]:
                    other = other[ids[other] > ids[m]]
                other = other[(tokens[other] == tokens[m]).sum(axis=1) >= MIN_COMMON]
                other = other[~(marks[other, :band[0]] == marks[m, :band[0]]).any(axis=1)]
                if len(other):
                    found.append(np.stack([np.minimum(ids[other], ids[m]), np.maximum(ids[other], ids[m])]))
        if found:
            pairs = np.concatenate(found, axis=1)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _bucket_pairs(buckets: DataFrame, signed: DataFrame, components: DataFrame) -> DataFrame:
    """Candidate pairs inside buckets that hold several components besides their first member."""
    rest = (buckets.filter("size > 2 AND doc_id != first")
            .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (rest.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .filter("least != most").select("bucket"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    return (rest.join(mixed, "bucket", "left_semi").withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(other))
            .select("bucket", "band", "doc_id", "component", "block", F.least("block", "other").alias("one"),
                    F.greatest("block", "other").alias("two"))
            .join(signed.select("doc_id", "n", "tokens", "marks"), "doc_id")
            .repartition("bucket", "one", "two").sortWithinPartitions("bucket", "one", "two")
            .mapInArrow(_pairs_in_buckets, "a long, b long").distinct())


def link_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the size of each document's set and the smallest id that
    it reaches by links, itself included."""
    signed = stored(documents.select("doc_id", "text").mapInArrow(_signatures, SIGNED), "signatures")
    key = ["n", "low", "high"]
    classes = signed.filter("n > 0").groupBy(key).agg(F.min("doc_id").alias("first"))
    members = stored(signed.filter("n > 0").select("doc_id", *key).join(classes, key)
                     .groupBy("doc_id").agg(F.min("first").alias("first")), "equal-sets")
    single = signed.join(members.filter("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    banded = single.select("doc_id", F.posexplode("bands").alias("band", "mark")).select(
        "doc_id", "band", F.xxhash64("band", "mark").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size"), F.min("doc_id").alias("first")).filter("size > 1")
    buckets = stored(banded.join(sizes, "bucket"), "buckets")

    ids = small(stored(buckets.select("doc_id").distinct(), "ids"))
    sets = stored(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")
                  .mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingles")
    firsts = buckets.filter("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(_verified(firsts, sets), "links")
    more = _verified(_bucket_pairs(buckets, signed, connected_components(links, "a", "b")), sets)
    components = connected_components(links.unionByName(more), "a", "b").select(
        F.col("node").alias("first"), "component")
    return (signed.select("doc_id", F.col("n").alias("n_shingles")).join(members, "doc_id", "left")
            .join(components, "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))
