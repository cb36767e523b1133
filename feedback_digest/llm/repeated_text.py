"""Removal of every passage of 100 bytes that also starts earlier in the corpus.

Sorting all suffixes of a corpus would shuffle it many times over, so suffixes first meet by
anchors: in each window of 100 bytes the k-byte string with the least hash. Equal windows have equal
anchors at equal places. Neighbouring windows with one anchor form a segment, about one for each 40
bytes. Of equal segments only the first stays, which settles most repeats; those in one block of
texts are settled before the shuffle, so a passage that a third of all documents share reaches its
task once for each block. Suffixes are sorted only where different segments share an anchor, at the
edges of repeats. Where more than ``CROWD`` segments share one, as around a line that many documents
have, windows are compared by their hashes instead: first in stretches of ``STRETCH``, which settles most,
then one by one. The first of equal ones is found by
aggregates that tasks begin before the shuffle.

That sort is deep-shallow: a multikey sort orders the suffixes by eight-byte symbols down to a
shallow depth, and each group that is still tied there is split by a blind trie, which compares its
members with one of them and branches on the place and byte of the first difference. What is equal
down to 100 bytes is a repeat, and all but the first occurrence are covered.

Occurrences are ordered by doc_id and place, and judged on the input as it is. Texts are compared as
UTF-8 bytes, and no match reaches over the end of a document. Null texts are empty. Rows with equal
ids count as one document: they lose the same bytes and don't repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedback_digest.llm.byte_words import BLOCK_BYTES, hash_spans, mix, text_blocks
from feedback_digest.llm.grouped import groups
from feedback_digest.llm.tables import small, stored

LENGTH = 100
ANCHOR = 24
SHALLOW = 32
#: Suffixes sorted at once.
SUFFIXES = 400_000
#: Most segments with one anchor that are sorted together: about SUFFIXES suffixes.
CROWD = 10_000
#: Neighbouring windows of a crowd that are first looked at together.
STRETCH = 8

SEGMENTS = "doc_id long, anchor long, content long, start int, windows int, shift int, repeat boolean"
SPANS = "doc_id long, first int, last int"
REMOVED = "kept binary, kept_text string, removed array<struct<first:int,last:int>>"


def _least_anchor(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the place of its least one, the leftmost of equals."""
    bits = np.uint64(max(len(hashes), 2).bit_length())
    least = (hashes >> bits << bits) + np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if rest := width - size:
        least = np.minimum(least[:-rest], least[rest:])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _repeats(doc: np.ndarray, start: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which segments have an equal one at an earlier place among them."""
    order = np.lexsort((start, doc, content))
    ordered = content[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.zeros(len(order), bool)
    found[order] = (doc[order] != doc[head]) | (start[order] != start[head])
    return found


class Found(NamedTuple):
    """Segments in a piece of text: its bytes, and for each segment the document, its place there and in
    the piece, its number of windows, the hash of its anchor and where that lies in the first window,
    the hash of all its bytes, and whether an equal one is earlier in the same piece."""
    data: np.ndarray
    doc: np.ndarray
    place: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    shift: np.ndarray
    content: np.ndarray
    repeat: np.ndarray


def _in_pieces(batch: pa.RecordBatch) -> Iterator[Found]:
    ids = batch["doc_id"].to_numpy()
    for row, _, data, offsets in text_blocks(batch["text"]):
        # A longer text than a block comes alone; its pieces overlap, so that no window is lost.
        for piece in range(0, max(len(data) - LENGTH + 1, 0), BLOCK_BYTES):
            part = data[piece:piece + BLOCK_BYTES + LENGTH - 1]
            place = np.arange(len(part) - ANCHOR + 1)
            hashes = hash_spans(part, (place, place + ANCHOR))[0]
            anchor = _least_anchor(hashes, LENGTH - ANCHOR + 1)
            window = np.arange(len(anchor))
            text = np.searchsorted(offsets, window + piece, side="right") - 1
            inside = window + piece + LENGTH <= offsets[text + 1]
            window, anchor, text = window[inside], anchor[inside], text[inside]
            if not len(window):
                continue
            new = np.ones(len(window), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(window)))
            start, anchor, text = window[first], anchor[first], text[first]
            content = hash_spans(part, (start, start + count + LENGTH - 1))[0]
            content = mix(content + (anchor - start).astype(np.uint64))
            doc, place = ids[text + row], start + piece - offsets[text]
            yield Found(part, doc, place, start, count, hashes[anchor], anchor - start, content, _repeats(doc, place, content))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SEGMENTS.split(", ")]
    for found in (found for batch in batches for found in _in_pieces(batch)):
        # A settled segment needs no other one beside it and may go to any task.
        spread = mix(found.content + found.doc.astype(np.uint64) + (found.place.astype(np.uint64) << np.uint64(32)))
        yield pa.record_batch([
            pa.array(found.doc), pa.array(np.where(found.repeat, spread, found.anchor).view(np.int64)),
            pa.array(found.content.view(np.int64)), pa.array(found.place.astype(np.int32)),
            pa.array(found.windows.astype(np.int32)), pa.array(found.shift.astype(np.int32)),
            pa.array(found.repeat)], names)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each text."""
    for batch in batches:
        for row in range(len(batch)):
            text = (batch["text"][row].as_py() or "").encode()
            wanted = batch["segments"].slice(row, 1).flatten()
            start, count = wanted.field("start").to_numpy(), wanted.field("windows").to_numpy()
            parts = [text[s:s + n + LENGTH - 1] for s, n in zip(start.tolist(), count.tolist())]
            yield pa.record_batch([pa.array([batch["doc_id"][row].as_py()] * len(parts), pa.int64()),
                                   wanted.field("anchor"), wanted.field("start"), wanted.field("windows"),
                                   wanted.field("shift"), pa.array(parts, pa.binary())],
                                  ["doc_id", "anchor", "start", "windows", "shift", "content"])


def _stretches(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows with crowded anchors, in stretches that begin at common places beside their anchor: the
    hash of the bytes that all windows of the stretch would have, that of all its bytes, and that of
    each window."""
    for found in (found for batch in batches for found in _in_pieces(batch)):
        # Of equal segments in a piece, the first stands for all.
        wanted = np.isin(found.anchor, crowded) & ~found.repeat
        start, count, shift = found.start[wanted], found.windows[wanted], found.shift[wanted]
        segment = np.repeat(np.arange(len(start)), count)
        if not len(segment):
            continue
        step = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
        at, beside = start[segment] + step, shift[segment] - step
        new = np.ones(len(segment), bool)
        new[1:] = (segment[1:] != segment[:-1]) | (beside[1:] // STRETCH != beside[:-1] // STRETCH)
        first = np.flatnonzero(new)
        edges = np.append(first, len(segment))
        # Each window of a stretch has these bytes, so they are there even if the segment ends within it.
        common = at[first] + beside[first] % STRETCH
        common, whole, windows = hash_spans(found.data, (common, common + LENGTH - STRETCH + 1),
                                            (at[first], at[edges[1:] - 1] + LENGTH), (at, at + LENGTH))
        place = beside[first].astype(np.uint64)
        yield pa.record_batch([
            pa.array(mix(common + place // np.uint64(STRETCH)).view(np.int64)), pa.array(mix(whole + place).view(np.int64)),
            pa.array(found.doc[wanted][segment[first]]),
            pa.array((found.place[wanted][segment] + step)[first].astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(windows.view(np.int64)))],
            ["common", "whole", "doc_id", "start", "hashes"])


def _regrouped(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by group and keys, and the new group of each ordered row."""
    order = np.lexsort((*keys[::-1], group))
    new = np.ones(len(order), bool)
    new[1:] = False
    for column in (group, *keys):
        column = column[order]
        new[1:] |= column[1:] != column[:-1]
    return order, np.cumsum(new)


def _tied(group: np.ndarray) -> np.ndarray:
    """Rows, in order of their group, that share it with another one."""
    same = np.zeros(len(group) + 1, bool)
    same[1:-1] = group[1:] == group[:-1]
    return same[1:] | same[:-1]


def equal_suffixes(data: np.ndarray, suffix: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes (numbers of rows) that are equal to another one of their group in LENGTH bytes, and
    the number of the class of equal ones."""
    row = np.arange(len(suffix))
    symbols = np.lib.stride_tricks.sliding_window_view(data, 8)
    for depth in range(0, SHALLOW, 8):
        symbol = np.ascontiguousarray(symbols[suffix[row] + depth]).view(np.uint64).ravel()
        order, group = _regrouped(group, symbol)
        keep = _tied(group)
        row, group = row[order][keep], group[keep]
    tails = np.lib.stride_tricks.sliding_window_view(data, LENGTH - SHALLOW)
    found, classes, known = [], [], 0
    while len(row):
        # The first suffix of each group is the trie's leaf with which the others are compared.
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        leaf = np.repeat(row[first], np.diff(np.append(first, len(row))))
        differs = tails[suffix[row] + SHALLOW] != tails[suffix[leaf] + SHALLOW]
        equal = ~differs.any(axis=1)
        branch = differs.argmax(axis=1)
        byte = data[suffix[row] + SHALLOW + branch]
        same = equal & np.isin(group, group[equal & (row != leaf)])
        found.append(row[same])
        classes.append(group[same] + known)
        known += int(group[-1]) + 1
        row, group, branch, byte = row[~equal], group[~equal], branch[~equal], byte[~equal]
        order, group = _regrouped(group, branch, byte)
        keep = _tied(group)
        row, group = row[order][keep], group[keep]
    return np.concatenate(found or [row]), np.concatenate(classes or [group])


def _covered(rows: pa.Table) -> pa.RecordBatch | None:
    """Spans of segments with common anchors that an earlier occurrence covers."""
    ids, anchor, start, count, shift = (
        rows[c].to_numpy() for c in ("doc_id", "anchor", "start", "windows", "shift"))
    data = np.frombuffer(b"".join(rows["content"].to_pylist()), np.uint8)
    begins = np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1)
    segment = np.repeat(np.arange(len(ids)), count)
    step = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
    # Equal windows have their anchor at the same place.
    group = _regrouped(anchor[segment], shift[segment] - step)
    numbers = np.empty(len(segment), np.int64)
    numbers[group[0]] = group[1]
    row, same = equal_suffixes(data, begins[segment] + step, numbers)
    if not len(row):
        return None
    doc, place = ids[segment[row]], start[segment[row]] + step[row]
    order = np.lexsort((place, doc, same))
    doc, place, same = doc[order], place[order], same[order]
    head = np.maximum.accumulate(np.where(np.append(True, same[1:] != same[:-1]), np.arange(len(same)), 0))
    later = (doc != doc[head]) | (place != place[head])
    doc, place = doc[later], place[later]
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    if not len(doc):
        return None
    new = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1)
    return pa.record_batch([pa.array(doc[new]), pa.array(place[new].astype(np.int32)),
                            pa.array((place[last] + LENGTH).astype(np.int32))], ["doc_id", "first", "last"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, suffixes = [], 0
    for rows in groups(batches, ["anchor"]):
        waiting.append(rows)
        suffixes += len(rows) * (LENGTH - ANCHOR) // 2
        if suffixes >= SUFFIXES:
            if (spans := _covered(pa.concat_tables(waiting))) is not None:
                yield spans
            waiting, suffixes = [], 0
    if waiting and (spans := _covered(pa.concat_tables(waiting))) is not None:
        yield spans


def _bytes_of(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """``segments`` with their bytes as ``content``."""
    listed = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", "shift")).alias("segments"))
    return texts.join(listed, "doc_id").select("doc_id", "text", "segments").mapInArrow(
        _cut_out, "doc_id long, anchor long, start int, windows int, shift int, content binary")


def _shared(rows: DataFrame, key: str, first: str) -> DataFrame:
    """Keys that more than one place has, each with the first one."""
    place = F.struct("doc_id", first)
    return rows.groupBy(key).agg(F.min(place).alias("head"), F.max(place).alias("tail")).filter("head < tail").select(key, "head")


def _covered_in_crowds(crowded: DataFrame, texts: DataFrame) -> DataFrame:
    """Spans of windows that have an equal one at an earlier place, for anchors that many segments have.

    Texts are read again instead of being shuffled. Of equal stretches only the first is taken apart."""
    anchors = np.array([r.anchor for r in crowded.collect()], np.int64).view(np.uint64)
    stretches = stored(texts.mapInArrow(lambda batches: _stretches(batches, anchors),
                                        "common long, whole long, doc_id long, start int, hashes array<long>"), "stretches")
    shared = stretches.join(small(stored(_shared(stretches, "common", "start").select("common"), "common-stretches")),
                            "common", "left_semi").drop("common")
    judged = stored(shared.join(small(stored(_shared(shared, "whole", "start"), "first-stretches")), "whole", "left")
                    .withColumn("repeat", F.coalesce(F.struct("doc_id", "start") > F.col("head"), F.lit(False)))
                    .select("doc_id", "start", F.size("hashes").alias("windows"), "repeat",
                            F.when(~F.col("repeat"), F.col("hashes")).alias("hashes")), "judged-stretches")
    whole = judged.filter("repeat").select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + F.col("windows") + LENGTH - 1).alias("last"))
    windows = judged.filter("NOT repeat").select("doc_id", "start", F.posexplode("hashes").alias("step", "hash")) \
        .select("hash", "doc_id", (F.col("start") + F.col("step")).alias("first"))
    heads = small(stored(_shared(windows, "hash", "first"), "first-windows"))
    return whole.unionByName(windows.join(heads, "hash").filter(F.struct("doc_id", "first") > F.col("head")).select(
        "doc_id", "first", (F.col("first") + F.lit(LENGTH)).alias("last")))


def crowded_anchors(segments: DataFrame, crowd: int) -> DataFrame:
    """Anchors that more than ``crowd`` segments have: at most one for so many segments."""
    return stored(segments.groupBy("anchor").count().filter(F.col("count") > crowd).select("anchor"), "crowds")


def repeated_spans(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc_id, first, last): byte ranges [first, last) that an earlier occurrence covers. They may
    overlap and repeat."""
    texts = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    segments = texts.mapInArrow(_segments, SEGMENTS).repartition("anchor")
    place = F.struct("doc_id", "start")
    equal, related = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    judged = stored(segments.withColumn("head", F.min(place).over(equal))
                    .withColumn("mixed", F.min("content").over(related) != F.max("content").over(related))
                    .withColumn("repeat", F.col("repeat") | (place > F.col("head"))).filter("repeat OR mixed")
                    .drop("content", "head", "mixed"), "segments")
    whole = judged.filter("repeat").select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + F.col("windows") + LENGTH - 1).alias("last"))
    edges = judged.filter("NOT repeat")
    crowded = crowded_anchors(edges, crowd)
    few = edges.join(F.broadcast(crowded), "anchor", "left_anti")
    sorted_edges = _bytes_of(few, texts).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_edges, SPANS)
    spans = whole.unionByName(sorted_edges)
    return spans if crowded.isEmpty() else spans.unionByName(_covered_in_crowds(crowded, texts))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of the given byte ranges, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def remove_repeats(documents: DataFrame, columns: Sequence[str] = ("doc_id",),
                   results: Sequence[str] = ("kept", "kept_text", "removed")) -> DataFrame:
    """The given ``columns`` of each document and the chosen ``results``: ``kept``, its remaining bytes,
    ``kept_text``, the same without characters cut in half, and ``removed``, the byte ranges that went."""
    # Numbered names keep the given columns apart from the others.
    numbered = [f"column_{k}" for k in range(len(columns))]
    schema = StructType([*documents.select(*columns).toDF(*numbered).schema.fields,
                         *(field for field in StructType.fromDDL(REMOVED).fields if field.name in results)])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                some, kept, removed = batch.slice(at, 200), [], []
                for text, spans in zip(some["text"], some["spans"].to_pylist()):
                    data = (text.as_py() or "").encode()
                    runs = merged([(s["first"], s["last"]) for s in spans or []])
                    edges = [0, *(x for run in runs for x in run), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append([{"first": a, "last": b} for a, b in runs])
                made = {"kept": lambda: pa.array(kept, pa.binary()),
                        "kept_text": lambda: pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()),
                        "removed": lambda: pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))}
                yield pa.record_batch([*some.columns[2:], *(make() for name, make in made.items() if name in results)],
                                      schema.names)

    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    carried = [F.col(name).alias(number) for name, number in zip(columns, numbered)]
    return (documents.select("doc_id", "text", *carried).join(spans, "doc_id", "left")
            .select("text", "spans", *numbered).mapInArrow(remove, schema)
            .toDF(*columns, *schema.names[len(columns):]))
