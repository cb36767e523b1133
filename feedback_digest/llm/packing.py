"""Training sequences filled from several sources in fixed proportions.

Every source is a queue of documents. Deficit round-robin serves the queues: in each window of
``window`` tokens a source may send its share of them, plus what it sent too little before; a
document that overdraws the allowance is sent whole and the debt is carried to the next windows.
So each window, and nearly each sequence in it, keeps the target proportions, which are by default
those of the whole corpus, so that all queues run dry together.

The corpus is split into lanes of about ``lane`` tokens with documents of all sources. A lane takes
over what its predecessors owe each source. Because a queue's documents are served in order, the
window in which a document is sent follows from the tokens before it in its queue: round-robin is
two running sums, over one source of a lane and over the lane, and no task holds more than a lane.

The tokens of a lane are cut into sequences of ``length``; only a lane's last one may be short. Each
token is in exactly one piece. A null text is an empty one, with the end token alone. A null source
is a source of its own. Equal rows are packed each. An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedback_digest.llm import tokens
from feedback_digest.llm.tables import stored

LENGTH = 2048
WINDOW_TOKENS = 32 * LENGTH
LANE_TOKENS = 1 << 23
#: Rows of one Arrow batch that are worked on at a time.
ROWS = 500

ENCODED = "row long, doc_id long, source string, n long, ids binary"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def encoded(documents: DataFrame, ranks: str, end_id: int) -> DataFrame:
    """Each document's token ids with the end token, two bytes each, stored once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokens.load(ranks).n_vocab > 1 << 16:
            raise ValueError("ids of this vocabulary don't fit into two bytes")
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                some = batch.slice(first, ROWS)
                ids = [np.append(tokens.encode(text or "", ranks), end_id).astype("<u2")
                       for text in some["text"].to_pylist()]
                yield pa.record_batch([some["row"], some["doc_id"], some["source"],
                                       pa.array([len(x) for x in ids], pa.int64()),
                                       pa.array([x.tobytes() for x in ids], pa.binary())],
                                      ["row", "doc_id", "source", "n", "ids"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                            F.col("source").cast("string").alias("source"), "text")
    return stored(rows.mapInArrow(encode, ENCODED), "encoded")


def schedule(queues: DataFrame, window: int = WINDOW_TOKENS, lane: int = LANE_TOKENS,
             targets: dict[str, float] | None = None) -> DataFrame:
    """(row, lane, at): the lane of each document and the tokens before it there, from the columns
    row, source and n. ``targets``: each source's share; by default its share of all tokens."""
    by_source = queues.groupBy("source").agg(F.sum("n").alias("tokens"))
    total = by_source.agg(F.sum("tokens")).first()[0] or 0
    share = F.col("tokens") / F.lit(max(total, 1))
    if targets is not None:
        given = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
        share = F.coalesce(given[F.col("source")], share)
    lanes = max(1, total // lane)
    dealt = queues.select("row", "source", "n", F.pmod(F.xxhash64("row"), F.lit(lanes)).alias("lane"))

    sent = dealt.groupBy("lane", "source").agg(F.sum("n").alias("sent"))
    lane_total = F.sum("sent").over(Window.partitionBy("lane"))
    earlier = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    shares = by_source.select(F.col("source").alias("queue"), share.alias("share"))
    due = (sent.withColumn("lane_total", lane_total)
           .join(shares, F.col("source").eqNullSafe(F.col("queue")))
           .withColumn("owed", F.coalesce(F.sum(F.col("share") * F.col("lane_total") - F.col("sent"))
                                          .over(earlier), F.lit(0.0)))
           .select(F.col("lane").alias("due_lane"), "queue", "share", "owed"))

    in_queue = Window.partitionBy("lane", "source").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    in_lane = Window.partitionBy("lane").orderBy("turn", "source", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(in_queue), F.lit(0))
    return (dealt.withColumn("before", before)
            .join(due, (F.col("lane") == F.col("due_lane")) & F.col("source").eqNullSafe(F.col("queue")))
            .withColumn("turn", F.greatest(F.lit(0), F.floor(
                (F.col("before") - F.col("owed")) / (F.col("share") * F.lit(window)))))
            .withColumn("at", F.coalesce(F.sum("n").over(in_lane), F.lit(0)))
            .select("row", "lane", "at"))


def pack(documents: DataFrame, ranks: str, end_id: int, length: int = LENGTH, **plan) -> DataFrame:
    """One row per piece of a document: its ids (unsigned, 32 bits, little-endian) and its place in
    a sequence. ``plan``: the parameters of schedule()."""
    texts = encoded(documents, ranks, end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                out: list[tuple] = []
                for row in batch.slice(first, ROWS).to_pylist():
                    ids = np.frombuffer(row["ids"], "<u2").astype("<u4")
                    start = 0
                    while start < len(ids):
                        sequence, offset = divmod(row["at"] + start, length)
                        n = min(length - offset, len(ids) - start)
                        out.append((row["doc_id"], start, n, ids[start:start + n].tobytes(), len(ids),
                                    (row["lane"] << 32) + sequence, offset))
                        start += n
                columns = zip(*out)
                yield pa.record_batch([pa.array(c, pa.binary() if k == 3 else pa.int64())
                                       for k, c in enumerate(columns)],
                                      ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    places = schedule(texts.select("row", "source", "n"), **plan)
    return texts.select("row", "doc_id", "ids").join(places, "row").drop("row").mapInArrow(cut, PIECES)
