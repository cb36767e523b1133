"""How fingerprints follow an edit: each document beside a half-replaced copy and another document.

The copy's second half is replaced by the beginning of the next document, in descending order of
ids. Documents are split into ranges of ids; the first document of each range is also copied to the
end of the range before it. So one shuffle brings every document and its successor together, and no
task holds more than a few texts at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_digest.llm import fingerprints

#: Rows worked on at a time.
ROWS = 500

SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def in_ranges(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` by range and descending ``key``, null last, with the column ``copied``: true for a
    row that is only there as the successor of its range's last row. The first row of all follows
    the last one."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(key).dropna().approxQuantile(key, [k / ranges for k in range(ranges + 1)], 0.001)
    splits = [float("-inf"), *sorted({0.0, *cuts}), float("inf")]
    place = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        rows.withColumn("place", place)).withColumn("range", F.col("range").cast("int")).drop("place")
    # One head for each range; the number of ranges is a setting.
    heads = rows.groupBy("range").agg(F.max(key)).orderBy("range").collect()
    above = [(r, head, heads[(k + 1) % len(heads)][0]) for k, (r, head) in enumerate(heads)]
    targets = rows.sparkSession.createDataFrame(above, "own int, head long, target int")
    own = F.struct(F.col("range"), F.lit(False).alias("copied"))
    copy = F.struct(F.col("target").alias("range"), F.lit(True).alias("copied"))
    return (rows.join(F.broadcast(targets), (F.col("range") == F.col("own")) & F.col(key).eqNullSafe(F.col("head")),
                      "left")
            .withColumn("to", F.explode(F.when(F.col("target").isNull(), F.array(own)).otherwise(F.array(own, copy))))
            .drop("range", "own", "head", "target").select("*", "to.*").drop("to")
            .repartition(ranges, "range").sortWithinPartitions("range", "copied", F.col(key).desc_nulls_last()))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []  # the last document so far, whose successor is still to come
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            some = batch.slice(first, ROWS)
            rows = waiting + list(zip(*(some[c].to_pylist() for c in ("doc_id", "text", "copied"))))
            ids, copied = [r[0] for r in rows], [r[2] for r in rows]
            texts = [r[1] or "" for r in rows]
            waiting = rows[-1:]
            own = [k for k in range(len(rows) - 1) if not copied[k]]
            if not own:
                continue
            edited = [texts[k][:len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][:len(texts[k]) // 2] for k in own]
            signed = fingerprints.signatures(pa.array(texts, pa.string()))
            signed_edited = fingerprints.signatures(pa.array(edited, pa.string()))
            after = signed[[k + 1 for k in own]]
            signed = signed[own]
            yield pa.record_batch([
                pa.array([ids[k] for k in own], pa.int64()),
                pa.array([len(texts[k]) for k in own], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                pa.array([fingerprints.as_text(x) for x in signed]),
                pa.array([fingerprints.as_text(x) for x in signed_edited]),
                pa.array(fingerprints.likeness(signed, signed_edited)),
                pa.array(fingerprints.likeness(signed, after))], [c.split()[0] for c in SCHEMA.split(", ")])


def compare(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document and its edited copy, and their likeness: ``near_edited`` to the
    copy, ``near_next`` to the next document. An only document is its own successor."""
    return in_ranges(documents.select("doc_id", "text"), "doc_id").select("doc_id", "text", "copied") \
        .mapInArrow(_compare, SCHEMA)
