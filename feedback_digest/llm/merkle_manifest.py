"""Merkle manifest of a dataset: a hash that fixes every record, and each record's proof.

Records are leaves. Those of one group (a language, say) are ordered and hashed in runs of FANOUT
until one hash is left, the group's subroot; the subroots are hashed likewise to the root. Whoever
knows the root can check one record with the hashes beside its way up, and nothing else.

A leaf's rank in its group, written with one digit for each level, names its place in the tree.
Ranks that agree in all but the last LEVELS digits form a block, which is one row in the end:
grouping away the last digit, then the one before it, nests each run of nodes in its parent. What is
left of a block is its top hash, a leaf of the next, far smaller tree. From the topmost block down,
``transform`` then writes each node's proof into it and ``explode`` hands the nodes out, so records
never meet in a join; only whole blocks are joined with what lies above them.

Null fields count as '-', so they differ from empty ones. A null group is a group like any other and
comes first. Repeated records are leaves of their own. An empty table has no leaves and no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_digest.llm.tables import small, stored

#: Nodes in a run.
FANOUT = 2
#: Levels of a block: it holds FANOUT ** LEVELS nodes at most.
LEVELS = 8
BLOCK = FANOUT ** LEVELS

#: monotonically_increasing_id holds the partition above these bits.
PARTITION_BITS = 33

PROOF_TYPE = "array<struct<before:string,after:string>>"


def record_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of a record: each field as byte count, ':' and value, or '-' if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _matching(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on equal ``keys``, nulls included, with the keys of ``left``."""
    same = F.lit(True)
    for key in keys:
        same = same & left[key].eqNullSafe(right[key])
    return left.join(right, same).select(*[left[c] for c in left.columns],
                                         *[right[c] for c in right.columns if c not in keys])


def _ranked(nodes: DataFrame) -> DataFrame:
    """(tree, place, hash, item) with each node's ``rank`` in its tree and the tree's ``height``.

    The nodes are sorted over all partitions. A rank is the node's place in its partition plus the
    nodes of the same tree in earlier ones, which takes one row for each partition and tree.
    """
    order = ["tree", "place", "hash"]
    lined_up = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("position", F.monotonically_increasing_id())
                      .withColumn("part", F.shiftright("position", PARTITION_BITS)), "manifest-order")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lined_up.groupBy("tree", "part").agg(F.min("position").alias("first"), F.count("*").alias("n"))
             .select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(tree).alias("total")))
    return _matching(lined_up, small(stored(parts, "manifest-parts")), ["tree", "part"]).select(
        "tree", (F.col("position") + F.col("shift")).alias("rank"), _height(F.col("total")).alias("height"), "hash", "item")


def _height(leaves: Column) -> Column:
    """Levels above so many leaves: how often FANOUT must be multiplied to reach them."""
    powers = [FANOUT ** k for k in range(63) if FANOUT ** k < 2 ** 62]
    return F.size(F.filter(F.array(*[F.lit(p).cast("long") for p in powers]), lambda p: p < leaves))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of nodes (tree, rank, height, hash, item): its top ``hash`` and its
    ``nodes``, nested run by run. A tree that is lower than a block keeps its top hash as it is."""
    digits = [f"digit_{k}" for k in range(LEVELS)]
    rows = nodes.select(
        "tree", "height", F.floor(F.col("rank") / BLOCK).alias("block"),
        *[F.pmod(F.floor(F.col("rank") / FANOUT ** k), F.lit(FANOUT)).cast("int").alias(d) for k, d in enumerate(digits)],
        "hash", F.col("item").alias("nodes")).repartition("tree", "block")
    for level, digit in enumerate(digits):
        run = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "hash", "nodes")))
        rows = rows.groupBy("tree", "height", "block", *digits[level + 1:]).agg(run.alias("nodes"))
        joined = F.array_join(F.transform("nodes", lambda node: node["hash"]), "")
        rows = rows.withColumn("hash", F.when(F.col("height") > level, F.sha2(joined, 256))
                               .otherwise(F.col("nodes")[0]["hash"]))
    return rows


def _with_proofs(run: Column, above: Column, level: int) -> Column:
    """The items below a run of nodes, each with its proof: for every level from the bottom up, the
    hashes before and after it in its run. ``above`` is the proof of the run's parent."""
    def proof(node: Column) -> Column:
        def beside(chosen) -> Column:
            return F.array_join(F.transform(F.filter(run, chosen), lambda other: other["hash"]), "")

        step = F.struct(beside(lambda other: other["digit"] < node["digit"]).alias("before"),
                        beside(lambda other: other["digit"] > node["digit"]).alias("after"))
        # `above` stands here once only: each level repeats this expression.
        return F.concat(F.when(F.col("height") > level, F.array(step)).otherwise(F.array().cast(PROOF_TYPE)), above)

    if level == 0:
        return F.transform(run, lambda node: F.struct(node["nodes"].alias("item"), proof(node).alias("proof")))
    return F.flatten(F.transform(run, lambda node: _with_proofs(node["nodes"], proof(node), level - 1)))


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every tree, lowest first, and each tree's top as (tree, hash)."""
    nodes, layers = _ranked(nodes), []
    while True:
        layers.append(stored(_blocks(nodes), "manifest-blocks"))
        if layers[-1].filter("block > 0").isEmpty():
            return layers, layers[-1].select("tree", "hash")
        nodes = layers[-1].select("tree", F.col("block").alias("rank"),
                                  F.greatest(F.col("height") - LEVELS, F.lit(0)).alias("height"), "hash",
                                  F.struct("block").alias("item"))


def _handed_down(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Items of the lowest blocks with their proofs. ``tops`` has, for each tree, the ``proof`` of its
    top and further columns that all items of the tree get."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for depth in reversed(range(len(layers))):
        keys = ["tree", "block"]
        rest = [c for c in above.columns if c not in (*keys, "proof")]
        blocks = _matching(layers[depth].drop("hash"), above, keys)
        above = blocks.select("tree", *rest, F.explode(_with_proofs(F.col("nodes"), F.col("proof"), LEVELS - 1)).alias("node")) \
            .select("tree", *rest, "node.item.*", "node.proof")
    return above


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest(records: DataFrame, fields: Sequence[str], group: str, key: str,
             received: Mapping[str, str] | None = None) -> DataFrame:
    """Per record: its ``key``, ``leaf``, ``subroot``, ``root`` and ``proof`` (an array of the hashes
    ``before`` and ``after`` it on each level), and whether the record as received is the one that the
    manifest names: ``folded_root`` is what it leads to, ``verified`` tells if that is the root.

    ``received`` maps fields to the columns that hold them as received; other fields are unchanged.
    """
    received = received or {}
    leaf = record_hash([F.col(f) for f in fields])
    changed = F.lit(False)
    for field, column in received.items():
        changed = changed | ~F.col(field).eqNullSafe(F.col(column))
    as_received = F.when(changed, record_hash([F.col(received.get(f, f)) for f in fields]))
    leaves = stored(records.select(F.col(group).alias("tree"), F.col(key).alias("place"), leaf.alias("hash"),
                                   as_received.alias("received")), "manifest-leaves")
    layers, subroots = _grown(leaves.select(
        "tree", "place", "hash", F.struct(F.col("place").alias("key"), F.col("hash").alias("leaf"), "received").alias("item")))
    groups, root = _grown(subroots.select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), "hash",
        F.struct(F.col("tree").alias("member"), F.col("hash").alias("subroot")).alias("item")))
    tops = _handed_down(groups, root.select("tree", F.col("hash").alias("root"), F.array().cast(PROOF_TYPE).alias("proof"))) \
        .select(F.col("member").alias("tree"), "subroot", "root", "proof")
    folded = fold(F.coalesce("received", "leaf"), F.col("proof"))
    return (_handed_down(layers, tops).withColumn("folded_root", folded)
            .select(F.col("key").alias(key), "leaf", "subroot", "root", "proof", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof, from the bottom up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
