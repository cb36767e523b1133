"""The dataset manifest against a plain Merkle tree. All records here are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedback_digest.llm import merkle_manifest as m

FIELDS = ["doc_id", "text", "n_chars"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root and, for each node, the hashes beside its way up."""
    beside, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(places):
            beside[k] += [nodes[other] for other in [place ^ 1] if other < len(nodes)]
        places = [place // 2 for place in places]
        nodes = [sha(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], beside


def documents(spark, rows):
    """Extra columns are named like those that the manifest uses inside."""
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars long, lang string, received long") \
        .withColumns({c: F.lit("x") for c in ("tree", "place", "hash", "item", "rank", "height", "block", "nodes", "part", "key")})


def test_proofs_match_a_plain_tree(spark):
    rng = random.Random(4)
    # One language needs three layers of blocks, the others one node, an odd number and a full block.
    sizes = {"en": m.BLOCK ** 2 // 64 + 3, None: 1, "": 7, "é": m.BLOCK, "z": 2}
    rows = [(k, rng.choice([None, "", "é" * (k % 50), f"text {k}"]), rng.choice([None, k]), lang)
            for k, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rows += [(None, None, None, "z"), rows[5][:3] + ("z",), rows[5][:3] + ("z",)]
    rng.shuffle(rows)
    got = m.manifest(documents(spark, [(*r, r[2]) for r in rows]), FIELDS, "lang", "doc_id").collect()

    by_lang = {}
    for *values, lang in rows:
        by_lang.setdefault(lang, []).append(((values[0] is not None, values[0] or 0), record(values), values[0]))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = {lang: tree([leaf for _, leaf, _ in sorted(by_lang[lang], key=lambda n: n[:2])]) for lang in langs}
    root, above = tree([subtrees[lang][0] for lang in langs])
    want = []
    for lang, upper in zip(langs, above):
        subroot, proofs = subtrees[lang]
        for (_, leaf, key), lower in zip(sorted(by_lang[lang], key=lambda n: n[:2]), proofs):
            want.append((str(key), leaf, subroot, root, "".join(lower + upper)))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.proof)) for r in got) \
        == sorted(want)
    assert all(r.verified and r.folded_root == root for r in got)


def test_changed_records_do_not_verify(spark):
    rows = [(k, f"text {k}", k, "en" if k % 3 else "de", k + (k % 5 == 0)) for k in range(40)]
    rows += [(40, "text", None, "en", None), (41, "text", None, "en", 1), (42, "text", 1, "en", None)]
    got = m.manifest(documents(spark, rows), FIELDS, "lang", "doc_id", {"n_chars": "received"}).collect()
    assert {r.doc_id for r in got if not r.verified} == {k for k in range(40) if k % 5 == 0} | {41, 42}
    assert len({r.root for r in got}) == 1 and all((r.folded_root == r.root) == r.verified for r in got)


@pytest.mark.parametrize("rows", [[], [(7, "one", 3, None, 3)]])
def test_none_and_one_record(spark, rows):
    got = m.manifest(documents(spark, rows), FIELDS, "lang", "doc_id").collect()
    assert [(r.leaf, r.proof) for r in got] == [(record(r[:3]), []) for r in rows]
    assert all(r.root == r.subroot == r.leaf for r in got)
