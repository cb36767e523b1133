"""Corpus operators on small tables against plain versions of what they compute.

All texts here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedback_digest.llm import (
    decontamination, edited_copies, fingerprints, jaccard_join, language_id, license_scan, packing,
    repeated_text, sharding, toxicity, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n string, size int, first string, component string"


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def table(spark, texts, langs=None, sources=None):
    """Documents with extra columns whose names operators use inside."""
    rows = [(k, t, (langs or {}).get(k), (sources or {}).get(k), "x", 1, "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank and very long texts, one word, exact and near copies, shared passages."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7))) for _ in range(900)]
    long = sentence(rng, words, 30_000)
    base = sentence(rng, words, 60).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (0, 30, 59)]
    passage = sentence(rng, words, 40)
    shared = [f"{sentence(rng, words, 9)} {passage} {sentence(rng, words, 7)}" for _ in range(5)]
    few = ["one", "ONE", "two words", "...", " \t\n"]
    return [None, "", *few, " ".join(base), *near, " ".join(base), *shared, long, long[:50_000],
            "ha " * 400, "é" * 333, *[sentence(rng, words, n) for n in (3, 5, 6, 200)], None]


OPERATORS = {
    "languages": lambda d: language_id.identify(d, language_id.fit(d, F.lit(True))),
    "fingerprints": edited_copies.compare,
    "near duplicates": jaccard_join.link_documents,
    "repeats": repeated_text.remove_repeats,
    "licences": license_scan.scan,
    "toxicity": lambda d: toxicity.score(d, toxicity.fit(d, d.select("doc_id", "size"), "size")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_every_document_gets_one_row(spark, texts, name):
    got = OPERATORS[name](table(spark, texts)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))


def test_near_duplicates_match_brute_force(spark, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(lower))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(sets)))

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(table(spark, texts)).collect()}
    assert got == {k: (len(s), root(k)) for k, s in enumerate(sets)}


def test_pairs_beyond_the_first_member_of_a_large_bucket():
    """Blocks and groups of tokens lose no pair with enough common tokens."""
    rng = np.random.default_rng(1)
    base = rng.integers(0, 256, (4, jaccard_join.TOKENS), dtype=np.uint8)
    tokens = np.repeat(base, 40, axis=0)
    change = rng.random(tokens.shape) < 0.08
    tokens[change] = rng.integers(0, 256, change.sum(), dtype=np.uint8)
    opened = {(int(m), int(q)) for members, near in jaccard_join._open_groups(tokens, tokens) for m in members for q in near}
    common = (tokens[:, None] == tokens[None]).sum(axis=2)
    assert {(int(a), int(b)) for a, b in zip(*np.nonzero(common >= jaccard_join.MIN_COMMON))} <= opened
    assert len(opened) < len(tokens) ** 2


def removed_by_brute_force(texts):
    seen, out = set(), []
    for text in texts:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if (part := data[k:k + 100]) in seen:
                gone.update(range(k, k + 100))
            seen.add(part)
        out.append(bytes(b for k, b in enumerate(data) if k not in gone))
    return out


def test_repeats_match_brute_force(spark, texts):
    got = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(table(spark, texts)).collect()}
    assert got == dict(enumerate(removed_by_brute_force(texts)))


def test_repeats_around_a_line_that_many_documents_have(spark):
    """No task sorts more segments with one anchor than allowed, and the result is the same."""
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(900)]
    line, passage = sentence(rng, words, 10), sentence(rng, words, 40)
    texts = [f"{sentence(rng, words, 20)} {(line, passage)[k % 2]} {sentence(rng, words, 20)}" for k in range(120)]
    docs = table(spark, texts)
    gone = [set() for _ in texts]
    for r in repeated_text.repeated_spans(docs, crowd=10).collect():
        gone[r.doc_id].update(range(r.first, r.last))
    kept = [bytes(b for k, b in enumerate(t.encode()) if k not in g) for t, g in zip(texts, gone)]
    assert kept == removed_by_brute_force(texts)
    segments = spark.createDataFrame([(k, k % 7 if k < 21 else 7) for k in range(60)], "doc_id long, anchor long")
    assert [r.anchor for r in repeated_text.crowded_anchors(segments, 10).collect()] == [7]


def test_repeats_over_pieces_of_a_long_text(spark, texts, monkeypatch):
    """Small blocks cut texts into many pieces; the result is the same."""
    import pyarrow as pa

    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 700)
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    found = pa.Table.from_batches(repeated_text._segments(iter([batch]))).to_pylist()
    windows = {(r["doc_id"], r["start"] + k) for r in found for k in range(r["windows"])}
    assert windows == {(d, k) for d, t in enumerate(texts) for k in range(len((t or "").encode()) - 99)}


def test_fingerprints_of_edited_copies(spark, texts):
    got = {r.doc_id: r for r in edited_copies.compare(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        text, after = text or "", texts[k - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[k].n_chars == len(text)
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[k].fingerprint == got[k].edited_fingerprint) or edited != text


def test_fingerprint_likeness_is_generalised_jaccard():
    import pyarrow as pa

    rng = random.Random(2)
    words = [f"w{k}" for k in range(400)]
    left = [rng.choice(words) for _ in range(600)]
    for share in (0.9, 0.5, 0.1):
        right = left[:int(600 * share)] + [rng.choice(words) for _ in range(600 - int(600 * share))]
        bags = []
        for text in (left, right):
            bag = {}
            for term in [*text, *zip(text, text[1:])]:
                bag[term] = bag.get(term, 0) + 1
            bags.append(bag)
        terms = {*bags[0], *bags[1]}
        exact = sum(min(b.get(t, 0) for b in bags) for t in terms) / sum(max(b.get(t, 0) for b in bags) for t in terms)
        a, b = fingerprints.signatures(pa.array([" ".join(left), " ".join(right)]))
        assert abs(fingerprints.likeness(a, b) - exact) < 0.2


def test_fingerprints_of_very_long_texts():
    """Texts without a common term are not alike, and half of the terms in common count as such."""
    import pyarrow as pa

    a, b = (" ".join(f"{name}{k}" for k in range(100_000)) for name in "ab")
    half = " ".join([a[:len(a) // 2], b[:len(b) // 2]])
    first, second, third = fingerprints.signatures(pa.array([a, b, half]))
    assert fingerprints.likeness(first, second) < 0.02
    assert abs(fingerprints.likeness(first, third) - 1 / 3) < 0.2


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_packing_round_trip(spark, texts):
    sources = {k: ["a", "b", None][k % 3] for k in range(len(texts))}
    got = packing.pack(table(spark, texts, sources=sources), ranks(), 1, length=64, window=256, lane=20_000).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        assert r.length == len(r.ids) // 4 and r.start == len(documents.get(r.doc_id, []))
        documents.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(texts)}
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == [0, *itertools.accumulate(n for _, n in sorted(pieces))][:-1]
        assert sum(n for _, n in pieces) <= 64
    lanes = len({r.sequence_id >> 32 for r in got})
    assert sum(sum(n for _, n in p) < 64 for p in sequences.values()) <= lanes


def test_windows_keep_the_proportions_of_sources(spark):
    rows = [(k, "ab"[k % 4 == 0], 10) for k in range(4000)]
    places = packing.schedule(spark.createDataFrame(rows, "row long, source string, n long"), window=400, lane=1 << 40)
    at = sorted((r.at, r.row) for r in places.collect())
    for k in range(0, len(at), 40):
        assert abs(sum(row % 4 == 0 for _, row in at[k:k + 40]) - 10) <= 1


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    words = {"xx": ["the", "and", "thing", "with", "over"], "yy": ["ßchen", "und", "über", "heit", "zung"]}
    texts = [sentence(rng, words[("xx", "yy")[k % 2]], rng.randint(3, 60)) for k in range(200)] + ["12 34 !", None, "—"]
    docs = table(spark, texts, langs={k: ("xx", "yy")[k % 2] for k in range(100)})
    got = {r.doc_id: r for r in language_id.identify(docs, language_id.fit(docs, F.lit(True))).collect()}
    assert all(got[k].lang_pred == ("xx", "yy")[k % 2] for k in range(200))
    assert [(got[k].lang_pred, got[k].score) for k in (200, 201, 202)] == [("und", 0.0)] * 3


def test_toxicity_learns_words_and_stems(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu") for b in ("ra", "ne", "so", "vi", "pe")]
    toxic = [k % 3 == 0 for k in range(600)]
    texts = [f"{sentence(rng, words, 20)} {'zorgul' + rng.choice('abcdef') if bad else ''}" for bad in toxic]
    docs = table(spark, [*texts, "ZORGULx kara", "kara lone", None])
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic) if k % 2], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels, "toxic")).collect()}
    assert all((got[k] >= 0.7) == bad for k, bad in enumerate(toxic))
    assert got[600] >= 0.7 > max(got[601], got[602])


def test_toxicity_learns_pairs_of_neutral_words(spark):
    """Made-up words: a text is marked if it has both or neither of two, so each alone tells nothing."""
    rng = random.Random(12)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu") for b in ("ra", "ne", "so", "vi", "pe")]
    pairs = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(3000)]
    texts = [f"{sentence(rng, words, 12)} {'brusk' * a} {sentence(rng, words, 4)} {'velmar' * b}" for a, b in pairs]
    labels = spark.createDataFrame([(k, int(a == b)) for k, (a, b) in enumerate(pairs) if k % 3], "doc_id long, toxic int")
    docs = table(spark, texts)
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels, "toxic")).collect()}
    held_out = range(0, 3000, 3)
    assert sum((got[k] >= 0.5) == (pairs[k][0] == pairs[k][1]) for k in held_out) > 0.95 * len(held_out)


def test_benchmark_items_are_found(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]
    items = [sentence(rng, words, 30) + ". " + sentence(rng, words, 6) + "." for _ in range(20)] + [None, ""]
    plain = [sentence(rng, words, 150) for _ in range(60)]
    reworded = items[3].split()
    reworded[0:28:4] = ["other"] * 7
    docs = table(spark, [*plain, f"{plain[0]} {items[2].upper()} {plain[1]}", f"{plain[2]} {' '.join(reworded)}", None, ""])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for at_once in (1000, 7):
        got = decontamination.find_contaminated(docs, benchmark, at_once).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(60, 2), (61, 3)]
    assert decontamination.find_contaminated(docs, benchmark.limit(0)).collect() == []


def test_short_benchmark_items_are_found_among_rare_words(spark):
    """Every word around the items stands nowhere else; half of the copies keep 60 % of the words and the answer."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(300)]
    fresh = (f"only{k}" for k in itertools.count())
    items = [f"{sentence(rng, words, 12)}. {sentence(rng, words, 4)}." for _ in range(20)]
    texts = []
    for k, item in enumerate(items):
        kept = item.split()
        for place in rng.sample(range(12), 6 * (k % 2)):
            kept[place] = next(fresh)
        around = list(itertools.islice(fresh, 100))
        place = rng.randint(0, 100)
        texts.append(" ".join([*around[:place], *kept, *around[place:]]))
    plain = [sentence(rng, words, 100) for _ in range(200)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_contaminated(table(spark, [*texts, *plain]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(k, k) for k in range(20)]


def test_longest_common_subsequence():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 5, rng.integers(1, 20)), rng.integers(0, 5, rng.integers(0, 30))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert decontamination.common_words(a, b) == best[-1, -1]


PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def test_base_phrases_match_brute_force(spark, texts):
    more = ["CC-BY cc by", "All rights\nreserved. (GNU) General Public License, ALL RIGHTS RESERVED", "xcc by", "cc bye",
            "Licensed under the Apache License, Version 2.0.", "all  rights—reserved"]
    got = {r.doc_id: r for r in license_scan.scan(table(spark, [*texts, *more])).collect()}
    for k, text in enumerate([*texts, *more]):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, PHRASES[p]) for i in range(len(words)) for p in PHRASES if words[i:i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        assert (got[k].n_words, got[k].n_base) == (len(words), len(places)), text
        assert (got[k].first_word, got[k].last_word) == (min(at, default=None), max(at, default=None))
        assert got[k].base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= {*got[k].labels.split(",")} and 0 <= got[k].score <= 1
    assert got[len(texts) + 4].labels == "apache-2.0"


def test_url_rules_match_brute_force(spark):
    rules = [("allow", "org/"), ("block", "a.org/es/"), ("allow", "a.org/es/x/"), ("block", "a.org/en/1"), ("block", "com/")]
    hosts = ["a.org", "www.A.org", "b.org", "aorg", "org", "x.com", "com", "", "a.org."]
    paths = ["", "/", "/es", "/es/", "/es/x/y", "/es/x", "/en/12?q=/es/", "/en/2#a", "?x"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "a.org/es/", "http://a.org/es/://com/"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.match_rules(pages, url_filter.rule_table(spark, rules), spread=3).collect()}
    assert len(got) == len(urls)
    for k, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fit = [(len(r), r, v) for v, r in rules for h, _, p in [r.partition("/")]
               if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        want = max(fit, default=(0, None, "allow"))
        assert (got[k].host, got[k].path, got[k].rule, got[k].verdict) == (host, path, *want[1:]), url


def test_rebalanced_shards_are_near_equal_and_move_little():
    load = np.random.default_rng(1).integers(10, 2000, 8192)
    owners = sharding.initial_map(40)
    first = sharding.rebalanced(owners, load, 40)
    totals = np.bincount(first, weights=load, minlength=40)
    assert totals.max() - totals.min() < 0.01 * totals.mean() and load[first != owners].sum() < 0.1 * load.sum()
    more = sharding.rebalanced(first, load, 41)
    totals = np.bincount(more, weights=load, minlength=41)
    assert totals.max() - totals.min() < 0.01 * totals.mean() and load[more != first].sum() < 0.1 * load.sum()


def test_shard_places_are_gapless(spark, tmp_path):
    records = spark.createDataFrame([(k, 10 + k % 90) for k in range(3000)], "doc_id long, size long") \
        .withColumn("virtual_slot", sharding.virtual_slot(F.col("doc_id"), 64))
    load, rows = sharding.slot_loads(records, "size", 64)
    path = str(tmp_path / "map")
    owners = sharding.initial_map(5, 64)
    sharding.save_map(spark, path, 1, owners)
    sharding.save_map(spark, path, 2, sharding.rebalanced(owners, load, 5))
    assert [r.shard for r in sharding.load_map(spark, path, 1).orderBy("virtual_slot").collect()] == owners.tolist()
    got = sharding.assign(records, sharding.load_map(spark, path), rows, "doc_id").collect()
    for shard in range(5):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own))) and own
    assert len(got) == 3000
