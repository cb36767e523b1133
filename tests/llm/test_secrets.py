"""Secrets in texts. All credentials here are made up for the tests, most of them at random."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from feedback_digest.llm import jobs, secret_scan

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]""" \
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)"""

TEXTS = [
    None, "", "no secrets here", "é😀 password = abcdef, PASSWD:'x1' and Api_Key=\"0123456", "token=abc token: abcdef",
    "secret = token=abcdefgh", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7 + "Q", "xAKIAAKIA" + "B" * 16, "0123456789abcdef01234567",
    "0123456789abcdef0123456", "f" * 23 + "g" + "e" * 30, "token = " + "0a" * 20, "ſecret=abcdefgh toKen=abcdefgh",
    "word " * 60_000 + "secret:abcdef",
]


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, TEXTS[4])], "doc_id long, text string") \
        .withColumns({c: F.lit("x") for c in ("known", "candidates", "random", "class", "step", "n", "kind")})
    patch = pytest.MonkeyPatch()
    patch.setattr(jobs, "read", lambda *_: docs)
    rows = jobs.secret_spans(spark, "").collect()
    patch.undo()
    return rows


def test_known_forms_match_a_plain_search(found):
    assert len(found) == len(TEXTS) + 2
    texts = dict(enumerate(TEXTS)) | {None: TEXTS[4]}
    for row in found:
        text = texts[row.doc_id] or ""
        spans = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text[:80]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_random_strings_are_found_among_words(spark):
    rng = random.Random(9)
    syllables = "ver ein lich keit tion ment the ing ung schaft re con pro".split()
    alphabets = [secret_scan.ENCODINGS[name] for name in ("base64", "base62", "upper hex", "base36")]
    keys = ["".join(rng.choice(rng.choice([a])) for _ in range(rng.choice([32, 40, 64]))) for a in alphabets for _ in range(50)]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randint(4, 9))) for _ in range(3000)]
    words += [w.capitalize() for w in words[:500]] + [str(rng.randrange(10 ** 20, 10 ** 21)) for _ in range(100)] + ["A" * 50, "ab" * 30]
    rows = [(k, f"see {t} here") for k, t in enumerate(keys + words)]
    got = {r.doc_id for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
           if r.random or r.known}
    assert len(got & set(range(len(keys)))) >= 0.9 * len(keys)
    assert len(got - set(range(len(keys)))) <= 0.002 * len(words)


def test_p_values_of_random_strings_are_even():
    rng = random.Random(1)
    for alphabet in secret_scan.ENCODINGS.values():
        strings = ["".join(rng.choice(alphabet) for _ in range(40)) for _ in range(600)]
        low = sum(p < 0.1 for _, p in filter(None, map(secret_scan.randomness, strings)))
        assert 30 <= low <= 100


def test_no_documents(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
