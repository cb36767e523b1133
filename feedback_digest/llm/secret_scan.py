"""Secrets in texts: known forms of credentials, and strings that look random.

Three patterns name known forms (see BASE_KINDS); what they match is always reported. Beyond them,
keys are random strings in some encoding. A candidate is a long run of the characters that encodings
use. Its own characters tell the smallest encoding it can be in, and three tests ask whether its
symbols could be random there: chi-squared (is each symbol as frequent as the others?), runs (do high
and low symbols alternate as by chance?) and serial correlation (does a symbol tell the next?). Their
p-values are joined by Simes' rule, so one clear failure is enough.

A candidate is dismissed if it is not random. With millions of candidates some real keys would fail
by chance, so dismissals follow the Benjamini-Hochberg rule over the whole corpus, for each encoding
and length on its own: the share of keys among the dismissed stays below DISMISSED_KEYS. Short
strings prove little either way, so each encoding has a least length, at which ordinary text would be
dismissed (see ``least_length``).

A null text is an empty one and holds nothing. Equal rows give equal results, whatever their ids.
Texts are read whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_digest.llm.tables import stored

#: Kinds of known forms: pattern, the group that is measured, and the least length of that group.
BASE_KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: The kind of strings that only look random.
RANDOM = "random"

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encodings by size, with their symbols in the order of their values.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "base32": _LOWER.upper() + "234567",
    "base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _LOWER.upper(),
    "base62": _LOWER.upper() + _LOWER + _DIGITS,
    "base64": _LOWER.upper() + _LOWER + _DIGITS + "+/",
    "base64url": _LOWER.upper() + _LOWER + _DIGITS + "-_",
}
SHORTEST = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % SHORTEST)

#: In ordinary words, two letters are equal with at least this probability.
REPEATS = 0.065
#: Standard deviations by which ordinary words must exceed what is usual for random symbols.
POWER = 4.0

DISMISSED_KEYS = 0.05
#: P-values are counted in so many steps for each power of ten, up to the last step.
STEPS, LAST_STEP = 20, 600

SPAN = "struct<start:int,end:int,kind:string>"
CANDIDATE_TYPE = "struct<start:int,end:int,class:string,step:int>"


def least_length(alphabet: str) -> int:
    """The length at which ordinary words are told from random symbols of an encoding: either their
    letters repeat too often for it, or it would hardly ever go without a digit for so long."""
    size = len(alphabet)
    by_letters = POWER * math.sqrt(2 * (size - 1)) / max(size * REPEATS - 1, 1e-9)
    without_digits = 1 - len(set(alphabet) & set(_DIGITS)) / size
    by_digits = math.log(_two_sided(POWER)) / math.log(without_digits)
    return max(SHORTEST, math.ceil(min(by_letters, by_digits)))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared(counts: Iterable[int], shares: Iterable[float], free: int) -> float:
    """P-value of counts that should have these shares, through the cube root that is nearly normal."""
    counts = list(counts)
    total = sum(counts)
    statistic = sum(c * c / share for c, share in zip(counts, shares)) / total - total
    spread = 2 / (9 * free)
    return math.erfc((max(statistic / free, 0) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread)) / 2


def _uniformity(text: str, alphabet: str) -> float:
    """Chi-squared tests of equal frequencies, of all symbols and of digits, small and capital letters
    and other signs together."""
    size = len(alphabet)
    symbols = _chi_squared(Counter(text).values(), repeat(1 / size), size - 1)
    sizes, counts = Counter(map(_sort, alphabet)), Counter(map(_sort, text))
    sorts = _chi_squared((counts[s] for s in sizes), (n / size for n in sizes.values()), len(sizes) - 1)
    return min(1.0, 2 * min(symbols, sorts))


def _sort(symbol: str) -> str:
    return "digit" if symbol.isdigit() else "small" if symbol.islower() else "capital" if symbol.isupper() else "other"


def _runs(values: list[int], size: int) -> float:
    """Wald-Wolfowitz test on symbols of the lower and upper half of the encoding."""
    high = [2 * v >= size for v in values]
    n, ones = len(high), sum(high)
    zeros = n - ones
    if not ones or not zeros:
        return 2.0 ** (1 - n)
    mean = 2 * ones * zeros / n + 1
    variance = (mean - 1) * (mean - 2) / (n - 1)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    return _two_sided((runs - mean) / math.sqrt(variance)) if variance > 0 else 1.0


def _serial(values: list[int], size: int) -> float:
    """Correlation of each symbol's value with the next one's."""
    n, mean = len(values), sum(values) / len(values)
    spread = sum((v - mean) ** 2 for v in values)
    if not spread:
        return float(size) ** (1 - n)
    r = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / spread
    return _two_sided((r + 1 / n) * math.sqrt(n))


def randomness(text: str) -> tuple[str, float] | None:
    """The encoding of ``text`` and the probability that random symbols would look less random; None
    for plain numbers and for texts that are too short or in no encoding."""
    used = set(text)
    if used <= set(_DIGITS):
        return None
    for name, alphabet in ENCODINGS.items():
        if used <= set(alphabet):
            if len(text) < least_length(alphabet):
                return None
            values = [alphabet.index(c) for c in text]
            tests = _uniformity(text, alphabet), _runs(values, len(alphabet)), _serial(values, len(alphabet))
            return name, min(len(tests) * p / rank for rank, p in enumerate(sorted(tests), start=1))
    return None


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the known forms by start, then in the order of the kinds."""
    found = [(m.start(), m.end(), kind) for kind, (pattern, group, least) in BASE_KINDS.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    order = list(BASE_KINDS)
    return sorted(found, key=lambda span: (span[0], order.index(span[2])))


def _candidates(text: str, known: list[tuple[int, int, str]]) -> Iterator[dict]:
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if any(a < end and start < b for a, b, _ in known):
            continue
        found = randomness(match.group())
        if found:
            name, p = found
            # Rounded up to a whole step, so counting in steps never dismisses more.
            step = min(math.floor(-math.log10(p) * STEPS), LAST_STEP) if p > 0 else LAST_STEP
            yield {"start": start, "end": end, "class": f"{name} {(end - start).bit_length()}", "step": max(step, 0)}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known, candidates = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            spans = known_spans(text)
            known.append([dict(zip(("start", "end", "kind"), span)) for span in spans])
            candidates.append(list(_candidates(text, spans)))
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        candidate = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("class", pa.string()), ("step", pa.int32())])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(known, pa.list_(span)), pa.array(candidates, pa.list_(candidate))],
            ["doc_id", "known", "candidates"])


def dismissed_from(found: DataFrame) -> dict[str, int]:
    """For each class of encoding and length, the step from which its candidates are dismissed.

    Sorted by p-value, the k-th of n candidates may be dismissed if p <= DISMISSED_KEYS * k / n, and
    with the last such one all before it. Counts by step decide it: a few hundred rows for a class.
    """
    counts = found.select(F.explode("candidates").alias("c")).groupBy("c.class", "c.step").agg(F.count("*").alias("n"))
    in_class = Window.partitionBy("class")
    least_random_first = in_class.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("n").over(least_random_first) / F.sum("n").over(in_class)
    limits = (counts.withColumn("share", share)
              .filter(F.pow(F.lit(10.0), -F.col("step") / STEPS) <= DISMISSED_KEYS * F.col("share"))
              .groupBy("class").agg(F.min("step").alias("limit")))
    return {r["class"]: r.limit for r in limits.collect()}  # encodings times lengths in powers of two


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, ``known`` and ``random``, arrays of spans (start, end, kind) in code
    points. Strings that overlap a known form are not reported again."""
    key = dict(documents.select("doc_id").dtypes)["doc_id"]
    found = stored(documents.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {key}, known array<{SPAN}>, candidates array<{CANDIDATE_TYPE}>"), "secret-candidates")
    limits = dismissed_from(found)
    limit = F.create_map(*[F.lit(v) for pair in limits.items() for v in pair]) if limits \
        else F.create_map().cast("map<string,int>")
    kept = F.filter("candidates", lambda c: c["step"] < F.coalesce(limit[c["class"]], F.lit(LAST_STEP + 1)))
    return found.select("doc_id", "known", F.transform(kept, lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), F.lit(RANDOM).alias("kind"))).alias("random"))


def listed(spans: Column) -> Column:
    """Spans as 'kind:start:end', joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_place(spans: Column) -> Column:
    """Spans by start, at one start in the order of the kinds."""
    order = F.array(*[F.lit(kind) for kind in (*BASE_KINDS, RANDOM)])
    ranked = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_sort(ranked)
