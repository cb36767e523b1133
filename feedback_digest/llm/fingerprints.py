"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms: its words and pairs of neighbouring words, weighted by their
number. Each of the ``SAMPLES`` samples draws one term with a probability in proportion to its
weight, from random numbers (two gamma variables and a uniform one, after Ioffe's improved
consistent weighted sampling) that depend on the term and the sample alone. Two texts then draw the
same term at the same weight level with a probability equal to their generalised Jaccard similarity,
the sum of the smaller weights over the sum of the larger ones. The share of equal samples estimates
it, with a standard error of at most 0.06.

Equal texts have equal fingerprints. A text without words is sampled as one term, its own bytes; a
null text is an empty one.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from feedback_digest.llm.byte_words import ALPHANUMERIC, hash_spans, mix, text_blocks, word_hashes

SAMPLES = 64
#: A term's random numbers are sums of entries of tables with so many rows, picked by separate bits of its hash.
TABLE_BITS = 14
#: Terms of a text that are sampled at once.
TERMS = 4096


@functools.cache
def _tables() -> tuple[np.ndarray, ...]:
    """Four tables of exponential variables and one of uniform ones, a column for each sample."""
    random = np.random.default_rng(1)
    shape = (1 << TABLE_BITS, SAMPLES)
    return (*(random.standard_exponential(shape, np.float32) for _ in range(4)), random.random(shape, np.float32))


def _draws(term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term and sample: r ~ Gamma(2, 1), ln c with c ~ Gamma(2, 1), b ~ Uniform(0, 1)."""
    more = mix(term + np.uint64(1))
    rows = [(bits >> np.uint64(shift) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
            for bits, shift in ((term, 0), (term, 20), (term, 40), (more, 0), (more, 20))]
    r1, r2, c1, c2, b = (table[row] for table, row in zip(_tables(), rows))
    return r1 + r2, np.log(c1 + c2), b


def _sampled(term: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One signature from the distinct terms of a text and their weights."""
    at = np.arange(SAMPLES)
    least = np.full(SAMPLES, np.inf, np.float32)
    out = np.zeros(SAMPLES, np.uint64)
    for first in range(0, len(term), TERMS):
        own = term[first:first + TERMS]
        r, log_c, b = _draws(own)
        level = np.floor(np.log(weight[first:first + TERMS]).astype(np.float32)[:, None] / r + b)
        value = log_c - r * (level - b + 1)
        drawn = value.argmin(axis=0)
        less = value[drawn, at] < least
        least = np.where(less, value[drawn, at], least)
        out = np.where(less, mix(own[drawn] + mix(level[drawn, at].astype(np.uint64) + np.uint64(1))), out)
    return out >> np.uint64(48)


def signatures(texts: pa.Array) -> np.ndarray:
    """Signature of each text: SAMPLES numbers of 16 bits."""
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    for first, _, data, offsets in text_blocks(texts):
        words, before, _ = word_hashes(data, offsets, ALPHANUMERIC)
        for k in range(len(offsets) - 1):
            own = words[before[k]:before[k + 1]]
            if len(own):
                terms = np.concatenate([own, mix(own[:-1] * np.uint64(3) + own[1:])])
            else:
                text = data[offsets[k]:offsets[k + 1]]
                terms = hash_spans(text, (np.array([0]), np.array([len(text)])))[0]
            out[first + k] = _sampled(*np.unique(terms, return_counts=True))
    return out


def as_text(signature: np.ndarray) -> str:
    """Hexadecimal fingerprint of one signature."""
    return signature.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated generalised Jaccard similarity of each pair of rows."""
    return (a == b).mean(axis=-1)
