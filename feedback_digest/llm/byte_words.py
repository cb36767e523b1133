"""Words of many texts at once, found and hashed over the UTF-8 bytes of an Arrow column.

A word's hash is a polynomial over its bytes modulo 2**64, taken from running sums over the whole
buffer and then scrambled. Python code touches each block of texts once, never each word. Work
arrays take about 40 bytes per byte of a block; a text longer than a block is cut between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that ASCII white space separates.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: Bytes of words made of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def hash_spans(data: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Hashes of the byte ranges [start, end) of ``data``, for each given pair of arrays."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    inverse = _power(_BASE_INVERSE, len(data) + 1)
    return [mix((sums[end] - sums[start]) * inverse[start]) for start, end in spans]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about BLOCK_BYTES: first row, row after the last, bytes, offsets from 0.

    A null text counts as an empty one. A text longer than a block comes alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    n = len(column)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=kind)[column.offset:column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        own = offsets[first:last + 1]
        yield first, last, data[own[0]:own[-1]], own - own[0]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word reaches over an offset."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = table[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = NOT_SPACE,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hash of every lower-cased word in text order, the words before each offset, and for each
    length in ``prefixes`` the hashes of the words' first so many bytes."""
    data = LOWER[data]
    start, end = word_spans(data, offsets, table)
    before = np.searchsorted(start, offsets).astype(np.int64)
    parts: list[list[np.ndarray]] = []
    i = 0
    while i < len(start):
        # A piece ends between words, so that work arrays stay small in a very long text.
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, side="right")))
        s, e = start[i:j] - start[i], end[i:j] - start[i]
        spans = [(s, e), *((s, np.minimum(s + k, e)) for k in prefixes)]
        parts.append(hash_spans(data[start[i]:end[j - 1]], *spans))
        i = j
    if not parts:
        return np.zeros(0, np.uint64), before, [np.zeros(0, np.uint64) for _ in prefixes]
    joined = [np.concatenate(x) for x in zip(*parts)]
    return joined[0], before, joined[1:]


def shingles(words: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` consecutive words in each text, ascending, and the number of
    them before each text. A text with fewer words has its whole sequence as its one shingle; a
    text without words has none."""
    counts = np.diff(before)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), n)
    first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + before[:-1][text]
    left = before[1:][text] - first
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(width):
        here = k < left
        at = np.minimum(first + k, max(len(words) - 1, 0))
        step = mix(total * np.uint64(3) + words[at] + np.uint64(k + 1))
        total = np.where(here, step, total)
    order = np.lexsort((total, text))
    total, text = total[order], text[order]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    total, text = total[new], text[new]
    return total, np.searchsorted(text, np.arange(len(counts) + 1))
