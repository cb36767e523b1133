"""Whitened embeddings: principal components of unit variance, from an exact characteristic polynomial.

Vectors are whole numbers here, so their scatter matrix is one too and has no rounding. Its
characteristic polynomial is computed modulo many primes, each in a task of its own (reduction to
Hessenberg form, then a recurrence), and put together by Chinese remaindering. All its roots are real,
so the signs of its shifted coefficients tell exactly how many lie above any number; bisection
isolates the largest ones to ROOT_BITS bits. Each component spans the null space that its root leaves,
found by inverse iteration with DIGITS decimal digits. Close, repeated and zero eigenvalues are thus
told apart however large the common part of all vectors is.

Each different vector counts once in the fit. The driver holds the scatter matrix and the polynomial,
whose sizes depend on the number of dimensions only. Components without any variance are left out:
a table in which all vectors are equal, like an empty one, gives no rows. Vectors that are null, hold
null or non-finite entries, or have another length than most, are dropped. Repeated rows stay.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedback_digest.llm.tables import stored

#: Steps in which vectors are measured, and the number that stands for 0.
STEPS, ORIGIN = 64, 1_000_000
COMPONENTS = 16

#: Binary digits of an eigenvalue after its first, and decimal digits of the inverse iteration.
ROOT_BITS, DIGITS = 96, 60
#: Whole numbers below this are exact in floating point, sums included.
EXACT = 2 ** 53
#: Primes lie below this, so that the product of two residues fits into 64 bits.
PRIMES_BELOW = 2 ** 31
PRIMES_IN_TASK = 16


def whole_numbers(vector: Column, steps: int = STEPS, origin: int = ORIGIN) -> Column:
    """Entries in whole steps, rounded down; null for vectors that hold nulls or non-finite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + origin))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """x.T @ x of whole numbers, exactly, as Python's own."""
    top = int(np.abs(x).max(initial=1)) or 1
    rows = EXACT // top ** 2
    if not rows:
        return x.astype(object).T @ x.astype(object)
    total = np.zeros((x.shape[1],) * 2, object)
    for first in range(0, len(x), rows):
        part = x[first:first + rows].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


@dataclass(frozen=True)
class Scatter:
    """Of n vectors: their sums by dimension, and n * n times their covariance matrix."""
    n: int
    sums: list[int]
    matrix: np.ndarray


def scatter(vectors: DataFrame, origin: int = ORIGIN) -> Scatter:
    """Exact first and second moments of the column ``x``; ``origin`` is near all entries."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"]) - origin
                part = _products(np.hstack([np.ones((len(x), 1), np.int64), x]))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(v) for v in total[i, j]])], ["i", "j", "v"])

    # A row for each pair of dimensions and task, summed before it reaches the driver.
    sums = vectors.select("x").mapInArrow(moments, "i int, j int, v string") \
        .groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
    if not sums:
        return Scatter(0, [], np.zeros((0, 0), object))
    size = 1 + max(r.i for r in sums)
    total = np.zeros((size, size), object)
    for r in sums:
        total[r.i, r.j] = total[r.j, r.i] = int(r.v)
    n, shifted = total[0, 0], total[0, 1:]
    return Scatter(n, [int(s) + n * origin for s in shifted], n * total[1:, 1:] - np.outer(shifted, shifted))


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide every number below 2 ** 32."""
    for base in (2, 7, 61):
        d, twos = n - 1, 0
        while d % 2 == 0:
            d, twos = d // 2, twos + 1
        x = pow(base, d, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(bits: int) -> list[int]:
    """The largest primes below PRIMES_BELOW whose product has more than ``bits`` bits."""
    found, product, candidate = [], 1, PRIMES_BELOW - 1
    while product.bit_length() <= bits:
        if _is_prime(candidate):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(xI - matrix) modulo the prime ``p``, lowest first."""
    h = np.array(matrix % p, np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        # Products are reduced before they are summed, so up to 2 ** 32 of them fit.
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    minors = [np.array([1], np.int64)]  # characteristic polynomials of the leading blocks
    for k in range(size):
        new = np.zeros(k + 2, np.int64)
        new[1:] = minors[k]
        new[:-1] = (new[:-1] - int(h[k, k]) * minors[k] % p) % p
        chain = 1
        for i in range(k - 1, -1, -1):
            chain = chain * int(h[i + 1, i]) % p
            new[:i + 1] = (new[:i + 1] - chain * int(h[i, k]) % p * minors[i] % p) % p
        minors.append(new)
    return [int(c) for c in minors[size]]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(xI - matrix) for a symmetric matrix of whole numbers without negative
    eigenvalues, lowest first."""
    size = len(matrix)
    # No eigenvalue exceeds the trace t, so no coefficient exceeds (1 + t) ** size; one bit is the sign.
    primes = _primes(size * (1 + int(matrix.trace())).bit_length() + 1)
    text = [[str(v) for v in row] for row in matrix]

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.array([[int(v) for v in row] for row in text], object)
        for batch in batches:
            for p in batch["p"].to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([polynomial_modulo(numbers, p)])], ["p", "c"])

    table = spark.createDataFrame([(p,) for p in primes], "p long")
    total, product = [0] * (size + 1), 1
    for p, coefficients in table.repartition(-(-len(primes) // PRIMES_IN_TASK)).mapInArrow(residues, "p long, c array<long>") \
            .collect():
        inverse = pow(product, -1, p)
        total = [t + product * ((c - t) * inverse % p) for t, c in zip(total, coefficients)]
        product *= p
    return [t - product if 2 * t > product else t for t in total]


def roots_above(polynomial: list[int], at: int, bits: int) -> int:
    """How many roots, with their multiplicity, lie above at / 2 ** bits; all roots must be real.

    The signs of the coefficients change once for each positive root, once the polynomial is shifted.
    """
    degree = len(polynomial) - 1
    shifted = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    for first in range(degree):
        for k in range(degree - 1, first - 1, -1):
            shifted[k] += at * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], at: int, bits: int) -> int:
    value = 0
    for k, c in enumerate(reversed(polynomial)):
        value = value * at + (c << bits * k)
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], count: int) -> list[tuple[Decimal, int]]:
    """The largest positive roots with their multiplicity, in falling order, until there are ``count``.

    Each lies in an interval that is 2 ** -ROOT_BITS times as wide as the root; roots that such an
    interval does not part count as equal.
    """
    # The sum of all roots, none of them negative, is an upper bound.
    found, done, ceiling = [], 0, 1 - polynomial[-2]
    wanted = min(count, roots_above(polynomial, 0, 0))
    while done < wanted:
        # The next root lies in (low, high], which shrinks; `above_low` and `above_high` count the
        # roots beyond its ends.
        low, high, bits = 0, ceiling, 0
        above_low, above_high = roots_above(polynomial, low, bits), 0
        while low == 0 or (high - low) << ROOT_BITS > low:
            if high - low == 1:
                low, high, bits = 2 * low, 2 * high, bits + 1
            middle = (low + high) // 2
            ends = _sign(polynomial, middle, bits), _sign(polynomial, high, bits)
            if above_low - above_high == 1 and all(ends):  # one root is left: the sign tells its side
                beyond = above_high + (ends[0] != ends[1])
            else:
                beyond = roots_above(polynomial, middle, bits)
            if beyond > done:
                low, above_low = middle, beyond
            else:
                high, above_high = middle, beyond
        with decimal.localcontext(prec=DIGITS):
            found.append((Decimal(low + high) / Decimal(2 ** (bits + 1)), above_low - done))
        done = above_low
    return found


def null_space(matrix: np.ndarray, root: Decimal, dimensions: int) -> np.ndarray:
    """Orthogonal unit vectors that ``matrix`` stretches by its eigenvalue ``root``."""
    size = len(matrix)
    with decimal.localcontext(prec=DIGITS):
        # The random start is the same each time, so the result is too.
        found = [np.array([Decimal(float(v)) for v in row], object)
                 for row in np.random.default_rng(size).normal(size=(dimensions, size))]
        a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        a[np.diag_indices(size)] -= root
        tiny, rows = root.scaleb(-DIGITS), np.arange(size)
        for k in range(size):
            pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
            a[[k, pivot]], rows[[k, pivot]] = a[[pivot, k]], rows[[pivot, k]]
            a[k, k] = a[k, k] or tiny
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
        for _ in range(3):
            for number, v in enumerate(found):
                v = v[rows]
                for k in range(size):
                    v[k + 1:] -= a[k + 1:, k] * v[k]
                for k in reversed(range(size)):
                    v[k] /= a[k, k]
                    v[:k] -= a[:k, k] * v[k]
                for other in found[:number]:
                    v = v - other * (other @ v)
                found[number] = v / (v @ v).sqrt()
    return np.array(found, float)


@dataclass(frozen=True)
class Whitening:
    """``n`` and ``sums`` of the fit; ``axes`` has a row for each component, already divided by its
    standard deviation; ``explained`` is each one's share of the variance."""
    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly: as 64-bit numbers if they fit, else as Python's own."""
        top = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        exact = x if top < 2 ** 63 else x.astype(object)
        return exact * self.n - np.array(self.sums, exact.dtype)

    def apply(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n).astype(float) @ self.axes.T


def fit(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS, origin: int = ORIGIN) -> Whitening:
    """Learn from the column ``x``, arrays of whole numbers of one length."""
    found = scatter(vectors, origin)
    trace = int(found.matrix.trace()) if found.n else 0
    if not trace:
        return Whitening(found.n, found.sums, np.zeros((0, len(found.sums))), [])
    axes, explained = [], []
    for root, times in largest_roots(characteristic_polynomial(spark, found.matrix), components):
        deviation = math.sqrt(float(root)) / found.n
        axes.append(null_space(found.matrix, root, times) / deviation)
        explained += [float(root / trace)] * times
    return Whitening(found.n, found.sums, np.vstack(axes)[:components], explained[:components])


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry, without its sign, of the whitened vectors' covariance minus the identity."""
    size = len(model.axes)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            if len(batch):
                white = model.apply(model.deviations(_matrix(batch["x"])))
                total += (white.T @ white).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size), pa.int32()), pa.array(total)], ["k", "v"])

    sums = vectors.select("x").mapInArrow(moments, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()
    covariance = np.zeros(size * size)
    for k, v in sums:
        covariance[k] = v / model.n
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max(initial=0.0))


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """For each usable row and component: ``key``, component (from 1), n, deviation (the squared
    length of n * x - sums, exact; null beyond 64 bits), whitened, explained and identity_error."""
    x = rows.select(F.col(key).alias("key"), whole_numbers(F.col(vector)).alias("x")).filter("x IS NOT NULL AND size(x) > 0")
    lengths = x.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = x.filter(F.size("x") == (lengths.length if lengths else 0))
    different = stored(x.select("x").distinct(), "different-vectors")
    model = fit(rows.sparkSession, different, components)
    error = identity_error(different, model)
    size = len(model.axes)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not size:
                continue
            deviations = model.deviations(_matrix(batch["x"]))
            exact = deviations if int(np.abs(deviations).max()) ** 2 * deviations.shape[1] < 2 ** 63 else deviations.astype(object)
            lengths = [v if v < 2 ** 63 else None for v in (exact * exact).sum(axis=1).tolist()]
            rows = np.repeat(np.arange(len(batch)), size)
            yield pa.RecordBatch.from_arrays([
                batch["key"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, size + 1), len(batch)), pa.int32()),
                pa.array(lengths, pa.int64()).take(pa.array(rows)), pa.array(model.apply(deviations).ravel()),
                pa.array(np.tile(model.explained, len(batch)))], ["key", "component", "deviation", "whitened", "explained"])

    kind = dict(rows.dtypes)[key]
    return x.mapInArrow(whitened, f"key {kind}, component int, deviation long, whitened double, explained double").select(
        F.col("key").alias(key), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))
