"""Embedding whitening: decorrelate vectors along exactly computed principal components.

Vectors are rounded to whole numbers, so their scatter matrix is a matrix of whole
numbers too. Its characteristic polynomial is computed modulo many primes, one
task for some of them, and put together by the Chinese remainder theorem. Its
roots, the eigenvalues, are found to any precision by counting sign changes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from functools import partial
from math import isqrt, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import materialize

#: Steps of a rounded entry in one unit of an embedding.
STEPS = 64
#: Products of rounded entries travel in two parts of which each fits a long.
HALF = 1 << 62
#: Bits behind the point in eigenvalues of the scatter matrix.
FRACTION = 64
#: Digits that the elimination works with.
DIGITS = 80


def primes_below(limit: int, count: int) -> list[int]:
    """The largest primes below a limit."""
    small = np.ones(isqrt(limit) + 1, bool)
    small[:2] = False
    for i in range(2, isqrt(len(small)) + 1):
        small[i * i::i] = False
    divisors = np.flatnonzero(small)
    found = []
    while len(found) < count:
        limit -= 1
        if (limit % divisors[divisors < limit]).all():
            found.append(limit)
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial of a square matrix modulo a prime below 2^31, lowest power first."""
    h, n = matrix % p, len(matrix)
    for m in range(1, n - 1):
        pivot = m + int(np.argmax(h[m:, m - 1] != 0))
        if not h[pivot, m - 1]:
            continue
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % p).sum(axis=1)) % p
    # polynomials of the leading blocks, each from those before it
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(n):
        below = 1
        weights = np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[:k + 1] % p).sum(axis=0)) % p
    return blocks[n]


def _polynomials(batches: Iterator[pd.DataFrame], scatter: list[list[int]]) -> Iterator[pd.DataFrame]:
    matrix = np.array(scatter, object)
    for batch in batches:
        rows = [polynomial_modulo((matrix % p).astype(np.int64), p) for p in batch["prime"].tolist()]
        yield pd.DataFrame({"prime": batch["prime"], "rest": rows})


def characteristic_polynomial(spark: SparkSession, scatter: list[list[int]]) -> list[int]:
    """Exact coefficients, lowest power first, of a symmetric matrix without negative eigenvalues.

    The coefficients of such a matrix are below (1 + mean eigenvalue) ^ size in
    absolute value, which settles how many primes tell them apart.
    """
    size = len(scatter)
    bound = 2 * (sum(row[i] for i, row in enumerate(scatter)) // size + 2) ** size
    primes = primes_below(1 << 31, bound.bit_length() // 30 + 1)
    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 32))
    found = table.mapInPandas(partial(_polynomials, scatter=scatter), "prime long, rest array<long>").collect()
    modulus, values = 1, [0] * (size + 1)
    for p, rest in sorted(found):
        inverse = pow(modulus, -1, p)
        values = [v + modulus * ((r - v) * inverse % p) for v, r in zip(values, rest)]
        modulus *= p
    return [v - modulus if 2 * v > modulus else v for v in values]


def roots_above(polynomial: Sequence[int], at: int) -> int:
    """Number of roots above a value, if all roots are real: the sign changes after moving the value to zero."""
    moved = list(polynomial)
    for start in range(len(moved) - 1):
        for i in range(len(moved) - 2, start - 1, -1):
            moved[i] += at * moved[i + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots in units of 2^-FRACTION, equal ones repeated, falling.

    All roots have to be real and none negative. Intervals are halved until they
    hold one root, which the sign of the polynomial then narrows down, or until
    they hold equal roots only.
    """
    degree = len(polynomial) - 1
    scaled = [c << FRACTION * (degree - i) for i, c in enumerate(polynomial)]
    top = (-polynomial[-2] << FRACTION) + 1
    left = min(count, roots_above(scaled, 0))

    def sign(x: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * x + c
        return (value > 0) - (value < 0)

    found: list[int] = []
    # (low, high, roots above low, roots above high), the highest interval last
    todo = [(0, top, roots_above(scaled, 0), 0)] if left else []
    while len(found) < left:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            beyond = sign(high)
            if not beyond:
                low = high - 1
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if sign(middle) in (beyond, 0) else (middle, high)
        if high - low <= 1:
            found += [high] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:left]


def components_of(scatter: list[list[int]], roots: list[int]) -> np.ndarray:
    """A unit eigenvector for each root, by inverse iteration; one row each, largest entry positive.

    Each vector is kept at right angles to those before it, which settles the
    vectors of equal roots.
    """
    size = len(scatter)
    exact = np.array([[Decimal(x) for x in row] for row in scatter], object)
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS + len(str(max(roots, default=0)))
        for root in roots:
            # half a step off the root, so that the matrix can be inverted
            a = exact - np.diag([(Decimal(2 * root + 1) / (1 << FRACTION + 1))] * size)
            order, factors = np.arange(size), []
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(a[k:, k])))
                a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
                a[k, k] = a[k, k] or Decimal(1).scaleb(-DIGITS)
                factors.append(a[k + 1:, k] / a[k, k])
                a[k + 1:, k:] = a[k + 1:, k:] - np.outer(factors[k], a[k, k:])
                a[k + 1:, k] = factors[k]
            vector = np.array([Decimal(1 + (7 * i + 3 * len(found)) % 11) for i in range(size)], object)
            for _ in range(3):
                vector = vector[order]
                for k in range(size):
                    vector[k + 1:] = vector[k + 1:] - a[k + 1:, k] * vector[k]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - a[k, k + 1:] @ vector[k + 1:]) / a[k, k]
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector if vector[np.argmax(np.abs(vector))] > 0 else -vector)
    return np.array(found, float).reshape(len(found), size)


def rounded(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, which all have one length, as rows of whole numbers."""
    column = batch.column("x")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of all products of two entries, with a leading entry of one that adds count and sums."""
    total: np.ndarray | int = 0
    for batch in batches:
        x = rounded(batch)
        x = np.hstack([np.ones((len(x), 1), np.int64), x])
        exact_in_doubles = len(x) * float(np.abs(x).max(initial=0)) ** 2 < 1 << 53
        x = x.astype(float if exact_in_doubles else object)
        part = x.T @ x
        total = total + (part.astype(np.int64) if exact_in_doubles else part).astype(object)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        parts = [divmod(int(v), HALF) for v in total[i, j]]
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), *map(pa.array, zip(*parts))],
                                         ["i", "j", "high", "low"])


def exact_products(vectors: DataFrame) -> list[list[int]]:
    """Matrix of the sums over all rows of x_i * x_j, where x_0 is 1. As large as the vectors are long, squared."""
    rows = (vectors.mapInArrow(_products, "i long, j long, high long, low long").groupBy("i", "j")
            .agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]).collect())
    size = max((r.i for r in rows), default=-1) + 1
    out = [[0] * size for _ in range(size)]
    for r in rows:
        out[r.i][r.j] = out[r.j][r.i] = int(r.high) * HALF + int(r.low)
    return out


class Whitening:
    """What a task needs to whiten rounded vectors: n, their sums, components and the spread along each."""

    def __init__(self, n: int, sums: list[int], components: np.ndarray, spreads: list[float]) -> None:
        self.n, self.sums, self.directions = n, sums, components / np.array(spreads).reshape(-1, 1)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly."""
        wide = self.n * (int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0) // self.n + 1)
        kind = np.int64 if wide < 1 << 53 else object
        return self.n * x.astype(kind) - np.array(self.sums, kind)

    def apply(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.directions.T


def _deviation(centred: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; null if it exceeds a long."""
    if centred.shape[1] * float(np.abs(centred).max(initial=0)) ** 2 < 1 << 62:
        return pa.array((centred.astype(np.int64) ** 2).sum(axis=1))
    return pa.array([d if d < 1 << 63 else None for d in (centred.astype(object) ** 2).sum(axis=1)], pa.int64())


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centred = model.centred(rounded(batch))
        white = model.apply(centred)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), _deviation(centred), pa.array(list(white), pa.list_(pa.float64()))],
            ["id", "deviation", "white"])


def _moments(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    """Sums of the whitened values of a task and of their products, again with a leading one."""
    total: np.ndarray | int = 0
    for batch in batches:
        white = model.apply(model.centred(rounded(batch)))
        white = np.hstack([np.ones((len(white), 1)), white])
        total = total + white.T @ white
    if isinstance(total, np.ndarray):
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "total"])


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    rows = vectors.mapInArrow(partial(_moments, model=model), "i long, j long, total double").groupBy("i", "j").agg(
        F.sum("total").alias("total")).collect()
    size = max(r.i for r in rows) + 1
    total = np.zeros((size, size))
    for r in rows:
        total[r.i, r.j] = r.total / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size - 1)).max())


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Express vectors by their principal components, each scaled to variance one.

    Entries are rounded down to steps of 1/64. Components come from the distinct
    rounded vectors, so copies don't weigh more. The scatter matrix and its
    characteristic polynomial are exact; eigenvalues and components are rounded
    once, to doubles. The polynomial takes time with the fourth power of the length
    of the vectors, spread over tasks, whatever their number.

    Returns for each remaining row one row per ``component``, numbered from 1 by
    falling variance: ``id_col, component, n`` (distinct vectors), ``deviation``
    (exact sum of squares of n times the distance from the mean; null beyond a
    long), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Rows are left out if the vector is null or empty, has a null or non-finite entry
    or one beyond 2^56, or has another length than most. Components without any
    variance don't exist: if all vectors are equal, or the table is empty, no rows
    come back. Repeated rows give repeated rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float(1 << 56), F.lit(False)))
    rows = vectors.filter(F.coalesce(usable & (F.size(entries) > 0), F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(entries, lambda c: F.floor(c * STEPS).cast("long")).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = (f"id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    empty = spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    if lengths is None:
        return empty
    rows = rows.filter(F.size("x") == lengths.size)
    distinct = materialize(rows.select("x").distinct(), "distinct_vectors")
    (n, *sums), *products = exact_products(distinct)
    scatter = [[n * value - sums[i] * sums[j] for j, value in enumerate(row[1:])] for i, row in enumerate(products)]
    trace = sum(row[i] for i, row in enumerate(scatter))
    if not trace:
        return empty
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    # an eigenvalue of the scatter matrix is n^2 times the variance
    model = Whitening(n, sums, components_of(scatter, roots), [sqrt(r / (n * n << FRACTION)) for r in roots])
    shares = F.array(*[F.lit(r / (trace << FRACTION)) for r in roots])
    error = identity_error(distinct, model)
    return (rows.mapInArrow(partial(_whiten, model=model), f"id {kind}, deviation long, white array<double>")
            .select(F.col("id").alias(id_col), "deviation", F.posexplode("white").alias("at", "whitened"))
            .select(id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of each embedding."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
