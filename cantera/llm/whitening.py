"""Whiten embeddings: project them on their principal components, each with unit variance.

The covariance is exact. Components of a vector become whole numbers (``fixed_point``),
and every distinct vector counts once. Tasks cut the numbers of each dimension into
binary digits and pack each digit of 64 rows into one word; the number of ones that two
such words share, weighted by the digits' places, adds up to the sum of products of two
dimensions. These sums are centred as whole numbers too; only the last division rounds.

Defined results for odd rows: a vector that is null or empty, that holds a null or
non-finite component or one beyond LARGEST, or whose length isn't the most frequent one
of the table takes no part and has no result; a zero vector is like any other; repeated
rows have a result each. Directions without variance have no component, so an empty
table, or one with a single distinct vector, gives no rows of components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.tables import read_table, saved

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
LARGEST = float(2**40)
#: Rows whose binary digits are packed together.
BLOCK_ROWS = 4096
#: Sums are kept in pieces of this many binary digits, so that each piece fits a long.
PIECE = 16


def usable(vector: str) -> Column:
    """True for vectors with components, all of them finite numbers up to LARGEST."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fixed_point(vector: str) -> Column:
    """The components as whole numbers: 64ths, rounded down, above a common offset."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)


@dataclass(frozen=True)
class Whitening:
    """What a table's distinct vectors tell: ``base`` is subtracted from every point before
    it meets ``sums`` (those of the shifted points) or the ``directions`` (one per column)."""

    n: int
    base: np.ndarray
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    @property
    def size(self) -> int:
        return len(self.base)

    def project(self, points: np.ndarray) -> np.ndarray:
        mean = np.array([int(s) / self.n for s in self.sums])
        return ((points - self.base) - mean) @ self.directions

    def deviations(self, points: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * point - sum)^2, in whole numbers."""
        shifted = points - self.base
        squares, products = whole_dot(shifted, shifted), whole_dot(shifted, self.sums)
        rest = sum(int(s) ** 2 for s in self.sums)
        return [self.n**2 * int(a) - 2 * self.n * int(b) + rest for a, b in zip(squares, products, strict=True)]


def whole_dot(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Products of whole numbers summed over each row, as long as they fit 64 bits; else in Python's numbers."""
    largest = int(np.abs(rows).max(initial=0)) * int(np.abs(other).max(initial=0)) * rows.shape[1]
    kind = np.int64 if largest < 2**63 else object
    return (rows.astype(kind) * other.astype(kind)).sum(axis=1)


def matrix(points: pa.Array, size: int) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def pack_digits(shifted: np.ndarray, dimension: np.ndarray, place: np.ndarray) -> np.ndarray:
    """One row for each binary digit of each dimension; 64 points to a word."""
    digits = (shifted.T[dimension] >> place[:, None] & 1).astype(np.uint8)
    packed = np.packbits(digits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def sums_of_products(points: DataFrame, base: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of dimensions over all points.

    A last dimension that is 1 everywhere is added: its products are the dimensions' sums
    and the number of points. ``digits`` says how many binary digits each dimension needs.
    """
    size = len(base)
    widths = np.append(digits, 1)
    dimension = np.repeat(np.arange(size + 1), widths)
    first = np.repeat(np.cumsum(widths) - widths, widths)
    place = np.arange(len(dimension)) - first
    pieces = (2 * int(place.max())) // PIECE + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((pieces, size + 1, size + 1), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                shifted = matrix(batch.column(0).slice(at, BLOCK_ROWS), size) - base
                words = pack_digits(np.column_stack([shifted, np.ones(len(shifted), np.int64)]), dimension, place)
                for row, start in enumerate(first):
                    shared = np.bitwise_count(words[row] & words[start:]).sum(axis=1, dtype=np.int64)
                    weight = place[row] + place[start:]
                    np.add.at(totals, (weight // PIECE, dimension[row], dimension[start:]), shared << weight % PIECE)
        piece, i, j = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(i), pa.array(j), pa.array(totals[piece, i, j])], ["piece", "i", "j", "total"])

    found = points.mapInArrow(add_up, "piece long, i long, j long, total long").groupBy("piece", "i", "j").agg(F.sum("total").alias("total"))
    products = np.zeros((size + 1, size + 1), object)
    for r in found.collect():
        products[r.i, r.j] += r.total << PIECE * r.piece
    return np.triu(products) + np.triu(products, 1).T


def principal_directions(products: np.ndarray, components: int) -> tuple[np.ndarray, list[float]]:
    """Directions that give unit variance, by falling variance, and each one's share of all variance."""
    n, sums = products[-1, -1], products[:-1, -1]
    covariance = ((n * products[:-1, :-1] - np.outer(sums, sums)) / n**2).astype(np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    real = variances > max(variances[0], 0) * len(sums) * np.finfo(float).eps
    variances, vectors = variances[real][:components], vectors[:, real][:, :components]
    # the sign of a direction is free: its largest entry is positive
    vectors = vectors * np.sign(np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0))
    return vectors / np.sqrt(variances), [float(v / np.trace(covariance)) for v in variances]


def identity_error(points: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened points is from the identity, at its worst entry."""
    count = len(model.explained)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            white = model.project(matrix(batch.column(0), model.size))
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])

    sums = points.mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return max((abs(r.total / model.n - (r.i == r.j)) for r in sums.collect()), default=0.0)


def fit_whitening(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all distinct vectors of the column ``vector``; None if no row is usable.

    What reaches the driver grows with the square of the vectors' length, never with the rows.
    """
    points = saved(rows.where(usable(vector)).select(fixed_point(vector).alias("x")).distinct(), "distinct-points")
    length = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return None
    points = points.where(F.size("x") == length["size"])
    ranges = points.select(F.posexplode("x")).groupBy("pos").agg(F.min("col").alias("low"), F.max("col").alias("high")).orderBy("pos").collect()
    base = np.array([r.low for r in ranges], np.int64)
    products = sums_of_products(points, base, np.array([(r.high - r.low).bit_length() for r in ranges]))
    directions, explained = principal_directions(products, components)
    model = Whitening(int(products[-1, -1]), base, products[:-1, -1], directions, explained)
    return Whitening(model.n, base, model.sums, directions, explained, identity_error(points, model))


def whiten(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Rows with a usable vector of the model's length, with a new column ``white``.

    Its fields are ``whitened`` (a number for each component) and ``deviation`` (squared
    distance from the mean, times n squared; null beyond 38 digits).
    """

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def apply(points: pd.Series) -> pd.DataFrame:
        values = np.stack(points) if len(points) else np.zeros((0, model.size), np.int64)
        far = [Decimal(d) if d < 10**38 else None for d in model.deviations(values)]
        return pd.DataFrame({"deviation": pd.Series(far, dtype=object), "whitened": pd.Series(list(model.project(values)), dtype=object)})

    fits = usable(vector) & (F.size(vector) == model.size)
    return rows.where(fits).withColumn("white", apply(fixed_point(vector)))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each usable embedding and component; ``deviation`` is null where a long can't hold it."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(rows, "embedding")
    if model is None:
        model = Whitening(0, np.zeros(0, np.int64), np.zeros(0, object), np.zeros((0, 0)), [])
    shares = F.array(*[F.lit(e) for e in model.explained]).cast("array<double>")
    white = whiten(rows, "embedding", model).select("vec_id", F.col("white.deviation").try_cast("long").alias("deviation"), F.posexplode("white.whitened").alias("at", "whitened"))
    return white.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
