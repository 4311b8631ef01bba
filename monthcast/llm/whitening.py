"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance matrix comes from variances alone. For two dimensions x and y,
var(x + y) - var(x) - var(y) is twice their covariance. So Spark sums the
squared centred values of every dimension and of every sum of two dimensions;
on whole numbers these sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.scratch import dropped, stored

#: Whole-number steps to one unit of an embedding.
STEPS = 256
#: Sums over one batch stay exact in 64 bits below this size of an entry.
_SMALL = 1 << 22
#: Sums are kept as two numbers, so that no entry is too large for them.
_SPLIT = 10**18


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the distinct vectors it was fitted to."""

    n: int
    #: Sum of every dimension, exact.
    sums: list[int]
    #: One unit eigenvector of the covariance a row, by falling eigenvalue.
    components: np.ndarray
    eigenvalues: np.ndarray
    #: Share of the whole variance.
    explained: np.ndarray
    #: Largest difference between the whitened vectors' covariance and the identity.
    identity_error: float

    @property
    def centre(self) -> list[int]:
        """The whole numbers at or below the means."""
        return [s // self.n for s in self.sums]


def _steps(column: str, dimensions: int | None = None) -> Column:
    """Vectors as whole numbers; null where an entry is null or not finite."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS))
    if dimensions is not None:
        zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size(column))
        whole = F.concat(whole, zeros)
    return F.when(F.col(column).isNotNull() & finite, whole)


def _matrix(column: pa.Array, centre: list[int]) -> np.ndarray:
    """The vectors of a batch less the centre; as Python numbers if some are large."""
    entries = column.flatten().to_numpy().reshape(len(column), len(centre))
    extremes = [int(entries.min()), int(entries.max())] if entries.size else []
    if max(map(abs, [*centre, *extremes]), default=0) >= _SMALL:
        entries = entries.astype(object)
    return entries - np.array(centre, entries.dtype)


def _summed(vectors: DataFrame, values: Callable[[pa.Array], np.ndarray]) -> list[int]:
    """Exact sums over all batches of what ``values`` gives for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = values(batch.column(0)[first : first + 4096]).astype(object)
                total = part if total is None else total + part
        if total is not None:
            high, low = zip(*(divmod(int(t), _SPLIT) for t in total))
            place = pa.array(range(len(total)), pa.int32())
            columns = [pa.array([str(x) for x in part], pa.string()) for part in (high, low)]
            yield pa.RecordBatch.from_arrays([place, *columns], names=["place", "high", "low"])

    parts = vectors.mapInArrow(run, "place int, high string, low string")
    sums = parts.groupBy("place").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")))
    # as many rows as there are pairs of dimensions
    return [int(r.high) * _SPLIT + int(r.low) for r in sums.orderBy("place").collect()]


def _squares(centred: np.ndarray) -> np.ndarray:
    """Summed squares of every dimension i and of every i + j with j >= i."""
    return np.concatenate([((centred[:, i:] + centred[:, i : i + 1]) ** 2).sum(0) for i in range(centred.shape[1])])


def _covariance(n: int, remainder: list[int], squares: list[int]) -> np.ndarray:
    """Covariances from the summed squares of sums of two dimensions.

    Values were centred on whole numbers; ``remainder`` is what is left of
    their sums, and is taken off here.
    """
    size = len(remainder)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    # n * n times the variance of dimension i plus dimension j
    spread = {p: n * s - (remainder[p[0]] + remainder[p[1]]) ** 2 for p, s in zip(pairs, squares)}
    covariance = np.empty((size, size))
    for i, j in pairs:
        # a dimension plus itself has four times its variance
        both = spread[i, j] - spread[i, i] // 4 - spread[j, j] // 4
        covariance[i, j] = covariance[j, i] = both / (2 * n * n)
    return covariance


def _whitened(centred: np.ndarray, remainder: list[int], n: int, scaled: np.ndarray) -> np.ndarray:
    return (centred.astype(float) - np.array([r / n for r in remainder])) @ scaled.T


def _scaled(components: np.ndarray, eigenvalues: np.ndarray) -> np.ndarray:
    """Components that give variance one; nothing for those without variance."""
    with np.errstate(divide="ignore"):
        return components * np.where(eigenvalues > 0, eigenvalues**-0.5, np.nan)[:, None]


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 4) -> Whitening | None:
    """Fit to the distinct vectors of a table, each counted once.

    Entries are taken as whole multiples of 1/256, rounded down. Vectors that
    are null or hold a null or non-finite entry are left out; shorter vectors
    count as ending in zeros. None if no entry is left.
    """
    own = vectors.select(F.col(column).alias("v"))
    distinct = stored(own.select(_steps("v").alias("v")).where("v is not null").distinct(), "vectors")
    n, shortest, dimensions = distinct.agg(F.count("*"), F.min(F.size("v")), F.max(F.size("v"))).first()
    if not dimensions:
        return None
    if shortest < dimensions:
        zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("v"))
        padded = stored(distinct.select(F.concat("v", zeros).alias("v")).distinct(), "vectors")
        dropped(distinct)
        distinct, n = padded, padded.count()
    nothing = [0] * dimensions
    sums = _summed(distinct, lambda v: _matrix(v, nothing).sum(0))
    centre, remainder = [s // n for s in sums], [s % n for s in sums]
    covariance = _covariance(n, remainder, _summed(distinct, lambda v: _squares(_matrix(v, centre))))
    eigenvalues, vectors_ = np.linalg.eigh(covariance)
    eigenvalues, vectors_ = eigenvalues[::-1][:components], vectors_.T[::-1][:components]
    # rounding alone leaves this much of a component without variance
    whole = float(np.trace(covariance))
    eigenvalues = np.where(eigenvalues > whole * dimensions * np.finfo(float).eps, eigenvalues, 0.0)
    scaled = _scaled(vectors_, eigenvalues)[eigenvalues > 0]
    error = _identity_error(distinct, centre, remainder, n, scaled) if len(scaled) else 0.0
    dropped(distinct)
    explained = eigenvalues / whole if whole else eigenvalues
    return Whitening(n, sums, vectors_, eigenvalues, explained, error)


def _identity_error(distinct: DataFrame, centre: list[int], remainder: list[int], n: int, scaled: np.ndarray) -> float:
    """Measured on the whitened vectors themselves, whose means are zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(scaled), len(scaled)))
        for batch in batches:
            white = _whitened(_matrix(batch.column(0), centre), remainder, n, scaled)
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["place", "x"])

    sums = distinct.mapInArrow(run, "place long, x double").groupBy("place").agg(F.sum("x").alias("x")).orderBy("place")
    covariance = np.array([r.x for r in sums.collect()]).reshape(len(scaled), -1) / n
    return float(np.abs(covariance - np.eye(len(scaled))).max())


def whiten(vectors: DataFrame, fitted: Whitening | None, column: str = "embedding") -> DataFrame:
    """Whiten every vector with what ``fit_whitening`` found.

    Returns the rows whose vector is complete, with all their columns and two
    more (columns of these names are replaced): ``whitened``, an array with a
    value for each component, null where the component has no variance; and
    ``deviation``, the summed squares of n times the vector less the fitted
    sums, exact, null where it exceeds 64 bits.
    """
    kept = [F.col(c) for c in vectors.columns if c.lower() not in ("whitened", "deviation")]
    if fitted is None:
        nothing = F.lit(None)
        return vectors.limit(0).select(*kept, nothing.cast("array<double>").alias("whitened"), nothing.cast("long").alias("deviation"))
    n, centre, remainder = fitted.n, fitted.centre, [s % fitted.n for s in fitted.sums]
    scaled = _scaled(fitted.components, fitted.eigenvalues)

    @F.arrow_udf("whitened array<double>, deviation long")
    def run(values: pa.Array) -> pa.Array:
        centred = _matrix(values, centre)
        white = _whitened(centred, remainder, n, scaled)
        off = centred.astype(float) * n - np.array(remainder, float)
        near = (off**2).sum(1) < 2.0**62
        deviation = np.full(len(values), None, object)
        deviation[near] = ((centred[near].astype(np.int64) * n - np.array(remainder, np.int64)) ** 2).sum(1)
        for row in np.flatnonzero(~near):
            total = sum((int(c) * n - r) ** 2 for c, r in zip(centred[row], remainder))
            deviation[row] = total if total < 1 << 63 else None
        ends = pa.array(np.arange(len(values) + 1) * len(scaled), pa.int32())
        white = pa.ListArray.from_arrays(ends, pa.array(white.ravel(), from_pandas=True))
        return pa.StructArray.from_arrays([white, pa.array(deviation, pa.int64())], names=["whitened", "deviation"])

    complete = vectors.select(F.struct(*kept).alias("row"), _steps(column, len(centre)).alias("steps"))
    complete = complete.where("steps is not null").select("row", run("steps").alias("white"))
    return complete.select("row.*", "white.*")
