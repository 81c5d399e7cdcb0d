"""Embeddings turned onto their principal components and scaled to variance one.

Entries are whole numbers (see ``fixed_point``), so sums over any number of vectors are
exact and do not depend on the order of rows. Spark adds up the covariance; only that
matrix, whose size follows from the length of the vectors, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rental_warehouse.llm.eigen import largest_eigenpairs

#: Components whose variance is below this part of the largest one are rounding errors.
LEAST_VARIANCE = 1e-12


def fixed_point(vector: Column | str, steps: int, offset: int = 0) -> Column:
    """The entries as whole numbers of ``1 / steps``, rounded down, plus ``offset``.

    Null for vectors that are null or hold an entry that is null or not finite.
    """
    entries = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    # Infinite and undefined entries give no zero when multiplied by it.
    whole = F.forall(entries, lambda c: F.coalesce(c * 0 == 0, F.lit(False)) & ~F.isnan(c))
    return F.when(whole, F.transform(entries, lambda c: F.floor(c * steps) + offset))


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened ones."""

    count: int
    sums: np.ndarray  # of the entries, in each dimension
    centre: np.ndarray  # the mean rounded to whole numbers
    remainder: np.ndarray  # sums less count times centre
    components: np.ndarray  # unit vectors, as columns
    variances: np.ndarray
    explained: np.ndarray  # parts of the total variance
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.centre) - self.remainder / self.count) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances from the mean, times the squared number of vectors, exactly."""
        offsets, remainder = vectors - self.centre, self.remainder
        if (self.count * float(np.abs(offsets).max(initial=0) + 1)) ** 2 * len(self.sums) >= 2 ** 62:
            offsets, remainder = offsets.astype(object), remainder.astype(object)
        return ((self.count * offsets - remainder) ** 2).sum(axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _covariance(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of changed vectors, with their number as divisor.

    Each task adds up the products of its own vectors. A column of ones in front gives
    the sums and the number of vectors in the same way.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                changed = change(_matrix(batch.column(0)))
                rows = np.hstack([np.ones((len(changed), 1)), changed])
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.record_batch({"products": [total[np.triu_indices(len(total))]]})

    parts = vectors.select("vector").mapInArrow(products, "products array<double>")
    added = parts.select(F.posexplode("products").alias("place", "part")).groupBy("place").agg(F.sum("part").alias("total"))
    upper = np.array([r.total for r in added.orderBy("place").collect()])
    size = int((2 * len(upper)) ** 0.5)
    whole = np.zeros((size, size))
    whole[np.triu_indices(size)] = upper
    whole = whole + np.triu(whole, 1).T
    mean = whole[0, 1:] / whole[0, 0]
    return whole[1:, 1:] / whole[0, 0] - np.outer(mean, mean)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learns the principal components of all rows of ``vectors``, whose ``vector`` is an array of whole numbers of one length.

    None if there are no vectors, or no two different ones. Components along which the
    vectors do not vary are left out, so there can be fewer than asked for.
    """
    per_dimension = vectors.select(F.posexplode("vector").alias("place", "entry")).groupBy("place").agg(
        F.sum("entry").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("place").collect()
    if not per_dimension:
        return None
    count, sums = per_dimension[0].n, np.array([r.total for r in per_dimension], dtype=np.int64)
    centre = (sums + count // 2) // count
    covariance = _covariance(vectors, lambda x: (x - centre).astype(float))
    variances, directions = largest_eigenpairs(covariance, components)
    real = variances > LEAST_VARIANCE * variances.max()
    if not real.any():
        return None
    fitted = dict(count=count, sums=sums, centre=centre, remainder=sums - count * centre, components=directions[:, real],
                  variances=variances[real], explained=variances[real] / np.trace(covariance))
    white = _covariance(vectors, Whitening(**fitted, identity_error=0.0).apply)
    return Whitening(**fitted, identity_error=float(np.abs(white - np.eye(len(white))).max()))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Fits on all rows of ``vectors`` and returns one row for each vector and component.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; other columns
    are ignored. Columns of the result:

    * ``vec_id``, and ``component`` from 1, by falling variance;
    * ``n``: the vectors that were fitted;
    * ``deviation``: the squared distance of the vector from the mean, times the square
      of ``n``, an exact whole number (an error if it does not fit);
    * ``whitened``: the vector's part along the component, with variance one;
    * ``explained``: the component's part of the total variance;
    * ``identity_error``: how far the covariance of all whitened vectors is from the
      identity at most.

    Null vectors take no part, nor do vectors of another length than the most frequent
    one (the longer one of two equally frequent). Repeated rows all count. Null ids stay.
    No vectors, or only equal ones, give no rows.
    """
    spark = vectors.sparkSession
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    usable = vectors.select("vec_id", "vector").where("size(vector) > 0")
    length = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("vector") == (length.length if length else 0))
    fitted = fit_whitening(usable, components) if length else None
    if fitted is None:
        return spark.createDataFrame([], schema)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(1))
                yield pa.record_batch({"vec_id": batch.column(0), "deviation": pa.array(fitted.deviations(rows).tolist(), pa.int64()),
                                       "whitened": pa.array(list(fitted.apply(rows)), pa.list_(pa.float64()))})

    rows = usable.select(F.col("vec_id").cast("bigint"), "vector").mapInArrow(turned, "vec_id bigint, deviation bigint, whitened array<double>")
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
