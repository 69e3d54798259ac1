"""Whiten embeddings: project them on the axes of their largest variance, with variance 1 along each.

Entries are first rounded down to steps, so that equal vectors are exactly
equal. Each different vector is then handled once: it enters the covariance
with a weight, 1 or the number of its copies, is whitened once, and is joined
back to all rows that hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.storage import stored

#: Variance below this share of the largest counts as none.
NO_VARIANCE = 1e-12
#: Entries of more steps than this would not be exact in double precision.
MOST_STEPS = 1 << 40


def stepped_vectors(rows: DataFrame, steps: int = 256, vector: str = "embedding") -> DataFrame:
    """(vec_id, x): each entry c of a vector as floor(steps * c).

    Rows whose vector is null, empty or of another length than most, or holds
    a null, non-finite or huge entry (2^40 steps or more), are left out.
    """
    entries = F.col(vector)
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * steps) < MOST_STEPS))
    x = rows.where(usable & (F.size(entries) > 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(entries, lambda c: F.floor(c.cast("double") * steps)).alias("x"))
    lengths = x.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return x.where(F.size("x") == (lengths["length"] if lengths else 0))


def _summed(vectors: DataFrame, width: int, add: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what `add` makes of a batch's vectors and weights: `width` numbers, one partial sum a task."""
    dtype = {"bigint": np.int64, "double": np.float64}[kind]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype)
        for batch in batches:
            if batch.num_rows:
                total += add(_matrix(batch.column("x")), batch.column("weight").to_numpy())
        yield pa.RecordBatch.from_pydict({"place": np.arange(width), "value": total})

    rows = vectors.select("x", "weight").mapInArrow(partial, f"place bigint, value {kind}").groupBy("place").agg(
        F.sum("value").alias("value")).collect()  # as many rows as `width`, whatever the number of vectors
    total = np.zeros(width, dtype)
    for place, value in rows:
        total[place] = value
    return total


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def whiten(x: DataFrame, components: int = 4, by_copies: bool = False) -> DataFrame:
    """One row per row of x and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    x has vec_id and x, arrays of whole numbers of one length. The vectors that
    are fitted are all different ones, each with weight 1 or, with `by_copies`,
    the number of its copies; n is their total weight and S the weighted sum of
    each dimension. Components are the unit eigenvectors of their covariance,
    numbered from 1 by falling eigenvalue, with one sign for all rows; those
    without variance are left out, so equal vectors alone give no rows.
    deviation is the exact squared length of n * x - S, null beyond a bigint.
    explained is the component's share of the whole variance. identity_error is
    the largest difference between the covariance of the whitened vectors,
    measured on them, and the identity. An empty table gives no rows.
    """
    x = stored(x.select("vec_id", "x"), "vectors")
    weight = F.count("*") if by_copies else F.lit(1).cast("bigint")
    distinct = stored(x.groupBy("x").agg(weight.alias("weight")), "different-vectors")
    first = distinct.select(F.size("x")).first()
    width = first[0] if first else 0
    sums = _summed(distinct, width + 1, lambda v, w: np.append(w @ v, w.sum()), "bigint")
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / max(n, 1)

    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - mean
        return ((centred * weights[:, None]).T @ centred).ravel()

    covariance = _summed(distinct, width * width, products, "double").reshape(width, width) / max(n, 1)
    values, axes = np.linalg.eigh(covariance) if width else (np.zeros(0), np.zeros((0, 0)))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    kept = values > NO_VARIANCE * values.max(initial=0)
    values, axes = values[kept], axes[:, kept]
    scale = axes / np.sqrt(values)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, width), np.int64)
            exact = int(np.abs(vectors).max(initial=0)) * n + int(np.abs(sums).max(initial=0))
            away = vectors.astype(object if exact ** 2 * width >= 1 << 63 else np.int64) * n - sums
            deviation = [int(d) if d < 1 << 63 else None for d in (away * away).sum(1)]
            flat = ((vectors - mean) @ scale).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column("x"), batch.column("weight"), pa.array(deviation, pa.int64()),
                pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * len(values), pa.array(flat, pa.float64()))],
                ["x", "weight", "deviation", "whitened"])

    done = stored(distinct.mapInArrow(whitened, "x array<bigint>, weight bigint, deviation bigint, whitened array<double>"),
                  "whitened-vectors")
    k = len(values)
    measured = _summed(done.select(F.col("whitened").alias("x"), "weight"), k + k * k,
                       lambda v, w: np.append(w @ v, ((v * w[:, None]).T @ v).ravel()), "double") / max(n, 1)
    error = np.abs(measured[k:].reshape(k, k) - np.outer(measured[:k], measured[:k]) - np.eye(k)).max(initial=0)
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values]).cast("array<double>")
    # Both sides are stored, so that the rows of a vector with very many copies are split between tasks.
    return x.join(done.drop("weight"), "x").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(float(error)).alias("identity_error"))
