"""Nearest vectors by inner product, found through a few random projections.

Vectors get one more component so that the largest inner product becomes the
smallest distance. Their projections on a few Gaussian directions are indexed
by a kd-tree. A projected distance, over the true one, follows a chi-square
distribution; a search goes on through the leaves nearest to the query and
stops once a closer vector, by that law, is unlikely to lie further out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.storage import stored

#: Directions of the index, and how sure a search is that no neighbour lies behind its last leaf.
DIRECTIONS = 8
CONFIDENCE = 0.97
#: Vectors of one cell of the upper tree (a unit of work) and of one leaf below it.
CELL_ROWS = 20_000
LEAF_ROWS = 256
#: Queries of one cell that one task answers.
QUERY_ROWS = 5_000
#: Rows that place the cuts of the upper tree. Every row is indexed.
SAMPLE_ROWS = 20_000


def chi_square_limit(share: float, freedom: int) -> float:
    """The value below which a chi-square variable of an even number of degrees of freedom falls with this share."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


@dataclass
class Tree:
    """Cuts of a kd-tree in level order (axis, value) and the box of each leaf."""

    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaves: int) -> Tree:
        """Halve the points along their widest axis until there are `leaves` parts, a power of two."""
        axes, cuts = np.zeros(leaves - 1, int), np.zeros(leaves - 1)
        parts = [(points, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
        for node in range(leaves - 1):
            part, low, high = parts[node]
            axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            left = part[:, axis] <= cut
            axes[node], cuts[node] = axis, cut
            below, above = high.copy(), low.copy()
            below[axis] = above[axis] = cut
            parts += [(part[left], low, below), (part[~left], above, high)]
        return cls(axes, cuts, np.array([p[1] for p in parts[leaves - 1:]]), np.array([p[2] for p in parts[leaves - 1:]]))

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf each point falls in."""
        node = np.zeros(len(points), int)
        while len(self.axes) and (node < len(self.axes)).any():
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return node - len(self.axes)


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from every point to every box."""
    total = np.zeros((len(points), len(low)))
    for k in range(points.shape[1]):
        x = points[:, k, None]
        total += np.maximum(np.maximum(low[None, :, k] - x, x - high[None, :, k]), 0) ** 2
    return total


@dataclass
class Projection:
    """From a vector to its place in the index; `longest` is the largest norm of all vectors."""

    longest: float
    directions: np.ndarray

    @classmethod
    def draw(cls, longest: float, width: int, seed: int = 7) -> Projection:
        return cls(longest, np.random.default_rng(seed).normal(size=(width + 1, DIRECTIONS)))

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))
        return vectors @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries are stretched to the largest norm, which changes no order."""
        return self.stretched(vectors) @ self.directions[:-1]

    def stretched(self, vectors: np.ndarray) -> np.ndarray:
        return vectors * (self.longest / np.sqrt((vectors ** 2).sum(1)))[:, None]

    def squared_distance(self, vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Between stretched queries and the rows whose inner products with the queries are `scores`."""
        return 2 * self.longest ** 2 - 2 * scores * (self.longest / np.sqrt((vectors ** 2).sum(1)))[:, None]


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores of each row, the lowest last; ties at the border go to the smaller ids."""
    top = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    border = np.take_along_axis(scores, top, 1).min(1, keepdims=True)
    tied = np.flatnonzero((scores >= border).sum(1) > count)
    if len(tied):
        top[tied] = np.lexsort((ids[tied], -scores[tied]))[:, :count]
    order = np.argsort(-np.take_along_axis(scores, top, 1), axis=1)
    return np.take_along_axis(top, order, 1)


def search_cell(projection: Projection, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray,
                reach: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the best rows of one cell for each query, padded with -1 and minus infinity.

    reach is the squared distance of the worst neighbour each query has so far.
    A query visits the cell's leaves from the nearest on and stops when the
    projected distance of the next one passes the chi-square limit.
    """
    limit = chi_square_limit(CONFIDENCE, DIRECTIONS)
    places, asked = projection.rows(vectors), projection.queries(queries)
    leaves = 1 << max(0, math.ceil(math.log2(max(1, len(ids) / LEAF_ROWS))))
    tree = Tree.fit(places, leaves)
    leaf = tree.leaf(places)
    order = np.argsort(leaf, kind="stable")
    bounds = np.searchsorted(leaf[order], np.arange(leaves + 1))
    distance = box_distance(asked, tree.low, tree.high)
    visits = np.argsort(distance, axis=1, kind="stable")
    best = np.full((len(queries), count), -1)
    scores = np.full((len(queries), count), -np.inf)
    reach, active = reach.copy(), np.arange(len(queries))
    for step in range(leaves):
        next_leaf = visits[active, step]
        near = distance[active, next_leaf] <= reach[active] * limit
        active, next_leaf = active[near], next_leaf[near]
        if not len(active):
            break
        by_leaf = np.argsort(next_leaf, kind="stable")
        starts = np.flatnonzero(np.diff(next_leaf[by_leaf], prepend=-1))
        for group in np.split(by_leaf, starts[1:]):
            rows = order[bounds[next_leaf[group[0]]]:bounds[next_leaf[group[0]] + 1]]
            who = active[group]
            found = np.concatenate([scores[who], queries[who] @ vectors[rows].T], axis=1)
            names = np.concatenate([best[who], np.broadcast_to(rows, (len(who), len(rows)))], axis=1)
            top = _best(found, np.where(names < 0, np.iinfo(np.int64).max, ids[names]), count)
            scores[who], best[who] = np.take_along_axis(found, top, 1), np.take_along_axis(names, top, 1)
            worst = projection.squared_distance(queries[who], scores[who][:, -1:])[:, 0]
            reach[who] = np.minimum(reach[who], np.maximum(worst, 1e-9 * projection.longest ** 2))
    return best, scores


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def _visit(index: DataFrame, asked: DataFrame, projection: Projection, count: int) -> DataFrame:
    """(asking, key, score): the best rows of its cell for each row (asking, vector, reach, cell) of asked.

    The queries of a cell are dealt out in chunks, each with a copy of the cell.
    """
    chunks = stored(asked.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("chunks")), "chunks")
    asked = asked.join(chunks, "cell").withColumn("chunk", F.pmod(F.xxhash64("asking"), "chunks"))
    cells = index.join(chunks, "cell").withColumn("chunk", F.explode(F.expr("sequence(0L, chunks - 1L)")))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"asking": [], "key": [], "score": []}
        if len(rows) and len(queries):
            best, scores = search_cell(projection, rows["first_id"].to_numpy(), _matrix(rows["vector"]),
                                       _matrix(queries["vector"]), queries["reach"].to_numpy(), count)
            which, place = np.nonzero(best >= 0)
            found = {"asking": queries["asking"].to_numpy()[which], "key": rows["key"].to_numpy()[best[which, place]],
                     "score": scores[which, place]}
        return pd.DataFrame(found)

    return (cells.select("cell", "chunk", "key", "first_id", "vector").groupBy("cell", "chunk")
            .cogroup(asked.select("cell", "chunk", "asking", "vector", "reach").groupBy("cell", "chunk"))
            .applyInPandas(search, "asking string, key string, score double"))


def _search(index: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """(asking, key, score) of about the `count` best keys for each asking key."""
    n, longest = index.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_003))
    sample = _matrix(index.where(draw <= 1_000_003 * min(1.0, SAMPLE_ROWS / n)).select("vector").toPandas()["vector"])
    projection = Projection.draw(longest, sample.shape[1])
    tree = Tree.fit(projection.rows(sample), 1 << max(0, math.ceil(math.log2(n / CELL_ROWS))))
    limit = chi_square_limit(CONFIDENCE, DIRECTIONS)

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf(projection.rows(_matrix(vectors))))

    @F.pandas_udf("int")
    def own_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf(projection.queries(_matrix(vectors))))

    @F.pandas_udf("array<int>")
    def other_cells(vectors: pd.Series, reach: pd.Series) -> pd.Series:
        places = projection.queries(_matrix(vectors))
        near = box_distance(places, tree.low, tree.high) <= reach.to_numpy()[:, None] * limit
        near[np.arange(len(places)), tree.leaf(places)] = False
        return pd.Series([np.flatnonzero(row) for row in near])

    index = stored(index.withColumn("cell", home("vector")), "indexed")
    first = stored(_visit(index, asked.select("asking", "vector", F.lit(float("inf")).alias("reach"),
                                              own_cell("vector").alias("cell")), projection, count), "first-cells")
    worst = first.groupBy("asking").agg(F.min("score").alias("score"), F.count("*").alias("n"))
    # The squared distance that belongs to the worst score so far, with the query stretched to the largest norm.
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    reached = asked.join(worst, "asking", "left").select("asking", "vector", F.when(
        F.col("n") >= count, F.greatest(2 * longest ** 2 - 2 * longest * F.col("score") / norm,
                                        F.lit(1e-9 * longest ** 2))).otherwise(float("inf")).alias("reach"))
    further = reached.withColumn("cell", F.explode(other_cells("vector", "reach")))
    return first.unionByName(_visit(index, further, projection, count))


def nearest_vectors(table: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `count` best rows for every query row.

    table has vec_id and embedding; is_query is a condition on its columns. The
    score is the inner product in double precision; the query's own row takes
    no part and ties go to the smaller vec_id. Rows whose vector is null, zero,
    of another length than most, or holds a null or a value that is not finite
    are left out, as are rows without vec_id. Of rows that repeat a vec_id with
    different vectors each is a candidate, and each query row is answered once
    per vector. Fewer candidates give fewer rows; an empty table gives none.

    Equal vectors are indexed once, with the few smallest of their ids that an
    answer can need, so that a vector shared by very many rows costs no more
    than any other.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = table.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"),
                        F.coalesce(is_query, F.lit(False)).alias("asks"))
    unsound = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(
        ~unsound & F.exists("vector", lambda x: x != 0))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    if not widths:
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == widths[0]["width"]).withColumn(
        "key", F.sha2(F.array_join(F.transform("vector", lambda x: (x + 0.0).cast("string")), ","), 256))

    # The window keeps the first few rows of each key in every task before it shuffles them.
    smallest = Window.partitionBy("key").orderBy("vec_id")
    few = stored(rows.groupBy("key", "vec_id").agg(F.first("vector").alias("vector"))
                 .withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= count + 1), "vectors")
    index = few.where("place = 1").select("key", "vector", F.col("vec_id").alias("first_id"))
    asking = stored(rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("key").alias("asking"))
                    .distinct(), "queries")
    asked = index.join(asking.select(F.col("asking").alias("key")).distinct(), "key").select(
        F.col("key").alias("asking"), "vector")
    found = _search(index, asked, count + 1)

    best = Window.partitionBy("asking").orderBy(F.desc("score"), "first_id")
    found = (found.join(index.select("key", "first_id"), "key").withColumn("place", F.row_number().over(best))
             .where(F.col("place") <= count + 1).select("asking", "key", "score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asking.join(found, "asking").join(few.select("key", "vec_id"), "key").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
