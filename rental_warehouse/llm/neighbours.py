"""Approximate nearest neighbours by inner product, in a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random
projection. The trees are fitted on a bounded sample; every vector is then sent
down to its leaf in each. A query looks through all trees at once: a shared
priority queue holds the branches not taken, ordered by how far the query lies on
the other side of the split, and the search ends where that is farther than a
neighbour is likely to be. The vectors in the leaves reached are compared with the
query exactly.

To make the largest inner product the smallest distance, vectors get one more
component, which brings all of them to the same norm.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rental_warehouse.llm.common import written

#: Vectors on which the trees are fitted.
SAMPLE_ROWS = 20_000
TREES = 4
LEAF_ROWS = 256
#: How far behind a split a query looks, in standard deviations of the projected distance to its neighbours.
REACH = 1.1
#: Query vectors that meet a leaf at once.
BLOCK_QUERIES = 10_000


@dataclass
class Forest:
    """Node ``i`` splits at ``planes[i] @ x > cuts[i]``; a child below zero is leaf ``~child``."""

    planes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    roots: list[int]
    sample: np.ndarray
    norm: float

    @classmethod
    def fit(cls, sample: np.ndarray, norm: float, trees: int, leaf_rows: int, seed: int = 11) -> Forest:
        rng = np.random.default_rng(seed)
        points = raise_norms(sample, norm)
        planes, cuts, children, leaves = [], [], [], 0

        def grow(rows: np.ndarray) -> int:
            nonlocal leaves
            if len(rows) > leaf_rows:
                plane = rng.normal(size=points.shape[1])
                plane /= np.linalg.norm(plane)
                at = points[rows] @ plane
                cut = np.median(at)
                above = at > cut
                if above.any():
                    node = len(planes)
                    planes.append(plane)
                    cuts.append(cut)
                    children.append((0, 0))
                    children[node] = grow(rows[~above]), grow(rows[above])
                    return node
            leaves += 1
            return -leaves

        roots = [grow(np.arange(len(points))) for _ in range(trees)]
        width = points.shape[1]
        return cls(np.array(planes).reshape(-1, width), np.array(cuts), np.array(children, int).reshape(-1, 2), roots, sample, norm)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        points, out = raise_norms(vectors, self.norm), np.zeros((len(vectors), len(self.roots)), np.int64)
        for t, root in enumerate(self.roots):
            node = np.full(len(points), root)
            while (inner := np.flatnonzero(node >= 0)).size:
                at = node[inner]
                above = np.einsum("ij,ij->i", points[inner], self.planes[at]) > self.cuts[at]
                node[inner] = self.children[at, above.astype(int)]
            out[:, t] = ~node
        return out

    def search(self, queries: np.ndarray, k: int, reach: float, rows: int) -> tuple[list[list[int]], np.ndarray]:
        """The leaves to look through for each query, and an inner product below which candidates can be left out.

        The sample tells how near the ``k`` nearest are at least. What is left out
        has some three times ``k`` better ones among all ``rows``, so that enough are
        found even for a query that misses many. More than ``k`` of the sample itself
        are always better, so no query's ``k`` nearest are left out, however many rows there are.
        """
        better = min(3 * k, max(k + 1, math.ceil(3 * k * len(self.sample) / rows)))
        scores = -np.sort(-(queries @ self.sample.T), axis=1)[:, :3 * k + 1]
        none = np.full(len(queries), -np.inf)
        near = scores[:, k] if scores.shape[1] > k else none  # one more, as the query itself may be among them
        floor = scores[:, better] if scores.shape[1] > better else none
        lengths = np.linalg.norm(queries, axis=1)
        far = np.sqrt(np.maximum(0, 2 * self.norm ** 2 - 2 * self.norm * near / lengths))
        limit = reach * far / math.sqrt(self.planes.shape[1] or 1)
        points = np.hstack([queries * (self.norm / lengths)[:, None], np.zeros((len(queries), 1))])
        sides = points @ self.planes.T - self.cuts
        found = []
        for side, most in zip(sides.tolist(), limit.tolist()):
            ahead, leaves = [(0.0, root) for root in self.roots], []
            while ahead:
                behind, node = heapq.heappop(ahead)
                if behind > most:
                    break
                if node < 0:
                    leaves.append(~node)
                    continue
                low, high = self.children[node].tolist()
                heapq.heappush(ahead, (max(behind, side[node]), low))
                heapq.heappush(ahead, (max(behind, -side[node]), high))
            found.append(leaves)
        return found, floor


def raise_norms(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with one more component, all of length ``norm``."""
    rest = np.sqrt(np.maximum(0, norm ** 2 - np.einsum("ij,ij->i", vectors, vectors)))
    return np.hstack([vectors, rest[:, None]])


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, sample_rows: int = SAMPLE_ROWS, trees: int = TREES,
    leaf_rows: int = LEAF_ROWS, reach: float = REACH,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Columns ``query_id``, ``rank`` (from 1; ties to the smaller id), ``vec_id``
    and ``score`` (the exact inner product, rounded once). A query is not its own
    neighbour. Vectors that are null, zero, hold null or non-finite components or
    are not as long as most (the longer of two equally frequent lengths) take no part,
    nor do null ids; a repeated row counts once.

    Equal vectors are searched once, with their ``k + 1`` smallest ids; no query
    can need more of them, so a very common vector costs no more than a rare one.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", queries.alias("asks")).where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = written(rows.withColumn("n", F.dense_rank().over(alike)).where(F.col("n") <= k + 1)
                       .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    by_size = distinct.groupBy(F.size("embedding").alias("size")).agg(F.sqrt(F.max(square)).alias("norm"), F.count(F.lit(1)).alias("count"))
    usual = by_size.orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, norm, count = usual
    distinct = distinct.where(F.size("embedding") == size)
    sample = distinct.select("embedding", F.xxhash64("ids").alias("h")).orderBy("h").limit(sample_rows).select("embedding").toArrow()
    forest = Forest.fit(_matrix(sample.column(0).combine_chunks()), norm, trees, leaf_rows)
    shared = spark.sparkContext.broadcast(forest)  # bounded by sample_rows

    asked = rows.where("asks").groupBy("embedding").agg(F.min("vec_id").alias("asker")).where(F.size("embedding") == size)

    def sent_down(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            if len(batch):
                leaves = shared.value.leaves_of(_matrix(batch.column("embedding")))
                at = pa.array(np.repeat(np.arange(len(batch)), leaves.shape[1]))
                yield pa.record_batch([pa.array(leaves.ravel()), *(batch.column(c).take(at) for c in ("embedding", "ids"))],
                                      names=["leaf", "embedding", "ids"])

    def looked_up(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for i in range(0, len(batch), 512):
                part = batch.slice(i, 512)
                leaves, floor = shared.value.search(_matrix(part.column("embedding")), k, reach, count)
                at = pa.array(np.repeat(np.arange(len(part)), [len(x) for x in leaves]))
                yield pa.record_batch([pa.array([x for each in leaves for x in each], pa.int64()), part.column("embedding").take(at),
                                       part.column("asker").take(at), pa.array(floor).take(at)], names=["leaf", "embedding", "asker", "floor"])

    def compared(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for row in range(len(batch)):
                found, asking = batch.column("found")[row].values, batch.column("asking")[row].values
                candidates, seekers = _matrix(found.field("embedding")), _matrix(asking.field("embedding"))
                floor = asking.field("floor").to_numpy()
                q, c = np.nonzero(seekers @ candidates.T >= floor[:, None] - 1e-9 * (1 + np.abs(np.nan_to_num(floor, neginf=0)))[:, None])
                exact = np.array([math.fsum(x) for x in seekers[q] * candidates[c]])
                # Only a block's own k + 1 best can be among the best of all; of equal scores, those with the smallest ids.
                order = np.lexsort((pc.list_element(found.field("ids"), 0).to_numpy()[c], -exact, q))
                best_first = order[np.arange(len(q)) - np.searchsorted(q, q) <= k]
                q, c, exact = q[best_first], c[best_first], exact[best_first]
                yield pa.record_batch([asking.field("asker").take(pa.array(q)), found.field("ids").take(pa.array(c)), pa.array(exact, pa.float64())],
                                      names=["asker", "ids", "score"])

    # Both sides of a leaf come in blocks of bounded size, however large the table.
    blocks, askers = -(-count // sample_rows), -(-asked.count() // BLOCK_QUERIES)
    kind = vectors.schema["embedding"].dataType.simpleString()
    index = (distinct.mapInArrow(sent_down, f"leaf bigint, embedding {kind}, ids array<bigint>")
             .groupBy("leaf", F.pmod(F.xxhash64("ids"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("embedding", "ids")).alias("found")))
    probes = (asked.mapInArrow(looked_up, f"leaf bigint, embedding {kind}, asker bigint, floor double")
              .groupBy("leaf", F.pmod(F.xxhash64("asker"), F.lit(askers or 1)).alias("part")).agg(F.collect_list(F.struct("embedding", "asker", "floor")).alias("asking")))
    pairs = index.join(probes, "leaf").select("found", "asking").mapInArrow(compared, "asker bigint, ids array<bigint>, score double").distinct()

    best = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    near = (pairs.select("asker", "score", F.explode("ids").alias("vec_id")).withColumn("n", F.row_number().over(best))
            .where(F.col("n") <= k + 1).select("asker", "score", "vec_id"))
    members = rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").distinct().join(asked, "embedding").select("query_id", "asker")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (members.join(near, "asker").where(F.col("query_id") != F.col("vec_id")).withColumn("rank", F.row_number().over(own))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
