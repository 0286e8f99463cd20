"""Approximate nearest neighbours by a forest of random-projection trees.

Every inner node of a tree splits the vectors at the middle of a random direction. A
query goes down all trees through one priority queue, which always opens the branch
that lies least far behind the splits it crosses, and its leaves' vectors are ranked by their exact
inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from carelake.session import ship_code


@dataclass
class Forest:
    """Complete binary trees; node i has the children 2i + 1 and 2i + 2."""

    directions: np.ndarray  # trees x nodes x dimensions
    middles: np.ndarray     # trees x nodes
    depth: int

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, rows x trees."""
        out = np.zeros((len(x), len(self.middles)), np.int64)
        for tree, (directions, middles) in enumerate(zip(self.directions, self.middles)):
            node = out[:, tree]
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", x, directions[node]) > middles[node]
                node[:] = 2 * node + 1 + right
        return out

    def search(self, x: np.ndarray, visits: int) -> Iterator[list[tuple[int, int]]]:
        """For every query the (tree, leaf) pairs it looks into, nearest first."""
        first_leaf = (1 << self.depth) - 1
        for low in range(0, len(x), 256):
            margins = np.einsum("qd,tnd->qtn", x[low:low + 256], self.directions, optimize=True) - self.middles
            for own in margins:
                own, queue, found = own.tolist(), [(0.0, t, 0) for t in range(len(self.middles))], []
                while queue and len(found) < visits:
                    crossed, tree, node = heapq.heappop(queue)
                    while node < first_leaf:
                        margin = own[tree][node]
                        near = 2 * node + 1 + (margin > 0)
                        heapq.heappush(queue, (crossed + margin * margin, tree, 4 * node + 3 - near))
                        node = near
                    found.append((tree, node))
                yield found


def grow_forest(sample: np.ndarray, depth: int, trees: int, seed: int = 5) -> Forest:
    rng, n_nodes = np.random.default_rng(seed), (1 << depth) - 1
    directions = rng.standard_normal((trees, n_nodes, sample.shape[1]))
    middles = np.zeros((trees, n_nodes))
    for tree in range(trees):
        inside = {0: np.arange(len(sample))}
        for node in range(n_nodes):
            own = inside.pop(node, np.zeros(0, np.int64))
            if len(own) > 1:
                a, b = sample[rng.choice(own, 2, replace=False)]
                if (a != b).any():
                    directions[tree, node] = a - b
            directions[tree, node] /= np.linalg.norm(directions[tree, node])
            if len(own):
                along = sample[own] @ directions[tree, node]
                middles[tree, node] = np.median(along)
                right = along > middles[tree, node]
                inside[2 * node + 1], inside[2 * node + 2] = own[~right], own[right]
    return Forest(directions, middles, depth)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of vectors with finite components that are not all zero."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite)
            .where(F.exists("embedding", lambda x: x != 0)))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def fit_forest(vectors: DataFrame, leaf_rows: int = 800, trees: int = 16, most_sample: int = 20_000) -> Forest | None:
    """Grows the trees on at most ``most_sample`` vectors, the same in every run; None without vectors.

    Leaves hold about ``leaf_rows`` vectors, but at least eight of the sample: raise it
    with the table beyond a few million vectors.
    """
    n = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most_sample).select("embedding").toArrow()["embedding"]
    if not n:
        return None
    depth = max(1, round(np.log2(max(2, min(n / leaf_rows, len(sample) / 8)))))
    return grow_forest(matrix(sample.combine_chunks()), depth, trees)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, visited_share: float = 0.055,
                       **forest_options) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query about its ``k`` nearest other vectors by inner product.

    Both inputs have vec_id and embedding, all of one length. Null and zero vectors, and those with a null or
    non-finite component, take no part. A query looks into ``visited_share`` of all leaves;
    scores are exact, and ties go to the smaller vec_id. Of equal vectors only the first k + 1 are indexed,
    since no result can hold more of them, and equal queries are searched once.
    """
    ship_code()
    spark = vectors.sparkSession
    found, asked = usable(vectors), usable(queries)
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    indexed = found.distinct().withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    forest = fit_forest(found, **forest_options)
    schema = "query_id long, vec_id long, score double"
    if forest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast((forest.directions, forest.middles, forest.depth))
    leaves = len(forest.middles) << forest.depth
    visits = max(4 * len(forest.middles), round(visited_share * leaves))

    def cells(searching: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            forest = Forest(*shared.value)
            for batch in batches:
                for low in range(0, batch.num_rows, 512):
                    part = batch.slice(low, 512)
                    x = matrix(part.column(1))
                    if searching:
                        found = [[tree << 32 | leaf for tree, leaf in v] for v in forest.search(x, visits)]
                    else:
                        found = forest.leaves(x) + (np.arange(len(forest.middles)) << 32)
                    row = np.repeat(np.arange(len(x)), [len(f) for f in found])
                    part = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int64)), pa.array([searching] * len(row)),
                                                      *part.columns], names=["cell", "asks", "vec_id", "embedding"])
        return run

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors of a cell come before the queries that look into it."""
        cell, ids, held = None, [], []
        for batch in batches:
            of, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            edges = np.flatnonzero((of[1:] != of[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip(np.r_[0, edges], np.r_[edges, len(of)]):
                part_ids, x = batch.column(2)[a:b].to_numpy(), matrix(batch.column(3)[a:b])
                if of[a] != cell:
                    cell, ids, held = of[a], [], []
                if not asks[a]:
                    ids.append(part_ids)
                    held.append(x)
                elif held:
                    ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                    scores = x @ held[0].T
                    most = min(k + 1, scores.shape[1])
                    least = np.partition(scores, -most, axis=1)[:, -most] - 1e-9
                    row, column = np.nonzero(scores >= least[:, None])
                    exact = (x[row] * held[0][column]).sum(axis=1)  # equal vectors get equal scores
                    yield pa.RecordBatch.from_arrays([pa.array(part_ids[row]), pa.array(ids[0][column]), pa.array(exact)],
                                                     names=["query_id", "vec_id", "score"])

    kind = "cell long, asks boolean, vec_id long, embedding array<float>"
    first = asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding")
    typed = lambda frame: frame.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    entries = typed(indexed).mapInArrow(cells(False), kind).union(typed(first).mapInArrow(cells(True), kind))
    scored = entries.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(rank, schema)

    members = asked.select("embedding", F.col("vec_id").alias("member")).distinct()
    same = members.join(first, "embedding").select(F.col("vec_id").alias("query_id"), "member")
    order = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    best = scored.distinct().withColumn("rank", F.row_number().over(order("query_id"))).where(F.col("rank") <= k + 1)
    return (best.join(same, "query_id").where("member != vec_id")
            .select(F.col("member").alias("query_id"), F.row_number().over(order("member")).alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= k))
