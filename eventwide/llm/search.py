"""Exact search for the vectors with the highest inner products, by a KD-tree per shard."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventwide.llm.storage import written

SCALE = 1024
SHARD_ROWS = 8192
#: Queries that one task searches a shard for; more make more tasks.
BLOCK_QUERIES = 16384
LEAF_ROWS = 128


class KDTree:
    """Rows split at the median of the widest dimension, with the tight box of each node.

    Node i has the children 2 * i + 1 and 2 * i + 2, and the rows order[start[i]:end[i]].
    """

    def __init__(self, values: np.ndarray) -> None:
        depth = max(0, int(np.ceil(np.log2(max(1, len(values)) / LEAF_ROWS))))
        nodes = 2 ** (depth + 1) - 1
        self.first_leaf, self.order = 2**depth - 1, np.arange(len(values))
        self.low, self.high = np.zeros((2, nodes, values.shape[1]), np.int64)
        self.start, self.end = np.zeros((2, nodes), np.int64)
        self.end[0] = len(values)
        for i in range(nodes):
            rows = self.order[self.start[i] : self.end[i]]
            self.low[i], self.high[i] = values[rows].min(axis=0), values[rows].max(axis=0)
            if i < self.first_leaf:
                widest, half = int(np.argmax(self.high[i] - self.low[i])), len(rows) // 2
                self.order[self.start[i] : self.end[i]] = rows[np.argpartition(values[rows, widest], half)]
                self.start[2 * i + 1], self.end[2 * i + 1] = self.start[i], self.start[i] + half
                self.start[2 * i + 2], self.end[2 * i + 2] = self.start[i] + half, self.end[i]
        self.values = values[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the highest inner product that the node's box allows."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, own: int, ids: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
        """The k best (score, -id), best first; `floor` is a score that k other rows reach already."""
        best: list[tuple[int, int]] = []
        queue = [(-int(bounds[0]), 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < floor:
                break
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(queue, (-int(bounds[child]), child))
                continue
            rows = slice(self.start[node], self.end[node])
            scores = self.values[rows] @ query
            for at in np.flatnonzero(scores >= floor).tolist():
                if (i := int(ids[self.order[rows.start + at]])) != own:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(scores[at]), -i))
            if len(best) == k:
                floor = max(floor, best[0][0])
        return sorted(best, reverse=True)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row, the k other rows with the highest inner products; ties go to the smaller key.

    Each component x counts as floor(SCALE * x), so scores are exact integers. Returns `query_id`, `rank` from 1,
    `vec_id` and `score`, with fewer rows for a query if there are fewer others. Keys are integers. Rows without a key, and vectors
    that are null or empty or hold null or non-finite components, take no part. Repeated rows count once; a
    row with the query's key counts as the query. Vectors are compared with those of their own length.

    Rows are dealt to shards by hash, and each task builds the KD-tree of a shard. The first shard's k-th
    score of each query is passed to all the others, as the bound below which they need not look.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    points = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(key).cast("long").alias("id"), is_query.alias("is_query"), F.transform(vector, lambda x: F.floor(SCALE * x.cast("double"))).alias("v")).distinct()
    queries = written(points.where("is_query").groupBy("id", F.size("v").alias("n")).agg(F.min("v").alias("v")))
    counted = points.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    shards, blocks = max(1, -(-counted["rows"] // SHARD_ROWS)), max(1, -(-counted["queries"] // BLOCK_QUERIES))

    def search(_: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if len(rows) and len(asked):
            ids, own, floors = rows["id"].to_numpy(), asked["id"].to_numpy(), asked["floor"].to_numpy()
            tree, wanted = KDTree(_matrix(rows["v"], len(rows))), _matrix(asked["v"], len(asked))
            for at in range(0, len(own), 512):
                for q, bounds, i, floor in zip(wanted[at : at + 512], tree.bounds(wanted[at : at + 512]), own[at : at + 512].tolist(), floors[at : at + 512].tolist(), strict=True):
                    out += [(i, -j, score) for score, j in tree.search(q, bounds, i, ids, k, floor)]
        return pa.table({name: pa.array([row[c] for row in out], pa.int64()) for c, name in enumerate(("query_id", "vec_id", "score"))})

    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("id"), F.lit(blocks))

    def searched(asked: DataFrame, first: int, last: int) -> DataFrame:
        """The queries, which have a floor each, against the shards from first to last."""
        held = points.withColumn("shard", shard).where(F.col("shard").between(first, last)).select("id", "v", F.size("v").alias("n"), "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        sent = asked.select("id", "v", "n", "floor", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))).alias("shard"), block.cast("int").alias("block"))
        by = ("shard", "block", "n")
        return held.groupBy(*by).cogroup(sent.groupBy(*by)).applyInArrow(search, "query_id long, vec_id long, score long")

    lowest = F.lit(-(1 << 63))
    found = written(searched(queries.withColumn("floor", lowest), 0, 0))
    if shards > 1:
        reached = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
        asked = written(queries.join(reached, F.col("id") == F.col("query_id"), "left").select("id", "n", "v", F.coalesce("floor", lowest).alias("floor")))
        found = found.union(searched(asked, 1, shards - 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
