"""Approximate nearest neighbours by inner product, with a tree of k-means centres.

A tree is fitted to a bounded sample and every vector is put in one of its
leaves. A query walks the tree best-first: a priority queue holds the branches
seen so far, and the one whose centre is nearest is opened next. How many
leaves a query must visit is measured: for some queries all rows are compared,
and the visits widen until the leaves hold the wanted share of the true
neighbours.

The leaves are searched in rounds, each of several times as many as before. What
a query has found so far bounds what later leaves may still return, and leaves
too far away to hold anything nearer are left out.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.graph import stored
from tidepool.sources.tables import read_input

SAMPLE = 20_000
PROBES = 200
BRANCHES = 12
LEAF_ROWS = 400
CHUNK_ROWS = 20_000
CHUNK_QUERIES = 5_000
RECALL = 0.97
WIDER = 4
SLACK = 1e-9
FOUND = "query_id long, vec_id long, score double"


class Tree:
    """Centres of a hierarchical k-means; nodes without children are leaves."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 5):
        self.random = np.random.default_rng(seed)
        self.centres: list[np.ndarray] = []
        self.children: list[np.ndarray] = []
        self._grow(sample, sample.mean(axis=0), max(1, leaves))
        self.centres = np.array(self.centres)

    def _grow(self, rows: np.ndarray, centre: np.ndarray, leaves: int) -> int:
        node = len(self.children)
        self.centres.append(centre)
        self.children.append(np.zeros(0, np.int64))
        k = min(BRANCHES, leaves, len(np.unique(rows, axis=0)))
        if k > 1:
            centres, nearest = self._means(rows, k)
            parts = [(c, rows[nearest == i]) for i, c in enumerate(centres) if (nearest == i).any()]
            if len(parts) > 1:
                self.children[node] = np.array([self._grow(part, c, round(leaves * len(part) / len(rows))) for c, part in parts])
        return node

    def _means(self, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        centres = np.unique(rows, axis=0)
        centres = centres[self.random.choice(len(centres), k, replace=False)]
        for _ in range(10):
            nearest = _nearest(rows, centres)
            size = np.bincount(nearest, minlength=k)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, rows)
            centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
        return centres, _nearest(rows, centres)

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        """The leaf each row falls in, by the nearest centre at every level."""
        at = np.zeros(len(rows), np.int64)
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, members = todo.pop()
            children = self.children[node]
            if not len(children):
                at[members] = node
                continue
            nearest = _nearest(rows[members], self.centres[children])
            todo += [(int(c), members[nearest == i]) for i, c in enumerate(children) if (nearest == i).any()]
        return at

    def visits(self, query: np.ndarray, most: int | None = None) -> list[int]:
        """Leaves in the order that a best-first walk reaches them."""
        near = self.centres @ query
        queue, order = [(-near[0], 0)], []
        while queue and (most is None or len(order) < most):
            node = heapq.heappop(queue)[1]
            if len(self.children[node]):
                for child in self.children[node].tolist():
                    heapq.heappush(queue, (-near[child], child))
            else:
                order.append(node)
        return order


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _best(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, bounds: np.ndarray | None = None
) -> pd.DataFrame:
    """The ``k`` nearest rows of each query, ties to the smaller id; only those that reach its bound, if it has one."""
    bounds = np.full(len(queries), -np.inf) if bounds is None else np.nan_to_num(bounds, nan=-np.inf)
    found = []
    for low in range(0, len(queries), 256):
        near = queries[low : low + 256] @ rows.T
        for i, scores in enumerate(near, low):
            edge = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            edge = max(edge, bounds[i])
            at = np.flatnonzero(scores >= edge - SLACK * (1 + abs(edge)))
            if not len(at):
                continue
            exact = (rows[at] * queries[i]).sum(axis=1)
            order = np.lexsort((ids[at], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[at][order], "score": exact[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(embedding: Column) -> Column:
    """True for a vector without null or non-finite components that is not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _nearest_rows(frame: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def chunked(placed: DataFrame, asked: DataFrame, rows: int = CHUNK_ROWS, queries: int = CHUNK_QUERIES) -> tuple[DataFrame, DataFrame]:
    """Deal the rows and the queries of each leaf over groups of about ``rows`` and ``queries`` of them.

    ``placed`` has vec_id and leaf, ``asked`` query_id and leaf. Both get the
    columns chunk and part: every chunk of a leaf's rows meets every part of its
    queries in one group. Leaves that no query visits are left out.
    """
    held = placed.groupBy("leaf").agg(F.ceil(F.count("*") / rows).alias("chunks"))
    wanted = asked.groupBy("leaf").agg(F.ceil(F.count("*") / queries).alias("parts"))
    leaves = stored(held.join(wanted, "leaf"), "chunks")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    left = placed.join(leaves, "leaf").withColumn("chunk", own("vec_id", "chunks")).withColumn("part", each("parts"))
    right = asked.join(leaves, "leaf").withColumn("part", own("query_id", "parts")).withColumn("chunk", each("chunks"))
    return left.drop("chunks", "parts"), right.drop("chunks", "parts")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``queries`` holds.

    ``vectors`` has vec_id (unique) and embedding; other columns are ignored.
    Vectors that are null, all zero, or hold null or non-finite components take
    no part. Vectors of different lengths have no inner product, so each length
    has an index of its own. Returns query_id, rank from 1, vec_id and score; an
    empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks"))
    rows = rows.where(usable(F.col("embedding")))
    lengths = sorted(r[0] for r in rows.select(F.size("embedding")).distinct().collect())
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, [_nearest_of_length(rows.where(F.size("embedding") == n), k, recall) for n in lengths])


def _nearest_of_length(rows: DataFrame, k: int, recall: float) -> DataFrame:
    """The search among usable vectors of one length.

    Of equal vectors only the ``k`` + 1 of smallest id can be among the nearest,
    so the index holds no more of them, and equal queries are searched once.
    """
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    index = stored(rows.select("vec_id", "embedding", F.row_number().over(alike).alias("nth")).where(F.col("nth") <= k + 1), "vectors")
    n = index.count()
    share = min(1.0, SAMPLE / n)
    sample = index.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < max(1, int(share * (1 << 30)))).orderBy("vec_id")
    points = _matrix((sample if share < 1 else index.orderBy("vec_id")).select("embedding").toPandas().embedding)
    if not len(points):
        points = _matrix(index.limit(1).toPandas().embedding)
    tree = Tree(points, min(math.ceil(n / LEAF_ROWS), max(1, len(points) // 8)))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                vectors = _matrix(frame.embedding)
                leaf = tree.leaf(vectors)
                yield frame.assign(leaf=leaf, far=np.linalg.norm(vectors - tree.centres[leaf], axis=1))

    placed = stored(index.select("vec_id", "embedding").mapInPandas(place, "vec_id long, embedding array<double>, leaf long, far double"), "leaves")
    widths = placed.groupBy("leaf").agg(F.max("far").alias("far")).toPandas()  # one row for each leaf of the tree
    radius = np.zeros(len(tree.centres))
    radius[widths.leaf] = widths.far
    placed = placed.drop("far")
    asking = rows.where("asks")
    alone = stored(asking.groupBy("embedding").agg(F.min("vec_id").alias("query_id")), "queries")
    probes = alone.orderBy(F.xxhash64("query_id")).limit(PROBES).toPandas()
    visits = _calibrated_visits(placed, tree, probes, k, recall)

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                queries = _matrix(frame.embedding)
                leaves = [tree.visits(q, visits) for q in queries]
                nearest = [tree.centres[at] @ q + radius[at] * np.linalg.norm(q) for q, at in zip(queries, leaves)]
                yield frame[["query_id"]].assign(leaf=leaves, reach=nearest)

    walked = stored(alone.mapInPandas(walk, "query_id long, leaf array<long>, reach array<double>"), "visits")
    nearest = _search_in_rounds(placed, walked, alone, visits, k)
    members = asking.join(alone, "embedding").select("query_id", F.col("vec_id").alias("asker"))
    each = members.join(nearest, "query_id").where("asker != vec_id").select(F.col("asker").alias("query_id"), "vec_id", "score")
    return _nearest_rows(each, k).select("query_id", "rank", "vec_id", "score")


def _search_in_rounds(placed: DataFrame, walked: DataFrame, alone: DataFrame, visits: int, k: int) -> DataFrame:
    """The ``k`` + 1 nearest rows in the leaves that each query visits.

    ``walked`` has, per query, its leaves in the order of the walk and the
    greatest score that a row of each can have.
    """

    def search(block: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asks.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        bounds = asks.bound.to_numpy(np.float64)
        return _best(asks.query_id.to_numpy(), _matrix(asks.embedding), block.vec_id.to_numpy(), _matrix(block.embedding), k + 1, bounds)

    found, seen, more = None, 0, 1
    group = ["leaf", "chunk", "part"]
    while seen < visits:
        leaves = F.arrays_zip(F.slice("leaf", seen + 1, more).alias("leaf"), F.slice("reach", seen + 1, more).alias("reach"))
        asked = walked.select("query_id", F.explode(leaves).alias("at")).select("query_id", "at.leaf", "at.reach")
        if found is None:
            asked = asked.withColumn("bound", F.lit(None).cast("double"))
        else:
            full = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("bound")).where(F.col("n") > k)
            asked = asked.join(full.select("query_id", "bound"), "query_id", "left")
            asked = asked.where(f"bound IS NULL OR reach >= bound - {SLACK} * (1 + abs(bound))")
        dealt, asked = chunked(placed, asked.drop("reach"))
        asked = asked.join(alone, "query_id")
        new = dealt.groupBy(*group).cogroup(asked.groupBy(*group)).applyInPandas(search, FOUND)
        found = stored(_nearest_rows(new if found is None else found.union(new), k + 1).drop("rank"), "found")
        seen, more = seen + more, more * WIDER
    return found


def _calibrated_visits(placed: DataFrame, tree: Tree, probes: pd.DataFrame, k: int, recall: float) -> int:
    """The fewest leaf visits that reach ``recall`` for a few queries compared with all rows."""
    if probes.empty:
        return 1
    ids, queries = probes.query_id.to_numpy(), _matrix(probes.embedding)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                best = _best(ids, queries, frame.vec_id.to_numpy(), _matrix(frame.embedding), k + 1)
                yield best.merge(frame[["vec_id", "leaf"]], on="vec_id")

    true = _nearest_rows(placed.mapInPandas(compare, f"{FOUND}, leaf long"), k + 1).select("query_id", "leaf").toPandas()
    order = {q: {leaf: i + 1 for i, leaf in enumerate(tree.visits(v))} for q, v in zip(ids.tolist(), queries)}
    needed = np.sort([order[q][leaf] for q, leaf in zip(true.query_id.tolist(), true.leaf.tolist())])
    return int(needed[min(len(needed) - 1, math.ceil(recall * len(needed)) - 1)])


def embedding_neighbours(spark, tables_dir: str) -> DataFrame:
    """The 20 nearest of all other vectors for every vector whose id is divisible by 20."""
    return nearest_neighbours(read_input(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
