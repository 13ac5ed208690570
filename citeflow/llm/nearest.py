"""Exact top-k search by inner product with M-trees.

An M-tree pages vectors into nodes. Each node keeps a pivot, the radius that
covers all below it and its distance to its parent's pivot. By the triangle
inequality, the stored distances tell that nodes and vectors are too far away
without computing their distance. A block of queries goes through a tree
together, so that each page is compared with all queries that need it at once.

The largest inner product is turned into the smallest distance by one more
coordinate, ``sqrt(largest norm² - norm²)``, which gives all vectors one norm.
Scores themselves are whole numbers and computed exactly; the bounds, being
floating point, keep a margin for rounding.

Vectors are dealt into trees of bounded size, which are written once. Queries
visit every tree in blocks, and each query's best few of all trees are merged.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.llm.common import written

PAGE, FANOUT = 64, 12
MARGIN = 1e-6
NONE = -np.iinfo(np.int64).max  # below every score


@dataclass
class Node:
    """``children`` are nodes or, in a leaf, None: then ``start`` to ``end`` are its vectors, by distance to the pivot."""

    pivot: np.ndarray
    radius: float
    to_parent: float
    start: int
    end: int
    children: list[Node] | None


class MTree:
    """Vectors of whole numbers with their IDs, paged by distance."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, largest: int):
        norms = (vectors * vectors).sum(axis=1)
        points = np.hstack([vectors, np.sqrt(np.maximum(0, largest - norms))[:, None]]).astype(np.float64)
        self.order, self.apart = np.arange(len(ids)), np.zeros(len(ids))
        self.root = self._page(points, 0, len(ids), points[0], 0.0)
        # No sum of products exceeds the largest norm², so below 2**53 the much faster floating point is exact.
        self.ids, self.vectors, self.largest = ids[self.order], vectors[self.order].astype(np.float64 if largest < 2**53 else np.int64), largest

    def _page(self, points: np.ndarray, start: int, end: int, pivot: np.ndarray, to_parent: float) -> Node:
        own = self.order[start:end]
        away = np.linalg.norm(points[own] - pivot, axis=1)
        radius = float(away.max())
        if end - start <= PAGE or radius == 0:
            near = np.argsort(away, kind="stable")
            self.order[start:end], self.apart[start:end] = own[near], away[near]
            return Node(pivot, radius, to_parent, start, end, None)
        pivots = [int(away.argmax())]  # each next pivot is the point farthest from those chosen
        gaps = [np.linalg.norm(points[own] - points[own[pivots[0]]], axis=1)]
        while len(pivots) < FANOUT:
            pivots.append(int(np.min(gaps, axis=0).argmax()))
            gaps.append(np.linalg.norm(points[own] - points[own[pivots[-1]]], axis=1))
        cell = np.argmin(gaps, axis=0)
        by_cell = np.argsort(cell, kind="stable")
        self.order[start:end] = own[by_cell]
        ends = start + np.cumsum(np.bincount(cell, minlength=FANOUT))
        bounds = [(int(a), int(b), points[own[p]], float(away[p])) for a, b, p in zip([start, *ends], ends, pivots, strict=False) if b > a]
        return Node(pivot, radius, to_parent, start, end, [self._page(points, *x) for x in bounds])

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and IDs of each query's ``k`` best vectors, a row for each query; missing ones have the score ``NONE``.

        ``own`` are the queries' IDs, which they don't find. Equal scores go by
        the smaller ID. Every query first reads the leaf it is nearest to, which
        tells it how far to reach, and then the leaves within reach.
        """
        points = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float64)
        found = Found(own, queries.astype(self.vectors.dtype), (points * points).sum(axis=1) + self.largest, k)
        everyone = np.arange(len(queries))
        first = np.linalg.norm(points - self.root.pivot, axis=1)
        self._descend(self.root, points, everyone, first, found)
        self._visit(self.root, points, everyone, first, found)
        return found.scores, found.ids

    def _descend(self, node: Node, points: np.ndarray, who: np.ndarray, distance: np.ndarray, found: Found) -> None:
        if node.children is None:
            found.home[who] = node.start
            self._read(node, who, distance, found)
            return
        away = np.stack([np.linalg.norm(points[who] - child.pivot, axis=1) for child in node.children])
        nearest = away.argmin(axis=0)
        for i in np.unique(nearest):
            self._descend(node.children[i], points, who[nearest == i], away[i, nearest == i], found)

    def _visit(self, node: Node, points: np.ndarray, who: np.ndarray, distance: np.ndarray, found: Found) -> None:
        if node.children is None:
            new = found.home[who] != node.start
            if new.any():
                self._read(node, who[new], distance[new], found)
            return
        for child in node.children:
            near = np.abs(distance - child.to_parent) - child.radius <= found.reach[who]
            closer = who[near]
            away = np.linalg.norm(points[closer] - child.pivot, axis=1)
            within = away - child.radius <= found.reach[closer]
            if within.any():
                self._visit(child, points, closer[within], away[within], found)

    def _read(self, leaf: Node, who: np.ndarray, distance: np.ndarray, found: Found) -> None:
        """Compare queries with the vectors of a leaf that any of them can reach."""
        ring = (distance - found.reach[who]).min(), (distance + found.reach[who]).max()
        start, end = leaf.start + np.searchsorted(self.apart[leaf.start:leaf.end], ring)
        for at in range(start, end, PAGE):  # a leaf of equal vectors may be long
            page = slice(at, min(at + PAGE, end))
            found.add(who, self.ids[page], self.vectors[page])


class Found:
    """The best ``k`` so far of every query in a block, and the distance within which a better one must be."""

    def __init__(self, own: np.ndarray, queries: np.ndarray, base: np.ndarray, k: int):
        self.own, self.queries, self.base = own, queries, base
        self.scores, self.ids = np.full((len(own), k), NONE), np.full((len(own), k), np.iinfo(np.int64).max)
        self.reach, self.home = np.full(len(own), np.inf), np.full(len(own), -1)

    def add(self, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = (self.queries[who] @ vectors.T).astype(np.int64)
        scores[self.own[who][:, None] == ids] = NONE
        worst, last = self.scores[who, -1:], self.ids[who, -1:]
        better = ((scores > worst) | ((scores == worst) & (ids < last))).any(axis=1)
        who = who[better]
        if not len(who):
            return
        scores = np.hstack([self.scores[who], scores[better]])
        ids = np.hstack([self.ids[who], np.broadcast_to(ids, (len(who), len(ids)))])
        best = np.lexsort((ids, -scores))[:, :self.scores.shape[1]]
        self.scores[who], self.ids[who] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        full = who[self.scores[who, -1] > NONE]
        self.reach[full] = np.sqrt(np.maximum(0, self.base[full] - 2.0 * self.scores[full, -1])) * (1 + MARGIN) + MARGIN


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component x; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def top_inner_products(
    table: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", tree_rows: int = 8192, block_rows: int = 2048,
) -> DataFrame:
    """Each query row's ``k`` best rows by inner product: ``query_id, rank, key, score``.

    Candidates are all rows but those with the query's own ID; equal scores go
    by the smaller ID. Components become ``floor(256 * x)``. Vectors that are
    null or hold a null or non-finite component take no part, nor do rows with
    a null ID. Shorter vectors count as if filled up with zeros. Queries get
    fewer rows if there are fewer candidates. An empty table gives no rows.
    """
    rows = written(table.select(F.col(key).cast("bigint").alias("id"), whole_numbers(F.col(vector)).alias("v"), is_query.alias("asks")).filter("id is not null and v is not null"), "vectors")
    norm = F.aggregate("v", F.lit(0).cast("bigint"), lambda total, x: total + x * x)
    n, asking, width, largest = rows.agg(F.count("id"), F.count_if("asks"), F.coalesce(F.max(F.size("v")), F.lit(0)), F.coalesce(F.max(norm), F.lit(0))).first()
    n_trees, n_blocks = max(1, -(-n // tree_rows)), max(1, -(-asking // block_rows))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        tree = MTree(part["id"].to_numpy(), _matrix(part["v"], width), largest)
        return pd.DataFrame({"tree": [part["tree"].iloc[0]], "pages": [pickle.dumps(tree)]})

    def search(trees: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], key: [], "score": []}, dtype=np.int64)]
        own, vectors = queries["id"].to_numpy(), _matrix(queries["v"], width)
        for pages in trees["pages"] if len(own) else ():
            scores, ids = pickle.loads(pages).search(own, vectors, k)
            row, place = np.nonzero(scores > NONE)
            found.append(pd.DataFrame({"query_id": own[row], key: ids[row, place], "score": scores[row, place]}))
        return pd.concat(found)

    dealt = rows.select("id", "v", F.pmod(F.xxhash64("id", "v"), F.lit(n_trees)).alias("tree"))
    trees = written(dealt.groupBy("tree").applyInPandas(build, "tree bigint, pages binary"), "trees")
    blocks = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))))
    queries = rows.filter("asks").select("id", "v", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_trees - 1).cast("bigint"))).alias("tree"))
    found = blocks.groupBy("tree", "block").cogroup(queries.distinct().groupBy("tree", "block")).applyInPandas(search, f"query_id bigint, `{key}` bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")
