"""Hard negatives for contrastive training: rows of another label that score almost like an anchor's positives.

Vectors are packed into R-trees by sort-tile-recursive packing: sorted by one
coordinate, cut into slabs, each slab sorted by the next coordinate, until a
slab fills a page. Every page has a minimum bounding box. Multiplying its sides
by an anchor's coordinates gives an interval for the inner product of the
anchor with any vector on the page. A best-first queue opens the page with the
highest possible score first. It leaves out pages whose interval lies outside
all wanted score windows, and ends at pages strictly below the k-th best score,
since an equal score may still win by its ID.

Trees have a bounded size and are written once. Anchors meet them in packed
blocks, first for their positives, then for the negatives in the windows that
the positives' scores open.
"""

from __future__ import annotations

import heapq
import itertools
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.llm.common import written
from citeflow.llm.nearest import whole_numbers

PAGE, FANOUT = 256, 8


def _tiled(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """The rows of each page, in the order of sort-tile-recursive packing."""
    pages = -(-len(rows) // PAGE)
    if pages <= 1 or axis == vectors.shape[1]:
        yield from (rows[k:k + PAGE] for k in range(0, len(rows), PAGE))
        return
    slabs = max(2, round(pages ** (1 / (vectors.shape[1] - axis))))
    by_axis = rows[np.argsort(vectors[rows, axis], kind="stable")]
    size = -(-pages // slabs) * PAGE
    for start in range(0, len(rows), size):
        yield from _tiled(vectors, by_axis[start:start + size], axis + 1)


class PackedRTree:
    """Vectors of whole numbers with IDs and labels under levels of bounding boxes; the last level has the pages."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        pages = list(_tiled(vectors, np.arange(len(ids))))
        order = np.concatenate(pages)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.cumsum([0, *map(len, pages)])
        low = np.minimum.reduceat(self.vectors, self.starts[:-1])
        high = np.maximum.reduceat(self.vectors, self.starts[:-1])
        self.levels = [(low, high)]
        while len(low) > FANOUT:
            cuts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            self.levels.insert(0, (low, high))

    def search(self, own: int, label, query: np.ndarray, same: bool, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each score window the ``k`` best ``(score, -id)``, from rows with the label (``same``) or with another."""
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        floors = [low for low, _ in windows]  # scores below these can no longer be among the best
        ceiling = max(high for _, high in windows)
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        queue: list[tuple[float, int, int]] = []

        def enter(level: int, first: int, last: int) -> None:
            low, high = (side[first:last] for side in self.levels[level])
            most, least = high @ up + low @ down, low @ up + high @ down
            for i in np.flatnonzero((most >= min(floors)) & (least <= ceiling)).tolist():
                heapq.heappush(queue, (-float(most[i]), level, first + i))

        enter(0, 0, len(self.levels[0][0]))
        while queue and -queue[0][0] >= min(floors):
            _, level, node = heapq.heappop(queue)
            if level + 1 < len(self.levels):
                enter(level + 1, node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level + 1][0])))
                continue
            page = slice(self.starts[node], self.starts[node + 1])
            scores = self.vectors[page] @ query
            fits = ((self.labels[page] == label) == same) & (scores >= min(floors)) & (scores <= ceiling)
            for i in np.flatnonzero(fits).tolist():
                found = int(scores[i]), -int(self.ids[page][i])
                if found[1] == -own:
                    continue
                for w, (_, high) in enumerate(windows):
                    if not floors[w] <= found[0] <= high or found in best[w]:
                        continue
                    if len(best[w]) < k:
                        heapq.heappush(best[w], found)
                    elif found > best[w][0]:
                        heapq.heapreplace(best[w], found)
                    if len(best[w]) == k:
                        floors[w] = max(windows[w][0], best[w][0][0])
        return best


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Float rows of one width. Whole numbers and their products stay exact below 2**53."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def mine_hard_negatives(
    table: DataFrame, is_anchor: Column, k: int = 3, positives: int = 5, low: int = 50, high: int = 95,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", tree_rows: int = 16384, block_rows: int = 4096,
) -> DataFrame:
    """Each anchor's hard negatives beside each of its positives.

    Gives ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    An anchor's positives are the ``positives`` best other rows of its label.
    Beside each, the ``k`` best rows of another label count whose score lies
    between ``low`` and ``high`` % of the positive's score. Scores are inner
    products of components as ``floor(256 * x)``; equal scores go by the
    smaller ID. Anchors get fewer rows, or none, if fewer fit.

    Rows with a null ID, label or vector, or with a null or non-finite
    component, take no part. Shorter vectors count as if filled up with zeros,
    repeated rows once. An empty table gives no rows.
    """
    rows = written(table.select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), whole_numbers(F.col(vector)).alias("v"), is_anchor.alias("asks"),
    ).filter("id is not null and label is not null and v is not null"), "labelled-vectors")
    n, asking, width = rows.agg(F.count("id"), F.count_if("asks"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    n_trees, n_blocks = max(1, -(-n // tree_rows)), max(1, -(-asking // block_rows))

    def build(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held = TaskContext.get().partitionId(), []
        for part in itertools.chain(parts, [None]):
            if held and (part is None or sum(map(len, held)) + len(part) > tree_rows):
                own = pd.concat(held)
                tree = PackedRTree(own["id"].to_numpy(), own["label"].to_numpy(str), _matrix(own["v"], width))
                yield pd.DataFrame({"tree": [place], "pages": [pickle.dumps(tree)]})
                held = []
            held.append(part)

    def pack(anchors: pd.DataFrame) -> pd.DataFrame:
        packed = anchors["id"].to_numpy(), anchors["label"].to_numpy(str), _matrix(anchors["v"], width), anchors["scores"].to_list()
        return pd.DataFrame({"block": [anchors["block"].iloc[0]], "anchors": [pickle.dumps(packed)]})

    def search(trees: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        for pages, anchors in itertools.product(trees["pages"], blocks["anchors"]):
            tree = pickle.loads(pages)
            for own, own_label, query, scores in zip(*pickle.loads(anchors), strict=True):
                if scores is None:
                    best = tree.search(own, own_label, query, True, [(-np.inf, np.inf)], positives)
                    found += [(own, None, -i, score) for score, i in best[0]]
                    continue
                windows = {int(s): (-(-low * int(s) // 100), high * int(s) // 100) for s in scores}
                windows = {s: w for s, w in windows.items() if w[0] <= w[1]}
                best = tree.search(own, own_label, query, False, list(windows.values()), k) if windows else []
                found += [(own, s, -i, score) for s, b in zip(windows, best, strict=False) for score, i in b]
        out = pd.DataFrame(found, columns=["anchor_id", "positive_score", "id", "score"])
        return out.astype({"positive_score": "Int64"})

    # Neighbours by the first coordinate share a tree. The ID splits up equal vectors, however many there are.
    trees = written(rows.select("id", "label", "v").repartitionByRange(n_trees, F.get("v", F.lit(0)), "id").mapInPandas(build, "tree bigint, pages binary"), "vector-trees")
    last = trees.agg(F.coalesce(F.max("tree"), F.lit(0))).first()[0]
    every = lambda end: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(end).cast("bigint")))

    def best_rows(anchors: DataFrame, within: list[str], count: int) -> DataFrame:
        """Search all trees for blocks of anchors, and rank what they find."""
        blocks = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))).groupBy("block").applyInPandas(pack, "block bigint, anchors binary")
        met = trees.withColumn("block", every(n_blocks - 1)).groupBy("tree", "block").cogroup(blocks.withColumn("tree", every(last)).groupBy("tree", "block"))
        found = met.applyInPandas(search, "anchor_id bigint, positive_score bigint, id bigint, score bigint").distinct()
        order = Window.partitionBy(*within).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    anchors = rows.filter("asks").select("id", "label", "v").distinct()
    near = written(best_rows(anchors.withColumn("scores", F.lit(None).cast("array<bigint>")), ["anchor_id"], positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    opened = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    negatives = best_rows(anchors.join(opened, "id"), ["anchor_id", "positive_score"], k)
    return near.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
