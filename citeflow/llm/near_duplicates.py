"""Near-duplicate documents by an exact join in the metric space of Jaccard distances.

A document is its set of word shingles. Two documents link if their sets are
at most ``1 - similarity`` apart. Jaccard distance obeys the triangle
inequality, so distances to a third set, a pivot, rule pairs out:

1. *Private shingles.* Take the shingles that no other document has as pivot.
   Whatever is disjoint from them is at least their share of the document
   away, so a document with too many of them has no link at all. Most
   documents of a corpus end here.
2. *Regions.* The same bound holds for any subset that is large enough. With
   each document's rarest shingles as that subset, linked documents share one
   of them, so all links lie inside the connected regions these shingles make.
3. *Voronoi cells.* A region too large for one task is divided among pivot
   documents. Each document joins the cell of its nearest pivot, and pivots
   link whatever is within reach of them. Only documents that this leaves
   outside the region's largest group are compared further, with those cells
   whose radius, widened by the link distance, reaches them.

Equal sets are joined once. Shingles travel packed, as a few bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.llm.common import folded_words, fresh_name, small_batches, written
from citeflow.operators.graph import connected_components

PACKED = 5  # bytes of a shingle's hash that travel; its bucket adds to them
_RUNS = "uids binary, lengths binary, codes binary, spread binary"


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``width`` words; of all its words if there are fewer."""
    words = folded_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:len(hashes) - width + k + 1]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def set_id(codes: np.ndarray) -> int:
    """A number that equal sets share."""
    return xxhash.xxh3_64_intdigest(codes.tobytes()) - (1 << 63)


def _pack(codes: np.ndarray) -> bytes:
    return np.ascontiguousarray(codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PACKED]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // PACKED, 8), np.uint8)
    wide[:, :PACKED] = np.frombuffer(packed, np.uint8).reshape(-1, PACKED)
    return wide.view("<u8").ravel()


def _runs(part: int, uids: np.ndarray, lengths: np.ndarray, codes: np.ndarray, spread: np.ndarray) -> dict:
    """Shingles of several sets behind one another, as a row."""
    return {
        "part": part, "uids": uids.astype(np.int64).tobytes(), "lengths": lengths.astype(np.uint32).tobytes(), "codes": _pack(codes), "spread": spread.astype(np.uint16).tobytes(),
    }


def _joined(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Set, shingle and spread, one entry for each shingle of all rows."""
    read = lambda column, kind: np.frombuffer(b"".join(rows[column]), kind)
    return np.repeat(read("uids", np.int64), read("lengths", np.uint32)), _unpack(b"".join(rows["codes"])), read("spread", np.uint16)


def _dealt(texts: DataFrame, width: int, parts: int) -> DataFrame:
    """All shingles of the one column of ``texts``, dealt by their hash into ``parts``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = {set_id(s): s for s in (shingles(t.as_py(), width) for t in batch.column(0)) if len(s)}
            if not sets:
                continue
            uids, sizes = np.array(list(sets)), np.array([len(s) for s in sets.values()])
            codes = np.concatenate(list(sets.values()))
            owner, part = np.repeat(np.arange(len(uids)), sizes), (codes >> np.uint64(40)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for k in range(parts):
                own = order[ends[k]:ends[k + 1]]
                lengths = np.bincount(owner[own], minlength=len(uids))
                some = lengths > 0
                rows.append(_runs(k, uids[some], lengths[some], codes[own], np.zeros(0)))
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("part", pa.int64()), *((c.split()[0], pa.binary()) for c in _RUNS.split(", "))]))

    return texts.mapInArrow(deal, f"part bigint, {_RUNS}")


def _shared(parts: int):
    """Of one part's shingles, keep those of two sets or more, with the number of these sets; deal them out again by set."""
    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows["part"].iloc[0])
        uids, codes, _ = _joined(rows)
        order = np.argsort(codes, kind="stable")
        same = codes[order][1:] == codes[order][:-1]
        order = order[np.append(same, False) | np.insert(same, 0, False)]
        order = order[np.lexsort((uids[order], codes[order]))]
        u, c = uids[order], codes[order]
        first = np.ones(len(order), bool)
        first[1:] = (u[1:] != u[:-1]) | (c[1:] != c[:-1])  # a set may have been dealt more than once
        order, c = order[first], c[first]
        _, which, spread = np.unique(c, return_inverse=True, return_counts=True)
        spread = np.minimum(spread[which], 65535)
        order, spread = order[spread > 1], spread[spread > 1]
        found = []
        target = uids[order] % parts
        by = np.lexsort((uids[order], target))
        order, spread, target = order[by], spread[by], target[by]
        for k in np.unique(target):
            own = target == k
            sets, lengths = np.unique(uids[order[own]], return_counts=True)
            found.append(_runs(int(k), sets, lengths, codes[order[own]], spread[own]) | {"bucket": bucket})
        return pd.DataFrame(found, columns=["part", "bucket", *(c.split()[0] for c in _RUNS.split(", "))])

    return keep


def _linkable(percent: int):
    """The sets that can have a link: ``uid, size, codes`` (their shared shingles) and ``rarest`` (those of which a linked set has one)."""
    def choose(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=["uid", "size", "codes", "rarest"])
        size_of = dict(zip(known["uid"], known["size"], strict=True))
        uids, codes, spread = _joined(rows)
        buckets = np.repeat(rows["bucket"].to_numpy(), [len(c) // PACKED for c in rows["codes"]])
        codes = codes.astype(np.int64) + (buckets << (8 * PACKED))
        order = np.lexsort((codes, spread, uids))
        found = []
        starts = np.flatnonzero(np.diff(uids[order], prepend=uids[order[0]] - 1))
        for start, end in zip(starts, np.append(starts[1:], len(order)), strict=True):
            own, size = order[start:end], int(size_of[uids[order[start]]])
            least = -(-percent * size // 100)  # shingles that a linked set has in common with this one, at least
            if len(own) >= least:
                found.append((uids[own[0]], size, np.sort(codes[own]).tobytes(), codes[own][:len(own) - least + 1]))
        return pd.DataFrame(found, columns=["uid", "size", "codes", "rarest"])

    return choose


class Sets:
    """Several sets, for counting what each has in common with one more."""

    def __init__(self, rows: pd.DataFrame):
        self.uids, self.sizes = rows["uid"].to_numpy(), rows["size"].to_numpy()
        self.codes = [np.frombuffer(c, np.int64) for c in rows["codes"]]
        self.values, self.at = np.unique(np.concatenate(self.codes), return_inverse=True)
        self.starts = np.cumsum([0, *map(len, self.codes[:-1])])

    def common(self, codes: np.ndarray) -> np.ndarray:
        where = np.searchsorted(self.values, codes)
        where = where[self.values[np.minimum(where, len(self.values) - 1)] == codes]
        marked = np.zeros(len(self.values), np.int64)
        marked[where] = 1
        return np.add.reduceat(marked[self.at], self.starts)

    def links(self, codes: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Which sets are linked with the given one."""
        both = self.common(codes)
        return 100 * both >= percent * (self.sizes + size - both)

    def distances(self, codes: np.ndarray, size: int) -> np.ndarray:
        both = self.common(codes)
        return 1 - both / (self.sizes + size - both)


def _groups_within(percent: int):
    """Join one region: each set's group, named by its smallest set."""
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        sets = Sets(rows)
        label = np.arange(len(rows))
        for k in range(len(rows)):
            for other in np.unique(label[sets.links(sets.codes[k], sets.sizes[k], percent)]):
                label[label == other] = label[k]
            if (label == label[0]).all():
                break
        smallest = pd.Series(sets.uids).groupby(label).transform("min")
        return pd.DataFrame({"uid": sets.uids, "group": smallest})

    return join


def _groups_of_large(large: DataFrame, percent: int, weight: int, pivots: int = 16) -> DataFrame:
    """Join regions that are too large for one task, by Voronoi cells: ``uid, group``.

    ``large`` has ``region, blocks, uid, size, codes``. Tasks get one block of
    a cell and one block of the sets to compare it with.
    """
    reach = 1 - percent / 100 + 1e-9
    renamed = lambda df: df.select(*[F.col(c).alias(c) for c in df.columns])  # else both sides of a cogroup have the same columns
    large = written(large.withColumn("block", F.pmod(F.xxhash64("uid"), F.col("blocks"))), "large-regions")
    first = Window.partitionBy("region").orderBy("uid")
    chosen = large.select("region", "uid").withColumn("pivot", F.row_number().over(first)).filter(F.col("pivot") <= pivots)
    chosen = large.join(chosen, ["region", "uid"]).withColumn("block", F.explode(F.expr("sequence(0l, blocks - 1)")))

    def place(own: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return pd.DataFrame(columns=["region", "uid", "cell", "apart", "near"])
        sets, centres = Sets(own), centres.sort_values("pivot")
        apart = np.array([sets.distances(np.frombuffer(c, np.int64), s) for c, s in zip(centres["codes"], centres["size"], strict=True)]).T
        linked = [sets.links(np.frombuffer(c, np.int64), s, percent) for c, s in zip(centres["codes"], centres["size"], strict=True)]
        near = [centres["uid"].to_numpy()[row] for row in np.array(linked).T]
        return pd.DataFrame({"region": own["region"], "uid": own["uid"], "cell": apart.argmin(axis=1), "apart": list(apart), "near": near})

    placed = written(large.groupBy("region", "block").cogroup(renamed(chosen).groupBy("region", "block")).applyInPandas(
        place, "region bigint, uid bigint, cell int, apart array<double>, near array<bigint>"), "cells")
    edges = placed.select(F.col("uid").alias("src"), F.explode("near").alias("dst"))
    groups = connected_components(large.select(F.col("uid").alias("node")), edges).select(F.col("node").alias("uid"), "component")
    sizes = placed.join(groups, "uid").groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("region").agg(F.max_by("component", "n").alias("largest"))
    outside = placed.join(groups, "uid").join(largest, "region").filter(F.col("component") != F.col("largest"))

    radius = placed.groupBy("region", "cell").agg(F.max(F.element_at("apart", F.col("cell") + 1)).alias("radius"))
    targets = outside.select("region", "uid", "apart").join(radius, "region").filter(F.element_at("apart", F.col("cell") + 1) <= F.col("radius") + reach)
    guests = large.join(targets.select("region", "uid", "cell"), ["region", "uid"]).withColumnRenamed("block", "guests").withColumn("block", F.explode(F.expr("sequence(0l, blocks - 1)")))
    hosts = large.join(placed.select("region", "uid", "cell"), ["region", "uid"]).withColumn("guests", F.explode(F.expr("sequence(0l, blocks - 1)")))

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(others):
            sets = Sets(own)
            for uid, size, codes in zip(others["uid"], others["size"], others["codes"], strict=True):
                found += [(uid, other) for other in sets.uids[sets.links(np.frombuffer(codes, np.int64), size, percent)]]
        return pd.DataFrame(found, columns=["src", "dst"])

    keys = ["region", "cell", "block", "guests"]
    more = hosts.groupBy(*keys).cogroup(renamed(guests).groupBy(*keys)).applyInPandas(compare, "src bigint, dst bigint")
    return connected_components(large.select(F.col("uid").alias("node")), edges.unionByName(more)).select(F.col("node").alias("uid"), F.col("component").alias("group"))


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75, part_shingles: int = 5_000_000, region_shingles: int = 4_000_000,
) -> DataFrame:
    """Each document's group: ``key, n_shingles, component_id`` and ``row`` (a hash of its ID and text).

    Documents link if they have ``percent`` % of their shingles in common;
    ``component_id`` is the smallest ID reachable over links. A text of fewer
    than ``width`` words is one shingle. Documents without a word, null texts
    included, link with nothing. Repeated rows are copies of one another.

    ``part_shingles`` and ``region_shingles`` bound what one task holds; they
    don't change the result.
    """
    @F.arrow_udf("struct<size:bigint,uid:bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        sets = [shingles(t.as_py(), width) for t in texts]
        return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())], names=["size", "uid"])

    body = F.col(text)
    own = written(docs.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), describe(body).alias("set")).select("id", "row", "set.*"), "shingle-sets")
    total = own.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(1, -(-total // part_shingles))
    shared = _dealt(docs.select(body), width, parts).groupBy("part").applyInPandas(_shared(parts), f"part bigint, bucket bigint, {_RUNS}")
    known = own.filter("size > 0").select("uid", "size").distinct().withColumn("part", F.pmod("uid", F.lit(parts)))
    sets = written(shared.groupBy("part").cogroup(known.groupBy("part")).applyInPandas(_linkable(percent), "uid bigint, size bigint, codes binary, rarest array<bigint>"), "linkable-sets")

    rare = sets.select("uid", F.explode("rarest").alias("code"))
    hubs = rare.groupBy("code").agg(F.min("uid").alias("hub"), F.max("uid").alias("last")).filter("hub != last")
    edges = rare.join(hubs, "code").select(F.col("uid").alias("src"), F.col("hub").alias("dst"))
    regions = connected_components(sets.select(F.col("uid").alias("node")), edges).select(F.col("node").alias("uid"), F.col("component").alias("region"))
    placed = sets.drop("rarest").join(regions, "uid")
    weights = placed.groupBy("region").agg(F.sum(F.length("codes") / 8).alias("weight"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    placed = written(placed.join(weights, "region").withColumn("blocks", F.ceil(2 * F.col("weight") / region_shingles)), "regions")
    large = placed.filter(F.col("weight") > region_shingles).select("region", "blocks", "uid", "size", "codes")
    groups = placed.filter(F.col("weight") <= region_shingles).groupBy("region").applyInPandas(_groups_within(percent), "uid bigint, group bigint")
    if large.limit(1).count():
        groups = groups.unionByName(_groups_of_large(large, percent, region_shingles))

    grouped = own.join(groups, "uid", "left").withColumn("group", F.coalesce("group", "uid"))
    smallest = grouped.groupBy("group").agg(F.min("id").alias("first"))
    return grouped.join(smallest, "group", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id"), "row",
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the smallest ID.

    Of repeated rows, one stays. Documents without a word all stay.
    """
    groups = near_duplicate_groups(docs, key, text, width, percent)
    stay = groups.filter((F.col("n_shingles") == 0) | F.col(key).eqNullSafe(F.col("component_id")))
    row, other = fresh_name(docs, "row_hash"), fresh_name(docs, "kept_hash")
    kept = docs.withColumn(row, F.xxhash64(key, text)).join(stay.select(F.col("row").alias(other)).distinct(), F.col(row) == F.col(other))
    return kept.dropDuplicates([row]).select(*docs.columns)
