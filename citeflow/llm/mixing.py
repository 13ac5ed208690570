"""Mixing sources to target shares by entropy balancing.

Each source gets a target in words. Of all ways to weight a source's
documents so that its words meet the target, entropy balancing takes the one
closest, in relative entropy, to taking every document once. With an upper
bound ``most`` on a document's rate, its solution is a tilted rate

    rate(size) = most / (1 + (most - 1) * exp(-tilt * size))

with one ``tilt`` per source. A positive tilt favours long documents, a
negative one short documents. The tilts minimise a convex dual; Newton's
method finds them for all sources at once, with one aggregation over the
counts of document sizes per step.

Rates are then rounded to whole copies. The fraction is decided by a hash of
the document, so reruns agree, and the point at which a fraction counts as a
copy is set per source so that the words taken come out near the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.llm.common import WORD, fresh_name, written

BINS = 4096


def count_words(text: Column) -> Column:
    """Number of words in a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def word_targets(sizes: Sequence[int], weights: Sequence[float], most: int) -> list[float]:
    """Words to take from each source: all words shared by weight, none above ``most`` times its size.

    What a bound takes away is shared again by weight among the others,
    until no source is above its bound.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[k] for k in free)
        full = {k for k in free if unit * weights[k] > most * sizes[k]}
        for k in full or free:
            targets[k] = float(most * sizes[k]) if full else unit * weights[k]
        left -= sum(targets[k] for k in full)
        free = free - full if full else set()
    return targets


def _rate(size: Column, tilt: Column, most: int) -> Column:
    return F.lit(float(most)) / (1 + (most - 1) * F.exp(-tilt * size))


def _tilts(counts: DataFrame, targets: list[float], sizes: list[int], most: int, steps: int = 60) -> list[float]:
    """The tilt of each source (by its position ``at``), from ``counts`` of ``at, size, n``."""
    spark = counts.sparkSession
    tilts = [0.0 if t < most * s or not s else math.inf for t, s in zip(targets, sizes, strict=True)]
    low, high = [-math.inf] * len(tilts), [math.inf] * len(tilts)
    open_ = {k for k, s in enumerate(sizes) if s and tilts[k] == 0}
    for _ in range(steps):
        if not open_:
            break
        now = spark.createDataFrame([(k, tilts[k]) for k in sorted(open_)], "at int, tilt double")
        rate, size = _rate(F.col("size"), F.col("tilt"), most), F.col("size") * F.col("n")
        for k, words, slope in (
            counts.join(now, "at").groupBy("at").agg(F.sum(size * rate), F.sum(size * F.col("size") * rate * (1 - rate / most))).collect()
        ):
            miss = targets[k] - words
            if abs(miss) <= 1e-6 * targets[k]:
                open_.discard(k)
                continue
            (low if miss > 0 else high)[k] = tilts[k]
            # Newton's step on the log-odds of the words taken, which are nearly linear in the tilt.
            full = most * sizes[k]
            odds = lambda x, full=full: math.log(x / (full - x))
            step = tilts[k] + (odds(targets[k]) - odds(words)) * words * (full - words) / (full * slope) if 0 < words < full and slope > 0 else math.nan
            if not low[k] < step < high[k]:
                bound = low[k] if miss > 0 else high[k]
                other = high[k] if miss > 0 else low[k]
                step = (bound + other) / 2 if math.isfinite(other) else 2 * bound + math.copysign(len(sizes) / sum(sizes), miss)
            tilts[k] = step
    return [float(f"{t:.9g}") for t in tilts]


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``key, source, size, source_size, target, copies, taken``.

    Sources in code-point order, null last, get ``weights`` in turn. ``size``
    is the words of a document, ``source_size`` and ``target`` (words) those
    of its source, and ``taken = copies * size``. A document is taken at most
    ``most`` times. Documents without words, null texts included, have a size
    of 0. Repeated rows are documents of their own that share a decision. An
    empty table gives an empty result.

    The driver holds one row per source, as the weights do.
    """
    spark = docs.sparkSession
    sized = written(docs.select(F.col(key).alias("id"), F.col(source).cast("string").alias("source"), count_words(F.col(text)).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("words")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["words"] for r in sources]
    targets = word_targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], most)
    named = spark.createDataFrame(
        [(k, r["source"], r["words"], targets[k]) for k, r in enumerate(sources)], "at int, source string, source_size bigint, target double",
    )
    placed = sized.join(named.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    counts = written(placed.groupBy("at", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    tilts = spark.createDataFrame(list(enumerate(_tilts(counts, targets, sizes, most))), "at int, tilt double")

    rated = placed.join(tilts, "at").withColumn("rate", _rate(F.col("size"), F.col("tilt"), most))
    chance = F.pmod(F.xxhash64("id", "size"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rated = rated.select("*", F.floor("rate").alias("whole"), (chance - (F.col("rate") - F.floor("rate"))).alias("draw"))
    # Words that would be taken at each cut of the draws, in bins; the cut that comes nearest to the target is used.
    spare = F.when(F.col("whole") < most, F.col("size")).otherwise(0)
    bins = rated.groupBy("at", "target", F.floor((F.col("draw") + 1) * (BINS // 2)).alias("bin")).agg(
        F.sum(spare).alias("more"), F.sum(F.col("whole") * F.col("size")).alias("sure"),
    )
    below = "(partition by at order by bin rows between unbounded preceding and current row)"
    misses = bins.selectExpr("at", "bin", f"abs(sum(more) over {below} + sum(sure) over (partition by at) - target) as miss", "abs(sum(sure) over (partition by at) - target) as none")
    cuts = misses.groupBy("at").agg(F.min(F.struct("miss", "bin")).alias("best"), F.first("none").alias("none")).select(
        "at", F.when(F.col("none") < F.col("best.miss"), F.lit(-1)).otherwise(F.col("best.bin")).alias("cut"),
    )
    extra = (F.floor((F.col("draw") + 1) * (BINS // 2)) <= F.col("cut")) & (F.col("whole") < most)
    copies = (F.col("whole") + extra.cast("int")).cast("bigint")
    return rated.join(cuts, "at").select(
        F.col("id").alias(key), F.col("source").alias(source), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )


def take_mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it, with all its columns."""
    mixed = mix_sources(docs, weights, most, key, text, source).filter("copies > 0")
    known = {fresh_name(docs, f"mixed_{k}"): F.col(c) for k, c in (("id", key), ("source", source), ("size", "size"), ("copies", "copies"))}
    decided = mixed.select(*[c.alias(name) for name, c in known.items()]).distinct()
    same = [a.eqNullSafe(F.col(b)) for a, b in zip((F.col(key), F.col(source).cast("string"), count_words(F.col(text))), known, strict=False)]
    times = list(known)[-1]
    return docs.join(decided, same).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).drop(*known)
