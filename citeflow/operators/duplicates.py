"""Duplicate abstracts: exact copies and near copies.

Exact copies are grouped by a SHA-256 of the normalized abstract, so only
fixed-size keys are shuffled. Near copies use MinHash with banding (locality
sensitive hashing) over word 5-shingles:

1. Articles whose shingle sets are identical are first collapsed to one
   representative (the smallest ID), so a text copied many times costs one
   signature, not one per copy.
2. Each representative gets ``bands * rows`` MinHash values (computed with
   numpy in an Arrow-batched UDF, one vector operation per article); each band's
   hash is a bucket key. Two sets with Jaccard similarity ``s`` share a
   bucket with probability ``1 - (1 - s**rows)**bands``: with the defaults
   (20 bands of 5) that is above 0.999 at ``s = 0.9`` and 0.9996 at ``s = 0.8``.
3. Candidate pairs from shared buckets are verified with the exact Jaccard
   similarity of their shingle sets; only pairs at or above the threshold
   are kept, so every returned pair and value is exact.
4. Verified pairs, and pairs inside each group of identical sets
   (similarity 1), are expanded to the member articles.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions.text import collapse_ws, tokens
from citeflow.session import new_run_dir, ship_package

# Universal hashing h(x) = (a * x + b) mod p over 31-bit values, with the
# Mersenne prime p = 2**31 - 1, so products fit in 64-bit integers.
_PRIME = (1 << 31) - 1


def minhash_coefficients(n: int, seed: int = 20240331) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.integers(1, _PRIME, n, dtype=np.int64), rng.integers(0, _PRIME, n, dtype=np.int64)


def minhash_signature(n: int, seed: int = 20240331):
    """A vectorized (Arrow batch) UDF: array of 64-bit shingle hashes -> ``n`` MinHash values."""
    a, b = minhash_coefficients(n, seed)

    @F.pandas_udf("array<long>")
    def signature(hashes: pd.Series) -> pd.Series:
        out = []
        for arr in hashes:
            x = np.asarray(arr, dtype=np.int64) & _PRIME
            out.append(((a[:, None] * x[None, :] + b[:, None]) % _PRIME).min(axis=1))
        return pd.Series(out)

    return signature


def normalized_abstract(col: Column) -> Column:
    """Abstract lower-cased with white space runs collapsed and trimmed."""
    return collapse_ws(F.lower(col))


def exact_duplicate_abstracts(complete: DataFrame) -> DataFrame:
    """Articles sharing a non-empty normalized abstract with another article."""
    keyed = complete.select("pmid", normalized_abstract(F.col("abstract")).alias("_norm")).filter(
        F.col("_norm") != ""
    ).select("pmid", F.sha2("_norm", 256).alias("_k"))
    groups = keyed.groupBy("_k").agg(
        F.min("pmid").alias("group_pmid"), F.count_distinct("pmid").alias("group_size")
    ).filter(F.col("group_size") >= 2)
    return keyed.join(groups, "_k").select("pmid", "group_pmid", "group_size").distinct()


def shingles(toks: Column, k: int = 5) -> Column:
    """Distinct runs of ``k`` consecutive tokens, each as a space-joined string.

    ``toks`` is an array column. It is read as ``k`` shifted slices zipped
    together, so the cost is linear in the number of tokens; pass a column
    that already holds the tokens rather than an expression that computes
    them, or the expression is evaluated once per slice.
    """
    m = F.greatest(F.size(toks) - k + 1, F.lit(0))
    zipped = F.arrays_zip(*[F.slice(toks, j + 1, m) for j in range(k)])
    return F.array_distinct(F.transform(zipped, lambda z: F.concat_ws(" ", *[z[str(j)] for j in range(k)])))


def near_duplicate_abstracts(
    complete: DataFrame, threshold: float = 0.8, k: int = 5, bands: int = 20, rows: int = 5
) -> DataFrame:
    """Pairs ``pmid_a < pmid_b`` whose abstracts' shingle Jaccard similarity is at least ``threshold``."""
    spark = complete.sparkSession
    work = new_run_dir(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    docs = complete.select("pmid", tokens(F.col("abstract")).alias("_t")).filter(F.size("_t") >= k)
    docs = docs.select("pmid", shingles(F.col("_t"), k).alias("sh"))
    # Shingle sets are built once and written, since every later step reads them.
    docs = written(
        docs.select("pmid", "sh", F.sha2(F.array_join(F.array_sort("sh"), "\u0001"), 256).alias("_set")), "docs"
    )

    # One representative per distinct shingle set. min/min_by aggregate
    # partially on the map side, so a set shared by very many articles costs
    # one small buffer per task, never a list of its members.
    groups = docs.groupBy("_set").agg(F.min("pmid").alias("rep"), F.min_by("sh", "pmid").alias("sh"))
    members = docs.select("_set", "pmid").join(groups.select("_set", "rep"), "_set").select("rep", "pmid")

    ship_package(spark)
    signature = minhash_signature(bands * rows)
    # Signatures come from a Python step, so they are written once too.
    signed = written(
        groups.select("rep", "sh", signature(F.transform("sh", lambda s: F.xxhash64(s))).alias("sig")), "signed"
    )
    groups = signed.select("rep", "sh")
    buckets = signed.select(
        "rep",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)),
            )
        ).alias("bucket"),
    )
    # Candidates: representatives sharing at least one band bucket (an equi-join
    # on the bucket, so a crowded bucket is split by adaptive skew handling).
    pairs = buckets.select("bucket", F.col("rep").alias("rep_a")).join(
        buckets.select("bucket", F.col("rep").alias("rep_b")), "bucket"
    ).filter(F.col("rep_a") < F.col("rep_b")).select("rep_a", "rep_b").distinct()
    sets_a = groups.select(F.col("rep").alias("rep_a"), F.col("sh").alias("sh_a"))
    sets_b = groups.select(F.col("rep").alias("rep_b"), F.col("sh").alias("sh_b"))
    scored = pairs.join(sets_a, "rep_a").join(sets_b, "rep_b").select(
        "rep_a", "rep_b",
        (F.size(F.array_intersect("sh_a", "sh_b")) / F.size(F.array_union("sh_a", "sh_b"))).alias("jaccard"),
    ).filter(F.col("jaccard") >= threshold)
    m_a = members.select(F.col("rep").alias("rep_a"), F.col("pmid").alias("a"))
    m_b = members.select(F.col("rep").alias("rep_b"), F.col("pmid").alias("b"))
    across = scored.join(m_a, "rep_a").join(m_b, "rep_b").select("a", "b", "jaccard")
    # Articles with identical shingle sets are pairs of similarity 1.
    within = m_a.join(m_b, F.col("rep_a") == F.col("rep_b")).filter(F.col("a") < F.col("b")).select(
        "a", "b", F.lit(1.0).alias("jaccard")
    )
    both = across.unionByName(within)
    return both.select(
        F.least("a", "b").alias("pmid_a"), F.greatest("a", "b").alias("pmid_b"), F.col("jaccard").cast("double")
    ).dropDuplicates(["pmid_a", "pmid_b"])
