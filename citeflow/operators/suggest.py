"""Suggesting subject headings for articles from their title and abstract.

A token-to-heading association model learned with Spark aggregations:

* training articles are those with headings whose ID is not held out;
  candidate headings are those on at least ``min_label_articles`` of them;
* a (token, heading) pair weighs ``(n_tu / n_u) ** 2 * n_tu / n_t``: the share of
  the heading's articles that have the token, squared, times the share of the
  token's articles that have the heading. A pair seen once counts too, as most
  headings are rare, but tokens of many other articles make it weigh little;
* an article's score for a heading is the sum of the weights of its distinct
  tokens, divided by the article's best score so scores lie in [0, 1];
* the ``k`` best headings are suggested; the most frequent training headings
  (score 0) fill any free ranks.

For training, token and heading pairs are formed inside each article, so the
work grows with the articles' own lengths; all counts are partial aggregations.
Nearly every heading gets some weight from an article's tokens. To score them
all, blocks of articles meet blocks of headings, add up their weights as a
matrix, and pass on only the best headings of each article.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.text import tokens
from citeflow.session import new_run_dir, ship_package

_BLOCK_ARTICLES = 16_384  # articles that meet a block of headings at most
_HEADING_BLOCKS = 24
_STRIP = 64  # articles whose weights are added up at a time


def article_terms(complete: DataFrame) -> DataFrame:
    """``pmid, toks, labels``: distinct title/abstract tokens and distinct heading IDs."""
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit("")))
    return complete.select(
        "pmid",
        F.array_distinct(tokens(text)).alias("toks"),
        F.array_distinct(F.filter(F.transform(F.coalesce("mesh_headings", F.array()), lambda h: h["ui"]), lambda ui: ui != "")).alias("labels"),
    )


def held_out(pmid_col, holdout_mod: int = 5):
    return (pmid_col % holdout_mod) == 0


def train_heading_model(train: DataFrame, min_label_articles: int = 20, min_pair: int = 1) -> tuple[DataFrame, DataFrame]:
    """Learn ``(token, ui, w)`` weights and the candidate headings ``(ui, n_u)``."""
    labels = train.select(F.explode("labels").alias("ui")).groupBy("ui").agg(F.count(F.lit(1)).alias("n_u"))
    candidates = labels.filter(F.col("n_u") >= min_label_articles)
    tok_df = train.select(F.explode("toks").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n_t")) \
        .filter(F.col("n_t") >= min_pair)
    pairs = train.select(F.explode("labels").alias("ui"), "toks").join(candidates.select("ui"), "ui", "left_semi") \
        .select("ui", F.explode("toks").alias("token")).groupBy("token", "ui").agg(F.count(F.lit(1)).alias("n_tu")) \
        .filter(F.col("n_tu") >= min_pair)
    weights = pairs.join(tok_df, "token").join(candidates, "ui").select(
        "token", "ui", (F.pow(F.col("n_tu") / F.col("n_u"), 2) * F.col("n_tu") / F.col("n_t")).alias("w")
    )
    return weights, candidates


def _best_of_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that finds the ``k`` best headings of a block for each article (ties: smaller ``ui``)."""

    def best(articles: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        if articles.empty or weights.empty:
            return pd.DataFrame({"pmid": [], "ui": pd.Series([], dtype=object), "raw": []})
        said = np.concatenate(articles["toks"].to_list())
        known = np.unique(said)
        weights = weights[np.isin(weights["token"].to_numpy(), known)]
        column, uis = pd.factorize(weights["ui"], sort=True)
        table = np.zeros((len(known), len(uis)))
        table[np.searchsorted(known, weights["token"].to_numpy()), column] = weights["w"].to_numpy()
        rows, ends = np.searchsorted(known, said), np.cumsum(articles["toks"].map(len).to_numpy())
        found = []
        for first in range(0, len(articles), _STRIP):
            stops = ends[first:first + _STRIP]
            start = ends[first - 1] if first else 0
            raw = np.add.reduceat(table[rows[start:stops[-1]]], np.r_[0, stops[:-1] - start], axis=0)
            top = np.argsort(-raw, axis=1, kind="stable")[:, :k]
            scores = np.take_along_axis(raw, top, axis=1)
            article, place = np.nonzero(scores > 0)
            found.append((first + article, top[article, place], scores[article, place]))
        article, heading, raw = map(np.concatenate, zip(*found, strict=True))
        names = pd.Series(np.asarray(uis, dtype=object)[heading], dtype=object)
        return pd.DataFrame({"pmid": articles["pmid"].to_numpy()[article], "ui": names, "raw": raw})

    return best


def _scored(test: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """``pmid, ui, raw``: the best headings of each article with the sums of their weights, at least ``k`` if there are as many."""
    blocks = max(1, math.ceil(test.count() / _BLOCK_ARTICLES))
    cell = F.col("article_block") * _HEADING_BLOCKS + F.col("heading_block")
    asking = test.filter(F.size("toks") > 0).withColumn("article_block", F.pmod(F.xxhash64("pmid"), F.lit(blocks))) \
        .withColumn("heading_block", F.explode(F.sequence(F.lit(0), F.lit(_HEADING_BLOCKS - 1)))).select(cell.alias("cell"), "pmid", "toks")
    given = weights.withColumn("heading_block", F.pmod(F.xxhash64("ui"), F.lit(_HEADING_BLOCKS))) \
        .withColumn("article_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(cell.alias("cell"), "token", "ui", "w")
    tasks = 2 * blocks * _HEADING_BLOCKS
    return asking.repartition(tasks, "cell").groupBy("cell").cogroup(given.repartition(tasks, "cell").groupBy("cell")) \
        .applyInPandas(_best_of_block(k), "pmid bigint, ui string, raw double")


def heading_suggestions(
    complete: DataFrame, k: int = 5, holdout_mod: int = 5, min_label_articles: int = 20, min_pair: int = 1
) -> DataFrame:
    """Up to ``k`` suggested headings (``pmid, rank, ui, score``) for each held-out article with headings."""
    spark = complete.sparkSession
    ship_package(spark)
    terms = article_terms(complete).filter(F.size("labels") > 0).withColumn("toks", F.transform("toks", lambda t: F.xxhash64(t)))
    path = f"{new_run_dir(spark, 'suggestions')}/terms"
    terms.write.mode("errorifexists").parquet(path)
    terms = spark.read.schema(terms.schema).parquet(path)
    train = terms.filter(~held_out(F.col("pmid"), holdout_mod))
    test = terms.filter(held_out(F.col("pmid"), holdout_mod)).select("pmid", "toks")
    weights, candidates = train_heading_model(train, min_label_articles, min_pair)

    best = Window.partitionBy("pmid")
    scored = _scored(test, weights, k).withColumn("score", F.col("raw") / F.max("raw").over(best)).drop("raw")

    popular = [r["ui"] for r in candidates.orderBy(F.col("n_u").desc(), F.col("ui")).limit(k).collect()]
    fill = test.select("pmid", F.explode(F.array(*[F.lit(u) for u in popular]) if popular else F.array().cast("array<string>")).alias("ui")) \
        .withColumn("score", F.lit(0.0))
    ranked = scored.unionByName(fill).groupBy("pmid", "ui").agg(F.max("score").alias("score"))
    w = Window.partitionBy("pmid").orderBy(F.col("score").desc(), F.col("ui"))
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "pmid", "rank", "ui", F.col("score").cast("double")
    )


def recall_at_k(suggestions: DataFrame, complete: DataFrame, candidates: DataFrame, holdout_mod: int = 5) -> float:
    """Micro-averaged recall of the suggestions over held-out labels among ``candidates``."""
    truth = article_terms(complete).filter(held_out(F.col("pmid"), holdout_mod)).select(
        "pmid", F.explode("labels").alias("ui")
    ).join(candidates.select("ui"), "ui", "left_semi")
    hits = truth.join(suggestions.select("pmid", "ui"), ["pmid", "ui"], "left_semi").count()
    total = truth.count()
    return hits / total if total else 0.0
