"""Searching stored articles: field predicates, phrases and BM25 ranking.

Queries are plain Column predicates over the article table; there is no
query-string language. Text matching works on tokens (maximal runs of
Unicode letters and digits, lower-cased), computed by built-in expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions.text import tokens
from citeflow.operators.common import scalar

_TOKEN_RE = re.compile(r"[^\W_]+")


def query_tokens(text: str) -> list[str]:
    """Tokens of a query string, the same rule as for documents."""
    return _TOKEN_RE.findall(text.lower())


def search_articles(
    complete: DataFrame,
    language: str | None = "eng",
    date_from="2024-01-01",
    date_to="2024-03-31",
    issn: str | None = None,
    has_headings: bool | None = None,
    extra: Column | None = None,
) -> DataFrame:
    """Articles matching every given predicate, with the total hit count on each row."""
    cond = F.lit(True)
    if language is not None:
        cond = cond & (F.col("language") == language)
    if date_from is not None:
        cond = cond & (F.col("article_date") >= F.lit(str(date_from)).cast("date"))
    if date_to is not None:
        cond = cond & (F.col("article_date") <= F.lit(str(date_to)).cast("date"))
    if issn is not None:
        cond = cond & (F.col("publication.issn_number") == issn)
    if has_headings is not None:
        has = F.coalesce(F.size("mesh_headings") > 0, F.lit(False))
        cond = cond & (has if has_headings else ~has)
    if extra is not None:
        cond = cond & extra
    hits = complete.filter(cond)
    total = scalar(hits.agg(F.count(F.lit(1))))
    return hits.select(
        "pmid", "title", "article_date", F.col("publication.issn_number").alias("issn_number"),
        total.alias("hits"),
    )


def _contains_sequence(text: Column, phrase: list[str]) -> Column:
    # Tokens hold no spaces, so a space-joined token list with a space at each
    # end contains the phrase's space-joined tokens exactly when they occur
    # contiguously and whole.
    joined = F.concat(F.lit(" "), F.array_join(tokens(text), " "), F.lit(" "))
    return F.coalesce(joined.contains(" " + " ".join(phrase) + " "), F.lit(False))


def phrase_search(complete: DataFrame, phrase: str) -> DataFrame:
    """Articles whose title or abstract tokens contain the phrase's tokens contiguously."""
    words = query_tokens(phrase)
    if not words:
        raise ValueError("phrase has no tokens")
    rows = complete.select(
        "pmid",
        _contains_sequence(F.col("title"), words).alias("in_title"),
        _contains_sequence(F.col("abstract"), words).alias("in_abstract"),
    )
    return rows.filter(F.col("in_title") | F.col("in_abstract"))


def keyword_search_ranked(
    complete: DataFrame, query: str, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Top ``k`` articles by BM25 over title and abstract.

    Only postings of the query's tokens leave the scan; document frequencies,
    the document count and the mean length are aggregates, and the final top
    ``k`` is Spark's ordered limit.
    """
    terms = sorted(set(query_tokens(query)))
    if not terms:
        raise ValueError("query has no tokens")
    docs = complete.select(
        "pmid", tokens(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit("")))).alias("toks")
    ).select("pmid", F.size("toks").alias("len"), "toks")
    n_docs = scalar(docs.agg(F.count(F.lit(1))))
    avg_len = scalar(docs.agg(F.avg("len")))
    postings = docs.select(
        "pmid", "len", F.explode(F.filter("toks", lambda t: t.isin(terms))).alias("t")
    ).groupBy("pmid", "len", "t").agg(F.count(F.lit(1)).alias("f"))
    df = postings.groupBy("t").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(1.0) + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weights = df.select("t", idf.alias("idf"))
    f = F.col("f").cast("double")
    part = F.col("idf") * f * (k1 + 1) / (f + k1 * (1 - b + b * F.col("len") / avg_len))
    scores = postings.join(F.broadcast(weights), "t").groupBy("pmid").agg(F.sum(part).alias("score"))
    top = scores.filter(F.col("score") > 0).orderBy(F.col("score").desc(), F.col("pmid").asc()).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "pmid", "score"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("score").desc(), F.col("pmid").asc())


def bm25_idf(n_docs: int, df: int) -> float:
    """BM25 inverse document frequency, as used by ``keyword_search_ranked``."""
    return math.log(1.0 + (n_docs - df + 0.5) / (df + 0.5))
