"""Aggregate reports over complete current articles.

Inputs are ``filter_complete`` rows (with ``authors``, ``mesh_headings`` and
``publication`` kept). Every aggregation is a ``groupBy`` with map-side
partial aggregation, so a very large journal or a very common heading costs
one pre-aggregated row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.text import author_key, collapse_ws, tokens, word_count
from citeflow.operators.common import scalar

ISSN_FIELD = "publication.issn_number"


def _issn() -> Column:
    return F.col(ISSN_FIELD)


def _mode(values: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Most frequent non-null ``value`` per ``key`` (ties: smallest by code point)."""
    counted = values.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    return counted.groupBy(key).agg(F.min_by(value, F.struct(-F.col("_c"), F.col(value))).alias(out))


def lower_median(col: str) -> Column:
    """Smallest value with at least half of the group's values at or below it."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def journal_article_counts(complete: DataFrame) -> DataFrame:
    base = complete.select(
        _issn().alias("issn_number"),
        F.col("publication.title").alias("title"),
        F.coalesce(F.size("mesh_headings") > 0, F.lit(False)).alias("_h"),
    )
    counts = base.groupBy("issn_number").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(F.col("_h")).alias("n_with_headings"),
    )
    titles = _mode(base, "issn_number", "title", "journal_title")
    return counts.join(titles, counts["issn_number"].eqNullSafe(titles["issn_number"]), "left").select(
        counts["issn_number"], titles["journal_title"], "n_articles", "n_with_headings"
    )


def language_counts(complete: DataFrame) -> DataFrame:
    total = scalar(complete.agg(F.count(F.lit(1))))
    counts = complete.groupBy("language").agg(F.count(F.lit(1)).alias("n_articles"))
    return counts.select("language", "n_articles", (F.col("n_articles") / total).cast("double").alias("share"))


def headings(complete: DataFrame) -> DataFrame:
    """One row per heading entry of each complete article: ``pmid, ui, text, is_major``."""
    return complete.select("pmid", F.explode("mesh_headings").alias("h")).select(
        "pmid", F.col("h.ui").alias("ui"), F.col("h.text").alias("text"), F.col("h.is_major").alias("is_major")
    )


def mesh_heading_counts(complete: DataFrame) -> DataFrame:
    h = headings(complete)
    per_article = h.groupBy("ui", "pmid").agg(F.max("is_major").alias("_major"))
    counts = per_article.groupBy("ui").agg(
        F.count(F.lit(1)).alias("n_articles"), F.count_if(F.col("_major")).alias("n_major")
    )
    text = _mode(h, "ui", "text", "text")
    return counts.join(text, "ui", "left").select("ui", "text", "n_articles", "n_major")


def _pairs(sorted_items: Column) -> Column:
    """All pairs (a < b) of a sorted array without repeats, as structs ``a, b``."""
    n = F.size(sorted_items)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice(sorted_items, i + 1, F.greatest(n - i, F.lit(0))),
                lambda b: F.struct(F.element_at(sorted_items, i).alias("a"), b.alias("b")),
            ),
        )
    )


def mesh_cooccurrence(complete: DataFrame, min_count: int = 5) -> DataFrame:
    """Descriptor pairs found together in at least ``min_count`` articles, with lift.

    Pairs are formed inside one article's own heading list, whose length the
    record bounds; there is no self join over articles.
    """
    with_h = complete.select(
        "pmid", F.array_sort(F.array_distinct(F.transform("mesh_headings", lambda h: h["ui"]))).alias("uis")
    ).filter(F.size("uis") > 0)
    n_total = scalar(with_h.agg(F.count(F.lit(1))))
    singles = with_h.select(F.explode("uis").alias("ui")).groupBy("ui").agg(F.count(F.lit(1)).alias("n"))
    pairs = with_h.filter(F.size("uis") > 1).select(F.explode(_pairs(F.col("uis"))).alias("p"))
    both = pairs.groupBy(F.col("p.a").alias("ui_a"), F.col("p.b").alias("ui_b")).agg(
        F.count(F.lit(1)).alias("n_both")
    ).filter(F.col("n_both") >= min_count)
    a = singles.select(F.col("ui").alias("ui_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("ui").alias("ui_b"), F.col("n").alias("n_b"))
    return both.join(a, "ui_a").join(b, "ui_b").select(
        "ui_a", "ui_b", "n_both",
        (F.col("n_both").cast("double") * n_total / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def author_keys(complete: DataFrame) -> DataFrame:
    """One row per author entry with a name key: ``pmid, author_pos, author_key``."""
    rows = complete.select("pmid", "article_date", "publication", F.posexplode("authors").alias("author_pos", "a"))
    return rows.select(
        "pmid", "article_date", "publication", "author_pos", "a",
        author_key(F.col("a.last_name"), F.col("a.initials")).alias("author_key"),
    ).filter(F.col("author_key").isNotNull())


def author_article_counts(complete: DataFrame) -> DataFrame:
    keys = author_keys(complete)
    return keys.groupBy("author_key").agg(
        F.count_distinct("pmid").alias("n_articles"),
        F.min(F.year("article_date")).cast("int").alias("first_year"),
        F.max(F.year("article_date")).cast("int").alias("last_year"),
    )


def article_author_sets(complete: DataFrame) -> DataFrame:
    """Each article's sorted distinct author keys: ``pmid, keys``."""
    keys = F.filter(
        F.transform("authors", lambda a: author_key(a["last_name"], a["initials"])), lambda k: k.isNotNull()
    )
    return complete.select("pmid", F.array_sort(F.array_distinct(F.coalesce(keys, F.array().cast("array<string>")))).alias("keys"))


def coauthor_pairs(complete: DataFrame, max_authors: int = 100, min_count: int = 2) -> DataFrame:
    """Pairs of author keys with at least ``min_count`` shared articles.

    Articles with more than ``max_authors`` distinct keys are left out, which
    bounds the pairs any one article contributes.
    """
    sets = article_author_sets(complete).filter((F.size("keys") > 1) & (F.size("keys") <= max_authors))
    pairs = sets.select(F.explode(_pairs(F.col("keys"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("key_a"), F.col("p.b").alias("key_b")).agg(
        F.count(F.lit(1)).alias("n_articles")
    ).filter(F.col("n_articles") >= min_count)


def monthly_journal_output(complete: DataFrame) -> DataFrame:
    per_month = complete.filter(_issn().isNotNull()).groupBy(
        _issn().alias("issn_number"), F.trunc("article_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_articles"))
    w = Window.partitionBy("issn_number").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn("running_total", F.sum("n_articles").over(w).cast("long"))


def abstract_words(complete: DataFrame) -> DataFrame:
    return complete.select("pmid", _issn().alias("issn_number"), word_count(F.col("abstract")).alias("words"))


def abstract_length_by_journal(complete: DataFrame) -> DataFrame:
    words = abstract_words(complete)
    return words.groupBy("issn_number").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.min("words").cast("int").alias("min_words"),
        F.max("words").cast("int").alias("max_words"),
        F.avg("words").cast("double").alias("avg_words"),
        lower_median("words").cast("int").alias("median_words"),
    )


def top_journals_per_heading(complete: DataFrame, k: int = 3) -> DataFrame:
    rows = complete.filter(_issn().isNotNull()).select(
        "pmid", _issn().alias("issn_number"), F.explode(F.transform("mesh_headings", lambda h: h["ui"])).alias("ui")
    ).distinct()
    counts = rows.groupBy("ui", "issn_number").agg(F.count(F.lit(1)).alias("n_articles"))
    w = Window.partitionBy("ui").orderBy(F.col("n_articles").desc(), F.col("issn_number").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "ui", "rank", "issn_number", "n_articles"
    )


def abstract_term_frequencies(complete: DataFrame, min_df: int = 2) -> DataFrame:
    per_doc = complete.select("pmid", F.explode(tokens(F.col("abstract"))).alias("token")).groupBy(
        "token", "pmid"
    ).agg(F.count(F.lit(1)).alias("_tf"))
    return per_doc.groupBy("token").agg(
        F.count(F.lit(1)).alias("df"), F.sum("_tf").cast("long").alias("tf")
    ).filter(F.col("df") >= min_df)


def issn_title_conflicts(complete: DataFrame) -> DataFrame:
    """``issn_number, journal_title, n_articles, n_titles`` of every ISSN with at least two titles, compared exactly."""
    pairs = complete.filter(_issn().isNotNull()).groupBy(_issn().alias("issn_number"), F.col("publication.title").alias("journal_title")).agg(F.count(F.lit(1)).alias("n_articles"))
    return pairs.withColumn("n_titles", F.count("journal_title").over(Window.partitionBy("issn_number"))).filter("n_titles > 1")


def affiliation_key(col: Column) -> Column:
    """Affiliation text lower-cased, white space collapsed, trailing period removed."""
    return F.regexp_replace(collapse_ws(F.lower(col)), r"\.$", "")


def affiliation_institutions(complete: DataFrame) -> DataFrame:
    rows = complete.select("pmid", F.posexplode("authors").alias("author_pos", "a")).select(
        "pmid", "author_pos", F.explode("a.affiliations").alias("affiliation")
    )
    keyed = rows.select("pmid", "author_pos", affiliation_key(F.col("affiliation")).alias("key"))
    per_author = keyed.groupBy("key", "pmid", "author_pos").agg(F.lit(1).alias("_one"))
    per_article = per_author.groupBy("key", "pmid").agg(F.count(F.lit(1)).alias("_authors"))
    return per_article.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_articles"), F.sum("_authors").cast("long").alias("n_authors")
    )


def approx_distinct_authors_per_journal(complete: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct author keys per ISSN from mergeable HLL sketches.

    A sketch counts small groups exactly and has about 0.8% relative
    standard error at ``lg_config_k=14``; sketches merge map-side, so the
    large journal costs one sketch per task.
    """
    keys = author_keys(complete).select(_issn().alias("issn_number"), "author_key")
    return keys.groupBy("issn_number").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author_key", lg_config_k)).cast("long").alias("approx_authors")
    )


def approx_abstract_length_quantiles(complete: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of abstract words (rank error about 1/accuracy)."""
    qs = [0.1, 0.5, 0.9]
    words = abstract_words(complete)
    est = words.agg(F.percentile_approx("words", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("int").alias("value")
    )


def approx_top_headings(complete: DataFrame, share: float = 0.01) -> DataFrame:
    """Descriptors on more than ``share`` of complete articles.

    Per-descriptor article counts are pre-aggregated map-side, so the counts
    returned are exact, which is inside any allowed error.
    """
    n_total = scalar(complete.agg(F.count(F.lit(1))))
    counts = mesh_heading_counts(complete).select("ui", F.col("n_articles").alias("approx_articles"))
    return counts.filter(F.col("approx_articles") > F.lit(share) * n_total)
