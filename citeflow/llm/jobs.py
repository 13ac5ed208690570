"""Ready-to-run jobs over the text tables. Each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm import bpe, classes, language, lines, mixing, near_duplicates, nearest, privacy, quality, token_counts, urls
from citeflow.llm.common import id_fold
from citeflow.session import ship_package
from citeflow.sources.tables import read_table

#: Domains and paths to block, and exceptions to allow within them.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with source weights 5, 2, 1 takes each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of every document, with the verdicts of two policies."""
    ship_package(spark)
    ledger = quality.rule_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", *[f"ledger.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality.passes("length-and-repetition-1")).alias("base_failed"), quality.passes("web-text-1").alias("kept"),
        F.col("ledger.failed").alias("failed_rules"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return urls.judge_urls(read_table(spark, folder, "pages"), urls.url_rules(spark, URL_RULES))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_fold("doc_id", 4) == 2, F.lit(False))
    model = language.learn_languages(docs.filter(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.*")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a class-based language model learned from six sevenths of them."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_fold("doc_id", 7) == 2, F.lit(False))
    model, counts = classes.fit_classes(docs.filter(~held_out).select("text"))
    scored = classes.score_texts(docs.select("doc_id", "text"), model, counts)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    ship_package(spark)
    return nearest.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a checksum of the pattern matches, and all spans."""
    ship_package(spark)
    found = privacy.find_personal_data(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["label"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] < len(privacy.KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["label"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, privacy.KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Checksums of every document's token IDs and of the text decoded from them."""
    ship_package(spark)
    return bpe.token_digests(read_table(spark, folder, "documents"), bpe.vocabulary(vocabulary))


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 512 tokens."""
    ship_package(spark)
    return token_counts.count_tokens(read_table(spark, folder, "documents"), bpe.vocabulary(vocabulary))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    ship_package(spark)
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier one, or nearly does, and its document."""
    return lines.repeated_lines(read_table(spark, folder, "documents"))
