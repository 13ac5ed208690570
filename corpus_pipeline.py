"""From raw documents to token IDs, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept. ``run`` applies them to the table ``documents`` of a
folder, writing each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm import bpe, lines, mixing, near_duplicates, quality
from citeflow.llm.common import written
from citeflow.session import ship_package
from citeflow.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    ship_package(spark)
    return quality.keep_passing(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat an earlier document's, exactly or nearly."""
    cut = lines.drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    ship_package(spark)
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the source weights ask for; a document taken twice has two rows."""
    return mixing.take_mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token IDs of every document: ``doc_id, source, n_tokens, ids``."""
    ship_package(spark)
    found = bpe.encoded(docs, ["doc_id", "source"], bpe.vocabulary())
    return found.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus")
    return docs
