"""Finding the subject descriptors that titles and abstracts name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions.text import tokens
from citeflow.operators.common import scalar
from citeflow.session import new_run_dir


def token_rows(complete: DataFrame) -> DataFrame:
    """``pmid, title, abstract, headings``: the tokens of each text, and the descriptors with their tokens.

    Store this narrow table before tagging: vocabulary and texts are both read from it.
    """
    headings = F.transform("mesh_headings", lambda h: F.struct(h["ui"].alias("ui"), tokens(h["text"]).alias("words")))
    return complete.select("pmid", tokens(F.col("title")).alias("title"), tokens(F.col("abstract")).alias("abstract"), headings.alias("headings"))


def _phrases(words: Column, lengths: Column) -> Column:
    """Every run of tokens that is as long as some descriptor: ``at`` (0-based) and ``phrase``."""
    def of_length(n: Column) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.array_join(F.slice(words, at + 1, n), " ").alias("phrase")))

    return F.flatten(F.transform(lengths, of_length))


def tag_heading_mentions(rows: DataFrame) -> DataFrame:
    """``pmid, ui, n_title, n_abstract, assigned`` for every descriptor that an article names, from ``token_rows``.

    The vocabulary is every descriptor text in use. A text is named where all
    its tokens follow each other in order, so a phrase can be looked up by
    equality: texts meet the vocabulary in one equi-join, whatever its size.
    The vocabulary is written first. Spark then knows how small it is next to the
    texts and sends it to them, where it would else shuffle every phrase.
    Several texts of a descriptor that start at one token count once.
    """
    own = rows.select("pmid", F.explode("headings").alias("h")).select("pmid", "h.ui", "h.words")
    known = own.filter((F.col("ui") != "") & (F.size("words") > 0)).select("ui", F.array_join("words", " ").alias("phrase"), F.size("words").alias("n"))
    path = f"{new_run_dir(rows.sparkSession, 'heading-vocabulary')}/vocabulary"
    known.distinct().write.mode("errorifexists").parquet(path)
    vocabulary = rows.sparkSession.read.schema(known.schema).parquet(path)
    lengths = scalar(vocabulary.agg(F.collect_set("n")))

    texts = rows.select("pmid", F.explode(F.array(
        F.struct(F.lit(True).alias("in_title"), F.col("title").alias("words")), F.struct(F.lit(False).alias("in_title"), F.col("abstract").alias("words")),
    )).alias("text")).select("pmid", "text.*").withColumn("lengths", lengths)
    phrases = texts.select("pmid", "in_title", F.explode(_phrases(F.col("words"), F.col("lengths"))).alias("p")).select("pmid", "in_title", "p.*")
    places = phrases.join(vocabulary.drop("n"), "phrase").groupBy("pmid", "ui", "in_title", "at").agg(F.lit(1).alias("once"))
    counts = places.groupBy("pmid", "ui").agg(F.count_if("in_title").alias("n_title"), F.count_if(~F.col("in_title")).alias("n_abstract"))
    assigned = own.select("pmid", "ui").distinct().withColumn("assigned", F.lit(True))
    return counts.join(assigned, ["pmid", "ui"], "left").fillna(False, ["assigned"])
