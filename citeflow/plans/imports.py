"""Importing folders of article files into the article index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators import normalize as N
from citeflow.session import child_names
from citeflow.sinks.index import append_to_index
from citeflow.sources.article_files import file_names, numbered_in_file, read_article_files

POSITION = ("file", "block", "place", "part")


def import_article_files(spark: SparkSession, folder: str, out_dir: str, as_of="2024-03-31") -> DataFrame:
    """Normalize every article of the files in ``folder``: ``file, seq`` and the article's columns.

    Writes below ``out_dir``: ``records`` (all of them, decoded once),
    ``articles`` (the complete ones, as an index table), ``quarantine`` (the
    others, with file, position, reason and XML) and ``empty_files`` (files
    without any article). A damaged record is rejected alone. An article in two
    files is imported twice, as the index keeps all that it receives.
    """
    if not child_names(spark, folder):
        raise FileNotFoundError(f"no files in {folder}")
    found = read_article_files(spark, folder).withColumn("pmid", F.lit(None).cast("bigint"))  # a record is known by its own ID only
    normalized = N.normalize_records(found, as_of, keep=(*POSITION, "xml"))
    normalized.write.mode("errorifexists").parquet(f"{out_dir}/records")
    records = numbered_in_file(spark.read.schema(normalized.schema).parquet(f"{out_dir}/records"))

    append_to_index(N.filter_complete(records).withColumn("fetched_at", F.current_timestamp()), f"{out_dir}/articles")
    records.filter(~F.col("is_complete")).select("file", "seq", "pmid", "reject_reason", "xml").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    file_names(spark, folder).join(records.select("file").distinct(), "file", "left_anti").write.mode("errorifexists").parquet(f"{out_dir}/empty_files")
    return records.drop("xml")
