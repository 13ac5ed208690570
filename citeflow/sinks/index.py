"""The article index: an append-only table and a keyed table kept at the newest version.

``append_to_index`` adds normalized complete articles, partitioned by the
year of the article date. Each append is one Spark write job, so its files
become visible together (Spark's commit protocol); there is no deduplication,
exactly as the index receives them.

``merge_into_keyed`` keeps one row per ``pmid``: the record with the greatest
``(date_revised, fetched_at)``, a null revision date counting as earliest.
The table is a series of versions ``<root>/v=<n>``; a merge reads the newest
version, combines it with the updates, keeps the best row per key and writes
the next version. Readers read the newest version, so a merge that fails half
way leaves the previous version in place, and merging the same rows again
gives the same table.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.session import child_names

INDEX_COLUMNS = ("pmid", "year", "title", "abstract", "article_date", "fetched_at")
KEYED_COLUMNS = ("pmid", "date_revised", "fetched_at", "title", "abstract")


def append_to_index(articles: DataFrame, path: str) -> None:
    """Append complete normalized articles, partitioned by ``year`` of ``article_date``."""
    rows = articles.withColumn("year", F.year("article_date").cast("int")).select(*INDEX_COLUMNS)
    rows.write.mode("append").partitionBy("year").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*INDEX_COLUMNS)


def newest_per_key(rows: DataFrame, key: str = "pmid") -> DataFrame:
    """The row with the greatest ``(date_revised, fetched_at)`` per key."""
    w = Window.partitionBy(key).orderBy(F.col("date_revised").desc_nulls_last(), F.col("fetched_at").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _versions(spark: SparkSession, root: str) -> list[int]:
    found = [int(m[1]) for m in map(re.compile(r"v=(\d+)").fullmatch, child_names(spark, root)) if m]
    return sorted(v for v in found if "_SUCCESS" in child_names(spark, f"{root}/v={v}"))


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of a keyed table, or None when there is none."""
    versions = _versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(root, f"v={versions[-1]}"))


def merge_into_keyed(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """Merge complete records into the keyed table at ``root`` and return the new version."""
    rows = updates.select(*KEYED_COLUMNS)
    current = read_keyed(spark, root)
    combined = rows if current is None else current.select(*KEYED_COLUMNS).unionByName(rows)
    versions = _versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 0
    out = os.path.join(root, f"v={nxt}")
    newest_per_key(combined).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
