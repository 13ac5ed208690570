"""Refreshing indexed articles that were revised after they were indexed.

Leaving out the IDs that the index holds also leaves out their revisions. A
refresh finds the indexed articles with a newer revision in the fetch table and
puts it in their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions.text import utc_date
from citeflow.operators import normalize as N
from citeflow.sinks.index import newest_per_key
from citeflow.sinks.parted import read_parted, replace_rows

INDEX_SCHEMA = "pmid bigint, indexed_at timestamp, date_revised date, title string, abstract string"
_OWN_ID = r"<PMID(?:\s[^>]*)?>\s*([0-9]{1,18})\s*</PMID>"


def stale_articles(index: DataFrame, raw: DataFrame, as_of="2024-03-31") -> DataFrame:
    """``pmid, last_indexed_at, date_revised, title, abstract`` of the indexed articles with a later revision.

    ``index`` has ``pmid, indexed_at`` and may repeat IDs; the latest entry
    counts. An article's newest complete record is the one revised last, then
    fetched last. Only the records of indexed articles are decoded.
    """
    indexed = index.filter("pmid is not null").groupBy("pmid").agg(F.max("indexed_at").alias("last_indexed_at"))
    own = raw.withColumn("own_id", F.regexp_extract("xml", _OWN_ID, 1).try_cast("bigint"))
    wanted = own.join(indexed.select(F.col("pmid").alias("own_id")), "own_id", "left_semi").drop("own_id")
    complete = N.filter_complete(N.normalize_records(wanted, as_of, keep=("fetched_at",)))
    newest = newest_per_key(complete.select("pmid", "date_revised", "fetched_at", "title", "abstract"))
    return newest.join(indexed, "pmid").filter(F.col("date_revised") > utc_date(F.col("last_indexed_at"))).select(
        "pmid", "last_indexed_at", "date_revised", "title", "abstract")


def refresh_index(spark: SparkSession, root: str, raw: DataFrame, out_dir: str, as_of="2024-03-31") -> DataFrame:
    """Replace the outdated articles of the index table at ``root``, and return what ``stale_articles`` found.

    What was found is first written to ``out_dir``. A replaced article's
    ``indexed_at`` is the current time, or its revision date if that lies in the
    future, so the same revision is never found again. Only the touched parts of
    the table are rewritten.
    """
    stale = stale_articles(read_parted(spark, root, INDEX_SCHEMA), raw, as_of)
    now = F.greatest(F.current_timestamp(), F.to_timestamp("date_revised") + F.expr("interval 1 day")).alias("new_indexed_at")
    stale.select("*", now).write.mode("errorifexists").parquet(out_dir)
    found = spark.read.parquet(out_dir)
    replace_rows(spark, found.select("pmid", F.col("new_indexed_at").alias("indexed_at"), "date_revised", "title", "abstract"), root)
    return found.drop("new_indexed_at")
