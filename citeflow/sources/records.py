"""Record-level views of the raw fetch table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions import xml as X


def split_article_records(raw: DataFrame) -> DataFrame:
    """One row per article or book element in each stored cell, in order.

    Declarations, DOCTYPE lines and ``PubmedArticleSet`` wrappers are not part
    of a record. A cell with no complete record element gives one row of kind
    ``unparsable`` holding the whole cell.
    """
    found = raw.select(
        "pmid", "batch_id", "fetched_at", "xml",
        F.posexplode_outer(X.record_list(F.col("xml"))).alias("seq", "record"),
    )
    return found.select(
        "pmid",
        "batch_id",
        "fetched_at",
        F.coalesce(F.col("seq"), F.lit(0)).cast("int").alias("seq"),
        F.when(F.col("record").isNull(), F.lit(X.UNPARSABLE)).otherwise(X.record_kind(F.col("record"))).alias("kind"),
        F.coalesce(F.col("record"), F.col("xml")).alias("record"),
    )


def latest_article_versions(raw: DataFrame) -> DataFrame:
    """One row per article with its current copy and fetch statistics.

    The current copy is the latest fetch (ties: larger batch). Distinct texts
    are counted by a 64-bit hash; a collision would have to happen between
    two copies of the same article, which is negligible.
    """
    order = F.struct("fetched_at", "batch_id")
    return raw.groupBy("pmid").agg(
        F.max_by(F.struct("batch_id", "fetched_at", "xml"), order).alias("cur"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct(F.xxhash64("xml")).alias("n_versions"),
    ).select(
        "pmid",
        F.col("cur.batch_id").alias("batch_id"),
        F.col("cur.fetched_at").alias("fetched_at"),
        "first_fetched_at",
        "n_fetches",
        "n_versions",
        F.col("cur.xml").alias("xml"),
    )


# Reference SQL (DuckDB dialect): each article's latest fetch and its fetch counts.
LATEST_FETCH_PER_ARTICLE_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY fetched_at DESC, batch_id DESC) AS rn
    FROM citation_xml
), counts AS (
    SELECT pmid, min(fetched_at) AS first_fetched_at, count(*) AS n_fetches, count(DISTINCT xml) AS n_versions
    FROM citation_xml
    GROUP BY pmid
)
SELECT r.pmid, r.batch_id, r.fetched_at, c.first_fetched_at, c.n_fetches, c.n_versions, r.xml
FROM ranked r JOIN counts c USING (pmid)
WHERE r.rn = 1
"""
