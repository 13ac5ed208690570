"""Normalized records of a fetch table, decoded from its XML by the plan that uses them.

Nothing is kept between jobs, so a job always sees the table as it is now. To
decode once for several reports, write one of these tables and pass it to the
operators yourself.

* ``current_articles``: each article's current record, normalized.
* ``fetched_rows``: every fetched row normalized on its own, with the row's
  own ID (``row_pmid``), batch, fetch time and a hash of its XML.
* ``current_of_all_fetches``: each article's current record, whether it stands in
  the fetch table or still in a stored response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions import xml as X
from citeflow.operators import normalize as N
from citeflow.sources import tables as T


def current_articles(spark: SparkSession, folder: str, as_of="2024-03-31") -> DataFrame:
    """Normalized current record of every article, with its fetch batch and time."""
    return N.normalize_records(N.current_records(T.citation_xml(spark, folder)), as_of, keep=("batch_id", "fetched_at"))


def fetched_rows(spark: SparkSession, folder: str, as_of="2024-03-31") -> DataFrame:
    """Every fetched row normalized on its own (book records give no row)."""
    raw = T.citation_xml(spark, folder).withColumn("row_pmid", F.col("pmid")).withColumn("xml_hash", F.xxhash64("xml"))
    return N.normalize_records(raw, as_of, keep=("row_pmid", "batch_id", "fetched_at", "xml_hash"))


def current_of_all_fetches(raw: DataFrame, responses: DataFrame, columns: tuple[str, ...], as_of="2024-03-31") -> DataFrame:
    """``pmid, is_complete`` and ``columns`` of every article's current record in ``raw`` and ``responses``.

    A record in a response counts by its own ID and the time it was received;
    it's left out if it is malformed or has no valid ID. The latest fetch is
    current, then the larger batch, then the later place in a response.
    """
    order = F.struct("fetched_at", "batch_id", "seq")
    stored = N.current_records(raw).withColumns({"key": F.col("pmid"), "seq": F.lit(-1)})
    bodies = responses.filter("status = 200").select("batch_id", F.col("received_at").alias("fetched_at"), F.posexplode(X.article_list(F.col("body"))).alias("seq", "xml"))
    keep = ("key", "batch_id", "fetched_at", "seq")
    received = N.normalize_records(bodies.withColumns({"pmid": F.lit(None).cast("bigint"), "key": F.lit(None).cast("bigint")}), as_of, keep=keep)
    received = received.withColumn("key", F.col("pmid")).filter(~F.coalesce(F.col("reject_reason").isin(N.MALFORMED, N.BAD_ID), F.lit(False)))
    both = [df.select("key", order.alias("place"), F.struct("is_complete", *columns).alias("record")) for df in (N.normalize_records(stored, as_of, keep=keep), received)]
    return both[0].unionByName(both[1]).groupBy(F.col("key").alias("pmid")).agg(F.max_by("record", "place").alias("record")).select("pmid", "record.*")
