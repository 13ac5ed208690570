"""The connected daily run: search, fetch, store, normalize and deliver.

Every stage is stored in the run's folder before the next reads it (see
``stages``), so a run that was stopped goes on from the responses it already
has and asks no service twice. A batch that never succeeds is reported and stops
no other.

=================  =====================================================================
searches           the answers of the search service
unlisted           searches that failed, or found more IDs than they listed, with counts
attempts           every attempt to fetch a batch, with the body that came
failed_batches     batches without a usable answer, with their last status and IDs
records            every record of the answers, normalized on its own
quarantine         rejected records with their reason and XML
articles           complete articles, each once per run
payloads           the articles of each batch as one JSON array
receipts           what the delivery service answered to each payload
=================  =====================================================================
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.functions import xml as X
from citeflow.operators import normalize as N
from citeflow.operators import wire as W
from citeflow.operators.batching import assign_fetch_batches
from citeflow.plans.stages import finished, new_attempt, stage
from citeflow.sinks.delivery import Transport, deliver
from citeflow.sources import search as Q
from citeflow.sources.services import Service


def unlisted_ids(searches: DataFrame) -> DataFrame:
    """``run_id, as_of, reason, declared_count, listed``: searches that gave no IDs or fewer than they found."""
    short = Q.search_list_counts(searches).filter("declared_count > listed")
    failed = Q.invalid_search_responses(searches)
    return short.select("run_id", "as_of", F.lit("more_found_than_listed").alias("reason"), "declared_count", "listed").unionByName(
        failed.select("run_id", "as_of", "reason"), allowMissingColumns=True)


def requests_of(searches: DataFrame, size: int = 250) -> DataFrame:
    """``run_id, as_of, batch_no, requested_ids``: the IDs that each request asks for, in list order."""
    listed = assign_fetch_batches(Q.parse_search_responses(searches), size)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("pos_in_batch", "pmid"))), lambda x: x["pmid"].cast("string"))
    batches = listed.groupBy("run_id", "batch_no").agg(F.array_join(ordered, ",").alias("requested_ids"))
    return batches.join(searches.select("run_id", "as_of"), "run_id")


def normalized_answers(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every article record of the usable answers, normalized with its run's date, in the order it came."""
    usable = attempts.filter((F.col("status") == 200) & (F.col("body") != "")).select("run_id", "batch_no", "body")
    found = usable.select("run_id", "batch_no", F.posexplode(X.record_list(F.col("body"))).alias("seq", "xml"))
    dated = found.join(requests.select("run_id", F.col("as_of").alias("run_date")).distinct(), "run_id")
    records = dated.withColumn("pmid", F.lit(None).cast("bigint"))  # a record is known by its own ID only
    return N.normalize_records(records, F.col("run_date"), keep=("run_id", "batch_no", "seq", "xml"))


def run_remote(spark: SparkSession, runs: DataFrame, search: Service, fetch: Service, transport_factory: Callable[[], Transport],
               run_dir: str, batch_size: int = 250, as_of="2024-03-31") -> DataFrame:
    """Do the daily runs ``run_id, as_of`` and return their complete articles.

    Calling it again with the same ``run_dir`` resumes a stopped run. ``as_of``
    dates wire documents that have no date of their own.
    """
    stored = lambda name, make: stage(spark, run_dir, name, make)
    searches = stored("searches", lambda: search(runs))
    stored("unlisted", lambda: unlisted_ids(searches))
    requests = stored("requests", lambda: requests_of(searches, batch_size))
    attempts = stored("attempts", lambda: fetch(requests.select("run_id", "batch_no", "requested_ids")))

    last = attempts.groupBy("run_id", "batch_no").agg(
        F.max("attempt").alias("attempts"), F.max_by("status", "attempt").alias("last_status"),
        F.coalesce(F.max((F.col("status") == 200) & (F.col("body") != "")), F.lit(False)).alias("answered"),
    )
    stored("failed_batches", lambda: requests.join(last, ["run_id", "batch_no"], "left").filter(~F.coalesce("answered", F.lit(False))).drop("answered"))

    records = stored("records", lambda: normalized_answers(requests, attempts))
    stored("quarantine", lambda: records.filter(~F.col("is_complete")).select("run_id", "batch_no", "seq", "pmid", "reject_reason", "xml"))
    first = Window.partitionBy("run_id", "pmid").orderBy("batch_no", "seq")
    once = lambda: N.filter_complete(records.drop("xml")).withColumn("place", F.row_number().over(first)).filter("place = 1").drop("place")
    articles = stored("articles", once)

    docs = articles.select(F.struct("run_id", "batch_no").alias("batch"), "seq", W.wire_document(as_of).alias("doc"))
    payloads = stored("payloads", lambda: W.pack_payloads(docs, "batch", ("seq",)).select("batch.*", "n_docs", "payload"))
    if finished(spark, run_dir, "receipts") is None:
        deliver(payloads, transport_factory, new_attempt(run_dir, "receipts"), ("run_id", "batch_no"))
    return articles.select("run_id", "batch_no", "pmid", "title", "abstract", "article_date", "language")
