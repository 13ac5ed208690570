"""Ready-to-run jobs: each reads the ingestion tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables (``citation_xml.parquet``, ``catalog.parquet`` and so on), and uses
the default parameters of the operator it runs. Jobs that write (archives,
index tables, deliveries, streams) put their output in a new sub-folder of
the session's shared folder (``spark.checkpoint.dir``) and return what they
read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators import extract as E
from citeflow.operators import fetchlog as L
from citeflow.operators import normalize as N
from citeflow.operators import report as RP
from citeflow.operators import search as SR
from citeflow.operators import selection as S
from citeflow.operators import stats as ST
from citeflow.operators import tracing as TR
from citeflow.operators import wire as W
from citeflow.plans import ingest as P
from citeflow.plans import normalized as M
from citeflow.session import new_run_dir
from citeflow.sources import records as REC
from citeflow.sources import requests as R
from citeflow.sources import search as Q
from citeflow.sources import tables as T

DAILY_AS_OF = "2024-02-15"
CORPUS_AS_OF = "2024-03-31"


def complete_current(spark: SparkSession, folder: str, as_of=CORPUS_AS_OF) -> DataFrame:
    """Complete current articles of the whole fetch table (normalized once, then shared)."""
    return N.filter_complete(M.current_articles(spark, folder, as_of)).drop("batch_id", "fetched_at")


def complete_rows(spark: SparkSession, folder: str, as_of=CORPUS_AS_OF) -> DataFrame:
    """Every complete fetched row, normalized on its own (shared table)."""
    return N.filter_complete(M.fetched_rows(spark, folder, as_of))


# Ingest plans -----------------------------------------------------------

def daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run for the default day, writing articles, quarantine and a report."""
    out = new_run_dir(spark, "daily-ingest")
    return P.run_daily_ingest(spark, T.catalog(spark, folder), T.citation_xml(spark, folder), out, DAILY_AS_OF)


def ingest_from_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    return P.ingest_from_search_responses(T.search_responses(spark, folder), T.citation_xml(spark, folder))


def remote_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The connected daily run, with the search and fetch services answered by recorded traffic and a dry delivery."""
    from citeflow.plans import remote
    from citeflow.sinks.delivery import AcceptAll
    from citeflow.sources import services

    searches, answers = T.search_responses(spark, folder), T.fetch_responses(spark, folder)
    runs = searches.select("run_id", "as_of").join(answers.select("run_id").distinct(), "run_id", "left_semi")
    return remote.run_remote(spark, runs, services.recorded_search(searches), services.recorded_fetch(answers), AcceptAll, new_run_dir(spark, "remote-run"))


def backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "backfill")
    done = P.run_backfill(spark, T.id_requests(spark, folder), T.citation_xml(spark, folder), out, CORPUS_AS_OF)
    return done.select("request_id", "first_pos", "pmid", "title", "abstract", "article_date")


def backfill_skip_seen(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "backfill-skip-seen")
    done = P.run_backfill(spark, T.id_requests(spark, folder), T.citation_xml(spark, folder), out, CORPUS_AS_OF,
                          seen=T.seen_index(spark, folder))
    return done.select("request_id", "first_pos", "pmid", "title", "abstract")


def backfill_date_range(spark: SparkSession, folder: str, max_ids: int = 50000) -> DataFrame:
    """Every article published up to the corpus date, found by searches of limited length."""
    from citeflow.plans import date_range as DR

    out = new_run_dir(spark, "date-range")
    search = DR.CatalogSearch(T.catalog(spark, folder), max_ids, f"{out}/days")
    return DR.backfill_date_range(spark, search, T.citation_xml(spark, folder), f"{out}/backfill", "1900-01-01", CORPUS_AS_OF)


# Sources and selections --------------------------------------------------

def parse_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The IDs that each search lists. Unusable responses go to a quarantine table, counts of the others to a report."""
    responses, out = T.search_responses(spark, folder), new_run_dir(spark, "searches")
    Q.invalid_search_responses(responses).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    Q.search_list_counts(responses).write.mode("errorifexists").parquet(os.path.join(out, "counts"))
    return Q.parse_search_responses(responses)


def discover_recent_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Q.discover_recent_ids(T.catalog(spark, folder), DAILY_AS_OF, 2)


def cap_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Q.cap_ids(Q.discover_recent_ids(T.catalog(spark, folder), DAILY_AS_OF, 2), 50000)


def clean_id_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.clean_id_requests(T.id_requests(spark, folder))


def assign_fetch_batches(spark: SparkSession, folder: str) -> DataFrame:
    from citeflow.operators.batching import assign_fetch_batches as run

    return run(Q.parse_search_responses(T.search_responses(spark, folder)), 250)


def split_article_records(spark: SparkSession, folder: str) -> DataFrame:
    return REC.split_article_records(T.citation_xml(spark, folder))


def profile_record_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Every element and attribute of the fetched records, to notice changes of the supplier's format."""
    from citeflow.operators import structure

    return structure.profile_record_structure(REC.split_article_records(T.citation_xml(spark, folder)).filter("kind != 'unparsable'"))


def lookup_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    return S.lookup_by_ids(T.citation_xml(spark, folder), R.requested_ids(T.id_requests(spark, folder)))


def not_returned_ids(spark: SparkSession, folder: str) -> DataFrame:
    raw = T.citation_xml(spark, folder)
    return L.not_returned_ids(T.fetch_log(spark, folder), S.returned_records(raw))


def dedup_against_index(spark: SparkSession, folder: str) -> DataFrame:
    return S.dedup_against_index(R.requested_ids(T.id_requests(spark, folder)), T.seen_index(spark, folder))


def fetch_batch_status(spark: SparkSession, folder: str) -> DataFrame:
    return L.fetch_batch_status(T.fetch_log(spark, folder))


def refetch_failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return L.refetch_failed_batches(T.fetch_log(spark, folder))


def pending_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    listed = Q.parse_search_responses(T.search_responses(spark, folder))
    return L.pending_run_ids(listed, T.fetch_log(spark, folder))


def fetch_daily_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return L.fetch_daily_throughput(T.fetch_log(spark, folder), T.citation_xml(spark, folder))


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return S.catalog_coverage(T.catalog(spark, folder), T.citation_xml(spark, folder))


def seen_index_audit(spark: SparkSession, folder: str) -> DataFrame:
    return S.seen_index_audit(T.seen_index(spark, folder), T.citation_xml(spark, folder))


def latest_article_versions(spark: SparkSession, folder: str) -> DataFrame:
    return REC.latest_article_versions(T.citation_xml(spark, folder))


# Extraction and normalization -------------------------------------------

def extract_headers(spark: SparkSession, folder: str) -> DataFrame:
    return E.extract_headers(T.citation_xml(spark, folder))


def assemble_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    return E.assemble_abstracts(T.citation_xml(spark, folder))


def extract_journals(spark: SparkSession, folder: str) -> DataFrame:
    return E.extract_journals(T.citation_xml(spark, folder))


def resolve_dates(spark: SparkSession, folder: str) -> DataFrame:
    return E.resolve_dates(T.citation_xml(spark, folder), CORPUS_AS_OF)


def extract_authors(spark: SparkSession, folder: str) -> DataFrame:
    return E.extract_authors(T.citation_xml(spark, folder))


def extract_affiliations(spark: SparkSession, folder: str) -> DataFrame:
    return E.extract_affiliations(T.citation_xml(spark, folder))


def extract_mesh_headings(spark: SparkSession, folder: str) -> DataFrame:
    return E.extract_mesh_headings(T.citation_xml(spark, folder))


def normalize_articles(spark: SparkSession, folder: str) -> DataFrame:
    return M.current_articles(spark, folder, CORPUS_AS_OF).select(*N.ARTICLE_COLUMNS)


def filter_complete(spark: SparkSession, folder: str) -> DataFrame:
    return complete_current(spark, folder).select(
        "pmid", "title", "language", "abstract", "article_date", "date_created", "date_revised"
    )


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected current records, written to a quarantine table and read back."""
    out = os.path.join(new_run_dir(spark, "quarantine"), "quarantine")
    N.quarantine_rejects(T.citation_xml(spark, folder), CORPUS_AS_OF).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def serialize_articles(spark: SparkSession, folder: str) -> DataFrame:
    return W.serialize_articles(complete_current(spark, folder), CORPUS_AS_OF)


def pack_payloads(spark: SparkSession, folder: str) -> DataFrame:
    docs = complete_rows(spark, folder).select(
        "batch_id", "pmid", "fetched_at", W.wire_document(CORPUS_AS_OF).alias("doc")
    )
    return W.pack_payloads(docs, "batch_id", ("pmid", "fetched_at"))


# Reports ----------------------------------------------------------------

def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    return RP.ingest_report(T.search_responses(spark, folder), T.fetch_log(spark, folder), T.citation_xml(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return RP.reject_reason_counts_from(M.fetched_rows(spark, folder, CORPUS_AS_OF))


def duplicate_fetch_stats(spark: SparkSession, folder: str) -> DataFrame:
    return RP.duplicate_fetch_stats(T.citation_xml(spark, folder))


def ingestion_latency(spark: SparkSession, folder: str) -> DataFrame:
    return RP.ingestion_latency(T.catalog(spark, folder), T.citation_xml(spark, folder))


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    return RP.revision_changes_from(M.fetched_rows(spark, folder, CORPUS_AS_OF))


def author_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    return RP.author_order_stats(T.citation_xml(spark, folder))


def redelivery_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return TR.redelivery_candidates(T.delivery_receipts(spark, folder))


def trace_listed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every ID that a daily search listed."""
    listed = Q.parse_search_responses(T.search_responses(spark, folder))
    return TR.trace_listed_ids(listed, T.fetch_log(spark, folder), T.citation_xml(spark, folder), T.delivery_receipts(spark, folder))


# Article statistics -----------------------------------------------------

def journal_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.journal_article_counts(complete_current(spark, folder))


def language_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.language_counts(complete_current(spark, folder))


def mesh_heading_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.mesh_heading_counts(complete_current(spark, folder))


def mesh_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return ST.mesh_cooccurrence(complete_current(spark, folder), 5)


def author_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.author_article_counts(complete_current(spark, folder))


def coauthor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ST.coauthor_pairs(complete_current(spark, folder), 100, 2)


def monthly_journal_output(spark: SparkSession, folder: str) -> DataFrame:
    return ST.monthly_journal_output(complete_current(spark, folder))


def abstract_length_by_journal(spark: SparkSession, folder: str) -> DataFrame:
    return ST.abstract_length_by_journal(complete_current(spark, folder))


def top_journals_per_heading(spark: SparkSession, folder: str) -> DataFrame:
    return ST.top_journals_per_heading(complete_current(spark, folder), 3)


def abstract_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return ST.abstract_term_frequencies(complete_current(spark, folder), 2)


def affiliation_institutions(spark: SparkSession, folder: str) -> DataFrame:
    return ST.affiliation_institutions(complete_current(spark, folder))


def issn_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """ISSNs with several journal titles, over stored records and responses not imported yet."""
    current = M.current_of_all_fetches(T.citation_xml(spark, folder), T.fetch_responses(spark, folder), ("publication",), CORPUS_AS_OF)
    return ST.issn_title_conflicts(current.filter("is_complete"))


def approx_distinct_authors_per_journal(spark: SparkSession, folder: str) -> DataFrame:
    return ST.approx_distinct_authors_per_journal(complete_current(spark, folder))


def approx_abstract_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ST.approx_abstract_length_quantiles(complete_current(spark, folder))


def approx_top_headings(spark: SparkSession, folder: str) -> DataFrame:
    return ST.approx_top_headings(complete_current(spark, folder))


# Search -----------------------------------------------------------------

def search_articles(spark: SparkSession, folder: str) -> DataFrame:
    return SR.search_articles(complete_current(spark, folder))


def phrase_search(spark: SparkSession, folder: str, phrase: str = "loter lolo") -> DataFrame:
    return SR.phrase_search(complete_current(spark, folder), phrase)


def keyword_search_ranked(spark: SparkSession, folder: str, query: str = "loter corstrigen riicvo", k: int = 10) -> DataFrame:
    return SR.keyword_search_ranked(complete_current(spark, folder), query, k)


def tag_heading_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The subject descriptors that each article's title and abstract name, over the whole vocabulary."""
    from citeflow.operators import mentions

    path = f"{new_run_dir(spark, 'heading-mentions')}/tokens"
    rows = mentions.token_rows(complete_current(spark, folder))
    rows.write.mode("errorifexists").parquet(path)
    return mentions.tag_heading_mentions(spark.read.schema(rows.schema).parquet(path))


# Sinks ------------------------------------------------------------------

def archive_articles(spark: SparkSession, folder: str, run_id: str = "r1") -> DataFrame:
    """Archive the complete current articles as JSON-array files and read them back."""
    from citeflow.sinks import archive as A

    out = os.path.join(new_run_dir(spark, "archive"), "archive")
    docs = W.serialize_articles(complete_current(spark, folder), CORPUS_AS_OF)
    A.archive_documents(docs, out, run_id, 1000)
    return A.read_archive(spark, out, run_id)


def archive_manifest(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    """Archive the complete articles by the run that fetched them, and list the archive's files."""
    from citeflow.sinks import archive as A

    out = new_run_dir(spark, "archive-by-run")
    articles = N.filter_complete(M.current_articles(spark, folder, CORPUS_AS_OF))
    docs = articles.select("batch_id", "pmid", W.wire_document(CORPUS_AS_OF).alias("doc"))
    runs = T.fetch_log(spark, folder).groupBy("batch_id").agg(F.min("run_id").alias("run_id"))
    A.archive_runs(docs.join(runs, "batch_id", "left").select("run_id", "pmid", "doc"), out, size)
    A.archive_faults(spark, spark.read.parquet(f"{out}/sorted"), out).write.mode("errorifexists").parquet(f"{out}/faults")
    return A.manifest(spark, out)


def refresh_stale_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the indexed articles that were revised after they were indexed."""
    from citeflow.plans import refresh
    from citeflow.sinks import parted

    run = new_run_dir(spark, "refresh")
    entries = T.seen_index(spark, folder).filter("pmid is not null").groupBy("pmid").agg(F.max("indexed_at").alias("indexed_at"))
    empty = spark.createDataFrame([], refresh.INDEX_SCHEMA)
    parted.replace_rows(spark, empty.unionByName(entries, allowMissingColumns=True), f"{run}/index")
    return refresh.refresh_index(spark, f"{run}/index", T.citation_xml(spark, folder), f"{run}/stale", CORPUS_AS_OF)


def index_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Append every complete fetched row to a year-partitioned index table and read it back."""
    from citeflow.sinks import index as IX

    out = os.path.join(new_run_dir(spark, "index"), "articles")
    IX.append_to_index(complete_rows(spark, folder), out)
    return IX.read_index(spark, out)


def upsert_article_index(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every complete fetched row into a keyed table holding each article's newest version."""
    from citeflow.sinks import index as IX

    root = os.path.join(new_run_dir(spark, "keyed-index"), "articles")
    return IX.merge_into_keyed(spark, complete_rows(spark, folder), root).select(*IX.KEYED_COLUMNS)


def deliver_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of delivering each fetch batch's complete articles as one payload; returns the payloads."""
    from citeflow.sinks import delivery as D

    run = new_run_dir(spark, "deliver")
    docs = complete_rows(spark, folder).select("batch_id", "pmid", W.wire_document(CORPUS_AS_OF).alias("doc"))
    payloads_path = os.path.join(run, "payloads")
    W.pack_payloads(docs, "batch_id", ("pmid",)).write.mode("errorifexists").parquet(payloads_path)
    payloads = spark.read.parquet(payloads_path)
    D.deliver(payloads, D.AcceptAll, os.path.join(run, "receipts"))
    return payloads


def one_by_one_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of delivering each complete article alone in a one-element array; returns the payloads."""
    from citeflow.sinks import delivery as D

    run = new_run_dir(spark, "deliver-single")
    payloads_path = os.path.join(run, "payloads")
    W.single_payloads(W.serialize_articles(complete_current(spark, folder), CORPUS_AS_OF)) \
        .write.mode("errorifexists").parquet(payloads_path)
    payloads = spark.read.parquet(payloads_path)
    D.deliver(payloads, D.AcceptAll, os.path.join(run, "receipts"), ("pmid",))
    return payloads


# Streams ----------------------------------------------------------------

def _stream_run(spark: SparkSession, folder: str, deliver: bool = False) -> str:
    from citeflow.sinks.delivery import AcceptAll
    from citeflow.streaming import ingest as SI

    run = new_run_dir(spark, "stream-ingest")
    transport = AcceptAll if deliver else None
    SI.run_incremental_ingest(spark, T.table_path(folder, T.CITATION_XML), os.path.join(run, "out"),
                              os.path.join(run, "checkpoint"), transport_factory=transport)
    return run


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from citeflow.streaming import ingest as SI

    run = _stream_run(spark, folder)
    return SI.read_articles(spark, os.path.join(run, "out")).select(*SI.OUTPUT_COLUMNS)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the incremental ingest set aside as behind its 3-day event-time watermark."""
    from citeflow.streaming import ingest as SI

    run = new_run_dir(spark, "late-rows")
    out = os.path.join(run, "out")
    SI.run_late_rows(spark, T.table_path(folder, T.CITATION_XML), out, os.path.join(run, "checkpoint"))
    return SI.read_output(spark, out, "late").select("pmid", "batch_id", "fetched_at", "xml")


def stream_deliver(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental ingest that delivers each micro-batch's new articles; returns the receipts."""
    from citeflow.streaming import ingest as SI

    run = _stream_run(spark, folder, deliver=True)
    return SI.read_output(spark, os.path.join(run, "out"), "receipts")


def stream_daily_new_articles(spark: SparkSession, folder: str) -> DataFrame:
    from citeflow.streaming import ingest as SI

    run = _stream_run(spark, folder)
    return SI.daily_new_counts(SI.read_articles(spark, os.path.join(run, "out")))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    from citeflow.streaming import ingest as SI

    run = new_run_dir(spark, "stream-quarantine")
    out = os.path.join(run, "quarantine")
    SI.run_stream_quarantine(spark, T.table_path(folder, T.CITATION_XML), out, os.path.join(run, "checkpoint"))
    return spark.read.parquet(out)


def stream_upsert_index(spark: SparkSession, folder: str) -> DataFrame:
    from citeflow.sinks import index as IX
    from citeflow.streaming import ingest as SI

    run = new_run_dir(spark, "stream-upsert")
    root = os.path.join(run, "articles")
    SI.run_stream_upsert(spark, T.table_path(folder, T.CITATION_XML), root, os.path.join(run, "checkpoint"))
    return IX.read_keyed(spark, root).select(*IX.KEYED_COLUMNS)


# Duplicates, graphs and models -------------------------------------------

def exact_duplicate_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    from citeflow.operators import duplicates as DU

    return DU.exact_duplicate_abstracts(complete_current(spark, folder))


def near_duplicate_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    from citeflow.operators import duplicates as DU

    return DU.near_duplicate_abstracts(complete_current(spark, folder), 0.8)


def coauthor_components(spark: SparkSession, folder: str) -> DataFrame:
    from citeflow.operators import graph as G

    return G.coauthor_components(complete_current(spark, folder), 100)


def heading_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    from citeflow.operators import suggest as SG

    return SG.heading_suggestions(complete_current(spark, folder))


def author_disambiguation(spark: SparkSession, folder: str) -> DataFrame:
    from citeflow.operators import disambiguation as AD

    return AD.author_disambiguation(complete_current(spark, folder))


def similar_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar other articles of each complete article."""
    from citeflow.operators import similar as SM

    return SM.similar_articles(complete_current(spark, folder).select("pmid", "title", "abstract"))
