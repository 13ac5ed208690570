"""End-to-end ingest plans: daily runs, search-driven runs and backfills.

Each plan is one lazy DataFrame: select IDs, keep only their stored fetches
(a join on ``pmid`` before any XML is decoded), pick each article's current
copy, normalize and keep the complete ones. The ``run_*`` functions also
write the side outputs a production run keeps: the complete articles, a
quarantine of rejected records and a report of counts.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citeflow.functions.dates import as_date
from citeflow.functions.text import utc_day_end_micros
from citeflow.operators import normalize as N
from citeflow.operators import selection as S
from citeflow.sources import requests as R
from citeflow.sources import search as Q

REJECT_KEEP = ("batch_id", "fetched_at", "xml")


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Write a run report as one JSON text file under ``path``."""
    spark.createDataFrame([(json.dumps(report, default=str),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)


def write_counted(df: DataFrame, path: str, counts: dict[str, Column], partition_by: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, int]]:
    """Write ``df`` and return it as read back, with how many rows meet each condition of ``counts``.

    The rows are counted as they are written, without a job of their own.
    Spark takes each partition of a write's last stage into account once, so
    repeated tasks don't count twice.
    """
    seen = Observation()
    found = df.observe(seen, *[F.count_if(condition).alias(name) for name, condition in counts.items()])
    found.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    taken = seen.get
    # The schema is given because an empty partitioned write leaves no file to infer it from.
    return df.sparkSession.read.schema(df.schema).parquet(path), {name: taken.get(name) or 0 for name in counts}


def _write_outcomes(rows: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Normalized rows written in folders by ``outcome``, and how many are complete or have each reject reason."""
    staged = rows.withColumn("outcome", F.when(F.col("is_complete"), "complete").otherwise("rejected"))
    counts = {"complete": F.col("is_complete"), **{reason: F.col("reject_reason") == reason for reason in N.REJECT_REASONS}}
    return write_counted(staged, path, counts, ("outcome",))


def fetched_for(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored fetches of the IDs in ``ids`` (a semi join; ``ids`` may repeat)."""
    return raw.join(ids.select("pmid").filter(F.col("pmid").isNotNull()), "pmid", "left_semi")


def window_articles(catalog: DataFrame, raw: DataFrame, as_of="2024-02-15", days: int = 2,
                    max_ids: int | None = None) -> DataFrame:
    """Normalized current records of the catalog IDs in the publication window (all, with reasons)."""
    ids = Q.discover_recent_ids(catalog, as_of, days)
    if max_ids is not None:
        ids = Q.cap_ids(ids, max_ids)
    records = N.current_records(fetched_for(raw, ids))
    return N.normalize_records(records, as_of, keep=REJECT_KEEP)


def daily_columns(articles: DataFrame) -> DataFrame:
    return articles.select(
        "pmid", "title", "language", "article_date",
        F.col("publication.title").alias("journal_title"),
        F.coalesce(F.size("authors"), F.lit(0)).cast("int").alias("n_authors"),
        "abstract",
    )


def daily_ingest(catalog: DataFrame, raw: DataFrame, as_of="2024-02-15", days: int = 2,
                 max_ids: int | None = None) -> DataFrame:
    """Complete normalized articles published on ``as_of`` or the ``days - 1`` days before."""
    return daily_columns(N.filter_complete(window_articles(catalog, raw, as_of, days, max_ids)))


def run_daily_ingest(spark: SparkSession, catalog: DataFrame, raw: DataFrame, out_dir: str,
                     as_of="2024-02-15", days: int = 2, max_ids: int | None = None) -> DataFrame:
    """Run a daily ingest and write its outputs under ``out_dir``.

    ``ids/`` holds the IDs in the window, ``articles/`` the complete articles,
    ``quarantine/`` the rejected records with their reason and raw cell, and
    ``report/`` (JSON) the counts (IDs in the window, IDs cut by the cap, fetched,
    complete, rejected by reason), which are taken during the writes. The
    normalized rows are written once, split by completeness, so the XML is
    decoded once. Returns the complete articles read back.
    """
    ids, found = write_counted(Q.discover_recent_ids(catalog, as_of, days), os.path.join(out_dir, "ids"), {"ids": F.lit(True)})
    cut = 0 if max_ids is None else max(0, found["ids"] - max_ids)
    if cut:
        ids = Q.cap_ids(ids, max_ids)
    records = N.current_records(fetched_for(raw, ids))
    written, counts = _write_outcomes(N.normalize_records(records, as_of, keep=REJECT_KEEP), os.path.join(out_dir, "normalized"))
    complete = N.filter_complete(written.filter(F.col("outcome") == "complete").drop("outcome"))
    articles = complete.drop(*REJECT_KEEP)
    articles.write.mode("errorifexists").parquet(os.path.join(out_dir, "articles"))
    written.filter(F.col("outcome") == "rejected").select("pmid", "reject_reason", *REJECT_KEEP) \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    report = {
        "as_of": str(as_of), "days": days, "window_ids": found["ids"], "cut_by_cap": cut, "fetched": sum(counts.values()),
        "complete": counts.pop("complete"), "rejected": {reason: n for reason, n in counts.items() if n},
    }
    write_report(spark, report, os.path.join(out_dir, "report"))
    return daily_columns(spark.read.schema(articles.schema).parquet(os.path.join(out_dir, "articles")))


def search_run_records(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """For each (run, listed ID), the latest fetch not later than the end of the run's day."""
    listed = Q.parse_search_responses(responses).select("run_id", "as_of", "pmid").distinct()
    cand = listed.join(raw, "pmid", "inner").filter(
        F.unix_micros(F.col("fetched_at")) < utc_day_end_micros(F.col("as_of"))
    )
    return N.current_records(cand, key=["run_id", "pmid"])


def ingest_from_search_responses(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """The daily ingest driven by each successful search response instead of the catalog.

    ``as_of`` of each run is its own date, so dates that cannot be known fall
    back to the day of the run that fetched them.
    """
    records = search_run_records(responses, raw).withColumn("as_of_run", F.col("as_of"))
    rows = N.normalize_records(records, F.col("as_of_run"), keep=("run_id", "as_of_run"))
    return N.filter_complete(rows).select(
        "run_id", F.col("as_of_run").alias("as_of"), "pmid", "title", "abstract", "article_date", "language"
    )


def _backfill(valid: DataFrame, raw: DataFrame, as_of) -> DataFrame:
    """Normalized records of the IDs ``request_id, pos, pmid``, one row per (request, ID)."""
    per_request = valid.groupBy("request_id", "pmid").agg(F.min("pos").alias("first_pos"))
    records = N.current_records(fetched_for(raw, per_request)).withColumnRenamed("pmid", "_row_pmid") \
        .withColumn("pmid", F.col("_row_pmid"))
    rows = N.normalize_records(records, as_of, keep=REJECT_KEEP + ("_row_pmid",))
    return per_request.join(rows, per_request["pmid"] == rows["_row_pmid"], "inner").select(
        per_request["request_id"], per_request["first_pos"], rows["*"]
    ).drop("_row_pmid")


def backfill_requests(requests: DataFrame, raw: DataFrame, as_of="2024-03-31") -> DataFrame:
    """Complete articles for caller-supplied ID lists, one row per (request, ID)."""
    rows = _backfill(R.requested_ids(requests), raw, as_of)
    return N.filter_complete(rows).select("request_id", "first_pos", "pmid", "title", "abstract", "article_date")


def backfill_skip_seen(requests: DataFrame, raw: DataFrame, seen: DataFrame, as_of="2024-03-31") -> DataFrame:
    """As ``backfill_requests``, skipping every ID the article index already holds."""
    rows = _backfill(S.dedup_against_index(R.requested_ids(requests), seen), raw, as_of)
    return N.filter_complete(rows).select("request_id", "first_pos", "pmid", "title", "abstract")


def run_backfill(spark: SparkSession, requests: DataFrame, raw: DataFrame, out_dir: str,
                 as_of="2024-03-31", seen: DataFrame | None = None) -> DataFrame:
    """Run a backfill and write its side outputs under ``out_dir``.

    ``requested_ids/`` holds the valid ID entries, ``invalid_ids/`` the rejected
    ones with their reason, ``not_returned/`` requested IDs with no stored
    record, ``quarantine/`` rejected records, and ``report/`` (JSON) the counts
    (including IDs skipped because the index holds them), which are taken during
    the writes. Returns the complete rows read back.
    """
    out = lambda name: os.path.join(out_dir, name)
    R.clean_id_requests(requests).filter(~F.col("valid")).write.mode("errorifexists").parquet(out("invalid_ids"))
    valid, asked = write_counted(R.requested_ids(requests), out("requested_ids"), {"ids": F.lit(True)})
    skipped = 0
    if seen is not None:
        valid, kept = write_counted(S.dedup_against_index(valid, seen), out("new_ids"), {"ids": F.lit(True)})
        skipped = asked["ids"] - kept["ids"]
    # Of the fetch table, only the requested IDs take part in the join that looks for missing ones.
    valid.join(fetched_for(raw.select("pmid"), valid), "pmid", "left_anti").write.mode("errorifexists").parquet(out("not_returned"))
    written, counts = _write_outcomes(_backfill(valid, raw, as_of), out("normalized"))
    written.filter(F.col("outcome") == "rejected").select("request_id", "pmid", "reject_reason", *REJECT_KEEP) \
        .write.mode("errorifexists").parquet(out("quarantine"))
    complete = counts.pop("complete")
    report = {"as_of": str(as_of), "skipped_as_indexed": skipped, "complete": complete, "rejected": sum(counts.values())}
    write_report(spark, report, out("report"))
    return N.filter_complete(written.filter(F.col("outcome") == "complete").drop("outcome"))
