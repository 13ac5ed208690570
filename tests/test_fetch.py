"""Fetching ID batches: retries, skipped batches and record scanning."""

from __future__ import annotations

from pyspark.sql import functions as F

from citeflow.sources import fetch as FE


def test_retries_skip_failed_batch_and_scan_records(spark):
    # A made-up fetch service: batch "3,4" fails once with 503, "5" always has an
    # I/O error, "6" is refused with 400, the rest answer with a wrapped set.
    # Everything the service uses is defined inside the factory, so it is
    # shipped to the executors by value.
    def factory():
        seen = {}

        def article(pmid):
            return f"<PubmedArticle><MedlineCitation><PMID Version='1'>{pmid}</PMID></MedlineCitation></PubmedArticle>"

        def fetch(ids):
            seen[ids] = seen.get(ids, 0) + 1
            if ids == "5":
                raise OSError("connection reset")
            if ids == "6":
                return 400, "bad request"
            if ids == "3,4" and seen[ids] == 1:
                return 503, "busy"
            body = "".join(article(i) for i in ids.split(","))
            return 200, f"<?xml version='1.0'?><PubmedArticleSet>{body}</PubmedArticleSet>"

        return fetch

    batches = spark.createDataFrame(
        [(1, [1, 2]), (2, [3, 4]), (3, [5]), (4, [6])], "batch_id bigint, pmids array<bigint>"
    )
    attempts = FE.fetch_batches(batches, factory, max_attempts=3, backoff=0.0).cache()
    grouped = attempts.groupBy("batch_id").agg(F.collect_list(F.struct("attempt", "status")).alias("a"))
    per_batch = {r.batch_id: sorted((a.attempt, a.status) for a in r.a) for r in grouped.collect()}
    assert per_batch[1] == [(1, 200)]
    assert per_batch[2] == [(1, 503), (2, 200)]
    assert per_batch[3] == [(1, None), (2, None), (3, None)]
    assert per_batch[4] == [(1, 400)]
    responses = FE.delivered_responses(attempts)
    assert sorted(r.batch_id for r in responses.collect()) == [1, 2]
    records = FE.scan_responses(responses).collect()
    assert sorted((r.batch_id, r.seq, r.pmid, r.kind) for r in records) == [
        (1, 0, 1, "article"), (1, 1, 2, "article"), (2, 0, 3, "article"), (2, 1, 4, "article"),
    ]
