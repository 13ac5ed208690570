"""Tracing of listed IDs and affiliation coverage, on small rows made up for the tests."""

from __future__ import annotations

from records import edit, raw_frame

from citeflow.operators import tracing


def _record(pmid, *changes):
    return edit(">101<", f">{pmid}<", *changes)


def test_each_listed_id_has_its_furthest_outcome(spark):
    bare = ("<AbstractText Label=\"AIM\">We study <i>ABC1</i> loss.</AbstractText>", "", "<AbstractText Label=\"RESULT\">Growth fell (p&lt;0.05).</AbstractText>", "")
    listed = spark.createDataFrame([(1, p) for p in (1, 2, 3, 4, 5, 6, 7, 7)] + [(2, 6)], "run_id bigint, pmid bigint").selectExpr("run_id", "date'2024-01-05' as_of", "pmid")
    # Batch 10 fails. Batch 11 succeeds on a retry that names no run, and its payload is accepted. One of batch 12's two payloads is not.
    log = spark.createDataFrame(
        [(10, 1, 1, 500, "2,6"), (11, 1, 1, 503, "3,4,6"), (11, 2, None, 200, "3,4,6"), (12, 1, 1, 200, "5,7"), (13, 1, 1, 200, "7")],
        "batch_id bigint, attempt int, run_id bigint, status int, requested_ids string",
    ).selectExpr("*", "1l request_id", "1 n_requested", "1l elapsed_ms", "timestamp'2024-01-05' started_at")
    raw = raw_frame(spark, [_record(4, *bare), _record(6), _record(6), _record(5), _record(7), _record(7)], [4, 6, 6, 5, 7, 7], [11, 11, 11, 12, 12, 13])
    receipts = spark.createDataFrame(
        [("a", 11, 1, 500), ("a", 11, 2, 202), ("b", 12, 1, 200), ("c", 12, 1, None), ("c", 12, 1, None)],
        "idempotency_key string, batch_id bigint, attempt int, status int",
    ).selectExpr("*", "timestamp'2024-01-06' sent_at")
    got = sorted(tuple(r) for r in tracing.trace_listed_ids(listed, log, raw, receipts).collect())
    assert got == [
        (1, 1, "not_requested"), (1, 2, "fetch_failed"), (1, 3, "not_returned"), (1, 4, "rejected"),
        (1, 5, "undelivered"), (1, 6, "delivered"), (1, 7, "undelivered"), (2, 6, "not_requested"),
    ]
    assert [(r["idempotency_key"], r["attempts"], r["last_status"]) for r in tracing.redelivery_candidates(receipts).collect()] == [("c", 1, None)]
