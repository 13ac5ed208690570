"""Where listed articles got lost: failed deliveries, and the furthest stage each ID reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.operators import normalize as N
from citeflow.operators.fetchlog import batch_ids, batch_outcomes, run_batches

#: Stages in the order an ID passes them; each names what happened to an ID that got no further.
OUTCOMES = ("not_requested", "fetch_failed", "not_returned", "rejected", "undelivered", "delivered")


def last_receipts(receipts: DataFrame) -> DataFrame:
    """One row per payload: its last receipt, how many attempts it took and whether it was ``accepted``."""
    last = receipts.groupBy("idempotency_key").agg(
        F.max_by(F.struct("batch_id", "status", "sent_at"), "attempt").alias("_last"),
        F.count_distinct("attempt").cast("int").alias("attempts"),
    )
    return last.select(
        "idempotency_key", "_last.batch_id", "attempts",
        F.col("_last.status").cast("int").alias("last_status"), F.col("_last.sent_at").alias("last_sent_at"),
        F.coalesce(F.col("_last.status").between(200, 299), F.lit(False)).alias("accepted"),
    )


def redelivery_candidates(receipts: DataFrame) -> DataFrame:
    """Payloads that the service did not accept on their last attempt, to be sent again under the same key."""
    return last_receipts(receipts).filter(~F.col("accepted")).drop("accepted")


def trace_listed_ids(listed: DataFrame, fetch_log: DataFrame, raw: DataFrame, receipts: DataFrame) -> DataFrame:
    """The furthest stage that each ID of a run's search reached in any of the run's batches.

    ``listed`` has ``run_id, as_of, pmid`` (parsed search responses). Only
    records that a listed ID was fetched for are decoded.
    """
    ids = listed.select("run_id", "as_of", "pmid").dropDuplicates(["run_id", "pmid"])
    requested = batch_ids(batch_outcomes(fetch_log)).select("batch_id", "pmid", "delivered").distinct()
    asked = requested.join(run_batches(fetch_log), "batch_id").join(ids, ["run_id", "pmid"]).withColumnRenamed("delivered", "fetched")

    keys = ["run_id", "batch_id", "pmid"]
    returned = asked.filter("fetched").select(*keys, "as_of").join(raw, ["batch_id", "pmid"]).withColumn("row_pmid", F.col("pmid"))
    found = returned.select(*keys).distinct().withColumn("returned", F.lit(True))
    judged = N.normalize_records(returned, F.col("as_of"), keep=("run_id", "batch_id", "row_pmid"))
    complete = judged.filter("is_complete").select("run_id", "batch_id", F.col("row_pmid").alias("pmid")).distinct().withColumn("complete", F.lit(True))
    accepted = last_receipts(receipts).groupBy("batch_id").agg(F.min("accepted").alias("accepted"))

    stages = asked.join(found, keys, "left").join(complete, keys, "left").join(accepted, "batch_id", "left")
    reached = F.lit(len(OUTCOMES) - 1)
    for stage, passed in reversed(list(enumerate(("fetched", "returned", "complete", "accepted"), 1))):
        reached = F.when(F.coalesce(F.col(passed), F.lit(False)), reached).otherwise(stage)
    furthest = stages.groupBy("run_id", "pmid").agg(F.max(reached).alias("_stage"))
    names = F.array(*map(F.lit, OUTCOMES))
    return ids.join(furthest, ["run_id", "pmid"], "left").select(
        "run_id", "pmid", F.get(names, F.coalesce("_stage", F.lit(0))).alias("outcome")
    )


# Reference SQL (DuckDB dialect): payloads whose last receipt is no success.
UNACCEPTED_PAYLOADS_SQL = """
WITH last_receipt AS (
    SELECT DISTINCT idempotency_key, batch_id, status, sent_at
    FROM delivery_receipts r
    WHERE attempt = (SELECT max(attempt) FROM delivery_receipts o WHERE o.idempotency_key = r.idempotency_key)
), tries AS (
    SELECT idempotency_key, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts FROM delivery_receipts GROUP BY 1
)
SELECT idempotency_key, batch_id, attempts, status AS last_status, sent_at AS last_sent_at
FROM last_receipt JOIN tries USING (idempotency_key)
WHERE status IS NULL OR status NOT BETWEEN 200 AND 299
"""
