"""Fetching citation XML for batches of IDs from a remote service.

Each batch of IDs becomes one request to the fetch service (comma-joined IDs
in request order). Requests are sent from the executors with
``mapInPandas``, one client per task; ``max_parallel`` bounds how many tasks
send at once so a service's rate limit holds however large the cluster is.
Every attempt gives a row (the shape of a fetch log): a non-200 answer or an
I/O error is retried with exponential back-off up to ``max_attempts`` and
only skips that batch, never the run. The result is meant to be written to
storage before it is parsed, so a retry of a later stage never refetches.

``scan_responses`` cuts the delivered bodies into one row per record with
the same record rules as the stored fetch table.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions import xml as X
from citeflow.session import ship_package

ATTEMPT_SCHEMA = (
    "batch_id bigint, attempt int, status int, n_requested int, requested_ids string, "
    "started_at timestamp, elapsed_ms bigint, error string, body string"
)

# A fetcher takes the comma-joined IDs of a batch and returns (HTTP status,
# body text); it raises OSError for an I/O failure.
Fetcher = Callable[[str], tuple[int, str]]


class HttpFetcher:
    """POST ``id=<ids>`` plus fixed parameters (database, format) to a fetch endpoint."""

    def __init__(self, url: str, params: dict[str, str] | None = None, timeout: float = 300.0):
        self.url = url
        self.params = dict(params or {})
        self.timeout = timeout

    def __call__(self, ids: str) -> tuple[int, str]:
        data = urllib.parse.urlencode({**self.params, "id": ids}).encode("utf-8")
        req = urllib.request.Request(self.url, data=data, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return int(resp.status), resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return int(e.code), ""


def fetch_batches(
    batches: DataFrame,
    fetcher_factory: Callable[[], Fetcher],
    max_attempts: int = 3,
    backoff: float = 0.5,
    max_parallel: int | None = None,
) -> DataFrame:
    """Fetch every batch; one row per attempt (``ATTEMPT_SCHEMA``).

    ``batches`` has ``batch_id`` and ``pmids`` (array of IDs in request
    order). The body is kept only on the attempt that succeeded.
    """
    ship_package(batches.sparkSession)
    rows = batches.select(
        "batch_id", F.array_join(F.transform("pmids", lambda p: p.cast("string")), ",").alias("ids"),
        F.size("pmids").cast("int").alias("n"),
    )
    if max_parallel:
        rows = rows.repartition(max_parallel)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetcher = fetcher_factory()
        for pdf in frames:
            out = []
            for row in pdf.itertuples(index=False):
                for attempt in range(1, max_attempts + 1):
                    started = pd.Timestamp.now(tz="UTC")
                    t0 = time.monotonic()
                    try:
                        status, body = fetcher(row.ids)
                        error, elapsed = None, int((time.monotonic() - t0) * 1000)
                    except OSError as e:
                        status, body, error, elapsed = None, None, f"{type(e).__name__}: {e}", None
                    ok = status == 200
                    out.append((row.batch_id, attempt, status, row.n, row.ids, started, elapsed, error,
                                body if ok else None))
                    if ok or (status is not None and 400 <= status < 500 and status != 429):
                        break
                    if attempt < max_attempts:
                        time.sleep(backoff * (2 ** (attempt - 1)))
            frame = pd.DataFrame(out, columns=["batch_id", "attempt", "status", "n_requested", "requested_ids",
                                               "started_at", "elapsed_ms", "error", "body"])
            frame["status"] = frame["status"].astype("Int32")
            frame["elapsed_ms"] = frame["elapsed_ms"].astype("Int64")
            frame["started_at"] = pd.to_datetime(frame["started_at"], utc=True).dt.tz_localize(None)
            yield frame

    return rows.mapInPandas(run, ATTEMPT_SCHEMA)


def delivered_responses(attempts: DataFrame) -> DataFrame:
    """The body of each batch whose last attempt succeeded: ``batch_id, fetched_at, body``."""
    last = attempts.groupBy("batch_id").agg(F.max_by(F.struct("status", "started_at", "body"), "attempt").alias("l"))
    return last.filter(F.col("l.status") == 200).select(
        "batch_id", F.col("l.started_at").alias("fetched_at"), F.col("l.body").alias("body")
    )


def scan_responses(responses: DataFrame) -> DataFrame:
    """One row per article or book record in each response body, in order.

    Returns ``batch_id, fetched_at, seq, kind, pmid, xml``; ``pmid`` is the
    record's own PMID text as a number (null when unreadable). The result has
    the columns of the stored fetch table, so every normalization job reads it.
    """
    found = responses.select(
        "batch_id", "fetched_at", F.posexplode(X.record_list(F.col("body"))).alias("seq", "xml")
    )
    pmid = F.regexp_extract("xml", r"<PMID(?:\s[^>]*)?>\s*([0-9]{1,18})\s*</PMID>", 1)
    return found.select(
        "batch_id", "fetched_at", F.col("seq").cast("int").alias("seq"), X.record_kind(F.col("xml")).alias("kind"),
        F.when(pmid != "", pmid.cast("long")).alias("pmid"), "xml",
    )
