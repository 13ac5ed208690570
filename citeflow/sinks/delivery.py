"""Delivery of JSON-array payloads to a remote service, with receipts.

Payload rows are posted from the executors (``mapInArrow``), one transport
client per task. Every payload carries an idempotency key (a SHA-256 of its
bytes), so a task Spark reruns after an executor loss resends the same key
and the service can ignore the repeat. Each payload is tried at most
``max_attempts`` times with exponential back-off; a failure is recorded in its
receipt and never stops the remaining payloads. Empty arrays are never sent.

Receipts are written once to a table and read back, so that a later action
on the result cannot post again.
"""

from __future__ import annotations

import hashlib
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.session import ship_package

RECEIPT_SCHEMA = "key string, status int, attempts int, error string, sent_at timestamp"
RECEIPT_TYPES = {"key": pa.string(), "status": pa.int32(), "attempts": pa.int32(), "error": pa.string(), "sent_at": pa.timestamp("us", "UTC")}

# A transport takes (payload bytes, idempotency key) and returns an HTTP-like
# status code, raising OSError for an I/O failure.
Transport = Callable[[bytes, str], int]


class HttpTransport:
    """POST payloads as UTF-8 JSON to ``url`` (for example ``.../articles``)."""

    def __init__(self, url: str, timeout: float = 300.0):
        self.url = url
        self.timeout = timeout

    def __call__(self, body: bytes, key: str) -> int:
        req = urllib.request.Request(
            self.url, data=body, method="POST",
            headers={"Content-Type": "application/json; charset=utf-8", "Idempotency-Key": key},
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return int(resp.status)
        except urllib.error.HTTPError as e:
            return int(e.code)


class FolderTransport:
    """Deliver payloads as files ``<folder>/<key>.json`` (a drop folder).

    Writing is idempotent: a repeated key rewrites the same file with the same
    bytes.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, body: bytes, key: str) -> int:
        os.makedirs(self.folder, exist_ok=True)
        tmp = os.path.join(self.folder, f".{key}.{os.getpid()}.tmp")
        with open(tmp, "wb") as f:
            f.write(body)
        os.replace(tmp, os.path.join(self.folder, f"{key}.json"))
        return 200


class AcceptAll:
    """Accepts every payload without sending it: a dry run, whose receipts and payload table show what would be sent."""

    def __call__(self, body: bytes, key: str) -> int:
        return 202


def payload_key(payload: str) -> str:
    return hashlib.sha256(payload.encode("utf-8")).hexdigest()


def _post_with_retries(transport: Transport, body: bytes, key: str, max_attempts: int, backoff: float):
    status, error, attempt = None, None, 0
    for attempt in range(1, max_attempts + 1):
        try:
            status = transport(body, key)
            error = None
        except OSError as e:
            status, error = None, f"{type(e).__name__}: {e}"
        if status is not None and 200 <= status < 300:
            break
        if status is not None and 400 <= status < 500 and status != 429:
            break
        if attempt < max_attempts:
            time.sleep(backoff * (2 ** (attempt - 1)))
    return status, attempt, error


def deliver(
    payloads: DataFrame,
    transport_factory: Callable[[], Transport],
    receipts_path: str,
    id_cols: tuple[str, ...] = ("batch_id",),
    max_attempts: int = 3,
    backoff: float = 0.5,
    max_parallel: int | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Post every non-empty payload and write one receipt per payload.

    ``transport_factory`` builds a client on the executor. ``max_parallel``
    bounds the number of concurrent tasks to respect a service's rate limit.
    Returns the receipts read back from ``receipts_path``.
    """
    spark = payloads.sparkSession
    ship_package(spark)
    sendable = payloads.filter(F.col("n_docs") > 0) if "n_docs" in payloads.columns else payloads
    sendable = sendable.filter(F.col("payload") != "[]")
    if max_parallel:
        sendable = sendable.repartition(max_parallel)
    id_schema = ", ".join(f"{c} {dict(payloads.dtypes)[c]}" for c in id_cols)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = transport_factory()
        for batch in batches:
            sent = []
            for cell in batch.column(len(id_cols)):  # one payload at a time becomes a Python object
                payload = cell.as_py()
                key = payload_key(payload)
                status, attempts, error = _post_with_retries(transport, payload.encode("utf-8"), key, max_attempts, backoff)
                sent.append((key, status, attempts, error, datetime.now(UTC)))
            columns = zip(*sent, strict=True) if sent else [()] * len(RECEIPT_TYPES)
            receipts = [pa.array(values, kind) for values, kind in zip(columns, RECEIPT_TYPES.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(id_cols)], *receipts], names=[*id_cols, *RECEIPT_TYPES])

    receipts = sendable.select(*id_cols, "payload").mapInArrow(post, f"{id_schema}, {RECEIPT_SCHEMA}")
    receipts.write.mode(mode).parquet(receipts_path)
    return spark.read.schema(receipts.schema).parquet(receipts_path)
