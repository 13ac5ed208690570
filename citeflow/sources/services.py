"""The search and fetch services behind a daily run, live or answered by recorded traffic.

A service is a function from a table of requests to a table of answers, so a
run doesn't know whether its answers come over the network or from storage:

* a search service takes ``run_id, as_of`` and gives ``run_id, as_of, body``,
  the JSON text that lists the IDs of the run;
* a fetch service takes ``run_id, batch_no, requested_ids`` (IDs joined by
  commas) and gives one row per attempt: ``run_id, batch_no, attempt, status,
  received_at, body``.

Recorded answers are found by joins. Live requests are sent from the executors.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.session import ship_package
from citeflow.sources.fetch import Fetcher, fetch_batches

Service = Callable[[DataFrame], DataFrame]

#: What a daily search asks for: the IDs with a publication date in the last ``reldate`` days.
SEARCH_PARAMETERS = {"db": "pubmed", "datetype": "pdat", "reldate": "2", "retmax": "50000", "retmode": "json", "usehistory": "y"}


class HttpSearcher:
    """GET a search endpoint with fixed parameters. Gives the body, or null after an answer other than 200 or an I/O error."""

    def __init__(self, url: str, parameters: dict[str, str] | None = None, timeout: float = 300.0):
        self.url = f"{url}?{urllib.parse.urlencode(SEARCH_PARAMETERS | (parameters or {}))}"
        self.timeout = timeout

    def __call__(self) -> str | None:
        try:
            with urllib.request.urlopen(self.url, timeout=self.timeout) as answer:
                return answer.read().decode("utf-8") if answer.status == 200 else None
        except (urllib.error.URLError, OSError):
            return None


def live_search(searcher_factory: Callable[[], Callable[[], str | None]]) -> Service:
    """A search service that asks once for every run."""

    def search(runs: DataFrame) -> DataFrame:
        ship_package(runs.sparkSession)

        def ask(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            searcher = searcher_factory()
            for part in parts:
                yield part.assign(body=[searcher() for _ in range(len(part))])

        return runs.select("run_id", "as_of").mapInPandas(ask, "run_id bigint, as_of date, body string")

    return search


def live_fetch(fetcher_factory: Callable[[], Fetcher], max_attempts: int = 3, backoff: float = 0.5, max_parallel: int | None = None) -> Service:
    """A fetch service that sends every batch, tries failed ones again, and goes on with the others."""

    def fetch(batches: DataFrame) -> DataFrame:
        named = batches.select(F.struct("run_id", "batch_no").alias("batch_id"), F.split("requested_ids", ",").alias("pmids"))
        numbered = named.withColumn("batch_id", F.shiftleft(F.col("batch_id.run_id"), 24) + F.col("batch_id.batch_no"))
        sent = fetch_batches(numbered, fetcher_factory, max_attempts, backoff, max_parallel)
        return sent.select(
            F.shiftright("batch_id", 24).alias("run_id"), (F.col("batch_id") % (1 << 24)).cast("int").alias("batch_no"),
            "attempt", "status", F.col("started_at").alias("received_at"), "body",
        )

    return fetch


def recorded_search(responses: DataFrame) -> Service:
    """A search service that answers every run with its stored response (``run_id, body``). Runs without one get no row."""
    return lambda runs: runs.select("run_id", "as_of").join(responses.select("run_id", "body"), "run_id")


def recorded_fetch(responses: DataFrame) -> Service:
    """A fetch service that answers a batch as the service once did when it was asked for the same IDs in the same run.

    The attempts come in their order, up to the first with status 200 and a body.
    """
    known = responses.select("run_id", "requested_ids", "attempt", "batch_id", "status", "received_at", "body")

    def fetch(batches: DataFrame) -> DataFrame:
        tried = batches.join(known, ["run_id", "requested_ids"])
        good = (F.col("status") == 200) & (F.col("body") != "")
        before = Window.partitionBy("run_id", "batch_no").orderBy("attempt", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
        answered = tried.withColumn("answered", F.coalesce(F.max(F.coalesce(good, F.lit(False))).over(before), F.lit(False)))
        return answered.filter(~F.col("answered")).select("run_id", "batch_no", "attempt", "status", "received_at", "body")

    return fetch
