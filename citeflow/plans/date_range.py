"""Backfilling a long span of publication dates through a search that lists a limited number of IDs.

The span is halved until every window finds no more IDs than one search lists.
A single day that still finds more is listed in pages. Planning takes counts only
and happens on the driver, as the number of windows is about the number of IDs
divided by the limit. Listing and all that follows are Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.operators import normalize as N
from citeflow.plans.ingest import REJECT_KEEP, fetched_for
from citeflow.sinks.index import append_to_index

Days = tuple[dt.date, dt.date]
WINDOWS = "window_from date, window_to date, found bigint"


class DateSearch(Protocol):
    """A search by publication date that lists at most ``max_ids`` IDs at a time."""

    max_ids: int

    def found(self, windows: list[Days]) -> list[int]:
        """How many IDs each window finds, both ends included."""

    def listed(self, windows: DataFrame) -> DataFrame:
        """``window_from, window_to, page, pmid, pub_date`` of all pages of some windows (``WINDOWS``)."""


class CatalogSearch:
    """Searches a stored catalog (``pmid, pub_date``). Entries without a date are in no window."""

    def __init__(self, catalog: DataFrame, max_ids: int, work_dir: str):
        self.catalog, self.max_ids = catalog.filter("pub_date is not null").select("pmid", "pub_date"), max_ids
        self.catalog.groupBy("pub_date").agg(F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(work_dir)
        self.days = catalog.sparkSession.read.parquet(work_dir)

    def found(self, windows: list[Days]) -> list[int]:
        asked = self.days.sparkSession.createDataFrame([(k, *w) for k, w in enumerate(windows)], "k int, window_from date, window_to date")
        within = asked.join(self.days, F.col("pub_date").between(F.col("window_from"), F.col("window_to")))
        counts = dict(within.groupBy("k").agg(F.sum("n")).collect())
        return [counts.get(k, 0) for k in range(len(windows))]

    def listed(self, windows: DataFrame) -> DataFrame:
        by_day = windows.withColumn("pub_date", F.explode(F.sequence("window_from", "window_to")))
        hits = self.catalog.join(by_day, "pub_date")
        place = F.row_number().over(Window.partitionBy("window_from").orderBy("pmid")) - 1
        return hits.withColumn("page", F.floor(place / self.max_ids).cast("int")).select("window_from", "window_to", "page", "pmid", "pub_date")


def divide(search: DateSearch, from_date: dt.date, to_date: dt.date) -> tuple[list[tuple], list[tuple]]:
    """Windows that can be listed in full, and those that had to be divided, each with the number of IDs it finds."""
    open_windows, whole, divided = [(from_date, to_date)] if from_date <= to_date else [], [], []
    while open_windows:
        halves = []
        for (start, end), n in zip(open_windows, search.found(open_windows), strict=True):
            if n <= search.max_ids or start == end:
                whole.append((start, end, n))
            else:
                divided.append((start, end, n))
                middle = start + (end - start) // 2
                halves += [(start, middle), (middle + dt.timedelta(days=1), end)]
        open_windows = halves
    return sorted(whole), sorted(divided)


def backfill_date_range(spark: SparkSession, search: DateSearch, raw: DataFrame, out_dir: str,
                        from_date="1900-01-01", to_date="2024-03-31") -> DataFrame:
    """Ingest all articles published from ``from_date`` to ``to_date``: one row per article, with the window that listed it.

    Writes below ``out_dir``: ``listed`` (every ID found), ``searches`` (each
    window or page with IDs found and listed; divided windows listed none),
    ``not_stored`` (IDs without a stored record), ``records``, ``quarantine``
    and ``articles`` (an index table).
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    whole, divided = divide(search, dt.date.fromisoformat(str(from_date)), dt.date.fromisoformat(str(to_date)))
    windows = spark.createDataFrame(whole, WINDOWS)
    listed = stored(search.listed(windows.filter("found > 0")), "listed")
    pages = listed.groupBy("window_from", "page").agg(F.count(F.lit(1)).alias("listed"))
    searches = windows.join(pages, "window_from", "left").select(*windows.columns, F.coalesce("page", F.lit(0)).alias("page"), F.coalesce("listed", F.lit(0)).alias("listed"))
    stored(searches.unionByName(spark.createDataFrame(divided, WINDOWS).withColumns({"page": F.lit(0), "listed": F.lit(0).cast("bigint")})), "searches")

    found = listed.dropDuplicates(["pmid"])
    stored(found.select("pmid", "pub_date").join(raw.select("pmid"), "pmid", "left_anti"), "not_stored")
    current = N.current_records(fetched_for(raw, found)).withColumn("listed_id", F.col("pmid"))
    records = stored(N.normalize_records(current, to_date, keep=("listed_id", *REJECT_KEEP)), "records")
    stored(records.filter(~F.col("is_complete")).select("pmid", "reject_reason", *REJECT_KEEP), "quarantine")
    complete = N.filter_complete(records)
    append_to_index(complete, f"{out_dir}/articles")
    return complete.drop("pmid").join(found.withColumnRenamed("pmid", "listed_id"), "listed_id").select(
        F.col("listed_id").alias("pmid"), "pub_date", "window_from", "window_to", "title", "abstract", "article_date")
