"""Readers for the ingestion tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Readers return
plain DataFrames so Catalyst can push filters and prune columns into the scan;
callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CITATION_XML = "citation_xml"
CATALOG = "catalog"
SEARCH_RESPONSES = "search_responses"
ID_REQUESTS = "id_requests"
FETCH_LOG = "fetch_log"
SEEN_INDEX = "seen_index"
DELIVERY_RECEIPTS = "delivery_receipts"
FETCH_RESPONSES = "fetch_responses"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def citation_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Raw fetched records: ``pmid, batch_id, fetched_at, xml``."""
    return read_table(spark, folder, CITATION_XML).select("pmid", "batch_id", "fetched_at", "xml")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG)


def search_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEARCH_RESPONSES)


def id_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ID_REQUESTS)


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FETCH_LOG)


def seen_index(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEEN_INDEX)


def delivery_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DELIVERY_RECEIPTS)


def fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FETCH_RESPONSES)
