"""Discovery of the IDs a run should ingest: catalog windows and search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.dates import as_date
from citeflow.operators.common import scalar

_SEARCH_SCHEMA = (
    "esearchresult STRUCT<count: STRING, idlist: ARRAY<STRING>>, _corrupt_record STRING"
)
DIGITS = r"^[0-9]+$"


def discover_recent_ids(catalog: DataFrame, as_of="2024-02-15", days: int = 2) -> DataFrame:
    """Catalog IDs published in the ``days`` days ending on ``as_of``.

    Two days means ``as_of`` and the day before. Null dates never match. The
    filter is a plain range on ``pub_date``, so it reaches the Parquet scan.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    end = as_date(as_of)
    start = F.date_sub(end, days - 1)
    return catalog.filter(F.col("pub_date").between(start, end)).select("pmid", "pub_date")


def cap_ids(discovered: DataFrame, max_ids: int = 50000) -> DataFrame:
    """Keep at most ``max_ids`` IDs, the most recently published first.

    ``cut`` is how many discovered IDs were left out. The limit is the
    feature here: Spark keeps the top rows per task and merges them.
    """
    total = scalar(discovered.agg(F.count(F.lit(1))))
    kept = discovered.orderBy(F.col("pub_date").desc(), F.col("pmid").desc()).limit(max_ids)
    return kept.select(
        "pmid", "pub_date", F.greatest(total - F.lit(max_ids), F.lit(0)).cast("long").alias("cut")
    )


def _decoded(responses: DataFrame) -> DataFrame:
    return responses.withColumn(
        "_j", F.from_json("body", _SEARCH_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    )


def _body_problem():
    j = F.col("_j")
    return (
        F.when(j.isNull() | j["_corrupt_record"].isNotNull(), F.lit("invalid_json"))
        .when(j["esearchresult"].isNull(), F.lit("no_esearchresult"))
        .when(j["esearchresult"]["idlist"].isNull(), F.lit("no_idlist"))
    )


def parse_search_responses(responses: DataFrame) -> DataFrame:
    """One row per ID listed in each valid search response, in list order.

    Entries that are not decimal digit strings are skipped but keep their
    position. ``declared_count`` is the count the service reported.
    """
    d = _decoded(responses).filter(_body_problem().isNull())
    rows = d.select(
        "run_id",
        "as_of",
        F.col("_j.esearchresult.count").try_cast("long").alias("declared_count"),
        F.posexplode(F.col("_j.esearchresult.idlist")).alias("pos", "entry"),
    )
    entry = F.col("entry")
    return rows.filter(entry.rlike(DIGITS) & entry.try_cast("long").isNotNull()).select(
        "run_id", "as_of", F.col("pos").cast("int").alias("pos"),
        entry.try_cast("long").alias("pmid"), "declared_count",
    )


def invalid_search_responses(responses: DataFrame) -> DataFrame:
    """Search responses that give no IDs, with the reason (for quarantine)."""
    d = _decoded(responses).withColumn("reason", _body_problem())
    return d.filter(F.col("reason").isNotNull()).select("run_id", "as_of", "reason", "body")


def search_list_counts(responses: DataFrame) -> DataFrame:
    """Per valid response: declared count, entries listed and distinct valid IDs."""
    d = _decoded(responses).filter(_body_problem().isNull())
    ids = F.col("_j.esearchresult.idlist")
    valid = F.filter(ids, lambda e: e.rlike(DIGITS) & e.try_cast("long").isNotNull())
    return d.select(
        "run_id",
        "as_of",
        F.col("_j.esearchresult.count").try_cast("long").alias("declared_count"),
        F.size(ids).cast("long").alias("listed"),
        F.size(F.array_distinct(F.transform(valid, lambda e: e.cast("long")))).cast("long").alias("distinct_ids"),
    )


def first_listed(parsed: DataFrame) -> DataFrame:
    """Keep the first occurrence of each ID in each run's list."""
    w = Window.partitionBy("run_id", "pmid").orderBy("pos")
    return parsed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the jobs compute with their default parameters. Tests
# compare the Spark jobs with it.

PARSED_SEARCH_IDS_SQL = r"""
WITH ok AS (
    SELECT run_id, as_of,
           TRY_CAST(json_extract_string(body, '$.esearchresult.count') AS BIGINT) AS declared_count,
           json_extract_string(body, '$.esearchresult.idlist[*]') AS ids
    FROM search_responses
    WHERE json_valid(body) AND json_type(body, '$.esearchresult.idlist') = 'ARRAY'
), entries AS (
    SELECT run_id, as_of, declared_count, UNNEST(range(len(ids))) AS pos, UNNEST(ids) AS entry FROM ok
)
SELECT run_id, as_of, CAST(pos AS INTEGER) AS pos, TRY_CAST(entry AS BIGINT) AS pmid, declared_count
FROM entries
WHERE regexp_full_match(entry, '[0-9]+') AND TRY_CAST(entry AS BIGINT) IS NOT NULL
"""

RECENT_CATALOG_IDS_SQL = """
SELECT pmid, pub_date
FROM catalog
WHERE pub_date BETWEEN DATE '2024-02-14' AND DATE '2024-02-15'
"""

CAPPED_RECENT_IDS_SQL = f"""
WITH discovered AS ({RECENT_CATALOG_IDS_SQL})
SELECT pmid, pub_date, GREATEST((SELECT count(*) FROM discovered) - 50000, 0) AS cut
FROM discovered
ORDER BY pub_date DESC, pmid DESC
LIMIT 50000
"""
