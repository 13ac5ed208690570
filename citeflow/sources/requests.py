"""Caller-supplied ID lists (backfill requests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.text import strip_ws

VALID_ID = r"^[0-9]{1,18}$"


def clean_id_requests(requests: DataFrame) -> DataFrame:
    """Validate each typed ID: a clean number or a reason it was rejected.

    Text is trimmed; 1 to 18 ASCII digits with a value above 0 are valid and
    leading zeros are dropped. Anything else is ``null``, ``empty`` or
    ``not_numeric``. ``repeat`` marks a valid ID already listed at a smaller
    position of the same request.
    """
    text = strip_ws(F.col("pmid_text"))
    number = F.when(text.rlike(VALID_ID), text.try_cast("long"))
    valid = F.coalesce(number > 0, F.lit(False))
    reason = (
        F.when(F.col("pmid_text").isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(~valid, F.lit("not_numeric"))
    )
    rows = requests.select(
        "request_id", "pos", F.when(valid, number).alias("pmid"), valid.alias("valid"), reason.alias("reason")
    )
    first = F.min("pos").over(Window.partitionBy("request_id", "pmid"))
    return rows.withColumn("repeat", F.col("valid") & (first < F.col("pos")))


def requested_ids(requests: DataFrame) -> DataFrame:
    """Valid requested IDs with their position: ``request_id, pos, pmid``."""
    return clean_id_requests(requests).filter("valid").select("request_id", "pos", "pmid")


# Reference SQL (DuckDB dialect): every typed ID with its cleaned value or
# the reason it was rejected. White space means Unicode white space.
CLEANED_ID_REQUESTS_SQL = r"""
WITH trimmed AS (
    SELECT request_id, pos, pmid_text,
           regexp_replace(pmid_text, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS txt
    FROM id_requests
), parsed AS (
    SELECT request_id, pos, pmid_text, txt,
           CASE WHEN regexp_full_match(txt, '[0-9]{1,18}') AND TRY_CAST(txt AS BIGINT) > 0
                THEN TRY_CAST(txt AS BIGINT) END AS pmid
    FROM trimmed
)
SELECT request_id, pos, pmid, pmid IS NOT NULL AS valid,
       CASE WHEN pmid_text IS NULL THEN 'null'
            WHEN txt = '' THEN 'empty'
            WHEN pmid IS NULL THEN 'not_numeric' END AS reason,
       COALESCE(pmid IS NOT NULL AND pos > MIN(pos) OVER (PARTITION BY request_id, pmid), false) AS "repeat"
FROM parsed
"""
