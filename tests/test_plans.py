"""Plan shape of the daily ingest over the Parquet tables.

The publication window must reach the catalog scan as pushed filters, both
scans must read only the columns the plan uses, ID selection must happen
before any XML is decoded, and no Python step may run.
"""

from __future__ import annotations

import os

from citeflow.plans import ingest as P
from citeflow.sources import tables as T


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_daily_ingest_pushes_window_and_prunes_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    df = P.daily_ingest(T.catalog(spark, folder), T.citation_xml(spark, folder), "2024-02-15")
    plan = _formatted(df)
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "ReadSchema" in block]
    assert len(scans) == 2
    catalog_scan = next(s for s in scans if "pub_date" in s)
    assert "GreaterThanOrEqual(pub_date,2024-02-14)" in catalog_scan
    assert "LessThanOrEqual(pub_date,2024-02-15)" in catalog_scan
    assert "ReadSchema: struct<pmid:bigint,pub_date:date>" in catalog_scan
    raw_scan = next(s for s in scans if "xml" in s)
    assert "ReadSchema: struct<pmid:bigint,batch_id:bigint,fetched_at:timestamp,xml:string>" in raw_scan

    executed = df._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in executed
    assert executed.count("from_xml(") == 1
    assert "EvalPython" not in executed and "PythonUDF" not in executed
