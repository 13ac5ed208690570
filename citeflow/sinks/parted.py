"""A keyed table of which an update rewrites only the parts it touches.

Rows are dealt into parts by a hash of ``pmid``. The table is a series of
versions ``<root>/v=<n>/part=<p>``; a version holds just the parts that it
changed, and the newest version of each part counts. A version counts once Spark
has committed it, so readers never see half an update, and an update that fails
leaves the table as it was. Nothing is deleted. ``parts`` must stay the same for
a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.session import child_names

PARTS = 64


def _newest(spark: SparkSession, root: str) -> tuple[dict[str, str], int]:
    """The folder of each part's newest version, and the number of the next version."""
    versions = sorted(int(name[2:]) for name in child_names(spark, root) if name.startswith("v="))
    newest: dict[str, str] = {}
    for v in versions:
        names = child_names(spark, f"{root}/v={v}")
        if "_SUCCESS" in names:
            newest |= {name: f"{root}/v={v}/{name}" for name in names if name.startswith("part=")}
    return newest, versions[-1] + 1 if versions else 0


def read_parted(spark: SparkSession, root: str, schema, only: list[int] | None = None) -> DataFrame:
    """The current rows, of all parts or only of some."""
    newest, _ = _newest(spark, root)
    folders = [path for name, path in newest.items() if only is None or int(name[len("part="):]) in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_rows(spark: SparkSession, rows: DataFrame, root: str, parts: int = PARTS) -> list[int]:
    """Put ``rows`` in place of those with the same ``pmid``, and return the parts that were rewritten.

    ``rows`` must come from stored data: they are read twice.
    """
    part = F.pmod(F.xxhash64("pmid"), F.lit(parts)).cast("int")
    touched = sorted(r[0] for r in rows.select(part).distinct().collect())  # at most ``parts`` numbers
    if touched:
        _, version = _newest(spark, root)
        kept = read_parted(spark, root, rows.schema, touched).join(rows.select("pmid"), "pmid", "left_anti")
        new = kept.select(*rows.columns).unionByName(rows).withColumn("part", part)
        new.repartition("part").write.mode("errorifexists").partitionBy("part").parquet(f"{root}/v={version}")
    return touched
