"""Stages of a run that survive a restart.

A stage's result is written below the run's folder before the next stage reads
it. A run that is started again with the same folder takes over every stage that
was finished and works out the others. An unfinished attempt is left where it is:
the new one gets a folder of its own, and only folders with Spark's commit marker
are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeflow.session import child_names


def finished(spark: SparkSession, run_dir: str, name: str) -> str | None:
    """The folder of a stage's finished result, if there is one."""
    attempts = (f"{run_dir}/{name}/{a}" for a in sorted(child_names(spark, f"{run_dir}/{name}")))
    return next((path for path in attempts if "_SUCCESS" in child_names(spark, path)), None)


def new_attempt(run_dir: str, name: str) -> str:
    return f"{run_dir}/{name}/attempt-{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, run_dir: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of a stage, which is made only if no earlier attempt finished it."""
    path = finished(spark, run_dir, name)
    if path is None:
        path = new_attempt(run_dir, name)
        result = make()
        result.write.mode("errorifexists").parquet(path)
        # An empty result may leave no file to take the schema from.
        return spark.read.schema(StructType(result.schema.fields)).parquet(path)
    return spark.read.parquet(path)
