"""Archive files of wire documents.

Each archive file is one UTF-8 JSON array of at most ``max_docs`` documents,
under ``<path>/run_id=<run_id>/``. Files are cut inside each task: a row's
position within its task numbers it (``monotonically_increasing_id`` carries
the task and the position), so files are formed without a global ordering
and no group exceeds ``max_docs`` documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_TASK_SHIFT = 33


def archive_documents(docs: DataFrame, path: str, run_id: str, max_docs: int = 1000) -> None:
    """Write ``pmid, doc`` rows as JSON-array files of at most ``max_docs`` documents."""
    if max_docs < 1:
        raise ValueError("max_docs must be at least 1")
    mid = F.monotonically_increasing_id()
    keyed = docs.select(
        "pmid", "doc",
        F.shiftright(mid, _TASK_SHIFT).alias("_task"),
        F.floor((mid % F.lit(1 << _TASK_SHIFT)) / max_docs).alias("_chunk"),
    )
    files = keyed.groupBy("_task", "_chunk").agg(
        F.array_sort(F.collect_list(F.struct("pmid", "doc"))).alias("_docs")
    ).select(
        F.lit(run_id).alias("run_id"),
        F.concat(F.lit("["), F.array_join(F.transform("_docs", lambda d: d["doc"]), ","), F.lit("]")).alias("value"),
    )
    files.write.mode("append").option("maxRecordsPerFile", 1).option("encoding", "UTF-8") \
        .partitionBy("run_id").text(path)


def read_archive(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """Read an archive back: one row per document with its file name, ``pmid`` and text."""
    files = spark.read.text(f"{path.rstrip('/')}/run_id={run_id}").select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file"),
        F.from_json("value", "array<string>").alias("_docs"),
    )
    return files.select("file", F.explode("_docs").alias("doc")).select(
        "file", F.get_json_object("doc", "$.PMID").cast("long").alias("pmid"), "doc"
    )


def numbered_by_run(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` (``run_id, pmid`` and more) with ``n``, a document's 0-based place by ``pmid`` in its run.

    Spark sorts the documents into ranges and writes them to ``path``. Each range
    then only needs to know how many documents of a run lie in the ranges before
    it, so a run of any size is numbered by many tasks.
    """
    ranged = docs.repartitionByRange("run_id", "pmid").sortWithinPartitions("run_id", "pmid")
    ranged = ranged.withColumn("_range", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id())
    ranged.write.mode("errorifexists").parquet(path)
    stored = docs.sparkSession.read.schema(ranged.schema).parquet(path)
    earlier = Window.partitionBy("run_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("run_id", "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    starts = starts.select(F.col("run_id").alias("_run"), F.col("_range").alias("_part"), "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = stored.join(starts, F.col("run_id").eqNullSafe(F.col("_run")) & (F.col("_range") == F.col("_part")))
    return joined.select(*docs.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias("n"))


def archive_runs(docs: DataFrame, path: str, size: int = 1000) -> None:
    """Write ``run_id, pmid, doc`` below ``path`` as JSON-array files of ``size`` documents, in the order of ``pmid``.

    Every run has a folder, in which file 1, 2, ... each have their own. Only a
    run's last file may hold fewer documents. Documents without a run come under
    a null ``run_id``. ``path`` also gets the sorted documents (``sorted``).
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    numbered = numbered_by_run(docs, f"{path}/sorted").withColumn("file_no", (F.floor(F.col("n") / size) + 1).cast("int"))
    files = numbered.groupBy("run_id", "file_no").agg(F.array_sort(F.collect_list(F.struct("n", "doc"))).alias("docs"))
    text = F.concat(F.lit("["), F.array_join(F.transform("docs", lambda d: d["doc"]), ","), F.lit("]"))
    files.select("run_id", "file_no", text.alias("value")).write.mode("errorifexists").partitionBy("run_id", "file_no").text(f"{path}/files")


def archived_ids(spark: SparkSession, path: str) -> DataFrame:
    """``run_id, file_no, pmids`` of every archive file, read from the files."""
    files = spark.read.schema("value string, run_id bigint, file_no int").text(f"{path}/files")
    return files.select("run_id", "file_no", F.from_json("value", "array<struct<PMID: bigint>>")["PMID"].alias("pmids"))


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """``run_id, file_no, n_docs, min_pmid, max_pmid`` of every archive file, read from the files."""
    return archived_ids(spark, path).select(
        "run_id", "file_no", F.size("pmids").cast("bigint").alias("n_docs"), F.array_min("pmids").alias("min_pmid"), F.array_max("pmids").alias("max_pmid"))


def archive_faults(spark: SparkSession, articles: DataFrame, path: str) -> DataFrame:
    """``pmid, expected, archived``: articles that the archive lacks or holds more often than it should."""
    expected = articles.groupBy("pmid").agg(F.count(F.lit(1)).alias("expected"))
    archived = archived_ids(spark, path).select(F.explode("pmids").alias("pmid")).groupBy("pmid").agg(F.count(F.lit(1)).alias("archived"))
    return expected.join(archived, "pmid", "full").fillna(0, ["expected", "archived"]).filter("expected != archived")
