"""Rebuilding a lost article index from its archive.

The archive holds one folder of JSON-array files for each daily run
(``sinks.archive.archive_runs`` with dates as run IDs). An article archived by
several runs comes back in its latest revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT = """
PMID BIGINT, articleDate STRING, dateCreated STRING, dateRevised STRING, articleTitle STRING, articleAbstract STRING, language STRING,
publication STRUCT<title: STRING, isoAbbreviation: STRING, issnType: STRING, issnNumber: STRING>,
authors ARRAY<STRUCT<initials: STRING, foreName: STRING, lastName: STRING>>,
meshHeadingList ARRAY<STRUCT<UI: STRING, text: STRING, isMajor: BOOLEAN>>
"""


_IN_ARCHIVE = r"([^/]+/[^/]+/[^/]+)$"  # run, number and name of a file


def archive_files(spark: SparkSession, archive: str) -> DataFrame:
    """``run_date, file, value, readable``: every archive file whole. A readable file is one JSON array; an empty one isn't."""
    texts = spark.read.schema("value string, run_id date, file_no int").option("wholetext", True).text(f"{archive}/files")
    return texts.select(
        F.col("run_id").alias("run_date"), F.regexp_extract("_metadata.file_path", _IN_ARCHIVE, 1).alias("file"), "value",
        F.coalesce(F.json_array_length("value").isNotNull(), F.lit(False)).alias("readable"),
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """``file`` of all that hold no whole JSON array. Spark lists empty files but gives no row for them."""
    listed = files.sparkSession.createDataFrame([(path,) for path in files.inputFiles()], "path string")
    return listed.select(F.regexp_extract("path", _IN_ARCHIVE, 1).alias("file")).join(files.filter("readable").select("file"), "file", "left_anti")


def _date(text: Column) -> Column:
    return F.when(text != "", text.try_cast("date"))


def archived_articles(files: DataFrame) -> DataFrame:
    """The newest archived version of each article, with the names and types of normalized articles.

    The latest ``date_revised`` wins (none is earliest), then the latest run.
    Affiliations aren't archived. Documents without an ID give no row.
    """
    documents = files.filter("readable").select("run_date", F.explode(F.from_json("value", f"ARRAY<STRUCT<{DOCUMENT}>>")).alias("doc"))
    version = F.struct(_date(F.col("doc.dateRevised")), F.col("run_date"))
    newest = documents.filter("doc.PMID is not null").groupBy(F.col("doc.PMID").alias("pmid")).agg(F.max_by(F.struct("run_date", "doc"), version).alias("newest"))
    doc, journal = F.col("newest.doc"), F.col("newest.doc.publication")
    return newest.select(
        "pmid", "newest.run_date", doc["articleTitle"].alias("title"), doc["articleAbstract"].alias("abstract"), doc["language"].alias("language"),
        _date(doc["articleDate"]).alias("article_date"), _date(doc["dateCreated"]).alias("date_created"), _date(doc["dateRevised"]).alias("date_revised"),
        F.when(journal.isNotNull(), F.struct(
            journal["title"].alias("title"), journal["isoAbbreviation"].alias("iso_abbreviation"),
            journal["issnType"].alias("issn_type"), journal["issnNumber"].alias("issn_number"),
        )).alias("publication"),
        F.transform(doc["authors"], lambda a: F.struct(a["foreName"].alias("fore_name"), a["lastName"].alias("last_name"), a["initials"].alias("initials"))).alias("authors"),
        F.transform(doc["meshHeadingList"], lambda h: F.struct(h["UI"].alias("ui"), h["text"].alias("text"), h["isMajor"].alias("is_major"))).alias("mesh_headings"),
    )


def restore_index(spark: SparkSession, archive: str, out_dir: str) -> DataFrame:
    """Restore the index from the files below ``archive`` alone, and return it.

    Writes below ``out_dir``: ``articles`` (the index) and ``unreadable`` (files
    that hold no whole JSON array; the others are restored without them).
    """
    files = archive_files(spark, archive)
    unreadable_files(files).write.mode("errorifexists").parquet(f"{out_dir}/unreadable")
    articles = archived_articles(files)
    articles.write.mode("errorifexists").parquet(f"{out_dir}/articles")
    return spark.read.schema(articles.schema).parquet(f"{out_dir}/articles")
