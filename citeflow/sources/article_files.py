"""Reading folders of article-set XML files, plain or compressed.

Files are split at the closing tags of their articles, so a large plain file is
read by many tasks and no task holds a whole file. (A compressed file can only
be read from its beginning, by one task.) What stands between two closing tags
is cut once more at every opening tag: an article that lost its closing tag
ends where the next one begins and takes nothing with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_CLOSING = "</PubmedArticle>"
_ARTICLES = r"(?s)<PubmedArticle(?:\s[^>]*)?>.*?(?=<PubmedArticle[\s>]|\z)"


def read_article_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file, block, place, part, xml``: one row per article element.

    ``file`` is the name without folders. Within a file, articles are in the
    order of ``block`` (where the task's share of the file begins), ``place``
    and ``part``. Books, declarations and wrappers give no row.
    """
    pieces = spark.read.option("lineSep", _CLOSING).text(folder).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value",
    )
    found = pieces.select("file", "block", "place", F.posexplode(F.regexp_extract_all("value", F.lit(_ARTICLES), F.lit(0))).alias("part", "xml"))
    return found.withColumn("xml", F.concat("xml", F.lit(_CLOSING)))


def numbered_in_file(articles: DataFrame) -> DataFrame:
    """Replace ``block, place, part`` by ``seq``, an article's 0-based position in its file.

    Blocks are numbered on their own, each from the number of articles in the
    blocks before it, so a large file doesn't pass through one task.
    """
    sizes = articles.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("file", "block").orderBy("place", "part")
    numbered = articles.withColumn("row", F.row_number().over(within)).join(starts, ["file", "block"])
    return numbered.withColumn("seq", (F.col("start") + F.col("row") - 1).cast("int")).drop("block", "place", "part", "row", "start")


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    """``file``: the name of every file in a folder. No file is opened."""
    return spark.read.format("binaryFile").load(folder).select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file"))
