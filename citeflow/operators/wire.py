"""Wire documents and payloads.

A wire document is the JSON object the delivery service receives for one
article. Dates are ISO strings ('' when null), null author and heading lists
are omitted, null ISSN fields and a null publication are omitted, and
``dateCreatedEpoch`` counts days since 1970-01-01 of the created date (or of
``as_of`` when there is none). ``to_json`` drops null fields, which gives the
omissions without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions.dates import as_date


def _iso(c: Column) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))


def wire_document(as_of="2024-03-31") -> Column:
    """JSON text of one normalized article row."""
    as_of_col = as_date(as_of)
    pub = F.col("publication")
    doc = F.struct(
        F.col("pmid").alias("PMID"),
        _iso(F.col("article_date")).alias("articleDate"),
        _iso(F.col("date_created")).alias("dateCreated"),
        _iso(F.col("date_revised")).alias("dateRevised"),
        F.col("title").alias("articleTitle"),
        F.col("abstract").alias("articleAbstract"),
        F.col("language").alias("language"),
        F.when(
            pub.isNotNull(),
            F.struct(
                pub["title"].alias("title"),
                pub["iso_abbreviation"].alias("isoAbbreviation"),
                pub["issn_type"].alias("issnType"),
                pub["issn_number"].alias("issnNumber"),
            ),
        ).alias("publication"),
        F.transform(
            "authors",
            lambda a: F.struct(
                a["initials"].alias("initials"), a["fore_name"].alias("foreName"), a["last_name"].alias("lastName")
            ),
        ).alias("authors"),
        F.transform(
            "mesh_headings",
            lambda h: F.struct(h["ui"].alias("UI"), h["text"].alias("text"), h["is_major"].alias("isMajor")),
        ).alias("meshHeadingList"),
        F.unix_date(F.coalesce(F.col("date_created"), as_of_col)).cast("long").alias("dateCreatedEpoch"),
    )
    return F.to_json(doc)


def serialize_articles(complete: DataFrame, as_of="2024-03-31") -> DataFrame:
    """One wire document per complete article: ``pmid, doc``."""
    return complete.select("pmid", wire_document(as_of).alias("doc"))


def pack_payloads(docs: DataFrame, group: str = "batch_id", order: tuple[str, ...] = ("pmid",)) -> DataFrame:
    """Pack each group's documents, in ``order``, into one JSON array.

    Groups are fetch or delivery batches, whose size the batching bounds, so
    one payload row per group is the intended output. Repeated documents stay.
    """
    item = F.struct(*[F.col(c) for c in order], F.col("doc"))
    packed = docs.groupBy(group).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return packed.select(
        group,
        F.size("_items").cast("int").alias("n_docs"),
        F.concat(F.lit("["), F.array_join(F.transform("_items", lambda i: i["doc"]), ","), F.lit("]")).alias("payload"),
    )


def single_payloads(docs: DataFrame) -> DataFrame:
    """The one-by-one form: each document alone in a one-element JSON array."""
    return docs.select("pmid", F.concat(F.lit("["), F.col("doc"), F.lit("]")).alias("payload"))
