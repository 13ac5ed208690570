"""Normalization of raw citation records into article rows.

The raw table holds every fetched copy of a record. ``current_records`` keeps
each article's newest copy; ``normalize_records`` decodes records (one
``from_xml`` per row, behind a generator so that filters on parsed fields
cannot duplicate the parse) and derives the article columns:

==============  ==========================================================
pmid            PMID text as a number; the row's ID for unreadable records
title           text pieces of ArticleTitle outside inline elements,
                trimmed, joined with one space ('' when empty)
language        first Language element
abstract        AbstractText sections in order, pieces concatenated with no
                separator, empty sections skipped, labels dropped
article_date    first ArticleDate, else the journal issue date, else (no
                journal) DateRevised; null becomes ``as_of``
date_created    DateCreated, else the article date before that fallback
date_revised    DateRevised
authors         author names and affiliations in source order
mesh_headings   subject descriptors (UI, text, major-topic flag)
publication     journal title, abbreviation ('N/A' default) and ISSN
reject_reason   first of malformed_xml, bad_id, missing_field, bad_date,
                missing_abstract; null for a complete record
==============  ==========================================================

Book records are not articles and give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions import xml as X
from citeflow.functions.dates import as_date, date_parts, resolve_parts
from citeflow.functions.text import remove_inline_tags, strip_ws

MALFORMED = "malformed_xml"
BAD_ID = "bad_id"
MISSING_FIELD = "missing_field"
BAD_DATE = "bad_date"
MISSING_ABSTRACT = "missing_abstract"
REJECT_REASONS = (MALFORMED, BAD_ID, MISSING_FIELD, BAD_DATE, MISSING_ABSTRACT)

ARTICLE_COLUMNS = (
    "pmid", "title", "language", "abstract", "article_date", "date_created", "date_revised",
    "authors", "mesh_headings", "publication", "is_complete", "reject_reason",
)

_P = "_parsed"


def newest_first() -> list[Column]:
    """Order of copies of one article: latest fetch first, ties by larger batch."""
    return [F.col("fetched_at").desc(), F.col("batch_id").desc()]


def current_records(raw: DataFrame, key: str | list[str] = "pmid") -> DataFrame:
    """Each article's current copy: the row with the latest ``fetched_at``,
    ties broken by the larger ``batch_id``.

    ``row_number() == 1`` lets Spark put a partial group limit before the
    shuffle, so each task sends at most one row per key, which also tames a
    key with very many copies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*newest_first())
    return raw.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def parse_records(records: DataFrame, inline: str = "drop", xml_col: str = "xml") -> DataFrame:
    """Add the decoded record ``_parsed`` and the cell's kind ``_kind``.

    Book records are dropped. A cell with no complete article element, or one
    the parser rejects, is kept with ``_malformed`` true.
    """
    xml = F.col(xml_col)
    kinded = (
        records.withColumn("_kind", X.cell_kind(xml))
        .filter(F.col("_kind") != X.BOOK)
        .withColumn("_record", X.first_article(xml))
    )
    parsed = kinded.select("*", F.explode(F.array(X.parse_article(F.col("_record"), inline))).alias(_P))
    return parsed.withColumn(
        "_malformed",
        (F.col("_kind") != X.ARTICLE) | F.col("_record").isNull() | F.col(f"{_P}._corrupt_record").isNotNull(),
    ).drop("_record")


_EMPTY_STRINGS = "array<string>"
_AUTHORS_TYPE = "array<struct<fore_name:string,last_name:string,initials:string,affiliations:array<string>>>"
_HEADINGS_TYPE = "array<struct<ui:string,text:string,is_major:boolean>>"


def _extracted() -> list[Column]:
    """Values read once from each parsed record (``_parsed``).

    They are produced behind a generator (``inline``) so that later filters
    and the reject logic refer to them without evaluating them again.
    """
    mc = F.col(f"{_P}.MedlineCitation")
    art = mc["Article"]

    title_el = art["ArticleTitle"]
    title = F.when(
        title_el.isNotNull(),
        F.coalesce(
            F.array_join(F.filter(F.transform(title_el["_VALUE"], strip_ws), lambda s: s != ""), " "),
            F.lit(""),
        ),
    )
    sections = F.transform(
        art["Abstract"]["AbstractText"],
        lambda s: F.coalesce(F.array_join(F.transform(s["_VALUE"], strip_ws), ""), F.lit("")),
    )
    journal = art["Journal"]
    issn = journal["ISSN"]
    author_list = art["AuthorList"]
    authors = F.when(
        author_list.isNotNull(),
        F.coalesce(
            F.transform(
                author_list["Author"],
                lambda a: F.struct(
                    F.coalesce(a["ForeName"], F.lit("")).alias("fore_name"),
                    F.coalesce(a["LastName"], F.lit("")).alias("last_name"),
                    F.coalesce(a["Initials"], F.lit("")).alias("initials"),
                    F.coalesce(
                        F.filter(
                            F.transform(a["AffiliationInfo"], lambda i: strip_ws(remove_inline_tags(i["Affiliation"]))),
                            lambda x: x.isNotNull(),
                        ),
                        F.array().cast(_EMPTY_STRINGS),
                    ).alias("affiliations"),
                ),
            ),
            F.array().cast(_AUTHORS_TYPE),
        ),
    )
    heading_list = mc["MeshHeadingList"]
    headings = F.when(
        heading_list.isNotNull(),
        F.coalesce(
            F.transform(
                F.filter(heading_list["MeshHeading"], lambda h: h["DescriptorName"].isNotNull()),
                lambda h: F.struct(
                    F.coalesce(h["DescriptorName"]["_UI"], F.lit("")).alias("ui"),
                    F.coalesce(h["DescriptorName"]["_VALUE"], F.lit("")).alias("text"),
                    F.coalesce(h["DescriptorName"]["_MajorTopicYN"] != "N", F.lit(False)).alias("is_major"),
                ),
            ),
            F.array().cast(_HEADINGS_TYPE),
        ),
    )
    article_date_el = F.get(art["ArticleDate"], 0)
    date_source = (
        F.when(article_date_el.isNotNull(), date_parts(article_date_el))
        .when(journal.isNotNull(), F.when(journal["JournalIssue"]["PubDate"].isNotNull(),
                                          date_parts(journal["JournalIssue"]["PubDate"])))
        .otherwise(F.when(mc["DateRevised"].isNotNull(), date_parts(mc["DateRevised"])))
    )
    return [
        strip_ws(mc["PMID"]["_VALUE"]).alias("x_pmid_text"),
        title.alias("x_title"),
        F.get(art["Language"], 0).alias("x_language"),
        F.filter(sections, lambda s: s != "").alias("x_sections"),
        journal.isNotNull().alias("x_has_journal"),
        journal["Title"].alias("x_journal_title"),
        journal["ISOAbbreviation"].alias("x_iso"),
        issn.isNotNull().alias("x_has_issn"),
        issn["_IssnType"].alias("x_issn_type"),
        issn["_VALUE"].alias("x_issn"),
        authors.alias("x_authors"),
        author_list.isNotNull().alias("x_has_author_list"),
        F.coalesce(F.size(author_list["Author"]) > 0, F.lit(False)).alias("x_has_authors"),
        headings.alias("x_headings"),
        F.coalesce(
            F.forall(heading_list["MeshHeading"], lambda h: h["DescriptorName"].isNotNull()), F.lit(True)
        ).alias("x_headings_ok"),
        date_source.alias("x_date_source"),
        F.when(mc["DateCreated"].isNotNull(), date_parts(mc["DateCreated"])).alias("x_date_created"),
        F.when(mc["DateRevised"].isNotNull(), date_parts(mc["DateRevised"])).alias("x_date_revised"),
    ]


def _parts(as_of: Column, section_sep: str, row_pmid: Column) -> dict[str, Column]:
    """Article columns derived from the extracted values (cheap column references)."""
    c = F.col
    malformed = c("_malformed")

    pmid_text = c("x_pmid_text")
    id_ok = F.coalesce(pmid_text.rlike(r"^[0-9]{1,18}$"), F.lit(False))
    pmid = F.when(id_ok & ~malformed, pmid_text.try_cast("long")).otherwise(row_pmid)

    title = c("x_title")
    language = c("x_language")
    abstract = F.coalesce(F.array_join(c("x_sections"), section_sep), F.lit(""))
    n_sections = F.coalesce(F.size(c("x_sections")), F.lit(0)).cast("int")

    has_journal = c("x_has_journal")
    journal_ok = c("x_journal_title").isNotNull() & (
        ~c("x_has_issn") | (c("x_issn_type").isNotNull() & c("x_issn").isNotNull())
    )
    publication = F.when(
        has_journal,
        F.struct(
            c("x_journal_title").alias("title"),
            F.coalesce(c("x_iso"), F.lit("N/A")).alias("iso_abbreviation"),
            c("x_issn_type").alias("issn_type"),
            c("x_issn").alias("issn_number"),
        ),
    )
    authors_ok = ~c("x_has_author_list") | c("x_has_authors")

    art_d = resolve_parts(c("x_date_source"), as_of)
    created_d = resolve_parts(c("x_date_created"), as_of)
    revised_d = resolve_parts(c("x_date_revised"), as_of)
    article_date = F.when(c("x_date_source").isNull(), as_of).otherwise(art_d.value)
    date_created = F.when(c("x_date_created").isNotNull(), created_d.value).otherwise(art_d.value)
    bad_date = F.coalesce(art_d.bad | created_d.bad | revised_d.bad, F.lit(False))

    missing_field = (
        title.isNull() | language.isNull() | ~F.coalesce(~has_journal | journal_ok, F.lit(False))
        | ~F.coalesce(authors_ok, F.lit(False)) | ~F.coalesce(c("x_headings_ok"), F.lit(False))
    )
    reject_reason = (
        F.when(malformed, F.lit(MALFORMED))
        .when(~id_ok, F.lit(BAD_ID))
        .when(missing_field, F.lit(MISSING_FIELD))
        .when(bad_date, F.lit(BAD_DATE))
        .when(abstract == "", F.lit(MISSING_ABSTRACT))
    )

    def unless_malformed(col: Column) -> Column:
        return F.when(~malformed, col)

    return {
        "pmid": pmid,
        "title": unless_malformed(title),
        "language": unless_malformed(language),
        "abstract": unless_malformed(abstract),
        "article_date": unless_malformed(article_date),
        "date_created": unless_malformed(date_created),
        "date_revised": unless_malformed(revised_d.value),
        "authors": unless_malformed(c("x_authors")),
        "mesh_headings": unless_malformed(c("x_headings")),
        "publication": unless_malformed(publication),
        "reject_reason": reject_reason,
        # Extra values used by the narrow extraction tables.
        "_id_ok": id_ok & ~malformed,
        "_n_sections": n_sections,
        "_journal_ok": F.coalesce(journal_ok, F.lit(False)),
        "_has_journal": has_journal,
        "_bad_date": bad_date,
        "_has_authors": c("x_has_authors"),
    }


def normalize_records(
    records: DataFrame,
    as_of="2024-03-31",
    inline: str = "drop",
    section_sep: str = "",
    keep: tuple[str, ...] = (),
    extras: tuple[str, ...] = (),
) -> DataFrame:
    """Normalize every row of ``records`` (``pmid, xml`` plus any ``keep`` columns).

    ``as_of`` is a date, ISO text or a Column (for example the date of
    ``fetched_at`` on a stream); it replaces dates that cannot be known.
    ``extras`` adds internal helper columns by name (see ``_parts``).
    """
    as_of_col = as_date(as_of)
    parsed = parse_records(records, inline).withColumn("_as_of", as_of_col)
    carried = [c for c in dict.fromkeys(("pmid", "_malformed", "_as_of") + tuple(keep)) if c not in ARTICLE_COLUMNS or c == "pmid"]
    extracted = parsed.select(*carried, F.inline(F.array(F.struct(*_extracted()))))
    parts = _parts(F.col("_as_of"), section_sep, F.col("pmid"))
    derived = extracted.select(
        *[F.col(c) for c in carried if c not in ("pmid",)],
        *[parts[c].alias(c) for c in ARTICLE_COLUMNS if c != "is_complete"],
        *[parts[c].alias(c) for c in extras],
    )
    cols = [F.col(c) for c in ARTICLE_COLUMNS if c != "is_complete"]
    cols.insert(ARTICLE_COLUMNS.index("is_complete"), F.col("reject_reason").isNull().alias("is_complete"))
    cols += [F.col(c) for c in extras]
    cols += [F.col(c) for c in keep if c not in ARTICLE_COLUMNS]
    return derived.select(*cols)


def normalize_articles(
    raw: DataFrame, as_of="2024-03-31", inline: str = "drop", section_sep: str = ""
) -> DataFrame:
    """One nested article row per article's current record (book records give none)."""
    return normalize_records(current_records(raw), as_of, inline, section_sep)


def filter_complete(articles: DataFrame) -> DataFrame:
    """Articles extracted without error that have a non-empty abstract."""
    return articles.filter(F.col("is_complete")).drop("is_complete", "reject_reason")


def complete_articles(raw: DataFrame, as_of="2024-03-31") -> DataFrame:
    """``filter_complete`` over ``normalize_articles``: the complete current articles."""
    return filter_complete(normalize_articles(raw, as_of))


def quarantine_rejects(raw: DataFrame, as_of="2024-03-31") -> DataFrame:
    """Every current record the completeness filter drops, with the raw cell to replay."""
    rows = normalize_records(current_records(raw), as_of, keep=("batch_id", "fetched_at", "xml"))
    return rows.filter(~F.col("is_complete")).select("pmid", "reject_reason", "batch_id", "fetched_at", "xml")
