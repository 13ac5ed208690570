"""Citation XML: record boundaries and the read schema.

A stored cell holds one fetched element, sometimes wrapped in an XML
declaration, a DOCTYPE and a ``PubmedArticleSet``. Records are cut out with a
regular expression (the character class after the name keeps
``PubmedArticleSet`` from matching) and then decoded by ``from_xml`` with an
explicit schema in which every leaf is a string. Reading leaves as strings
keeps numeric titles and zero-padded values as written, and an explicit schema
makes the parser skip every element no job reads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeflow.functions.text import INLINE_TAG_PATTERN

ARTICLE = "article"
BOOK = "book"
UNPARSABLE = "unparsable"

# One complete article or book record, from its opening to its closing tag.
RECORD_PATTERN = r"(?s)<(PubmedArticle|PubmedBookArticle)(?:\s[^>]*)?>.*?</\1\s*>"
# One article element; one that lost its closing tag ends where the next begins.
_ARTICLE_PATTERN = r"(?s)<PubmedArticle(?:\s[^>]*)?>.*?(?:</PubmedArticle\s*>|(?=<PubmedArticle[\s>])|\z)"
_ARTICLE_OPEN = r"<PubmedArticle[\s>/]"
_BOOK_OPEN = r"<PubmedBookArticle[\s>/]"

_DATE = "STRUCT<Year: STRING, Month: STRING, Day: STRING>"

# Read schema for one PubmedArticle element. `_X` is attribute X, `_VALUE` the
# element text; `_VALUE ARRAY<STRING>` keeps every text piece of mixed content
# and drops the text of inline child elements.
ARTICLE_SCHEMA = f"""
MedlineCitation STRUCT<
  PMID: STRUCT<_VALUE: STRING, _Version: STRING>,
  DateCreated: {_DATE},
  DateRevised: {_DATE},
  Article: STRUCT<
    Journal: STRUCT<
      ISSN: STRUCT<_VALUE: STRING, _IssnType: STRING>,
      JournalIssue: STRUCT<PubDate: {_DATE}>,
      Title: STRING,
      ISOAbbreviation: STRING>,
    ArticleTitle: STRUCT<_VALUE: ARRAY<STRING>>,
    Abstract: STRUCT<AbstractText: ARRAY<STRUCT<_VALUE: ARRAY<STRING>, _Label: STRING>>>,
    AuthorList: STRUCT<Author: ARRAY<STRUCT<
      LastName: STRING, ForeName: STRING, Initials: STRING, CollectiveName: STRING,
      AffiliationInfo: ARRAY<STRUCT<Affiliation: STRING>>>>>,
    Language: ARRAY<STRING>,
    ArticleDate: ARRAY<{_DATE}>>,
  MeshHeadingList: STRUCT<MeshHeading: ARRAY<STRUCT<
    DescriptorName: STRUCT<_VALUE: STRING, _UI: STRING, _MajorTopicYN: STRING>>>>>,
_corrupt_record STRING
"""

PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Values such as journal titles are kept exactly as written.
    "ignoreSurroundingSpaces": "false",
}


def record_list(xml: Column) -> Column:
    """Every complete article or book element in a cell, in order."""
    return F.regexp_extract_all(xml, F.lit(RECORD_PATTERN), 0)


def article_list(xml: Column) -> Column:
    """Every article element in a response, in order. A damaged one takes nothing from its neighbours."""
    return F.regexp_extract_all(xml, F.lit(_ARTICLE_PATTERN), 0)


def record_kind(record: Column) -> Column:
    """'article', 'book' or 'unparsable' for one extracted record (or cell)."""
    return (
        F.when(record.startswith("<PubmedArticle") & record.rlike("^" + _ARTICLE_OPEN), F.lit(ARTICLE))
        .when(record.rlike("^" + _BOOK_OPEN), F.lit(BOOK))
        .otherwise(F.lit(UNPARSABLE))
    )


def cell_kind(xml: Column) -> Column:
    """Kind of the record a cell was fetched as, judged by its opening tag.

    A truncated article still counts as an article (it is then malformed).
    """
    return (
        F.when(xml.rlike(_ARTICLE_OPEN), F.lit(ARTICLE))
        .when(xml.rlike(_BOOK_OPEN), F.lit(BOOK))
        .otherwise(F.lit(UNPARSABLE))
    )


def first_article(xml: Column) -> Column:
    """The first complete PubmedArticle element of a cell, or null."""
    found = F.regexp_extract(xml, r"(?s)(<PubmedArticle(?:\s[^>]*)?>.*?</PubmedArticle\s*>)", 1)
    return F.when(found != "", found)


def parse_article(record: Column, inline: str = "drop") -> Column:
    """Decode one PubmedArticle element into the read schema.

    ``inline='keep'`` removes inline markup tags first, so their text stays
    part of titles and abstract sections.
    """
    if inline not in ("drop", "keep"):
        raise ValueError("inline must be 'drop' or 'keep'")
    source = remove_inline(record) if inline == "keep" else record
    return F.from_xml(source, ARTICLE_SCHEMA, PARSE_OPTIONS)


def remove_inline(record: Column) -> Column:
    return F.regexp_replace(record, INLINE_TAG_PATTERN, "")
