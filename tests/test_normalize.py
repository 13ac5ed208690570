"""Normalization of citation records: the base record, edge cases and plan shape."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from citeflow.operators import normalize as N
from citeflow.operators import wire as W

from records import ARTICLE_DATE, BASE, PUB_DATE, edit, raw_frame

AS_OF = "2024-03-31"
D = dt.date


def normalize_one(spark, cell, as_of=AS_OF, **kw):
    rows = N.normalize_records(raw_frame(spark, [cell]), as_of, **kw).collect()
    assert len(rows) <= 1
    return rows[0] if rows else None


def test_base_record(spark):
    r = normalize_one(spark, BASE)
    assert r.pmid == 101
    assert r.title == "Role of in growth."
    assert r.abstract == "We studyloss.Growth fell (p<0.05)."
    assert r.language == "eng"
    assert r.article_date == D(2018, 3, 7)
    assert r.date_created == D(2018, 3, 7)
    assert r.date_revised == D(2018, 3, 9)
    assert [(a.fore_name, a.last_name, a.initials) for a in r.authors] == [("Sam", "Rivera", "S"), ("", "", "")]
    assert r.authors[0].affiliations == ["Institute A", "Institute B"]
    assert r.authors[1].affiliations == []
    assert [(h.ui, h.text, h.is_major) for h in r.mesh_headings] == [("D900001", "Growth", False)]
    assert r.publication.asDict() == {
        "title": "Journal of Examples", "iso_abbreviation": "N/A",
        "issn_type": "Electronic", "issn_number": "0000-0019",
    }
    assert r.is_complete and r.reject_reason is None


def test_base_record_wire_document(spark):
    rows = N.filter_complete(N.normalize_records(raw_frame(spark, [BASE]), AS_OF))
    doc = json.loads(W.serialize_articles(rows, AS_OF).first().doc)
    assert doc == {
        "PMID": 101,
        "articleDate": "2018-03-07",
        "dateCreated": "2018-03-07",
        "dateRevised": "2018-03-09",
        "articleTitle": "Role of in growth.",
        "articleAbstract": "We studyloss.Growth fell (p<0.05).",
        "language": "eng",
        "publication": {"title": "Journal of Examples", "isoAbbreviation": "N/A",
                        "issnType": "Electronic", "issnNumber": "0000-0019"},
        "authors": [{"initials": "S", "foreName": "Sam", "lastName": "Rivera"},
                    {"initials": "", "foreName": "", "lastName": ""}],
        "meshHeadingList": [{"UI": "D900001", "text": "Growth", "isMajor": False}],
        "dateCreatedEpoch": 17597,
    }


def test_inline_keep_and_section_separator(spark):
    r = normalize_one(spark, BASE, inline="keep", section_sep=" ")
    assert r.title == "Role of ABC1 in growth."
    assert r.abstract == "We study ABC1 loss. Growth fell (p<0.05)."


NO_ARTICLE_DATE = (ARTICLE_DATE, "")

# (edits to the base record, expected reject reason, expected column values)
EDGE_CASES = [
        (("<Abstract>", "<Abstract><AbstractText/>", "We study <i>ABC1</i> loss.", "",
          "Growth fell (p&lt;0.05).", ""), "missing_abstract", {}),
        (("<Language>eng</Language>", "", "<Language>fre</Language>", ""), "missing_field", {}),
        (("<ArticleTitle>Role of <i>ABC1</i> in growth.</ArticleTitle>", ""), "missing_field", {}),
        (('<PMID Version="1">101</PMID>', "<PMID>abc</PMID>"), "bad_id", {}),
        (('<PMID Version="1">101</PMID>', "<PMID>3000000000</PMID>"), None, {"pmid": 3000000000}),
        (("Role of <i>ABC1</i> in growth.", "1984"), None, {"title": "1984"}),
        (("Role of <i>ABC1</i> in growth.", "<i>All italic</i>"), None, {"title": ""}),
        (("<ArticleTitle>Role of <i>ABC1</i> in growth.</ArticleTitle>", "<ArticleTitle/>"), None, {"title": ""}),
        (NO_ARTICLE_DATE, None, {"article_date": D(2018, 2, 1), "date_created": D(2018, 2, 1)}),
        (NO_ARTICLE_DATE + (PUB_DATE, "<PubDate><Year>2018</Year><Season>Spring</Season></PubDate>"),
         None, {"article_date": D(2018, 1, 1)}),
        (NO_ARTICLE_DATE + (PUB_DATE, "<PubDate><MedlineDate>2018 Spring</MedlineDate></PubDate>"),
         None, {"article_date": D(1900, 1, 1)}),
        (NO_ARTICLE_DATE + (PUB_DATE, ""), None, {"article_date": D(2024, 3, 31), "date_created": None}),
        (("<Month>03</Month><Day>07</Day></ArticleDate>", "<Month>3</Month><Day>07</Day></ArticleDate>"),
         None, {"article_date": D(2024, 3, 31)}),
        (("<Month>03</Month><Day>07</Day></ArticleDate>", "<Month>March</Month><Day>07</Day></ArticleDate>"),
         None, {"article_date": D(2024, 3, 31)}),
        (("<Year>2018</Year><Month>03</Month><Day>07</Day></ArticleDate>",
          "<Year>2018</Year><Month>02</Month><Day>30</Day></ArticleDate>"), None, {"article_date": D(2018, 2, 28)}),
        (("<Day>07</Day></ArticleDate>", "<Day>7</Day></ArticleDate>"), None, {"article_date": D(2018, 3, 7)}),
        (("<Month>03</Month><Day>07</Day></ArticleDate>", "<Month>13</Month><Day>07</Day></ArticleDate>"),
         "bad_date", {}),
        (("<Month>03</Month><Day>07</Day></ArticleDate>", "<Month>Spr</Month><Day>07</Day></ArticleDate>"),
         "bad_date", {}),
        (("<Day>07</Day></ArticleDate>", "<Day>32</Day></ArticleDate>"), "bad_date", {}),
        (("<Month>03</Month><Day>07</Day></ArticleDate>", "<Month>mAr</Month><Day>07</Day></ArticleDate>"),
         None, {"article_date": D(2018, 3, 7)}),
        ((ARTICLE_DATE, ARTICLE_DATE + ARTICLE_DATE.replace("07", "09")), None, {"article_date": D(2018, 3, 7)}),
        (NO_ARTICLE_DATE + ("<Journal>", "<JournalX>", "</Journal>", "</JournalX>"),
         None, {"article_date": D(2018, 3, 9), "publication": None}),
        (("<Title>Journal of Examples</Title>", ""), "missing_field", {}),
        (('<ISSN IssnType="Electronic">0000-0019</ISSN>', "<ISSN>0000-0019</ISSN>"), "missing_field", {}),
        (('<ISSN IssnType="Electronic">0000-0019</ISSN>', ""), None, {}),
        (("<AuthorList>", "<AuthorListX>", "</AuthorList>", "</AuthorListX>"), None, {"authors": None}),
        (("<MeshHeadingList>", "<MeshHeadingListX>", "</MeshHeadingList>", "</MeshHeadingListX>"),
         None, {"mesh_headings": None}),
        (("</AuthorList>", "</Unused>", "<AuthorList>", "<AuthorList></AuthorList><Unused>"), "missing_field", {}),
        (('<MeshHeading><DescriptorName UI="D900001" MajorTopicYN="N">Growth</DescriptorName></MeshHeading>',
          "<MeshHeading><QualifierName>x</QualifierName></MeshHeading>"), "missing_field", {}),
        (("<Affiliation>Institute A</Affiliation>", "<Affiliation><sup>1</sup>Institute A</Affiliation>"),
         None, {}),
        (("<DateRevised>", "<DateCreated><Year>2018</Year><Month>01</Month><Day>15</Day></DateCreated><DateRevised>"),
         None, {"date_created": D(2018, 1, 15)}),
        (("<ArticleTitle>Role of", "<ArticleTitle>Role of <b>"), "malformed_xml", {}),
    ]


@pytest.fixture(scope="module")
def edge_results(spark):
    """All edge cases normalized in one job, keyed by case number."""
    cells = [edit(*pairs) for pairs, _, _ in EDGE_CASES]
    raw = raw_frame(spark, cells, pmids=list(range(len(cells))))
    keyed = N.normalize_records(raw.withColumn("case", raw["pmid"]), AS_OF, keep=("case",)).collect()
    return {r.case: r for r in keyed}


@pytest.mark.parametrize("case", range(len(EDGE_CASES)))
def test_edge_cases(edge_results, case):
    _, reason, checks = EDGE_CASES[case]
    r = edge_results[case]
    assert r.reject_reason == reason
    assert r.is_complete == (reason is None)
    for name, value in checks.items():
        assert getattr(r, name) == value, name


def test_affiliation_markup_is_removed(spark):
    cell = edit("<Affiliation>Institute A</Affiliation>", "<Affiliation> <sup>1</sup>Institute &amp; A\n</Affiliation>")
    r = normalize_one(spark, cell)
    assert r.authors[0].affiliations[0] == "1Institute & A"


@pytest.mark.parametrize("flag, expected", [('MajorTopicYN="Y"', True), ('MajorTopicYN="N"', False), ("", False)])
def test_major_topic_flag(spark, flag, expected):
    cell = edit('MajorTopicYN="N"', flag)
    assert normalize_one(spark, cell).mesh_headings[0].is_major is expected


def test_book_records_give_no_row(spark):
    book = "<PubmedBookArticle><BookDocument><PMID>7</PMID></BookDocument></PubmedBookArticle>"
    assert normalize_one(spark, book) is None


def test_wrapped_record_and_truncated_record(spark):
    wrapped = '<?xml version="1.0"?>\n<!DOCTYPE PubmedArticleSet>\n<PubmedArticleSet>\n' + BASE + "\n</PubmedArticleSet>"
    assert normalize_one(spark, wrapped).is_complete
    truncated = BASE[: len(BASE) // 2]
    r = normalize_one(spark, truncated)
    assert r.reject_reason == "malformed_xml" and r.pmid == 101 and r.title is None


def test_one_malformed_of_four_keeps_the_others(spark):
    cells = [BASE, edit("<ArticleTitle>Role of", "<ArticleTitle>Role <i>of"), BASE, BASE]
    rows = N.normalize_records(raw_frame(spark, cells), AS_OF).collect()
    assert sorted(r.reject_reason or "ok" for r in rows) == ["malformed_xml", "ok", "ok", "ok"]


def test_current_record_is_latest_fetch(spark):
    early = dt.datetime(2024, 1, 1)
    late = dt.datetime(2024, 1, 3)
    newer = edit("Role of <i>ABC1</i> in growth.", "Newer title.")
    raw = raw_frame(spark, [BASE, newer, BASE], pmids=[101, 101, 101], batch_ids=[1, 2, 1],
                    fetched=[early, late, early])
    rows = N.normalize_articles(raw, AS_OF).collect()
    assert [r.title for r in rows] == ["Newer title."]
    tie = raw_frame(spark, [BASE, newer], pmids=[101, 101], batch_ids=[5, 4], fetched=[late, late])
    assert N.normalize_articles(tie, AS_OF).first().title == "Role of in growth."


def test_complete_plus_rejected_is_input(spark):
    cells = [BASE, edit("<Language>eng</Language>", "", "<Language>fre</Language>", ""), BASE[:200]]
    rows = N.normalize_records(raw_frame(spark, cells), AS_OF)
    assert N.filter_complete(rows).count() + rows.filter("NOT is_complete").count() == rows.count() == 3


def test_plan_parses_once_without_python(spark):
    raw = raw_frame(spark, [BASE])
    df = N.filter_complete(N.normalize_articles(raw, AS_OF)).filter("language = 'eng' AND title != ''")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml(") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    cells = [edit('<PMID Version="1">101</PMID>', f"<PMID>{100 + i}</PMID>") for i in range(12)]
    raw = raw_frame(spark, cells, pmids=[100 + i for i in range(12)])
    one = sorted(N.normalize_articles(raw.coalesce(1), AS_OF).collect())
    many = sorted(N.normalize_articles(raw.repartition(5), AS_OF).collect())
    assert one == many
