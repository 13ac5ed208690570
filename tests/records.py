"""Citation records made up for the tests: a base record and edits of it."""

from __future__ import annotations

import datetime as dt

BASE = """<PubmedArticle>
  <MedlineCitation Status="MEDLINE">
    <PMID Version="1">101</PMID>
    <DateRevised><Year>2018</Year><Month>03</Month><Day>09</Day></DateRevised>
    <Article>
      <Journal>
        <ISSN IssnType="Electronic">0000-0019</ISSN>
        <JournalIssue><PubDate><Year>2018</Year><Month>Feb</Month></PubDate></JournalIssue>
        <Title>Journal of Examples</Title>
      </Journal>
      <ArticleTitle>Role of <i>ABC1</i> in growth.</ArticleTitle>
      <Abstract>
        <AbstractText Label="AIM">We study <i>ABC1</i> loss.</AbstractText>
        <AbstractText Label="RESULT">Growth fell (p&lt;0.05).</AbstractText>
      </Abstract>
      <AuthorList>
        <Author>
          <LastName>Rivera</LastName><ForeName>Sam</ForeName><Initials>S</Initials>
          <AffiliationInfo><Affiliation>Institute A</Affiliation></AffiliationInfo>
          <AffiliationInfo><Affiliation>Institute B</Affiliation></AffiliationInfo>
        </Author>
        <Author><CollectiveName>Example Consortium</CollectiveName></Author>
      </AuthorList>
      <Language>eng</Language>
      <Language>fre</Language>
      <ArticleDate DateType="Electronic"><Year>2018</Year><Month>03</Month><Day>07</Day></ArticleDate>
    </Article>
    <MeshHeadingList>
      <MeshHeading><DescriptorName UI="D900001" MajorTopicYN="N">Growth</DescriptorName></MeshHeading>
    </MeshHeadingList>
  </MedlineCitation>
</PubmedArticle>"""

ARTICLE_DATE = '<ArticleDate DateType="Electronic"><Year>2018</Year><Month>03</Month><Day>07</Day></ArticleDate>'
PUB_DATE = "<PubDate><Year>2018</Year><Month>Feb</Month></PubDate>"
FETCHED = dt.datetime(2024, 1, 5, 12, 0, 0)


def edit(*pairs: str, base: str = BASE) -> str:
    """Apply (old, new) replacements to the base record; each old text must occur."""
    out = base
    for old, new in zip(pairs[::2], pairs[1::2]):
        assert old in out, old
        out = out.replace(old, new)
    return out


def raw_frame(spark, cells, pmids=None, batch_ids=None, fetched=None):
    """A raw fetch table (pmid, batch_id, fetched_at, xml) from XML cells."""
    rows = []
    for i, cell in enumerate(cells):
        pmid = pmids[i] if pmids else 101 + i
        batch = batch_ids[i] if batch_ids else 1
        ts = fetched[i] if fetched else FETCHED
        rows.append((pmid, batch, ts, cell))
    return spark.createDataFrame(rows, "pmid bigint, batch_id bigint, fetched_at timestamp, xml string")
