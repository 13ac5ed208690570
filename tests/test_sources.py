"""ID sources: typed ID lists, search responses, catalog windows and batching."""

from __future__ import annotations

import datetime as dt
import json
from citeflow.sources import requests as R
from citeflow.sources import search as Q


def test_clean_id_requests(spark):
    # Made-up typed ID lists with the usual mistakes.
    texts = [" 007 ", "PMID:123", "", None, "12a", "１２３", "0", "123", "+5", "1e5", "123", "\t42\n"]
    rows = [(1, i, t, dt.datetime(2024, 1, 1)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "request_id bigint, pos bigint, pmid_text string, requested_at timestamp")
    got = {r.pos: r for r in R.clean_id_requests(df).collect()}
    assert (got[0].pmid, got[0].valid, got[0].reason, got[0].repeat) == (7, True, None, False)
    assert [got[i].reason for i in (1, 2, 3, 4, 5, 6, 8, 9)] == [
        "not_numeric", "empty", "null", "not_numeric", "not_numeric", "not_numeric", "not_numeric", "not_numeric"]
    assert (got[7].pmid, got[7].repeat) == (123, False)
    assert (got[10].pmid, got[10].repeat) == (123, True)
    assert got[11].pmid == 42 and all(got[i].pmid is None for i in (1, 2, 3, 4))


def test_parse_search_responses(spark):
    bodies = [
        (1, json.dumps({"header": {}, "esearchresult": {"count": "5", "idlist": ["3", "x1", "2", "3"]}})),
        (2, '{"esearchresult": {"count": "2", "idlist": ["9"'),
        (3, json.dumps({"header": {}, "esearchresult": {"ERROR": "bad"}})),
        (4, '{ "esearchresult" : { "idlist" : [ ] , "count" : "n/a" } }'),
    ]
    df = spark.createDataFrame([(r, dt.date(2024, 1, r), dt.datetime(2024, 1, r), b) for r, b in bodies],
                               "run_id bigint, as_of date, requested_at timestamp, body string")
    rows = sorted((r.run_id, r.pos, r.pmid, r.declared_count) for r in Q.parse_search_responses(df).collect())
    assert rows == [(1, 0, 3, 5), (1, 2, 2, 5), (1, 3, 3, 5)]
    bad = {r.run_id: r.reason for r in Q.invalid_search_responses(df).collect()}
    assert bad == {2: "invalid_json", 3: "no_idlist"}
    counts = {r.run_id: (r.declared_count, r.listed, r.distinct_ids) for r in Q.search_list_counts(df).collect()}
    assert counts == {1: (5, 4, 2), 4: (None, 0, 0)}


def test_discover_and_cap(spark):
    as_of = dt.date(2024, 2, 15)
    rows = [(1, as_of), (2, as_of - dt.timedelta(days=1)), (3, as_of - dt.timedelta(days=2)),
            (4, None), (5, as_of + dt.timedelta(days=3)), (6, as_of)]
    cat = spark.createDataFrame(rows, "pmid bigint, pub_date date")
    found = sorted(r.pmid for r in Q.discover_recent_ids(cat, as_of, 2).collect())
    assert found == [1, 2, 6]
    capped = Q.cap_ids(Q.discover_recent_ids(cat, as_of, 2), 2).collect()
    assert sorted(r.pmid for r in capped) == [1, 6] and {r.cut for r in capped} == {1}
    assert Q.cap_ids(Q.discover_recent_ids(cat, as_of, 2), 10).first().cut == 0
