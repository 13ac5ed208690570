"""Runs report what they wrote, also if nothing was found."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from citeflow.plans import ingest as P

from records import edit

DAY = dt.date(2024, 2, 15)
FETCH = dt.datetime(2024, 2, 16, 6)
NO_ABSTRACT = ("<Abstract>", "<Abstract><AbstractText/>", "We study <i>ABC1</i> loss.", "", "Growth fell (p&lt;0.05).", "")


def _record(pmid: int, *changes: str) -> str:
    return edit('<PMID Version="1">101</PMID>', f'<PMID Version="1">{pmid}</PMID>', *changes)


def _raw(spark):
    rows = [(1, _record(1)), (1, _record(1)), (2, _record(2, *NO_ABSTRACT)), (3, "<PubmedArticle>"), (4, _record(4)), (9, _record(9))]
    return spark.createDataFrame([(p, 7, FETCH, x) for p, x in rows], "pmid bigint, batch_id bigint, fetched_at timestamp, xml string")


def _report(out: str) -> dict:
    (part,) = [f for f in glob.glob(os.path.join(out, "report", "part-*")) if os.path.getsize(f)]
    with open(part) as file:
        return json.load(file)


def _catalog(spark, rows):
    return spark.createDataFrame(rows, "pmid bigint, pub_date date, entrez_at timestamp, status string")


def test_daily_run_counts_what_it_wrote(spark, scratch_dir):
    catalog = _catalog(spark, [(p, DAY - dt.timedelta(days=p % 2), FETCH, "MEDLINE") for p in range(1, 7)] + [(9, dt.date(2020, 1, 1), FETCH, None)])
    out = os.path.join(scratch_dir, "all")
    articles = P.run_daily_ingest(spark, catalog, _raw(spark), out, DAY)
    assert sorted(r.pmid for r in articles.collect()) == [1, 4]
    assert _report(out) == {"as_of": "2024-02-15", "days": 2, "window_ids": 6, "cut_by_cap": 0, "fetched": 4, "complete": 2,
                            "rejected": {"malformed_xml": 1, "missing_abstract": 1}}
    assert spark.read.parquet(os.path.join(out, "ids")).count() == 6

    out = os.path.join(scratch_dir, "capped")
    P.run_daily_ingest(spark, catalog, _raw(spark), out, DAY, max_ids=2)
    report = _report(out)
    assert (report["window_ids"], report["cut_by_cap"]) == (6, 4) and report["fetched"] <= 2


def test_daily_run_without_hits_reports_zeros(spark, scratch_dir):
    out = os.path.join(scratch_dir, "none")
    assert P.run_daily_ingest(spark, _catalog(spark, []), _raw(spark), out, DAY).count() == 0
    assert _report(out) == {"as_of": "2024-02-15", "days": 2, "window_ids": 0, "cut_by_cap": 0, "fetched": 0, "complete": 0, "rejected": {}}


def test_backfill_counts_skipped_missing_and_rejected_ids(spark, scratch_dir):
    typed = ["1", " 4", "2", "PMID:3", "77", None, "4"]
    requests = spark.createDataFrame([(5, k, t, FETCH) for k, t in enumerate(typed)], "request_id bigint, pos bigint, pmid_text string, requested_at timestamp")
    seen = spark.createDataFrame([(1, FETCH, 1), (None, FETCH, 1)], "pmid bigint, indexed_at timestamp, version int")
    out = os.path.join(scratch_dir, "backfill")
    rows = P.run_backfill(spark, requests, _raw(spark), out, "2024-03-31", seen).collect()
    assert [(r.request_id, r.first_pos, r.pmid) for r in rows] == [(5, 1, 4)]
    assert _report(out) == {"as_of": "2024-03-31", "skipped_as_indexed": 1, "complete": 1, "rejected": 1}
    assert [r.pmid for r in spark.read.parquet(os.path.join(out, "not_returned")).collect()] == [77]
    assert sorted(r.reason for r in spark.read.parquet(os.path.join(out, "invalid_ids")).collect()) == ["not_numeric", "null"]
