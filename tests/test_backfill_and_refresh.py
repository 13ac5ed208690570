"""Date-range backfills, index refreshes and related articles, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from citeflow.plans import date_range, refresh
from citeflow.sinks import parted
from tests.records import edit, raw_frame


def _record(pmid, revised="2018"):
    return edit('<PMID Version="1">101</PMID>', f"<PMID>{pmid}</PMID>", "<DateRevised><Year>2018", f"<DateRevised><Year>{revised}")


def test_no_id_is_lost_whatever_the_search_limit(spark, scratch_dir):
    draw = random.Random(5)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=draw.choice([0, 0, 0, draw.randrange(900)])) for _ in range(120)]
    catalog = spark.createDataFrame([(k, d) for k, d in enumerate(days)] + [(900, None), (901, dt.date(1999, 1, 1)), (902, dt.date(2024, 6, 1))], "pmid bigint, pub_date date")
    raw = raw_frame(spark, [_record(k) for k in range(100)], pmids=list(range(100)))
    for limit in (7, 1000):
        out = f"{scratch_dir}/{limit}"
        search = date_range.CatalogSearch(catalog, limit, f"{out}/days")
        rows = date_range.backfill_date_range(spark, search, raw, f"{out}/run", "2000-01-01", "2024-03-31").collect()
        assert {(r["pmid"], r["pub_date"]) for r in rows} == {(k, days[k]) for k in range(100)} and len(rows) == 100
        windows = sorted({(r["window_from"], r["window_to"]) for r in rows})
        assert all(a[1] < b[0] for a, b in zip(windows, windows[1:], strict=False))
        assert all(r["window_from"] <= r["pub_date"] <= r["window_to"] for r in rows)
        assert all(a == b or sum(a <= d <= b for d in days) <= limit for a, b in windows)
        searches = spark.read.parquet(f"{out}/run/searches")
        assert searches.agg(F.max("listed"), F.sum("listed")).first() == (min(limit, 120), 120)
        assert spark.read.parquet(f"{out}/run/not_stored").count() == 20


def test_an_empty_span_gives_nothing(spark, scratch_dir):
    catalog = spark.createDataFrame([(1, dt.date(2020, 1, 1))], "pmid bigint, pub_date date")
    search = date_range.CatalogSearch(catalog, 5, f"{scratch_dir}/days")
    assert date_range.backfill_date_range(spark, search, raw_frame(spark, [_record(1)], pmids=[1]), f"{scratch_dir}/run", "2021-01-01", "2022-01-01").count() == 0


def test_a_refresh_replaces_revised_articles_once(spark, scratch_dir):
    at = dt.datetime
    index = spark.createDataFrame([(k, at(2019, 1, 1)) for k in range(1, 200)], "pmid bigint, indexed_at timestamp")
    parted.replace_rows(spark, spark.createDataFrame([], refresh.INDEX_SCHEMA).unionByName(index, allowMissingColumns=True), f"{scratch_dir}/index")
    cells = [_record(1, "2018"), _record(2, "2020"), _record(2, "2021"), _record(3, "2022").replace("AbstractText", "Other"), _record(500, "2022")]
    raw = raw_frame(spark, cells, pmids=[1, 2, 2, 3, 500])
    first = refresh.refresh_index(spark, f"{scratch_dir}/index", raw, f"{scratch_dir}/first").collect()
    assert [(r["pmid"], r["date_revised"], r["last_indexed_at"]) for r in first] == [(2, dt.date(2021, 3, 9), at(2019, 1, 1))]
    assert refresh.refresh_index(spark, f"{scratch_dir}/index", raw, f"{scratch_dir}/second").count() == 0
    now = {r["pmid"]: r for r in parted.read_parted(spark, f"{scratch_dir}/index", refresh.INDEX_SCHEMA).collect()}
    assert len(now) == 199 and now[2]["title"] == "Role of in growth." and now[2]["indexed_at"] > at(2021, 3, 9) and now[1]["title"] is None


def test_an_update_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    rows = lambda ids, word: spark.createDataFrame([(i, word) for i in ids], "pmid bigint, word string")
    assert parted.replace_rows(spark, rows(range(100), "old"), scratch_dir, parts=8) == list(range(8))
    assert len(parted.replace_rows(spark, rows([5, 1000], "new"), scratch_dir, parts=8)) <= 2
    assert parted.replace_rows(spark, rows([], ""), scratch_dir, parts=8) == []
    found = dict(parted.read_parted(spark, scratch_dir, "pmid bigint, word string").collect())
    assert found == {i: "new" if i in (5, 1000) else "old" for i in [*range(100), 1000]}


def _nearest(texts, k):
    """The k most similar texts of each by comparing all of them."""
    counts = {i: Counter(t.lower().split()) for i, t in texts.items()}
    df = Counter(w for c in counts.values() for w in c)
    weights = {i: {w: f * math.log(len(texts) / df[w]) for w, f in c.items()} for i, c in counts.items()}
    norm = {i: math.sqrt(sum(x * x for x in v.values())) for i, v in weights.items()}
    best = {}
    for i, v in weights.items():
        scores = [(-sum(x * weights[j].get(w, 0) for w, x in v.items()) / (norm[i] * norm[j]), j) for j in weights if j != i and norm[i] * norm[j]]
        best[i] = [(j, -s) for s, j in sorted((round(s, 12), j) for s, j in scores)[:k] if s < 0]
    return best
