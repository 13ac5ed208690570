"""The connected daily run over answers made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from citeflow.plans import remote
from citeflow.plans.stages import stage
from citeflow.session import child_names
from citeflow.sinks.delivery import AcceptAll
from citeflow.sources import services
from tests.records import edit

DAY = dt.date(2024, 1, 5)


def _record(pmid, *changes):
    return edit('<PMID Version="1">101</PMID>', f'<PMID Version="1">{pmid}</PMID>', *changes)


def _answer(*records):
    return "<PubmedArticleSet>" + "".join(records) + "</PubmedArticleSet>"


def _search(found, ids):
    return json.dumps({"esearchresult": {"count": str(found), "idlist": [str(i) for i in ids]}})


@pytest.fixture
def traffic(spark):
    searches = spark.createDataFrame([(1, DAY, _search(9, [11, 12, 13, 14, 11])), (2, DAY, _search(1, [11])), (3, DAY, "{broken")], "run_id bigint, as_of date, body string")
    at = dt.datetime(2024, 4, 1)
    answers = spark.createDataFrame([
        (70, 1, 1, "11,12", at, 503, "busy"),
        (70, 2, 1, "11,12", at, 200, ""),
        (70, 3, 1, "11,12", at, 200, _answer(_record(12), _record(11), _record(12, "Role of", "Repeat of"), _record("X1"))),
        (70, 4, 1, "11,12", at, 200, _answer(_record(99))),  # never asked for: the third attempt had succeeded
        (71, 1, 1, "13,14", at, 500, None),
        (72, 1, 2, "11", at, 200, _answer(_record(11))),
    ], "batch_id bigint, attempt int, run_id bigint, requested_ids string, received_at timestamp, status int, body string")
    return searches, answers


def _read(spark, run_dir, name):
    return spark.read.parquet(f"{run_dir}/{name}/{child_names(spark, f'{run_dir}/{name}')[0]}")


def test_one_failed_batch_stops_no_other(spark, scratch_dir, traffic):
    searches, answers = traffic
    runs = searches.select("run_id", "as_of")
    got = remote.run_remote(spark, runs, services.recorded_search(searches), services.recorded_fetch(answers), AcceptAll, scratch_dir, batch_size=2)
    assert sorted((r["run_id"], r["batch_no"], r["pmid"], r["title"]) for r in got.collect()) == [
        (1, 1, 11, "Role of in growth."), (1, 1, 12, "Role of in growth."), (2, 1, 11, "Role of in growth.")]
    read = lambda name: _read(spark, scratch_dir, name)
    assert [(r["run_id"], r["batch_no"], r["attempts"], r["last_status"]) for r in read("failed_batches").collect()] == [(1, 2, 1, 500)]
    assert {(r["run_id"], r["reason"], r["declared_count"], r["listed"]) for r in read("unlisted").collect()} == {(1, "more_found_than_listed", 9, 5), (3, "invalid_json", None, None)}
    assert [(r["reject_reason"], r["seq"]) for r in read("quarantine").collect()] == [("bad_id", 3)]
    sent = {(r["run_id"], r["batch_no"]): [d["PMID"] for d in json.loads(r["payload"])] for r in read("payloads").collect()}
    assert sent == {(1, 1): [12, 11], (2, 1): [11]}
    assert {(r["run_id"], r["batch_no"], r["status"]) for r in read("receipts").collect()} == {(1, 1, 202), (2, 1, 202)}


def test_a_stopped_run_goes_on_from_stored_responses(spark, scratch_dir, traffic):
    searches, answers = traffic
    runs = searches.select("run_id", "as_of")

    def down(_):
        raise ConnectionError("no delivery")

    with pytest.raises(ConnectionError):
        remote.run_remote(spark, runs, services.recorded_search(searches), down, AcceptAll, scratch_dir)
    fail = lambda _: pytest.fail("asked again")
    first = remote.run_remote(spark, runs, fail, services.recorded_fetch(answers), AcceptAll, scratch_dir).count()
    assert remote.run_remote(spark, runs, fail, fail, fail, scratch_dir).count() == first


def test_an_unfinished_stage_is_made_again_and_left_alone(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/numbers/attempt-0")
    import os

    os.rename(f"{scratch_dir}/numbers/attempt-0/_SUCCESS", f"{scratch_dir}/numbers/attempt-0/_stopped")
    assert stage(spark, scratch_dir, "numbers", lambda: spark.range(5)).count() == 5
    assert stage(spark, scratch_dir, "numbers", lambda: spark.range(7)).count() == 5
    assert len(child_names(spark, f"{scratch_dir}/numbers")) == 2


def test_live_services_send_every_request(spark):
    runs = spark.createDataFrame([(4, DAY), (5, DAY)], "run_id bigint, as_of date")
    found = services.live_search(lambda: lambda: '{"esearchresult": {"count": "1", "idlist": ["7"]}}')(runs)
    requests = remote.requests_of(found)
    assert {(r["run_id"], r["batch_no"], r["requested_ids"]) for r in requests.collect()} == {(4, 1, "7"), (5, 1, "7")}
    answered = services.live_fetch(lambda: lambda ids: (200, f"<{ids}>"), backoff=0)(requests)
    assert {(r["run_id"], r["batch_no"], r["attempt"], r["status"], r["body"]) for r in answered.collect()} == {(4, 1, 1, 200, "<7>"), (5, 1, 1, 200, "<7>")}


def test_search_requests_name_the_days_and_the_limit():
    url = services.HttpSearcher("http://search.invalid/ids", {"reldate": "5"}).url
    assert "reldate=5" in url and "retmax=50000" in url and "datetype=pdat" in url



def test_no_runs_give_no_articles(spark, scratch_dir, traffic):
    searches, answers = traffic
    none = searches.select("run_id", "as_of").filter(F.lit(False))
    assert remote.run_remote(spark, none, services.recorded_search(searches), services.recorded_fetch(answers), AcceptAll, scratch_dir).count() == 0
