"""Sinks: archives, the index tables and delivery with receipts."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from citeflow.sinks import archive as A
from citeflow.sinks import delivery as D
from citeflow.sinks import index as IX


def _docs(spark, n):
    rows = [(i, json.dumps({"PMID": i, "articleTitle": f"T{i} ü"})) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "pmid bigint, doc string")


def test_archive_round_trip(spark, scratch_dir):
    docs = _docs(spark, 7)
    path = os.path.join(scratch_dir, "archive")
    A.archive_documents(docs, path, "r1", max_docs=3)
    back = A.read_archive(spark, path, "r1").collect()
    assert sorted((r.pmid, json.loads(r.doc)) for r in back) == sorted((r.pmid, json.loads(r.doc)) for r in docs.collect())
    per_file = {}
    for r in back:
        per_file[r.file] = per_file.get(r.file, 0) + 1
    assert max(per_file.values()) <= 3
    for name in os.listdir(os.path.join(path, "run_id=r1")):
        if name.startswith("part-"):
            with open(os.path.join(path, "run_id=r1", name), encoding="utf-8") as f:
                assert isinstance(json.loads(f.read()), list)


def _keyed_rows(spark, rows):
    return spark.createDataFrame(rows, "pmid bigint, date_revised date, fetched_at timestamp, title string, abstract string")


def test_keyed_merge_keeps_newest_and_is_idempotent(spark, scratch_dir):
    d, t = dt.date, dt.datetime
    first = _keyed_rows(spark, [(1, None, t(2024, 1, 1), "a", "x"), (2, d(2024, 1, 1), t(2024, 1, 1), "b", "x")])
    second = _keyed_rows(spark, [(1, d(2023, 1, 1), t(2023, 6, 1), "a2", "x"), (2, d(2024, 1, 1), t(2024, 1, 2), "b2", "x"),
                                 (2, d(2023, 12, 1), t(2024, 2, 1), "b3", "x")])
    root = os.path.join(scratch_dir, "keyed")
    IX.merge_into_keyed(spark, first, root)
    once = sorted(IX.merge_into_keyed(spark, second, root).collect())
    assert [(r.pmid, r.title) for r in once] == [(1, "a2"), (2, "b2")]
    again = sorted(IX.merge_into_keyed(spark, second, root).collect())
    assert again == once


def test_index_append_doubles_counts(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "t", "a", dt.date(2024, 1, 2), dt.datetime(2024, 1, 3))],
                                 "pmid bigint, title string, abstract string, article_date date, fetched_at timestamp")
    path = os.path.join(scratch_dir, "index")
    IX.append_to_index(rows, path)
    IX.append_to_index(rows, path)
    back = IX.read_index(spark, path).collect()
    assert len(back) == 2 and back[0].year == 2024


def test_delivery_receipts_retries_and_no_empty_posts(spark, scratch_dir):
    payloads = spark.createDataFrame(
        [(1, 1, '[{"PMID": 1}]'), (2, 1, '[{"PMID": 2}]'), (3, 1, '[{"PMID": 3}]'), (4, 0, "[]")],
        "batch_id bigint, n_docs int, payload string")
    outbox = os.path.join(scratch_dir, "outbox")

    # Defined here so Spark ships the class to its Python workers by value.
    class _Flaky:
        """A transport that fails the first attempts of chosen payloads."""

        def __init__(self, folder, fail_keys_prefix, statuses):
            self.folder, self.prefix, self.statuses = folder, fail_keys_prefix, statuses

        def __call__(self, body, key):
            os.makedirs(self.folder, exist_ok=True)
            marker = os.path.join(self.folder, key + ".tries")
            tries = int(open(marker).read()) if os.path.exists(marker) else 0
            with open(marker, "w") as f:
                f.write(str(tries + 1))
            if json.loads(body)[0]["PMID"] in self.prefix:
                status = self.statuses[min(tries, len(self.statuses) - 1)]
                if status is None:
                    raise OSError("connection reset")
                return status
            return 200

    def factory():
        return _Flaky(outbox, {1: None, 2: None}, [None, 503, 200])

    receipts = {r.batch_id: r for r in D.deliver(payloads, factory, os.path.join(scratch_dir, "receipts"),
                                                  max_attempts=2, backoff=0.0).collect()}
    assert set(receipts) == {1, 2, 3}
    assert receipts[3].status == 200 and receipts[3].attempts == 1
    assert receipts[1].status == 503 and receipts[1].attempts == 2
    assert receipts[1].key == D.payload_key('[{"PMID": 1}]')


def test_delivery_copies_one_payload_at_a_time(spark, scratch_dir):
    def factory():
        import tracemalloc

        def post(body, key):
            return 100 + tracemalloc.get_traced_memory()[1] // len(body)  # reports how many payloads were held at once

        tracemalloc.start()
        return post

    payloads = spark.range(30, numPartitions=1).select(F.col("id").alias("batch_id"), F.concat("id", F.repeat(F.lit("x"), 1_000_000)).alias("payload"))
    receipts = D.deliver(payloads, factory, os.path.join(scratch_dir, "receipts"), max_attempts=1)
    assert receipts.count() == 30 and receipts.agg(F.max("status")).first()[0] < 140  # the 30 received and a few more


def test_merging_works_alike_on_a_plain_path_and_a_uri(spark, scratch_dir):
    from citeflow.session import child_names
    from citeflow.sinks.index import KEYED_COLUMNS, merge_into_keyed

    kinds = {"pmid": "bigint", "date_revised": "date", "fetched_at": "timestamp"}
    row = spark.range(1).select(*[F.lit(1 if c == "pmid" else None).cast(kinds.get(c, "string")).alias(c) for c in KEYED_COLUMNS])
    for root in (f"{scratch_dir}/plain", f"file:{scratch_dir}/uri"):
        merge_into_keyed(spark, row, root)
        assert merge_into_keyed(spark, row, root).count() == 1
        assert {"v=0", "v=1"} <= set(child_names(spark, root))
    assert child_names(spark, f"{scratch_dir}/missing") == []
