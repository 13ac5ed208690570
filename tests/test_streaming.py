"""Incremental ingest across restarts, overlapping polls and late rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame

from citeflow.sinks import index as IX
from citeflow.sinks.delivery import FolderTransport
from citeflow.streaming import ingest as SI

from records import BASE, edit

NO_ABSTRACT = ("<Abstract>", "<Abstract><AbstractText/>", "We study <i>ABC1</i> loss.", "",
               "Growth fell (p&lt;0.05).", "")


def _record(pmid: int, with_abstract: bool = True) -> str:
    cell = edit('<PMID Version="1">101</PMID>', f'<PMID Version="1">{pmid}</PMID>')
    return cell if with_abstract else edit(*NO_ABSTRACT, base=cell)


def _write_day(folder: str, name: str, rows):
    table = pa.table({
        "pmid": pa.array([r[0] for r in rows], pa.int64()),
        "batch_id": pa.array([r[1] for r in rows], pa.int64()),
        "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "xml": pa.array([r[3] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, name))


def test_restart_overlap_and_late_rows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "source")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    day1 = dt.datetime(2024, 1, 10, 6, tzinfo=dt.timezone.utc)
    day2 = day1 + dt.timedelta(days=1)
    _write_day(src, "day1.parquet", [(1, 1, day1, _record(1)), (2, 1, day1, _record(2)),
                                     (4, 1, day1, _record(4, with_abstract=False))])
    SI.run_incremental_ingest(spark, src, out, ckpt)
    first = {r.pmid for r in SI.read_output(spark, out, "articles").collect()}
    assert first == {1, 2}

    _write_day(src, "day2.parquet", [(2, 2, day2, _record(2)), (3, 2, day2, _record(3)), (4, 2, day2, _record(4))])
    SI.run_incremental_ingest(spark, src, out, ckpt)
    rows = SI.read_output(spark, out, "articles").collect()
    assert sorted(r.pmid for r in rows) == [1, 2, 3, 4]
    by_id = {r.pmid: r for r in rows}
    assert by_id[2].fetched_at.date() == day1.date() and by_id[4].fetched_at.date() == day2.date()
    assert [r.pmid for r in SI.read_output(spark, out, "quarantine").collect()] == [4]

    # Nothing new: a rerun from the checkpoint adds nothing.
    SI.run_incremental_ingest(spark, src, out, ckpt)
    assert SI.read_output(spark, out, "articles").count() == 4

    late = day2 - dt.timedelta(days=5)
    _write_day(src, "day3.parquet", [(5, 3, late, _record(5)), (1, 3, day2 + dt.timedelta(days=1), _record(1))])
    SI.run_incremental_ingest(spark, src, out, ckpt)
    # The late row is set aside for inspection, and its article still counts.
    assert sorted(r.pmid for r in SI.read_output(spark, out, "articles").collect()) == [1, 2, 3, 4, 5]
    assert [r.pmid for r in SI.read_output(spark, out, "late").collect()] == [5]


def test_stream_upsert_matches_batch_merge(spark, scratch_dir):
    src = os.path.join(scratch_dir, "source")
    os.makedirs(src)
    t0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    revised = edit("<Day>09</Day></DateRevised>", "<Day>20</Day></DateRevised>",
                   "Role of <i>ABC1</i> in growth.", "Revised title.")
    _write_day(src, "a.parquet", [(101, 1, t0, revised)])
    _write_day(src, "b.parquet", [(101, 2, t0 + dt.timedelta(days=1), BASE)])
    root = os.path.join(scratch_dir, "keyed")
    SI.run_stream_upsert(spark, src, root, os.path.join(scratch_dir, "ckpt"), max_files_per_trigger=1)
    rows = IX.read_keyed(spark, root).collect()
    assert [(r.pmid, r.title) for r in rows] == [(101, "Revised title.")]


def test_late_arrival_replay_and_delivery_each_count_once(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, name) for name in ("source", "out", "ckpt"))
    outbox = os.path.join(scratch_dir, "outbox")
    os.makedirs(src)
    day = lambda n: dt.datetime(2024, 1, n, 6, tzinfo=dt.timezone.utc)
    run = lambda: SI.run_incremental_ingest(spark, f"file:{src}", f"file:{out}", ckpt, transport_factory=lambda: FolderTransport(outbox))
    _write_day(src, "a.parquet", [(1, 5, day(12), _record(1)), (2, 5, day(12), _record(2))])
    run()
    # An earlier fetch of article 1 arrives after a later one, within the three days.
    _write_day(src, "b.parquet", [(1, 4, day(10), _record(1)), (3, 6, day(13), _record(3))])
    run()

    def state():
        articles = SI.read_articles(spark, out)
        payloads = SI.read_output(spark, out, "receipts")
        return (
            sorted((r.pmid, r.fetched_at.day) for r in articles.collect()),
            sorted((r.fetch_day.day, r.new_articles) for r in SI.daily_new_counts(articles).collect()),
            sorted(map(str, payloads.select("key").collect())),
        )

    before = state()
    assert before[:2] == ([(1, 10), (2, 12), (3, 13)], [(10, 1), (12, 1), (13, 1)])
    assert len(before[2]) == 2
    # Without its commit, Spark runs the last micro-batch again.
    for name in ("1", ".1.crc"):
        if os.path.exists(os.path.join(ckpt, "articles", "commits", name)):
            os.remove(os.path.join(ckpt, "articles", "commits", name))
    run()
    assert state() == before


def test_late_rows_follow_file_order_however_files_are_batched(spark):
    day = lambda n: dt.datetime(2024, 1, n, 6)
    rows = [("a", 0, day(9)), ("a", 1, day(5)), ("a", 2, day(6)), ("a", 3, None), ("b", 0, day(4)), ("b", 1, day(10))]
    late = lambda some, newest: {tuple(r) for r in SI._behind(spark.createDataFrame(some, "_file string, _row bigint, fetched_at timestamp"), newest, "3 days").collect()}
    assert late(rows, None) == {("a", 1), ("b", 0)}
    assert late(rows[:4], None) | late(rows[4:], day(9)) == {("a", 1), ("b", 0)}


def test_any_batching_of_the_files_gives_one_result(spark, scratch_dir):
    src = os.path.join(scratch_dir, "source")
    os.makedirs(src)
    day = lambda n: dt.datetime(2024, 1, n, 6, tzinfo=dt.timezone.utc)
    files = [
        [(1, 9, day(20), _record(1)), (2, 9, day(20), _record(2, with_abstract=False)), (1, 9, day(20), _record(1))],
        [(1, 3, day(12), _record(1)), (2, 3, day(12), _record(2)), (3, 3, day(12), _record(3))],  # all late
        [(1, 2, day(12), _record(1)), (3, 10, day(21), _record(3)), (4, 10, day(21), "<PubmedArticle>")],
    ]
    for k, rows in enumerate(files):
        _write_day(src, f"{k}.parquet", rows)
        os.utime(os.path.join(src, f"{k}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))

    def outcome(per_trigger: int):
        out = os.path.join(scratch_dir, f"out-{per_trigger}")
        SI.run_incremental_ingest(spark, src, out, os.path.join(scratch_dir, f"ckpt-{per_trigger}"), max_files_per_trigger=per_trigger)
        pick = lambda df, *columns: sorted(map(tuple, df.select(*columns).collect()))
        return (
            pick(SI.read_articles(spark, out), "pmid", "fetched_at", "title", "abstract", "article_date", "n_headings"),
            pick(SI.read_output(spark, out, "quarantine"), "pmid", "batch_id", "reject_reason"),
            pick(SI.read_output(spark, out, "late"), "pmid", "batch_id"),
        )

    together = outcome(10)
    assert [(r[0], r[1].day) for r in together[0]] == [(1, 12), (2, 12), (3, 12)]
    assert [r[:2] for r in together[1]] == [(2, 9), (4, 10)]
    assert together[2] == [(1, 2), (1, 3), (2, 3), (3, 3)]
    assert outcome(1) == outcome(2) == together


def test_a_backlog_is_taken_in_micro_batches_of_bounded_size(spark, scratch_dir, monkeypatch):
    src, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    for k in range(3):
        _write_day(src, f"{k}.parquet", [(k, k, dt.datetime(2024, 1, 10 + k, tzinfo=dt.timezone.utc), _record(k))])
    monkeypatch.setattr(SI, "BYTES_PER_TRIGGER", 1)
    SI.run_late_rows(spark, src, out, os.path.join(scratch_dir, "ckpt"))
    assert len([n for n in os.listdir(os.path.join(out, "progress")) if n.startswith("batch=")]) == 3


def test_each_micro_batch_of_a_backlog_adds_its_articles(spark, scratch_dir, monkeypatch):
    src, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    for k in range(3):
        _write_day(src, f"{k}.parquet", [(k + 1, k, dt.datetime(2024, 1, 10 + k, tzinfo=dt.timezone.utc), _record(k + 1))])
    monkeypatch.setattr(SI, "BYTES_PER_TRIGGER", 1)
    SI.run_incremental_ingest(spark, src, out, os.path.join(scratch_dir, "ckpt"), transport_factory=lambda: FolderTransport(os.path.join(scratch_dir, "outbox")))
    written = SI.read_output(spark, out, "articles").select("batch", "pmid").collect()
    assert len({r.batch for r in written}) == 3 and sorted(r.pmid for r in written) == [1, 2, 3]
    receipts = SI.read_output(spark, out, "receipts").select("batch").collect()
    assert sorted(r.batch for r in receipts) == sorted({r.batch for r in written})
    days = SI.daily_new_counts(SI.read_articles(spark, out)).collect()
    assert sorted((r.fetch_day.day, r.new_articles) for r in days) == [(10, 1), (11, 1), (12, 1)]


def test_late_rows_are_found_without_keeping_texts_in_memory(spark, scratch_dir, monkeypatch):
    src, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    _write_day(src, "a.parquet", [(1, 1, day(20), "first"), (2, 1, day(10), "late"), (3, 1, day(19), "in time")])
    kept, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: (kept.append(df.columns), persist(df, *level))[1])
    SI.run_late_rows(spark, src, out, os.path.join(scratch_dir, "ckpt"))
    assert [(r.pmid, r.xml) for r in SI.read_output(spark, out, "late").collect()] == [(2, "late")]
    assert kept and all("xml" not in columns for columns in kept)
