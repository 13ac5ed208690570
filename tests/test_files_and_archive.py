"""Imports of article files and archives with a manifest, on records made up for the tests."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from citeflow.plans.imports import import_article_files
from citeflow.sinks import archive as A
from tests.records import edit


def _record(pmid):
    return edit('<PMID Version="1">101</PMID>', f"<PMID>{pmid}</PMID>")


def _folder(scratch_dir):
    folder = f"{scratch_dir}/files"
    os.makedirs(folder)
    whole = lambda *records: '<?xml version="1.0"?>\n<PubmedArticleSet>\n' + "\n".join(records) + "\n</PubmedArticleSet>\n"
    unclosed = _record(2)[:-400]
    texts = {
        "a.xml": whole(_record(1), unclosed, _record(3), "<PubmedBookArticle><PMID>8</PMID></PubmedBookArticle>", _record(4).replace("<Title>", "<Titel>"), _record(5)),
        "b.xml.gz": whole(*[_record(k) for k in range(100, 160)]),
        "c.xml": whole(*[_record(k) for k in range(200, 260)]),
        "none.xml": whole(),
        "cut.xml": whole(_record(6), _record(7))[:-400],
    }
    for name, text in texts.items():
        with (gzip.open if name.endswith(".gz") else open)(f"{folder}/{name}", "wt", encoding="utf-8") as file:
            file.write(text)
    return folder


@pytest.mark.parametrize("split_bytes", ["128m", "5000"])
def test_a_damaged_record_loses_no_neighbour(spark, scratch_dir, split_bytes):
    folder = _folder(scratch_dir)
    usual = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for c in usual:
        spark.conf.set(c, split_bytes)
    try:
        rows = import_article_files(spark, folder, f"{scratch_dir}/out").collect()
    finally:
        for c, value in usual.items():
            spark.conf.set(c, value)
    got = {}
    for r in sorted(rows, key=lambda r: (r["file"], r["seq"])):
        got.setdefault(r["file"], []).append((r["seq"], r["pmid"], r["reject_reason"]))
    bad = "malformed_xml"
    assert got["a.xml"] == [(0, 1, None), (1, None, bad), (2, 3, None), (3, None, bad), (4, 5, None)]
    assert got["b.xml.gz"] == [(k, 100 + k, None) for k in range(60)]
    assert got["c.xml"] == [(k, 200 + k, None) for k in range(60)]
    assert got["cut.xml"] == [(0, 6, None), (1, None, bad)]
    assert [r["file"] for r in spark.read.parquet(f"{scratch_dir}/out/empty_files").collect()] == ["none.xml"]
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 3
    assert spark.read.parquet(f"{scratch_dir}/out/articles").count() == 124


def test_a_missing_folder_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        import_article_files(spark, f"{scratch_dir}/nowhere", f"{scratch_dir}/out")


def test_every_document_is_in_one_archive_file(spark, scratch_dir):
    docs = [(run, pmid, json.dumps({"PMID": pmid, "articleTitle": "a\n[b]"})) for pmid in range(1, 1001) for run in [None if pmid % 3 == 0 else pmid % 2]]
    table = spark.createDataFrame(docs, "run_id bigint, pmid bigint, doc string").repartition(7)
    A.archive_runs(table, scratch_dir, 40)
    files = sorted(A.manifest(spark, scratch_dir).collect(), key=lambda r: (str(r["run_id"]), r["file_no"]))
    want = []
    for run in (0, 1, None):
        ids = [pmid for r, pmid, _ in docs if r == run]
        want += [(run, k // 40 + 1, len(ids[k:k + 40]), ids[k], ids[k:k + 40][-1]) for k in range(0, len(ids), 40)]
    assert [tuple(r) for r in files] == want
    assert A.archive_faults(spark, table, scratch_dir).count() == 0
    extra = table.unionByName(spark.createDataFrame([(1, 5000, "{}"), (1, 7, "{}")], table.schema))
    assert {tuple(r) for r in A.archive_faults(spark, extra, scratch_dir).collect()} == {(5000, 1, 0), (7, 2, 1)}


def test_archive_files_are_json_arrays(spark, scratch_dir):
    A.archive_runs(spark.createDataFrame([(7, 1, '{"PMID":1}'), (7, 2, '{"PMID":2}')], "run_id bigint, pmid bigint, doc string"), scratch_dir)
    folder = f"{scratch_dir}/files/run_id=7/file_no=1"
    (name,) = (n for n in os.listdir(folder) if n.startswith("part-"))
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        assert json.load(file) == [{"PMID": 1}, {"PMID": 2}]
