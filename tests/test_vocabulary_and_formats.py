"""Descriptor mentions, the structure of records, journal titles per ISSN, and the restore from an archive."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from citeflow.operators import mentions, stats, structure, wire
from citeflow.plans import normalized, restore
from citeflow.sinks.archive import archive_runs

from records import BASE, edit

HEADINGS = "array<struct<ui:string,text:string,is_major:boolean>>"


def test_mentions_match_a_search_of_every_text_for_every_descriptor(spark):
    articles = [
        (1, "Heart Attack, heart attack!", "The heart-attack risk of the heart.", [("D1", "Heart Attack", True), ("D2", "heart", False)]),
        (2, "Heart", "", [("D1", "Heart", False), ("", "risk", False), ("D4", "--", False)]),
        (3, "risk risk risk", "Über-Risk OF attack", [("D5", "risk risk", False), ("D6", "über risk", False)]),
        (4, "", "attackheart", None),
        (5, None, "Risk of risk risk", []),
    ]
    complete = spark.createDataFrame(articles, f"pmid bigint, title string, abstract string, mesh_headings {HEADINGS}")
    found = {tuple(r) for r in mentions.tag_heading_mentions(mentions.token_rows(complete)).select("pmid", "ui", "n_title", "n_abstract", "assigned").collect()}

    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    vocabulary = {(ui, tuple(split(text))) for *_, headings in articles for ui, text, _ in headings or [] if ui and split(text)}
    expected = set()
    for pmid, title, abstract, headings in articles:
        for ui in {ui for ui, _ in vocabulary}:
            starts = [len({k for u, words in vocabulary if u == ui for k in range(len(t)) if tuple(t[k:k + len(words)]) == words}) for t in (split(title), split(abstract))]
            if any(starts):
                expected.add((pmid, ui, *starts, ui in {h[0] for h in headings or []}))
    assert found == expected and len(found) == 7


def test_no_headings_means_no_mentions(spark):
    complete = spark.createDataFrame([(1, "a", "b", None)], f"pmid bigint, title string, abstract string, mesh_headings {HEADINGS}")
    assert mentions.tag_heading_mentions(mentions.token_rows(complete)).count() == 0


def test_texts_are_not_shuffled_to_meet_a_small_vocabulary(spark, scratch_dir):
    words = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda k: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", k), F.lit(1_000_000)).cast("string")))
    heading = F.array(F.struct(F.lit("D1").alias("ui"), F.lit("Heart").alias("text"), F.lit(True).alias("is_major")))
    complete = spark.range(2000).select(F.col("id").alias("pmid"), F.lit("The heart").alias("title"), F.array_join(words, " ").alias("abstract"), heading.alias("mesh_headings"))
    tokens = mentions.token_rows(complete)
    tokens.write.parquet(f"{scratch_dir}/tokens")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # far less than the texts take, as with a large table
    try:
        found = mentions.tag_heading_mentions(spark.read.schema(tokens.schema).parquet(f"{scratch_dir}/tokens"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"BroadcastHashJoin \[phrase", plan) and not re.search(r"hashpartitioning\(phrase", plan)
        assert found.agg(F.count("*"), F.sum("n_title"), F.sum("n_abstract")).first() == (2000, 2000, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_structure_counts_paths_siblings_and_mixed_text(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [
        (day(2), "<R><a x='1'>t<b/> <b/></a><a> <b/> </a><!-- c --></R>"),
        (day(1), "<R><a/></R>"),
        (None, "<R y=''/>"),
        (day(9), "<R><lost></R>"),
        (day(9), None),
    ]
    found = structure.profile_record_structure(spark.createDataFrame(rows, "fetched_at timestamp, record string"), held=2)
    assert {r.path: tuple(r)[1:] for r in found.collect()} == {
        "R": (3, 3, 1, 0, day(1), day(2)),
        "R/@y": (1, 1, 1, 0, None, None),
        "R/a": (2, 3, 2, 1, day(1), day(2)),
        "R/a/@x": (1, 1, 1, 0, day(2), day(2)),
        "R/a/b": (1, 3, 2, 0, day(2), day(2)),
    }


def _titled(pmid: int, title: str) -> str:
    return edit('<PMID Version="1">101</PMID>', f'<PMID Version="1">{pmid}</PMID>', "Journal of Examples", title)


def test_issn_titles_come_from_the_latest_fetch_wherever_it_is_stored(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    raw = spark.createDataFrame(
        [(1, 1, day(1), _titled(1, "Old")), (2, 1, day(1), _titled(2, "Kept")), (3, 9, day(9), _titled(3, "kept"))],
        "pmid bigint, batch_id bigint, fetched_at timestamp, xml string")
    lost_its_end = _titled(2, "Damaged").replace("</PubmedArticle>", "")
    answers = [(2, 200, day(5), f"<PubmedArticleSet>{lost_its_end}{_titled(1, 'First')}{_titled(1, 'New')}</PubmedArticleSet>"),
               (3, 500, day(6), _titled(1, "Failed")), (4, 200, day(2), _titled(3, "Earlier")), (5, 200, day(7), None)]
    responses = spark.createDataFrame(answers, "batch_id bigint, status int, received_at timestamp, body string")
    current = normalized.current_of_all_fetches(raw, responses, ("publication",))
    found = stats.issn_title_conflicts(current.filter("is_complete"))
    assert sorted(tuple(r) for r in found.collect()) == [("0000-0019", t, 1, 3) for t in ("Kept", "New", "kept")]


def test_restore_keeps_the_newest_version_and_survives_damaged_files(spark, scratch_dir):
    from citeflow.operators.normalize import filter_complete, normalize_records

    day = lambda n: dt.date(2024, 1, n)
    later = edit("<Day>09</Day></DateRevised>", "<Day>20</Day></DateRevised>", "Role of <i>ABC1</i> in growth.", "Revised\n &quot;title&quot;.")
    other = _titled(102, "Other")
    raw = spark.createDataFrame([(day(1), 101, later), (day(2), 101, BASE), (day(2), 102, other), (day(3), 102, other), (day(4), 103, _titled(103, "Lost"))], "run_id date, pmid bigint, xml string")
    complete = filter_complete(normalize_records(raw, "2024-01-01", keep=("run_id",)))
    archive = os.path.join(scratch_dir, "archive")
    archive_runs(complete.select("run_id", "pmid", wire.wire_document("2024-01-01").alias("doc")), archive, 1)
    (name,) = [n for n in os.listdir(f"{archive}/files/run_id=2024-01-04/file_no=1") if n.startswith("part-")]
    damaged = f"{archive}/files/run_id=2024-01-04/file_no=1/{name}"
    with open(damaged, encoding="utf-8") as f:
        text = f.read()
    for folder, left in (("2024-01-05", text[: len(text) // 2]), ("2024-01-06", "")):  # cut off and empty copies, made up for the test
        os.makedirs(f"{archive}/files/run_id={folder}/file_no=1")
        with open(f"{archive}/files/run_id={folder}/file_no=1/part-0.txt", "w", encoding="utf-8") as f:
            f.write(left)

    rows = {r.pmid: r for r in restore.restore_index(spark, archive, f"{scratch_dir}/one").collect()}
    assert {k: r.run_date for k, r in rows.items()} == {101: day(1), 102: day(3), 103: day(4)}
    want = {(r.pmid, r.run_id): r for r in complete.collect()}
    for pmid, row in rows.items():
        archived = want[pmid, row.run_date]
        for column in ("title", "abstract", "language", "article_date", "date_created", "date_revised", "publication", "mesh_headings"):
            assert row[column] == archived[column], column
        assert [tuple(a) for a in row.authors] == [tuple(a)[:3] for a in archived.authors]
    unreadable = spark.read.parquet(f"{scratch_dir}/one/unreadable").collect()
    assert {r.file for r in unreadable} == {f"run_id=2024-01-0{n}/file_no=1/part-0.txt" for n in (5, 6)}
    again = restore.restore_index(spark, archive, f"{scratch_dir}/two").collect()
    assert {r.pmid: r for r in again} == rows
