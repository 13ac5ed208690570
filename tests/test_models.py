"""Learned and inferred outputs: heading suggestions and author disambiguation.

Heading suggestions are judged on held-out articles against the baseline of
always suggesting the most frequent training headings. Author disambiguation
is compared with a brute-force union-find over the same evidence rules.
"""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F
from citeflow.operators import suggest as SG


def _recall(pairs, truth):
    hits = sum(1 for p in truth if p in pairs)
    return hits / len(truth) if truth else 0.0


def _labelled_corpus():
    """Invented articles whose headings follow from topic words, plus odd rows.

    Forty headings with skewed frequency; each heading owns five topic words, and
    an article's text mixes the topic words of its headings with common noise
    words. Odd rows: no headings, a null title, an empty abstract, a heading
    repeated within one article.
    """
    rng = random.Random(11)
    noise = [f"common{i}" for i in range(60)]
    topics = {f"H{h}": [f"topic{h}x{j}" for j in range(5)] for h in range(40)}
    weights = [40 - h for h in range(40)]
    rows = []
    for pmid in range(1, 2001):
        labels = sorted(set(rng.choices(list(topics), weights=weights, k=rng.randint(1, 3))))
        words = [w for u in labels for w in rng.sample(topics[u], 3)] + rng.sample(noise, 20)
        rng.shuffle(words)
        heads = [{"ui": u} for u in labels]
        if pmid % 97 == 0:
            heads = []
        if pmid % 89 == 0:
            heads = heads + heads[:1]
        title = None if pmid % 83 == 0 else " ".join(words[:6])
        abstract = "" if pmid % 79 == 0 else " ".join(words[6:])
        rows.append({"pmid": pmid, "title": title, "abstract": abstract, "mesh_headings": heads})
    return rows


_CORPUS_SCHEMA = "pmid bigint, title string, abstract string, mesh_headings array<struct<ui: string>>"


def test_heading_suggestions_beat_popular_headings(spark):
    complete = spark.createDataFrame(_labelled_corpus(), _CORPUS_SCHEMA).cache()
    rows = SG.heading_suggestions(complete).collect()

    terms = SG.article_terms(complete).filter(F.size("labels") > 0)
    held = {r.pmid: set(r.labels) for r in terms.filter(SG.held_out(F.col("pmid"))).collect()}
    train = terms.filter(~SG.held_out(F.col("pmid")))
    _, candidates = SG.train_heading_model(train)
    cand = {r.ui: r.n_u for r in candidates.collect()}
    assert held and cand

    # Shape: held-out articles only, ranks 1..n without gaps, at most 5, scores in [0, 1].
    by_pmid = defaultdict(list)
    for r in rows:
        by_pmid[r.pmid].append(r)
    assert set(by_pmid) == set(held)
    for rs in by_pmid.values():
        assert sorted(r.rank for r in rs) == list(range(1, len(rs) + 1)) and len(rs) <= 5
        assert all(0.0 <= r.score <= 1.0 for r in rs)
        ordered = sorted(rs, key=lambda r: r.rank)
        assert all(a.score >= b.score for a, b in zip(ordered, ordered[1:]))

    truth = [(p, u) for p, labels in held.items() for u in labels if u in cand]
    suggested = {(r.pmid, r.ui) for r in rows}
    popular = sorted(cand, key=lambda u: (-cand[u], u))[:5]
    baseline = {(p, u) for p in held for u in popular}
    assert _recall(suggested, truth) >= 1.5 * _recall(baseline, truth)


def test_heading_suggestions_do_not_see_held_out_labels(spark):
    complete = spark.createDataFrame(_labelled_corpus(), _CORPUS_SCHEMA)
    # Rename every heading of the held-out articles; a model that never reads
    # them must give the same suggestions.
    renamed = complete.withColumn(
        "mesh_headings",
        F.when(
            SG.held_out(F.col("pmid")),
            F.transform("mesh_headings", lambda h: h.withField("ui", F.concat(F.lit("X"), h["ui"]))),
        ).otherwise(F.col("mesh_headings")),
    )
    before = sorted(SG.heading_suggestions(complete).select("pmid", "rank", "ui", "score").collect())
    after = sorted(SG.heading_suggestions(renamed).select("pmid", "rank", "ui", "score").collect())
    assert before and [r[:3] for r in before] == [r[:3] for r in after]
    assert all(abs(a.score - b.score) < 1e-9 for a, b in zip(before, after))


def _article(pmid, issn, authors, headings):
    return {
        "pmid": pmid,
        "article_date": None,
        "publication": {"issn_number": issn},
        "authors": [{"last_name": ln, "initials": ini, "affiliations": affs} for ln, ini, affs in authors],
        "mesh_headings": [{"ui": u} for u in headings],
    }


_SCHEMA = (
    "pmid bigint, article_date date, publication struct<issn_number: string>, "
    "authors array<struct<last_name: string, initials: string, affiliations: array<string>>>, "
    "mesh_headings array<struct<ui: string>>"
)


def _brute_force(articles):
    """Union-find over occurrences of one key that share a coauthor, affiliation or (journal, heading)."""
    occ = []
    for a in articles:
        keys = {f"{ln.strip().lower()}|{ini.strip().lower()}" for ln, ini, _ in a["raw_authors"] if ln.strip()}
        for pos, (ln, ini, affs) in enumerate(a["raw_authors"]):
            if not ln.strip():
                continue
            key = f"{ln.strip().lower()}|{ini.strip().lower()}"
            ev = {("co", k) for k in keys if k != key}
            ev |= {("aff", " ".join(x.lower().split()).rstrip(".")) for x in affs}
            if a["issn"] is not None:
                ev |= {("jh", a["issn"], u) for u in a["headings"]}
            occ.append((f"{a['pmid']}:{pos}", key, a["pmid"], ev))
    parent = {o[0]: o[0] for o in occ}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (oi, ki, _, ei) in enumerate(occ):
        for oj, kj, _, ej in occ[i + 1:]:
            if ki == kj and ei & ej:
                parent[find(oi)] = find(oj)
    groups = defaultdict(set)
    for o, _, _, _ in occ:
        groups[find(o)].add(o)
    return {frozenset(g) for g in groups.values()}


def test_blocks_pass_on_only_the_best_headings(spark):
    # Made-up weights: every token speaks for every heading, so articles times headings would be 6,000 rows.
    weights = spark.createDataFrame([(t, f"H{u:03}", float((t * 7 + u * 13) % 50 + 1)) for t in range(20) for u in range(200)], "token bigint, ui string, w double")
    test = spark.createDataFrame([(p, [p % 20, (p + 3) % 20, 99]) for p in range(30)] + [(50, [99]), (51, [])], "pmid bigint, toks array<bigint>")
    got = defaultdict(list)
    for r in SG._scored(test, weights, 2).collect():
        got[r.pmid].append((-r.raw, r.ui))
    assert set(got) == set(range(30)) and sum(map(len, got.values())) <= 30 * 2 * 24
    for p, rows in got.items():
        every = sorted((-sum(float((t * 7 + u * 13) % 50 + 1) for t in (p % 20, (p + 3) % 20)), f"H{u:03}") for u in range(200))
        assert sorted(rows)[:2] == every[:2]
