"""Duplicate detection and graph components against brute-force answers."""

from __future__ import annotations

import itertools
import random
import re

from citeflow.operators import duplicates as DU
from citeflow.operators import graph as G


def _tokens(text):
    return re.findall(r"[^\W_]+", text.lower())


def _jaccard(a, b):
    sa = {" ".join(t) for t in zip(*[_tokens(a)[i:] for i in range(5)])}
    sb = {" ".join(t) for t in zip(*[_tokens(b)[i:] for i in range(5)])}
    return len(sa & sb) / len(sa | sb)


def _abstracts():
    # Invented word soup: a few base texts, edited copies, exact copies and short texts.
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    bases = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(6)]
    out = []
    for i, b in enumerate(bases):
        out.append(b)
        toks = b.split()
        toks[rng.randrange(len(toks))] = "changed"
        out.append(" ".join(toks))
        out.append(b.upper())
        if i % 2:
            toks = b.split()
            for _ in range(8):
                toks[rng.randrange(len(toks))] = "edit"
            out.append(" ".join(toks))
    out += ["too short text", "", "w1 w2 w3 w4 w5"]
    return out


def test_near_duplicates_match_brute_force(spark):
    texts = _abstracts()
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "pmid bigint, abstract string")
    got = {(r.pmid_a, r.pmid_b): r.jaccard for r in DU.near_duplicate_abstracts(df, 0.8).collect()}
    want = {}
    for (i, a), (j, b) in itertools.combinations(enumerate(texts, start=1), 2):
        if len(_tokens(a)) >= 5 and len(_tokens(b)) >= 5:
            s = _jaccard(a, b)
            if s >= 0.8:
                want[(i, j)] = s
    assert set(got) <= set(want)
    for pair, s in got.items():
        assert abs(s - want[pair]) < 1e-12
    strong = {p for p, s in want.items() if s >= 0.9}
    assert len(strong & set(got)) >= 0.95 * len(strong)


def test_exact_duplicates(spark):
    df = spark.createDataFrame([(1, "A  b"), (2, "a b"), (3, "c"), (4, ""), (5, "")], "pmid bigint, abstract string")
    got = sorted(tuple(r) for r in DU.exact_duplicate_abstracts(df).collect())
    assert got == [(1, 1, 2), (2, 1, 2)]


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(80)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)] + [(f"c{i}", f"c{i + 1}") for i in range(30)]
    parent = {n: n for n in nodes + [f"c{i}" for i in range(31)]}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    node_df = spark.createDataFrame([(n,) for n in parent], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in G.connected_components(node_df, edge_df).collect()}
    assert got == want
