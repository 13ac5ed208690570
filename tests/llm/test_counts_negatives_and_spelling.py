"""Token counts, hard negatives and spelling variants against the tokenizer library and brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citeflow.llm import bpe, hard_negatives, spelling, token_counts
from citeflow.session import ship_package


@pytest.fixture(autouse=True)
def _package(spark):
    ship_package(spark)


ODD = [None, "", " ", "  two  spaces \n\n\t x", "It's 12345 o'clock", "a<|endoftext|>b <|endoftext|>", "été 日本語 \U0001F600‍", "\x00\x07   x", "z" * 3000, "word " * 5000]


def test_token_counts_equal_the_tokenizer(spark):
    spec = bpe.vocabulary()
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("abcXYZ 019'.,\nü中") for _ in range(draw.randrange(200))) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, n_tokens string")
    library = Tokenizer.from_str(spec)
    want = {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    rows = token_counts.count_tokens(docs, spec, limit=100).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == want
    assert all(r["over_limit"] == (r["n_tokens"] > 100) and r["n_bytes"] == len((texts[r["doc_id"]] or "").encode()) for r in rows)
    assert token_counts.count_tokens(docs.limit(0), spec).count() == 0


def test_very_long_texts_are_counted_in_the_same_way(monkeypatch):
    spec = bpe.vocabulary()
    counter = token_counts.TokenCounter(spec, token_counts.whole_tokens(spec))
    whole = [counter.count(t) for t in ODD]
    monkeypatch.setattr(token_counts, "STRETCH", 3)
    assert [counter.count(t) for t in ODD] == whole


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.whole_tokens('{"pre_tokenizer": null, "normalizer": null}')


def _negatives(rows, step):
    """Hard negatives by comparing every anchor with all rows."""
    whole = {k: (label, np.array([math.floor(256 * x) for x in v])) for k, v, label in rows if k is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, own) in whole.items():
        if a % step:
            continue
        ranked = sorted((-int(own @ v), k, other) for k, (other, v) in whole.items() if k != a)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:3]
            found |= {(a, positive, n + 1, k, -score, -s) for n, (s, k, _) in enumerate(fits)}
    return found


@pytest.mark.parametrize("bounds", [{}, {"tree_rows": 300, "block_rows": 20}])
def test_hard_negatives_equal_brute_force(spark, bounds):
    draw = np.random.default_rng(3)
    rows = [(k, v.tolist(), int(draw.integers(4))) for k, v in enumerate(draw.normal(0.05, 0.3, (900, 6)))]
    rows += [(k, [0.25] * 6, k % 3) for k in range(900, 1200)]  # equal vectors, so all their scores tie
    rows += [(1200, None, 1), (1210, [1.0] * 6, None), (1220, [1.0] * 5 + [None], 1), (1230, [float("nan")] * 6, 2), (None, [1.0] * 6, 2), (1240, [0.5] * 6, 77), rows[10], rows[11]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, label int, score string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **bounds).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _negatives(rows, 10)


def test_no_anchors_no_negatives(spark):
    table = spark.createDataFrame([(1, [0.5], 1), (2, [0.5], 2)], "vec_id bigint, embedding array<double>, label int")
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 9).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[k:] == b[k + 1:])


@pytest.mark.parametrize("common", [0, 3, 32])
def test_spelling_variants_equal_all_pairs(spark, common):
    draw = random.Random(common)
    letters = "abcé"
    base = ["".join(draw.choice(letters) for _ in range(draw.choice([5, 6, 7, 11]))) for _ in range(60)] + ["aaaaa", "aaaaaa", "ababababab"]
    texts = [None, "", "12 + 3", "x" * 3000 + " " + "x" * 3001]
    for word in base:
        texts += [f"{word.upper() if draw.random() < 0.3 and word.isascii() else word}, "] * draw.choice([1, 3, 4, 9, 30])
        for _ in range(3):
            k = draw.randrange(len(word))
            typo = word[:k] + draw.choice(["", draw.choice(letters), word[k] + draw.choice(letters)]) + word[k + 1:]
            texts += [typo] * draw.choice([1, 3, 7])
    docs = spark.createDataFrame([(t, "x") for t in texts + texts[3:4] * 2], "text string, word string")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts + texts[3:4] * 2 for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and _one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs, common=common).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_no_words_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
