"""Near-duplicates, source mixing, languages, likelihoods and vector search against brute force or held-out rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from citeflow.llm import classes, language, mixing, near_duplicates, nearest
from citeflow.session import ship_package


@pytest.fixture(autouse=True)
def _package(spark):
    ship_package(spark)


def _groups(texts):
    """Near-duplicate groups by comparing every pair."""
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def _near_copies(seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \n", "one two", "One TWO", "one two three four five", "\u00c9t\u00e9 un deux trois quatre", "\u00e9t\u00e9 un deux trois quatre"]
    shared = [word() for _ in range(40)]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([6, 30, 90]))] + (shared if draw.random() < 0.5 else [])
        for _ in range(draw.choice([1, 2, 9, 25])):
            copy = list(base)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    return texts + texts[:5]


@pytest.mark.parametrize("bounds", [{}, {"part_shingles": 500, "region_shingles": 800}])
def test_near_duplicates_equal_all_pairs(spark, bounds):
    texts = _near_copies(4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("uid", F.lit("x"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs, **bounds).collect()}
    assert got == _groups(texts)


def test_one_near_duplicate_stays_with_all_columns(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(3, text, "a"), (1, text + " x", "b"), (1, text + " x", "b"), (5, None, "c"), (None, "other words entirely", "d")], "doc_id bigint, text string, size string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["size"] for r in kept.collect()) == ["b", "c", "d"]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_targets_share_what_a_bound_takes_away():
    assert mixing.word_targets([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    assert mixing.word_targets([10, 100, 190], [5, 2, 1], 3) == [30.0, 180.0, 90.0]
    assert mixing.word_targets([0, 0], [5, 2], 3) == [0.0, 0.0]


def test_mix_meets_its_targets_and_repeats(spark):
    draw = random.Random(2)
    rows = [(k, "w " * draw.choice([0, 1, 30, 200, 900]), draw.choice(["a", "a", "a", "b", "B", None])) for k in range(3000)]
    rows += [(None, None, "a"), (7, rows[7][1], rows[7][2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("copies", F.lit("x"))
    mixed = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(7)).collect()
    key = lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["taken"])
    assert [(r["doc_id"], r["taken"]) for r in sorted(mixed, key=key)] == [(r["doc_id"], r["taken"]) for r in sorted(again, key=key)]
    assert len(mixed) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in mixed)
    taken, target = Counter(), {}
    for r in mixed:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())
    copies = Counter(r["doc_id"] for r in mixing.take_mixed(docs).collect())
    assert all(copies[r["doc_id"]] == r["copies"] for r in mixed if r["doc_id"] not in (None, 7))
    assert mixing.mix_sources(docs.limit(0)).count() == mixing.take_mixed(docs.limit(0)).count() == 0


def test_languages_are_right_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.learn_languages(docs.filter("doc_id % 4 != 2"))
    rows = language.identify_languages(docs.filter("doc_id % 4 = 2"), model).select("lang", "language.*").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("x", None)] * 3, "text string, lang string")
    model = language.learn_languages(docs)
    assert model.predict(None) == model.predict("") == model.predict("12 + 3!") == ("und", 0.0)
    assert model.predict("the dog and the cat")[0] == "en" and model.predict("\u0436")[0] in ("en", "fr")
    assert language.learn_languages(docs.limit(0)).predict("word") == ("und", 0.0)
    assert language.group_counts("ab" * 300_000).sum() == 3 * 600_000 - 3
    mixed = "Ein Satz, dann noch einer. " * 40
    assert (language.group_counts(mixed, piece=7) == language.group_counts(mixed)).all()


def test_copies_of_a_training_text_count_once(spark):
    texts = [("en", f"the house number {k} stands by the river") for k in range(30)] + [("de", f"das Haus Nummer {k} steht am Fluss") for k in range(30)]
    once = spark.createDataFrame(texts, "lang string, text string")
    copied = once.union(spark.createDataFrame(texts[:1] * 500, once.schema))
    one, other = (language.learn_languages(d) for d in (once, copied))
    assert np.array_equal(one.weights, other.weights) and one.predict("the river")[0] == "en"


def test_base_likelihood_and_normalised_classes(spark):
    texts = ["the cat sat", "The dog sat", None, "a cat ran", "", "the dog ran"] * 3
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, "the zebra", "cat"])], "doc_id bigint, text string, n_known string")
    model, counts = classes.fit_classes(docs.filter(F.col("doc_id") < len(texts)).select("text"), listed=3, clustered=2, n_classes=4)
    seen = Counter(w for t in texts for w in [*(t or "").lower().split(), ""])
    total, distinct = sum(seen.values()), len(seen)
    rows = {r["doc_id"]: r for r in classes.score_texts(docs, model, counts).collect()}
    assert len(rows) == len(texts) + 2
    for k, text in enumerate([*texts, "the zebra", "cat"]):
        tokens = [*(text or "").lower().split(), ""]
        assert (rows[k]["n_tokens"], rows[k]["n_known"], rows[k]["train_tokens"]) == (len(tokens), sum(seen[t] > 0 for t in tokens), total)
        assert rows[k]["base_score"] == pytest.approx(sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in tokens))
    assert model.class_tokens.sum() == total and model.class_words.sum() == distinct
    assert model.follows.sum() == total and (model.follows.sum(axis=0) == model.class_tokens).all()
    empty, none = classes.fit_classes(docs.limit(0).select("text"))
    assert classes.score_texts(docs.limit(3), empty, none).count() == 3


def test_frequent_words_are_not_picked_in_the_driver(spark, monkeypatch):
    texts = spark.range(2000).select(F.concat_ws(" ", F.lit("the word"), F.concat(F.lit("w"), "id")).alias("text"))
    collected, collect = [], type(texts).collect

    def counted(df):
        rows = collect(df)
        collected.append(len(rows))
        return rows

    monkeypatch.setattr(type(texts), "collect", counted)
    model, _ = classes.fit_classes(texts, listed=1500, clustered=8, n_classes=4)
    assert len(model.listed) == 1501 and list(model.listed)[:5] == [b"", b"the", b"word", b"w0", b"w1"]
    assert max(collected) < 100


def test_rare_words_join_the_class_of_words_with_the_same_neighbours(spark):
    # Made-up sentences: a rare verb stands where verbs do, a rare noun where nouns do, and their endings mislead.
    sentences = [f"the {noun} will {verb} the {other}" for noun in ("cat", "dog", "cow") for verb in ("see", "hear", "find") for other in ("cat", "dog", "cow")]
    texts = spark.createDataFrame([(t,) for t in [*sentences * 4, "the blorsee will quidog the cat", "the blorsee will quidog the cow"]], "text string")
    model, words = classes.fit_classes(texts, listed=9, clustered=8, n_classes=6)
    of = lambda w: model.word_classes[model.listed[w]] if w in model.listed else words.filter(F.col("hash") == F.xxhash64(F.lit(w))).first()["class"]
    assert of(b"quidog") in {of(w) for w in (b"see", b"hear", b"find")}
    assert of(b"blorsee") in {of(w) for w in (b"cat", b"dog", b"cow")}
    assert of(b"quidog") != of(b"blorsee")


def test_classes_predict_held_out_text_better_than_single_words(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model, counts = classes.fit_classes(docs.filter("doc_id % 7 != 2").select("text"))
    held = classes.score_texts(docs.filter("doc_id % 7 = 2"), model, counts).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = [v.tolist() for v in draw.normal(0, 0.3, (700, 8))] + [[0.1] * 8] * 20 + [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.5, -0.5]]
    table = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, score string")
    whole = {}
    for k, v in enumerate(vectors):
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[k] = np.array([math.floor(256 * x) for x in v] + [0] * (8 - len(v)))
    want = {}
    for q in (k for k in whole if k % 10 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want |= {(q, r + 1): (k, -s) for r, (s, k) in enumerate(best)}
    for bounds in ({}, {"tree_rows": 200, "block_rows": 30}):
        got = nearest.top_inner_products(table, F.col("vec_id") % 10 == 0, **bounds).collect()
        assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == want
    assert nearest.top_inner_products(table.limit(0), F.lit(True)).count() == 0
    assert nearest.top_inner_products(table.limit(1), F.lit(True)).count() == 0


def test_a_page_of_vectors_is_read_for_many_queries_at_once(monkeypatch):
    vectors = np.random.default_rng(1).integers(-200, 200, (3000, 6))
    tree = nearest.MTree(np.arange(3000), vectors, int((vectors * vectors).sum(axis=1).max()))
    reads, add = [], nearest.Found.add
    monkeypatch.setattr(nearest.Found, "add", lambda self, who, ids, page: (reads.append(len(who)), add(self, who, ids, page)))
    scores, ids = tree.search(np.arange(1000), vectors[:1000], 3)
    assert len(reads) < 1000
    products = vectors[:1000] @ vectors.T
    for q in range(1000):
        want = sorted((-s, i) for i, s in enumerate(products[q].tolist()) if i != q)[:3]
        assert [(-s, i) for s, i in zip(scores[q].tolist(), ids[q].tolist(), strict=True)] == want
