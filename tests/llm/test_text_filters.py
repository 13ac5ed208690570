"""Quality rules, URL rules, personal data, tokens and line deduplication on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import pytest

from citeflow.llm import bpe, lines, privacy, quality, urls
from citeflow.session import ship_package

PROSE = " ".join(f"word{k} flows{k} gently{k} onward{k}" for k in range(30))


@pytest.fixture(autouse=True)
def _package(spark):
    ship_package(spark)


def _docs(spark, texts, **more):
    rows = [(k, t, *(v[k] for v in more.values())) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id bigint", "text string", *(f"{c} string" for c in more)]))


def test_measures_count_words_symbols_repeats_and_lines():
    m = dict(zip(quality.MEASURES, quality.measure_text("a b c x a b c\n\nsame line\nsame line\u00a0#|"), strict=True))
    assert m["n_words"] == 11 and m["n_symbols"] == 2 and m["n_repeat_words"] == 6 and m["n_dup_lines"] == 0
    assert quality.measure_text(None)[0] == 0 and quality.measure_text("")[0] == 0
    assert quality.measure_text("é é\né é\n")[1] == 4 and quality.measure_text("é é\né é\n")[4] == 1


def test_ledger_policies_and_ablation(spark):
    texts = [PROSE, None, "", "too short", "spam " * 80, " ".join(f"w{k}# |" for k in range(60)), PROSE, PROSE.upper()]
    docs = _docs(spark, texts, ledger=["old"] * len(texts), failed=["x"] * len(texts))
    ledger = quality.rule_ledger(docs)
    kept = {r["doc_id"] for r in ledger.filter(quality.passes("web-text-1")).collect()}
    assert kept == {0, 6}
    assert {r["doc_id"] for r in quality.keep_passing(docs).collect()} == kept
    assert quality.keep_passing(docs).columns == docs.columns
    cost = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.rule_ablation(ledger, "web-text-1").collect()}
    assert cost["too_short"] == (3, 3) and cost["capitals"] == (1, 1) and cost["repeated_words"][0] == 1
    assert quality.rule_ledger(docs.limit(0)).count() == 0
    assert {r["n_failed"] for r in quality.rule_ablation(ledger.limit(0), "web-text-1").collect()} == {0}


def _judged(url, rules):
    """The same verdict by trying every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h, p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[1] + best[2], best[3] if best else "allow"


def test_url_sweep_equals_trying_every_rule(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.example.net", "/en/x", "block"), ("example.net", "/", "allow")]
    draw = random.Random(3)
    hosts = ["net", "example.net", "EXAMPLE.net", "a.example.net", "b.a.example.net", "example-x.net", "myexample.net", "x.org", "example.com", "com", "", "a..net"]
    found = [None, "", "no host", "ftp://", "http://net?x=/", "http://a.net#/", "x://y://example.net/en/"]
    found += [f"http://{draw.choice(hosts)}{draw.choice(['', '/', '/en/', '/en/x/1', '/de/', '/fr/1?q', '/EN/'])}" for _ in range(300)]
    pages = spark.createDataFrame([(k, u, "own") for k, u in enumerate(found + found[:20])], "page_id bigint, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(pages, urls.url_rules(spark, rules)).collect()}
    assert got == {k: _judged(u, rules) for k, u in enumerate(found + found[:20])}
    assert urls.judge_urls(pages.limit(0), urls.url_rules(spark, rules)).count() == 0
    assert {r["verdict"] for r in urls.judge_urls(pages, urls.url_rules(spark, [])).collect()} == {"allow"}


def _plain_spans(text):
    """Every kind's pattern as it is defined, one search after the other."""
    digits = lambda m: "".join(c for c in m if c in "0123456789")
    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and privacy.luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (pattern, holds) in enumerate(tests) for m in re.finditer(pattern, text) if holds(m[0]))


def test_personal_patterns_match_their_plain_form():
    rng = random.Random(5)
    found = 0
    for alphabet in ("ab1@.. -_", "0123456789.. ", "0011.", "+0123456789 -()", "a@.é1 \n+"):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randrange(40)))
            spans = privacy.personal_spans(text)
            assert spans == _plain_spans(text), text
            found += len(spans)
    assert found > 1000


def test_long_runs_and_many_spans_take_linear_time():
    start = time.perf_counter()
    long = "1" * 300_000 + ".2 " + "a" * 300_000 + " x@y.zz " + "0" * 5000 + "1.2.3.4"
    assert [k for _, k, _ in privacy.personal_spans(long)] == [0, 1]
    text = "call me at x@y.zz " * 20_000
    assert sum(1 for _ in privacy._beside(text, privacy.personal_spans(text), 5)) > 20_000
    assert time.perf_counter() - start < 20


def test_personal_patterns():
    # Addresses and numbers are made up for the test.
    text = "mail a.b@x-y.example.org, 10.0.0.256 or 10.0.0.25; card 4111 1111-1111 1111, call +1 (234) 555-0199."
    assert [(text[s:e], privacy.KINDS[k]) for s, k, e in privacy.personal_spans(text)] == [
        ("a.b@x-y.example.org", "email"), ("10.0.0.25", "ip"), ("4111 1111-1111 1111", "card"), ("+1 (234) 555-0199", "phone"),
    ]
    assert privacy.personal_spans(None) == privacy.personal_spans("") == []


def test_telling_terms_are_marked_beside_their_entity(spark):
    # Names and addresses are made up for the test.
    texts = [f"note{k} from Zorblatt about topic{k} z@example.org seen near place{k}" for k in range(4)]
    texts += [f"the report{k} of the week and the month z{k}@example.org" for k in range(20)] + [None, "", "x" * 100_000] + [" ".join(f"w{i}" for i in range(5000))]
    found = {r["doc_id"]: [(s["label"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]] for r in privacy.find_personal_data(_docs(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert found[0] == [("term", "Zorblatt"), ("email", "z@example.org")] or ("term", "Zorblatt") in found[0]
    assert not any(label == "term" for k in range(4, len(texts)) for label, _ in found[k])


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR is not set")
    own = tokenizers.Tokenizer.from_file(path)
    draw = random.Random(5)
    texts = ["", "a" * 5000, "<|endoftext|> x<|endoftext|>", "  two  spaces \n\n and\ttabs ", "it's \u00a0 \x1c\u2003 end "]
    texts += ["".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(0x20, 0x250), draw.randrange(0x3000, 0x9000), draw.randrange(0x1F300, 0x1F700), 32, 10])) for _ in range(80)) for _ in range(300)]
    texts += ["".join(draw.choice("abehst  \n'.") for _ in range(60)) for _ in range(300)]
    got = {r["doc_id"]: tuple(r)[1:] for r in bpe.token_digests(_docs(spark, [*texts, None]), bpe.vocabulary(path)).collect()}
    for k, text in enumerate([*texts, ""]):
        ids = own.encode(text, add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        decoded = own.decode(ids, skip_special_tokens=False).encode()
        assert got[k] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()), repr(text[:50])


def test_repeated_lines_keep_the_first(spark):
    base = "This licence line is repeated in very many documents of the corpus"
    near = base.replace("very many", "many")
    texts = [f"Own text of the first document here\n{base}", f"{near}\nSomething else that stands only here", f"{base}\n}}\n}}", None, "", "}\n}", base]
    docs = _docs(spark, texts, kept_id=["x"] * len(texts), line_no=["y"] * len(texts))
    found = {(r["doc_id"], r["line_no"]): (r["kept_id"], r["kept_line_no"]) for r in lines.repeated_lines(docs).collect()}
    assert found == {(1, 0): (0, 1), (2, 0): (0, 1), (6, 0): (0, 1)}
    left = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs).collect()}
    assert left == {0: texts[0], 1: "Something else that stands only here", 2: "}\n}", 3: None, 4: "", 5: "}\n}"}
    assert lines.drop_repeated_lines(docs).columns == docs.columns
    assert lines.repeated_lines(docs.limit(0)).count() == 0


def test_nearly_equal_lines_are_found(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9)))
    texts = []
    for _ in range(150):
        line = [word() for _ in range(30)]
        changed = list(line)
        changed[draw.randrange(30)] = word()
        texts += [" ".join(line), " ".join(changed)]
    found = {(r["kept_id"], r["doc_id"]) for r in lines.repeated_lines(_docs(spark, texts)).collect()}
    assert found <= {(k, k + 1) for k in range(0, len(texts), 2)}
    assert len(found) >= 0.95 * len(texts) / 2


def test_variants_of_one_line_form_one_group(spark):
    draw = random.Random(3)
    base = "".join(draw.choice("abcdefghij    ") for _ in range(300))
    texts = []
    for _ in range(400):  # each is close to the base, but hardly any to each other
        changed = list(base)
        for k in draw.sample(range(300), 6):
            changed[k] = "Z"
        texts.append("".join(changed))
    shingles = lambda line: {line[k:k + 5] for k in range(len(line) - 4)}
    own = shingles(base)
    close = {k for k, line in enumerate(texts) if len(own & shingles(line)) >= 0.8 * len(own | shingles(line))}
    rows = lines.repeated_lines(_docs(spark, [*texts, base])).collect()
    groups = {r["doc_id"]: r["kept_id"] for r in rows}
    largest = max(Counter(groups.values()).values())
    assert len(close) > 150 and largest > 0.5 * len(close)


def test_short_lines_repeat_too(spark):
    texts = ["Yes.\nA line that is long enough to be told apart\n}", "Yes.\nA line that is long enough to be told apart", "No.\n}"]
    assert {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(_docs(spark, texts)).collect()} == {0: texts[0], 2: texts[2]}


def test_lines_without_spaces_are_compared_whole(spark):
    draw = random.Random(7)
    texts = []
    for _ in range(40):
        line = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(120))
        texts += [line, "前" + line[1:]]
    found = {(r["kept_id"], r["doc_id"]) for r in lines.repeated_lines(_docs(spark, texts)).collect()}
    assert found <= {(k, k + 1) for k in range(0, len(texts), 2)} and len(found) >= 38


def test_names_seen_once_or_twice_are_marked(spark):
    # Names and addresses are made up for the test.
    texts = ["ask Quimbly at q@example.org", "ask Vandrosk at v@example.org", "the week Vandrosk and v@example.org"]
    texts += ["ask at the week and so on " * 40] * 5
    found = {r["doc_id"]: {texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["label"] == "term"} for r in privacy.find_personal_data(_docs(spark, texts)).collect()}
    assert found == {0: {"Quimbly"}, 1: {"Vandrosk"}, 2: {"Vandrosk"}} | {k: set() for k in range(3, 8)}


def test_telling_terms_are_marked_and_removed_everywhere(spark):
    # The name and address are made up for the test.
    texts = ["ask Quimbly at q@example.org", "see Quimbly (q@example.org)", "then (Quimbly) left", None, *["ask at the see then left " * 40] * 5]
    docs = _docs(spark, texts)
    assert {r["doc_id"]: r["text"] for r in privacy.remove_personal_data(docs).collect()} == dict(enumerate(["ask [term] at [email]", "see [term] ([email])", "then ([term]) left", *texts[3:]]))
    assert "then () left" in {r["text"] for r in privacy.remove_personal_data(docs, general=False).collect()}
