"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was
measured and one bit for each rule that failed. A policy is a named set of
rules: changing it, or asking what a rule costs, reads the ledger only and
never the texts.

Rules that a percentage decides are compared in whole numbers, so that the
verdict is the same on every machine.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.llm.common import fresh_name, words

SYMBOLS = "#*$%&|<>"
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals", "n_letter_words",
)


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text (all 0 for a null or empty one).

    ``n_repeat_words`` counts the words that lie in a window of three words
    found twice or more in the text. Lines without a word are not counted,
    and a line is a duplicate when an earlier line equals it.
    """
    found = words(text)
    if not found:
        return (0, 0, sum(map((text or "").count, SYMBOLS))) + (0,) * (len(MEASURES) - 3)
    windows = list(zip(found, found[1:], found[2:], strict=False))
    times = Counter(windows)
    n_repeat = 0
    if len(times) < len(windows):
        inside = np.zeros(len(found), bool)
        again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
        for shift in range(3):
            inside[shift:shift + len(windows)] |= again
        n_repeat = int(inside.sum())
    lines = [line for line in text.split("\n") if line.encode().split()]
    distinct = Counter(found)
    letters = capitals = letter_words = 0
    for word, n in distinct.items():
        chars = word.decode()
        own = len(chars) if chars.isalpha() else sum(map(str.isalpha, chars))
        letters += n * own
        letter_words += n * (own > 0)
        if not chars.islower():
            capitals += n * sum(map(str.isupper, chars))
    return (
        len(found), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
        len(lines), len(lines) - len(set(lines)), n_repeat, letters, capitals, letter_words,
    )


def _measured(text: Column) -> Column:
    @F.arrow_udf("struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([measure_text(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(MEASURES))], names=list(MEASURES))

    return measure(text)


def rules(m: Column) -> dict[str, Column]:
    """Each rule's name and when it fails, over a struct of measures. A rule's place in this order is its bit."""
    share = lambda part, whole, percent: 100 * m[part] > percent * m[whole]
    return {
        "too_short": m["n_words"] < 50,
        "repeated_words": share("n_repeat_words", "n_words", 50),
        "word_length": (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 10 * m["n_words"]),
        "symbols": share("n_symbols", "n_words", 10),
        "repeated_lines": share("n_dup_lines", "n_lines", 30),
        "few_letters": 100 * m["n_letter_words"] < 80 * m["n_words"],
        "capitals": share("n_capitals", "n_letters", 50),
    }


RULE_NAMES = ("too_short", "repeated_words", "word_length", "symbols", "repeated_lines", "few_letters", "capitals")
#: Policies by version: the rules that reject a document.
POLICIES = {
    "length-and-repetition-1": RULE_NAMES[:2],
    "web-text-1": RULE_NAMES,
}


def rule_mask(names: Iterable[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << RULE_NAMES.index(name) for name in set(names))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus a struct ``ledger``: the measures and ``failed``, the bits of the failed rules.

    A null or empty text has no words and fails ``too_short``. Rows stay as
    they are, repeated ones too. A column already named ``ledger`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "ledger")]
    measured = docs.select(*kept, _measured(F.col(text)).alias("ledger"))
    failed = F.lit(0).cast("bigint")
    for bit, (_, fails) in enumerate(rules(F.col("ledger")).items()):
        failed = failed.bitwiseOR(F.when(fails, F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint"))
    return measured.withColumn("ledger", F.struct("ledger.*", failed.alias("failed")))


def passes(policy: str, ledger: str = "ledger") -> Column:
    """Whether a ledger row has none of the policy's rules failed."""
    return F.col(f"{ledger}.failed").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: ``rule, n_failed, n_only`` (documents that only this rule rejects).

    Documents are first counted by their failure bits, so the shuffle carries
    one row per combination of rules. An empty ledger gives zeros.
    """
    mask = rule_mask(POLICIES[policy])
    bits = F.col("ledger.failed").bitwiseAND(F.lit(mask)).alias("bits")
    counts = ledger.select(bits).groupBy("bits").agg(F.count(F.lit(1)).alias("n"))
    per_rule = [
        F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(bit)) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("n"))), F.lit(0)).alias("n_only"),
        )
        for name in POLICIES[policy]
        for bit in [rule_mask([name])]
    ]
    return counts.agg(F.array(*per_rule).alias("rules")).select(F.inline("rules"))


def keep_passing(docs: DataFrame, policy: str = "web-text-1", text: str = "text") -> DataFrame:
    """The documents that a policy keeps, with all their columns and whole texts."""
    name = fresh_name(docs, "ledger")
    held = docs.withColumn(name, _measured(F.col(text)))
    fails = rules(F.col(name))
    for rule in POLICIES[policy]:
        held = held.filter(~fails[rule])
    return held.drop(name)
