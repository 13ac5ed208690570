"""Grouping spelling variants: words that differ by one inserted, deleted or replaced letter.

Words are searched by grams of variable length. A gram dictionary is built from
the words themselves: a run of two letters is extended letter by letter while
more than ``common`` places hold it, up to five letters. Rare runs thus stay
short, and lists of words under a gram stay short too.

Each word is read as a ring, its end joined to its beginning by a mark, so that
a gram starts at every letter. One edit affects only grams that cover its
place. From the rarest grams on, each word therefore takes as many as it needs
for any single edit to leave one of them whole: mostly two that don't overlap.
Every near word is in the list of one of these, at the same distance from the
word's beginning or end. Merging just these lists and checking the edit
distance of what they hold finds all near words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.llm.common import written

RUN = r"[A-Za-zÀ-ÿ]+"
#: The longest gram. Words must have as many letters at least, or one edit could affect all of their grams.
LONGEST = 5


def count_words(docs: DataFrame, text: str = "text", shortest: int = LONGEST, least: int = 3) -> DataFrame:
    """``word, n``: runs of Latin letters with A-Z lower-cased, ``shortest`` letters or more, that occur ``least`` times in all texts."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(RUN), F.lit(0))).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = runs.filter(F.length("run") >= shortest).groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= least)


def _gram_dictionary(places: DataFrame, common: int) -> DataFrame:
    """For every run of five letters the gram that stands for it, and how many places hold that gram: ``run, gram, held``."""
    runs = places.groupBy("run").agg(F.count(F.lit(1)).alias("n5"))
    for length in range(2, LONGEST):
        start = F.substring("run", 1, length)
        held = runs.groupBy(start.alias("start")).agg(F.sum("n5").alias(f"n{length}"))
        runs = runs.join(held, start == F.col("start")).drop("start")
    pruned = F.coalesce(*[F.when(F.col(f"n{q}") <= common, F.struct(F.substring("run", 1, q).alias("gram"), F.col(f"n{q}").alias("held"))) for q in range(2, LONGEST)],
                        F.struct(F.col("run").alias("gram"), F.col("n5").alias("held")))
    return runs.select("run", F.inline(F.array(pruned)))


def _apart(a: Column, b: Column, around: Column) -> Column:
    """Whether two grams of a ring of ``around`` places have no place in common."""
    return (F.pmod(b["place"] - a["place"], around) >= a["size"]) & (F.pmod(a["place"] - b["place"], around) >= b["size"])


def near_words(words: DataFrame, common: int = 32) -> DataFrame:
    """``word, near, near_n``: all pairs of words one edit apart, in both directions. Needs words of five letters or more, each once."""
    ring = F.concat("word", F.lit("$"), F.substring("word", 1, LONGEST - 1))
    places = written(words.select("word", F.posexplode(F.regexp_extract_all(ring, F.lit("(?=(.{5}))"), F.lit(1))).alias("place", "run")), "gram-places")
    grams = written(places.join(_gram_dictionary(places, common), "run").select("word", "place", "gram", "held"), "word-grams")

    whole = grams.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("held", "place", F.length("gram").alias("size"), "gram"))).alias("all"))
    rarest = F.element_at("all", 1)
    second = F.get(F.filter("all", lambda g: _apart(rarest, g, F.size("all"))), F.lit(0))
    chosen = whole.select("word", F.explode(F.when(second.isNotNull(), F.array(rarest, second)).otherwise(F.col("all"))).alias("g")).select("word", "g.place", "g.gram")

    other = grams.select("gram", F.col("word").alias("near"), F.col("place").alias("near_place"))
    shift, longer = F.col("near_place") - F.col("place"), F.length("near") - F.length("word")
    aligned = F.abs(longer) <= 1, (shift == 0) | (shift == longer)
    met = chosen.join(other, "gram").filter(aligned[0] & aligned[1] & (F.levenshtein("word", "near", 1) == 1))
    return met.select("word", "near").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the steps from a word to its form end. Each round doubles the steps taken."""
    while True:
        after = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = written(forms.select("word", "root").join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if not forms.filter("moved").limit(1).count():
            return forms.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", common: int = 32) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of five letters or more with three occurrences.

    A word's form is the near word with most occurrences (the first in
    code-point order if several have), provided it has at least twice as many
    as the word; otherwise null. The root follows forms to the last. A word
    without a form is its own root. Null and empty texts have no words.
    Repeated rows count as often as they stand there; an empty table gives no rows.
    """
    words = written(count_words(docs, text), "words")
    pairs = near_words(words, common).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    known = words.join(best, "word", "left")
    accepted = -F.col("best.order") >= 2 * F.col("n")
    found = written(known.select(
        "word", F.when(accepted, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(accepted, -F.col("best.order")).alias("form_n"),
    ), "word-forms")
    roots = _roots(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
