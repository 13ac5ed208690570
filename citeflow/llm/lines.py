"""Removing lines that repeat across documents, exactly or nearly.

A line's signature comes from its character shingles: eight characters from
every position, hashed. Five reorderings of the hashes each give their smallest
one, which makes a MinHash sketch. Any three of these five make a band, so two
lines that share three of their smallest hashes become candidates. Candidates are checked by the exact Jaccard
similarity of all their five-character shingles, and union-find over the
confirmed pairs gives groups, each of which keeps its first line.

Built-in expressions only. Equal lines are merged before anything is dealt by
signature. A band first links each line to its neighbour and to the band's
first line, which joins most copies at little cost. In bands whose lines are
then still in several groups, all lines of different groups are compared, in
blocks that are dealt out evenly. The groups are thus those that comparing all
pairs of every band would give.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeflow.llm.common import fresh_name, written
from citeflow.operators.graph import connected_components

SKETCH = [f"least{k}" for k in range(5)]
BLOCK = 128  # lines of a band that are compared with as many others at a time


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id, line_no, line, hash`` of every line with a letter or digit."""
    found = docs.select(F.col(key).alias("id"), F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))
    return found.filter(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("hash", F.xxhash64("line"))


def _signed(lines: DataFrame) -> DataFrame:
    """``hash, n`` and the sketch of every distinct line, which stands ``n`` times in all texts.

    In UTF-16 a character has two bytes (rare ones four), so a shingle is 16
    bytes from an even place. With a row for each shingle Spark compiles the
    loop, which takes a fourth of the time that array functions need.
    """
    units = lines.select("hash", F.encode("line", "UTF-16BE").alias("units"))
    places = F.explode(F.sequence(F.lit(1), F.greatest(F.length("units") - 15, F.lit(1)), F.lit(2)))
    shingles = units.select("hash", "units", places.alias("place")).select("hash", "place", F.xxhash64(F.substring(F.col("units"), F.col("place"), F.lit(16))).alias("shingle"))
    least = [F.min(F.col("shingle").bitwiseXOR(F.xxhash64(F.lit(k)))).alias(c) for k, c in enumerate(SKETCH)]
    return shingles.groupBy("hash").agg(F.count_if(F.col("place") == 1).alias("n"), *least)


def _bands() -> Column:
    """A hash of every three of a sketch's hashes."""
    return F.array(*[F.xxhash64(F.lit(k), *three) for k, three in enumerate(combinations(SKETCH, 3))])


def _shingles(line: Column) -> Column:
    """Hashes of the distinct runs of five characters."""
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(r"(?s)(?=(.{5}))"), F.lit(1)), lambda s: F.xxhash64(s)))


def _enough(own: Column, others: Column, percent: int) -> Column:
    """Whether two sets of shingles have ``percent`` % in common. Sets of too different sizes cannot."""
    n, m = F.size(own), F.size(others)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * F.size(F.array_intersect(own, others)) >= percent * (n + m))


def _alike(line: Column, other: Column, percent: int) -> Column:
    """Whether two lines have ``percent`` % of their shingles in common."""
    # As the element of an array, each line's shingles are cut once, however often the comparison names them.
    both = F.array(F.struct(_shingles(line).alias("own"), _shingles(other).alias("others")))
    return F.exists(both, lambda b: _enough(b["own"], b["others"], percent))


def _missed_links(met: DataFrame, linked: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between groups that have alike lines in one band: ``src, dst``, both labels of groups.

    ``met`` has the lines of each band but for the first, which they name;
    ``linked`` the groups so far; ``texts`` the lines. Bands of up to three
    lines have had all their pairs compared.
    """
    lines = met.select("band", F.explode(F.when(F.col("place") == 2, F.array("hash", "first")).otherwise(F.array("hash"))).alias("hash"))
    lines = lines.join(linked, "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    bands = lines.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("hash")).alias("members"),
    ).filter("n > 3 and low != high")
    # Copies share several bands: of bands with the same lines, one is enough.
    bands = bands.groupBy("members", "n").agg(F.min("band").alias("band")).select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    crowded = lines.join(bands, "band").join(texts, "hash").withColumn("block", F.pmod(F.xxhash64("hash", "band"), "blocks").cast("int"))
    blocks = written(crowded.groupBy("band", "blocks", "block").agg(F.collect_list(F.struct("hash", "component", "line")).alias("lines")), "line-blocks")

    # Every two blocks of a band meet in a row of their own, and every block meets itself.
    dealt = blocks.select("band", "block", "lines", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    meeting = dealt.groupBy("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(F.collect_list("lines").alias("sides"))
    cut = F.transform("sides", lambda side: F.transform(side, lambda x: F.struct(x["hash"].alias("hash"), x["component"].alias("component"), _shingles(x["line"]).alias("shingles"))))

    def compare(sides: Column) -> Column:
        def partners(own: Column) -> Column:
            others = F.filter(F.element_at(sides, -1), lambda x: (x["component"] != own["component"]) & _enough(own["shingles"], x["shingles"], percent))
            return F.transform(F.array_distinct(F.transform(others, lambda x: x["component"])), lambda c: F.concat_ws(":", own["component"], c))

        return F.flatten(F.transform(F.element_at(sides, 1), partners))

    # Two groups have many alike lines, but one link is enough for them.
    links = meeting.select(F.explode(F.array_distinct(F.flatten(F.transform(F.array(cut), compare)))).alias("link")).distinct()
    ends = F.split("link", ":")
    return links.select(ends[0].cast("bigint").alias("src"), ends[1].cast("bigint").alias("dst"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Every line that repeats an earlier one: ``key, line_no`` and the line that stays, ``kept_id, kept_line_no``.

    Lines repeat each other if they are equal or have ``percent`` % of their
    shingles in common, also by way of other lines. The first by ID and line
    number stays. Short lines count like long ones. Only lines without a letter
    or digit are left alone: a bracket repeats without being a copy. Null and
    empty texts have no lines. Repeated rows count as one document. An empty table
    gives no rows.
    """
    lines = _lines(docs, key, text)
    distinct = written(_signed(lines), "distinct-lines")

    banded = distinct.select("hash", F.explode(_bands()).alias("band"))
    order = Window.partitionBy("band").orderBy("hash")
    met = written(banded.select(
        "band", "hash", F.lag("hash").over(order).alias("before"), F.first("hash").over(order).alias("first"), F.row_number().over(order).alias("place"),
    ).filter("place > 1"), "line-bands")
    pairs = written(met.select("hash", F.explode(F.array_distinct(F.array("before", "first"))).alias("other")).distinct(), "line-pairs")

    wanted = pairs.select(F.explode(F.array("hash", "other")).alias("hash")).distinct()
    # Pairs carry the lines themselves: their shingles would take several times the room.
    texts = written(lines.select("hash", "line").join(wanted, "hash", "left_semi").dropDuplicates(["hash"]), "line-texts")
    both = pairs.join(texts, "hash").join(texts.select(F.col("hash").alias("other"), F.col("line").alias("other_line")), "other")
    edges = written(both.filter(_alike(F.col("line"), F.col("other_line"), percent)).select(F.col("hash").alias("src"), F.col("other").alias("dst")), "line-links")
    linked = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges).withColumnRenamed("node", "hash")

    links = written(_missed_links(met, linked, texts, percent), "group-links")
    merged = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links).select(F.col("node").alias("component"), F.col("component").alias("merged"))

    known = distinct.select("hash", "n").join(linked, "hash", "left").withColumn("in_group", F.col("component").isNotNull())
    grouped = known.withColumn("component", F.coalesce("component", "hash")).join(merged, "component", "left")
    repeated = grouped.filter("in_group or merged is not null or n > 1").select("hash", F.coalesce("merged", "component").alias("group"))
    places = written(lines.select("id", "line_no", "hash").join(repeated, "hash").select("id", "line_no", "group"), "line-places")
    first = places.groupBy("group").agg(F.min(F.struct("id", "line_no")).alias("kept"))
    return places.join(first, "group").filter(~F.struct("id", "line_no").eqNullSafe(F.col("kept"))).select(
        F.col("id").alias(key), "line_no", F.col("kept.id").alias("kept_id"), F.col("kept.line_no").alias("kept_line_no"),
    )


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds. A document that loses all its words that way goes."""
    other, cut = fresh_name(docs, "cut_id"), fresh_name(docs, "cut_lines")
    gone = repeated_lines(docs, key, text, percent).groupBy(F.col(key).alias(other)).agg(F.collect_set("line_no").alias(cut))
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda line, k: ~F.array_contains(F.col(cut), k)), "\n")
    joined = docs.join(gone, F.col(key).eqNullSafe(F.col(other)), "left")
    return joined.withColumn(text, F.when(F.col(cut).isNull(), F.col(text)).otherwise(kept)).filter(
        F.col(cut).isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")
    ).select(*docs.columns)
