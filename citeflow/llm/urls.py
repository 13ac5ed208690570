"""URL rules applied by a sorted sweep over reversed host names.

A host's labels in reverse order (``com,example,blog,``) sort all subdomains
right behind their domain, so a rule's host becomes an interval of keys, and
the intervals of several rules are nested or apart, never overlapping. URLs
and interval bounds are sorted together; a running ``last`` value carries the
stack of the rules that are open at each URL. Of those whose path begins the
URL's path, the longest decides.

Built-in expressions only. URLs are dealt over ``slices`` of every top label,
so that one very large host is swept by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RULES_SCHEMA = "host string, path string, verdict string"
_END = "\U0010ffff"  # sorts behind every label


def host_of(url: Column) -> Column:
    """The part behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without it."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The part behind the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def url_rules(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table of ``(host, path, verdict)`` rules."""
    return spark.createDataFrame(rules, RULES_SCHEMA)


def _bounds(rules: DataFrame) -> DataFrame:
    """A row where each rule's interval opens and one where it closes, with the stack of rules open from there on.

    The rules around a rule are found by joining its host's own suffixes to
    the hosts that have rules: a few rows for each rule.
    """
    clean = rules.filter("host is not null and path is not null and verdict is not null")
    hosts = clean.groupBy(_reversed(F.col("host")).alias("key")).agg(
        F.sort_array(F.collect_set(F.struct(F.length(F.concat("host", "path")).alias("size"), "host", "path", "verdict"))).alias("own")
    )
    labels = F.split(F.col("key"), r"\.")
    ends = F.sequence(F.lit(1), F.size(labels) - 1)
    around = hosts.select("key", F.explode(F.transform(ends, lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))).alias("outer"))
    nested = around.join(hosts.select(F.col("key").alias("outer"), "own"), "outer").groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("open"),
        F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("own")))).alias("rest"),
    )
    return nested.select(F.explode(F.array(
        F.struct(F.col("key"), F.col("open").alias("stack")),
        F.struct(F.concat("key", F.lit(_END)).alias("key"), F.col("rest").alias("stack")),
    )).alias("bound")).select("bound.*")


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow", slices: int | None = None) -> DataFrame:
    """The verdict on every URL: ``key, host, path, rule, verdict``.

    A rule fits its host and all subdomains if the URL's path begins with the
    rule's path. The longest fitting rule wins (equally long: the one that
    sorts last). ``rule`` is its host and path; it is null if none fits, and
    ``default`` is then the verdict. URLs that are null or have no ``://``
    have an empty host and path. Repeated rows are each judged; an empty rule
    table leaves every URL to the default; other columns are ignored.

    ``slices`` (default: the session's shuffle partitions) is how many tasks
    may share the URLs of one top-level label.
    """
    spark = pages.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    swept = pages.select(
        F.struct(F.col(key).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).alias("page"),
        F.pmod(F.xxhash64(F.col(key), F.col(url)), F.lit(slices)).cast("int").alias("slice"),
    ).select("page", "slice", _reversed(F.col("page.host")).alias("key"))
    bounds = _bounds(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    both = swept.unionByName(bounds, allowMissingColumns=True)
    top = F.substring_index("key", ".", 1)
    sweep = Window.partitionBy(top, "slice").orderBy("key", F.col("page").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stack = F.last("stack", ignorenulls=True).over(sweep)
    fitting = F.filter("stack", lambda r: F.startswith(F.col("page.path"), r["path"]))
    return (
        both.withColumn("stack", stack).filter(F.col("page").isNotNull())
        .select("page", F.array_max(fitting).alias("best"))
        .select(
            F.col("page.id").alias(key), "page.host", "page.path",
            F.concat("best.host", "best.path").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
