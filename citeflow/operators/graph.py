"""Connected components over edge tables, and the coauthor graph.

Components are found by minimum-label contraction. Every node starts as its
own representative. Each round, every representative that still has an edge
maps to the smallest of itself and its neighbours, and that map is followed
twice more (pointer jumping). Then nodes take their representative's new
label, and the edge table is rewritten onto representatives with self-loops
removed. Each round merges every representative that is not a local minimum,
so the edge table shrinks quickly. The loop stops when it is empty. The
smallest node of a component never maps elsewhere, so it ends up as the
component's label.

Rounds are joins and partial ``groupBy`` aggregations. Each round's labels
and edges are written as Parquet tables in the session's shared folder and
read back, so lineage stays short, a lost executor does not replay earlier
rounds, and the optimizer starts each round from a plain scan.
(``checkpoint()`` would keep the constraints of the plan it cut, and those
grow with every round of nested ``least`` expressions.)

Articles contribute star edges (each author to the article's smallest author
key) rather than every pair, which connects the same nodes with a number of
edges linear in the authors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.operators.stats import article_author_sets
from citeflow.session import new_run_dir


def _follow(step: DataFrame) -> DataFrame:
    """Compose a ``node -> to`` map with itself (nodes missing from it map to themselves)."""
    nxt = step.select(F.col("node").alias("_n"), F.col("to").alias("_t"))
    return step.join(nxt, F.col("to") == F.col("_n"), "left").select(
        "node", F.coalesce("_t", "to").alias("to")
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100, jumps: int = 2) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src, dst`` (either
    direction). Returns ``node, component``.
    """
    spark = nodes.sparkSession
    work = new_run_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = written(both.filter(F.col("src") != F.col("dst")).distinct(), "edges-0")
    labels = written(nodes.select("node").distinct().withColumn("label", F.col("node")), "labels-0")
    for n in range(1, max_rounds + 1):
        if both.limit(1).count() == 0:
            break
        step = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_m")).select(
            "node", F.least("node", "_m").alias("to")
        )
        for _ in range(jumps):
            step = _follow(step)
        step = written(step, f"map-{n}")
        labels = written(
            labels.join(step.select(F.col("node").alias("label"), "to"), "label", "left").select(
                "node", F.coalesce("to", "label").alias("label")
            ),
            f"labels-{n}",
        )
        src_map = step.select(F.col("node").alias("src"), F.col("to").alias("_s"))
        dst_map = step.select(F.col("node").alias("dst"), F.col("to").alias("_d"))
        both = written(
            both.join(src_map, "src", "left").join(dst_map, "dst", "left").select(
                F.coalesce("_s", "src").alias("src"), F.coalesce("_d", "dst").alias("dst")
            ).filter(F.col("src") != F.col("dst")).distinct(),
            f"edges-{n}",
        )
    else:
        if both.limit(1).count():
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return labels.withColumnRenamed("label", "component")


def coauthor_components(complete: DataFrame, max_authors: int = 100) -> DataFrame:
    """Components of the coauthor graph: ``author_key, component, size``.

    Every author key of a complete article is a node; articles with more than
    ``max_authors`` distinct keys add no edges.
    """
    sets = article_author_sets(complete)
    nodes = sets.select(F.explode("keys").alias("node"))
    linked = sets.filter((F.size("keys") > 1) & (F.size("keys") <= max_authors))
    edges = linked.select(F.element_at("keys", 1).alias("src"), F.explode(F.slice("keys", 2, max_authors)).alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("author_key"), "component", "size")
