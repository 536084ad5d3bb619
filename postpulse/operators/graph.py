"""Repost and mention graphs: edges, PageRank and connected components.

Both iterative algorithms keep the graph as DataFrames, join it with the
current per-node values each round, and write each round's values as a
table in the shared folder: a round reads the previous values more than
once, so without the cut the plan would grow geometrically, and a lost
executor recomputes at most one round. Edges are de-duplicated (and weighted) before iterating, so a
hub account costs one row per distinct neighbour, not one per post; AQE
splits the hub's partition when it is still skewed.
"""

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.cleaning import CLEAN_POSTS_CTE
from postpulse.sources.store import RoundTables, stored

# Rounds between convergence tests; extra rounds past convergence only refine.
CHECK_EVERY = 3

def retweet_edges(clean: DataFrame) -> DataFrame:
    """(src reposting author, dst original author, n rows); self-reposts kept."""
    pairs = clean.select(
        F.col("screen_name").alias("src"),
        F.col("retweeted_status")["user"]["screen_name"].alias("dst"),
    ).filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    ``edges`` holds (src, dst, n) with src != dst. Runs until the largest
    change of any rank, relative to the rank, is below ``tol``; the change
    shrinks by ``damping`` each round, so this always ends.
    """
    if not 0.0 <= damping < 1.0 or tol <= 0.0:
        raise ValueError("damping must lie in [0, 1) and tol above 0")
    out_w = edges.groupBy("src").agg(F.sum("n").alias("_out"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("n") / F.col("_out")).alias("w"))
    rounds = RoundTables(edges.sparkSession, "pagerank")
    # Partitioned by source once: each round shuffles the ranks, not the edges.
    links = stored(links, "pagerank_links").repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    nodes = stored(nodes, "pagerank_nodes")
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select(F.col("node").alias("screen_name"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n_nodes
    ranks = rounds.write(nodes.select("node", F.lit(1.0 / n_nodes).alias("rank")))
    for step in itertools.count(1):
        contrib = links.join(ranks.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("w")).alias("_in")
        )
        # Mass that reached no edge (dangling nodes) is spread over all nodes;
        # ``passed`` is one aggregated row attached to every node.
        passed = contrib.agg(F.coalesce(F.sum("_in"), F.lit(0.0)).alias("_passed"))
        new = (
            ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
            .crossJoin(F.broadcast(passed))
            .select(
                "node",
                F.col("rank").alias("_old"),
                (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + (F.lit(1.0) - F.col("_passed")) / n_nodes))
                .alias("rank"),
            )
        )
        new = rounds.write(new)
        ranks = new.select("node", "rank")
        if step % CHECK_EVERY == 0:
            delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).first()[0]
            if delta is None or delta < tol:
                break
    links.unpersist()
    return ranks.select(F.col("node").alias("screen_name"), "rank")


def interaction_edges(clean: DataFrame) -> DataFrame:
    """Distinct undirected author links from reposts and mentions, as (a, b) pairs."""
    author = F.col("screen_name")
    reposts = clean.select(author.alias("a"), F.col("retweeted_status")["user"]["screen_name"].alias("b"))
    mentions = clean.select(author.alias("a"), F.explode("user_mentions").alias("_m")).select(
        "a", F.col("_m")["screen_name"].alias("b")
    )
    both = reposts.union(mentions).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node in each connected component of the (a, b) links.

    Each round a node takes the smallest label among its own and its
    neighbours', then that label's own label of the round before, which
    doubles the distance a label has travelled. Rounds go on until no label
    changes, however long the longest chain is.

    All joins sort both sides. A table of labels that just fits a broadcast
    takes many times its size in the driver's memory, in every round.
    """
    rounds = RoundTables(edges.sparkSession, "components")
    one_way = edges.filter(F.col("a") != F.col("b")).select("a", "b")
    links = stored(one_way.union(one_way.select("b", "a")).distinct(), "component_links")
    labels = rounds.write(links.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        near = (
            links.join(labels.select(F.col("node").alias("b"), "label").hint("merge"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("_near"))
        )
        best = labels.join(near.hint("merge"), "node").select(
            "node", F.col("label").alias("_old"), F.least("label", "_near").alias("_best")
        )
        hop = labels.select(F.col("node").alias("_best"), F.col("label").alias("_hop"))
        new = rounds.write(best.join(hop.hint("merge"), "_best").select("node", "_old", F.least("_best", "_hop").alias("label")))
        labels = new.select("node", "label")
        if new.filter(F.col("label") != F.col("_old")).isEmpty():
            return labels


def author_components(clean: DataFrame) -> DataFrame:
    """Every author on a repost or mention link with its component's smallest name."""
    edges = interaction_edges(clean)
    labels = connected_components(edges)
    # Names whose only link is to themselves form their own component.
    loners = edges.filter(F.col("a") == F.col("b")).select(F.col("a").alias("node")).join(
        labels, "node", "left_anti"
    ).select("node", F.col("node").alias("label"))
    out = labels.union(loners)
    return out.select(F.col("node").alias("screen_name"), F.col("label").alias("component"))


# Reference SQL (DuckDB) for the repost edges.
RETWEET_EDGES_SQL = "WITH " + CLEAN_POSTS_CTE + """
SELECT screen_name AS src, retweeted_status."user".screen_name AS dst, CAST(count(*) AS BIGINT) AS n
FROM clean WHERE screen_name IS NOT NULL AND retweeted_status."user".screen_name IS NOT NULL GROUP BY ALL"""
