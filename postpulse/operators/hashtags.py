"""Hashtag co-occurrence and topic clusters.

Clean posts carry fewer than ten tags, so each post yields at most 36 tag
pairs; pairs are counted with map-side combining.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.cleaning import CLEAN_POSTS_CTE
from postpulse.operators.graph import connected_components


def post_tag_sets(clean: DataFrame) -> DataFrame:
    """Each row's distinct non-null tag texts, sorted (case-sensitive)."""
    tags = F.array_sort(F.array_distinct(F.filter(F.col("hashtags")["text"], lambda t: t.isNotNull())))
    return clean.select(F.coalesce(tags, F.array().cast("array<string>")).alias("tags"))


def cooccurrence(clean: DataFrame) -> DataFrame:
    """(tag_a, tag_b, n): rows carrying both tags, tag_a < tag_b."""
    tags = F.col("tags")
    n = F.size(tags)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.slice(tags, i + 1, F.greatest(n - i, F.lit(1))),
                              lambda b: F.struct(F.element_at(tags, i).alias("tag_a"), b.alias("tag_b"))),
    ))
    sets = post_tag_sets(clean).filter(F.size("tags") >= 2)
    exploded = sets.select(F.explode(pairs).alias("_p")).select("_p.tag_a", "_p.tag_b")
    return exploded.filter(F.col("tag_a") < F.col("tag_b")).groupBy("tag_a", "tag_b").agg(
        F.count(F.lit(1)).alias("n")
    )


def log_likelihood_ratio(both: Column, a: Column, b: Column, total: Column) -> Column:
    """G-squared of two tags' independence: in ``both``, ``a`` and ``b`` of ``total`` posts stand both, the one and the other."""

    def cell(seen: Column, row: Column, column: Column) -> Column:
        # In doubles throughout, since products of counts can leave the range of long.
        return F.when(seen > 0, seen * (F.log(seen) + F.log(total) - F.log(row) - F.log(column))).otherwise(0.0)

    return 2 * (
        cell(both, a, b) + cell(a - both, a, total - b) + cell(b - both, total - a, b)
        + cell(total - a - b + both, total - a, total - b)
    )


def topic_clusters(clean: DataFrame, min_lift: float = 1.5, error: float = 0.05) -> DataFrame:
    """Tags grouped into topics: components of the graph of tags that belong together.

    Two tags are linked when their lift, n(a, b) * T / (n(a) * n(b)) over the
    T posts carrying tags, is at least ``min_lift`` (the tags meet more often
    than chance), and a log-likelihood ratio test finds that chance does not
    explain it. ``error`` bounds the probability of any false link among all
    pairs tested, so the test means the same for every number of posts.
    Output: ht, topic (the smallest tag of its cluster), n (posts carrying
    the tag) and size (tags in the topic). Tags without a link form their
    own topic.
    """
    sets = post_tag_sets(clean).filter(F.size("tags") > 0)
    counts = sets.select(F.explode("tags").alias("ht")).groupBy("ht").agg(F.count(F.lit(1)).alias("n"))
    total = sets.agg(F.count(F.lit(1)).alias("_posts"))
    pairs = cooccurrence(clean)
    lift = F.col("n") * F.col("_posts") / (F.col("na") * F.col("nb"))
    ratio = log_likelihood_ratio(*[F.col(c).cast("double") for c in ("n", "na", "nb", "_posts")])
    # Upper bound of the chi-squared tail with one degree of freedom, as a logarithm.
    chance = F.log(F.lit(2 / math.pi) / F.col("ratio")) / 2 - F.col("ratio") / 2
    mutual = (
        pairs
        .join(counts.select(F.col("ht").alias("tag_a"), F.col("n").alias("na")), "tag_a")
        .join(counts.select(F.col("ht").alias("tag_b"), F.col("n").alias("nb")), "tag_b")
        .crossJoin(F.broadcast(total))  # one row: the number of posts carrying tags
        .crossJoin(F.broadcast(pairs.agg(F.count(F.lit(1)).alias("_pairs"))))  # one row: the number of pairs tested
        .filter(lift >= min_lift)
        .withColumn("ratio", ratio)
        .filter((F.col("ratio") > 0) & (chance + F.log("_pairs") <= math.log(error)))
        .select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"))
    )
    labels = connected_components(mutual)
    topics = counts.join(labels.withColumnRenamed("node", "ht"), "ht", "left").select(
        "ht", F.coalesce("label", "ht").alias("topic"), "n"
    )
    sizes = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    return topics.join(sizes, "topic").select("ht", "topic", "n", "size")


# Reference SQL (DuckDB) for tag pairs.
HASHTAG_COOCCURRENCE_SQL = "WITH " + CLEAN_POSTS_CTE + """,
s AS (SELECT row_number() OVER () AS rid,
             list_distinct(list_filter(list_transform(hashtags, lambda h: h.text), lambda x: x IS NOT NULL)) AS tags
      FROM clean),
u AS (SELECT rid, unnest(tags) AS t FROM s)
SELECT a.t AS tag_a, b.t AS tag_b, CAST(count(*) AS BIGINT) AS n FROM u a JOIN u b ON a.rid = b.rid AND a.t < b.t
GROUP BY ALL"""
