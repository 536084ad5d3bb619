"""Sketch-based and sampled estimates.

All of these aggregate with bounded per-task state: HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles, and counts with
map-side combining for heavy hitters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.timeparse import utc_day
from postpulse.operators.sentiment import POLARITY_CLASSES


def distinct_authors_daily(timed_posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct authors per UTC day (HyperLogLog++, relative std. dev. ``rsd``)."""
    rows = timed_posts.filter(F.col("screen_name").isNotNull())
    return rows.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("screen_name", rsd).cast("double").alias("authors")
    )


def heavy_hitters(tags: DataFrame, share: float = 0.01) -> DataFrame:
    """Tags holding at least ``share`` of all occurrences, with their counts.

    Counting per tag combines map-side, so a dominant tag costs one row per
    task before the shuffle; the total is one aggregated row broadcast back.
    The counts are exact, which meets any error bound on the estimate.
    """
    rows = tags.filter(F.col("ht").isNotNull())
    counts = rows.groupBy("ht").agg(F.count(F.lit(1)).alias("_c"))
    total = rows.agg(F.count(F.lit(1)).alias("_t"))
    # ``total`` is a single aggregated row: the join attaches one number to each tag.
    return counts.crossJoin(F.broadcast(total)).filter(F.col("_c") >= F.col("_t") * share).select(
        "ht", F.col("_c").cast("double").alias("est")
    )


def follower_quantiles(clean: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of followers_count (rank error about 1/accuracy of the rows)."""
    values = clean.filter(F.col("followers_count").isNotNull())
    summary = values.agg(F.percentile_approx("followers_count", list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return summary.select(F.explode(pairs).alias("_p")).select(
        F.col("_p")["q"].alias("q"), F.col("_p")["value"].cast("int").alias("value")
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key with probability ``fraction``, decided by a seeded hash of the key.

    The same seed keeps the same keys however the data is partitioned.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return df.filter(bucket < F.lit(int(fraction * 1_000_000)))


def sampled_polarity(scores: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Polarity shares of scored authors estimated from a seeded sample of authors."""
    scored = scores.filter(F.col("rating").isNotNull())
    sample = sample_by_key(scored, "screen_name", fraction, seed)
    counts = sample.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("rating") > 0).alias("positive"),
        F.count_if(F.col("rating") < 0).alias("negative"),
        F.count_if(F.col("rating") == 0).alias("neutral"),
    )
    long = counts.unpivot("_n", POLARITY_CLASSES, "sentiment", "_k")
    return long.select(
        "sentiment",
        F.when(F.col("_n") > 0, F.col("_k") / F.col("_n")).otherwise(F.lit(0.0)).alias("share"),
    )
