"""Sketch-based estimates within their promised error bounds."""

import math

from pyspark.sql import functions as F

from conftest import sf_dir
from postpulse.operators import approx, rankings, timeseries
from postpulse.plans import jobs
from postpulse.sources import tables


def test_distinct_authors_within_five_percent(spark):
    posts = tables.read_posts(spark, sf_dir("sf0.01")).select(
        F.col("user.screen_name").alias("screen_name"), "created_at")
    timed = timeseries.with_post_time(posts).filter(F.col("screen_name").isNotNull())
    exact = {r.day: r.n for r in timed.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("screen_name").alias("n")).collect()}
    got = {r.day: r.authors for r in approx.distinct_authors_daily(timed).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_report_every_heavy_tag(spark):
    tags = rankings.explode_hashtags(jobs._clean(spark, sf_dir("sf0.01"))).filter(F.col("ht").isNotNull())
    total = tags.count()
    exact = {r.ht: r["count"] for r in tags.groupBy("ht").count().collect()}
    got = {r.ht: r.est for r in approx.heavy_hitters(tags).collect()}
    assert {h for h, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[h] >= 0.005 * total and abs(e - exact[h]) <= 0.02 * exact[h] for h, e in got.items())


def test_follower_quantiles_within_one_percent_of_rank(spark):
    clean = jobs._clean(spark, sf_dir("sf0.01"))
    values = sorted(r.followers_count for r in clean.filter(F.col("followers_count").isNotNull()).collect())
    n = len(values)
    for r in approx.follower_quantiles(clean).collect():
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_sampled_polarity_is_seeded_and_close(spark):
    scores = jobs._author_scores(spark, sf_dir("sf0.01")).cache()
    first = {r.sentiment: r.share for r in approx.sampled_polarity(scores, seed=5).collect()}
    again = {r.sentiment: r.share for r in approx.sampled_polarity(scores.repartition(3), seed=5).collect()}
    assert first == again
    rated = [r.rating for r in scores.filter(F.col("rating").isNotNull()).collect()]
    n = len(rated)
    exact = {"positive": sum(x > 0 for x in rated) / n, "negative": sum(x < 0 for x in rated) / n,
             "neutral": sum(x == 0 for x in rated) / n}
    for k, p in exact.items():
        assert abs(first[k] - p) <= 4 * math.sqrt(p * (1 - p) / (0.1 * n)) + 0.01
