"""What stood out in the feed: surges of posting, and how far single posts spread."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.timeparse import post_time
from postpulse.operators.sentiment import score_posts
from postpulse.operators.timeseries import TIMED_CLEAN_CTE
from postpulse.sources.store import stored

WINDOW_SECONDS = 15 * 60
# A window is judged against the mean of this many windows before it: one day.
WINDOWS_BEFORE = 96
SURGE_FACTOR = 2


def _surging_windows(rows: DataFrame) -> DataFrame:
    """(window, n, surge): windows with unusually many rows; adjacent ones share a ``surge``.

    The windows with rows are compared in one task. Their number depends on
    the time that the posts span, not on the number of posts.
    """
    counts = rows.groupBy("window").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.orderBy("window")
    judged = counts.select(
        "window", "n",
        F.coalesce(F.sum("n").over(in_order.rangeBetween(-WINDOWS_BEFORE, -1)), F.lit(0)).alias("before"),
        F.min("window").over(in_order).alias("first"),
    )
    surging = judged.filter(
        (F.col("window") - F.col("first") >= WINDOWS_BEFORE)
        & (F.col("n") * WINDOWS_BEFORE > F.col("before") * SURGE_FACTOR)
    )
    return surging.select("window", "n", (F.col("window") - F.row_number().over(in_order)).alias("surge"))


def posting_surges(timed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(surge_start, surge_end, n_posts, top_ht, rating) for each time posting surged.

    A fifteen-minute window surges when it has more than twice the mean rows
    of the day before it; the first day of the data is not judged. ``top_ht``
    is the surge's most used tag and ``rating`` the mean of its rated tokens.
    """
    rows = timed.select(F.floor(F.unix_seconds("ts") / WINDOW_SECONDS).alias("window"), "hashtags", "text")
    windows = stored(_surging_windows(rows), "surging_windows")
    inside = rows.join(windows.select("window", "surge"), "window")
    tags = inside.select("surge", F.explode(F.col("hashtags")["text"]).alias("ht")).filter(F.col("ht").isNotNull())
    top = tags.groupBy("surge", "ht").agg(F.count(F.lit(1)).alias("n")).groupBy("surge").agg(
        F.min(F.struct(-F.col("n"), "ht"))["ht"].alias("top_ht")
    )
    mood = score_posts(inside.select("surge", "text"), lexicon).groupBy("surge").agg(
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("rating")
    )
    surges = windows.groupBy("surge").agg(
        F.timestamp_seconds(F.min("window") * WINDOW_SECONDS).alias("surge_start"),
        F.timestamp_seconds((F.max("window") + 1) * WINDOW_SECONDS).alias("surge_end"),
        F.sum("n").alias("n_posts"),
    )
    return surges.join(top, "surge", "left").join(mood, "surge", "left").drop("surge")


def repost_spread(clean: DataFrame) -> DataFrame:
    """How often, by how many authors and over what time each original post was reposted.

    ``clean`` also has created_at and retweet_count. The feed names no id of
    the original, so an original is its author's name and its text. Repeated
    deliveries of a repost count once.
    """
    original = F.col("retweeted_status")
    reposts = clean.select(
        original["user"]["screen_name"].alias("screen_name"), original["text"].alias("text"),
        "id", F.col("screen_name").alias("_by"), post_time(F.col("created_at")).alias("_ts"), "retweet_count",
    ).filter(F.col("screen_name").isNotNull() & F.col("text").isNotNull())
    return reposts.groupBy("screen_name", "text").agg(
        F.count_distinct("id").alias("n_reposts"), F.count_distinct("_by").alias("n_authors"),
        F.min("_ts").alias("first_repost"), F.max("_ts").alias("last_repost"),
        F.max("retweet_count").alias("retweet_count"),
    )


# Reference SQL (DuckDB).
POSTING_SURGES_SQL = "WITH " + TIMED_CLEAN_CTE + """,
p AS MATERIALIZED (SELECT row_number() OVER () AS rid, time_bucket(INTERVAL 15 MINUTE, ts) AS ws, text, hashtags FROM tc),
c AS (SELECT ws, count(*) AS n FROM p GROUP BY ws),
j AS (SELECT ws, n, min(ws) OVER () AS first_ws, COALESCE(sum(n) OVER (ORDER BY ws
             RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 15 MINUTE PRECEDING), 0) AS before FROM c),
h AS MATERIALIZED (SELECT ws, n, ws - row_number() OVER (ORDER BY ws) * INTERVAL 15 MINUTE AS g
      FROM j WHERE ws >= first_ws + INTERVAL 24 HOUR AND n > 2 * before / 96.0),
s AS (SELECT g, min(ws) AS surge_start, max(ws) + INTERVAL 15 MINUTE AS surge_end, CAST(sum(n) AS BIGINT) AS n_posts FROM h GROUP BY g),
tags AS (SELECT g, unnest(hashtags).text AS ht FROM p JOIN h USING (ws)),
top AS (SELECT g, ht FROM (SELECT g, ht, count(*) AS n FROM tags WHERE ht IS NOT NULL GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY g ORDER BY n DESC, ht) = 1),
tok AS (SELECT g, lower(unnest(string_split(text, ' '))) AS word FROM p JOIN h USING (ws)),
mood AS (SELECT g, avg(l.rating) AS rating FROM tok JOIN lexicon l ON tok.word = l.word GROUP BY g)
SELECT surge_start, surge_end, n_posts, ht AS top_ht, rating FROM s LEFT JOIN top USING (g) LEFT JOIN mood USING (g)"""

REPOST_SPREAD_SQL = "WITH " + TIMED_CLEAN_CTE + """
SELECT retweeted_status."user".screen_name AS screen_name, retweeted_status.text AS text,
       count(DISTINCT id) AS n_reposts, count(DISTINCT timed.screen_name) AS n_authors,
       min(ts) AS first_repost, max(ts) AS last_repost, max(retweet_count) AS retweet_count
FROM timed WHERE retweeted_status."user".screen_name IS NOT NULL AND retweeted_status.text IS NOT NULL
GROUP BY retweeted_status."user".screen_name, retweeted_status.text"""
