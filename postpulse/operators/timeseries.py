"""Activity over post time: tumbling windows, hourly and daily buckets, sessions.

Post time is the feed's created_at parsed as UTC; rows without one are
skipped. Buckets are aligned to 00:00 UTC.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.client import client_label
from postpulse.functions.timeparse import hour_start, post_time, utc_day
from postpulse.operators.cleaning import CLEAN_POSTS_CTE
from postpulse.operators.keywords import POST_TIME_SQL_EXPR
from postpulse.operators.rankings import CLIENT_LABEL_SQL_EXPR, percent_of_total
from postpulse.operators.sentiment import score_posts


def with_post_time(df: DataFrame, col: str = "created_at", name: str = "ts") -> DataFrame:
    """Add the parsed post time ``ts`` and keep only rows that have one."""
    return df.withColumn(name, post_time(F.col(col))).filter(F.col(name).isNotNull())


def activity_by_window(timed: DataFrame, duration: str = "15 minutes") -> DataFrame:
    """Rows per author per tumbling window of ``ts``."""
    rows = timed.filter(F.col("screen_name").isNotNull())
    counts = rows.groupBy(F.window("ts", duration).alias("w"), "screen_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("w")["start"].alias("window_start"), F.col("w")["end"].alias("window_end"), "screen_name", "n"
    )


def sentiment_by_window(timed: DataFrame, lexicon: DataFrame, duration: str = "15 minutes") -> DataFrame:
    """Token-weighted lexicon sentiment of the posts in each tumbling window."""
    scored = score_posts(timed.select("ts", "text"), lexicon)
    agg = scored.groupBy(F.window("ts", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_rated").cast("bigint").alias("n_rated"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("rating"),
    )
    return agg.select(F.col("w")["start"].alias("window_start"), "n_posts", "n_rated", "rating")


def hashtag_trend(timed: DataFrame) -> DataFrame:
    """Tag occurrences per UTC hour."""
    tags = timed.select("ts", F.explode("hashtags").alias("_t")).select(
        "ts", F.col("_t")["text"].alias("ht")
    ).filter(F.col("ht").isNotNull())
    return tags.groupBy(hour_start(F.col("ts")).alias("hour_start"), "ht").agg(F.count(F.lit(1)).alias("n"))


def daily_activity(timed: DataFrame) -> DataFrame:
    """Rows and distinct post ids per author per UTC day."""
    rows = timed.filter(F.col("screen_name").isNotNull())
    return rows.groupBy(utc_day(F.col("ts")).alias("day"), "screen_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )


def client_share_by_day(timed: DataFrame) -> DataFrame:
    """(day, source, cnt_source, share): each posting client's percentage of a UTC day's clean posts."""
    labels = timed.select(utc_day(F.col("ts")).alias("day"), client_label(F.col("source")).alias("source"))
    counts = labels.filter(F.col("source").isNotNull()).groupBy("day", "source").agg(F.count(F.lit(1)).alias("cnt_source"))
    total = F.sum("cnt_source").over(Window.partitionBy("day"))
    return counts.withColumn("share", percent_of_total(F.col("cnt_source"), total))


def sessions(timed: DataFrame, gap_minutes: int = 30, chunk_minutes: int = 5) -> DataFrame:
    """Split each author's posts into sessions at gaps of ``gap_minutes`` or more.

    A prolific author must not land in one task, so posts are first
    sessionised inside (author, time chunk) partitions; with five-minute
    chunks even a burst by one author spreads over many tasks. The
    resulting chunk-local sessions, whose number per author is bounded by
    the time span (at most one per chunk with posts) rather than by the post
    count, are then stitched across chunk boundaries with a second, small
    window per author. Any chunk size gives the same sessions.
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = timed.filter(F.col("screen_name").isNotNull()).select(
        "screen_name", "ts", F.unix_micros("ts").alias("_us")
    ).withColumn("_chunk", F.floor(F.col("_us") / (chunk_minutes * 60 * 1_000_000)))
    in_chunk = Window.partitionBy("screen_name", "_chunk").orderBy("_us")
    starts = rows.withColumn(
        "_new", F.coalesce((F.col("_us") - F.lag("_us").over(in_chunk)) >= gap, F.lit(True)).cast("int")
    ).withColumn("_local", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    local = starts.groupBy("screen_name", "_chunk", "_local").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("n")
    )
    by_author = Window.partitionBy("screen_name").orderBy("_first", "_chunk")
    stitched = local.withColumn(
        "_new", F.coalesce((F.col("_first") - F.lag("_last").over(by_author)) >= gap, F.lit(True)).cast("int")
    ).withColumn("_session", F.sum("_new").over(by_author.rowsBetween(Window.unboundedPreceding, 0)))
    merged = stitched.groupBy("screen_name", "_session").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"), F.sum("n").alias("n")
    )
    return merged.select(
        "screen_name",
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros(F.col("_end") + gap).alias("session_end"),
        F.col("n").cast("bigint").alias("n"),
    )


# Reference SQL (DuckDB) for the post-time reports.

TIMED_CLEAN_CTE = CLEAN_POSTS_CTE + """,
timed AS (SELECT *, """ + POST_TIME_SQL_EXPR + """ AS ts FROM clean),
tc AS (SELECT * FROM timed WHERE ts IS NOT NULL)"""

ACTIVITY_15MIN_SQL = "WITH " + TIMED_CLEAN_CTE + """
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, time_bucket(INTERVAL 15 MINUTE, ts) + INTERVAL 15 MINUTE AS window_end,
       screen_name, CAST(count(*) AS BIGINT) AS n
FROM tc WHERE screen_name IS NOT NULL GROUP BY ALL"""

CLIENT_SHARE_DAILY_SQL = "WITH " + TIMED_CLEAN_CTE + """,
labels AS (SELECT CAST(ts AS DATE) AS day, """ + CLIENT_LABEL_SQL_EXPR + """ AS source FROM tc),
c AS (SELECT day, source, count(*) AS cnt_source FROM labels WHERE source IS NOT NULL GROUP BY ALL)
SELECT day, source, cnt_source, CAST(round(CAST(100 * cnt_source AS DECIMAL(38, 10)) / sum(cnt_source) OVER (PARTITION BY day), 1) AS DOUBLE) AS share
FROM c"""

HASHTAG_TREND_HOURLY_SQL = "WITH " + TIMED_CLEAN_CTE + """,
tags AS (SELECT date_trunc('hour', ts) AS hour_start, unnest(hashtags).text AS ht FROM tc)
SELECT hour_start, ht, CAST(count(*) AS BIGINT) AS n FROM tags WHERE ht IS NOT NULL GROUP BY ALL"""

AUTHOR_DAILY_ACTIVITY_SQL = "WITH " + TIMED_CLEAN_CTE + """
SELECT CAST(ts AS DATE) AS day, screen_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id) AS BIGINT) AS n_ids
FROM tc WHERE screen_name IS NOT NULL GROUP BY ALL"""

AUTHOR_SESSIONS_SQL = "WITH " + TIMED_CLEAN_CTE + """,
o AS (SELECT screen_name, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM tc WHERE screen_name IS NOT NULL WINDOW w AS (PARTITION BY screen_name ORDER BY ts)),
g AS (SELECT screen_name, ts, sum(s) OVER (PARTITION BY screen_name ORDER BY ts, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT screen_name, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, CAST(count(*) AS BIGINT) AS n
FROM g GROUP BY screen_name, sid"""

SENTIMENT_15MIN_SQL = "WITH " + TIMED_CLEAN_CTE + """,
rows AS (SELECT row_number() OVER () AS rid, ts, text FROM tc),
tok AS (SELECT rid, lower(unnest(string_split(text, ' '))) AS word FROM rows),
hits AS (SELECT t.rid, l.rating FROM tok t JOIN lexicon l ON t.word = l.word),
w AS (SELECT rid, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start FROM rows)
SELECT w.window_start, CAST(count(DISTINCT w.rid) AS BIGINT) AS n_posts,
       CAST((SELECT count(*) FROM hits h JOIN w w2 ON h.rid = w2.rid WHERE w2.window_start = w.window_start) AS BIGINT) AS n_rated,
       (SELECT avg(h.rating) FROM hits h JOIN w w2 ON h.rid = w2.rid WHERE w2.window_start = w.window_start) AS rating
FROM w GROUP BY w.window_start"""


def hashtag_sentiment_by_hour(timed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per UTC hour and tag: clean posts carrying the tag, rated token pairs and mean rating."""
    tags = F.array_distinct(F.filter(F.col("hashtags")["text"], lambda t: t.isNotNull()))
    scored = score_posts(timed.select(hour_start(F.col("ts")).alias("hour_start"), tags.alias("_tags"), "text"),
                         lexicon)
    per_tag = scored.select("hour_start", F.explode("_tags").alias("ht"), "n_rated", "score_sum", "n_scored")
    return per_tag.groupBy("hour_start", "ht").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_rated").cast("bigint").alias("n_rated"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("rating"),
    )


HASHTAG_SENTIMENT_HOURLY_SQL = "WITH " + TIMED_CLEAN_CTE + """,
rows AS (SELECT row_number() OVER () AS rid, date_trunc('hour', ts) AS hour_start, hashtags, text FROM tc),
tok AS (SELECT rid, lower(unnest(string_split(text, ' '))) AS word FROM rows),
hits AS (SELECT t.rid, count(*) AS n_rated FROM tok t JOIN lexicon l ON t.word = l.word GROUP BY t.rid),
tags AS (SELECT DISTINCT rid, hour_start, unnest(hashtags).text AS ht FROM rows),
tokr AS (SELECT t.rid, l.rating FROM tok t JOIN lexicon l ON t.word = l.word),
j AS (SELECT g.hour_start, g.ht, g.rid, COALESCE(h.n_rated, 0) AS n_rated FROM tags g LEFT JOIN hits h ON g.rid = h.rid
      WHERE g.ht IS NOT NULL)
SELECT j.hour_start, j.ht, CAST(count(*) AS BIGINT) AS n_posts, CAST(sum(j.n_rated) AS BIGINT) AS n_rated,
       (SELECT avg(r.rating) FROM tokr r JOIN tags g2 ON r.rid = g2.rid WHERE g2.ht = j.ht AND g2.hour_start = j.hour_start) AS rating
FROM j GROUP BY j.hour_start, j.ht"""


def author_sentiment_by_day(timed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per UTC day and author: clean posts, rated token pairs and token-weighted mean rating."""
    rows = timed.filter(F.col("screen_name").isNotNull()).select(
        utc_day(F.col("ts")).alias("day"), "screen_name", "text"
    )
    return score_posts(rows, lexicon).groupBy("day", "screen_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_rated").cast("bigint").alias("n_rated"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("rating"),
    )


AUTHOR_SENTIMENT_DAILY_SQL = "WITH " + TIMED_CLEAN_CTE + """,
rows AS (SELECT row_number() OVER () AS rid, CAST(ts AS DATE) AS day, screen_name, text FROM tc WHERE screen_name IS NOT NULL),
tok AS (SELECT rid, lower(unnest(string_split(text, ' '))) AS word FROM rows),
hits AS (SELECT t.rid, l.rating FROM tok t JOIN lexicon l ON t.word = l.word)
SELECT r.day, r.screen_name, CAST(count(DISTINCT r.rid) AS BIGINT) AS n_posts,
       CAST(count(h.rid) AS BIGINT) AS n_rated, avg(h.rating) AS rating
FROM rows r LEFT JOIN hits h ON r.rid = h.rid GROUP BY r.day, r.screen_name"""
