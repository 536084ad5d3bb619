"""Flattening and the fixed cleaning tests.

Clean posts are delivered posts that pass four spam tests and a content
test. Nothing is de-duplicated and no value is rewritten: a repeated
delivery stays a repeated row. All tests are strict, and a NULL operand
fails its test.
"""

from functools import reduce
from typing import Iterable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import has_ascii_alnum
from postpulse.sources.schemas import FLAT_COLUMNS

# Thresholds of the spam tests.
STATUSES_ABOVE = 50
RATIO_ABOVE = 0.01
LENGTH_ABOVE = 10
HASHTAGS_BELOW = 10


def flatten_posts(posts: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Project nested posts to the twelve analysis columns (plus ``keep`` top-level extras)."""
    user = F.col("user")
    cols = [
        F.col("id"),
        F.col("source"),
        F.col("text"),
        user["screen_name"].alias("screen_name"),
        user["name"].alias("name"),
        user["statuses_count"].alias("statuses_count"),
        user["friends_count"].alias("friends_count"),
        user["followers_count"].alias("followers_count"),
        user["location"].alias("location"),
        F.col("retweeted_status"),
        F.col("entities")["hashtags"].alias("hashtags"),
        F.col("entities")["user_mentions"].alias("user_mentions"),
    ]
    return posts.select(*cols, *[F.col(c) for c in keep])


def statuses_test(statuses_above: int = STATUSES_ABOVE) -> Column:
    """More than the bound of posted statuses."""
    return F.col("statuses_count") > statuses_above


def ratio_test(ratio_above: float = RATIO_ABOVE, ratio_below: Optional[float] = None) -> Column:
    """friends / followers as real division; zero followers gives NULL, which fails."""
    ratio = F.try_divide(F.col("friends_count").cast("double"), F.col("followers_count").cast("double"))
    test = ratio > F.lit(ratio_above)
    if ratio_below is not None:
        test = test & (ratio < F.lit(ratio_below))
    return test


def length_test(length_above: int = LENGTH_ABOVE) -> Column:
    """Text longer than the bound, counted in code points."""
    return F.length("text") > length_above


def hashtags_test(hashtags_below: int = HASHTAGS_BELOW) -> Column:
    """Fewer tags than the bound; a NULL array passes."""
    return F.coalesce(F.size("hashtags"), F.lit(0)) < hashtags_below


def content_test() -> Column:
    """Text and location each hold an ASCII letter or digit."""
    return has_ascii_alnum(F.col("text")) & has_ascii_alnum(F.col("location"))


def _passes(test: Column) -> Column:
    """The test as a strict boolean: NULL counts as failing (used when counting)."""
    return F.coalesce(test, F.lit(False))


def filter_spam(
    posts: DataFrame,
    statuses_above: int = STATUSES_ABOVE,
    ratio_above: float = RATIO_ABOVE,
    ratio_below: Optional[float] = None,
    length_above: int = LENGTH_ABOVE,
    hashtags_below: int = HASHTAGS_BELOW,
) -> DataFrame:
    """Keep flattened posts passing all four spam tests.

    A filter drops rows whose test is NULL, so a NULL operand fails without
    any wrapping, and the plain comparisons stay eligible for pushdown into
    the Parquet scan.
    """
    test = (
        statuses_test(statuses_above)
        & ratio_test(ratio_above, ratio_below)
        & length_test(length_above)
        & hashtags_test(hashtags_below)
    )
    return posts.filter(test)


def require_alnum(posts: DataFrame) -> DataFrame:
    """Keep flattened posts whose text and location hold an ASCII letter or digit."""
    return posts.filter(content_test())


def clean_posts(posts: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Flatten, then apply the spam and content tests."""
    return require_alnum(filter_spam(flatten_posts(posts, keep)))


def marked_posts(flat: DataFrame) -> DataFrame:
    """All flattened posts with two marks: ``spam_free`` if they pass the spam tests, ``clean`` if the content test too."""
    spam_free = _passes(statuses_test() & ratio_test() & length_test() & hashtags_test())
    return flat.withColumns({"spam_free": spam_free, "clean": spam_free & _passes(content_test())})


def cleaning_audit(posts: DataFrame) -> DataFrame:
    """Per cleaning test, how many delivered posts fail it, judged independently.

    One pass over the posts: each test becomes a conditional count, then the
    single aggregated row is unpivoted into one row per test.
    """
    flat = flatten_posts(posts)
    tests = {
        "statuses": _passes(statuses_test()),
        "ratio": _passes(ratio_test()),
        "length": _passes(length_test()),
        "hashtags": _passes(hashtags_test()),
        "content": _passes(content_test()),
    }
    all_pass = tests["statuses"] & tests["ratio"] & tests["length"] & tests["hashtags"] & tests["content"]
    tests["clean"] = all_pass
    counts = flat.agg(
        F.count(F.lit(1)).alias("n_input"),
        *[F.count_if(~t).alias(name) for name, t in tests.items()],
    )
    return counts.unpivot("n_input", list(tests), "test", "n_failed").select(
        "test", F.col("n_failed").cast("bigint"), F.col("n_input").cast("bigint")
    )


def silenced_authors(posts: DataFrame) -> DataFrame:
    """Authors without a single clean post: their reach, posts, and how many posts fail each test.

    Every test is judged on its own, so one post can count in several columns.
    """
    tests = {
        "n_statuses": _passes(statuses_test()),
        "n_ratio": _passes(ratio_test()),
        "n_length": _passes(length_test()),
        "n_hashtags": _passes(hashtags_test()),
        "n_content": _passes(content_test()),
    }
    all_pass = reduce(lambda a, b: a & b, tests.values())
    per_author = flatten_posts(posts).filter(F.col("screen_name").isNotNull()).groupBy("screen_name").agg(
        F.max("followers_count").alias("followers_count"),
        F.count(F.lit(1)).alias("n_posts"),
        *[F.count_if(~test).alias(name) for name, test in tests.items()],
        F.count_if(all_pass).alias("_clean"),
    )
    return per_author.filter(F.col("_clean") == 0).drop("_clean")


# Reference SQL (DuckDB) for the cleaning stages. The common table
# expressions below are shared by the SQL of later stages.
FLAT_POSTS_CTE = """flat AS (
  SELECT id, source, text,
         "user".screen_name AS screen_name, "user".name AS name,
         "user".statuses_count AS statuses_count, "user".friends_count AS friends_count,
         "user".followers_count AS followers_count, "user".location AS location,
         retweeted_status, entities.hashtags AS hashtags, entities.user_mentions AS user_mentions,
         created_at, retweet_count, entities.urls AS urls, "user".verified AS verified
  FROM posts)"""

SPAM_PREDICATE_SQL = """statuses_count > 50
    AND CAST(friends_count AS DOUBLE) / NULLIF(CAST(followers_count AS DOUBLE), 0) > 0.01
    AND length(text) > 10
    AND COALESCE(len(hashtags), 0) < 10"""

CONTENT_PREDICATE_SQL = """regexp_matches(text, '[a-zA-Z0-9]') AND regexp_matches(location, '[a-zA-Z0-9]')"""

CLEAN_POSTS_CTE = FLAT_POSTS_CTE + """,
clean AS (
  SELECT * FROM flat
  WHERE COALESCE(""" + SPAM_PREDICATE_SQL + """, FALSE)
    AND COALESCE(""" + CONTENT_PREDICATE_SQL + """, FALSE))"""

FLAT_SELECT = ", ".join(FLAT_COLUMNS)

FLATTEN_POSTS_SQL = "WITH " + FLAT_POSTS_CTE + "\nSELECT " + FLAT_SELECT + " FROM flat"

SPAM_FILTER_SQL = (
    "WITH " + FLAT_POSTS_CTE + "\nSELECT " + FLAT_SELECT
    + " FROM flat WHERE COALESCE(" + SPAM_PREDICATE_SQL + ", FALSE)"
)

CONTENT_FILTER_SQL = (
    "WITH " + FLAT_POSTS_CTE + "\nSELECT " + FLAT_SELECT
    + " FROM flat WHERE COALESCE(" + CONTENT_PREDICATE_SQL + ", FALSE)"
)

CLEAN_POSTS_SQL = "WITH " + CLEAN_POSTS_CTE + "\nSELECT " + FLAT_SELECT + " FROM clean"

SILENCED_AUTHORS_SQL = "WITH " + FLAT_POSTS_CTE + """,
t AS (
  SELECT screen_name, followers_count,
         COALESCE(statuses_count > 50, FALSE) AS statuses,
         COALESCE(CAST(friends_count AS DOUBLE) / NULLIF(CAST(followers_count AS DOUBLE), 0) > 0.01, FALSE) AS ratio,
         COALESCE(length(text) > 10, FALSE) AS length,
         COALESCE(COALESCE(len(hashtags), 0) < 10, FALSE) AS hashtags,
         COALESCE(""" + CONTENT_PREDICATE_SQL + """, FALSE) AS content
  FROM flat WHERE screen_name IS NOT NULL)
SELECT screen_name, max(followers_count) AS followers_count, count(*) AS n_posts, count_if(NOT statuses)::BIGINT AS n_statuses,
       count_if(NOT ratio)::BIGINT AS n_ratio, count_if(NOT length)::BIGINT AS n_length,
       count_if(NOT hashtags)::BIGINT AS n_hashtags, count_if(NOT content)::BIGINT AS n_content
FROM t GROUP BY screen_name HAVING count_if(statuses AND ratio AND length AND hashtags AND content) = 0"""

CLEANING_AUDIT_SQL = "WITH " + FLAT_POSTS_CTE + """,
t AS (
  SELECT COALESCE(statuses_count > 50, FALSE) AS statuses,
         COALESCE(CAST(friends_count AS DOUBLE) / NULLIF(CAST(followers_count AS DOUBLE), 0) > 0.01, FALSE) AS ratio,
         COALESCE(length(text) > 10, FALSE) AS length,
         COALESCE(COALESCE(len(hashtags), 0) < 10, FALSE) AS hashtags,
         COALESCE(""" + CONTENT_PREDICATE_SQL + """, FALSE) AS content
  FROM flat)
SELECT test, CAST(n_failed AS BIGINT) AS n_failed, CAST((SELECT count(*) FROM flat) AS BIGINT) AS n_input
FROM (
  SELECT 'statuses' AS test, count_if(NOT statuses) AS n_failed FROM t
  UNION ALL SELECT 'ratio', count_if(NOT ratio) FROM t
  UNION ALL SELECT 'length', count_if(NOT length) FROM t
  UNION ALL SELECT 'hashtags', count_if(NOT hashtags) FROM t
  UNION ALL SELECT 'content', count_if(NOT content) FROM t
  UNION ALL SELECT 'clean', count_if(NOT (statuses AND ratio AND length AND hashtags AND content)) FROM t)"""
