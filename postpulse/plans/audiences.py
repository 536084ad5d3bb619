"""The two saved sentiment reports for each language that landed lines declare.

Each language gets reports as if only its lines had landed, so an author who
writes in two has a score in each. All languages are computed together; none
needs a pass of its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators import sentiment
from postpulse.operators.cleaning import clean_posts
from postpulse.sources.jsonlines import read_objects
from postpulse.sources.reports import write_report
from postpulse.sources.schemas import POST_SCHEMA
from postpulse.sources.store import store_table
from postpulse.streaming.jobs import FULL_LINE_POSTS_CTE

LOCATIONS = "location_sentiment_final"
POLARITY = "count_sentiment"


def folder_name(lang: Column) -> Column:
    """Folder for a language's reports: its code where that can be a file name, else a digest of it."""
    return F.when(lang.isNull(), "none").when(lang.rlike(r"\A[A-Za-z0-9_-]{1,60}\z"), F.concat(F.lit("code-"), lang)).otherwise(
        F.concat(F.lit("digest-"), F.sha2(lang.cast("binary"), 256))
    )


def language_posts(lines: DataFrame) -> DataFrame:
    """Clean posts of the landed lines, with the line's top-level ``lang`` (null unless it is a string) in a struct ``audience``."""
    schema = T.StructType([*POST_SCHEMA.fields, T.StructField("lang", T.StringType())])
    # A struct is never null itself and so can be joined on, null languages included.
    posts = read_objects(lines.select("line"), schema).select("_object.*").withColumn("audience", F.struct("lang"))
    return clean_posts(posts, keep=["audience"])


def language_reports(lines: DataFrame, lexicon: DataFrame, root: str) -> DataFrame:
    """Write both reports of every language under ``root``; returns their rows as (lang, report, item, value).

    The files lie in ``root/<report>/language=<folder_name>``. A language
    without a scored author still has its polarity counts, all zero.
    """
    by = ["audience"]
    clean = store_table(language_posts(lines), f"{root}/clean_posts")
    rated = sentiment.rate_tokens(sentiment.explode_tokens(clean, by), lexicon, by)
    scores = store_table(sentiment.user_sentiment(rated, by), f"{root}/author_scores")
    language = folder_name(F.col("audience.lang")).alias("language")

    locations = store_table(sentiment.location_sentiment(clean, scores, by=by), f"{root}/locations")
    write_report(locations.select(language, "location", "rating"), f"{root}/{LOCATIONS}", "language")

    classes = sentiment.POLARITY_CLASSES
    counts = clean.select(*by).distinct().join(sentiment.polarity_counts(scores, by), by, "left").fillna(0, classes)
    counts = store_table(counts, f"{root}/polarity")
    write_report(counts.select(language, *classes), f"{root}/{POLARITY}", "language")

    items = locations.select(F.lit(LOCATIONS).alias("report"), "audience.lang", F.col("location").alias("item"), F.col("rating").alias("value"))
    polarity = counts.unpivot("audience", classes, "item", "value").select(
        F.lit(POLARITY).alias("report"), "audience.lang", "item", F.col("value").cast("double").alias("value")
    )
    return items.unionByName(polarity).select("lang", "report", "item", "value")


# Reference SQL (DuckDB) over the landed lines.
LANGUAGE_REPORTS_SQL = f"WITH {FULL_LINE_POSTS_CTE}" + """,
tagged AS (SELECT p.*, CASE WHEN json_type(l.js, '$.lang') = 'VARCHAR' THEN json_extract_string(l.js, '$.lang') END AS lang
           FROM full_posts p JOIN (SELECT DISTINCT file_name, line_no, js FROM parsed) l USING (file_name, line_no)),
clean AS (
  SELECT lang, text, "user".screen_name AS screen_name, "user".location AS location FROM tagged
  WHERE COALESCE("user".statuses_count > 50
        AND CAST("user".friends_count AS DOUBLE) / NULLIF(CAST("user".followers_count AS DOUBLE), 0) > 0.01
        AND length(text) > 10 AND COALESCE(len(entities.hashtags), 0) < 10, FALSE)
    AND COALESCE(regexp_matches(text, '[a-zA-Z0-9]') AND regexp_matches("user".location, '[a-zA-Z0-9]'), FALSE)),
tok AS (SELECT lang, screen_name, lower(unnest(string_split(text, ' '))) AS word FROM clean),
author AS (SELECT lang, screen_name, avg(l.rating) AS rating FROM tok JOIN lexicon l ON tok.word = l.word GROUP BY ALL),
loc AS (SELECT c.lang, c.location, avg(a.rating) AS rating FROM clean c
        LEFT JOIN author a ON c.lang IS NOT DISTINCT FROM a.lang AND c.screen_name = a.screen_name GROUP BY ALL),
classes AS (SELECT * FROM (VALUES ('positive', 1), ('negative', -1), ('neutral', 0)) AS v(item, sign)),
langs AS (SELECT DISTINCT lang FROM clean)
SELECT lang, 'location_sentiment_final' AS report, location AS item, rating AS value FROM loc
UNION ALL
SELECT g.lang, 'count_sentiment', g.item, CAST(count(a.rating) AS DOUBLE)
FROM (SELECT * FROM langs, classes) g LEFT JOIN author a ON g.lang IS NOT DISTINCT FROM a.lang AND sign(a.rating) = g.sign
GROUP BY g.lang, g.item"""
