"""The full report run: a snapshot of clean posts in, eight CSV reports out.

Every report of a run reads the one stored snapshot and its token table, so
all reports describe the same posts, and the delivered posts are scanned and
cleaned once instead of once per report.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators import rankings, sentiment
from postpulse.operators.rankings import (
    MOST_FOLLOWED_POSTS_SQL, MOST_RETWEETED_AUTHORS_SQL, TOP_AUTHORS_SQL, TOP_CLIENTS_SQL,
    TOP_HASHTAGS_SQL, TOP_LOCATIONS_SQL,
)
from postpulse.operators.sentiment import LOCATION_SENTIMENT_SQL, POLARITY_COUNTS_SQL, POLARITY_LONG_SQL
from postpulse.sources.reports import read_report, write_reports
from postpulse.sources.store import stored
from postpulse.streaming.jobs import FULL_LINE_POSTS_CTE

# Report name -> column schema, in the order the reports are written.
REPORT_SCHEMAS = {
    "hashtags": "ht string, countht bigint",
    "top_locations": "location string, cnt bigint",
    "users": "screen_name string, cnt_id bigint",
    "top_sources": "source string, cnt_source bigint",
    "max_followers": "screen_name string, followers_count int",
    "most_retweeted_people": "screen_name string, cnt_screen_name bigint",
    "location_sentiment_final": "location string, rating double",
    "count_sentiment": "positive bigint, negative bigint, neutral bigint",
}


def build_reports(clean: DataFrame, tokens: DataFrame, lexicon: DataFrame) -> dict:
    """The eight reports over one snapshot of clean posts and its token table."""
    # Two reports read the scores, a row per author.
    scores = stored(sentiment.user_sentiment(sentiment.rate_tokens(tokens, lexicon)), "author_scores")
    return {
        "hashtags": rankings.top_hashtags(clean),
        "top_locations": rankings.top_locations(clean),
        "users": rankings.top_users(clean),
        "top_sources": rankings.top_clients(clean),
        "max_followers": rankings.most_followed(clean),
        "most_retweeted_people": rankings.most_retweeted(clean),
        "location_sentiment_final": sentiment.location_sentiment(clean, scores),
        "count_sentiment": sentiment.polarity_counts(scores),
    }


def write_run(clean: DataFrame, tokens: DataFrame, lexicon: DataFrame, root: str) -> None:
    """Write the eight reports over a stored snapshot under ``root``."""
    write_reports(build_reports(clean, tokens, lexicon), root.rstrip("/"))


def export_reports(clean: DataFrame, tokens: DataFrame, lexicon: DataFrame, root: str) -> DataFrame:
    """Write the eight reports under ``root`` and return (report, n_rows) for each.

    Each report directory is overwritten; ``n_rows`` counts the rows read
    back, for all reports in one job.
    """
    spark = clean.sparkSession
    write_run(clean, tokens, lexicon, root)
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows")
        for name, df in read_reports(spark, root).items()
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def read_reports(spark: SparkSession, root: str) -> dict:
    """Read every report of a run back with its positional schema."""
    root = root.rstrip("/")
    return {
        name: read_report(spark, f"{root}/{name}", T.StructType.fromDDL(schema))
        for name, schema in REPORT_SCHEMAS.items()
    }


def report_items(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all written reports in one shape: (report, item, value)."""
    parts = []
    for name, rows in read_reports(spark, root).items():
        if name == "count_sentiment":
            rows = sentiment.polarity_long(rows)
        item, value = rows.columns
        parts.append(rows.select(F.lit(name).alias("report"), F.col(item).alias("item"), F.col(value).cast("double").alias("value")))
    return functools.reduce(DataFrame.unionByName, parts)


def _report_sql() -> dict:
    return {
        "hashtags": TOP_HASHTAGS_SQL, "top_locations": TOP_LOCATIONS_SQL, "users": TOP_AUTHORS_SQL,
        "top_sources": TOP_CLIENTS_SQL, "max_followers": MOST_FOLLOWED_POSTS_SQL,
        "most_retweeted_people": MOST_RETWEETED_AUTHORS_SQL,
        "location_sentiment_final": LOCATION_SENTIMENT_SQL, "count_sentiment": POLARITY_COUNTS_SQL,
    }


def _report_count_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM ({sql})" for name, sql in _report_sql().items()
    )


def _landed_report_sql() -> str:
    parts = []
    for name, sql in _report_sql().items():
        if name == "count_sentiment":
            sql = POLARITY_LONG_SQL
        parts.append(f"SELECT '{name}' AS report, item, CAST(value AS DOUBLE) AS value FROM ({sql}) AS r(item, value)")
    return f"WITH {FULL_LINE_POSTS_CTE},\nposts AS (SELECT * FROM full_posts)\n" + "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): rows written per report.
REPORT_ROW_COUNTS_SQL = _report_count_sql()

# Reference SQL (DuckDB): all report rows, computed from the landed lines.
LANDED_REPORTS_SQL = _landed_report_sql()
