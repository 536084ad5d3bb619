"""Every stage of the analysis as a named SQL view, for SQL users.

The posts are read and cleaned once, into a stored snapshot: flattened posts
with two marks, whether they pass the spam tests and whether they are clean.
All later stages are views over it. They are built from the same DataFrame
functions as the jobs, so SQL and DataFrame users see identical results. Each
view has its plain name in the session that registers it, and is
``global_temp.<name>`` for all other sessions of the application.
"""

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import geo, rankings, sentiment
from postpulse.operators.cleaning import flatten_posts, marked_posts
from postpulse.sources.schemas import FLAT_COLUMNS
from postpulse.sources.store import PublishedTable, run_path


def stage_frames(posts: DataFrame, lexicon: DataFrame, countries: DataFrame, root: str) -> dict:
    """Stage name -> DataFrame, in lineage order; the snapshot and the author scores are published under ``root``."""
    spark = posts.sparkSession
    snapshot = PublishedTable(spark, f"{root}/posts").publish(marked_posts(flatten_posts(posts)))
    clean = snapshot.filter("clean").select(*FLAT_COLUMNS)
    tokens = sentiment.explode_tokens(clean)
    rated = sentiment.rate_tokens(tokens, lexicon)
    scores = PublishedTable(spark, f"{root}/author_scores").publish(sentiment.user_sentiment(rated))
    locations = sentiment.location_sentiment(clean, scores)
    country_list = geo.load_countries(countries)
    return {
        "raw_tweets": posts,
        "dictionary": lexicon,
        "filter_tweets": snapshot.select(*FLAT_COLUMNS),
        "remove_spam": snapshot.filter("spam_free").select(*FLAT_COLUMNS),
        "cleaned_tweets": clean,
        "split_words": sentiment.split_words(clean),
        "tweet_word": tokens,
        "word_rating": rated,
        "hash_tags": rankings.top_hashtags(clean),
        "top_locations": rankings.top_locations(clean),
        "top_users": rankings.top_users(clean),
        "sources_tweet": rankings.extract_client(clean),
        "top_sources": rankings.top_clients(clean),
        "max_followers": rankings.most_followed(clean),
        "most_retweeted_people": rankings.most_retweeted(clean),
        "sentiment": scores,
        "location_sentiment": locations,
        "count_sentiment": sentiment.polarity_counts(scores),
        "countries": country_list,
        "country_sentiment": geo.country_sentiment(locations, country_list),
    }


def register_views(
    posts: DataFrame, lexicon: DataFrame, countries: DataFrame, prefix: str = "", root: Optional[str] = None
) -> list:
    """Create or replace one view per stage over a new snapshot under ``root`` (default: a fresh folder); returns the view names."""
    names, root = [], root or run_path(posts.sparkSession, "stage_views")
    for name, df in stage_frames(posts, lexicon, countries, root).items():
        df.createOrReplaceTempView(prefix + name)
        df.createOrReplaceGlobalTempView(prefix + name)
        names.append(prefix + name)
    return names


def view_row_counts(spark: SparkSession, names: list) -> DataFrame:
    """One SQL query over all views: (view, n_rows)."""
    parts = [f"SELECT '{n}' AS view, count(*) AS n_rows FROM {n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))
