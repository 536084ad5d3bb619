"""A copy of the clean posts that can be given away.

It holds no names, ids or readable texts, yet gives the same author, polarity
and country sentiment as the posts themselves.
"""

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import split_tokens
from postpulse.operators.geo import match_country_suffix


def pseudonyms(secret: bytes):
    """A function of a string column: a keyed hash (HMAC-SHA-256, hex) of each value, null for null.

    Spark has no keyed hash, and one put together from its plain hashes would
    show the secret in query plans and event logs. Here only the tasks get it.
    """

    @F.pandas_udf("string")
    def pseudonym(values: pd.Series) -> pd.Series:
        known = {v: hmac.digest(secret, v, "sha256").hex() for v in values.dropna().unique()}
        return values.map(known).astype(object).where(values.notna(), None)

    return lambda column: pseudonym(column.cast("binary"))


def shareable_posts(clean: DataFrame, lexicon: DataFrame, countries: DataFrame, secret: bytes) -> DataFrame:
    """(author, place, country, words): one row per clean post row.

    ``author`` and ``place`` are pseudonyms of screen name and location: the
    same for equal strings under the same ``secret``. ``country`` is the
    country whose name ends the location, if any. ``words`` are the post's
    tokens that the lexicon lists, in alphabetical order, so the text can't be
    put together again.
    """
    if not secret:
        raise ValueError("a secret is needed: without one, pseudonyms can be worked out from names")
    listed = lexicon.filter(F.col("word").isNotNull()).select(F.col("word").alias("_listed")).distinct()
    posts = clean.select("screen_name", "location", "text", F.monotonically_increasing_id().alias("_row"))
    tokens = posts.select("_row", "screen_name", "location", F.explode_outer(split_tokens(F.col("text"))).alias("_token"))
    matched = tokens.join(listed, F.lower("_token") == F.col("_listed"), "left")
    rows = matched.groupBy("_row", "screen_name", "location").agg(F.array_sort(F.collect_list("_listed")).alias("words"))
    places = clean.select("location", F.lit(None).cast("double").alias("rating")).distinct()
    named = match_country_suffix(places, countries).select("location", "country")
    pseudonym = pseudonyms(secret)
    return rows.join(named, "location", "left").select(
        pseudonym(F.col("screen_name")).alias("author"), pseudonym(F.col("location")).alias("place"), "country", "words"
    )
