"""Declared schemas of the feed and of the lookup inputs.

The feed's JSON is always read against these types; nothing is inferred.
"""

from pyspark.sql import types as T

RETWEETED_STATUS_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
])

HASHTAGS_TYPE = T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))

USER_MENTIONS_TYPE = T.ArrayType(T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
]))

URLS_TYPE = T.ArrayType(T.StructType([T.StructField("expanded_url", T.StringType())]))

USER_TYPE = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("friends_count", T.IntegerType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("statuses_count", T.IntegerType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("location", T.StringType()),
])

POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("favorited", T.BooleanType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("retweeted_status", RETWEETED_STATUS_TYPE),
    T.StructField("entities", T.StructType([
        T.StructField("urls", URLS_TYPE),
        T.StructField("user_mentions", USER_MENTIONS_TYPE),
        T.StructField("hashtags", HASHTAGS_TYPE),
    ])),
    T.StructField("text", T.StringType()),
    T.StructField("user", USER_TYPE),
])

# One landed line of the ingest folder.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("rating", T.IntegerType()),
])

COUNTRY_SCHEMA = T.StructType([T.StructField("country", T.StringType())])

LABEL_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

# The twelve columns every analysis reads, in their fixed order.
FLAT_COLUMNS = [
    "id", "source", "text", "screen_name", "name", "statuses_count",
    "friends_count", "followers_count", "location", "retweeted_status",
    "hashtags", "user_mentions",
]
