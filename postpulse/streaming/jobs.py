"""Streaming jobs over landed lines.

Each job parses and cleans lines exactly as the batch jobs do, so a stream
that has consumed all input equals the batch result. Progress lives in a
checkpoint folder, so a stopped job resumes where it stopped:

* clean posts are exactly-once through the file sink's commit log;
* matching lines are landed in folders by day, hour and micro-batch, which a
  replay of the batch writes anew;
* running aggregates are written with ``foreachBatch``: each micro-batch
  writes the full current value of every key it touched into its own
  folder, so replaying a batch after a failure rewrites the same values,
  and readers keep the latest value per key.
"""

from datetime import date, timedelta
from typing import Optional, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.timeparse import post_time, utc_day
from postpulse.functions.text import split_tokens
from postpulse.operators.cleaning import clean_posts
from postpulse.operators.dedupe import BatchUpdates
from postpulse.operators.keywords import PHRASES_CTE, POST_TIME_SQL_EXPR, TEXT_WORDS_SQL, phrase_matches
from postpulse.sources.jsonlines import parse_lines, read_objects
from postpulse.sources.schemas import FLAT_COLUMNS

# A landed file holds at most this many lines; a new one starts at least this often.
MAX_LINES_PER_FILE = 10_000
ROLL_INTERVAL = "600 seconds"


def _start(writer, available_now: bool, interval: Optional[str]) -> StreamingQuery:
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval or ROLL_INTERVAL).start()


def clean_line_posts(lines: DataFrame) -> DataFrame:
    """Parsed, flattened, spam- and content-filtered posts with their line keys and created_at."""
    parsed = parse_lines(lines.select("file_name", "line_no", "line"))
    return clean_posts(parsed, keep=("file_name", "line_no", "created_at"))


def matching_lines(lines: DataFrame, phrases: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw lines (and the columns in ``keep``) that are one JSON object whose text matches a tracked phrase."""
    objects = read_objects(lines, "text string").filter(F.col("_status") == "object").select(
        "line", *keep, "_object.text", F.monotonically_increasing_id().alias("_row")
    )
    return phrase_matches(objects, phrases).groupBy("_row", "line", *keep).agg(F.count(F.lit(1))).select("line", *keep)


def land_matching_lines(
    lines: DataFrame,
    phrases: DataFrame,
    out_path: str,
    checkpoint: str,
    max_lines_per_file: int = MAX_LINES_PER_FILE,
    interval: str = ROLL_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Land a stream's lines of posts matching tracked phrases as rolled text files under ``out_path``.

    Lines lie under the day and hour at which they arrived and their
    micro-batch, ``day=<date>/hour=<hour>/batch=<id>``, so that a report over
    some days reads only their folders (``read_landed``). A new batch starts
    every ``interval``, a repeated one replaces its own folders, and a file
    holds at most ``max_lines_per_file`` lines.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        arrived = F.col("landed_at")
        matching_lines(batch, phrases, ["landed_at"]).select(
            "line", utc_day(arrived).alias("day"), (F.floor(F.unix_seconds(arrived) / 3600) % 24).alias("hour"),
            F.lit(batch_id).alias("batch"),
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_lines_per_file).option(
            "lineSep", "\n"
        ).partitionBy("day", "hour", "batch").text(out_path)

    return _start(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land), available_now, interval)


def read_landed(spark: SparkSession, path: str, first: Optional[date] = None, last: Optional[date] = None) -> DataFrame:
    """Lines landed under ``path`` with their day, hour and batch.

    With ``first`` and ``last``, only the folders of those days are listed and
    read. Days on which nothing landed have none, so there may be no rows.
    """
    reader = spark.read.option("lineSep", "\n").option("basePath", path)
    if first is None or last is None:
        return reader.text(path).withColumnRenamed("value", "line")
    days = ",".join(str(first + timedelta(days=n)) for n in range((last - first).days + 1))
    try:
        return reader.text(f"{path}/day={{{days}}}").withColumnRenamed("value", "line")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "line string, day date, hour int, batch int")


def append_clean_posts(
    lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = False, interval: Optional[str] = None
) -> StreamingQuery:
    """Append clean posts (with file_name and line_no) to a Parquet table."""
    rows = clean_line_posts(lines).select("file_name", "line_no", *FLAT_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now, interval)


def upsert_aggregate(
    agg: DataFrame, store: BatchUpdates, checkpoint: str, available_now: bool = False, interval: Optional[str] = None
) -> StreamingQuery:
    """Write a running aggregate's updated rows into ``store`` after every micro-batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, batch_id)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _start(writer, available_now, interval)


def _timed(lines: DataFrame) -> DataFrame:
    return clean_line_posts(lines).withColumn("ts", post_time(F.col("created_at"))).filter(F.col("ts").isNotNull())


def activity_counts(lines: DataFrame, duration: str = "15 minutes", watermark: str = "15 minutes") -> DataFrame:
    """Posts per author per tumbling window, with a watermark on late posts."""
    rows = _timed(lines).filter(F.col("screen_name").isNotNull()).withWatermark("ts", watermark)
    counts = rows.groupBy(F.window("ts", duration).alias("w"), "screen_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("w")["start"].alias("window_start"), F.col("w")["end"].alias("window_end"), "screen_name", "n"
    )


def sliding_hashtag_counts(lines: DataFrame, duration: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Tag occurrences per sliding window; late lines still count."""
    tags = _timed(lines).select("ts", F.explode("hashtags").alias("_t")).select(
        "ts", F.col("_t")["text"].alias("ht")
    ).filter(F.col("ht").isNotNull())
    counts = tags.groupBy(F.window("ts", duration, slide).alias("w"), "ht").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("w")["start"].alias("window_start"), F.col("w")["end"].alias("window_end"), "ht", "n"
    )


def hashtag_counts(lines: DataFrame) -> DataFrame:
    """Running occurrences per tag."""
    tags = clean_line_posts(lines).select(F.explode("hashtags").alias("_t")).select(F.col("_t")["text"].alias("ht"))
    return tags.filter(F.col("ht").isNotNull()).groupBy("ht").agg(F.count(F.lit(1)).alias("countht"))


def author_rating_sums(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Running (sum, count) of matched token ratings per author; the mean is taken on read."""
    clean = clean_line_posts(lines)
    tokens = clean.select("screen_name", F.explode(split_tokens(F.col("text"))).alias("_t")).select(
        "screen_name", F.lower("_t").alias("word")
    )
    rated = tokens.join(lexicon.select("word", "rating"), "word")
    return rated.groupBy("screen_name").agg(
        F.sum("rating").cast("bigint").alias("rating_sum"), F.count("rating").alias("rating_n"),
        F.count(F.lit(1)).alias("pairs"),
    )


def author_means(store_rows: DataFrame) -> DataFrame:
    """Mean rating per author from the running (sum, count) rows; NULL when no rating counted."""
    return store_rows.select(
        "screen_name", F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n")).alias("rating")
    )


# Reference SQL (DuckDB): the batch result each stream must reach once all
# landed lines are consumed. A field takes a value only when its JSON type
# fits the declared type, as the Spark parser does.
def _int_field(path: str) -> str:
    return (f"CASE WHEN json_type(js, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(js, '{path}') AS INTEGER) END")


def _str_field(path: str) -> str:
    return f"CASE WHEN json_type(js, '{path}') = 'VARCHAR' THEN json_extract_string(js, '{path}') END"


LINE_POSTS_CTE = """lp AS (
  SELECT file_name, line_no, landed_at, line, CAST(line AS JSON) AS js FROM post_lines
  WHERE json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'),
lu AS (SELECT *, json_type(js, '$.user') = 'OBJECT' AS has_user,
              json_type(js, '$.entities') = 'OBJECT' AND json_type(js, '$.entities.hashtags') = 'ARRAY' AS has_tags
       FROM lp),
lf AS (
  SELECT file_name, line_no, line,
         CASE WHEN json_type(js, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.id') AS BIGINT) END AS id,
         """ + _str_field("$.text") + """ AS text,
         """ + _str_field("$.created_at") + """ AS created_at,
         CASE WHEN has_user THEN """ + _str_field("$.user.screen_name") + """ END AS screen_name,
         CASE WHEN has_user THEN """ + _int_field("$.user.statuses_count") + """ END AS statuses_count,
         CASE WHEN has_user THEN """ + _int_field("$.user.friends_count") + """ END AS friends_count,
         CASE WHEN has_user THEN """ + _int_field("$.user.followers_count") + """ END AS followers_count,
         CASE WHEN has_user THEN """ + _str_field("$.user.location") + """ END AS location,
         CASE WHEN has_tags THEN json_array_length(js, '$.entities.hashtags') END AS n_tags,
         CASE WHEN has_tags THEN json_extract_string(js, '$.entities.hashtags[*].text') END AS tag_texts
  FROM lu),
lc AS (
  SELECT * FROM lf
  WHERE COALESCE(statuses_count > 50
        AND CAST(friends_count AS DOUBLE) / NULLIF(CAST(followers_count AS DOUBLE), 0) > 0.01
        AND length(text) > 10 AND COALESCE(n_tags, 0) < 10, FALSE)
    AND COALESCE(regexp_matches(text, '[a-zA-Z0-9]') AND regexp_matches(location, '[a-zA-Z0-9]'), FALSE))"""

STREAM_LANDING_SQL = "WITH " + LINE_POSTS_CTE + ", " + PHRASES_CTE + """
SELECT line FROM lf
WHERE text IS NOT NULL AND EXISTS (
  SELECT 1 FROM phw WHERE list_has_all(""" + TEXT_WORDS_SQL.format(t="lf.text") + """, phw.words))"""

TOP_HASHTAGS_STREAM_SQL = "WITH " + LINE_POSTS_CTE + """,
tags AS (SELECT unnest(tag_texts) AS ht FROM lc)
SELECT ht, CAST(count(*) AS BIGINT) AS countht FROM tags WHERE ht IS NOT NULL
GROUP BY ht ORDER BY countht DESC, ht ASC LIMIT 10"""

AUTHOR_SENTIMENT_STREAM_SQL = "WITH " + LINE_POSTS_CTE + """,
tok AS (SELECT screen_name, lower(unnest(string_split(text, ' '))) AS word FROM lc)
SELECT t.screen_name, avg(l.rating) AS rating FROM tok t JOIN lexicon l ON t.word = l.word GROUP BY t.screen_name"""

HASHTAG_TREND_SLIDING_STREAM_SQL = "WITH " + LINE_POSTS_CTE + """,
timed AS (SELECT """ + POST_TIME_SQL_EXPR + """ AS ts, tag_texts FROM lc),
tags AS (SELECT ts, unnest(tag_texts) AS ht FROM timed WHERE ts IS NOT NULL),
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) - k * INTERVAL 15 MINUTE AS window_start, ht
      FROM tags, range(4) r(k) WHERE ht IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ht, CAST(count(*) AS BIGINT) AS n
FROM w GROUP BY ALL"""


def _obj(path: str, fields: str) -> str:
    return f"CASE WHEN json_type(js, '{path}') = 'OBJECT' THEN {fields} END"


def _list(path: str, element: str) -> str:
    """A JSON array of objects as a list of structs; non-object elements become NULL."""
    return (f"CASE WHEN json_type(js, '{path}') = 'ARRAY' THEN list_transform("
            f"CAST(json_extract(js, '{path}') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN {element} END) END")


def _x_str(key: str) -> str:
    return f"CASE WHEN json_type(x, '$.{key}') = 'VARCHAR' THEN json_extract_string(x, '$.{key}') END"


FULL_LINE_POSTS_CTE = """lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(line, '[\\s]*') THEN 'blank'
              WHEN json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT' THEN 'object'
              ELSE 'malformed' END AS status
  FROM post_lines),
parsed AS (
  SELECT file_name, line_no, status, line, CASE WHEN status = 'object' THEN CAST(line AS JSON) END AS js FROM lines),
full_posts AS (
  SELECT file_name, line_no, status,
    CASE WHEN json_type(js, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.id') AS BIGINT) END AS id,
    """ + _str_field("$.created_at") + """ AS created_at,
    """ + _str_field("$.source") + """ AS source,
    CASE WHEN json_type(js, '$.favorited') = 'BOOLEAN' THEN CAST(json_extract(js, '$.favorited') AS BOOLEAN) END AS favorited,
    """ + _int_field("$.retweet_count") + """ AS retweet_count,
    """ + _obj("$.retweeted_status", "{'text': " + _str_field("$.retweeted_status.text") + ", 'user': "
               + _obj("$.retweeted_status.user", "{'screen_name': " + _str_field("$.retweeted_status.user.screen_name")
                      + ", 'name': " + _str_field("$.retweeted_status.user.name") + "}") + "}") + """ AS retweeted_status,
    """ + _obj("$.entities", "{'urls': " + _list("$.entities.urls", "{'expanded_url': " + _x_str("expanded_url") + "}")
               + ", 'user_mentions': " + _list("$.entities.user_mentions",
                                               "{'screen_name': " + _x_str("screen_name") + ", 'name': " + _x_str("name") + "}")
               + ", 'hashtags': " + _list("$.entities.hashtags", "{'text': " + _x_str("text") + "}") + "}") + """ AS entities,
    """ + _str_field("$.text") + """ AS text,
    """ + _obj("$.user", "{'screen_name': " + _str_field("$.user.screen_name") + ", 'name': " + _str_field("$.user.name")
               + ", 'friends_count': " + _int_field("$.user.friends_count")
               + ", 'followers_count': " + _int_field("$.user.followers_count")
               + ", 'statuses_count': " + _int_field("$.user.statuses_count")
               + ", 'verified': CASE WHEN json_type(js, '$.user.verified') = 'BOOLEAN' THEN CAST(json_extract(js, '$.user.verified') AS BOOLEAN) END"
               + ", 'location': " + _str_field("$.user.location") + "}") + """ AS "user",
    CASE WHEN status = 'malformed' THEN line END AS corrupt_record
  FROM parsed)"""

RAW_JSON_PARSE_SQL = "WITH " + FULL_LINE_POSTS_CTE + """
SELECT file_name, line_no, id, created_at, source, favorited, retweet_count, retweeted_status, entities, text, "user",
       corrupt_record FROM full_posts"""

STREAM_CLEAN_POSTS_SQL = "WITH " + FULL_LINE_POSTS_CTE + """,
flat AS (
  SELECT file_name, line_no, id, source, text, "user".screen_name AS screen_name, "user".name AS name,
         "user".statuses_count AS statuses_count, "user".friends_count AS friends_count,
         "user".followers_count AS followers_count, "user".location AS location, retweeted_status,
         entities.hashtags AS hashtags, entities.user_mentions AS user_mentions
  FROM full_posts)
SELECT * FROM flat
WHERE COALESCE(statuses_count > 50
      AND CAST(friends_count AS DOUBLE) / NULLIF(CAST(followers_count AS DOUBLE), 0) > 0.01
      AND length(text) > 10 AND COALESCE(len(hashtags), 0) < 10, FALSE)
  AND COALESCE(regexp_matches(text, '[a-zA-Z0-9]') AND regexp_matches(location, '[a-zA-Z0-9]'), FALSE)"""
