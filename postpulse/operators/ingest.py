"""Checks on landed lines: parse outcome per line and per file, quarantine
of malformed lines, and arrival lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.timeparse import post_time, utc_day
from postpulse.sources.jsonlines import parse_lines, read_objects


def parse_landed(lines: DataFrame) -> DataFrame:
    """Every landed line parsed into post columns, keyed by (file_name, line_no)."""
    return parse_lines(lines.drop("landed_at"))


def _probe(lines: DataFrame) -> DataFrame:
    """Status of each line plus the two fields ingest checks need (cheaper than a full parse)."""
    return read_objects(lines, "id bigint, created_at string").select(
        "file_name", "line_no", "landed_at", "line", F.col("_status").alias("status"), "_object.id", "_object.created_at"
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one complete JSON object, with their origin."""
    return read_objects(lines, "id bigint").filter(F.col("_status") == "malformed").select(
        "file_name", "line_no", "landed_at", "line"
    )


def validation_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: lines by outcome (blank, malformed, post, other) and close time."""
    probed = _probe(lines)
    is_object = F.col("status") == "object"
    return probed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "blank").alias("n_blank"),
        F.count_if(F.col("status") == "malformed").alias("n_malformed"),
        F.count_if(is_object & F.col("id").isNotNull()).alias("n_posts"),
        F.count_if(is_object & F.col("id").isNull()).alias("n_other"),
    ).select(
        "file_name", "landed_at",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_lines", "n_blank", "n_malformed", "n_posts", "n_other")],
    )


def late_arrivals(lines: DataFrame, max_lag_seconds: int = 15 * 60) -> DataFrame:
    """Post lines that became visible more than ``max_lag_seconds`` after the post time."""
    probed = _probe(lines).withColumn("created_ts", post_time(F.col("created_at")))
    lag = (F.unix_micros("landed_at") - F.unix_micros("created_ts")) / F.lit(1_000_000.0)
    return probed.filter(F.col("id").isNotNull() & F.col("created_ts").isNotNull()).select(
        "file_name", "line_no", "id", "created_ts", "landed_at", lag.alias("lag_seconds")
    ).filter(F.col("lag_seconds") > max_lag_seconds)


# Reference SQL (DuckDB). A line is an object when DuckDB's strict JSON
# reader accepts it and its top level is an object.
LINE_CLASS_CTE = """cls AS (
  SELECT file_name, line_no, landed_at, line,
         CASE WHEN trim(line, ' \t\n\r\x0B\x0C') = '' THEN 'blank'
              WHEN json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT' THEN 'object'
              ELSE 'malformed' END AS status
  FROM post_lines),
obj AS (
  SELECT *, CASE WHEN status = 'object' AND json_type(CAST(line AS JSON), '$.id') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(json_extract(CAST(line AS JSON), '$.id') AS BIGINT) END AS id,
            CASE WHEN status = 'object' AND json_type(CAST(line AS JSON), '$.created_at') = 'VARCHAR'
                 THEN json_extract_string(CAST(line AS JSON), '$.created_at') END AS created_at
  FROM cls)"""

MALFORMED_LINE_QUARANTINE_SQL = "WITH " + LINE_CLASS_CTE + """
SELECT file_name, line_no, landed_at, line FROM cls WHERE status = 'malformed'"""

INGEST_VALIDATION_SUMMARY_SQL = "WITH " + LINE_CLASS_CTE + """
SELECT file_name, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count_if(status = 'blank') AS BIGINT) AS n_blank,
       CAST(count_if(status = 'malformed') AS BIGINT) AS n_malformed,
       CAST(count_if(status = 'object' AND id IS NOT NULL) AS BIGINT) AS n_posts,
       CAST(count_if(status = 'object' AND id IS NULL) AS BIGINT) AS n_other
FROM obj GROUP BY file_name"""

LATE_ARRIVALS_SQL = "WITH " + LINE_CLASS_CTE + """,
t AS (SELECT file_name, line_no, id, landed_at,
             CASE WHEN regexp_full_match(created_at,
                  '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \\+0000 [0-9]{4}')
                  THEN CAST(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS created_ts
      FROM obj WHERE id IS NOT NULL)
SELECT file_name, line_no, id, created_ts, landed_at,
       (epoch_us(landed_at) - epoch_us(created_ts)) / 1000000.0 AS lag_seconds
FROM t WHERE created_ts IS NOT NULL AND (epoch_us(landed_at) - epoch_us(created_ts)) / 1000000.0 > 900"""


def language_mix(lines: DataFrame) -> DataFrame:
    """Post lines per declared language (the feed's extra ``lang`` key) per UTC day of post time.

    Only lines that are one JSON object with a non-null id and a post time
    count; a missing or non-string ``lang`` is reported as NULL.
    """
    posts = read_objects(lines, "id bigint, created_at string, lang string").select(
        "_object.id", post_time(F.col("_object")["created_at"]).alias("ts"), "_object.lang"
    ).filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return posts.groupBy(utc_day(F.col("ts")).alias("day"), "lang").agg(F.count(F.lit(1)).alias("n_posts"))


LANDED_LANGUAGE_MIX_SQL = "WITH " + LINE_CLASS_CTE + """,
l AS (SELECT id, created_at,
             CASE WHEN json_type(CAST(line AS JSON), '$.lang') = 'VARCHAR' THEN json_extract_string(CAST(line AS JSON), '$.lang') END AS lang
      FROM obj WHERE status = 'object' AND id IS NOT NULL),
t AS (SELECT lang, CASE WHEN regexp_full_match(created_at,
        '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \\+0000 [0-9]{4}')
        THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') END AS ts FROM l)
SELECT CAST(ts AS DATE) AS day, lang, CAST(count(*) AS BIGINT) AS n_posts FROM t WHERE ts IS NOT NULL GROUP BY ALL"""
