"""Counting and top-k reports over clean posts.

Every ranking sorts by its measure descending, then by its key ascending
(binary order, i.e. by code point), NULLs last, and keeps the first k.
``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of
at most k rows per partition, so no full sort or shuffle of the input
happens. Counting uses Spark's partial (map-side) aggregation, which also
absorbs hot keys such as one dominant hashtag.
"""

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.client import client_label
from postpulse.functions.urls import url_host
from postpulse.operators.cleaning import CLEAN_POSTS_CTE


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """First k rows by ``measure`` descending, then ``key`` ascending, NULLs last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def count_by(df: DataFrame, key: str, counted: Optional[str] = None, name: str = "n") -> DataFrame:
    """Rows per non-NULL ``key``; with ``counted``, only rows where that column is non-NULL."""
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(measure.alias(name))


def explode_hashtags(clean: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: (id, screen_name, ht), case kept."""
    return clean.select(
        "id", "screen_name", F.explode("hashtags").alias("_tag")
    ).select("id", "screen_name", F.col("_tag")["text"].alias("ht"))


def top_hashtags(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k most used tags, every occurrence counted, case-sensitive."""
    counts = count_by(explode_hashtags(clean), "ht", name="countht")
    return top_k(counts, "countht", "ht", k)


def top_locations(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k raw location strings with the most rows."""
    counts = count_by(clean, "location", name="cnt")
    return top_k(counts, "cnt", "location", k)


def top_users(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k authors with the most rows having a non-null id."""
    counts = count_by(clean, "screen_name", counted="id", name="cnt_id")
    return top_k(counts, "cnt_id", "screen_name", k)


def extract_client(clean: DataFrame, keep_marker: bool = False) -> DataFrame:
    """(id, screen_name, source) with source cut down to the client's display label."""
    return clean.select("id", "screen_name", client_label(F.col("source"), keep_marker).alias("source"))


def top_clients(clean: DataFrame, k: int = 3, keep_marker: bool = False) -> DataFrame:
    """The k most used client labels, the empty label included."""
    counts = count_by(extract_client(clean, keep_marker), "source", name="cnt_source")
    return top_k(counts, "cnt_source", "source", k)


def percent_of_total(value: Column, total: Column, digits: int = 1) -> Column:
    """100 * value / total, rounded half away from zero in exact decimal arithmetic."""
    exact = (value.cast("decimal(38,0)") * 100) / total.cast("decimal(38,0)")
    return F.when(total != 0, F.round(exact, digits).cast("double"))


def with_share(df: DataFrame, value: str, digits: int = 1) -> DataFrame:
    """Add ``share``: the row's percentage of the column total over the rows given.

    The total is one aggregated row joined back by broadcast; the input here is
    always a small report (a top-k or a three-row polarity table).
    """
    total = df.agg(F.sum(value).alias("_total"))
    return df.crossJoin(F.broadcast(total)).select(
        *df.columns, percent_of_total(F.col(value), F.col("_total"), digits).alias("share")
    )


def client_shares(clean: DataFrame, k: int = 3) -> DataFrame:
    """The top k clients with their percentage share within those k."""
    return with_share(top_clients(clean, k), "cnt_source")


def most_followed(clean: DataFrame, k: int = 10, per_user: bool = False) -> DataFrame:
    """Top rows by followers_count. ``per_user`` ranks each author's greatest count instead."""
    if per_user:
        rows = clean.filter(F.col("screen_name").isNotNull()).groupBy("screen_name").agg(
            F.max("followers_count").alias("followers_count")
        )
    else:
        rows = clean.select("screen_name", "followers_count")
    return top_k(rows, "followers_count", "screen_name", k)


def most_retweeted(clean: DataFrame, k: int = 10) -> DataFrame:
    """Authors whose posts are reposted most often among the clean rows."""
    origin = clean.select(F.col("retweeted_status")["user"]["screen_name"].alias("screen_name"))
    counts = count_by(origin, "screen_name", name="cnt_screen_name")
    return top_k(counts, "cnt_screen_name", "screen_name", k)


def top_mentioned(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts mentioned most often."""
    mentions = clean.select(F.explode("user_mentions").alias("_m")).select(
        F.col("_m")["screen_name"].alias("screen_name")
    )
    return top_k(count_by(mentions, "screen_name"), "n", "screen_name", k)


def top_url_hosts(clean_with_entities: DataFrame, k: int = 10) -> DataFrame:
    """Web hosts linked most often; input carries the ``entities`` struct."""
    urls = clean_with_entities.select(F.explode(F.col("entities")["urls"]).alias("_u"))
    hosts = urls.select(url_host(F.col("_u")["expanded_url"]).alias("host"))
    return top_k(count_by(hosts, "host"), "n", "host", k)


# Reference SQL (DuckDB) for the rankings.
HASHTAG_ROWS_SQL = "WITH " + CLEAN_POSTS_CTE + """
SELECT id, screen_name, h.text AS ht FROM (SELECT id, screen_name, unnest(hashtags) AS h FROM clean)"""

TOP_HASHTAGS_SQL = "WITH " + CLEAN_POSTS_CTE + """,
tags AS (SELECT unnest(hashtags).text AS ht FROM clean)
SELECT ht, CAST(count(*) AS BIGINT) AS countht FROM tags WHERE ht IS NOT NULL
GROUP BY ht ORDER BY countht DESC, ht ASC LIMIT 10"""

TOP_LOCATIONS_SQL = "WITH " + CLEAN_POSTS_CTE + """
SELECT location, CAST(count(*) AS BIGINT) AS cnt FROM clean WHERE location IS NOT NULL
GROUP BY location ORDER BY cnt DESC, location ASC LIMIT 5"""

TOP_AUTHORS_SQL = "WITH " + CLEAN_POSTS_CTE + """
SELECT screen_name, CAST(count(id) AS BIGINT) AS cnt_id FROM clean WHERE screen_name IS NOT NULL
GROUP BY screen_name ORDER BY cnt_id DESC, screen_name ASC LIMIT 10"""

CLIENT_LABEL_SQL_EXPR = """CASE WHEN source IS NULL THEN NULL
       WHEN instr(source, '>') > 0 AND instr(source, '</a>') > instr(source, '>')
       THEN substr(source, instr(source, '>') + 1, instr(source, '</a>') - instr(source, '>') - 1)
       ELSE '' END"""

CLIENT_LABELS_SQL = "WITH " + CLEAN_POSTS_CTE + """
SELECT id, screen_name, """ + CLIENT_LABEL_SQL_EXPR + """ AS source FROM clean"""

TOP_CLIENTS_SQL = "WITH " + CLEAN_POSTS_CTE + """,
labels AS (SELECT """ + CLIENT_LABEL_SQL_EXPR + """ AS source FROM clean)
SELECT source, CAST(count(*) AS BIGINT) AS cnt_source FROM labels WHERE source IS NOT NULL
GROUP BY source ORDER BY cnt_source DESC, source ASC LIMIT 3"""

CLIENT_SHARES_SQL = "WITH " + CLEAN_POSTS_CTE + """,
labels AS (SELECT """ + CLIENT_LABEL_SQL_EXPR + """ AS source FROM clean),
top AS (SELECT source, CAST(count(*) AS BIGINT) AS cnt_source FROM labels WHERE source IS NOT NULL
        GROUP BY source ORDER BY cnt_source DESC, source ASC LIMIT 3)
SELECT source, cnt_source,
       CAST(round(CAST(cnt_source AS DECIMAL(38,10)) * 100 / (SELECT sum(cnt_source) FROM top), 1) AS DOUBLE) AS share
FROM top"""

MOST_FOLLOWED_POSTS_SQL = "WITH " + CLEAN_POSTS_CTE + """
SELECT screen_name, followers_count FROM clean
ORDER BY followers_count DESC NULLS LAST, screen_name ASC NULLS LAST LIMIT 10"""

MOST_FOLLOWED_AUTHORS_SQL = "WITH " + CLEAN_POSTS_CTE + """
SELECT screen_name, max(followers_count) AS followers_count FROM clean WHERE screen_name IS NOT NULL
GROUP BY screen_name ORDER BY followers_count DESC NULLS LAST, screen_name ASC LIMIT 10"""

MOST_RETWEETED_AUTHORS_SQL = "WITH " + CLEAN_POSTS_CTE + """,
o AS (SELECT retweeted_status."user".screen_name AS screen_name FROM clean)
SELECT screen_name, CAST(count(*) AS BIGINT) AS cnt_screen_name FROM o WHERE screen_name IS NOT NULL
GROUP BY screen_name ORDER BY cnt_screen_name DESC, screen_name ASC LIMIT 10"""

TOP_MENTIONED_AUTHORS_SQL = "WITH " + CLEAN_POSTS_CTE + """,
m AS (SELECT unnest(user_mentions).screen_name AS screen_name FROM clean)
SELECT screen_name, CAST(count(*) AS BIGINT) AS n FROM m WHERE screen_name IS NOT NULL
GROUP BY screen_name ORDER BY n DESC, screen_name ASC LIMIT 10"""

URL_DOMAINS_TOP_SQL = "WITH " + CLEAN_POSTS_CTE + """,
u AS (SELECT unnest(urls).expanded_url AS url FROM clean),
r AS (SELECT url, instr(url, '://') AS pos FROM u WHERE url IS NOT NULL),
h AS (SELECT lower(regexp_extract(substr(url, pos + 3), '^([^/?#:]*)', 1)) AS host FROM r WHERE pos > 0)
SELECT host, CAST(count(*) AS BIGINT) AS n FROM h WHERE host <> ''
GROUP BY host ORDER BY n DESC, host ASC LIMIT 10"""


def verified_activity(clean_with_user: DataFrame) -> DataFrame:
    """Clean posts, distinct authors and reposts received, split by the author's verified flag.

    ``verified`` is NULL for authors whose flag is missing. Every clean row
    that reposts a named author counts for that author's flag, as seen on the
    author's own clean posts, and for NULL if there are none.
    """
    posts = clean_with_user.select("screen_name", F.col("user")["verified"].alias("verified"))
    per_flag = posts.groupBy("verified").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("screen_name").alias("n_authors")
    )
    flags = posts.filter(F.col("screen_name").isNotNull()).groupBy("screen_name").agg(
        F.max("verified").alias("verified")
    )
    origins = clean_with_user.select(F.col("retweeted_status")["user"]["screen_name"].alias("screen_name")).filter(
        F.col("screen_name").isNotNull()
    ).groupBy("screen_name").agg(F.count(F.lit(1)).alias("_reposts"))
    received = origins.join(flags, "screen_name", "left").groupBy("verified").agg(F.sum("_reposts").alias("reposts_received"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return per_flag.join(received, per_flag["verified"].eqNullSafe(received["verified"]), "full").select(
        F.coalesce(per_flag["verified"], received["verified"]).alias("verified"), count("n_posts"), count("n_authors"),
        F.coalesce("reposts_received", F.lit(0)).cast("bigint").alias("reposts_received"),
    )


VERIFIED_AUTHOR_ACTIVITY_SQL = "WITH " + CLEAN_POSTS_CTE + """,
per_flag AS (SELECT verified, CAST(count(*) AS BIGINT) AS n_posts, CAST(count(DISTINCT screen_name) AS BIGINT) AS n_authors
             FROM clean GROUP BY verified),
flags AS (SELECT screen_name, bool_or(verified) AS verified FROM clean WHERE screen_name IS NOT NULL GROUP BY screen_name),
origins AS (SELECT retweeted_status."user".screen_name AS screen_name, count(*) AS c FROM clean
            WHERE retweeted_status."user".screen_name IS NOT NULL GROUP BY 1),
received AS (SELECT f.verified, sum(o.c) AS r FROM origins o LEFT JOIN flags f ON o.screen_name = f.screen_name GROUP BY f.verified)
SELECT COALESCE(p.verified, r.verified) AS verified, COALESCE(p.n_posts, 0) AS n_posts, COALESCE(p.n_authors, 0) AS n_authors,
       CAST(COALESCE(r.r, 0) AS BIGINT) AS reposts_received
FROM per_flag p FULL JOIN received r ON p.verified IS NOT DISTINCT FROM r.verified"""
