"""One job per analysis: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the Parquet tables under ``tables_dir`` (``posts``,
``post_lines``, ``lexicon``, ``countries``, ``tracked_phrases``,
``post_labels``) and returns its result lazily, except where the job's
purpose is to store something (a snapshot, a token table, a merged store),
in which case it writes under the shared folder and returns the stored rows.

Single reports compute straight from ``posts`` so the scan reads only the
columns and nested fields that report needs; the full report run
(``postpulse.plans.reports``) stores one cleaned snapshot for all reports.
"""

import secrets
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.timeparse import hour_start
from postpulse.operators import (
    approx, classifier, cleaning, dedupe, deletions, geo, graph, hashtags, highlights, ingest, keywords, phrases, rankings,
    sentiment, sharing, similarity, timeseries,
)
from postpulse.plans import audiences, daily, nightly, reports, views
from postpulse.sources import tables
from postpulse.sources.jsonlines import parse_lines
from postpulse.sources.reports import read_report, write_report
from postpulse.sources.schemas import FLAT_COLUMNS
from postpulse.sources.store import PublishedTable, job_path, publish_as_table, run_path, store_table, work_path
from postpulse.sources.text_files import read_json_posts, write_landing
from postpulse.streaming import jobs as stream_jobs
from postpulse.streaming import sources as stream_sources


def _clean(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return cleaning.clean_posts(tables.read_posts(spark, tables_dir), keep)


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_lexicon_table(spark, tables_dir)


def _author_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = sentiment.explode_tokens(_clean(spark, tables_dir))
    return sentiment.user_sentiment(sentiment.rate_tokens(tokens, _lexicon(spark, tables_dir)))


def _location_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return sentiment.location_sentiment(clean, _author_scores(spark, tables_dir))


# Cleaning ---------------------------------------------------------------

def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve analysis columns of every delivered post."""
    return cleaning.flatten_posts(tables.read_posts(spark, tables_dir))


def spam_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened posts passing the four spam tests."""
    return cleaning.filter_spam(cleaning.flatten_posts(tables.read_posts(spark, tables_dir)))


def content_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened posts whose text and location hold an ASCII letter or digit."""
    return cleaning.require_alnum(cleaning.flatten_posts(tables.read_posts(spark, tables_dir)))


def _published(spark: SparkSession, name: str, tables_dir: str) -> PublishedTable:
    return PublishedTable(spark, job_path(spark, name, tables_dir))


def clean_posts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a new cleaned snapshot (with created_at alongside) and return its twelve columns."""
    snapshot = _published(spark, "clean_posts", tables_dir).publish(_clean(spark, tables_dir, keep=("created_at",)))
    return snapshot.select(*FLAT_COLUMNS)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per cleaning test over all delivered posts."""
    return cleaning.cleaning_audit(tables.read_posts(spark, tables_dir))


def silenced_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors whose posts the cleaning removes entirely, with the tests they failed."""
    return cleaning.silenced_authors(tables.read_posts(spark, tables_dir))


# Rankings ---------------------------------------------------------------

def client_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean post's (id, screen_name) with the client label cut out of its source anchor."""
    return rankings.extract_client(_clean(spark, tables_dir))


def hashtag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag occurrence in clean posts: (id, screen_name, ht), case kept."""
    return rankings.explode_hashtags(_clean(spark, tables_dir))


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags in clean posts, every occurrence counted, case-sensitive."""
    return rankings.top_hashtags(_clean(spark, tables_dir))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five raw location strings with the most clean posts."""
    return rankings.top_locations(_clean(spark, tables_dir))


def top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten authors with the most clean posts (rows with a non-null id)."""
    return rankings.top_users(_clean(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most used posting clients among clean posts."""
    return rankings.top_clients(_clean(spark, tables_dir))


def client_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three clients with their percentage share within those three."""
    return rankings.client_shares(_clean(spark, tables_dir))


def most_followed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten clean post rows with the most author followers; an author may repeat."""
    return rankings.most_followed(_clean(spark, tables_dir))


def most_followed_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten authors with the highest follower count seen in their clean posts."""
    return rankings.most_followed(_clean(spark, tables_dir), per_user=True)


def most_retweeted_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten authors whose posts are reposted most often within the clean posts."""
    return rankings.most_retweeted(_clean(spark, tables_dir))


def top_mentioned_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounts mentioned most often in clean posts."""
    return rankings.top_mentioned(_clean(spark, tables_dir))


def url_domains_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten web hosts linked most often from clean posts."""
    return rankings.top_url_hosts(_clean(spark, tables_dir, keep=("entities",)))


# Sentiment --------------------------------------------------------------

def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the view ``split_words``, each clean post's text as a list of words, and return its rows."""
    sentiment.split_words(_clean(spark, tables_dir)).createOrReplaceTempView("split_words")
    return spark.table("split_words")


def token_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a new token table of the clean posts and return it."""
    return _published(spark, "tweet_word", tables_dir).publish(sentiment.explode_tokens(_clean(spark, tables_dir)))


def rated_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens joined to the lexicon by exact word: (screen_name, word, rating)."""
    tokens = sentiment.explode_tokens(_clean(spark, tables_dir))
    return sentiment.rate_tokens(tokens, _lexicon(spark, tables_dir))


def author_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating of all matched tokens per author (token-weighted)."""
    return _author_scores(spark, tables_dir)


def author_sentiment_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored author with its 1-based place, most positive first."""
    return sentiment.rank_users(_author_scores(spark, tables_dir))


def posts_with_author_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean post with its author's score, NULL when unscored."""
    return sentiment.attach_sentiment(_clean(spark, tables_dir), _author_scores(spark, tables_dir))


def location_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean author score per raw location string, each author weighted by their posts there."""
    return _location_scores(spark, tables_dir)


def location_sentiment_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location scores restricted to locations that have one."""
    return _location_scores(spark, tables_dir).filter(F.col("rating").isNotNull())


def polarity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: scored authors with a positive, negative and exactly neutral mean."""
    return sentiment.polarity_counts(_author_scores(spark, tables_dir))


def polarity_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The polarity counts as one (sentiment, n) row per class."""
    return sentiment.polarity_long(sentiment.polarity_counts(_author_scores(spark, tables_dir)))


def polarity_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The polarity classes with their percentage of scored authors."""
    return sentiment.polarity_shares(sentiment.polarity_counts(_author_scores(spark, tables_dir)))


def post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean post row: tokens, matched token-lexicon pairs, their rating sum and mean."""
    return sentiment.post_sentiment(_clean(spark, tables_dir), _lexicon(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent non-empty tokens in clean posts."""
    return sentiment.top_words(sentiment.explode_tokens(_clean(spark, tables_dir)))


def lexicon_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most frequent plain a-z words that the lexicon does not rate."""
    tokens = sentiment.explode_tokens(_clean(spark, tables_dir))
    return sentiment.lexicon_gaps(tokens, _lexicon(spark, tables_dir))


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag: clean posts carrying it, their rated token pairs and mean rating."""
    return sentiment.hashtag_sentiment(_clean(spark, tables_dir), _lexicon(spark, tables_dir))


def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the given rows, unchanged, as the lexicon table ``dictionary``."""
    return publish_as_table(_lexicon(spark, tables_dir), "dictionary", work_path(spark, "tables", "dictionary"))


# Geography --------------------------------------------------------------

def country_list_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country names stripped, upper-cased, non-empty and distinct."""
    return geo.load_countries(tables.read_countries_table(spark, tables_dir))


def location_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct location with its country lookup key (last space piece, stripped, upper-cased)."""
    return geo.location_keys(_clean(spark, tables_dir))


def location_country_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location scores whose lookup key is a listed country: (location, country, rating)."""
    countries = geo.load_countries(tables.read_countries_table(spark, tables_dir))
    matched = geo.match_countries(_location_scores(spark, tables_dir), countries)
    return matched.select("location", "country", "rating")


LOCATION_REPORT_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])


def report_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the location report as headerless CSV and read it back by position."""
    path = run_path(spark, "reports", "location_sentiment_final")
    write_report(_location_scores(spark, tables_dir), path)
    return read_report(spark, path, LOCATION_REPORT_SCHEMA)


def country_rollup_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location report -> CSV -> read back -> countries -> stored country table."""
    root = run_path(spark, "country_rollup")
    write_report(_location_scores(spark, tables_dir), f"{root}/location_sentiment_final")
    locations = read_report(spark, f"{root}/location_sentiment_final", LOCATION_REPORT_SCHEMA)
    countries = geo.load_countries(tables.read_countries_table(spark, tables_dir))
    table = geo.country_sentiment(locations, countries, match="last_token")
    return store_table(table, f"{root}/country_sentiment").orderBy("country")


def country_sentiment_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean location score per country matched by the longest listed name ending the location."""
    countries = tables.read_countries_table(spark, tables_dir)
    return geo.country_sentiment(_location_scores(spark, tables_dir), countries, match="suffix")


def location_country_suffix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored location beside the country it was matched to, to audit the matching."""
    countries = tables.read_countries_table(spark, tables_dir)
    return geo.location_countries(_location_scores(spark, tables_dir), countries)


# Ingest -----------------------------------------------------------------

def raw_json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line parsed against the declared schema, raw text kept for bad lines."""
    return ingest.parse_landed(tables.read_post_lines(spark, tables_dir))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish malformed landed lines in their own table and return them."""
    bad = ingest.quarantine_lines(tables.read_post_lines(spark, tables_dir))
    return _published(spark, "quarantine", tables_dir).publish(bad)


def ingest_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines that are blank, malformed, posts or other, and the close time."""
    return ingest.validation_summary(tables.read_post_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed post lines that became visible more than fifteen minutes after the post time."""
    return ingest.late_arrivals(tables.read_post_lines(spark, tables_dir))


# Keywords ---------------------------------------------------------------

def keyword_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered posts whose text matches a tracked phrase, with the matched phrases."""
    posts = tables.read_posts(spark, tables_dir)
    return keywords.track_keywords(posts, tables.read_phrases(spark, tables_dir))


def keyword_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked phrase: matching clean posts and distinct authors (zeros included)."""
    return keywords.keyword_match_counts(_clean(spark, tables_dir), tables.read_phrases(spark, tables_dir))


def keyword_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered posts matching each tracked phrase per UTC hour of post time."""
    posts = timeseries.with_post_time(tables.read_posts(spark, tables_dir).select("text", "created_at"))
    matched = keywords.phrase_matches(posts, tables.read_phrases(spark, tables_dir))
    per_hour = matched.select(hour_start(F.col("ts")).alias("hour_start"), "phrase")
    return per_hour.groupBy("phrase", "hour_start").agg(F.count(F.lit(1)).alias("n"))


# Post time --------------------------------------------------------------

def _timed_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.with_post_time(_clean(spark, tables_dir, keep=("created_at",)))


def activity_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts per author per fifteen-minute window of post time."""
    return timeseries.activity_by_window(_timed_clean(spark, tables_dir), "15 minutes")


def client_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting client's share of the clean posts of every UTC day."""
    return timeseries.client_share_by_day(_timed_clean(spark, tables_dir))


def sentiment_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts, rated token pairs and token-weighted mean rating per fifteen-minute window."""
    return timeseries.sentiment_by_window(_timed_clean(spark, tables_dir), _lexicon(spark, tables_dir))


def hashtag_trend_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences in clean posts per UTC hour of post time."""
    return timeseries.hashtag_trend(_timed_clean(spark, tables_dir)).select("hour_start", "ht", "n")


def author_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct post ids per author per UTC day."""
    return timeseries.daily_activity(_timed_clean(spark, tables_dir))


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's clean posts grouped into sessions split at gaps of thirty minutes or more."""
    return timeseries.sessions(_timed_clean(spark, tables_dir))


# Deliveries and keyed stores --------------------------------------------

def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids delivered more than once: rows, distinct versions and top retweet_count."""
    return dedupe.duplicate_deliveries(tables.read_posts(spark, tables_dir))


POST_STORE_ORDER = ["landed_at", "file_name", "line_no"]


def post_store_partition():
    """Post ids carry their creation time in the high bits, so a landed file's
    posts fall into one or two of these roughly 18-hour id ranges."""
    return F.shiftright(F.col("id"), 48)


def post_store_rows(lines: DataFrame) -> DataFrame:
    """Landed lines as post-store rows: parsed post fields plus the line's position."""
    parsed = parse_lines(lines)
    return parsed.filter(F.col("id").isNotNull()).select(
        "id", "landed_at", "file_name", "line_no", "created_at", "text",
        F.col("user")["screen_name"].alias("screen_name"), "retweet_count", "favorited",
    )


def posts_upsert_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every landed line, in landing order, to the post store keyed by id."""
    store = dedupe.KeyedStore(spark, job_path(spark, "post_store", tables_dir), "id", POST_STORE_ORDER,
                              partition_of=post_store_partition())
    merged = store.merge(post_store_rows(tables.read_post_lines(spark, tables_dir)))
    return merged.select("id", "file_name", "line_no", "created_at", "text", "screen_name",
                         "retweet_count", "favorited")


PROFILE_ORDER = ["last_post_id", "statuses_count", "followers_count"]


def profile_rows(posts: DataFrame) -> DataFrame:
    """Author profile rows from posts with an id and a named author."""
    user = F.col("user")
    return posts.filter(
        F.col("id").isNotNull() & user.isNotNull() & user["screen_name"].isNotNull()
    ).select(
        user["screen_name"].alias("screen_name"), user["name"].alias("name"),
        user["friends_count"].alias("friends_count"), user["followers_count"].alias("followers_count"),
        user["statuses_count"].alias("statuses_count"), user["verified"].alias("verified"),
        user["location"].alias("location"), F.col("id").alias("last_post_id"),
    )


def author_profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivered post into the profile store keyed by screen_name."""
    store = dedupe.KeyedStore(spark, job_path(spark, "profiles", tables_dir), "screen_name", PROFILE_ORDER)
    return store.merge(profile_rows(tables.read_posts(spark, tables_dir)))


def deleted_posts_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep posts their authors deleted out of the stored landed posts; report each deletion."""
    return deletions.purge_deleted(tables.read_post_lines(spark, tables_dir), job_path(spark, "landed_posts", tables_dir))


# Full run and SQL views -------------------------------------------------

def report_export_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a new cleaned snapshot and its token table, and write the eight reports from them as CSV; rows per report."""
    clean = clean_posts_build(spark, tables_dir)
    tokens = _published(spark, "tweet_word", tables_dir).publish(sentiment.explode_tokens(clean))
    return reports.export_reports(clean, tokens, _lexicon(spark, tables_dir), run_path(spark, "reports"))


def landing_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight reports from a landing folder of JSON text files, as (report, item, value) rows."""
    root = run_path(spark, "landing_reports")
    write_landing(tables.read_post_lines(spark, tables_dir), f"{root}/landing")
    clean = store_table(cleaning.clean_posts(read_json_posts(spark, f"{root}/landing")), f"{root}/clean_posts")
    tokens = store_table(sentiment.explode_tokens(clean), f"{root}/tweet_word")
    reports.write_run(clean, tokens, _lexicon(spark, tables_dir), f"{root}/reports")
    return reports.report_items(spark, f"{root}/reports")


def landed_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rankings and author polarity over all landed lines, from sums kept per landing day, as (report, item, value) rows.

    Only days with lines that arrived since the last call are parsed.
    """
    root = job_path(spark, "daily_sums", tables_dir)
    daily.refresh(tables.read_post_lines(spark, tables_dir), _lexicon(spark, tables_dir), root)
    return daily.report_items(spark, root)


def nightly_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight reports as they stood after each landing day, as (day, report, item, value) rows.

    Only days with lines that arrived since the last call are parsed, and only their reports and later ones are written.
    """
    lines = tables.read_post_lines(spark, tables_dir)
    return nightly.run_nights(lines, _lexicon(spark, tables_dir), job_path(spark, "nightly_reports", tables_dir))


def landing_language_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location and polarity reports of every language that landed lines declare, as (lang, report, item, value) rows."""
    lines = tables.read_post_lines(spark, tables_dir)
    return audiences.language_reports(lines, _lexicon(spark, tables_dir), run_path(spark, "language_reports"))


def stage_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register every stage as a view over one new snapshot, for all sessions, and return rows per view, via SQL."""
    names = views.register_views(
        tables.read_posts(spark, tables_dir), _lexicon(spark, tables_dir),
        tables.read_countries_table(spark, tables_dir), root=job_path(spark, "stage_views", tables_dir),
    )
    return views.view_row_counts(spark, names)


# Streams ----------------------------------------------------------------
# Each stream job follows the landed lines, runs until the available input is
# consumed, and returns what the stream has produced so far. Called again, it
# goes on where it stopped.

def _line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_sources.stream_lines(
        spark, tables.table_path(tables_dir, "post_lines") + "*", max_bytes_per_trigger=stream_sources.BATCH_BYTES
    )


def stream_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the lines of posts matching tracked phrases; return the landed lines."""
    root = job_path(spark, "landing", tables_dir)
    query = stream_jobs.land_matching_lines(
        _line_stream(spark, tables_dir), tables.read_phrases(spark, tables_dir),
        f"{root}/land", f"{root}/_checkpoint", available_now=True,
    )
    query.awaitTermination()
    return stream_jobs.read_landed(spark, f"{root}/land").select("line")


def stream_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed lines into a clean posts table; return the table."""
    root = job_path(spark, "stream_clean_posts", tables_dir)
    query = stream_jobs.append_clean_posts(
        _line_stream(spark, tables_dir), f"{root}/table", f"{root}/_checkpoint", available_now=True
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def _run_aggregate(spark: SparkSession, tables_dir: str, agg: DataFrame, name: str, key) -> DataFrame:
    root = job_path(spark, name, tables_dir)
    store = dedupe.BatchUpdates(spark, f"{root}/updates", key)
    stream_jobs.upsert_aggregate(agg, store, f"{root}/_checkpoint", available_now=True).awaitTermination()
    current = store.current()
    if current is None:
        return agg.sparkSession.createDataFrame([], agg.schema)
    return current


def activity_15min_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed posts per author per fifteen-minute window, with a fifteen-minute watermark."""
    agg = stream_jobs.activity_counts(_line_stream(spark, tables_dir))
    out = _run_aggregate(spark, tables_dir, agg, "activity_15min_stream", ["window_start", "screen_name"])
    return out.select("window_start", "window_end", "screen_name", "n")


def hashtag_trend_sliding_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed hashtag counts per one-hour window sliding every fifteen minutes."""
    agg = stream_jobs.sliding_hashtag_counts(_line_stream(spark, tables_dir))
    out = _run_aggregate(spark, tables_dir, agg, "hashtag_trend_sliding_stream", ["window_start", "ht"])
    return out.select("window_start", "window_end", "ht", "n")


def top_hashtags_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags, kept current while landed lines stream in."""
    agg = stream_jobs.hashtag_counts(_line_stream(spark, tables_dir))
    counts = _run_aggregate(spark, tables_dir, agg, "top_hashtags_stream", "ht")
    return rankings.top_k(counts.select("ht", "countht"), "countht", "ht", 10)


def author_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's token sentiment, kept current while landed lines stream in."""
    agg = stream_jobs.author_rating_sums(_line_stream(spark, tables_dir), _lexicon(spark, tables_dir))
    return stream_jobs.author_means(_run_aggregate(spark, tables_dir, agg, "author_sentiment_stream", "screen_name"))


# Graphs -----------------------------------------------------------------

def retweet_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repost graph edges: (reposting author, original author, rows)."""
    return graph.retweet_edges(_clean(spark, tables_dir))


def author_influence_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of authors over the weighted repost graph (self-reposts left out)."""
    edges = graph.retweet_edges(_clean(spark, tables_dir)).filter(F.col("src") != F.col("dst"))
    return graph.pagerank(edges)


def retweet_mention_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors linked by reposts or mentions, with their component's smallest name."""
    return graph.author_components(_clean(spark, tables_dir))


# Hashtags ---------------------------------------------------------------

def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct tags with the clean post rows carrying both."""
    return hashtags.cooccurrence(_clean(spark, tables_dir))


def hashtag_topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags clustered into topics by strongly associated co-occurrence."""
    return hashtags.topic_clusters(_clean(spark, tables_dir))


# Estimates --------------------------------------------------------------

def approx_distinct_authors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per UTC day (HyperLogLog++)."""
    posts = tables.read_posts(spark, tables_dir).select(
        F.col("user")["screen_name"].alias("screen_name"), "created_at"
    )
    return approx.distinct_authors_daily(timeseries.with_post_time(posts))


def approx_hashtag_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags holding at least one percent of all tag occurrences, with counts."""
    return approx.heavy_hitters(rankings.explode_hashtags(_clean(spark, tables_dir)))


def approx_follower_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of follower counts over clean posts."""
    return approx.follower_quantiles(_clean(spark, tables_dir))


def sampled_polarity_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity shares estimated from a seeded ten percent sample of scored authors."""
    return approx.sampled_polarity(_author_scores(spark, tables_dir), fraction=0.1, seed=42)


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different clean posts whose word sets have Jaccard similarity of 0.8 or more."""
    return similarity.near_duplicates(_clean(spark, tables_dir))


# Labels -----------------------------------------------------------------

def post_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A text classifier trained on human labels, predicting every clean post's class."""
    return classifier.train_and_predict(
        _clean(spark, tables_dir), tables.read_labels(spark, tables_dir)
    )


def lexicon_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion table of lexicon polarity against human labels."""
    scores = sentiment.post_sentiment(_clean(spark, tables_dir), _lexicon(spark, tables_dir))
    return classifier.lexicon_label_agreement(scores, tables.read_labels(spark, tables_dir))


# Further reports --------------------------------------------------------

def client_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-weighted lexicon sentiment of clean posts per posting client."""
    return sentiment.client_sentiment(_clean(spark, tables_dir), _lexicon(spark, tables_dir))


def verified_author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, authors and reposts received for verified versus unverified authors."""
    return rankings.verified_activity(_clean(spark, tables_dir, keep=("user",)))


def hashtag_sentiment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-weighted sentiment of the clean posts carrying each tag, per UTC hour."""
    return timeseries.hashtag_sentiment_by_hour(_timed_clean(spark, tables_dir), _lexicon(spark, tables_dir))


def mention_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-weighted sentiment of the clean posts mentioning each account."""
    return sentiment.mention_sentiment(_clean(spark, tables_dir), _lexicon(spark, tables_dir))


def author_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-weighted sentiment of each author's clean posts per UTC day."""
    return timeseries.author_sentiment_by_day(_timed_clean(spark, tables_dir), _lexicon(spark, tables_dir))


def landed_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed post lines per declared language per UTC day, to watch the feed's audience."""
    return ingest.language_mix(tables.read_post_lines(spark, tables_dir))


def posting_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The times at which posting surged, with the tag and the sentiment that marked each."""
    return highlights.posting_surges(_timed_clean(spark, tables_dir), _lexicon(spark, tables_dir))


def repost_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each original post, how often, by how many authors and over what time it was reposted."""
    return highlights.repost_spread(_clean(spark, tables_dir, keep=("created_at", "retweet_count")))


def lexicon_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested ratings for words the lexicon lacks, from the scored posts they appear in."""
    return sentiment.suggest_ratings(_clean(spark, tables_dir), _lexicon(spark, tables_dir))


def phrase_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-word phrases that clean posts use more often than chance explains, to extend the tracked phrases."""
    return phrases.discover_phrases(_clean(spark, tables_dir), tables.read_phrases(spark, tables_dir))


def shareable_posts_export(spark: SparkSession, tables_dir: str, secret: Optional[bytes] = None) -> DataFrame:
    """Publish a copy of the clean posts without names, ids or readable texts, and return it.

    The same ``secret`` gives the same pseudonyms. Without one, a new secret is
    drawn and forgotten, so that nobody can link two exports or test a name.
    """
    copy = sharing.shareable_posts(
        _clean(spark, tables_dir), _lexicon(spark, tables_dir), tables.read_countries_table(spark, tables_dir),
        secret or secrets.token_bytes(32),
    )
    return _published(spark, "shareable_posts", tables_dir).publish(copy)
