"""Each job against its reference SQL run by DuckDB over the same tables."""

import pytest

from compare import assert_same, duck_for, duck_rows, spark_rows
from conftest import sf_dir
from postpulse.operators import (
    classifier, cleaning, dedupe, deletions, geo, graph, hashtags, highlights, ingest, keywords, phrases, rankings,
    sentiment, timeseries,
)
from postpulse.plans import audiences, daily, jobs, reports
from postpulse.streaming import jobs as stream_jobs

CASES = [
    (jobs.silenced_authors, cleaning.SILENCED_AUTHORS_SQL),
    (jobs.split_words, sentiment.SPLIT_WORDS_SQL),
    (jobs.client_share_daily, timeseries.CLIENT_SHARE_DAILY_SQL),
    (jobs.location_country_suffix_rows, geo.LOCATION_COUNTRIES_SQL),
    (jobs.flatten_posts, cleaning.FLATTEN_POSTS_SQL),
    (jobs.spam_filter, cleaning.SPAM_FILTER_SQL),
    (jobs.content_filter, cleaning.CONTENT_FILTER_SQL),
    (jobs.clean_posts_build, cleaning.CLEAN_POSTS_SQL),
    (jobs.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    (jobs.client_labels, rankings.CLIENT_LABELS_SQL),
    (jobs.hashtag_rows, rankings.HASHTAG_ROWS_SQL),
    (jobs.top_hashtags, rankings.TOP_HASHTAGS_SQL),
    (jobs.top_locations, rankings.TOP_LOCATIONS_SQL),
    (jobs.top_authors, rankings.TOP_AUTHORS_SQL),
    (jobs.top_clients, rankings.TOP_CLIENTS_SQL),
    (jobs.client_shares, rankings.CLIENT_SHARES_SQL),
    (jobs.most_followed_posts, rankings.MOST_FOLLOWED_POSTS_SQL),
    (jobs.most_followed_authors, rankings.MOST_FOLLOWED_AUTHORS_SQL),
    (jobs.most_retweeted_authors, rankings.MOST_RETWEETED_AUTHORS_SQL),
    (jobs.top_mentioned_authors, rankings.TOP_MENTIONED_AUTHORS_SQL),
    (jobs.url_domains_top, rankings.URL_DOMAINS_TOP_SQL),
    (jobs.token_table_build, sentiment.TOKEN_TABLE_SQL),
    (jobs.rated_tokens, sentiment.RATED_TOKENS_SQL),
    (jobs.author_sentiment, sentiment.AUTHOR_SENTIMENT_SQL),
    (jobs.author_sentiment_ranked, sentiment.AUTHOR_SENTIMENT_RANKED_SQL),
    (jobs.posts_with_author_score, sentiment.POSTS_WITH_AUTHOR_SCORE_SQL),
    (jobs.location_sentiment, sentiment.LOCATION_SENTIMENT_SQL),
    (jobs.location_sentiment_scored, sentiment.LOCATION_SENTIMENT_SCORED_SQL),
    (jobs.polarity_counts, sentiment.POLARITY_COUNTS_SQL),
    (jobs.polarity_long, sentiment.POLARITY_LONG_SQL),
    (jobs.polarity_shares, sentiment.POLARITY_SHARES_SQL),
    (jobs.post_sentiment, sentiment.POST_SENTIMENT_SQL),
    (jobs.top_words, sentiment.TOP_WORDS_SQL),
    (jobs.lexicon_gaps, sentiment.LEXICON_GAPS_SQL),
    (jobs.hashtag_sentiment, sentiment.HASHTAG_SENTIMENT_SQL),
    (jobs.country_list_load, geo.COUNTRY_LIST_LOAD_SQL),
    (jobs.location_keys, geo.LOCATION_KEYS_SQL),
    (jobs.location_country_match, geo.LOCATION_COUNTRY_MATCH_SQL),
    (jobs.country_rollup_run, geo.COUNTRY_ROLLUP_SQL),
    (jobs.country_sentiment_suffix, geo.COUNTRY_SENTIMENT_SUFFIX_SQL),
    (jobs.report_csv_round_trip, sentiment.LOCATION_SENTIMENT_SQL),
    (jobs.malformed_line_quarantine, ingest.MALFORMED_LINE_QUARANTINE_SQL),
    (jobs.ingest_validation_summary, ingest.INGEST_VALIDATION_SUMMARY_SQL),
    (jobs.late_arrivals, ingest.LATE_ARRIVALS_SQL),
    (jobs.keyword_tracking, keywords.KEYWORD_TRACKING_SQL),
    (jobs.keyword_match_counts, keywords.KEYWORD_MATCH_COUNTS_SQL),
    (jobs.keyword_volume_hourly, keywords.KEYWORD_VOLUME_HOURLY_SQL),
    (jobs.activity_15min, timeseries.ACTIVITY_15MIN_SQL),
    (jobs.sentiment_15min, timeseries.SENTIMENT_15MIN_SQL),
    (jobs.hashtag_trend_hourly, timeseries.HASHTAG_TREND_HOURLY_SQL),
    (jobs.author_daily_activity, timeseries.AUTHOR_DAILY_ACTIVITY_SQL),
    (jobs.author_sessions, timeseries.AUTHOR_SESSIONS_SQL),
    (jobs.duplicate_deliveries, dedupe.DUPLICATE_DELIVERIES_SQL),
    (jobs.posts_upsert_by_id, dedupe.POSTS_UPSERT_BY_ID_SQL),
    (jobs.author_profile_upsert, dedupe.AUTHOR_PROFILE_UPSERT_SQL),
    (jobs.client_sentiment, sentiment.CLIENT_SENTIMENT_SQL),
    (jobs.verified_author_activity, rankings.VERIFIED_AUTHOR_ACTIVITY_SQL),
    (jobs.stream_landing, stream_jobs.STREAM_LANDING_SQL),
    (jobs.top_hashtags_stream, stream_jobs.TOP_HASHTAGS_STREAM_SQL),
    (jobs.author_sentiment_stream, stream_jobs.AUTHOR_SENTIMENT_STREAM_SQL),
    (jobs.hashtag_trend_sliding_stream, stream_jobs.HASHTAG_TREND_SLIDING_STREAM_SQL),
    (jobs.raw_json_parse, stream_jobs.RAW_JSON_PARSE_SQL),
    (jobs.stream_clean_posts, stream_jobs.STREAM_CLEAN_POSTS_SQL),
    (jobs.retweet_edges, graph.RETWEET_EDGES_SQL),
    (jobs.hashtag_cooccurrence, hashtags.HASHTAG_COOCCURRENCE_SQL),
    (jobs.lexicon_label_agreement, classifier.LEXICON_LABEL_AGREEMENT_SQL),
    (jobs.report_export_run, reports.REPORT_ROW_COUNTS_SQL),
    (jobs.hashtag_sentiment_hourly, timeseries.HASHTAG_SENTIMENT_HOURLY_SQL),
    (jobs.mention_sentiment, sentiment.MENTION_SENTIMENT_SQL),
    (jobs.author_sentiment_daily, timeseries.AUTHOR_SENTIMENT_DAILY_SQL),
    (jobs.posting_surges, highlights.POSTING_SURGES_SQL),
    (jobs.repost_spread, highlights.REPOST_SPREAD_SQL),
    (jobs.lexicon_expansion, sentiment.SUGGESTED_RATINGS_SQL),
    (jobs.landing_reports_run, reports.LANDED_REPORTS_SQL),
    (jobs.landed_daily_reports, daily.LANDED_DAILY_REPORTS_SQL),
    (jobs.deleted_posts_purge, deletions.DELETED_POSTS_SQL),
    (jobs.landed_language_mix, ingest.LANDED_LANGUAGE_MIX_SQL),
    (jobs.landing_language_reports, audiences.LANGUAGE_REPORTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    tables_dir = sf_dir(scale)
    assert_same(spark_rows(job(spark, tables_dir)), duck_rows(duck_for(tables_dir), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrases_match_sql(spark, scale):
    # Scores are sums of logarithms, whose last digits depend on the order of the work.
    found = {(r[0], r[1]): r[2:] for r in spark_rows(jobs.phrase_discovery(spark, sf_dir(scale)))}
    expected = {(r[0], r[1]): r[2:] for r in duck_rows(duck_for(sf_dir(scale)), phrases.DISCOVERED_PHRASES_SQL)}
    assert expected and found.keys() == expected.keys()
    for pair, (n, score, tracked) in expected.items():
        assert found[pair] == (n, pytest.approx(score, rel=1e-8), tracked)
