"""Physical plans have the intended shape."""

import contextlib
import io

from conftest import sf_dir
from postpulse.operators import deletions, ingest
from postpulse.plans import jobs
from postpulse.sources.tables import read_phrases, read_post_lines
from postpulse.streaming.jobs import clean_line_posts, matching_lines


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_lexicon_join_is_broadcast(spark):
    plan = plan_of(jobs.rated_tokens(spark, sf_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_avoids_a_full_sort(spark):
    for job in (jobs.top_hashtags, jobs.top_authors, jobs.top_clients, jobs.most_followed_posts):
        assert "TakeOrderedAndProject" in plan_of(job(spark, sf_dir("sf0.01")))


def test_scan_reads_only_needed_fields_and_pushes_filters(spark):
    plan = plan_of(jobs.top_locations(spark, sf_dir("sf0.01")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "retweeted_status" not in read_schema
    assert "user_mentions" not in read_schema
    assert "favorited" not in read_schema


def test_no_python_udfs_in_report_jobs(spark):
    for job in (jobs.post_sentiment, jobs.keyword_tracking, jobs.location_sentiment, jobs.author_sessions,
                jobs.country_sentiment_suffix, jobs.hashtag_cooccurrence):
        plan = plan_of(job(spark, sf_dir("sf0.01")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_each_line_is_parsed_once(spark):
    tables_dir = sf_dir("sf0.001")
    lines = read_post_lines(spark, tables_dir)
    readers = [
        clean_line_posts(lines), matching_lines(lines, read_phrases(spark, tables_dir)), ingest.parse_landed(lines),
        ingest.quarantine_lines(lines), ingest.validation_summary(lines), ingest.late_arrivals(lines), ingest.language_mix(lines),
        deletions.delete_notices(lines), jobs.post_store_rows(lines),
    ]
    for df in readers:
        tree = df._jdf.queryExecution().optimizedPlan().toString()
        assert tree.count("from_json(") == 1 and "parse_json(" not in tree
