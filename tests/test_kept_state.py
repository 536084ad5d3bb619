"""Jobs that keep state between calls, and records that are hard to land."""

import datetime
import os

from pyspark.sql import functions as F

from conftest import sf_dir
from postpulse.functions.timeparse import utc_day
from postpulse.operators import sentiment
from postpulse.operators.cleaning import clean_posts
from postpulse.operators.deletions import purge_deleted
from postpulse.plans import daily, jobs
from postpulse.sources.jsonlines import parse_lines
from postpulse.sources.schemas import LINE_SCHEMA
from postpulse.sources.tables import read_lexicon_table, read_post_lines
from postpulse.sources.text_files import read_json_posts, write_landing


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_jobs_called_again_change_nothing(spark):
    for job in (jobs.posts_upsert_by_id, jobs.author_profile_upsert, jobs.stream_landing, jobs.top_hashtags_stream):
        first = _bag(job(spark, sf_dir("sf0.001")))
        assert first and _bag(job(spark, sf_dir("sf0.001"))) == first, job.__name__


def test_stream_job_goes_on_with_new_lines(spark, scratch_dir):
    tables_dir = os.path.join(scratch_dir, "tables")
    lines = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "post_lines.parquet"))
    half = lines.filter("line_no % 2 = 0").coalesce(1)
    half.write.parquet(os.path.join(tables_dir, "post_lines.parquet"))
    before = jobs.stream_clean_posts(spark, tables_dir).count()
    lines.filter("line_no % 2 <> 0").coalesce(1).write.mode("append").parquet(os.path.join(tables_dir, "post_lines.parquet"))
    after = jobs.stream_clean_posts(spark, tables_dir)
    assert 0 < before < after.count()
    assert _bag(after.select("file_name", "line_no", "id")) == _bag(
        jobs.stream_clean_posts(spark, sf_dir("sf0.001")).select("file_name", "line_no", "id"))


def _lines(spark, rows):
    at = datetime.datetime(2026, 6, 11, 12)
    return spark.createDataFrame([("f", n, at + datetime.timedelta(minutes=n), line) for n, line in rows], LINE_SCHEMA)


def _stored_text(folder):
    """Everything that the table's files hold, to see that a deleted text is gone from them."""
    import pyarrow.parquet as pq
    found = set()
    for base, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".parquet"):
                found |= set(pq.ParquetFile(os.path.join(base, f)).read(["text"])["text"].to_pylist())
    return found - {None}


def test_deleted_posts_leave_the_store(spark, scratch_dir):
    # Made-up lines: post 1 is deleted later, post 2 before it lands, post 3 stays, 9 never lands.
    first = _lines(spark, [
        (1, '{"id":1,"text":"one"}'), (2, '{"delete":{"status":{"id":2,"user_id":7}}}'), (3, '{"id":3,"text":"three"}'),
        (4, '{"delete":{"status":{"id":"3"}}}'), (5, '{"Delete":{"status":{"id":3}}}'), (6, "{"), (7, None),
    ])
    second = _lines(spark, [
        (11, '{"id":2,"text":"two"}'), (12, '{"delete":{"status":{"id":1}}}'), (13, '{"delete":{"status":{"id":9}}}'),
        (14, '{"delete":{"status":{"id":1}}}'),
    ])
    root = os.path.join(scratch_dir, "store")
    assert [(r.id, r.n_lines) for r in purge_deleted(first, root).collect()] == [(2, 0)]
    assert _stored_text(os.path.join(root, "posts")) == {"one", "three"}
    for _ in range(2):
        report = sorted((r.id, r.noticed_at.minute, r.n_lines) for r in purge_deleted(second, root).collect())
        assert report == [(1, 12, 0), (9, 13, 0)]
        assert _stored_text(os.path.join(root, "posts")) == {"three"}
    # With nothing left, the range of the last post is still rewritten.
    purge_deleted(_lines(spark, [(20, '{"delete":{"status":{"id":3}}}')]), root)
    assert _stored_text(os.path.join(root, "posts")) == set()


def test_landed_records_keep_their_bounds(spark, scratch_dir):
    # Made-up records: line ends between fields are allowed in JSON, those inside strings are not.
    lines = _lines(spark, [(1, '{"id":1,\n"text":"a"}'), (2, '{"id":2,\r\n"text":"b"}'), (3, '{"id":3,"text":"a\nb"}'), (4, None), (5, "")])
    path = os.path.join(scratch_dir, "landing")
    write_landing(lines, path)
    assert _bag(read_json_posts(spark, path).select("id", "text")) == sorted(
        [(1, "a"), (2, "b"), (None, None), (None, None), (None, None)], key=repr)


def test_only_new_days_are_read_for_daily_reports(spark, scratch_dir):
    tables_dir, root = sf_dir("sf0.01"), os.path.join(scratch_dir, "sums")
    lines, lexicon = read_post_lines(spark, tables_dir), read_lexicon_table(spark, tables_dir)
    days = sorted(r[0] for r in lines.select(utc_day(F.col("landed_at"))).distinct().collect())
    assert len(days) > 1
    before = lines.filter(utc_day(F.col("landed_at")) < days[-1])
    assert sorted(daily.refresh(before, lexicon, root)) == days[:-1]
    assert daily.refresh(lines, lexicon, root) == days[-1:]
    assert daily.refresh(lines, lexicon, root) == []
    whole = os.path.join(scratch_dir, "whole")
    daily.refresh(lines, lexicon, whole)
    assert _bag(daily.report_items(spark, root)) == _bag(daily.report_items(spark, whole))
    posts = clean_posts(parse_lines(lines))
    scores = sentiment.user_sentiment(sentiment.rate_tokens(sentiment.explode_tokens(posts), lexicon))
    assert _bag(daily.author_scores(spark, root)) == _bag(scores)
