"""Streams equal batch over the same lines, across a stop and restart."""

import glob
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from postpulse.operators import dedupe, rankings, sentiment
from postpulse.sources import tables
from postpulse.sources.schemas import LINE_SCHEMA
from postpulse.streaming import jobs as stream_jobs
from postpulse.streaming.sources import stream_lines, stream_text_lines


@pytest.fixture(scope="module")
def landed(spark):
    """The first 80 landed files of the sf0.01 lines, oldest first."""
    lines = tables.read_post_lines(spark, sf_dir("sf0.01"))
    files = [r.file_name for r in lines.groupBy("file_name").agg(F.max("landed_at").alias("t"))
             .orderBy("t", "file_name").collect()][:80]
    return lines.filter(F.col("file_name").isin(files)).cache(), files


def _stage(spark, lines, files, folder, first=0):
    for i, name in enumerate(files, start=first):
        lines.filter(F.col("file_name") == name).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"batch={i:05d}"))


def _run_twice(spark, landed, scratch_dir, start_query):
    """Stage half the files, run to the end, stage the rest, run again, run once more."""
    lines, files = landed
    folder = os.path.join(scratch_dir, "landing")
    half = len(files) // 2
    _stage(spark, lines, files[:half], folder)
    start_query(stream_lines(spark, folder + "/*", max_files_per_trigger=20)).awaitTermination()
    _stage(spark, lines, files[half:], folder, first=half)
    start_query(stream_lines(spark, folder + "/*", max_files_per_trigger=20)).awaitTermination()
    # A restart with nothing new must add nothing.
    start_query(stream_lines(spark, folder + "/*")).awaitTermination()
    return lines


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_landing_equals_batch_filter(spark, landed, scratch_dir):
    phrases = tables.read_phrases(spark, sf_dir("sf0.01"))
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    lines = _run_twice(spark, landed, scratch_dir, lambda s: stream_jobs.land_matching_lines(
        s, phrases, out, ck, max_lines_per_file=50, available_now=True))
    got = spark.read.option("lineSep", "\n").text(out).select("value")
    assert _bag(got) == _bag(stream_jobs.matching_lines(lines, phrases))
    files = glob.glob(os.path.join(out, "day=*", "hour=*", "batch=*", "*.txt"))
    assert files
    for f in files:
        with open(f, encoding="utf-8", newline="") as fh:
            assert fh.read().count("\n") <= 50


def test_only_the_folders_of_a_day_are_read(spark, scratch_dir):
    # Made-up lines of three days.
    rows = [("f", n, datetime(2026, 7, 1 + n // 2, 5 + n), f'{{"id":{n},"text":"goal"}}') for n in range(6)]
    lines, out = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "out")
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(lines)
    phrases = spark.createDataFrame([("Goal",)], "phrase string")
    stream_jobs.land_matching_lines(
        stream_lines(spark, lines), phrases, out, os.path.join(scratch_dir, "ck"), available_now=True
    ).awaitTermination()
    some = stream_jobs.read_landed(spark, out, date(2026, 7, 2), date(2026, 7, 2))
    assert sorted((r.line, r.hour) for r in some.collect()) == [(rows[2][3], 7), (rows[3][3], 8)]
    assert some.inputFiles() and all("/day=2026-07-02/" in f for f in some.inputFiles())
    assert stream_jobs.read_landed(spark, out).count() == 6
    assert stream_jobs.read_landed(spark, out, date(2026, 8, 1), date(2026, 8, 3)).count() == 0


def test_landing_with_a_long_phrase_list(spark, landed, scratch_dir):
    """The stream has the same plan for any number of phrases."""
    phrases = tables.read_phrases(spark, sf_dir("sf0.01")).select("phrase")
    many = phrases.union(spark.range(12_000).select(F.format_string("nowhere%s word", "id")))
    folder, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    lines, files = landed
    _stage(spark, lines, files[:20], folder)
    stream_jobs.land_matching_lines(stream_lines(spark, folder + "/*"), many, out, os.path.join(scratch_dir, "ck"),
                                    available_now=True).awaitTermination()
    expected = stream_jobs.matching_lines(lines.filter(F.col("file_name").isin(files[:20])), phrases)
    assert _bag(spark.read.option("lineSep", "\n").text(out).select("value")) == _bag(expected)


def test_clean_posts_stream_equals_batch(spark, landed, scratch_dir):
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    lines = _run_twice(spark, landed, scratch_dir,
                       lambda s: stream_jobs.append_clean_posts(s, out, ck, available_now=True))
    got = spark.read.parquet(out).select("file_name", "line_no", "id", "text", "screen_name")
    want = stream_jobs.clean_line_posts(lines).select("file_name", "line_no", "id", "text", "screen_name")
    assert _bag(got) == _bag(want)


def _aggregate_run(spark, landed, scratch_dir, make_agg, key):
    store = dedupe.BatchUpdates(spark, os.path.join(scratch_dir, "store"), key)
    ck = os.path.join(scratch_dir, "ck")
    lines = _run_twice(spark, landed, scratch_dir,
                       lambda s: stream_jobs.upsert_aggregate(make_agg(s), store, ck, available_now=True))
    return lines, store.current()


def test_top_hashtags_stream_equals_batch(spark, landed, scratch_dir):
    lines, counts = _aggregate_run(spark, landed, scratch_dir, stream_jobs.hashtag_counts, "ht")
    want = rankings.top_hashtags(stream_jobs.clean_line_posts(lines))
    assert [tuple(r) for r in rankings.top_k(counts, "countht", "ht", 10).collect()] == [tuple(r) for r in want.collect()]


def test_author_sentiment_stream_equals_batch(spark, landed, scratch_dir):
    lexicon = tables.read_lexicon_table(spark, sf_dir("sf0.01"))
    lines, sums = _aggregate_run(spark, landed, scratch_dir,
                                 lambda s: stream_jobs.author_rating_sums(s, lexicon), "screen_name")
    clean = stream_jobs.clean_line_posts(lines)
    want = sentiment.user_sentiment(sentiment.rate_tokens(sentiment.explode_tokens(clean), lexicon))
    got = {r.screen_name: r.rating for r in stream_jobs.author_means(sums).collect()}
    exp = {r.screen_name: r.rating for r in want.collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k] == pytest.approx(exp[k]) if exp[k] is not None else got[k] is None


def test_sliding_hashtags_stream_equals_batch(spark, landed, scratch_dir):
    lines, got = _aggregate_run(spark, landed, scratch_dir, stream_jobs.sliding_hashtag_counts,
                                ["window_start", "ht"])
    timed = stream_jobs._timed(lines)
    tags = timed.select("ts", F.explode("hashtags.text").alias("ht")).filter(F.col("ht").isNotNull())
    want = tags.groupBy(F.window("ts", "1 hour", "15 minutes").alias("w"), "ht").count().select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ht", F.col("count").alias("n"))
    assert _bag(got.select("window_start", "window_end", "ht", "n")) == _bag(want)


def test_activity_stream_within_watermark_bounds(spark, landed, scratch_dir):
    lines, got = _aggregate_run(spark, landed, scratch_dir, stream_jobs.activity_counts,
                                ["window_start", "screen_name"])
    timed = stream_jobs._timed(lines).filter(F.col("screen_name").isNotNull())
    batch = {(r.w.start, r.screen_name): r["count"]
             for r in timed.groupBy(F.window("ts", "15 minutes").alias("w"), "screen_name").count().collect()}
    streamed = {(r.window_start, r.screen_name): r.n for r in got.collect()}
    assert streamed.keys() <= batch.keys()
    assert all(0 < n <= batch[k] for k, n in streamed.items())
    assert sum(streamed.values()) >= 0.5 * sum(batch.values())


def test_raw_text_landing_folder_streams_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    # Made-up landed lines, one good object and one damaged line.
    with open(os.path.join(folder, "posts.a00.1.json"), "w", encoding="utf-8") as fh:
        fh.write('{"id": 1, "text": "kickoff soon"}\n{"id": 2, "tex\n')
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    query = stream_text_lines(spark, folder).writeStream.format("parquet").option("path", out) \
        .option("checkpointLocation", ck).trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.read.parquet(out).collect()
    assert sorted(r.line for r in got) == ['{"id": 1, "text": "kickoff soon"}', '{"id": 2, "tex']
    assert all(r.file_name.endswith("posts.a00.1.json") for r in got)


def test_backlog_is_worked_off_in_batches_of_bounded_size(spark, landed, scratch_dir):
    lines, files = landed
    folder, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _stage(spark, lines, files[:12], folder)
    size = max(os.path.getsize(f) for f in glob.glob(os.path.join(folder, "*", "*.parquet")))
    query = stream_jobs.append_clean_posts(
        stream_lines(spark, folder + "/*", max_bytes_per_trigger=3 * size), out, os.path.join(scratch_dir, "ck"), available_now=True
    )
    query.awaitTermination()
    assert sum(p.numInputRows > 0 for p in query.recentProgress) >= 4
    backlog = lines.filter(F.col("file_name").isin(files[:12]))
    keys = ["file_name", "line_no", "id"]
    assert _bag(spark.read.parquet(out).select(*keys)) == _bag(stream_jobs.clean_line_posts(backlog).select(*keys))
    with pytest.raises(ValueError):
        stream_lines(spark, folder, 1, 1)
