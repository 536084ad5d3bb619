"""Text readers, stored tables, the full report run and the SQL views."""

import json
import os

from pyspark.sql import functions as F

from compare import assert_same, duck_for, duck_rows, spark_rows
from conftest import sf_dir
from fixtures import edge_posts
from postpulse.functions.client import client_label
from postpulse.operators import cleaning, rankings, sentiment
from postpulse.operators.rankings import TOP_HASHTAGS_SQL
from postpulse.plans import jobs, reports, views
from postpulse.sources import tables
from postpulse.sources.text_files import read_country_lines, read_json_posts, read_lexicon_tsv


def test_json_files_read_tolerantly(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-1.json"), "w", encoding="utf-8") as fh:
        for post in edge_posts():
            fh.write(json.dumps(post, ensure_ascii=False) + "\n")
        # Made-up damaged lines: truncated, blank, and a notice with unknown keys.
        fh.write('{"id": 99, "text": "cut off\n\n{"delete": {"status": {"id": 1}}}\n')
    posts = read_json_posts(spark, folder)
    assert posts.count() == 18
    assert posts.filter(F.col("corrupt_record").isNotNull()).count() == 1
    clean = cleaning.clean_posts(posts)
    assert sorted(r.id for r in clean.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_lexicon_tsv_keeps_values_as_given(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lexicon.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('good\t3\nno fun\t-3\nGood \t2\n"quoted"\t1\nbad\t\n')
    got = [tuple(r) for r in read_lexicon_tsv(spark, path).collect()]
    assert got == [("good", 3), ("no fun", -3), ("Good ", 2), ('"quoted"', 1), ("bad", None)]


def test_country_lines_in_another_encoding(spark, scratch_dir):
    path = os.path.join(scratch_dir, "countries.txt")
    with open(path, "w", encoding="utf-16-be") as fh:
        fh.write("France\nCôte d'Ivoire \nSouth Africa\r\n\nKorea, Republic of")
    got = [r.country for r in read_country_lines(spark, path, encoding="UTF-16BE").collect()]
    assert [g.strip() for g in got] == ["France", "Côte d'Ivoire", "South Africa", "Korea, Republic of"]


def test_client_label_marker_option(spark):
    df = spark.createDataFrame([('<a href="x">App</a>',), ("web",), (None,), ("<a>open",)], "source string")
    plain = [r[0] for r in df.select(client_label(F.col("source"))).collect()]
    marked = [r[0] for r in df.select(client_label(F.col("source"), keep_marker=True)).collect()]
    assert plain == ["App", "", None, ""]
    assert marked == [">App", "", None, ""]


def test_lexicon_load_twice_keeps_one_copy(spark):
    first = jobs.lexicon_load(spark, sf_dir("sf0.01")).count()
    second = jobs.lexicon_load(spark, sf_dir("sf0.01")).count()
    assert first == second == tables.read_lexicon_table(spark, sf_dir("sf0.01")).count()


def test_report_run_writes_each_report_as_its_query(spark, scratch_dir):
    tables_dir = sf_dir("sf0.01")
    root = os.path.join(scratch_dir, "reports")
    posts = tables.read_posts(spark, tables_dir)
    lexicon = tables.read_lexicon_table(spark, tables_dir)
    clean = cleaning.clean_posts(posts)
    tokens = sentiment.explode_tokens(clean)
    counts = {r.report: r.n_rows for r in reports.export_reports(clean, tokens, lexicon, root).collect()}
    assert counts.keys() == set(reports.REPORT_SCHEMAS)
    back = reports.read_reports(spark, root)
    scores = sentiment.user_sentiment(sentiment.rate_tokens(tokens, lexicon))
    expected = {
        "hashtags": rankings.top_hashtags(clean),
        "users": rankings.top_users(clean),
        "top_sources": rankings.top_clients(clean),
        "location_sentiment_final": sentiment.location_sentiment(clean, scores),
        "count_sentiment": sentiment.polarity_counts(scores),
    }
    for name, df in expected.items():
        assert_same(spark_rows(back[name]), spark_rows(df))
        assert counts[name] == df.count()
    # A second run over the same root replaces, never appends.
    reports.export_reports(clean, tokens, lexicon, root)
    assert reports.read_reports(spark, root)["hashtags"].count() == counts["hashtags"]


def test_stage_views_answer_sql(spark):
    tables_dir = sf_dir("sf0.01")
    names = views.register_views(
        tables.read_posts(spark, tables_dir), tables.read_lexicon_table(spark, tables_dir),
        tables.read_countries_table(spark, tables_dir), prefix="t_")
    assert "t_cleaned_tweets" in names and "t_count_sentiment" in names
    got = spark.sql("SELECT ht, countht FROM t_hash_tags")
    assert_same(spark_rows(got), duck_rows(duck_for(tables_dir), TOP_HASHTAGS_SQL))
    counts = {r.view: r.n_rows for r in views.view_row_counts(spark, names).collect()}
    assert counts["t_count_sentiment"] == 1


def test_views_share_one_snapshot_with_other_sessions(spark):
    tables_dir = sf_dir("sf0.001")
    stages = jobs.stage_views(spark, tables_dir)
    scans = [name for name in stages.inputFiles() if "/posts.parquet" in name]
    assert len(scans) == 1
    other = spark.newSession()
    counts = {r.view: r.n_rows for r in stages.collect()}
    for name in ("cleaned_tweets", "remove_spam", "country_sentiment"):
        assert other.table(f"global_temp.{name}").count() == counts[name]
    # All but the view of the posts themselves read the snapshot.
    for name in counts.keys() - {"raw_tweets"}:
        assert not any("/posts.parquet/" in f or f.endswith("/posts.parquet") for f in other.table(f"global_temp.{name}").inputFiles()), name
