"""Reports per night and language, discovered phrases, and the copy of posts to give away."""

import datetime
import glob
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for, normalized, spark_rows
from conftest import sf_dir
from fixtures import countries_df, lexicon_df, posts_df
from postpulse.functions.timeparse import utc_day
from postpulse.operators import geo, phrases, sentiment, sharing
from postpulse.operators.cleaning import clean_posts
from postpulse.plans import audiences, nightly
from postpulse.plans.reports import LANDED_REPORTS_SQL
from postpulse.sources.schemas import LINE_SCHEMA
from postpulse.sources.tables import read_lexicon_table, read_post_lines


def _files(root):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/**/*", recursive=True) if os.path.isfile(p)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_night_equals_a_full_run_of_its_day(spark, scratch_dir, scale):
    tables_dir = sf_dir(scale)
    lines, lexicon = read_post_lines(spark, tables_dir), read_lexicon_table(spark, tables_dir)
    days = sorted(r[0] for r in lines.select(utc_day(F.col("landed_at"))).distinct().collect())
    # The last day arrives later than the others.
    nightly.run_nights(lines.filter(utc_day(F.col("landed_at")) < days[-1]), lexicon, scratch_dir)
    earlier = _files(scratch_dir)
    result = nightly.run_nights(lines, lexicon, scratch_dir)
    rows = spark_rows(result)
    written = _files(scratch_dir)
    assert earlier.items() <= written.items()
    assert spark_rows(nightly.run_nights(lines, lexicon, scratch_dir)) == rows and _files(scratch_dir) == written
    assert sorted(os.listdir(f"{scratch_dir}/reports")) == [d.isoformat() for d in days]
    con = duck_for(tables_dir)
    expected = []
    for day in days:
        con.execute(f"""CREATE OR REPLACE VIEW post_lines AS SELECT * FROM read_parquet('{tables_dir}/post_lines.parquet')
                        WHERE CAST(timezone('UTC', landed_at) AS DATE) <= DATE '{day}'""")
        expected += [(day, *row) for row in con.execute(LANDED_REPORTS_SQL).fetchall()]
    assert_same(rows, normalized(expected))


def _line(lang, author, text, place="Lyon"):
    user = f'"user":{{"screen_name":{author},"statuses_count":99,"friends_count":9,"followers_count":9,"location":"{place}"}}'
    return f'{{"id":1,"text":"{text}",{user}{lang}}}'


def test_each_language_has_reports_of_its_own(spark, scratch_dir):
    # Made-up lines: one author in two languages, languages that are no text or no file name, and one without a rating.
    rows = [
        _line(',"lang":"en"', '"ana"', "good good day"), _line(',"lang":"fr"', '"ana"', "bad bad bad day"),
        _line(',"lang":7', '"ana"', "good and bad day"), _line("", '"ben"', "good good day", "Nice"),
        _line(',"lang":""', '"ben"', "nothing to rate"), _line(',"lang":"a/b \\u00e9"', "null", "great great day"), "{", "",
    ]
    lines = spark.createDataFrame([("f", i, datetime.datetime(2026, 6, 11), line) for i, line in enumerate(rows)], LINE_SCHEMA)
    found = {(r.lang, r.item): r.value for r in audiences.language_reports(lines, lexicon_df(spark), scratch_dir).collect()}
    places = {k: v for k, v in found.items() if k[1] in ("Lyon", "Nice")}
    assert places == {("en", "Lyon"): 3.0, ("fr", "Lyon"): -3.0, (None, "Lyon"): 0.0, (None, "Nice"): 3.0, ("", "Lyon"): None, ("a/b é", "Lyon"): None}
    counts = {lang: tuple(found[lang, c] for c in sentiment.POLARITY_CLASSES) for lang in {k[0] for k in found}}
    assert counts == {"en": (1, 0, 0), "fr": (0, 1, 0), None: (1, 0, 1), "": (0, 0, 0), "a/b é": (1, 0, 0)}
    for report in (audiences.LOCATIONS, audiences.POLARITY):
        folders = [f for f in os.listdir(f"{scratch_dir}/{report}") if f.startswith("language=")]
        assert len(folders) == 5 and {"language=code-en", "language=none"} < set(folders)
    (english,) = glob.glob(f"{scratch_dir}/{audiences.LOCATIONS}/language=code-en/*.csv")
    assert open(english, encoding="utf-8").read() == '"Lyon","3.0"\n'


def _plain_phrases(texts):
    pairs = Counter()
    for text in set(map(str.lower, texts)):
        spans = [(m.start(), m.end(), m.group()) for m in re.finditer(r"[^\W_]+", text)]
        pairs.update((a[2], b[2]) for a, b in zip(spans, spans[1:]) if text[a[1]:b[0]].strip(" ") == "")
    total, first, second = sum(pairs.values()), defaultdict(int), defaultdict(int)
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    found = {}
    for (a, b), n in pairs.items():
        x, y = first[a], second[b]
        cells = [(n, x * y), (x - n, x * (total - y)), (y - n, (total - x) * y), (total - x - y + n, (total - x) * (total - y))]
        score = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        if n >= 2 and n * total > x * y and score >= 10.83:
            found[a, b] = (n, round(score, 6))
    return found


def test_phrases_are_found_by_their_association(spark):
    # Made-up posts. Text in another case is the same text; a comma, a tab or a line end parts two words.
    texts = [f"World  Cup number{i} of the year{i}, world" for i in range(12)] + ["WORLD  CUP number1 of the year1, world"]
    texts += [f"the cup{i}\tof world{i}\ncup of the day" for i in range(9)] + ["", "one", " ! ", None]
    clean = spark.createDataFrame([(t,) for t in texts], "text string")
    wanted = spark.createDataFrame([(" Cup  WORLD ",), ("day",), ("world cup final",)], "phrase string")
    found = phrases.discover_phrases(clean, wanted).collect()
    expected = _plain_phrases([t for t in texts if t is not None])
    assert ("world", "cup") in expected and {(r.word_a, r.word_b): (r.n, round(r.score, 6)) for r in found} == expected
    assert {(r.word_a, r.word_b) for r in found if r.tracked} == {p for p in expected if set(p) == {"world", "cup"} or "day" in p}


def test_shared_posts_keep_the_sentiment_but_no_names(spark):
    clean, lexicon = clean_posts(posts_df(spark)), lexicon_df(spark, [("good", 3), ("good", 1), ("great", 3), ("bad", -3), (None, 1)])
    shared = sharing.shareable_posts(clean, lexicon, countries_df(spark), b"key of the test")
    rows = shared.collect()
    assert len(rows) == clean.count() and {tuple(r.words) for r in rows} >= {("good", "good"), ("bad",), ()}
    assert len({r.author for r in rows}) == clean.select("screen_name").distinct().count()
    assert len({r.place for r in rows}) == clean.select("location").distinct().count()
    assert all(re.fullmatch("[0-9a-f]{64}", name) for r in rows for name in (r.author, r.place))
    assert sorted(shared.collect()) == sorted(rows)
    other = sharing.shareable_posts(clean, lexicon, countries_df(spark), b"another key")
    assert not {r.author for r in rows} & {r.author for r in other.collect()}
    assert "key of the test" not in shared._jdf.queryExecution().toString()

    scores = sentiment.user_sentiment(sentiment.rate_tokens(sentiment.explode_tokens(clean), lexicon))
    copied = shared.select(F.col("author").alias("screen_name"), F.col("place").alias("location"), "country", "words")
    again = sentiment.user_sentiment(copied.select("screen_name", F.explode("words").alias("word")).join(lexicon, "word"))
    assert spark_rows(sentiment.polarity_counts(again)) == spark_rows(sentiment.polarity_counts(scores))
    places = sentiment.location_sentiment(copied, again).join(copied.select("location", "country").distinct(), "location")
    by_country = geo.country_means(places.filter("country IS NOT NULL"))
    original = geo.country_sentiment(sentiment.location_sentiment(clean, scores), countries_df(spark), match="suffix")
    assert spark_rows(by_country) == spark_rows(original)
    with pytest.raises(ValueError):
        sharing.shareable_posts(clean, lexicon, countries_df(spark), b"")
