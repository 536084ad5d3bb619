"""Operators on the hand-made edge posts, with values worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from fixtures import countries_df, lexicon_df, posts_df
from postpulse.functions.timeparse import post_time
from postpulse.operators import cleaning, geo, keywords, rankings, sentiment, timeseries


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_posts(posts_df(spark), keep=("created_at",)).cache()


@pytest.fixture(scope="module")
def scores(spark, clean):
    tokens = sentiment.explode_tokens(clean)
    return sentiment.user_sentiment(sentiment.rate_tokens(tokens, lexicon_df(spark)))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_spam_then_content_filter(spark):
    flat = cleaning.flatten_posts(posts_df(spark))
    spam_free = cleaning.filter_spam(flat)
    assert spam_free.count() == 10
    assert sorted(r.id for r in cleaning.require_alnum(spam_free).collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_cleaning_audit_counts_each_test(spark):
    audit = {r.test: (r.n_failed, r.n_input) for r in cleaning.cleaning_audit(posts_df(spark)).collect()}
    assert audit["statuses"] == (1, 15)
    assert audit["ratio"] == (2, 15)
    assert audit["length"] == (1, 15)
    assert audit["hashtags"] == (1, 15)
    assert audit["content"] == (3, 15)
    assert audit["clean"] == (8, 15)


def test_tokens_and_rated_tokens(spark, clean):
    tokens = sentiment.explode_tokens(clean)
    assert tokens.count() == 33
    assert tokens.filter(F.col("word") == "").count() == 1
    assert sentiment.rate_tokens(tokens, lexicon_df(spark)).count() == 10


def test_top_hashtags_case_sensitive(clean):
    assert rows(rankings.top_hashtags(clean)) == [("Messi", 4), ("WorldCup", 1), ("messi", 1)]


def test_top_locations_and_authors(clean):
    locs = rows(rankings.top_locations(clean))
    assert locs[0] == ("Lyon, France", 3)
    assert sorted(locs[1:]) == sorted([("Cape Town, South Africa", 1), ("Lagos, Nigeria", 1),
                                       ("Pretoria, South Africa", 1), ("Singapore ", 1)])
    assert rows(rankings.top_users(clean)) == [("ana", 2), ("ben", 1), ("cam", 1), ("dee", 1), ("eli", 1), ("fay", 1)]


def test_clients_and_shares(clean):
    assert rows(rankings.top_clients(clean)) == [("Android", 4), ("iPhone", 2), ("", 1)]
    assert [r.share for r in rankings.client_shares(clean).collect()] == [57.1, 28.6, 14.3]


def test_most_followed_keeps_repeated_authors(clean):
    assert rows(rankings.most_followed(clean)) == [
        ("ana", 510), ("ana", 500), ("ben", 300), ("cam", 200), ("eli", 100), ("fay", 100), ("dee", 50)]
    assert rows(rankings.most_followed(clean, per_user=True))[:2] == [("ana", 510), ("ben", 300)]


def test_most_retweeted(clean):
    assert rows(rankings.most_retweeted(clean)) == [("org1", 2), ("org2", 1)]


def test_author_scores(scores):
    got = {r.screen_name: r.rating for r in scores.collect()}
    assert got == {"ana": 1.75, "ben": -3.0, "cam": 0.0, "eli": 3.0, "fay": 4.0}


def test_location_scores_weight_posts(clean, scores):
    got = {r.location: r.rating for r in sentiment.location_sentiment(clean, scores).collect()}
    assert got["Lyon, France"] == pytest.approx(13 / 6)
    assert got["Lagos, Nigeria"] == -3.0
    assert got["Singapore "] == 0.0
    assert got["Pretoria, South Africa"] == 4.0
    assert got["Cape Town, South Africa"] is None
    scored = sentiment.location_sentiment(clean, scores, drop_unscored=True)
    assert scored.filter(F.col("rating").isNull()).count() == 0


def test_polarity(scores):
    assert rows(sentiment.polarity_counts(scores)) == [(3, 1, 1)]
    assert sorted(rows(sentiment.polarity_long(sentiment.polarity_counts(scores)))) == [
        ("negative", 1), ("neutral", 1), ("positive", 3)]


def test_country_rollup_last_token_and_suffix(spark, clean, scores):
    locations = sentiment.location_sentiment(clean, scores)
    countries = geo.load_countries(countries_df(spark))
    last = {r.country: r.rating for r in geo.country_sentiment(locations, countries).collect()}
    assert last.keys() == {"FRANCE", "NIGERIA"}
    assert last["FRANCE"] == pytest.approx(13 / 6)
    suffix = {r.country: r.rating for r in geo.country_sentiment(locations, countries_df(spark), match="suffix").collect()}
    assert suffix["SINGAPORE"] == 0.0
    assert suffix["SOUTH AFRICA"] == 4.0
    assert suffix["FRANCE"] == pytest.approx(13 / 6)


def test_suffix_prefers_longest_name(spark):
    locations = spark.createDataFrame(
        [("Ena, East Velmar", 1.0), ("Velmar ", 3.0), ("ena,velmar", 5.0)], "location string, rating double")
    names = countries_df(spark, ["Velmar", " east velmar\r"])
    got = {r.country: r.rating for r in geo.country_sentiment(locations, names, match="suffix").collect()}
    assert got == {"EAST VELMAR": 1.0, "VELMAR": 4.0}


def test_keyword_tracking(spark):
    phrases = spark.createDataFrame([("World Cup",), ("  messi ",), ("FIFA",), ("",)], "phrase string")
    hits = keywords.track_keywords(posts_df(spark), phrases)
    assert sorted(r.id for r in hits.collect()) == [1, 2, 3, 4, 6]
    by_id = {r.id: r.phrases for r in hits.collect()}
    assert by_id[3] == ["world cup"]
    assert by_id[1] == ["messi"]
    assert by_id[4] == ["world cup"]


def test_activity_windows(clean):
    timed = timeseries.with_post_time(clean)
    got = {(r.window_start.strftime("%H:%M"), r.screen_name): r.n
           for r in timeseries.activity_by_window(timed).collect()}
    assert got == {("14:00", "ana"): 2, ("14:00", "ben"): 1, ("14:00", "cam"): 1,
                   ("14:15", "dee"): 1, ("14:15", "eli"): 1, ("14:15", "fay"): 1}


def test_post_time_parsing(spark):
    df = spark.createDataFrame(
        [("Sat Jun 13 14:37:52 +0000 2026",), ("2026-06-14T10:00:00.000Z",), (None,), ("Sat Jun 13 14:37:52 +0100 2026",)],
        "created_at string")
    got = [r.ts for r in df.select(post_time(F.col("created_at")).alias("ts")).collect()]
    assert got[0] == datetime.datetime(2026, 6, 13, 14, 37, 52)
    assert got[1:] == [None, None, None]


def test_verified_activity_by_hand(spark):
    # Made-up authors: a is verified, b is not, c has no flag, z never posts.
    posts = [("a", True, "b"), ("a", True, None), ("b", False, "a"), ("b", False, "z"), ("c", None, "a"), (None, None, "a")]
    rows = [(name, (flag,), ((origin,),) if origin else None) for name, flag, origin in posts]
    clean = spark.createDataFrame(
        rows, "screen_name string, user struct<verified: boolean>, retweeted_status struct<user: struct<screen_name: string>>"
    )
    got = {r.verified: tuple(r)[1:] for r in rankings.verified_activity(clean).collect()}
    # Posts, authors and reposts received; reposts of z count where no flag is known.
    assert got == {True: (2, 1, 3), False: (2, 1, 1), None: (2, 1, 1)}


def test_longest_country_name_at_the_end_of_a_location(spark):
    names = spark.createDataFrame([("Guinea",), ("Papua New Guinea ",), ("new guinea",), ("Korea, Republic of",)], "country string")
    want = {
        "Lae, Papua New Guinea": "PAPUA NEW GUINEA", "old guinea": "GUINEA", "New Guinea": "NEW GUINEA", "Guinea Street": None,
        "x " * 20_000 + "Guinea": "GUINEA", "": None,
    }
    places = spark.createDataFrame([(place, 1.0) for place in want], "location string, rating double")
    assert {r.location: r.country for r in geo.location_countries(places, names).collect()} == want
