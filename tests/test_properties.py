"""Properties over generated posts (all generated values are made up)."""

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.operators import cleaning, rankings, sentiment
from postpulse.sources.schemas import POST_SCHEMA

WORDS = ["good", "bad", "win", "Messi", "cup", "★", "día", "", "no", "fun!", "GOOD"]
LEXICON = [("good", 3), ("bad", -3), ("win", 4), ("no fun", -3), ("good", 1), ("cup", None)]

texts = st.lists(st.sampled_from(WORDS), min_size=0, max_size=8).map(" ".join)
counts = st.one_of(st.none(), st.integers(min_value=0, max_value=200))
posts = st.lists(
    st.fixed_dictionaries({
        "author": st.sampled_from(["ana", "ben", "cam", None]),
        "text": st.one_of(st.none(), texts),
        "location": st.sampled_from(["Lyon, France", "東京", None, "x", "Singapore "]),
        "statuses": counts, "friends": counts, "followers": counts,
        "tags": st.one_of(st.none(), st.lists(st.sampled_from(["A", "a", "B"]), max_size=11)),
    }),
    min_size=1, max_size=25,
)


def to_rows(items):
    rows = []
    for i, p in enumerate(items):
        tags = None if p["tags"] is None else [{"text": t} for t in p["tags"]]
        rows.append({
            "id": i, "created_at": None, "source": None, "favorited": None, "retweet_count": None,
            "retweeted_status": None, "entities": {"urls": None, "user_mentions": None, "hashtags": tags},
            "text": p["text"],
            "user": {"screen_name": p["author"], "name": None, "friends_count": p["friends"],
                     "followers_count": p["followers"], "statuses_count": p["statuses"], "verified": None,
                     "location": p["location"]},
        })
    return rows


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(posts)
def test_cleaning_is_idempotent_and_ignores_partitioning(spark, items):
    df = spark.createDataFrame(to_rows(items), POST_SCHEMA)
    once = cleaning.require_alnum(cleaning.filter_spam(cleaning.flatten_posts(df)))
    twice = cleaning.require_alnum(cleaning.filter_spam(once))
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    spread = cleaning.clean_posts(df.repartition(5))
    assert sorted(r.id for r in spread.collect()) == sorted(r.id for r in once.collect())
    top = [tuple(r) for r in rankings.top_hashtags(once).collect()]
    assert top == [tuple(r) for r in rankings.top_hashtags(cleaning.clean_posts(df.repartition(3))).collect()]


@SETTINGS
@given(posts)
def test_polarity_sums_and_score_range(spark, items):
    df = spark.createDataFrame(to_rows(items), POST_SCHEMA)
    clean = cleaning.clean_posts(df)
    lexicon = spark.createDataFrame(LEXICON, "word string, rating int")
    scores = sentiment.user_sentiment(sentiment.rate_tokens(sentiment.explode_tokens(clean), lexicon))
    rated = [r.rating for r in scores.collect() if r.rating is not None]
    assert all(-3 <= x <= 4 for x in rated)
    pos, neg, neu = sentiment.polarity_counts(scores).collect()[0]
    assert pos + neg + neu == len(rated)
    posts_scored = sentiment.post_sentiment(clean, lexicon).collect()
    assert len(posts_scored) == clean.count()
    for r in posts_scored:
        assert r.n_rated >= 0 and (r.score_mean is None or -3 <= r.score_mean <= 4)
    locs = sentiment.location_sentiment(clean, scores).filter(F.col("rating").isNotNull()).collect()
    assert all(-3 <= r.rating <= 4 for r in locs)
