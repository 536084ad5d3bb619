"""A hand-made set of posts that sits on every cleaning threshold.

All names, texts and places are made up for the tests.
"""

import datetime

from postpulse.sources.schemas import POST_SCHEMA

BASE_TIME = datetime.datetime(2018, 6, 30, 14, 0, 0)
ANCHOR = '<a href="u">{}</a>'


def _post(i, author="zed", text="good good good day", location="Lyon, France", statuses=100, friends=100,
          followers=100, tags=(), retweets=None, source=ANCHOR.format("Android"), null_tags=False):
    created = BASE_TIME + datetime.timedelta(minutes=4 * (i - 1))
    hashtags = None if null_tags else [{"text": t} for t in tags]
    rt = {"text": "orig", "user": {"screen_name": retweets, "name": retweets}} if retweets else None
    return {
        "id": i,
        "created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"),
        "source": source,
        "favorited": False,
        "retweet_count": 0,
        "retweeted_status": rt,
        "entities": {"urls": [], "user_mentions": [], "hashtags": hashtags},
        "text": text,
        "user": {"screen_name": author, "name": author, "friends_count": friends, "followers_count": followers,
                 "statuses_count": statuses, "verified": False, "location": location},
    }


def edge_posts():
    return [
        _post(1, "ana", "Messi good good win", tags=["Messi", "WorldCup"], followers=500),
        _post(2, "ana", "FIFA bad  referee today", tags=["Messi", "messi"], followers=510, retweets="org1"),
        _post(3, "ben", "World Cup BAD awful day", location="Lagos, Nigeria", tags=["Messi", "Messi"],
              followers=300, source=ANCHOR.format("iPhone"), retweets="org1"),
        _post(4, "cam", "good bad cup of the world", location="Singapore ", null_tags=True, followers=200,
              source="web"),
        _post(5, "dee", "good! great, no fun here", location="Cape Town, South Africa", followers=50,
              retweets="org2"),
        _post(6, "eli", "great goal by Messi", source=ANCHOR.format("iPhone")),
        _post(7, "fay", "win for the hosts", location="Pretoria, South Africa"),
        _post(8, statuses=50),
        _post(9, friends=1),
        _post(10, followers=0),
        _post(11, text="good times"),
        _post(12, tags=[f"t{k}" for k in range(10)]),
        _post(13, text="★" * 12),
        _post(14, location=None),
        _post(15, location="東京"),
    ]


LEXICON = [("good", 3), ("great", 3), ("win", 4), ("bad", -3), ("awful", -3), ("no fun", -3)]
COUNTRIES = ["France", "Nigeria", "Singapore", "South Africa"]


def posts_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else edge_posts(), POST_SCHEMA)


def lexicon_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else LEXICON, "word string, rating int")


def countries_df(spark, names=None):
    return spark.createDataFrame([(n,) for n in (names if names is not None else COUNTRIES)], "country string")
