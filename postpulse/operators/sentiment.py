"""Lexicon sentiment: tokens, rated tokens and the author, post, location
and polarity scores built on them.

Three means weigh differently and must not be confused:

* an author's score averages all of their matched tokens (token-weighted);
* a location's score averages its posts' author scores (post-weighted);
* a country's score averages its location scores (location-weighted).

Where a function takes ``by``, it keeps the rows apart by those columns, as if
each of their values had a run of its own. They must not be null.
"""

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.client import client_label
from postpulse.functions.text import split_tokens
from postpulse.operators.cleaning import CLEAN_POSTS_CTE
from postpulse.operators.ordering import with_positions
from postpulse.operators.rankings import top_k, with_share

POLARITY_CLASSES = ["positive", "negative", "neutral"]


def split_words(clean: DataFrame) -> DataFrame:
    """Each clean post's text cut at every single space: (screen_name, words), case kept."""
    return clean.select("screen_name", split_tokens(F.col("text")).alias("words"))


def explode_tokens(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: (id, screen_name, word), lower-cased.

    Splits on U+0020 only, so punctuation stays attached and double spaces
    give empty tokens.
    """
    return clean.select(
        *by, "id", "screen_name", F.explode(split_tokens(F.col("text"))).alias("_token")
    ).select(*by, "id", "screen_name", F.lower("_token").alias("word"))


def rate_tokens(tokens: DataFrame, lexicon: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Inner equi-join of tokens to the lexicon: (screen_name, word, rating).

    Exact match: lexicon words are not trimmed or lower-cased; a word listed
    twice fans out; multi-word entries never match a single token.
    """
    lex = lexicon.select("word", "rating")
    return tokens.join(lex, "word", "inner").select(*by, "screen_name", "word", "rating")


def user_sentiment(rated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean rating per author over all matched tokens; a NULL author is one group."""
    return rated.groupBy(*by, "screen_name").agg(F.avg("rating").alias("rating"))


def rank_users(scores: DataFrame) -> DataFrame:
    """All scored authors with their 1-based place, most positive first."""
    order = [F.col("rating").desc_nulls_last(), F.col("screen_name").asc_nulls_last()]
    return with_positions(scores, order).select("position", "screen_name", "rating")


def attach_sentiment(clean: DataFrame, scores: DataFrame) -> DataFrame:
    """Every clean post with its author's score, NULL when the author is unscored."""
    return clean.select("id", "screen_name", "location").join(
        scores.filter(F.col("screen_name").isNotNull()), "screen_name", "left"
    ).select("id", "screen_name", "location", "rating")


def location_sentiment(
    clean: DataFrame, scores: DataFrame, drop_unscored: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Mean author score per raw location string, each author weighted by their posts there.

    Posts are first counted per (location, author), so only one row per pair
    crosses the join with the author scores instead of every post.
    """
    pairs = clean.filter(F.col("location").isNotNull()).groupBy(*by, "location", "screen_name").agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    out = location_means(pairs, scores, by)
    if drop_unscored:
        out = out.filter(F.col("rating").isNotNull())
    return out


def location_means(pairs: DataFrame, scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(location, rating) from the number of posts per location and author: (location, screen_name, n_posts)."""
    scored = pairs.join(scores.filter(F.col("screen_name").isNotNull()), [*by, "screen_name"], "left")
    weight = F.when(F.col("rating").isNotNull(), F.col("n_posts"))
    return scored.groupBy(*by, "location").agg(
        (F.sum(F.col("rating") * F.col("n_posts")) / F.sum(weight)).alias("rating")
    )


def polarity_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row: authors with a positive, negative and exactly neutral mean."""
    return scores.groupBy(*by).agg(
        F.count_if(F.col("rating") > 0).cast("bigint").alias("positive"),
        F.count_if(F.col("rating") < 0).cast("bigint").alias("negative"),
        F.count_if(F.col("rating") == 0).cast("bigint").alias("neutral"),
    )


def polarity_long(counts: DataFrame) -> DataFrame:
    """The polarity row as three (sentiment, n) rows."""
    return counts.unpivot([], POLARITY_CLASSES, "sentiment", "n")


def polarity_shares(counts: DataFrame) -> DataFrame:
    """The three polarity rows with their percentage of the total."""
    return with_share(polarity_long(counts), "n")


def score_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add n_tokens, n_rated, score_sum, score_mean and n_scored to each post row.

    Tokens are matched to the lexicon with a hash join (broadcast when the
    lexicon is provably small) and summed per post row. A post's tokens sit
    next to each other in one task, so the partial aggregation folds them
    to one row per post before the only shuffle. Repeated posts stay
    separate rows: rows are told apart by a generated row id.
    """
    carry = [c for c in posts.columns if c != "text"]
    keyed = posts.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_n_tokens", F.coalesce(F.size(split_tokens(F.col("text"))), F.lit(0)).cast("bigint")
    )
    tokens = keyed.select(
        "_row", "_n_tokens", *carry, F.explode_outer(split_tokens(F.col("text"))).alias("_t")
    ).withColumn("word", F.lower("_t"))
    lex = lexicon.select(F.col("word").alias("_lex_word"), F.col("rating").alias("_rating"))
    matched = tokens.join(lex, tokens["word"] == lex["_lex_word"], "left")
    per_post = matched.groupBy("_row", "_n_tokens", *carry).agg(
        F.count("_lex_word").alias("_pairs"),
        F.sum("_rating").cast("bigint").alias("_total"),
        F.count("_rating").alias("_rated"),
    )
    return per_post.select(
        *carry,
        F.col("_n_tokens").alias("n_tokens"),
        F.col("_pairs").cast("bigint").alias("n_rated"),
        F.when(F.col("_rated") > 0, F.col("_total")).alias("score_sum"),
        F.when(F.col("_rated") > 0, F.col("_total") / F.col("_rated")).alias("score_mean"),
        F.col("_rated").cast("bigint").alias("n_scored"),
    )


def post_sentiment(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per clean post row: n_tokens, n_rated, score_sum and score_mean."""
    scored = score_posts(clean.select("id", "screen_name", "text"), lexicon)
    return scored.select("id", "screen_name", "n_tokens", "n_rated", "score_sum", "score_mean")


def top_words(tokens: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent non-empty tokens."""
    counts = tokens.filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", "word", k)


def lexicon_gaps(tokens: DataFrame, lexicon: DataFrame, k: int = 50) -> DataFrame:
    """Frequent plain a-z words with no exact lexicon entry."""
    plain = tokens.filter(F.col("word").rlike("^[a-z]+$"))
    known = lexicon.select("word").filter(F.col("word").isNotNull()).distinct()
    gaps = plain.join(known, "word", "left_anti")
    return top_k(gaps.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "n", "word", k)


def suggest_ratings(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(word, n_posts, rating): plain a-z words that the lexicon lacks, rated by the scored posts they appear in.

    A post's score is the mean rating of its tokens, and every scored post
    with the word weighs the same. A post is reduced to its score and its
    unknown words where it is read.
    """
    lex = lexicon.filter(F.col("word").isNotNull()).select(F.col("word").alias("_lex_word"), F.col("rating").alias("_rating"))
    numbered = clean.select("text", F.monotonically_increasing_id().alias("_row"))
    tokens = numbered.select("_row", F.explode(split_tokens(F.col("text"))).alias("_t"))
    matched = tokens.select("_row", F.lower("_t").alias("word")).join(lex, F.col("word") == F.col("_lex_word"), "left")
    unknown = F.when(F.col("_lex_word").isNull() & F.col("word").rlike("^[a-z]+$"), F.col("word"))
    posts = matched.groupBy("_row").agg(F.avg("_rating").alias("score"), F.collect_set(unknown).alias("words"))
    rated = posts.filter(F.col("score").isNotNull()).select("score", F.explode("words").alias("word"))
    return rated.groupBy("word").agg(F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("rating"))


def hashtag_sentiment(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per tag: posts carrying it, their rated token pairs and the mean rating.

    Posts are scored in place first, so only per-post sums are exploded by tag.
    """
    scored = score_posts(clean.select("hashtags", "text"), lexicon)
    tags = scored.select(
        F.explode(F.array_distinct(F.filter(F.col("hashtags")["text"], lambda t: t.isNotNull()))).alias("ht"),
        "n_rated", "score_sum", "n_scored",
    )
    return tags.groupBy("ht").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_rated").cast("bigint").alias("n_rated"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("rating"),
    )


# Reference SQL (DuckDB) for the sentiment stages.
TOKENS_CTE = CLEAN_POSTS_CTE + """,
tokens AS (SELECT id, screen_name, lower(unnest(string_split(text, ' '))) AS word FROM clean)"""

RATED_CTE = TOKENS_CTE + """,
rated AS (SELECT t.screen_name, t.word, l.rating FROM tokens t JOIN lexicon l ON t.word = l.word)"""

AUTHOR_CTE = RATED_CTE + """,
author AS (SELECT screen_name, avg(rating) AS rating FROM rated GROUP BY screen_name)"""

SUGGESTED_RATINGS_SQL = "WITH " + CLEAN_POSTS_CTE + """,
numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, text FROM clean),
tok AS (SELECT rid, lower(unnest(string_split(text, ' '))) AS word FROM numbered),
score AS (SELECT rid, avg(l.rating) AS score FROM tok JOIN lexicon l ON tok.word = l.word GROUP BY rid),
cand AS (SELECT DISTINCT rid, word FROM tok WHERE regexp_full_match(word, '[a-z]+')
         AND word NOT IN (SELECT word FROM lexicon WHERE word IS NOT NULL))
SELECT word, count(*) AS n_posts, avg(score) AS rating
FROM cand JOIN score USING (rid) WHERE score IS NOT NULL GROUP BY word"""

SPLIT_WORDS_SQL = "WITH " + CLEAN_POSTS_CTE + """
SELECT screen_name, string_split(text, ' ') AS words FROM clean"""

TOKEN_TABLE_SQL = "WITH " + TOKENS_CTE + "\nSELECT id, screen_name, word FROM tokens"

RATED_TOKENS_SQL = "WITH " + RATED_CTE + "\nSELECT screen_name, word, rating FROM rated"

AUTHOR_SENTIMENT_SQL = "WITH " + AUTHOR_CTE + "\nSELECT screen_name, rating FROM author"

AUTHOR_SENTIMENT_RANKED_SQL = "WITH " + AUTHOR_CTE + """
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, screen_name ASC NULLS LAST) AS INTEGER) AS position,
       screen_name, rating FROM author"""

POSTS_WITH_AUTHOR_SCORE_SQL = "WITH " + AUTHOR_CTE + """
SELECT c.id, c.screen_name, c.location, a.rating FROM clean c LEFT JOIN author a ON c.screen_name = a.screen_name"""

LOCATION_CTE = AUTHOR_CTE + """,
loc AS (SELECT c.location, avg(a.rating) AS rating FROM clean c LEFT JOIN author a ON c.screen_name = a.screen_name
        WHERE c.location IS NOT NULL GROUP BY c.location)"""

LOCATION_SENTIMENT_SQL = "WITH " + LOCATION_CTE + "\nSELECT location, rating FROM loc"

LOCATION_SENTIMENT_SCORED_SQL = "WITH " + LOCATION_CTE + "\nSELECT location, rating FROM loc WHERE rating IS NOT NULL"

POLARITY_CTE = AUTHOR_CTE + """,
pol AS (SELECT CAST(count_if(rating > 0) AS BIGINT) AS positive, CAST(count_if(rating < 0) AS BIGINT) AS negative,
               CAST(count_if(rating = 0) AS BIGINT) AS neutral FROM author),
pl AS (SELECT 'positive' AS sentiment, positive AS n FROM pol UNION ALL SELECT 'negative', negative FROM pol
       UNION ALL SELECT 'neutral', neutral FROM pol)"""

POLARITY_COUNTS_SQL = "WITH " + POLARITY_CTE + "\nSELECT positive, negative, neutral FROM pol"

POLARITY_LONG_SQL = "WITH " + POLARITY_CTE + "\nSELECT sentiment, n FROM pl"

POLARITY_SHARES_SQL = "WITH " + POLARITY_CTE + """
SELECT sentiment, n, CASE WHEN (SELECT sum(n) FROM pl) = 0 THEN NULL
       ELSE CAST(round(CAST(n AS DECIMAL(38,10)) * 100 / (SELECT sum(n) FROM pl), 1) AS DOUBLE) END AS share FROM pl"""

POST_SCORES_CTE = CLEAN_POSTS_CTE + """,
rows AS (SELECT row_number() OVER () AS rid, * FROM clean),
tok AS (SELECT rid, lower(unnest(string_split(text, ' '))) AS word FROM rows),
hits AS (SELECT t.rid, count(*) AS n_rated, sum(l.rating) AS score_sum, avg(l.rating) AS score_mean
         FROM tok t JOIN lexicon l ON t.word = l.word GROUP BY t.rid),
ps AS (SELECT r.rid, r.id, r.screen_name, r.hashtags, r.created_at,
              CAST(COALESCE(len(string_split(r.text, ' ')), 0) AS BIGINT) AS n_tokens,
              CAST(COALESCE(h.n_rated, 0) AS BIGINT) AS n_rated, CAST(h.score_sum AS BIGINT) AS score_sum, h.score_mean
       FROM rows r LEFT JOIN hits h ON r.rid = h.rid)"""

POST_SENTIMENT_SQL = "WITH " + POST_SCORES_CTE + """
SELECT id, screen_name, n_tokens, n_rated, score_sum, score_mean FROM ps"""

TOP_WORDS_SQL = "WITH " + TOKENS_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM tokens WHERE word <> '' GROUP BY word ORDER BY n DESC, word ASC LIMIT 20"""

LEXICON_GAPS_SQL = "WITH " + TOKENS_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM tokens
WHERE regexp_full_match(word, '[a-z]+') AND word NOT IN (SELECT word FROM lexicon WHERE word IS NOT NULL)
GROUP BY word ORDER BY n DESC, word ASC LIMIT 50"""

HASHTAG_SENTIMENT_SQL = "WITH " + POST_SCORES_CTE + """,
tags AS (SELECT DISTINCT rid, unnest(hashtags).text AS ht FROM ps),
j AS (SELECT t.ht, p.rid, p.n_rated FROM tags t JOIN ps p ON t.rid = p.rid WHERE t.ht IS NOT NULL),
tokr AS (SELECT t.rid, l.rating FROM tok t JOIN lexicon l ON t.word = l.word)
SELECT j.ht, CAST(count(*) AS BIGINT) AS n_posts, CAST(sum(j.n_rated) AS BIGINT) AS n_rated,
       (SELECT avg(r.rating) FROM tokr r JOIN tags t2 ON r.rid = t2.rid WHERE t2.ht = j.ht) AS rating
FROM j GROUP BY j.ht"""


def client_sentiment(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per posting-client label: clean posts, rated token pairs and token-weighted mean rating."""
    labelled = clean.select(client_label(F.col("source")).alias("client"), "text").filter(
        F.col("client").isNotNull()
    )
    scored = score_posts(labelled, lexicon)
    return scored.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_rated").cast("bigint").alias("n_rated"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("rating"),
    )


CLIENT_SENTIMENT_SQL = "WITH " + POST_SCORES_CTE.replace(
    "ps AS (SELECT r.rid, r.id, r.screen_name, r.hashtags, r.created_at,",
    "ps AS (SELECT r.rid, r.id, r.screen_name, r.hashtags, r.created_at, r.source,",
) + """,
lab AS (SELECT ps.*, CASE WHEN source IS NULL THEN NULL
          WHEN instr(source, '>') > 0 AND instr(source, '</a>') > instr(source, '>')
          THEN substr(source, instr(source, '>') + 1, instr(source, '</a>') - instr(source, '>') - 1)
          ELSE '' END AS client FROM ps),
tokr AS (SELECT t.rid, l.rating FROM tok t JOIN lexicon l ON t.word = l.word)
SELECT client, CAST(count(*) AS BIGINT) AS n_posts, CAST(sum(n_rated) AS BIGINT) AS n_rated,
       (SELECT avg(r.rating) FROM tokr r JOIN lab l2 ON r.rid = l2.rid WHERE l2.client = lab.client) AS rating
FROM lab WHERE client IS NOT NULL GROUP BY client"""


def mention_sentiment(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per mentioned account: clean posts mentioning it, their rated token pairs and mean rating.

    A post counts once per distinct account it mentions; posts are scored in
    place first, so only per-post sums are exploded by mention.
    """
    names = F.array_distinct(F.filter(F.col("user_mentions")["screen_name"], lambda n: n.isNotNull()))
    scored = score_posts(clean.select(names.alias("_names"), "text"), lexicon)
    per_name = scored.select(F.explode("_names").alias("screen_name"), "n_rated", "score_sum", "n_scored")
    return per_name.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_rated").cast("bigint").alias("n_rated"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("rating"),
    )


MENTION_SENTIMENT_SQL = "WITH " + POST_SCORES_CTE.replace(
    "ps AS (SELECT r.rid, r.id, r.screen_name, r.hashtags, r.created_at,",
    "ps AS (SELECT r.rid, r.id, r.screen_name, r.hashtags, r.created_at, r.user_mentions,",
) + """,
m AS (SELECT DISTINCT rid, unnest(user_mentions).screen_name AS name FROM ps),
j AS (SELECT m.name, p.rid, p.n_rated FROM m JOIN ps p ON m.rid = p.rid WHERE m.name IS NOT NULL),
tokr AS (SELECT t.rid, l.rating FROM tok t JOIN lexicon l ON t.word = l.word)
SELECT j.name AS screen_name, CAST(count(*) AS BIGINT) AS n_posts, CAST(sum(j.n_rated) AS BIGINT) AS n_rated,
       (SELECT avg(r.rating) FROM tokr r JOIN m m2 ON r.rid = m2.rid WHERE m2.name = j.name) AS rating
FROM j GROUP BY j.name"""
