"""Keyword tracking: which posts match which tracked phrases.

A phrase's words are the phrase trimmed, lower-cased and split on white
space. A text's words are the maximal runs of letters and digits in its
lower-cased form. A text matches a phrase when it holds every word of the
phrase, in any order.

Each phrase is looked up by its longest word, and only texts that hold this
word are tested for the others. The work grows with the words of the texts and
the matches found, not with texts times phrases, whatever the list's length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import normalize_phrase, phrase_words, text_words
from postpulse.operators.cleaning import CLEAN_POSTS_CTE


def normalize_phrases(phrases: DataFrame) -> DataFrame:
    """Distinct non-empty normalised phrases with their word lists."""
    norm = phrases.select(
        normalize_phrase(F.col("phrase")).alias("phrase"), phrase_words(F.col("phrase")).alias("words")
    )
    return norm.filter(F.col("phrase").isNotNull() & (F.size("words") > 0)).dropDuplicates(["phrase"])


def phrase_matches(posts: DataFrame, phrases: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``posts`` once for each phrase its text matches, with that phrase as ``phrase``."""
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    looked_up = normalize_phrases(phrases).select("phrase", F.col("words").alias("_needed"), longest.alias("_word"))
    by_word = posts.withColumn("_words", text_words(F.col(text_col))).select("*", F.explode("_words").alias("_word"))
    return (
        by_word.join(looked_up, "_word")
        .filter(F.size(F.array_except("_needed", "_words")) == 0)
        .drop("_word", "_words", "_needed")
    )


def track_keywords(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Posts whose text matches at least one phrase: (id, text, phrases), the phrases sorted."""
    rows = posts.select("id", "text", F.monotonically_increasing_id().alias("_row"))
    matched = phrase_matches(rows, phrases).groupBy("_row", "id", "text")
    return matched.agg(F.sort_array(F.collect_list("phrase")).alias("phrases")).drop("_row")


def keyword_match_counts(clean: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per phrase: matching clean rows and distinct authors; unmatched phrases give zeros."""
    per_phrase = phrase_matches(clean.select("screen_name", "text"), phrases).groupBy("phrase").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("screen_name").alias("n_authors")
    )
    every = normalize_phrases(phrases).select("phrase")
    return every.join(per_phrase, "phrase", "left").select(
        "phrase",
        F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        F.coalesce("n_authors", F.lit(0)).cast("bigint").alias("n_authors"),
    )


# Reference SQL (DuckDB) for keyword matching.
POST_TIME_SQL_EXPR = """CASE WHEN regexp_full_match(created_at,
  '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \\+0000 [0-9]{4}')
  THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') END"""

PHRASES_CTE = """phr AS (
  SELECT DISTINCT regexp_replace(lower(regexp_replace(phrase, '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g') AS phrase
  FROM tracked_phrases),
phw AS (SELECT phrase, list_distinct(string_split(phrase, ' ')) AS words FROM phr WHERE phrase <> '')"""

TEXT_WORDS_SQL = "list_distinct(regexp_extract_all(lower({t}), '[\\p{{L}}\\p{{N}}]+'))"

KEYWORD_TRACKING_SQL = "WITH " + PHRASES_CTE + """,
p AS (SELECT row_number() OVER () AS rid, id, text FROM posts WHERE text IS NOT NULL),
m AS (SELECT p.rid, p.id, p.text, phw.phrase FROM p JOIN phw
      ON list_has_all(""" + TEXT_WORDS_SQL.format(t="p.text") + """, phw.words))
SELECT id, text, list_sort(list_distinct(list(phrase))) AS phrases FROM m GROUP BY rid, id, text"""

KEYWORD_MATCH_COUNTS_SQL = "WITH " + CLEAN_POSTS_CTE + ", " + PHRASES_CTE + """,
m AS (SELECT phw.phrase, c.screen_name FROM clean c JOIN phw
      ON c.text IS NOT NULL AND list_has_all(""" + TEXT_WORDS_SQL.format(t="c.text") + """, phw.words))
SELECT phw.phrase, CAST(count(m.phrase) AS BIGINT) AS n_posts, CAST(count(DISTINCT m.screen_name) AS BIGINT) AS n_authors
FROM phw LEFT JOIN m ON phw.phrase = m.phrase GROUP BY phw.phrase"""

KEYWORD_VOLUME_HOURLY_SQL = "WITH " + PHRASES_CTE + """,
p AS (SELECT text, """ + POST_TIME_SQL_EXPR + """ AS ts FROM posts WHERE text IS NOT NULL)
SELECT phw.phrase, date_trunc('hour', p.ts) AS hour_start, CAST(count(*) AS BIGINT) AS n
FROM p JOIN phw ON list_has_all(""" + TEXT_WORDS_SQL.format(t="p.text") + """, phw.words)
WHERE p.ts IS NOT NULL GROUP BY ALL"""
