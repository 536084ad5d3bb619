"""Two-word phrases that posts use more often than chance explains.

A pair is two words in a row with only spaces between them. Words are runs of
letters and digits in the lower-cased text, as for tracked phrases. Posts with
the same lower-cased text count once, since reposts and repeated deliveries
say nothing about how people write.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.cleaning import CLEAN_POSTS_CTE
from postpulse.operators.keywords import PHRASES_CTE, TEXT_WORDS_SQL, phrase_matches
from postpulse.sources.store import stored

# Chi-squared value that chance exceeds once in a thousand pairs, at one degree of freedom.
SIGNIFICANT = 10.83


def word_pairs(texts: DataFrame) -> DataFrame:
    """(word_a, word_b, n): how often each pair of successive words occurs in the column ``text``."""
    stretches = texts.select(F.explode(F.split("text", r"[^\p{L}\p{N} ]+", -1)).alias("_stretch"))
    words = stretches.select(F.split(F.trim("_stretch"), " +", -1).alias("_words")).filter(F.size("_words") > 1)
    pairs = F.zip_with(
        F.slice("_words", F.lit(1), F.size("_words") - 1), F.slice("_words", F.lit(2), F.size("_words") - 1),
        lambda a, b: F.struct(a.alias("word_a"), b.alias("word_b")),
    )
    return words.select(F.explode(pairs).alias("_pair")).groupBy("_pair.word_a", "_pair.word_b").agg(F.count(F.lit(1)).alias("n"))


def association(n: Column, a: Column, b: Column, total: Column) -> Column:
    """Log-likelihood ratio of a pair seen ``n`` times, its words ``a`` and ``b`` times, among ``total`` pairs.

    Each of the four counts differs from the expected one by the same amount.
    Taking logarithms of that difference keeps the sum exact for large totals.
    """
    surplus = (n * total - a * b) / total

    def cell(seen: Column, row: Column, column: Column, sign: int) -> Column:
        return F.when(seen > 0, seen * F.log1p(sign * surplus * total / (row * column))).otherwise(0.0)

    return 2 * (
        cell(n, a, b, 1) + cell(a - n, a, total - b, -1) + cell(b - n, total - a, b, -1)
        + cell(total - a - b + n, total - a, total - b, 1)
    )


def discover_phrases(clean: DataFrame, phrases: DataFrame, at_least: int = 2, significant: float = SIGNIFICANT) -> DataFrame:
    """(word_a, word_b, n, score, tracked): pairs seen ``at_least`` times and significantly more often than by chance.

    ``tracked`` tells whether the two words together match a phrase of
    ``phrases`` already. Only counts of pairs and words are joined, never texts.
    """
    texts = clean.select(F.lower("text").alias("text")).distinct()
    pairs = stored(word_pairs(texts), "word_pairs")
    firsts = pairs.groupBy("word_a").agg(F.sum("n").alias("_a"))
    seconds = pairs.groupBy("word_b").agg(F.sum("n").alias("_b"))
    total = pairs.agg(F.sum("n").alias("_total"))
    counted = (
        pairs.filter(F.col("n") >= at_least).join(firsts, "word_a").join(seconds, "word_b")
        .crossJoin(F.broadcast(total))  # one row: the number of all pairs
    )
    exact = [F.col(c).cast("decimal(19,0)") for c in ("n", "_total", "_a", "_b")]
    scored = counted.filter(exact[0] * exact[1] > exact[2] * exact[3]).select(
        "word_a", "word_b", "n", association(*[F.col(c).cast("double") for c in ("n", "_a", "_b", "_total")]).alias("score")
    )
    found = stored(scored.filter(F.col("score") >= significant), "phrases")
    known = phrase_matches(found.select("word_a", "word_b", F.concat_ws(" ", "word_a", "word_b").alias("text")), phrases)
    known = known.select("word_a", "word_b").distinct().withColumn("tracked", F.lit(True))
    return found.join(known, ["word_a", "word_b"], "left").select(
        "word_a", "word_b", "n", "score", F.coalesce("tracked", F.lit(False)).alias("tracked")
    )


# Reference SQL (DuckDB). Every word is taken with the characters before it, which shows where a pair is broken.
DISCOVERED_PHRASES_SQL = "WITH " + CLEAN_POSTS_CTE + ", " + PHRASES_CTE + """,
texts AS MATERIALIZED (SELECT row_number() OVER () AS rid, text FROM (SELECT DISTINCT lower(text) AS text FROM clean)),
pieces AS (SELECT rid, generate_subscripts(p, 1) AS nth, unnest(p) AS piece
           FROM (SELECT rid, regexp_extract_all(text, '[^\\p{L}\\p{N}]*[\\p{L}\\p{N}]+') AS p FROM texts)),
words AS (SELECT rid, nth, regexp_extract(piece, '[\\p{L}\\p{N}]+') AS word, regexp_full_match(piece, ' +[\\p{L}\\p{N}]+') AS follows FROM pieces),
pairs AS (SELECT x.word AS word_a, y.word AS word_b, count(*) AS n
          FROM words x JOIN words y ON x.rid = y.rid AND y.nth = x.nth + 1 WHERE y.follows GROUP BY ALL),
counts AS (SELECT word_a, word_b, CAST(n AS DOUBLE) AS n, CAST(sum(n) OVER (PARTITION BY word_a) AS DOUBLE) AS a,
                  CAST(sum(n) OVER (PARTITION BY word_b) AS DOUBLE) AS b, CAST(sum(n) OVER () AS DOUBLE) AS t FROM pairs),
cells AS (SELECT *, [n, a - n, b - n, t - a - b + n] AS seen, [a * b / t, a * (t - b) / t, (t - a) * b / t, (t - a) * (t - b) / t] AS expected
          FROM counts WHERE n >= 2 AND n * t > a * b),
scores AS (SELECT *, 2 * list_sum(list_transform(list_zip(seen, expected), lambda c: CASE WHEN c[1] = 0 THEN 0 ELSE c[1] * ln(c[1] / c[2]) END)) AS score
           FROM cells)
SELECT word_a, word_b, CAST(n AS BIGINT) AS n, score, EXISTS (
  SELECT 1 FROM phw WHERE list_has_all(""" + TEXT_WORDS_SQL.format(t="word_a || ' ' || word_b") + """, phw.words)) AS tracked
FROM scores WHERE score >= 10.83"""
