"""Reports over landed lines from sums that are kept per landing day.

A day's landed lines are parsed once. What the reports need of them is small:
how often each tag, location, author and client occurs, how many posts each
author sent from each location, the most followed posts, and the sum and
number of each author's word ratings. Those sums are stored by day and add up
to the same results as a run over all lines, redelivered ones included. So a
new day costs the scan of that day, however long the history is.
"""

import functools
from datetime import date, timedelta
from typing import Optional

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.client import client_label
from postpulse.functions.timeparse import utc_day
from postpulse.operators import rankings, sentiment
from postpulse.operators.cleaning import clean_posts
from postpulse.plans.reports import LANDED_REPORTS_SQL
from postpulse.sources.jsonlines import parse_lines
from postpulse.sources.store import stored

# Report name -> rows in it.
RANKINGS = {"hashtags": 10, "top_locations": 5, "users": 10, "top_sources": 3, "most_retweeted_people": 10}
FOLLOWED, FOLLOWED_ROWS = "max_followers", 10
RATINGS = "author_ratings"
PLACES = "author_locations"
EPOCH = date(1970, 1, 1)
SUMS = "report string, item string, author string, n long, rating long, lines long, day date"


def occurrences(clean: DataFrame) -> DataFrame:
    """(day, report, item, n) for every ranking, from one pass over the clean posts of some days."""

    def entry(report: str, item, n=F.lit(1)):
        return F.struct(F.lit(report).alias("report"), item.alias("item"), n.alias("n"))

    entries = F.array(
        entry("top_locations", F.col("location")),
        # An author's rows without an id don't count, but list the author.
        entry("users", F.col("screen_name"), F.col("id").isNotNull().cast("int")),
        entry("top_sources", client_label(F.col("source"))),
        entry("most_retweeted_people", F.col("retweeted_status")["user"]["screen_name"]),
    )
    tags = F.transform(F.coalesce("hashtags", F.array()), lambda tag: entry("hashtags", tag["text"]))
    rows = clean.select("day", F.explode(F.concat(entries, tags)).alias("entry")).select("day", "entry.*")
    return rows.filter(F.col("item").isNotNull()).groupBy("day", "report", "item").agg(F.sum("n").alias("n"))


def rating_sums(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(day, report, item, n, rating): number and sum of the word ratings of each author and day."""
    words = clean.select("day", "screen_name", F.explode(F.split(F.lower("text"), " ", -1)).alias("word"))
    return words.join(lexicon.select("word", "rating"), "word").groupBy("day", F.col("screen_name").alias("item")).agg(
        F.count("rating").alias("n"), F.sum("rating").alias("rating")
    ).withColumn("report", F.lit(RATINGS))


def author_places(clean: DataFrame) -> DataFrame:
    """(day, report, item, author, n): clean posts of each author from each location and day."""
    rows = clean.groupBy("day", F.col("location").alias("item"), F.col("screen_name").alias("author"))
    return rows.agg(F.count(F.lit(1)).alias("n")).withColumn("report", F.lit(PLACES))


def most_followed_rows(clean: DataFrame) -> DataFrame:
    """(day, report, item, n): each day's posts whose authors had the most followers.

    Every task passes on its own few top rows only, as Spark limits the
    groups of a ranked window before it shuffles them.
    """
    top = Window.partitionBy("day").orderBy(F.col("followers_count").desc_nulls_last(), F.col("screen_name").asc_nulls_last())
    ranked = clean.select("day", "screen_name", "followers_count").withColumn("_place", F.row_number().over(top))
    return ranked.filter(F.col("_place") <= FOLLOWED_ROWS).select(
        "day", F.lit(FOLLOWED).alias("report"), F.col("screen_name").alias("item"), F.col("followers_count").cast("long").alias("n")
    )


def landed_on(day: Optional[date]) -> Column:
    """Whether a line landed on a UTC day, as a plain range that reaches the scan; None stands for no landing time."""
    landed = F.col("landed_at")
    if day is None:
        return landed.isNull()
    start, end = [F.timestamp_seconds(F.lit(86400 * (d - EPOCH).days)) for d in (day, day + timedelta(days=1))]
    return (landed >= start) & (landed < end)


def kept_sums(spark: SparkSession, root: str, until: Optional[date] = None) -> DataFrame:
    """The sums stored under ``root``, of all days or those up to ``until``.

    A row without a report says how many lines its day had.
    """
    try:
        sums = spark.read.schema(SUMS).parquet(f"{root}/sums")
        return sums if until is None else sums.filter(F.col("day") <= F.lit(until))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMS)


def refresh(lines: DataFrame, lexicon: DataFrame, root: str) -> list:
    """Bring the sums under ``root`` up to date with the landed ``lines``; returns the days that were read.

    A day is read anew when its number of lines has changed. Lines without a
    landing time share a day of their own. A changed lexicon only applies to
    days read from then on; a new ``root`` applies it to all.
    """
    spark = lines.sparkSession
    sizes = lines.groupBy(utc_day(F.col("landed_at")).alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    known = kept_sums(spark, root).filter(F.col("report").isNull()).select(F.col("day").alias("known"), F.col("lines").alias("had"))
    changed = sizes.join(known, sizes["day"].eqNullSafe(known["known"]) & (sizes["lines"] == known["had"]), "left_anti").collect()
    if not changed:
        return []
    posts = parse_lines(lines.filter(functools.reduce(lambda a, b: a | b, [landed_on(r["day"]) for r in changed])))
    clean = stored(clean_posts(posts.withColumn("day", utc_day(F.col("landed_at"))), keep=["day"]), "daily_posts")
    marks = spark.createDataFrame([(r["day"], r["lines"]) for r in changed], "day date, lines long")
    parts = [occurrences(clean), author_places(clean), most_followed_rows(clean), rating_sums(clean, lexicon), marks]
    sums = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums.select("report", "item", "author", "n", "rating", "lines", "day").repartition("day", F.pmod(F.hash("item"), F.lit(16))).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/sums")
    return [r["day"] for r in changed]


def author_scores(spark: SparkSession, root: str, until: Optional[date] = None) -> DataFrame:
    """(screen_name, rating): each author's mean word rating over the kept days."""
    sums = kept_sums(spark, root, until).filter(F.col("report") == RATINGS).groupBy(F.col("item").alias("screen_name"))
    return sums.agg((F.sum("rating") / F.nullif(F.sum("n"), F.lit(0))).alias("rating"))


def ranked(spark: SparkSession, root: str, until: Optional[date] = None) -> dict:
    """Report name -> (item, value) of every ranking over the kept days."""
    counts = kept_sums(spark, root, until).groupBy("report", "item").agg(F.sum("n").alias("value"))
    return {
        name: rankings.top_k(counts.filter(F.col("report") == name).select("item", "value"), "value", "item", k)
        for name, k in RANKINGS.items()
    }


def report_items(spark: SparkSession, root: str) -> DataFrame:
    """The rankings and the polarity counts over all kept days: (report, item, value)."""
    parts = [rows.withColumn("report", F.lit(name)) for name, rows in ranked(spark, root).items()]
    polarity = sentiment.polarity_long(sentiment.polarity_counts(author_scores(spark, root)))
    parts.append(polarity.select(F.lit("count_sentiment").alias("report"), F.col("sentiment").alias("item"), F.col("n").alias("value")))
    return functools.reduce(DataFrame.unionByName, parts).select("report", "item", F.col("value").cast("double").alias("value"))


def full_reports(spark: SparkSession, root: str, until: date) -> dict:
    """Report name -> rows of the eight reports over all days up to ``until``, from the kept sums alone."""
    sums = kept_sums(spark, root, until)
    scores = stored(author_scores(spark, root, until), "author_scores")
    followed = sums.filter(F.col("report") == FOLLOWED).select("item", F.col("n").alias("value"))
    places = sums.filter(F.col("report") == PLACES).groupBy(F.col("item").alias("location"), F.col("author").alias("screen_name"))
    return ranked(spark, root, until) | {
        FOLLOWED: rankings.top_k(followed, "value", "item", FOLLOWED_ROWS),
        "location_sentiment_final": sentiment.location_means(places.agg(F.sum("n").alias("n_posts")), scores),
        "count_sentiment": sentiment.polarity_counts(scores),
    }


# Reference SQL (DuckDB): the same reports computed from all landed lines at once.
LANDED_DAILY_REPORTS_SQL = f"""SELECT * FROM ({LANDED_REPORTS_SQL})
WHERE report IN ({", ".join(f"'{name}'" for name in [*RANKINGS, "count_sentiment"])})"""
