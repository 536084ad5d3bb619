"""Locations to countries.

Two matching rules are offered. ``last_token`` keeps the original rule: the
last space-separated piece of the raw location, stripped and upper-cased,
must equal a listed country exactly. ``suffix`` normalises both sides
(upper case, non-alphanumeric runs to one space) and takes the longest
listed name that ends the location on a word boundary, so multi-word names
and ``City,Country`` forms match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.location import country_name, location_key, normalize_name
from postpulse.operators.sentiment import LOCATION_CTE


def load_countries(raw: DataFrame) -> DataFrame:
    """Stripped, upper-case, distinct, non-empty country names."""
    names = raw.select(country_name(F.col("country")).alias("country"))
    return names.filter(F.col("country").isNotNull() & (F.col("country") != "")).distinct()


def location_keys(clean: DataFrame) -> DataFrame:
    """Each distinct raw location with its lookup key."""
    locs = clean.select("location").filter(F.col("location").isNotNull()).distinct()
    return locs.select("location", location_key(F.col("location")).alias("location_key"))


def match_countries(locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows whose location key is a listed country: adds ``country`` (the key)."""
    names = countries.select(F.col("country").alias("_key"))
    keyed = locations.withColumn("_key", location_key(F.col("location")))
    return keyed.join(names, "_key", "inner").withColumn("country", F.col("_key")).drop("_key")


def country_means(matched: DataFrame) -> DataFrame:
    """Unweighted mean of location ratings per country, ordered by country."""
    return matched.groupBy("country").agg(F.avg("rating").alias("rating")).orderBy("country")


def country_sentiment(locations: DataFrame, countries: DataFrame, match: str = "last_token") -> DataFrame:
    """Mean location score per matched country."""
    if match == "last_token":
        matched = match_countries(locations, countries)
    elif match == "suffix":
        matched = match_country_suffix(locations, countries)
    else:
        raise ValueError(f"unknown match rule: {match}")
    return country_means(matched.select("country", "rating"))


def match_country_suffix(locations: DataFrame, raw_countries: DataFrame) -> DataFrame:
    """Each location with the longest listed country name that ends it.

    The names are indexed by their last word, with the numbers of words that
    names ending in it have. Only endings of those lengths are cut out of a
    location and looked up, so a long location costs no more than a short one.
    """
    names = raw_countries.select(normalize_name(F.col("country")).alias("_name"))
    names = names.filter(F.col("_name") != "").distinct()
    words = F.split("_name", " ", -1)
    lengths = names.groupBy(F.element_at(words, -1).alias("_last")).agg(F.collect_set(F.size(words)).alias("_lengths"))
    split = locations.select("location", "rating", F.split(normalize_name(F.col("location")), " ", -1).alias("_words"))
    ends = split.withColumn("_last", F.element_at("_words", -1)).join(lengths, "_last").select(
        "location", "rating", "_words", F.explode("_lengths").alias("_length")
    ).filter(F.size("_words") >= F.col("_length"))
    cands = ends.select("location", "rating", F.array_join(F.slice("_words", -F.col("_length"), F.col("_length")), " ").alias("_name"))
    hits = cands.join(names, "_name", "inner")
    best = hits.groupBy("location").agg(
        F.max_by("_name", F.length("_name")).alias("country"),
        F.first("rating").alias("rating"),
    )
    return best


def location_countries(locations: DataFrame, raw_countries: DataFrame) -> DataFrame:
    """Every scored location with the country its longest suffix names, NULL if none: (location, country, rating)."""
    matched = match_country_suffix(locations, raw_countries).select("location", "country")
    return locations.join(matched, "location", "left").select("location", "country", "rating")


# Reference SQL (DuckDB) for the geography stages.
COUNTRIES_CTE = """countries_norm AS (
  SELECT DISTINCT upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country FROM countries),
countries_list AS (SELECT country FROM countries_norm WHERE country IS NOT NULL AND country <> '')"""

COUNTRY_LIST_LOAD_SQL = "WITH " + COUNTRIES_CTE + "\nSELECT country FROM countries_list"

LOCATION_KEY_SQL_EXPR = "upper(regexp_replace(string_split(location, ' ')[-1], '^\\s+|\\s+$', '', 'g'))"

LOCATION_KEYS_SQL = "WITH " + LOCATION_CTE + """
SELECT location, """ + LOCATION_KEY_SQL_EXPR + """ AS location_key
FROM (SELECT DISTINCT location FROM clean WHERE location IS NOT NULL)"""

LOCATION_COUNTRY_MATCH_SQL = "WITH " + LOCATION_CTE + ", " + COUNTRIES_CTE + """
SELECT location, """ + LOCATION_KEY_SQL_EXPR + """ AS country, rating FROM loc
WHERE """ + LOCATION_KEY_SQL_EXPR + """ IN (SELECT country FROM countries_list)"""

COUNTRY_ROLLUP_SQL = "WITH " + LOCATION_CTE + ", " + COUNTRIES_CTE + """,
m AS (SELECT """ + LOCATION_KEY_SQL_EXPR + """ AS country, rating FROM loc
      WHERE """ + LOCATION_KEY_SQL_EXPR + """ IN (SELECT country FROM countries_list))
SELECT country, avg(rating) AS rating FROM m GROUP BY country ORDER BY country"""

NORMALIZE_SQL = "trim(regexp_replace(upper({x}), '[^A-Z0-9]+', ' ', 'g'))"

COUNTRY_SENTIMENT_SUFFIX_SQL = "WITH " + LOCATION_CTE + """,
names AS (SELECT DISTINCT """ + NORMALIZE_SQL.format(x="country") + """ AS name FROM countries),
nl AS (SELECT location, rating, """ + NORMALIZE_SQL.format(x="location") + """ AS norm FROM loc),
hits AS (SELECT nl.location, nl.rating, n.name FROM nl JOIN names n
         ON n.name <> '' AND (nl.norm = n.name OR suffix(nl.norm, ' ' || n.name))),
best AS (SELECT location, arg_max(name, length(name)) AS country, any_value(rating) AS rating FROM hits GROUP BY location)
SELECT country, avg(rating) AS rating FROM best GROUP BY country"""

LOCATION_COUNTRIES_SQL = COUNTRY_SENTIMENT_SUFFIX_SQL.rpartition("\n")[0] + """
SELECT loc.location, best.country, loc.rating FROM loc LEFT JOIN best ON loc.location = best.location"""
