"""Column functions on odd inputs."""

from pyspark.sql import functions as F

from postpulse.functions import location_key, normalize_name, normalize_phrase, phrase_words, text_words, url_host


def values(spark, expr, inputs):
    df = spark.createDataFrame([(v,) for v in inputs], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_url_host(spark):
    got = values(spark, url_host, [
        "https://News.Example.org/2026/a?b=1", "http://host:8080/x", "ftp://a#frag", "no-scheme.org/x",
        "https:///path", None, "HTTPS://ÜBER.example/x", "https://a?q=//b",
    ])
    assert got == ["news.example.org", "host", "a", None, None, None, "über.example", "a"]


def test_location_key(spark):
    got = values(spark, location_key, ["Port Ena, Velmar", "Velmar ", "ena,velmar", "Lyon\tFrance", "  ", "x ", None])
    assert got == ["VELMAR", "", "ENA,VELMAR", "LYON\tFRANCE", "", "X", None]


def test_normalize_name(spark):
    got = values(spark, normalize_name, ["Ena, East Velmar!", "  côte d'ivoire ", "Plafen {Union}", "---"])
    assert got == ["ENA EAST VELMAR", "C TE D IVOIRE", "PLAFEN UNION", ""]


def test_phrases_and_text_words(spark):
    assert values(spark, normalize_phrase, ["  Penalty   Shootout \t", "CUP FINAL"]) == ["penalty shootout", "cup final"]
    assert values(spark, phrase_words, ["  Grand  Cup ", "   "]) == [["grand", "cup"], []]
    words = values(spark, text_words, ["GOAL!!! goal, #Kickoff día 2-1 ★ 東京"])[0]
    assert sorted(words) == sorted(["goal", "kickoff", "día", "2", "1", "東京"])
