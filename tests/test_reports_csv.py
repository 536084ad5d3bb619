"""Reports survive a CSV write and positional read unchanged."""

import os

from pyspark.sql import types as T

from postpulse.sources.reports import read_report, write_report

SCHEMA = T.StructType([T.StructField("location", T.StringType()), T.StructField("rating", T.DoubleType())])


def test_round_trip_keeps_every_value(spark, scratch_dir):
    rows = [
        ("Lyon, France", 2.1666666666666665),
        (' "quoted" ', -3.0),
        ("  edge spaces  ", None),
        ("", 0.1),
        (None, 1e-300),
        ("東京, 日本 🎉", -0.0),
        ("a\\N", 4.0),
        ("line\nbreak", 1.5),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(scratch_dir, "report")
    write_report(df, path)
    back = read_report(spark, path, SCHEMA).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_overwrite_replaces_earlier_output(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    write_report(spark.createDataFrame([("a", 1.0), ("b", 2.0)], SCHEMA), path)
    write_report(spark.createDataFrame([("c", 3.0)], SCHEMA), path)
    assert [tuple(r) for r in read_report(spark, path, SCHEMA).collect()] == [("c", 3.0)]


def test_strings_that_read_like_null_survive(spark, scratch_dir):
    rows = [(x, float(i)) for i, x in enumerate(["\\N", "\\\\N", "\\\\\\N", "", None, "N", "a\\N", "\\N "])]
    df = spark.createDataFrame(rows, "location string, rating double")
    path = os.path.join(scratch_dir, "tokens")
    write_report(df, path)
    assert sorted(read_report(spark, path, df.schema).collect(), key=lambda r: r.rating) == df.collect()
