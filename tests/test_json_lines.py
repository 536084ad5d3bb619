"""Tolerant parsing of landed lines. The lines are made up for the tests."""

from pyspark.sql import functions as F

from postpulse.operators import ingest
from postpulse.sources.jsonlines import parse_lines

LINES = [
    '{"id":1,"text":"ok","user":{"screen_name":"a","followers_count":5}}',
    '{"id":"2","text":"quoted id"}',
    '{"id":3,"user":{"screen_name":"b","followers_count":"1.2K"}}',
    '{"id":4,"retweet_count":3000000000}',
    '{"id":5,"Text":"wrong key case"}',
    '{"id":6,"text":"trunc',
    '',
    '   \t',
    '{"limit":{"track":5}}',
    '[{"id":7}]',
    '{"id":8} trailing junk',
    '{"id":9,"text":"caf\\u00e9"}\r',
    'null',
]


def _parsed(spark):
    lines = spark.createDataFrame(
        [("f1", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no bigint, line string")
    return {r.line_no: r for r in parse_lines(lines).collect()}


def test_mistyped_fields_are_null_only_themselves(spark):
    got = _parsed(spark)
    assert got[1].id == 1 and got[1].user.followers_count == 5 and got[1].corrupt_record is None
    assert got[2].id is None and got[2].text == "quoted id" and got[2].corrupt_record is None
    assert got[3].id == 3 and got[3].user.screen_name == "b" and got[3].user.followers_count is None
    assert got[4].id == 4 and got[4].retweet_count is None
    assert got[5].text is None and got[5].id == 5


def test_blank_and_malformed_lines(spark):
    got = _parsed(spark)
    for blank in (7, 8):
        assert got[blank].id is None and got[blank].corrupt_record is None
    for bad in (6, 10, 11, 13):
        assert got[bad].corrupt_record == LINES[bad - 1]
        assert got[bad].id is None and got[bad].text is None
    assert got[9].corrupt_record is None and got[9].id is None
    assert got[12].text == "café" and got[12].corrupt_record is None


def test_validation_summary_adds_up(spark):
    lines = spark.createDataFrame(
        [("f1", i + 1, None, line) for i, line in enumerate(LINES)],
        "file_name string, line_no bigint, landed_at timestamp, line string")
    s = ingest.validation_summary(lines.withColumn("landed_at", F.current_timestamp())).collect()[0]
    assert (s.n_lines, s.n_blank, s.n_malformed) == (13, 2, 4)
    assert s.n_posts == 5 and s.n_other == 2
    assert s.n_blank + s.n_malformed + s.n_posts + s.n_other == s.n_lines
    quarantined = ingest.quarantine_lines(lines).collect()
    assert sorted(r.line_no for r in quarantined) == [6, 10, 11, 13]


STRICT_LINES = {
    '{"id":1,"text":123}': (1, None, None),
    '{"id":1,"text":{"x":1}}': (1, None, None),
    '{"id":1,"text":true,"user":{"screen_name":5}}': (1, None, None),
    '{"id":1,"text":"a","entities":{"hashtags":[{"text":"a"},5,{"text":"b"},{"text":6},null]}}':
        (1, "a", ["a", None, "b", None, None]),
    '{"id":1,"text":"a","entities":{"hashtags":"a"}}': (1, "a", None),
    '{"id":1,"text":"a","entities":{"hashtags":[]}}': (1, "a", []),
    ' {"id":1,"text":"\\u00e9\\n"} \r': (1, "é\n", None),
}
NOT_ONE_OBJECT = [
    '{"id":1} {"id":2}', '{"id":1}{"id":2}', '{"id":1}}', "{'id':1}", '{"id":1},{"id":2}', '{"id":1},"x":{"id":2}',
    '{"id":1}],[{"id":2}', '{"id":NaN}', '{"id":1,}',
]


def test_values_of_another_json_type_are_null_one_by_one(spark):
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(STRICT_LINES)], "file_name string, line_no bigint, line string")
    for r in parse_lines(lines).collect():
        tags = r.entities and r.entities.hashtags
        got = (r.id, r.text, tags if tags is None else [t and t.text for t in tags])
        assert got == list(STRICT_LINES.values())[r.line_no] and r.corrupt_record is None
        assert r.user is None or r.user.screen_name is None


def test_lines_that_are_more_or_less_than_one_object(spark):
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(NOT_ONE_OBJECT)], "file_name string, line_no bigint, line string")
    assert [r.corrupt_record for r in parse_lines(lines).orderBy("line_no").collect()] == NOT_ONE_OBJECT
