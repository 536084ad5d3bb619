"""Readers for the text inputs of the original pipeline: JSON post files,
the tab-separated lexicon and the one-name-per-line country list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.jsonlines import parse_lines
from postpulse.sources.schemas import LEXICON_SCHEMA


def read_json_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of one-object-per-line JSON files against the declared schema.

    Lines are read as text and parsed with the tolerant parser, so a bad line
    becomes an all-NULL row with its raw text in ``corrupt_record``.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.col("value").alias("line"),
    )
    return parse_lines(lines).drop("file_name", "line_no")


def write_landing(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files under ``path``, one record per line of text.

    A line feed inside a record becomes a carriage return, which JSON allows
    and forbids in the same places.
    """
    lines.select(F.translate("line", "\n", "\r")).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``word<TAB>rating`` lines with no header and no quoting."""
    return (
        spark.read.schema(LEXICON_SCHEMA)
        .option("sep", "\t")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_country_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """One raw country name per line, decoded with ``encoding``.

    Read as a one-column delimited file (a separator that never occurs, no
    quoting) because only that reader decodes other encodings. Values are
    kept raw, surrounding white space included; blank lines are dropped.
    """
    return (
        spark.read.schema("country string")
        .option("encoding", encoding)
        .option("lineSep", "\n")
        .option("sep", "\u0001")
        .option("quote", "")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
        .filter(F.col("country").isNotNull())
    )
