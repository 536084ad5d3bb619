"""Readers for the tables the jobs consume.

Each table lives as Parquet at ``<tables_dir>/<name>.parquet``. Readers apply
no cleaning: the operators decide what a value means.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.schemas import (
    COUNTRY_SCHEMA,
    LABEL_SCHEMA,
    LEXICON_SCHEMA,
    LINE_SCHEMA,
    POST_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as stored, with no conversion."""
    return spark.read.parquet(table_path(tables_dir, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns with the declared types, in order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered posts in the feed's nested shape."""
    return _conform(read_table(spark, tables_dir, "posts"), POST_SCHEMA)


def read_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed lines with the file they came from."""
    return _conform(read_table(spark, tables_dir, "post_lines"), LINE_SCHEMA)


def read_lexicon_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word rating list exactly as given."""
    return _conform(read_table(spark, tables_dir, "lexicon"), LEXICON_SCHEMA)


def read_countries_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw country names, one per row."""
    return _conform(read_table(spark, tables_dir, "countries"), COUNTRY_SCHEMA)


def read_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked phrases, one per row."""
    return read_table(spark, tables_dir, "tracked_phrases").select(F.col("phrase").cast("string"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human sentiment labels of some posts."""
    return _conform(read_table(spark, tables_dir, "post_labels"), LABEL_SCHEMA)
