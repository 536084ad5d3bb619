"""Streaming readers for landed lines.

A micro-batch takes new files in arrival order, up to a number of files or
bytes. So a stream that starts late, or comes back after a pause, works off
its backlog in batches that fit the cluster. A single file larger than the
bound makes a batch of its own.
"""

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from postpulse.sources.schemas import LINE_SCHEMA

# Landed data that one micro-batch takes at most, unless told otherwise.
BATCH_BYTES = 64 << 30


def _bounded(reader: DataStreamReader, max_files: Optional[int], max_bytes: Optional[int]) -> DataStreamReader:
    if max_files and max_bytes:
        raise ValueError("a micro-batch is bounded by files or by bytes, not by both")
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def stream_lines(
    spark: SparkSession, path: str, max_files_per_trigger: Optional[int] = None, max_bytes_per_trigger: Optional[int] = None
) -> DataFrame:
    """Landed line batches stored as Parquet (file_name, line_no, landed_at, line), from a folder or a glob."""
    reader = _bounded(spark.readStream.schema(LINE_SCHEMA), max_files_per_trigger, max_bytes_per_trigger)
    return reader.parquet(path)


def stream_text_lines(
    spark: SparkSession, path: str, max_files_per_trigger: Optional[int] = None, max_bytes_per_trigger: Optional[int] = None
) -> DataFrame:
    """Raw landed text files, one row per line, with the file they came from."""
    reader = _bounded(spark.readStream.option("lineSep", "\n"), max_files_per_trigger, max_bytes_per_trigger)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.current_timestamp().alias("landed_at"),
        F.col("value").alias("line"),
    )
