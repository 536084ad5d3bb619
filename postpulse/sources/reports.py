"""Report files: headerless, quoted CSV directories read back by position.

Values round-trip exactly: strings keep their surrounding spaces, the empty
string stays distinct from NULL (written as ``\\N``), and doubles are written
in their shortest exact decimal form. A string that reads like the token for
NULL, backslashes followed by ``N``, gets one more backslash in the file.
"""

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"

_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def _strings(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """``df`` with a replacement made in all its string columns."""
    return df.select([
        F.regexp_replace(F.col(f"`{f.name}`"), pattern, replacement).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema.fields
    ])


def write_report(df: DataFrame, path: str, folder: Optional[str] = None) -> None:
    """Overwrite ``path`` with the rows of ``df`` as headerless quoted CSV.

    With ``folder``, each value of that column gets a folder of its own under
    ``path`` (``column=value``), and the files hold the other columns.
    """
    rows = _strings(df, r"^(\\+N)$", r"\\$1")
    if folder is not None:
        # Few files for small folders, several for large ones.
        rows = rows.hint("rebalance", folder)
    writer = rows.write.mode("overwrite")
    if folder is not None:
        writer = writer.partitionBy(folder)
    for key, value in _CSV_OPTIONS.items():
        writer = writer.option(key, value)
    # Strings are always quoted so commas, quotes and edge spaces survive.
    writer.option("quoteAll", "true").csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report back, naming its columns by position with ``schema``."""
    reader = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST")
    for key, value in _CSV_OPTIONS.items():
        if key not in ("quoteAll", "emptyValue"):
            reader = reader.option(key, value)
    return _strings(reader.option("emptyValue", "").csv(path), r"^\\(\\+N)$", "$1")


def write_reports(reports: dict, root: str) -> dict:
    """Write every named report under ``root``; returns name -> path."""
    paths = {}
    for name, df in reports.items():
        path = f"{root.rstrip('/')}/{name}"
        write_report(df, path)
        paths[name] = path
    return paths
