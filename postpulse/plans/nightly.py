"""The eight reports as they stand after each landing day, every day's kept.

A night parses the lines of its own day, adds that day's sums to those stored
earlier (``postpulse.plans.daily``), and makes the reports from the sums. A day
is done again only if lines landed on it, or before it, since its reports were
made; otherwise nothing is written.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.timeparse import utc_day
from postpulse.plans import daily
from postpulse.plans.reports import report_items
from postpulse.sources.reports import write_reports

# ``lines`` is the number of lines landed until the end of the day, by which a report that is out of date is known.
NIGHTS = "report string, item string, value double, lines long, day date"


def kept_nights(spark: SparkSession, root: str) -> DataFrame:
    """The report rows of all days done so far."""
    try:
        return spark.read.schema(NIGHTS).parquet(f"{root}/nights")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], NIGHTS)


def run_nights(lines: DataFrame, lexicon: DataFrame, root: str) -> DataFrame:
    """Bring the reports of all landing days up to date, in order; returns (day, report, item, value).

    Each day's reports lie as CSV in ``root/reports/<day>``. To see which days
    have news, landing times are counted; the lines themselves are read only
    for those days. Lines without a landing time belong to no day.
    """
    spark = lines.sparkSession
    done = {r["day"]: r["lines"] for r in kept_nights(spark, root).groupBy("day").agg(F.max("lines").alias("lines")).collect()}
    days = lines.filter(F.col("landed_at").isNotNull()).groupBy(utc_day(F.col("landed_at")).alias("day"))
    landed = 0
    for day, n in days.agg(F.count(F.lit(1))).orderBy("day").collect():
        landed += n
        if done.get(day) == landed:
            continue
        daily.refresh(lines.filter(daily.landed_on(day)), lexicon, f"{root}/days")
        folder = f"{root}/reports/{day.isoformat()}"
        write_reports(daily.full_reports(spark, f"{root}/days", day), folder)
        rows = report_items(spark, folder).withColumns({"lines": F.lit(landed).cast("long"), "day": F.lit(day)})
        rows.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/nights")
    return kept_nights(spark, root).select("day", "report", "item", "value")
