"""Post time parsing and UTC calendar buckets.

Bucket arithmetic works on epoch seconds, so results are UTC whatever the
session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's time text, e.g. "Sat Jun 13 14:37:52 +0000 2026": English day and
# month names, always UTC.
FEED_TIME_REGEX = (
    "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    "[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \\+0000 [0-9]{4}$"
)
FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def post_time(col: Column) -> Column:
    """Parse the feed's created_at text to a timestamp; any other form gives NULL."""
    return F.when(
        col.rlike(FEED_TIME_REGEX),
        F.try_to_timestamp(F.substring(col, 5, 1000), F.lit(FEED_TIME_FORMAT)),
    )


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ts."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ts."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
