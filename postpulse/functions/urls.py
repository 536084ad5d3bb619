"""Host part of a linked URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(col: Column) -> Column:
    """Lower-cased host: after the first '://', up to the first '/', '?', '#' or ':'.

    NULL when the URL is NULL, lacks '://' or the host is empty.
    """
    pos = F.instr(col, "://")
    rest = F.substring(col, pos + 3, 1 << 30)
    host = F.lower(F.regexp_extract(rest, "^([^/?#:]*)", 1))
    return F.when((pos > 0) & (host != ""), host)
