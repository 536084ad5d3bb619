"""Posting-client label from the HTML anchor in a post's source field."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def client_label(col: Column, keep_marker: bool = False) -> Column:
    """Text strictly between the first '>' and the first '</a>'.

    The empty string when either is missing or the '</a>' does not start
    after the '>'; NULL for a NULL source. ``keep_marker`` keeps the leading
    '>' in the label, as the original export did; counts are the same.
    """
    gt = F.instr(col, ">")
    end = F.instr(col, "</a>")
    if keep_marker:
        label = F.substring(col, gt, end - gt)
    else:
        label = F.substring(col, gt + 1, end - gt - 1)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when((gt > 0) & (end > gt), label)
        .otherwise(F.lit(""))
    )
