"""Dense 1-based positions over a global order without a single-task window.

A window with no partition key would pull every row into one task. Instead
the rows are range-partitioned on the order keys (balanced by sampling),
numbered inside each partition, and shifted by the row counts of the
partitions before them; only one count per partition reaches the small
offset table.
"""

from typing import List, Optional

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.sources.store import stored


def with_positions(
    df: DataFrame, order: List[Column], name: str = "position", partitions: Optional[int] = None,
    position_type: str = "int",
) -> DataFrame:
    """Add ``name``: each row's 1-based place in ``order`` (which must be a total order).

    Range bounds come from a sample, so partitioning the rows twice may cut
    them differently. The partitioned rows are therefore stored once, with
    their partition number, and both the numbering and the counts read them.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "positions")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        local.join(offsets, "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast(position_type))
        .drop("_part", "_local", "_offset")
    )
