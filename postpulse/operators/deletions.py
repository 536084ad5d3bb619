"""Delete notices: posts that their authors deleted leave the stored posts.

A notice applies to a post whether the post landed before or after it, so
the notices are stored beside the posts and every later run applies them again.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.dedupe import KeyedStore
from postpulse.operators.ingest import LINE_CLASS_CTE
from postpulse.sources.jsonlines import parse_lines, read_objects
from postpulse.sources.store import stored

# Posts of one id range are written as up to this many files.
FILES_PER_RANGE = 16


def delete_notices(lines: DataFrame) -> DataFrame:
    """(id, noticed_at): each post id that a notice names, with the earliest landing time of its notices."""
    notices = read_objects(lines, "delete struct<status: struct<id: bigint>>")
    named = notices.select("_object.delete.status.id", "landed_at").filter(F.col("id").isNotNull())
    return named.groupBy("id").agg(F.min("landed_at").alias("noticed_at"))


def _id_range(column: str = "id"):
    """Ids carry their creation time in the high bits; a range covers about 18 hours."""
    return F.shiftright(F.col(column), 48)


def store_remaining(posts: DataFrame, notices: DataFrame, root: str) -> DataFrame:
    """Add ``posts`` to those stored under ``root``, remove what any notice names, and return the stored posts.

    A post is one landed line, known by file_name and line_no, so applying
    the same lines again changes nothing. Only id ranges that the new posts
    or notices touch are written, and their old files go, deleted posts with
    them. A range's marker row without an id has it written even when no
    post remains.
    """
    spark = posts.sparkSession
    table = f"{root}/posts"
    every = KeyedStore(spark, f"{root}/notices", "id", ["earliness"]).merge(
        notices.withColumn("earliness", -F.unix_micros("noticed_at"))
    )
    new = posts.withColumn("id_range", _id_range())
    touched = new.select("id_range").union(notices.select(_id_range())).distinct()
    rows = new
    try:
        before = spark.read.parquet(table).withColumn("id_range", F.col("id_range").cast("long"))
        rows = before.filter(F.col("id").isNotNull()).join(touched, "id_range", "left_semi").unionByName(new)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    remaining = rows.dropDuplicates(["file_name", "line_no"]).join(every.select("id"), "id", "left_anti")
    # Stored first, since the table cannot be read while it is written.
    ready = stored(remaining.unionByName(touched, allowMissingColumns=True), "remaining_posts")
    ready.repartition("id_range", F.pmod(F.xxhash64("file_name", "line_no"), F.lit(FILES_PER_RANGE))).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(table)
    return spark.read.parquet(table).filter(F.col("id").isNotNull()).drop("id_range")


def purge_deleted(lines: DataFrame, root: str) -> DataFrame:
    """Store the landed posts without deleted ones under ``root``; report (id, noticed_at, n_lines) per deletion.

    ``n_lines`` counts the given lines that are a post with the deleted id.
    """
    posts = parse_lines(lines).filter(F.col("id").isNotNull()).drop("corrupt_record")
    notices = stored(delete_notices(lines), "delete_notices")
    store_remaining(posts, notices, root)
    counts = posts.select("id").join(notices.select("id"), "id", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("n_lines"))
    return notices.join(counts, "id", "left").select("id", "noticed_at", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


# Reference SQL (DuckDB): one row per deleted post.
DELETED_POSTS_SQL = "WITH " + LINE_CLASS_CTE + """,
js AS (SELECT landed_at, CAST(line AS JSON) AS js FROM obj WHERE status = 'object'),
notices AS (
  SELECT TRY_CAST(json_extract(js, '$.delete.status.id') AS BIGINT) AS id, min(landed_at) AS noticed_at
  FROM js WHERE json_type(js, '$.delete.status.id') IN ('BIGINT', 'UBIGINT') GROUP BY 1)
SELECT n.id, n.noticed_at, count(o.id) AS n_lines
FROM notices n LEFT JOIN obj o ON n.id = o.id WHERE n.id IS NOT NULL GROUP BY n.id, n.noticed_at"""
