"""Repeated deliveries and keyed stores that keep the latest row per key.

A keyed store is a folder of versions (``v00000001``, ...). A merge reads
the current version, unions the new rows, keeps the latest row per key by
an explicit order, and writes the next version; readers always see a
complete version. Merging the same rows again selects the same winners, so
a re-applied batch changes nothing.
"""

from typing import List, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postpulse.operators.ingest import LINE_CLASS_CTE
from postpulse.sources.store import remove_own


def row_fingerprint(cols: List[str]) -> Column:
    """A 128-bit fingerprint of a whole row, nested fields included.

    The row is rendered as JSON first, so a NULL field, an empty list and a
    missing struct all stay distinct, then hashed with two independent
    64-bit hashes. Two different rows share a fingerprint with probability
    about 2^-128.
    """
    text = F.to_json(F.struct(*cols))
    return F.struct(F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("\u0001"), text).alias("h2"))


def duplicate_deliveries(posts: DataFrame) -> DataFrame:
    """Ids delivered more than once, with distinct versions and the top retweet_count.

    Only (id, row fingerprint, retweet_count) crosses the shuffle, not the
    posts themselves: fingerprints are computed where the rows are read,
    copies are counted per (id, fingerprint), then regrouped by id.
    """
    slim = posts.filter(F.col("id").isNotNull()).select(
        "id", row_fingerprint(posts.columns).alias("_version"), "retweet_count"
    )
    versions = slim.groupBy("id", "_version").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("retweet_count").alias("_rt")
    )
    per_id = versions.groupBy("id").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.max("_rt").alias("max_retweet_count"),
    )
    return per_id.filter(F.col("n_rows") >= 2)


def latest_per_key(rows: DataFrame, key, order: List[Column]) -> DataFrame:
    """One row per key (a column name or a list of them): the row greatest by ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    value_cols = [c for c in rows.columns if c not in keys]
    packed = rows.select(*keys, F.struct(*order).alias("_order"), F.struct(*value_cols).alias("_row"))
    best = packed.groupBy(*keys).agg(F.max_by("_row", "_order").alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in value_cols])


class KeyedStore:
    """Latest-row-per-key table kept as versioned, partitioned Parquet under ``path``.

    Rows are spread over partitions by ``partition_of`` (a column expression
    over the row; by default a hash of the key into ``partitions`` buckets).
    A merge writes one new version folder ``v<N>`` holding only the
    partitions its rows touch, each rebuilt from that partition's previous
    rows plus the new ones. Readers take, per partition, the newest complete
    version. A merge therefore costs the partitions it touches, not the
    whole store, and a re-applied batch rewrites the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, key, order: List[str],
                 partition_of: Optional[Column] = None, partitions: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order
        keys = [key] if isinstance(key, str) else list(key)
        self.partition_of = partition_of if partition_of is not None else F.pmod(
            F.xxhash64(*[F.col(k) for k in keys]), F.lit(partitions))

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root, root.getFileSystem(conf)

    def _latest_parts(self) -> dict:
        """Partition value -> folder of its newest complete version."""
        jvm, root, fs = self._fs()
        latest = {}
        if not fs.exists(root):
            return latest
        versions = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit() and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append((int(name[1:]), status.getPath()))
        for _, vpath in sorted(versions):
            for part in fs.listStatus(vpath):
                pname = part.getPath().getName()
                if pname.startswith("_part="):
                    latest[pname[len("_part="):]] = f"{self.path}/{vpath.getName()}/{pname}"
        return latest

    def _next_version(self) -> int:
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return 1
        numbers = [int(st.getPath().getName()[1:]) for st in fs.listStatus(root)
                   if st.getPath().getName().startswith("v") and st.getPath().getName()[1:].isdigit()]
        return max(numbers, default=0) + 1

    def current(self) -> Optional[DataFrame]:
        """The newest rows of every partition, or None for an empty store."""
        paths = list(self._latest_parts().values())
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def merge(self, updates: DataFrame) -> DataFrame:
        """Apply ``updates`` (same columns as the store) and return the whole new store."""
        columns = updates.columns
        tagged = updates.withColumn("_part", self.partition_of)
        # One value per touched partition: bounded by the partition count.
        touched = {str(r[0]) for r in tagged.select("_part").distinct().collect()}
        previous = [p for value, p in self._latest_parts().items() if value in touched]
        rows = updates
        if previous:
            rows = self.spark.read.parquet(*previous).select(*columns).unionByName(updates)
        merged = latest_per_key(rows, self.key, [F.col(c) for c in self.order]).select(*columns)
        target = f"{self.path}/v{self._next_version():08d}"
        merged.withColumn("_part", self.partition_of).write.mode("overwrite").partitionBy("_part").parquet(target)
        return self.current()


# Reference SQL (DuckDB) for deliveries and keyed stores.
DUPLICATE_DELIVERIES_SQL = """
WITH v AS (SELECT *, count(*) AS _copies FROM posts WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, CAST(sum(_copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
       max(retweet_count) AS max_retweet_count
FROM v GROUP BY id HAVING sum(_copies) >= 2"""

AUTHOR_PROFILE_UPSERT_SQL = """
WITH r AS (SELECT "user".screen_name AS screen_name, "user".name AS name, "user".friends_count AS friends_count,
                  "user".followers_count AS followers_count, "user".statuses_count AS statuses_count,
                  "user".verified AS verified, "user".location AS location, id AS last_post_id
           FROM posts WHERE id IS NOT NULL AND "user" IS NOT NULL AND "user".screen_name IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY screen_name ORDER BY last_post_id DESC,
             statuses_count DESC NULLS LAST, followers_count DESC NULLS LAST) AS rn FROM r)
SELECT screen_name, name, friends_count, followers_count, statuses_count, verified, location, last_post_id
FROM k WHERE rn = 1"""

POSTS_UPSERT_BY_ID_SQL = "WITH " + LINE_CLASS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
      FROM obj WHERE id IS NOT NULL),
j AS (SELECT *, CAST(line AS JSON) AS js FROM r WHERE rn = 1)
SELECT id, file_name, line_no, created_at,
       CASE WHEN json_type(js, '$.text') = 'VARCHAR' THEN json_extract_string(js, '$.text') END AS text,
       CASE WHEN json_type(js, '$.user') = 'OBJECT' AND json_type(js, '$.user.screen_name') = 'VARCHAR'
            THEN json_extract_string(js, '$.user.screen_name') END AS screen_name,
       CASE WHEN json_type(js, '$.retweet_count') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(js, '$.retweet_count') AS INTEGER) END AS retweet_count,
       CASE WHEN json_type(js, '$.favorited') = 'BOOLEAN' THEN CAST(json_extract(js, '$.favorited') AS BOOLEAN) END AS favorited
FROM j"""


class BatchUpdates:
    """Updated rows of a running aggregate, in levels of ever longer stretches of micro-batches.

    A micro-batch writes only the keys it changed, to ``level=0/batch=<id>``; a
    replayed batch overwrites its own folder, so a retry never double counts.
    Every ``fanout`` batches their folders are merged into one of the next
    level, every ``fanout`` of those into one above it, and so on. So a read
    goes over few folders however long the stream has run, and each row is
    rewritten once a level. Reading keeps, per key, the row of the latest batch.

    Merged folders are removed with a delay of one stretch, for the sake of
    running readers, and only if this object wrote them. Others are still
    right to read.
    """

    def __init__(self, spark: SparkSession, path: str, key, fanout: int = 10):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.fanout = fanout
        self._written = {}

    def _write(self, rows: DataFrame, level: int, batch_id: int) -> None:
        folder = f"{self.path}/level={level}/batch={batch_id:012d}"
        rows.write.mode("overwrite").parquet(folder)
        self._written[level, batch_id] = folder

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that micro-batch ``batch_id`` changed, and merge the stretches that end with it."""
        self._write(rows, 0, batch_id)
        level, length = 0, self.fanout
        while (batch_id + 1) % length == 0:
            parts = self.spark.read.parquet(self.path).filter(
                (F.col("level") == level) & (F.col("batch") > batch_id - length) & (F.col("batch") <= batch_id)
            )
            self._write(latest_per_key(parts, self.key, [F.col("batch")]).drop("batch", "level"), level + 1, batch_id)
            for (own_level, own_batch), folder in list(self._written.items()):
                if own_level == level and own_batch <= batch_id - length:
                    remove_own(self.spark, folder)
                    del self._written[own_level, own_batch]
            level, length = level + 1, length * self.fanout

    def current(self) -> Optional[DataFrame]:
        """Latest row per key over all written batches, or None before the first batch."""
        try:
            updates = self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return latest_per_key(updates, self.key, [F.col("batch")]).drop("batch", "level")
