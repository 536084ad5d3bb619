"""Stored tables and the shared work folder.

Jobs that must persist something (a snapshot, a token table, a merged store,
a stream checkpoint) write under the shared folder the cluster names in
``spark.checkpoint.dir``. The folder is read from the session; callers that
run without one (tests, a laptop) set it before calling.
"""

import hashlib
import tempfile
import uuid
from typing import List, Optional

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, from the session's checkpoint setting.

    In local mode, where the driver is the only machine, a session without
    the setting gets a fresh scratch folder; on a cluster the setting is
    required, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) before running jobs that store tables."
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([checkpoint_root(spark), "postpulse", *parts])


def job_path(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder in which ``job`` keeps its state for the tables in ``tables_dir``: the same on every call."""
    return work_path(spark, "jobs", job, hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared folder, unique to this call."""
    return work_path(spark, "runs", uuid.uuid4().hex, *parts)


def store_table(df: DataFrame, path: str, compression: Optional[str] = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table.

    The returned DataFrame reads the written files, so later jobs share one
    snapshot and its lineage is cut.
    """
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


class PublishedTable:
    """A table that is rebuilt as a whole while others read it.

    Every build has a folder of its own under ``root``. Once it is complete, a
    note of one row makes it the current one. So readers of an earlier build
    go on undisturbed, and a build that fails leaves the table as it was.
    Earlier builds stay until their folders are removed (``superseded``).
    """

    NOTES = "number long, build string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _notes(self) -> List[Row]:
        """Notes of all builds, the current one first; one small row each."""
        try:
            notes = self.spark.read.schema(self.NOTES).parquet(f"{self.root}/published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return notes.orderBy(F.desc("number"), F.desc("build")).collect()

    def publish(self, df: DataFrame) -> DataFrame:
        """Store the rows of ``df`` as a new build, make it the current one, and return its rows."""
        build = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/builds/{build}")
        number = max((note["number"] for note in self._notes()), default=0) + 1
        self.spark.createDataFrame([(number, build)], self.NOTES).coalesce(1).write.mode("append").parquet(f"{self.root}/published")
        return self.spark.read.parquet(f"{self.root}/builds/{build}")

    def path(self) -> Optional[str]:
        """Folder of the current build, or None before the first."""
        notes = self._notes()
        return f"{self.root}/builds/{notes[0]['build']}" if notes else None

    def current(self) -> Optional[DataFrame]:
        """Rows of the current build, or None before the first."""
        path = self.path()
        return None if path is None else self.spark.read.parquet(path)

    def superseded(self) -> List[str]:
        """Folders of earlier builds, which may go once nothing reads them any more."""
        return [f"{self.root}/builds/{note['build']}" for note in self._notes()[1:]]


def publish_as_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Publish ``df`` under ``root``, point the catalog table ``name`` at the new build, and return its rows.

    The rows are read back by path: a temporary view of the same name would
    otherwise shadow the table.
    """
    spark = df.sparkSession
    table = PublishedTable(spark, root)
    rows = table.publish(df)
    full_name = f"{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(full_name):
        spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{table.path()}'")
    else:
        spark.catalog.createTable(full_name, path=table.path(), source="parquet")
    return rows


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this same run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class RoundTables:
    """Per-round tables of an iterative job, written under one folder this job owns.

    Writing each round cuts the lineage (a lost executor recomputes at most
    one round) without the double computation of an un-persisted checkpoint.
    Rounds older than the previous one are removed; they were written by
    this object in the same run.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_path(spark, name)
        self._written = []

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/round={len(self._written):05d}"
        df.write.mode("overwrite").parquet(path)
        self._written.append(path)
        if len(self._written) > 2:
            remove_own(self.spark, self._written[-3])
        return self.spark.read.parquet(path)


def stored(df: DataFrame, name: str, batch_rows: Optional[int] = None, compression: Optional[str] = None) -> DataFrame:
    """Write ``df`` once under a fresh run folder and return the stored rows.

    Cuts the lineage like a reliable checkpoint, but computes the rows once:
    an eager checkpoint of an un-persisted plan computes them twice.
    ``batch_rows`` is the most rows that Python functions in ``df`` get at a
    time, which bounds the memory that long rows take on both sides.
    ``compression`` is the Parquet codec, by default the session's.
    """
    conf, path = df.sparkSession.conf, run_path(df.sparkSession, name)
    if batch_rows is None:
        return store_table(df, path, compression)
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, str(batch_rows))
    try:
        return store_table(df, path, compression)
    finally:
        conf.set(BATCH_ROWS, before)
