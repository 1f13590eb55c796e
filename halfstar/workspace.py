"""Where jobs keep the tables they materialize.

Splits, fitted effects and tuning scores are written once as Parquet tables
and read back by every later job, which cuts long lineages and lets a rerun
reuse what an earlier run finished. The root is the shared folder named by
``spark.checkpoint.dir``; a job never deletes or overwrites a table. A
folder left incomplete by a stopped run is skipped, and the next attempt
writes beside it.
"""

from __future__ import annotations

import hashlib
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialized tables: ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh temporary folder;
    on a cluster a machine-local folder would not survive a lost executor,
    so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="halfstar-")
        sc.setCheckpointDir(folder)
        _LOCAL_ROOTS[key] = folder
    return _LOCAL_ROOTS[key]


def _path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(0)
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    try:
        spark.read.format("text").load(f"{path}/_SUCCESS").limit(0)
        return True
    except AnalysisException:
        return False


def input_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """A short key that changes when any file under ``paths`` changes.

    Only file metadata is read (path, size, modification time).
    """
    digest = hashlib.sha256()
    for path in paths:
        row = (
            spark.read.format("binaryFile")
            .load(path)
            .select(F.xxhash64("path", "modificationTime", "length").alias("h"))
            .agg(F.bit_xor("h").alias("x"), F.count("*").alias("n"))
            .first()
        )
        digest.update(f"{path}|{row['x']}|{row['n']}".encode())
    return digest.hexdigest()[:16]


#: Rows that a task gets on average at most where it sorts all of them.
SORTED_ROWS = 1_000_000


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Tasks to sort ``n_rows`` in, so that a task's memory does not grow with them."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_rows / SORTED_ROWS))


def clustered(df: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """``df`` written once, bucketed by ``keys``: grouping by them and joining on them then move no rows.

    With the number of rows given, a bucket's size does not grow with them.
    """
    spark = df.sparkSession
    name = f"clustered_{uuid.uuid4().hex}"
    buckets = tasks_for(spark, n_rows)
    # Dealt by the same hash first, so that a bucket is one file; in order of the keys it is smaller.
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    writer.option("path", f"{checkpoint_root(spark)}/halfstar-clustered/{name}").saveAsTable(name)
    stored = spark.table(name)
    # The files are read through the frame; their entry in the catalogue is not needed any more.
    spark.sql(f"DROP TABLE {name}")
    return stored


class Workspace:
    """A folder of materialized tables, each written at most once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _candidates(self, name: str):
        base = f"{self.root}/{name}"
        yield base
        attempt = 1
        while True:
            yield f"{base}.attempt-{attempt}"
            attempt += 1

    def location(self, name: str) -> tuple[str, bool]:
        """The folder holding ``name`` and whether it is complete.

        An incomplete folder from a stopped run is left alone; the first
        free attempt folder beside it is returned instead.
        """
        for path in self._candidates(name):
            if is_complete(self.spark, path):
                return path, True
            if not _path_exists(self.spark, path):
                return path, False
        raise AssertionError("unreachable")

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
    ) -> DataFrame:
        """Read ``name`` if a run already wrote it, else build and write it."""
        path, done = self.location(name)
        if not done:
            build().write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)
