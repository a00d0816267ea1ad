"""Result tables written as immutable versions in a shared folder.

Jobs never overwrite or delete.  Each run writes a new version folder
under the table's folder.  Spark's commit protocol writes the ``_SUCCESS``
marker only after every task has committed, so a version without it is an
interrupted attempt, and readers skip it.  Readers take the newest complete
version, which makes a rerun an atomic replacement from their point of
view and never doubles rows.

A caller may name the version (``key``).  If a complete version with that
key exists, ``publish`` does not write again, so a job resumed after a stop
(or a streaming micro-batch replayed after a failure) reuses what was
already committed.

Results go under the folder named by ``spark.checkpoint.dir``, which a
cluster points at shared storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """The shared folder for result tables: ``spark.checkpoint.dir`` of the session."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return folder.rstrip("/") + "/ledgerline"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _complete(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path.rstrip("/") + "/" + SUCCESS_MARKER)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """(key, path) of all versions, complete or not, in the order they were published."""
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name.count(".") >= 2:
            published, rest = name[2:].split(".", 1)
            found.append((int(published), rest.rsplit(".", 1)[0], status.getPath().toString()))
    return [(key, path) for _, key, path in sorted(found)]


def new_key() -> str:
    """A key for a run that does not name its own."""
    return f"{int(time.time() * 1000):015d}"


def published_path(spark: SparkSession, table: str, key: str) -> str | None:
    """Folder of the complete version with this key, or None."""
    for existing_key, path in _versions(spark, table):
        if existing_key == key and _complete(spark, path):
            return path
    return None


def publish(
    df: DataFrame,
    table: str,
    key: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new complete version of ``table``; return its folder.

    With a ``key`` whose complete version already exists, nothing is written
    and that version's folder is returned.  Versions are ordered by when
    they were published, whatever their keys.
    """
    spark = df.sparkSession
    existing = published_path(spark, table, key) if key else None
    if existing:
        return existing
    path = f"{table.rstrip('/')}/v={time.time_ns()}.{key or new_key()}.{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_path(spark: SparkSession, table: str, before: str | None = None) -> str | None:
    """Folder of the newest complete version (with a key below ``before`` if given)."""
    for key, path in reversed(_versions(spark, table)):
        if (before is None or key < before) and _complete(spark, path):
            return path
    return None


def read_version(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_latest(
    spark: SparkSession, table: str, schema: T.StructType | None = None
) -> DataFrame | None:
    """The newest complete version of ``table``, or None when there is none."""
    path = latest_path(spark, table)
    return None if path is None else read_version(spark, path, schema)


def read_all(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Union of every complete version of ``table`` (one per key).

    Used for append-style tables where each version holds one micro-batch.
    """
    paths = {}
    for key, path in _versions(spark, table):
        if key not in paths and _complete(spark, path):
            paths[key] = path
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths.values())


def written_once(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Later steps then neither compute it again nor depend on the executors
    that did.  A join whose sides are read from files also lets adaptive
    execution split a busy key, which it can't do for a side that comes
    straight from an aggregation.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
