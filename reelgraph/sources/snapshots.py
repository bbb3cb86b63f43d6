"""Versioned table folders: a new version per write, readers take the latest.

Writing a table "in place" must not delete the files a reader (or the very
plan computing the new version) is reading.  A table folder therefore holds
one sub-folder per version, ``version=<n>``; a write adds version n + 1 and
leaves earlier versions alone, and Spark's ``_SUCCESS`` marker tells a
complete version from an interrupted one.  Nothing is ever deleted: an
interrupted attempt is left where it is and the retry writes beside it
(``version=<n>.<attempt>``).  Works on any Hadoop file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def _folders(spark: SparkSession, table_path: str) -> dict[int, list[tuple[str, bool]]]:
    """Version number -> [(folder path, complete?)] of every attempt."""
    fs, root, jvm = _fs(spark, table_path)
    found: dict[int, list[tuple[str, bool]]] = {}
    if not fs.exists(root):
        return found
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            number = int(name.split("=", 1)[1].split(".", 1)[0])
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.setdefault(number, []).append((status.getPath().toString(), done))
    return found


def versions(spark: SparkSession, table_path: str) -> list[int]:
    """Complete versions of the table, ascending."""
    return sorted(v for v, tries in _folders(spark, table_path).items()
                  if any(done for _, done in tries))


def version_path(table_path: str, version: int) -> str:
    """The folder holding a complete version (the first complete attempt)."""
    return f"{table_path.rstrip('/')}/version={version}"


def complete_path(spark: SparkSession, table_path: str, version: int) -> str | None:
    for path, done in sorted(_folders(spark, table_path).get(version, [])):
        if done:
            return path
    return None


def complete_paths(spark: SparkSession, table_path: str, before: int | None = None) -> list[str]:
    """The folders of all complete versions, or of those before ``before``, ascending."""
    return [next(path for path, done in sorted(tries) if done)
            for v, tries in sorted(_folders(spark, table_path).items())
            if (before is None or v < before) and any(done for _, done in tries)]


def write_version(df: DataFrame, table_path: str, version: int | None = None) -> int:
    """Write ``df`` as a new version (or as the given one) and return it.

    A given version that is already complete is left as it is: a replayed
    streaming batch computes the same rows, so its earlier output stands.
    An interrupted attempt is kept and the new attempt written beside it.
    """
    spark = df.sparkSession
    tries = _folders(spark, table_path)
    if version is None:
        version = (max(tries) + 1) if tries else 0
    elif any(done for _, done in tries.get(version, [])):
        return version
    path = version_path(table_path, version)
    if version in tries:
        path = f"{path}.{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return version


def read_latest(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """The latest complete version of the table."""
    have = versions(spark, table_path)
    if not have:
        raise FileNotFoundError(f"no complete version under {table_path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(complete_path(spark, table_path, have[-1]))


def read_version(spark: SparkSession, table_path: str, version: int,
                 schema=None) -> DataFrame:
    """One complete version of the table."""
    path = complete_path(spark, table_path, version)
    if path is None:
        raise FileNotFoundError(f"version {version} of {table_path} is not complete")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
