"""Versioned folders on any Hadoop file system.

A stored object (table, snapshot, text output) lives in ``<root>/v=<stamp>``
folders.  Replacing an object writes a new version; readers take the newest
complete one.  Nothing is ever deleted, so a replace can neither lose the old
copy half-way nor remove a folder the caller named.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (metadata only), empty if it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def new_version(root: str) -> str:
    """Folder for a new version of the object stored at ``root``."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}"


def versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions (those with a ``_SUCCESS`` marker), oldest first."""
    out = []
    for name in list_names(spark, root):
        if name.startswith(VERSION_PREFIX) and exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            out.append(f"{root.rstrip('/')}/{name}")
    return out


def latest_version(spark: SparkSession, root: str) -> str | None:
    found = versions(spark, root)
    return found[-1] if found else None


def write_version(df: DataFrame, root: str, replace: bool, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of ``root``.

    Refuses when a version exists and ``replace`` is false, like a bulk load
    refusing an existing table.
    """
    spark = df.sparkSession
    if not replace and latest_version(spark, root) is not None:
        raise FileExistsError(f"{root} already holds data; pass replace=True to replace it")
    target = new_version(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(target)
    return target


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"nothing stored at {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
