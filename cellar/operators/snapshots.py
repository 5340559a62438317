"""Snapshots of stored tables: create, export, clone, and the initial full copy.

A store is a folder holding ``tables/<namespace>/<table>`` and
``snapshots/<name>``, each a versioned folder of cell Parquet files.  Creating
a snapshot writes the table's cells as a new version of the snapshot name, so
later changes to the table cannot alter it and a same-name snapshot is
replaced by a newer version rather than deleted.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import cells as C
from cellar.sources import store
from cellar.sources.tables import CELL_SCHEMA

log = logging.getLogger(__name__)

SNAPSHOT_COLUMNS = ["snapshot_name"] + C.CELL_COLUMNS


def snapshot_name(namespace: str, table: str, day: str) -> str:
    """``namespace-table_yyMMdd`` for a day given as ``yyyy-MM-dd``."""
    return f"{namespace}-{table}_{day[2:4]}{day[5:7]}{day[8:10]}"


def clone_name(namespace: str, table: str, day: str) -> str:
    return f"{table}_{day[2:4]}{day[5:7]}{day[8:10]}"


def snapshot_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{name}"


def table_path(root: str, namespace: str, table: str) -> str:
    return f"{root.rstrip('/')}/tables/{namespace}/{table}"


def create_snapshot(cells: DataFrame, namespace: str, table: str, day: str, root: str) -> str:
    """Freeze every stored cell of one table (versions, markers, repeats) as a named snapshot."""
    name = snapshot_name(namespace, table, day)
    frozen = (cells.filter((F.col("namespace") == namespace) & (F.col("table_name") == table))
              .select(F.lit(name).alias("snapshot_name"), *C.CELL_COLUMNS))
    return store.write_version(frozen, snapshot_path(root, name), replace=True)


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    return store.read_latest(spark, snapshot_path(root, name)).select(*SNAPSHOT_COLUMNS)


def export_snapshot(spark: SparkSession, name: str, source_root: str, target_root: str) -> str:
    """Copy a snapshot to another store under the same name, replacing an earlier copy there."""
    return store.write_version(read_snapshot(spark, source_root, name), snapshot_path(target_root, name),
                               replace=True)


def clone_snapshot(spark: SparkSession, name: str, root: str, namespace: str, table: str) -> str:
    """Restore a snapshot as table ``namespace:table``, creating the namespace and replacing an old table."""
    store.mkdirs(spark, f"{root.rstrip('/')}/tables/{namespace}")
    restored = read_snapshot(spark, root, name).select(
        F.lit(namespace).alias("namespace"), F.lit(table).alias("table_name"), *C.CELL_COLUMNS[2:])
    return store.write_version(restored, table_path(root, namespace, table), replace=True)


def in_scope(namespaces: list[str] | None = None, tables: list[str] | None = None) -> Column:
    """Condition on ``namespace, table_name``: the listed namespaces, the listed ``namespace:table`` names, or every user table."""
    kept = F.col("namespace") != "hbase"
    if namespaces is not None:
        kept = kept & F.col("namespace").isin(list(namespaces))
    if tables is not None:
        kept = kept & F.concat_ws(":", "namespace", "table_name").isin(list(tables))
    return kept


def snapshot_tables(cells: DataFrame, day: str, root: str) -> str:
    """Freeze every table among ``cells`` as a snapshot of its own, all in one pass; returns the folder that holds them by ``snapshot_name``."""
    name = F.concat("namespace", F.lit("-"), "table_name", F.lit(f"_{day[2:4]}{day[5:7]}{day[8:10]}"))
    return store.write_version(cells.select(name.alias("snapshot_name"), *C.CELL_COLUMNS), f"{root.rstrip('/')}/snapshot_sets/{day}",
                               replace=True, partition_by=["snapshot_name"])


def copy_snapshots(spark: SparkSession, folder: str, day: str, target_root: str) -> DataFrame:
    """Copy the snapshots in ``folder`` to another store and return the cells found there, under their tables' own names."""
    schema = f"{CELL_SCHEMA}, snapshot_name string"
    copied = store.write_version(spark.read.schema(schema).parquet(folder), f"{target_root.rstrip('/')}/snapshot_sets/{day}",
                                 replace=True, partition_by=["snapshot_name"])
    return spark.read.schema(schema).parquet(copied).select(*C.CELL_COLUMNS)


def full_sync(cells: DataFrame, day: str, source_root: str, target_root: str, namespaces: list[str] | None = None,
              tables: list[str] | None = None) -> DataFrame:
    """Initial copy of the tables in ``namespaces``, of the ``tables`` named ``namespace:table``, or of all tables.

    Each table is frozen as a snapshot of its own, exported and cloned as a dated table; row counts are read back from
    the clones.  A table whose copy fails is logged and counts -1, and the others go on.  Returns
    ``namespace, table_name, snapshot_name, clone_name, row_count``.
    """
    spark = cells.sparkSession
    scope = cells.select("namespace", "table_name").distinct()
    if namespaces is not None:
        scope = scope.filter(F.col("namespace").isin(list(namespaces)))
    if tables is not None:
        scope = scope.filter(F.concat_ws(":", "namespace", "table_name").isin(list(tables)))
    found, clones = [], []
    for namespace, table in scope.collect():  # names of tables only
        name, clone = snapshot_name(namespace, table, day), clone_name(namespace, table, day)
        copied = True
        try:
            create_snapshot(cells, namespace, table, day, source_root)
            export_snapshot(spark, name, source_root, target_root)
            clones.append(clone_snapshot(spark, name, target_root, namespace, clone))
        except Exception:
            log.exception("copy of %s:%s failed", namespace, table)
            copied = False
        found.append((namespace, table, name, clone, copied))
    out = spark.createDataFrame(found, "namespace string, table_name string, snapshot_name string, clone string, copied boolean")
    back = spark.read.schema(cells.select(*C.CELL_COLUMNS).schema).parquet(*clones) if clones else cells.limit(0)
    counts = (C.visible_keys(back).select("namespace", F.col("table_name").alias("clone"), "row").distinct()
              .groupBy("namespace", "clone").agg(F.count(F.lit(1)).alias("rows")))
    return out.join(counts, on=["namespace", "clone"], how="left").select(
        "namespace", "table_name", "snapshot_name", F.concat_ws(":", "namespace", "clone").alias("clone_name"),
        F.when(F.col("copied"), F.coalesce("rows", F.lit(0))).otherwise(-1).cast("long").alias("row_count"))
