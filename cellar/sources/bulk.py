"""Bulk loading of cells into key ranges cut by split keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.sources import store

SORT_COLUMNS = ["row", "family", "qualifier"]


def range_id(row: str, split_keys: list[bytes]):
    """Number of split keys <= the row key in unsigned byte order (0..len(split_keys))."""
    total = F.lit(0)
    for key in split_keys:
        total = total + F.when(F.col(row) >= F.lit(bytes(key)), 1).otherwise(0)
    return total.cast("int")


def bulk_load(cells: DataFrame, target: str, split_keys: list[bytes], replace: bool = False,
              files_per_range_hint: int | None = None) -> str:
    """Write cells as sorted files per key range under ``target``.

    Identical cells are written once.  Output is range-partitioned on
    (range, row, family, qualifier, ts desc), so a large range is cut across
    several tasks and each file is sorted; ``range_id=k`` folders hold the
    ranges.  Refuses an existing target unless ``replace`` is set, in which
    case a new version is written beside the old one.
    """
    spark = cells.sparkSession
    if not replace and store.latest_version(spark, target) is not None:
        raise FileExistsError(f"{target} already exists; pass replace=True to replace it")
    ranged = cells.distinct().withColumn("range_id", range_id("row", split_keys))
    order = [F.col("range_id"), *[F.col(c) for c in SORT_COLUMNS], F.col("ts").desc()]
    n = files_per_range_hint or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = ranged.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return store.write_version(laid_out, target, replace=True, partition_by=["range_id"])
