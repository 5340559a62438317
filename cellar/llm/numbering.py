"""Gapless numbers for the rows of a table that no single task could hold in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the task's number above these bits


def number_rows(rows: DataFrame, name: str, order: list[Column], folder: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Store ``rows`` sorted by ``groups`` and ``order`` in ``folder``, and read them back numbered from 0 in each group.

    Ranges of the order go to different tasks.  A row's number is its place within its range plus the sizes of the ranges before it, of which
    there are as many as tasks.  With ``groups`` the files lie in one folder per group.
    """
    keys = [*groups, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    placed.write.partitionBy(*groups).parquet(folder)
    stored = rows.sparkSession.read.schema(placed.schema).parquet(folder).withColumn("_range", F.shiftright("_place", _ROW_BITS))
    ranges = stored.groupBy(*groups, "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*groups, "_range", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    # There are at most as many ranges as tasks and groups together.
    return (stored.join(F.broadcast(ranges), [*groups, "_range"]).withColumn(name, F.col("_place") + F.col("_shift"))
            .select(*rows.columns, name))
