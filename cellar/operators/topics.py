"""Topic positions: resuming from committed offsets and measuring consumer lag.

Topic records are ``topic, partition, offset, key, value, timestamp``; commits
are ``group_id, topic, partition, committed_offset`` (the next offset the group
reads).  Both operators aggregate or filter per (topic, partition); the commit
table holds one row per partition a group read, so it is the small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.operators.sizing import broadcast_if_small

PARTITION_KEY = ["topic", "partition"]


def read_from_position(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records a resumed consumer of ``group`` reads.

    For a partition the group committed, records with ``offset >=
    committed_offset``; a partition it never committed is read from its first
    record.  Every record column is returned unchanged.
    """
    positions = (commits.filter(F.col("group_id") == group)
                 .groupBy(*PARTITION_KEY).agg(F.max("committed_offset").alias("_from")))
    joined = records.join(broadcast_if_small(positions), on=PARTITION_KEY, how="left")
    kept = joined.filter(F.col("_from").isNull() | (F.col("offset") >= F.col("_from")))
    return kept.select(*records.columns)


def positions_after(records: DataFrame, commits: DataFrame, group: str, counts: DataFrame) -> DataFrame:
    """Where ``group`` started and where it stands after reading: one row per (topic, partition) with records or a commit of the group.

    ``counts(topic, partition, last_offset, read, rejected, cells)`` describes what was read.  Columns: ``topic, partition, start_offset,
    next_offset, read, rejected, cells``.  A partition of which nothing was read keeps its position.
    """
    committed = commits.filter(F.col("group_id") == group).groupBy(*PARTITION_KEY).agg(F.max("committed_offset").alias("committed"))
    firsts = records.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("first_offset"))
    known = firsts.join(committed, PARTITION_KEY, "full_outer").join(counts, PARTITION_KEY, "left")
    start = F.coalesce("committed", "first_offset")
    return known.select(*PARTITION_KEY, start.alias("start_offset"), F.coalesce(F.col("last_offset") + 1, start).alias("next_offset"),
                        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("read", "rejected", "cells")])


def partition_ends(records: DataFrame) -> DataFrame:
    """End offset (greatest offset + 1) of every partition that holds records."""
    return records.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Total lag per (group_id, topic) over the partitions the group committed.

    A partition's end is its greatest offset + 1, or the committed offset when
    it holds no records, so an empty partition adds no lag.
    """
    ends = partition_ends(records)
    joined = commits.join(ends, on=PARTITION_KEY, how="left")
    gap = F.coalesce(F.col("end_offset"), F.col("committed_offset")) - F.col("committed_offset")
    return (joined.groupBy("group_id", "topic")
            .agg(F.sum(gap).cast("long").alias("lag")))
