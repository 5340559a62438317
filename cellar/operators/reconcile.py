"""Replica reconciliation: row-by-row verification, row counts and mirroring.

Verification compares, per row key, the set of visible cells on each side.
It is a full outer join of the two visible-cell sets on every cell field,
then per-row sums of matched and unmatched cells; a row is never gathered
into one array, so a row holding a large share of all cells is spread over
many tasks by the join and reduced by partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.operators import cells as C

STATUSES = ["good", "only_in_source", "only_in_peer", "different", "bad"]
ROW_KEY = ["namespace", "table_name", "row"]
DIGEST_BYTES = 63  # a digest has 64 characters, so it never equals a value that is kept as it is
MIRROR_KEY = ["namespace", "table_name", "row", "family", "qualifier", "ts", "type", "value"]


def _visible(cells: DataFrame, versions: int, where: Column | None) -> DataFrame:
    """Visible cells with ``value`` as far as a comparison needs it: a long value is its digest, so it can come along through the replay."""
    cells = cells.withColumn("value", F.when(F.length("value") > DIGEST_BYTES, F.sha2("value", 256).cast("binary")).otherwise(F.col("value")))
    if versions == 1 and where is None:
        seen = C.visible_keys(cells, carry=("value",)).dropna(subset=C.VERSION_KEY)
    else:
        seen = C.visible_versions(cells, versions, where)
    return seen.select(*ROW_KEY, "family", "qualifier", "ts", "value")


def row_status(source: DataFrame, peer: DataFrame, versions: int = 1, where: Column | None = None) -> DataFrame:
    """``namespace, table_name, row, status`` for every row visible on either side."""
    key = ROW_KEY + ["family", "qualifier", "ts", "value"]
    s = _visible(source, versions, where).withColumn("_s", F.lit(1))
    p = _visible(peer, versions, where).withColumn("_p", F.lit(1))
    joined = s.join(p, on=key, how="full_outer")
    per_row = joined.groupBy(*ROW_KEY).agg(
        F.count("_s").alias("src"), F.count("_p").alias("peer"),
        F.sum(F.when(F.col("_s").isNull() | F.col("_p").isNull(), 1).otherwise(0)).alias("unmatched"))
    status = (F.when(F.col("peer") == 0, "only_in_source").when(F.col("src") == 0, "only_in_peer")
              .when(F.col("unmatched") > 0, "different").otherwise("good"))
    return per_row.select(*ROW_KEY, status.alias("status"))


def tables_of(*frames: DataFrame) -> DataFrame:
    out = None
    for df in frames:
        t = df.select("namespace", "table_name")
        out = t if out is None else out.unionByName(t)
    return out.distinct()


def verify_replication(source: DataFrame, peer: DataFrame, versions: int = 1,
                       where: Column | None = None) -> DataFrame:
    """Counts per table and status (good, only_in_source, only_in_peer, different, bad).

    Every table stored on either side gets all five statuses, zeros included;
    ``bad`` is the sum of the three bad kinds.
    """
    counts = (row_status(source, peer, versions, where)
              .groupBy("namespace", "table_name", "status").agg(F.count(F.lit(1)).alias("rows")))
    bad = (counts.filter(F.col("status") != "good").groupBy("namespace", "table_name")
           .agg(F.sum("rows").alias("rows")).withColumn("status", F.lit("bad")))
    all_counts = counts.unionByName(bad)
    grid = tables_of(source, peer).select("namespace", "table_name",
                                          F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status"))
    return (grid.join(all_counts, on=["namespace", "table_name", "status"], how="left")
            .select("namespace", "table_name", "status", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def visible_row_counts(cells: DataFrame) -> DataFrame:
    """``namespace, table_name, rows``: distinct row keys with a visible cell, per table that has one."""
    return (C.visible_keys(cells).select(*ROW_KEY).distinct()
            .groupBy("namespace", "table_name").agg(F.count(F.lit(1)).cast("long").alias("rows")))


def compare_row_counts(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Visible row counts of every table on either side, side by side (0 where none)."""
    s = visible_row_counts(source).withColumnRenamed("rows", "source_rows")
    p = visible_row_counts(peer).withColumnRenamed("rows", "peer_rows")
    both = tables_of(source, peer)
    return (both.join(s, on=["namespace", "table_name"], how="left")
            .join(p, on=["namespace", "table_name"], how="left")
            .select("namespace", "table_name", F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                    F.coalesce("peer_rows", F.lit(0)).alias("peer_rows")))


def _mirror_groups(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Every distinct cell of either side with the source's latest write order (``_src``) and peer presence."""
    both = (source.select(*MIRROR_KEY, F.struct("seq", "pos").alias("_src"), F.lit(None).cast("int").alias("_peer"))
            .unionByName(peer.select(*MIRROR_KEY, F.lit(None).cast("struct<seq:bigint,pos:int>").alias("_src"),
                                     F.lit(1).alias("_peer"))))
    return both.groupBy(*MIRROR_KEY).agg(F.max("_src").alias("_src"), F.max("_peer").alias("_peer"))


def mirror_diff(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Distinct cells to add to and delete from the peer: ``op`` plus the cell fields.

    Cells compare on every field but the local write order (seq, pos).  One
    aggregation over both sides keyed by the whole cell does the set
    difference in both directions, so no side is collected or broadcast.
    """
    grouped = _mirror_groups(source, peer)
    op = F.when(F.col("_peer").isNull(), "add").when(F.col("_src").isNull(), "delete")
    return grouped.select(op.alias("op"), *MIRROR_KEY).filter(F.col("op").isNotNull())


def apply_mirror(source: DataFrame, peer: DataFrame) -> DataFrame:
    """The peer after applying the mirror difference.

    Cells only in the peer are deleted and cells only in the source added;
    cells both hold stay.  Every remaining cell takes the source's latest
    write order, so ties between puts resolve as on the source.
    """
    grouped = _mirror_groups(source, peer)
    return grouped.filter(F.col("_src").isNotNull()).select(*MIRROR_KEY, "_src.seq", "_src.pos") \
        .select(*C.CELL_COLUMNS)
