"""Wide-column tables stored as cells: replay, versions, scans and writes.

A table is a DataFrame of cells ``namespace, table_name, row, family,
qualifier, ts, type, value, seq, pos``.  Puts and the four delete markers are
kept side by side; what a reader sees is computed here.

Visibility, within one (namespace, table_name, row, family):

* ``Delete`` at t hides its qualifier's put at exactly t;
* ``DeleteFamilyVersion`` at t hides every qualifier's put at exactly t;
* ``DeleteColumn`` at t hides its qualifier's puts with ts <= t;
* ``DeleteFamily`` at t hides every put with ts <= t.

Of puts at equal coordinates and ts the later write, higher (seq, pos), wins.

Plan shape.  The exact-time markers are applied with one anti join on
(row, family, ts) against the per-version winners, which an aggregation with
map-side combine has already reduced.  The range markers (DeleteColumn,
DeleteFamily) hide an *older suffix* of each column, so they are applied after
picking the newest (or top-k) versions, on one row per column.  No window or
group is keyed by a row alone, so a very hot row key is spread over many
tasks; the joins on (row, family) keep the small marker side per key and are
split by adaptive execution when one key dominates.  All of this runs on keys,
times and write order only: cell values (up to several KB each) join back once,
at the end, on the full version key, so they cross one shuffle instead of
four, and jobs that only count rows never read them.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.functions.columns import utf8_text
from cellar.operators.sizing import broadcast_if_small

TABLE_KEY = ["namespace", "table_name"]
FAMILY_KEY = ["namespace", "table_name", "row", "family"]
COLUMN_KEY = FAMILY_KEY + ["qualifier"]
VERSION_KEY = COLUMN_KEY + ["ts", "seq", "pos"]
CELL_COLUMNS = ["namespace", "table_name", "row", "family", "qualifier", "ts", "type", "value", "seq", "pos"]
FOREVER_TTL = 2147483647


def _puts(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("type") == "Put")


def put_versions(cells: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (column, ts): the winning write there, unless an exact marker hides it.

    Columns to ``carry`` come along from that write; of equal writes the one with the larger ones wins.

    Columns: ``COLUMN_KEY, ts, seq, pos``; values are attached only at the end
    (``attach_values``), so the shuffles of the replay carry keys and times,
    never cell values.  Duplicate deliveries and same-time rewrites collapse in
    a partial aggregation before any shuffle.
    """
    winners = (_puts(cells)
               .groupBy(*COLUMN_KEY, "ts")
               .agg(F.max(F.struct("seq", "pos", *carry)).alias("w"))
               .select(*COLUMN_KEY, "ts", "w.*"))
    exact = (marker_types(cells)
             .filter(F.array_contains("types", "Delete") | F.array_contains("types", "DeleteFamilyVersion"))
             .select(*FAMILY_KEY, "qualifier", "ts",
                     F.explode(F.filter("types", lambda t: t.isin("Delete", "DeleteFamilyVersion"))).alias("t"))
             .select(*[F.col(c).alias("m_" + c) for c in FAMILY_KEY], F.col("ts").alias("m_ts"),
                     F.when(F.col("t") == "Delete", F.col("qualifier")).alias("m_qualifier"))
             .distinct())
    cond = [winners[c] == exact["m_" + c] for c in FAMILY_KEY] + [winners["ts"] == exact["m_ts"]]
    hit = exact["m_qualifier"].isNull() | (exact["m_qualifier"] == winners["qualifier"])
    joined = winners.join(exact, on=cond_and(cond) & hit, how="left_anti")
    return joined


def attach_values(versions: DataFrame, cells: DataFrame) -> DataFrame:
    """``versions`` (``VERSION_KEY`` plus any columns) with the ``value`` of the put written there.

    One join with the puts on the full version key; rows delivered twice match
    twice and collapse in an aggregation on the join's own partitioning (no
    further shuffle).  Should two different values share a version key, the
    larger wins.
    """
    puts = _puts(cells).select(*VERSION_KEY, "value")
    extra = [c for c in versions.columns if c not in VERSION_KEY]
    joined = versions.join(puts, on=VERSION_KEY, how="inner")
    return joined.groupBy(*VERSION_KEY, *extra).agg(F.max("value").alias("value"))


def cond_and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def marker_types(cells: DataFrame) -> DataFrame:
    """Every marker coordinate ``COLUMN_KEY, ts`` with the set of marker ``types`` there (at most four).

    The three marker uses filter on ``types``, an aggregate output that no
    filter can be pushed beneath, and the key columns are required non-null
    here (markers with a null coordinate hide nothing), so no join adds a
    filter of its own below the aggregation.  Their plans therefore share it
    and Spark reuses its shuffle: the cell table is scanned for markers once,
    not three times.  Keyed by the whole coordinate, so a hot row spreads.
    """
    keyed = F.col("type") != "Put"
    for c in COLUMN_KEY + ["ts"]:
        keyed = keyed & F.col(c).isNotNull()
    return cells.filter(keyed).groupBy(*COLUMN_KEY, "ts").agg(F.collect_set("type").alias("types"))


def range_markers(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Newest DeleteFamily time per family and newest DeleteColumn time per column."""
    markers = marker_types(cells)
    family = (markers.filter(F.array_contains("types", "DeleteFamily"))
              .groupBy(*FAMILY_KEY).agg(F.max("ts").alias("family_deleted_ts")))
    column = (markers.filter(F.array_contains("types", "DeleteColumn"))
              .groupBy(*COLUMN_KEY).agg(F.max("ts").alias("column_deleted_ts")))
    return family, column


def drop_range_hidden(versions: DataFrame, cells: DataFrame) -> DataFrame:
    """Remove versions hidden by DeleteColumn or DeleteFamily markers."""
    family, column = range_markers(cells)
    out = (versions.join(column, on=COLUMN_KEY, how="left")
           .join(family, on=FAMILY_KEY, how="left"))
    visible = ((F.col("column_deleted_ts").isNull() | (F.col("ts") > F.col("column_deleted_ts")))
               & (F.col("family_deleted_ts").isNull() | (F.col("ts") > F.col("family_deleted_ts"))))
    return out.filter(visible).drop("column_deleted_ts", "family_deleted_ts")


def visible_keys(cells: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The newest visible put of each column, without its value: ``COLUMN_KEY, ts, seq, pos`` and columns to ``carry``.

    Enough for row counts and emptiness, whose scans then skip the value column.
    """
    newest = (put_versions(cells, carry)
              .groupBy(*COLUMN_KEY)
              .agg(F.max(F.struct("ts", "seq", "pos", *carry)).alias("n"))
              .select(*COLUMN_KEY, "n.*"))
    return drop_range_hidden(newest, cells)


def replay_log(cells: DataFrame) -> DataFrame:
    """Visible cells, newest version only: one row per column with a visible put.

    Columns: ``namespace, table_name, row, family, qualifier, ts, value, seq, pos``.
    The result ignores row order and duplicate deliveries.
    """
    return attach_values(visible_keys(cells), cells).select(*COLUMN_KEY, "ts", "value", "seq", "pos")


def visible_versions(cells: DataFrame, max_versions: int, where: Column | None = None) -> DataFrame:
    """The ``max_versions`` newest visible puts per column, with their ``rank`` from 1.

    ``where`` (a condition on the key columns and ``ts``, such as a family and
    a time window) restricts the puts before ranking; markers still apply from all
    cells.  Range markers hide an older suffix of each column, so ranking
    before removing them keeps exactly the newest visible versions.
    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a column with very many versions never reaches one task whole.
    """
    order = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("ts").desc(), F.col("seq").desc(), F.col("pos").desc())
    puts = put_versions(cells)
    if where is not None:
        puts = puts.filter(where)
    top = (puts.withColumn("rank", F.row_number().over(order))
           .filter(F.col("rank") <= F.lit(int(max_versions))))
    return attach_values(drop_range_hidden(top, cells), cells)


def retain_versions(cells: DataFrame, families: DataFrame, now_ms: int) -> DataFrame:
    """Trim visible puts to each family's versions and time-to-live.

    A put is kept when ``rank <= versions`` and (``rank <= min_versions`` or it
    is younger than ``ttl_s``).  A ttl of 2147483647 never expires; families not
    listed keep one version without expiry.  ``families`` is the small family
    catalogue (one row per family).
    """
    specs = families.select(*TABLE_KEY, "family", "versions", "min_versions", "ttl_s")
    max_versions = specs.agg(F.max("versions")).first()[0] or 1
    ranked = visible_versions(cells, max(int(max_versions), 1))
    joined = ranked.join(broadcast_if_small(specs), on=TABLE_KEY + ["family"], how="left")
    versions = F.coalesce(F.col("versions"), F.lit(1))
    min_versions = F.coalesce(F.col("min_versions"), F.lit(0))
    ttl = F.col("ttl_s").cast("long")
    young = (ttl.isNull() | (ttl == F.lit(FOREVER_TTL))
             | (F.col("ts") >= F.lit(int(now_ms)) - ttl * F.lit(1000).cast("long")))
    keep = (F.col("rank") <= versions) & ((F.col("rank") <= min_versions) | young)
    return joined.filter(keep).select(*COLUMN_KEY, "ts", "value", F.col("rank").cast("int").alias("rank"))


def scan_table(cells: DataFrame) -> DataFrame:
    """Newest visible value of each column, qualifier and value decoded as UTF-8."""
    return replay_log(cells).select(*FAMILY_KEY, utf8_text("qualifier").alias("qualifier"),
                                    utf8_text("value").alias("value"))


def scan_columns(cells: DataFrame, namespace: str, table: str, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Named columns of one table as one flat row per row key.

    ``columns`` lists ``(family, qualifier, output_name)``.  Every row key with
    a visible cell in any family appears; a column without a visible value is
    null.  The filter on the table reaches the Parquet scan.
    """
    one = cells.filter((F.col("namespace") == namespace) & (F.col("table_name") == table))
    visible = replay_log(one)
    aggs = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == F.lit(qual.encode("utf-8"))),
                         utf8_text("value"))).alias(name)
            for fam, qual, name in columns]
    return visible.groupBy("row").agg(*aggs)


def get_cells(cells: DataFrame, lookups: DataFrame) -> DataFrame:
    """Newest visible value for many coordinates at once; null where there is none.

    ``lookups`` has ``namespace, table_name, row, family, qualifier``.
    """
    wanted = lookups.select(*COLUMN_KEY).distinct()
    # Only the looked-up (row, family) pairs need replaying.
    relevant = cells.join(wanted.select(*FAMILY_KEY).distinct(), on=FAMILY_KEY, how="left_semi")
    visible = replay_log(relevant).select(*COLUMN_KEY, "ts", "value")
    return wanted.join(visible, on=COLUMN_KEY, how="left")


def known_tables(cells: DataFrame, families: DataFrame | None = None) -> DataFrame:
    tables = cells.select(*TABLE_KEY).distinct()
    if families is not None:
        tables = tables.unionByName(families.select(*TABLE_KEY)).distinct()
    return tables


def count_rows(cells: DataFrame, families: DataFrame | None = None) -> DataFrame:
    """Visible row keys per table (not cells); 0 for a known table with none."""
    counts = (visible_keys(cells).select(*TABLE_KEY, "row").distinct()
              .groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("rows")))
    return (known_tables(cells, families).join(counts, on=TABLE_KEY, how="left")
            .select(*TABLE_KEY, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def is_empty(cells: DataFrame, families: DataFrame | None = None) -> DataFrame:
    """True for each known table with no visible cell."""
    return count_rows(cells, families).select(*TABLE_KEY, (F.col("rows") == 0).alias("is_empty"))


def _cell(namespace: str, table: str, row: Column, family: Column, qualifier: Column, ts: int,
          type_: str, value: Column) -> list[Column]:
    return [F.lit(namespace).alias("namespace"), F.lit(table).alias("table_name"), row.alias("row"),
            family.alias("family"), qualifier.alias("qualifier"), F.lit(int(ts)).cast("long").alias("ts"),
            F.lit(type_).alias("type"), value.alias("value")]


def put_rows(rows: DataFrame, namespace: str, table: str, key: str, mapping: dict[str, tuple[str, str]],
             ts: int) -> DataFrame:
    """Upsert relational rows as text cells: one Put per non-null mapped column.

    ``mapping`` maps a column to ``(family, qualifier)``.  The row key is the
    key column as text.  Strings are written as their UTF-8 bytes; doubles as
    their shortest round-trip decimal text (``5.0``, ``1.0E7``); other types
    as their text.  A null column writes no cell, so older values stay.
    """
    entries = []
    for column, (family, qualifier) in mapping.items():
        entries.append(F.struct(F.lit(family).alias("family"),
                                F.lit(qualifier.encode("utf-8")).alias("qualifier"),
                                F.col(column).cast("string").alias("text")))
    rowkey = F.col(key).cast("string").cast("binary")
    exploded = rows.select(rowkey.alias("row"), F.inline(F.array(*entries))).filter(F.col("text").isNotNull())
    return exploded.select(*_cell(namespace, table, F.col("row"), F.col("family"), F.col("qualifier"), ts,
                                  "Put", F.col("text").cast("binary")))


def family_markers(keys: DataFrame, namespace: str, table: str, families: list[str] | DataFrame,
                   ts: int) -> DataFrame:
    """One DeleteFamily marker per (row key, family), empty qualifier and value.

    ``keys`` has a binary ``row`` column.  ``families`` is a list of names or
    the family catalogue, from which the table's families are taken.
    """
    if isinstance(families, DataFrame):
        families = table_families(families, namespace, table)
    names = F.array(*[F.lit(f) for f in families]) if families else F.array().cast("array<string>")
    pairs = keys.select("row").distinct().select("row", F.explode(names).alias("family"))
    empty = F.lit(b"").cast("binary")
    return pairs.select(*_cell(namespace, table, F.col("row"), F.col("family"), empty, ts, "DeleteFamily", empty))


def append_cells(cells: DataFrame, target: str) -> None:
    """Append puts or markers to a stored table.

    Cells that come from no log get the time of this call, in microseconds, as their ``seq``.  Sequence ids of a log are far smaller, so of two
    puts at the same coordinates and time the one appended last wins.
    """
    written = {c: v for c, v in (("seq", F.lit(time.time_ns() // 1000).cast("long")), ("pos", F.lit(0))) if c not in cells.columns}
    cells.withColumns(written).select(*CELL_COLUMNS).write.mode("append").parquet(target)


def table_families(families: DataFrame, namespace: str, table: str) -> list[str]:
    """Family names of one table from the family catalogue (a few per table)."""
    rows = (families.filter((F.col("namespace") == namespace) & (F.col("table_name") == table))
            .select("family").distinct().collect())
    return sorted(r[0] for r in rows)
