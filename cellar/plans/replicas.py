"""Jobs that snapshot, copy, mirror and verify replicas of the stored tables.

``table_cells`` is the source cluster's store and ``peer_cells`` its peer.
Stores written by a job live in its run folder under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import cells as C
from cellar.operators import reconcile as R
from cellar.operators import snapshots as S
from cellar.session import run_folder
from cellar.sources import store
from cellar.sources.tables import read_table
from cellar.plans.tables import VISIBLE_CELLS_SQL, visible_cells_ctes

SNAPSHOT_DAY = "2026-03-31"
SNAPSHOT_TABLE = ("retail", "basket")
SYNC_NAMESPACES = ["retail", "default"]
WINDOW_START_MS = 1773100800000  # 2026-03-10T00:00:00Z, inclusive
WINDOW_END_MS = 1773964800000  # 2026-03-20T00:00:00Z, exclusive
WINDOW_FAMILY = "cf"
WINDOW_VERSIONS = 3


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "table_cells"), read_table(spark, folder, "peer_cells")


def create_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """retail:basket frozen as snapshot retail-basket_260331, every stored cell kept."""
    root = run_folder(spark, "create_snapshot")
    S.create_snapshot(read_table(spark, folder, "table_cells"), *SNAPSHOT_TABLE, SNAPSHOT_DAY, root)
    return S.read_snapshot(spark, root, S.snapshot_name(*SNAPSHOT_TABLE, SNAPSHOT_DAY))


CREATE_SNAPSHOT_SQL = """
SELECT 'retail-basket_260331' AS snapshot_name, namespace, table_name, row, family, qualifier, ts, type, value,
       seq, pos FROM table_cells WHERE namespace = 'retail' AND table_name = 'basket'
"""


def export_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The retail-basket_260331 snapshot copied to a second store and read back from there."""
    run = run_folder(spark, "export_snapshot")
    name = S.snapshot_name(*SNAPSHOT_TABLE, SNAPSHOT_DAY)
    S.create_snapshot(read_table(spark, folder, "table_cells"), *SNAPSHOT_TABLE, SNAPSHOT_DAY, run + "/source")
    S.export_snapshot(spark, name, run + "/source", run + "/target")
    return S.read_snapshot(spark, run + "/target", name)


EXPORT_SNAPSHOT_SQL = CREATE_SNAPSHOT_SQL


def clone_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The retail-basket_260331 snapshot restored as table retail:basket_260331."""
    root = run_folder(spark, "clone_snapshot")
    namespace, table = SNAPSHOT_TABLE
    S.create_snapshot(read_table(spark, folder, "table_cells"), namespace, table, SNAPSHOT_DAY, root)
    name = S.snapshot_name(namespace, table, SNAPSHOT_DAY)
    target = S.clone_name(namespace, table, SNAPSHOT_DAY)
    S.clone_snapshot(spark, name, root, namespace, target)
    return store.read_latest(spark, S.table_path(root, namespace, target)).select(*C.CELL_COLUMNS)


CLONE_SNAPSHOT_SQL = """
SELECT namespace, 'basket_260331' AS table_name, row, family, qualifier, ts, type, value, seq, pos
FROM table_cells WHERE namespace = 'retail' AND table_name = 'basket'
"""


def mirror_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Cells to add to and delete from the peer so that it equals the source; the mirrored peer is written."""
    source, peer = _sides(spark, folder)
    diff = R.mirror_diff(source, peer)
    store.write_version(R.apply_mirror(source, peer), run_folder(spark, "mirror_snapshot") + "/peer",
                        replace=True)
    return diff


MIRROR_SNAPSHOT_SQL = """
(SELECT 'add' AS op, namespace, table_name, row, family, qualifier, ts, type, value FROM table_cells
 EXCEPT SELECT 'add', namespace, table_name, row, family, qualifier, ts, type, value FROM peer_cells)
UNION ALL
(SELECT 'delete' AS op, namespace, table_name, row, family, qualifier, ts, type, value FROM peer_cells
 EXCEPT SELECT 'delete', namespace, table_name, row, family, qualifier, ts, type, value FROM table_cells)
"""


def full_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Initial copy of the retail and default namespaces as tables dated 2026-03-31 on a target store."""
    run = run_folder(spark, "full_sync")
    return S.full_sync(read_table(spark, folder, "table_cells"), SNAPSHOT_DAY, run + "/source", run + "/target",
                       namespaces=SYNC_NAMESPACES)


def verify_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Good and bad rows per table between the source and its peer, all families, one version."""
    return R.verify_replication(*_sides(spark, folder))


def _verify_sql(source_cells: str, peer_cells: str) -> str:
    """Status counts per table from two CTEs of kept cells (namespace, table_name, row, family, qualifier, ts, value)."""
    return f"""
j AS (SELECT coalesce(a.namespace, b.namespace) AS ns, coalesce(a.table_name, b.table_name) AS tn,
             coalesce(a.row, b.row) AS r, a.row IS NOT NULL AS ins, b.row IS NOT NULL AS inp
      FROM {source_cells} a FULL JOIN {peer_cells} b ON a.namespace = b.namespace AND a.table_name = b.table_name
        AND a.row = b.row AND a.family = b.family AND a.qualifier = b.qualifier AND a.ts = b.ts AND a.value = b.value),
r AS (SELECT ns, tn, r, CASE WHEN NOT bool_or(inp) THEN 'only_in_source' WHEN NOT bool_or(ins) THEN 'only_in_peer'
                             WHEN bool_or(NOT ins OR NOT inp) THEN 'different' ELSE 'good' END AS status
      FROM j GROUP BY ns, tn, r),
t AS (SELECT DISTINCT namespace, table_name FROM table_cells UNION SELECT DISTINCT namespace, table_name FROM peer_cells),
g AS (SELECT t.namespace, t.table_name, st.status FROM t CROSS JOIN
        (VALUES ('good'), ('only_in_source'), ('only_in_peer'), ('different'), ('bad')) st(status)),
k AS (SELECT ns, tn, status, count(*) AS n FROM r GROUP BY ALL
      UNION ALL SELECT ns, tn, 'bad', count(*) FROM r WHERE status <> 'good' GROUP BY ALL)
SELECT g.namespace, g.table_name, g.status, coalesce(sum(k.n), 0)::BIGINT AS rows
FROM g LEFT JOIN k ON k.ns = g.namespace AND k.tn = g.table_name AND k.status = g.status GROUP BY ALL
"""


VERIFY_REPLICATION_SQL = ("WITH " + visible_cells_ctes("table_cells", "s") + ", "
                          + visible_cells_ctes("peer_cells", "q") + "," + _verify_sql("sn", "qn"))

# Window 2026-03-10 to 2026-03-20, family cf, the three newest visible puts per column on each side.
VERIFY_REPLICATION_WINDOW_SQL = ("WITH " + visible_cells_ctes("table_cells", "s") + ", "
                                 + visible_cells_ctes("peer_cells", "q") + """,
sk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY namespace, table_name, row, family, qualifier
                                                   ORDER BY ts DESC, seq DESC, pos DESC) AS k3
                      FROM sv WHERE family = 'cf' AND ts >= 1773100800000 AND ts < 1773964800000) WHERE k3 <= 3),
qk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY namespace, table_name, row, family, qualifier
                                                   ORDER BY ts DESC, seq DESC, pos DESC) AS k3
                      FROM qv WHERE family = 'cf' AND ts >= 1773100800000 AND ts < 1773964800000) WHERE k3 <= 3),"""
                                 + _verify_sql("sk", "qk"))


def verify_replication_window(spark: SparkSession, folder: str) -> DataFrame:
    """Good and bad rows per table over 2026-03-10 to 2026-03-20, family cf, three versions."""
    where = ((F.col("family") == WINDOW_FAMILY) & (F.col("ts") >= WINDOW_START_MS) & (F.col("ts") < WINDOW_END_MS))
    return R.verify_replication(*_sides(spark, folder), versions=WINDOW_VERSIONS, where=where)


def compare_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible row counts of every table on the source and the peer."""
    return R.compare_row_counts(*_sides(spark, folder))


COMPARE_ROW_COUNTS_SQL = "WITH " + visible_cells_ctes("table_cells", "s") + ", " + visible_cells_ctes("peer_cells", "q") + """,
t AS (SELECT DISTINCT namespace, table_name FROM table_cells UNION SELECT DISTINCT namespace, table_name FROM peer_cells),
a AS (SELECT namespace, table_name, count(DISTINCT row) AS n FROM sn GROUP BY ALL),
b AS (SELECT namespace, table_name, count(DISTINCT row) AS n FROM qn GROUP BY ALL)
SELECT t.namespace, t.table_name, coalesce(a.n, 0)::BIGINT AS source_rows, coalesce(b.n, 0)::BIGINT AS peer_rows
FROM t LEFT JOIN a USING (namespace, table_name) LEFT JOIN b USING (namespace, table_name)
"""


FULL_SYNC_SQL = VISIBLE_CELLS_SQL + """,
s AS (SELECT DISTINCT namespace, table_name FROM table_cells WHERE namespace IN ('retail', 'default')),
r AS (SELECT namespace, table_name, count(DISTINCT row) AS k FROM n GROUP BY ALL)
SELECT s.namespace, s.table_name, s.namespace || '-' || s.table_name || '_260331' AS snapshot_name,
       s.namespace || ':' || s.table_name || '_260331' AS clone_name, coalesce(r.k, 0)::BIGINT AS row_count
FROM s LEFT JOIN r USING (namespace, table_name)
"""

REPAIR_AND_VERIFY_SQL = VISIBLE_CELLS_SQL + """,
s AS (SELECT DISTINCT namespace, table_name FROM table_cells),
r AS (SELECT namespace, table_name, count(DISTINCT row) AS k FROM n GROUP BY ALL)
SELECT s.namespace, s.table_name, coalesce(r.k, 0)::BIGINT AS good_rows, 0::BIGINT AS bad_rows
FROM s LEFT JOIN r USING (namespace, table_name)
"""


def repair_and_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the source onto the peer, write the new peer, and verify it: every row good."""
    source, peer = _sides(spark, folder)
    path = store.write_version(R.apply_mirror(source, peer), run_folder(spark, "repair_and_verify") + "/peer",
                               replace=True)
    repaired = spark.read.parquet(path)
    counts = R.verify_replication(source, repaired)
    source_tables = source.select("namespace", "table_name").distinct()
    per_table = counts.groupBy("namespace", "table_name").agg(
        F.sum(F.when(F.col("status") == "good", F.col("rows")).otherwise(0)).cast("long").alias("good_rows"),
        F.sum(F.when(F.col("status") == "bad", F.col("rows")).otherwise(0)).cast("long").alias("bad_rows"))
    return per_table.join(source_tables, on=["namespace", "table_name"], how="left_semi")
