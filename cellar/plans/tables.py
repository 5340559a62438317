"""Jobs over stored wide-column tables: replay, scans, versions, counts and writes.

Each job takes a session and the folder holding the landed tables and returns
its result as a DataFrame.  Where a job's result can be stated in SQL, the
SQL is kept beside it as a constant and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import cells as C
from cellar.operators.changelog import flatten_entries
from cellar.session import run_folder
from cellar.sources import store
from cellar.sources.bulk import bulk_load
from cellar.sources.tables import read_table

NOW_MS = 1775001600000  # 2026-04-01T00:00:00Z: "now" for retention and the write time of new cells

# ------------------------------------------------------------------ events as a change log


def events_as_cells(events: DataFrame) -> DataFrame:
    """The events table read as a change log of one family.

    Row is the user, qualifier the event type, value the properties and the
    version the event time in epoch milliseconds; ``error`` events delete the
    user's family.  The write order is the event id.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ts_ms = F.timestamp_diff("MILLISECOND", epoch, F.col("ts").cast("timestamp_ntz"))
    kept = events.filter(F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("ts").isNotNull())
    is_marker = F.col("event_type") == F.lit("error")
    return kept.select(
        F.lit("events").alias("namespace"), F.lit("users").alias("table_name"),
        F.col("user_id").cast("string").cast("binary").alias("row"), F.lit("cf").alias("family"),
        F.when(is_marker, F.lit(b"")).otherwise(F.col("event_type").cast("binary")).alias("qualifier"),
        ts_ms.alias("ts"),
        F.when(is_marker, F.lit("DeleteFamily")).otherwise(F.lit("Put")).alias("type"),
        F.when(is_marker, F.lit(b"")).otherwise(F.col("props").cast("binary")).alias("value"),
        F.col("event_id").alias("seq"), F.lit(0).alias("pos"))


def events_replay_slice(spark: SparkSession, folder: str) -> DataFrame:
    """What a replica holds per user and event type after replaying the events."""
    cells = events_as_cells(read_table(spark, folder, "events"))
    out = C.replay_log(cells)
    return out.select(F.col("row").cast("string").cast("long").alias("user_id"),
                      F.col("qualifier").cast("string").alias("qualifier"),
                      F.col("ts").alias("ts_ms"), F.col("value").cast("string").alias("value"))


EVENTS_REPLAY_SLICE_SQL = """
WITH e AS (
  SELECT user_id, event_type, props, event_id, epoch_us(ts) // 1000 AS ts_ms
  FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT user_id, max(ts_ms) AS del_ts FROM e WHERE event_type = 'error' GROUP BY user_id),
p AS (SELECT DISTINCT e.* FROM e LEFT JOIN m USING (user_id)
      WHERE e.event_type <> 'error' AND (m.del_ts IS NULL OR e.ts_ms > m.del_ts))
SELECT user_id, event_type AS qualifier, ts_ms, props AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, event_type
                               ORDER BY ts_ms DESC, event_id DESC, props DESC NULLS LAST) AS rn FROM p)
WHERE rn = 1
"""

# ------------------------------------------------------------------ replay and scans

def visible_cells_ctes(source: str, prefix: str = "") -> str:
    """SQL common table expressions ending in ``<prefix>n``: the newest visible put per column of ``source``."""
    p = prefix
    return f"""{p}c AS (SELECT DISTINCT * FROM {source}),
{p}p AS (SELECT * FROM {p}c WHERE type = 'Put'),
{p}w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY namespace, table_name, row, family, qualifier, ts
                                                  ORDER BY seq DESC, pos DESC) AS rn FROM {p}p) WHERE rn = 1),
{p}v AS (SELECT * FROM {p}w WHERE NOT EXISTS (
        SELECT 1 FROM {p}c m WHERE m.namespace = {p}w.namespace AND m.table_name = {p}w.table_name
          AND m.row = {p}w.row AND m.family = {p}w.family AND (
            (m.type = 'Delete' AND m.qualifier = {p}w.qualifier AND m.ts = {p}w.ts)
         OR (m.type = 'DeleteFamilyVersion' AND m.ts = {p}w.ts)
         OR (m.type = 'DeleteColumn' AND m.qualifier = {p}w.qualifier AND m.ts >= {p}w.ts)
         OR (m.type = 'DeleteFamily' AND m.ts >= {p}w.ts)))),
{p}n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY namespace, table_name, row, family, qualifier
                                                  ORDER BY ts DESC, seq DESC, pos DESC) AS rk FROM {p}v) WHERE rk = 1)
"""


# Visible newest put per column of table_cells, by the marker rules of the library.
VISIBLE_CELLS_SQL = "WITH " + visible_cells_ctes("table_cells")


def replay_log(spark: SparkSession, folder: str) -> DataFrame:
    """Visible cells of every stored table, newest version only."""
    out = C.replay_log(read_table(spark, folder, "table_cells"))
    return out.select(*C.COLUMN_KEY, "ts", "value")


REPLAY_LOG_SQL = VISIBLE_CELLS_SQL + """
SELECT namespace, table_name, row, family, qualifier, ts, value FROM n
"""


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored table scanned: newest visible value per column, as text."""
    return C.scan_table(read_table(spark, folder, "table_cells"))


def scan_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns cf:total and cf:status of retail:basket, one flat row per basket."""
    return C.scan_columns(read_table(spark, folder, "table_cells"), "retail", "basket",
                          [("cf", "total", "total"), ("cf", "status", "status")])


def get_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Current stored value at every coordinate the shipped log puts to."""
    flat = flatten_entries(read_table(spark, folder, "log_entries"), read_table(spark, folder, "log_cells"))
    lookups = flat.filter(F.col("type") == "Put").select(*C.COLUMN_KEY)
    return C.get_cells(read_table(spark, folder, "table_cells"), lookups)


GET_CELLS_SQL = """
WITH c AS (SELECT DISTINCT ON (batch_id, cell_no) * FROM log_cells),
h AS (SELECT *, coalesce(sum(cell_count) OVER (PARTITION BY batch_id ORDER BY entry_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_cell FROM log_entries),
lk AS (SELECT DISTINCT
         CASE WHEN strpos(h.table_name, ':') > 0 THEN split_part(h.table_name, ':', 1) ELSE 'default' END AS namespace,
         CASE WHEN strpos(h.table_name, ':') > 0 THEN h.table_name[strpos(h.table_name, ':') + 1:]
           ELSE h.table_name END AS table_name, c.row, c.family, c.qualifier
       FROM h JOIN c ON c.batch_id = h.batch_id AND c.cell_no >= h.first_cell
                    AND c.cell_no < h.first_cell + h.cell_count
       WHERE c.type = 'Put'),
""" + visible_cells_ctes("table_cells", "t") + """
SELECT lk.namespace, lk.table_name, lk.row, lk.family, lk.qualifier, tn.ts, tn.value
FROM lk LEFT JOIN tn ON tn.namespace = lk.namespace AND tn.table_name = lk.table_name AND tn.row = lk.row
                    AND tn.family = lk.family AND tn.qualifier = lk.qualifier
"""


def retain_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells trimmed to each family's versions and time-to-live."""
    return C.retain_versions(read_table(spark, folder, "table_cells"), read_table(spark, folder, "family_specs"),
                             NOW_MS)


RETAIN_VERSIONS_SQL = VISIBLE_CELLS_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY namespace, table_name, row, family, qualifier
                                   ORDER BY ts DESC, seq DESC, pos DESC) AS rk FROM v)
SELECT r.namespace, r.table_name, r.row, r.family, r.qualifier, r.ts, r.value, r.rk::INTEGER AS rank
FROM r LEFT JOIN family_specs s ON s.namespace = r.namespace AND s.table_name = r.table_name AND s.family = r.family
WHERE r.rk <= coalesce(s.versions, 1)
  AND (r.rk <= coalesce(s.min_versions, 0) OR s.ttl_s IS NULL OR s.ttl_s = 2147483647
       OR r.ts >= 1775001600000 - s.ttl_s::BIGINT * 1000)
"""


def is_empty(spark: SparkSession, folder: str) -> DataFrame:
    """For each known table, whether no row is visible."""
    return C.is_empty(read_table(spark, folder, "table_cells"), read_table(spark, folder, "family_specs"))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Visible row keys of every known table."""
    return C.count_rows(read_table(spark, folder, "table_cells"), read_table(spark, folder, "family_specs"))


COUNT_ROWS_SQL = VISIBLE_CELLS_SQL + """
, t AS (SELECT DISTINCT namespace, table_name FROM table_cells
        UNION SELECT DISTINCT namespace, table_name FROM family_specs),
r AS (SELECT namespace, table_name, count(DISTINCT row) AS rows FROM n GROUP BY ALL)
SELECT t.namespace, t.table_name, coalesce(r.rows, 0)::BIGINT AS rows FROM t LEFT JOIN r USING (namespace, table_name)
"""

IS_EMPTY_SQL = VISIBLE_CELLS_SQL + """
, t AS (SELECT DISTINCT namespace, table_name FROM table_cells
        UNION SELECT DISTINCT namespace, table_name FROM family_specs),
r AS (SELECT DISTINCT namespace, table_name FROM n)
SELECT t.namespace, t.table_name, r.table_name IS NULL AS is_empty FROM t LEFT JOIN r USING (namespace, table_name)
"""

# ------------------------------------------------------------------ writes


def put_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The product table upserted into retail:catalog as text cells, read back from the stored table."""
    puts, target = product_cells(read_table(spark, folder, "products")), run_folder(spark, "put_rows") + "/retail/catalog"
    C.append_cells(puts, target)
    return spark.read.parquet(target).select(*puts.columns)


def product_cells(products: DataFrame) -> DataFrame:
    """Products as cells of table retail:catalog."""
    return C.put_rows(products, "retail", "catalog", "id", {"name": ("cf", "name"), "price": ("cf", "price")}, NOW_MS)


# Text cells of the products; prices are printed by DuckDB, which agrees with the library's shortest
# round-trip text for prices from 0.001 up to 10000000 (the forms without an exponent).
PUT_ROWS_SQL = """
SELECT 'retail' AS namespace, 'catalog' AS table_name, encode(id::VARCHAR) AS row, 'cf' AS family,
       encode('name') AS qualifier, 1775001600000::BIGINT AS ts, 'Put' AS type, encode(name) AS value
FROM products WHERE name IS NOT NULL
UNION ALL
SELECT 'retail', 'catalog', encode(id::VARCHAR), 'cf', encode('price'), 1775001600000::BIGINT, 'Put',
       encode(CASE WHEN price = floor(price) AND abs(price) < 1e7 THEN printf('%.1f', price) ELSE price::VARCHAR END)
FROM products WHERE price IS NOT NULL
"""


def _basket_keys_ending_in_7(cells: DataFrame) -> DataFrame:
    basket = cells.filter((F.col("namespace") == "retail") & (F.col("table_name") == "basket"))
    return basket.filter(F.substring("row", -1, 1) == F.lit(b"7")).select("row").distinct()


def _append_markers(spark: SparkSession, job: str, cells: DataFrame, markers: DataFrame) -> DataFrame:
    """Store retail:basket, append the markers to it and return those read back from the table."""
    target = run_folder(spark, job) + "/retail/basket"
    cells.filter((F.col("namespace") == "retail") & (F.col("table_name") == "basket")).select(*C.CELL_COLUMNS).write.parquet(target)
    C.append_cells(markers, target)
    return spark.read.parquet(target).select(*markers.columns).intersect(markers)


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row deletes of retail:basket rows ending in 7, one marker per family."""
    cells = read_table(spark, folder, "table_cells")
    markers = C.family_markers(_basket_keys_ending_in_7(cells), "retail", "basket",
                               read_table(spark, folder, "family_specs"), NOW_MS)
    return _append_markers(spark, "delete_rows", cells, markers)


def delete_family(spark: SparkSession, folder: str) -> DataFrame:
    """Delete family meta of retail:basket rows ending in 7."""
    cells = read_table(spark, folder, "table_cells")
    markers = C.family_markers(_basket_keys_ending_in_7(cells), "retail", "basket", ["meta"], NOW_MS)
    return _append_markers(spark, "delete_family", cells, markers)


DELETE_FAMILY_SQL = """
SELECT DISTINCT 'retail' AS namespace, 'basket' AS table_name, row, 'meta' AS family, ''::BLOB AS qualifier,
       1775001600000::BIGINT AS ts, 'DeleteFamily' AS type, ''::BLOB AS value
FROM table_cells WHERE namespace = 'retail' AND table_name = 'basket' AND row[-1:] = '7'::BLOB
"""

DELETE_ROWS_SQL = """
SELECT DISTINCT 'retail' AS namespace, 'basket' AS table_name, c.row, f.family, ''::BLOB AS qualifier,
       1775001600000::BIGINT AS ts, 'DeleteFamily' AS type, ''::BLOB AS value
FROM table_cells c JOIN family_specs f ON f.namespace = 'retail' AND f.table_name = 'basket'
WHERE c.namespace = 'retail' AND c.table_name = 'basket' AND c.row[-1:] = '7'::BLOB
"""

# ------------------------------------------------------------------ bulk load

TELEMETRY_SPLITS = [f"{i:06d}".encode() for i in range(1, 11)]  # split keys 000001 .. 000010


def bulk_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """All stored cells of fleet:telemetry loaded into sorted key ranges."""
    cells = read_table(spark, folder, "table_cells")
    table = cells.filter((F.col("namespace") == "fleet") & (F.col("table_name") == "telemetry"))
    target = run_folder(spark, "bulk_load") + "/fleet/telemetry"
    bulk_load(table, target, TELEMETRY_SPLITS, replace=False)
    return store.read_latest(spark, target).select(
        F.col("range_id").cast("int").alias("range_id"), *C.CELL_COLUMNS)


BULK_LOAD_SQL = """
SELECT (""" + " + ".join(f"(row >= '{k.decode()}'::BLOB)::INTEGER" for k in TELEMETRY_SPLITS) + """)::INTEGER AS range_id,
       namespace, table_name, row, family, qualifier, ts, type, value, seq, pos
FROM (SELECT DISTINCT * FROM table_cells WHERE namespace = 'fleet' AND table_name = 'telemetry')
"""
