"""Jobs over the shipped change log and the replication topics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import changelog as L
from cellar.operators import topics as TP
from cellar.session import run_folder
from cellar.sources import store
from cellar.sources.entrylog import read_entry_log, write_entry_log
from cellar.sources.tables import read_table

NOW_MS = 1775001600000

# Topic of each replicated table, by the table name as written in entry headers.
TABLE_TOPICS = {"retail:basket": "basket", "retail:price": "price", "fleet:telemetry": "telemetry",
                "profile": "profile"}
# Topic of each replicated namespace.
NAMESPACE_TOPICS = {"retail": "retail-cdc", "fleet": "fleet-cdc", "default": "default-cdc"}
CONSUMER_GROUP = "replica-apply"

log = logging.getLogger(__name__)


def _set_aside(spark: SparkSession, job: str, rejects: DataFrame) -> None:
    """Write what a job rejects to ``rejects`` in its run folder."""
    store.write_version(rejects, run_folder(spark, job) + "/rejects", replace=True)


def _log(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "log_entries"), read_table(spark, folder, "log_cells")


# Assembled cells of the shipped log, shared by the SQL statements below.
FLAT_LOG_SQL = """
WITH c AS (SELECT DISTINCT ON (batch_id, cell_no) * FROM log_cells),
h AS (SELECT *, coalesce(sum(cell_count) OVER (PARTITION BY batch_id ORDER BY entry_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_cell FROM log_entries),
f AS (SELECT h.batch_id, h.entry_no, h.table_name AS table_full,
             CASE WHEN strpos(h.table_name, ':') > 0 THEN split_part(h.table_name, ':', 1) ELSE 'default' END
               AS namespace,
             CASE WHEN strpos(h.table_name, ':') > 0 THEN h.table_name[strpos(h.table_name, ':') + 1:]
               ELSE h.table_name END AS table_name,
             h.region, h.seq, h.write_time, h.cluster_ids, h.replay,
             (c.cell_no - h.first_cell)::INTEGER AS pos, c.row, c.family, c.qualifier, c.ts, c.type, c.value
      FROM h JOIN c ON c.batch_id = h.batch_id AND c.cell_no >= h.first_cell
                   AND c.cell_no < h.first_cell + h.cell_count)
"""


def assemble_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every shipped header with its own cells."""
    return L.assemble_entries(*_log(spark, folder))


def flatten_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One record per shipped cell with the key of its entry."""
    flat = L.flatten_entries(*_log(spark, folder))
    return flat.select("batch_id", "entry_no", "write_time", "namespace", "table_name", "row", "family",
                       "qualifier", "ts", "type", "value", "region", "seq", "pos")


FLATTEN_ENTRIES_SQL = FLAT_LOG_SQL + """
SELECT batch_id, entry_no, write_time, namespace, table_name, row, family, qualifier, ts, type, value,
       region, seq, pos FROM f
"""


def log_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of entries and assembled cells in the shipped log."""
    return L.log_stats(*_log(spark, folder))


LOG_STATS_SQL = FLAT_LOG_SQL + """
SELECT (SELECT count(*) FROM log_entries)::BIGINT AS entries, (SELECT count(*) FROM f)::BIGINT AS cells
"""


def filter_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of namespaces retail and default with only replicated families."""
    headers, cells = _log(spark, folder)
    out = L.filter_scope(headers, cells, read_table(spark, folder, "family_specs"), "namespaces",
                         ["retail", "default"])
    return out.select("batch_id", "entry_no", "namespace", "table_name", "n_cells")


FILTER_SCOPE_SQL = FLAT_LOG_SQL + """
SELECT batch_id, entry_no, any_value(f.namespace) AS namespace, any_value(f.table_name) AS table_name,
       count(*)::INTEGER AS n_cells
FROM f JOIN family_specs s ON s.namespace = f.namespace AND s.table_name = f.table_name
                          AND s.family = f.family AND s.scope = 1
WHERE f.namespace IN ('retail', 'default') GROUP BY batch_id, entry_no
"""


def filter_scope_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of tables retail:basket and profile with only replicated families."""
    headers, cells = _log(spark, folder)
    out = L.filter_scope(headers, cells, read_table(spark, folder, "family_specs"), "tables",
                         ["retail:basket", "profile"])
    return out.select("batch_id", "entry_no", F.col("table_full").alias("table_name"), "n_cells")


FILTER_SCOPE_TABLES_SQL = FLAT_LOG_SQL + """
SELECT batch_id, entry_no, any_value(f.table_full) AS table_name, count(*)::INTEGER AS n_cells
FROM f JOIN family_specs s ON s.namespace = f.namespace AND s.table_name = f.table_name
                          AND s.family = f.family AND s.scope = 1
WHERE f.table_full IN ('retail:basket', 'profile') GROUP BY batch_id, entry_no
"""


def route_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topic of every shipped header by its table name; unmapped headers are set aside."""
    routed, rejects = L.route_topics(read_table(spark, folder, "log_entries"), TABLE_TOPICS, by="table_name")
    _set_aside(spark, "route_topics", rejects)
    return routed.select("batch_id", "entry_no", "table_name", "topic")


ROUTE_TOPICS_SQL = """
SELECT batch_id, entry_no, table_name,
       CASE table_name WHEN 'retail:basket' THEN 'basket' WHEN 'retail:price' THEN 'price'
                       WHEN 'fleet:telemetry' THEN 'telemetry' WHEN 'profile' THEN 'profile' END AS topic
FROM log_entries WHERE table_name IN ('retail:basket', 'retail:price', 'fleet:telemetry', 'profile')
"""


def route_topics_by_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Topic of every shipped header by its namespace."""
    from cellar.functions.columns import namespace_of
    headers = read_table(spark, folder, "log_entries").withColumn("namespace", namespace_of("table_name"))
    routed, rejects = L.route_topics(headers, NAMESPACE_TOPICS, by="namespace")
    _set_aside(spark, "route_topics_by_namespace", rejects)
    return routed.select("batch_id", "entry_no", "namespace", "topic")


ROUTE_TOPICS_BY_NAMESPACE_SQL = """
WITH h AS (SELECT batch_id, entry_no,
                  CASE WHEN strpos(table_name, ':') > 0 THEN split_part(table_name, ':', 1) ELSE 'default' END
                    AS namespace FROM log_entries)
SELECT batch_id, entry_no, namespace,
       CASE namespace WHEN 'retail' THEN 'retail-cdc' WHEN 'fleet' THEN 'fleet-cdc'
                      WHEN 'default' THEN 'default-cdc' END AS topic
FROM h WHERE namespace IN ('retail', 'fleet', 'default')
"""


# Headers with their claimed cells in block order (an empty list when the block ran out).
ASSEMBLE_ENTRIES_SQL = """
WITH c AS (SELECT DISTINCT ON (batch_id, cell_no) * FROM log_cells),
h AS (SELECT *, coalesce(sum(cell_count) OVER (PARTITION BY batch_id ORDER BY entry_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_cell FROM log_entries),
j AS (SELECT h.batch_id, h.entry_no, h.table_name, h.region, h.seq, h.write_time, h.cluster_ids, h.replay,
             c.cell_no, c.row, c.family, c.qualifier, c.ts, c.type, c.value
      FROM h LEFT JOIN c ON c.batch_id = h.batch_id AND c.cell_no >= h.first_cell
                        AND c.cell_no < h.first_cell + h.cell_count)
SELECT batch_id, entry_no, table_name, region, seq, write_time, cluster_ids, replay,
       list_filter(list({'row': row, 'family': family, 'qualifier': qualifier, 'ts': ts, 'type': type,
                         'value': value} ORDER BY cell_no), lambda x: x.type IS NOT NULL) AS cells
FROM j GROUP BY batch_id, entry_no, table_name, region, seq, write_time, cluster_ids, replay
"""

ENTRY_LOG_ROUND_TRIP_SQL = """
SELECT table_name, region, seq, write_time, cluster_ids[1] AS cluster_id, replay, cells
FROM (""" + ASSEMBLE_ENTRIES_SQL + """)
"""


def entries_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every assembled entry as the JSON key and edit of the topic wire format."""
    good, rejects = L.entries_to_json(L.assemble_entries(*_log(spark, folder)))
    _set_aside(spark, "entries_to_json", rejects)
    return good.select("batch_id", "entry_no", "key", "value")


# Entries whose rows and qualifiers are UTF-8, as the JSON key and edit of the topics.
ENTRIES_TO_JSON_SQL = """
WITH a AS (""" + ASSEMBLE_ENTRIES_SQL + """)
SELECT batch_id, entry_no,
       to_json({'clusterIds': cluster_ids, 'encodedRegionName': region, 'sequenceId': seq, 'tableName': table_name,
                'writeTime': write_time}) AS key,
       to_json({'cells': list_transform(cells, lambda c: {'family': c.family, 'qualifier': decode(c.qualifier),
                                                          'row': decode(c."row"), 'timestamp': c.ts, 'type': c.type,
                                                          'value': to_base64(c.value)}),
                'families': list_sort(list_distinct(list_transform(cells, lambda c: c.family))),
                'replay': replay}) AS value
FROM a
WHERE len(list_filter(cells, lambda c: try(decode(c."row")) IS NULL OR try(decode(c.qualifier)) IS NULL)) = 0
"""


def entries_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records decoded back into entries; undecodable records set aside."""
    good, rejects = L.entries_from_json(read_table(spark, folder, "topic_records"))
    _set_aside(spark, "entries_from_json", rejects)
    return good.select("topic", "partition", "offset", "table_name", "region", "seq", "write_time", "cluster_id",
                       "replay", "families", "cells")


# Topic records that decode: JSON key and edit with the required fields, every cell complete, typed and base64.
TOPIC_RECORDS_SQL = """
WITH r AS (SELECT topic, "partition", "offset", decode(key) AS k, decode(value) AS v FROM topic_records
           WHERE key IS NOT NULL),
p AS (SELECT * FROM r WHERE json_valid(k) AND json_valid(v)),
e AS (SELECT topic, "partition", "offset",
             json_extract_string(k, '$.tableName') AS table_name,
             json_extract_string(k, '$.encodedRegionName') AS region,
             TRY_CAST(json_extract_string(k, '$.sequenceId') AS BIGINT) AS seq,
             TRY_CAST(json_extract_string(k, '$.writeTime') AS BIGINT) AS write_time,
             json_extract_string(k, '$.clusterIds[0]') AS cluster_id,
             coalesce(TRY_CAST(json_extract_string(v, '$.replay') AS BOOLEAN), false) AS replay,
             from_json(json_extract(v, '$.cells'),
                       '[{"family":"VARCHAR","qualifier":"VARCHAR","row":"VARCHAR","timestamp":"BIGINT",
                          "type":"VARCHAR","value":"VARCHAR"}]') AS cells
      FROM p),
ok AS (SELECT * FROM e
       WHERE table_name IS NOT NULL AND region IS NOT NULL AND seq IS NOT NULL AND write_time IS NOT NULL
         AND cells IS NOT NULL
         AND len(list_filter(cells, lambda c: c.family IS NULL OR c.qualifier IS NULL OR c."row" IS NULL
                   OR c."timestamp" IS NULL OR c.value IS NULL
                   OR c.type NOT IN ('Put', 'Delete', 'DeleteColumn', 'DeleteFamily', 'DeleteFamilyVersion')
                   OR NOT regexp_full_match(c.value,
                        '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'))) = 0)
"""

ENTRIES_FROM_JSON_SQL = TOPIC_RECORDS_SQL + """
SELECT topic, "partition", "offset", table_name, region, seq, write_time, cluster_id, replay,
       list_sort(list_distinct(list_transform(cells, lambda c: c.family))) AS families,
       list_transform(cells, lambda c: {'row': encode(c."row"), 'family': c.family, 'qualifier': encode(c.qualifier),
                                        'ts': c."timestamp", 'type': c.type, 'value': from_base64(c.value)}) AS cells
FROM ok
"""


def entries_to_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled entries as typed row changes."""
    return L.entries_to_changes(L.flatten_entries(*_log(spark, folder)))


# One change per distinct (row, action) of an entry, numbered by first appearance.
ENTRIES_TO_CHANGES_SQL = FLAT_LOG_SQL + """,
a AS (SELECT *, CASE type WHEN 'Put' THEN 'INSERTONDUP' WHEN 'DeleteFamily' THEN 'DELETE' END AS action FROM f),
g AS (SELECT batch_id, entry_no, row, action, any_value(namespace) AS schema_name, any_value(table_name) AS table_name,
             any_value(seq) AS seq, min(pos) AS first_pos,
             list({'name': family || '.' || decode(qualifier), 'value': value} ORDER BY pos) AS cols
      FROM a GROUP BY batch_id, entry_no, row, action)
SELECT batch_id, entry_no,
       (row_number() OVER (PARTITION BY batch_id, entry_no ORDER BY first_pos) - 1)::INTEGER AS change_no,
       schema_name, table_name, action, seq, ['ROW'] AS key_names, NULL AS before,
       list_concat([{'index': 1, 'name': 'ROW', 'value': row}],
                   list_transform(cols, lambda c, i: {'index': (i + 1)::INTEGER, 'name': c.name, 'value': c.value}))
         AS after
FROM g
"""

CHANGES_TO_CELLS_SQL = """
WITH ch AS (""" + ENTRIES_TO_CHANGES_SQL + """),
k AS (SELECT *, list_filter(after, lambda c: upper(c.name) = 'ROW')[1].value AS rowkey FROM ch
      WHERE action = 'INSERTONDUP' AND len(list_filter(after, lambda c: upper(c.name) = 'ROW')) > 0),
x AS (SELECT batch_id, entry_no, change_no, rowkey, unnest(after) AS c FROM k)
SELECT batch_id, entry_no, change_no, c.index AS index, rowkey AS row, split_part(c.name, '.', 1) AS family,
       encode(c.name[strpos(c.name, '.') + 1:]) AS qualifier, 1775001600000::BIGINT AS ts, 'Put' AS type,
       c.value AS value
FROM x WHERE upper(c.name) <> 'ROW' AND strpos(c.name, '.') > 0 AND c.value IS NOT NULL
"""


def changes_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert changes of the shipped log turned back into put cells."""
    changes = L.entries_to_changes(L.flatten_entries(*_log(spark, folder)))
    cells, rejects = L.changes_to_cells(changes, NOW_MS)
    _set_aside(spark, "changes_to_cells", rejects)
    return cells


def read_topic_from_position(spark: SparkSession, folder: str) -> DataFrame:
    """Records a resumed consumer of group replica-apply reads."""
    return TP.read_from_position(read_table(spark, folder, "topic_records"),
                                 read_table(spark, folder, "topic_commits"), CONSUMER_GROUP)


READ_TOPIC_FROM_POSITION_SQL = """
SELECT r.* FROM topic_records r
LEFT JOIN (SELECT * FROM topic_commits WHERE group_id = 'replica-apply') c
  ON c.topic = r.topic AND c."partition" = r."partition"
WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Total lag of each consumer group on each topic."""
    return TP.consumer_lag(read_table(spark, folder, "topic_records"), read_table(spark, folder, "topic_commits"))


CONSUMER_LAG_SQL = """
WITH e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL)
SELECT c.group_id, c.topic, sum(coalesce(e.end_offset, c.committed_offset) - c.committed_offset)::BIGINT AS lag
FROM topic_commits c LEFT JOIN e ON e.topic = c.topic AND e."partition" = c."partition"
GROUP BY c.group_id, c.topic
"""


def entry_log_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The assembled log written as entry-log files and every file read back."""
    entries = L.assemble_entries(*_log(spark, folder))
    path = run_folder(spark, "entry_log_round_trip") + "/log"
    written = write_entry_log(entries, path, int(spark.conf.get("spark.sql.shuffle.partitions"))).collect()
    log.info("entry log: %d files, %d entries", len(written), sum(r["entries"] for r in written))
    return read_entry_log(spark, path)
