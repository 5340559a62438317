"""Streaming jobs over the shipped log, the topics and the feed, each drained once and read back.

Every job runs its stream with a fresh checkpoint in its run folder, drains
what has landed (``availableNow``), and returns what the stream appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import cells as C
from cellar.plans.changelog import FLAT_LOG_SQL, TABLE_TOPICS, TOPIC_RECORDS_SQL
from cellar.plans.feed import PRODUCT_QUEUE
from cellar.plans.tables import product_cells, visible_cells_ctes
from cellar.session import run_folder
from cellar.sources import store
from cellar.sources.tables import SCHEMAS, read_table, table_path
from cellar.streaming import accounts as A
from cellar.streaming import feed as FS
from cellar.streaming import replication as RS
from cellar.streaming import topics as TS
from cellar.streaming.migration import migrate

def replicate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live replication job drained over the shipped log: the cells appended to the target."""
    run = run_folder(spark, "replicate_stream")
    job = RS.replicate_stream(spark, folder, read_table(spark, folder, "family_specs"), run + "/target", run + "/checkpoint",
                              SCHEMAS["log_entries"])
    job.run()
    return RS.read_target(spark, run + "/target")


def publish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every in-scope entry published as a JSON record on its table's topic."""
    run = run_folder(spark, "publish_stream")
    job = TS.publish_stream(spark, folder, read_table(spark, folder, "family_specs"), TABLE_TOPICS, run + "/topics",
                            run + "/rejects", run + "/checkpoint", SCHEMAS["log_entries"])
    job.run()
    return TS.read_published(spark, run + "/topics")


def consume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The replication topics decoded into cells and appended to the target."""
    run = run_folder(spark, "consume_stream")
    job = TS.consume_stream(spark, folder, run + "/target", run + "/rejects",
                            run + "/checkpoint")
    job.run()
    return RS.read_target(spark, run + "/target")


#: The consumer group whose reading is taken up again.
APPLY_GROUP = "replica-apply"


def resume_topic_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """A stopped consumer group reads on: its cells are stored and its positions moved, with counts per partition."""
    run = run_folder(spark, "resume_topic_consumer")
    store.write_version(read_table(spark, folder, "topic_commits"), run + "/positions", replace=False)
    records = TS.read_topics(spark, table_path(folder, "topic_records"))
    return TS.resume_consumer(records, run + "/positions", APPLY_GROUP, run + "/target", run + "/rejects")


def replicate_via_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the shipped log to topics, consume them as a stream, and return the target's cells."""
    run = run_folder(spark, "replicate_via_topics")
    publish = TS.publish_stream(spark, folder, read_table(spark, folder, "family_specs"), TABLE_TOPICS, run + "/topics",
                                run + "/publish_rejects", run + "/publish_checkpoint", SCHEMAS["log_entries"])
    publish.run()
    consume = TS.consume_stream(spark, run + "/topics", run + "/target", run + "/consume_rejects",
                                run + "/consume_checkpoint", name="", recursive=True)
    consume.run()
    return RS.read_target(spark, run + "/target")


def account_for_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped log replicated through topics, and what became of each table's entries on the way."""
    run = run_folder(spark, "account_for_entries")
    TS.publish_stream(spark, folder, read_table(spark, folder, "family_specs"), TABLE_TOPICS, run + "/topics", run + "/publish_rejects",
                      run + "/publish_checkpoint", SCHEMAS["log_entries"], receipts=run + "/receipts/publish").run()
    TS.consume_stream(spark, run + "/topics", run + "/target", run + "/consume_rejects", run + "/consume_checkpoint", name="", recursive=True,
                      receipts=run + "/receipts/consume").run()
    A.count_receipts(spark, run + "/receipts", run + "/totals", run + "/totals_checkpoint").run()
    return A.read_accounts(spark, run + "/totals")


def stream_to_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Every assembled entry handed to the default logging sink, recorded as it passes."""
    run = run_folder(spark, "stream_to_sink")
    seen = run + "/handed"

    def record_and_log(batch: DataFrame, batch_id: int) -> None:
        RS.write_batch(batch, seen, batch_id)
        RS.log_entries_sink(batch, batch_id)

    job = RS.stream_to_sink(spark, folder, run + "/checkpoint", SCHEMAS["log_entries"], sink=record_and_log)
    job.run()
    schema = "batch_id bigint, entry_no int, table_name string, region string, seq bigint, n_cells int"
    return RS.read_batches(spark, seen, schema)


def catch_up_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The target's newest visible values after the shipped log is replicated onto its stored cells."""
    stored = read_table(spark, folder, "table_cells")
    shipped = RS.replication_cells(read_table(spark, folder, "log_entries"), read_table(spark, folder, "log_cells"),
                                   read_table(spark, folder, "family_specs"))
    combined = stored.unionByName(shipped.select(*C.CELL_COLUMNS))
    return C.replay_log(combined).select(*C.COLUMN_KEY, "ts", "value")


#: Day in the names of the snapshots of a migration.
MIGRATION_DAY = "2026-03-31"


def migrate_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Every user table moved to an empty target, which then follows the shipped log; rows that are equal and rows that differ per table."""
    return migrate(read_table(spark, folder, "table_cells"), folder, read_table(spark, folder, "family_specs"),
                   run_folder(spark, "migrate_cluster"), MIGRATION_DAY)


def feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Both feed queues streamed from their first pointer, every record emitted as JSON."""
    run = run_folder(spark, "feed_stream")
    job = FS.feed_stream(spark, folder, read_table(spark, folder, "feed_fields"),
                         run + "/json", run + "/rejects", run + "/checkpoint")
    job.run()
    return FS.read_feed(spark, run + "/json")


#: Fields of the product feed and the qualifiers that hold them.
CATALOG_COLUMNS = {"NAME": "name", "PRICE": "price", "VALID_FROM": "valid_from"}


def feed_to_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalog as a wide-column table that follows the product feed: its visible cells."""
    run = run_folder(spark, "feed_to_wide_table")
    FS.start_followed_table(product_cells(read_table(spark, folder, "products")), run + "/catalog")
    FS.follow_feed(spark, folder, read_table(spark, folder, "feed_fields"), PRODUCT_QUEUE, CATALOG_COLUMNS, "cf", run + "/catalog", run + "/rejects",
                   run + "/checkpoint").run()
    return FS.read_followed_table(spark, run + "/catalog")


# Shipped cells in the peer's scope: user tables, scope-1 families (assembly as in FLAT_LOG_SQL).
SHIPPED_SQL = FLAT_LOG_SQL + """,
shipped AS (SELECT f.namespace, f.table_name, row, f.family, qualifier, ts, type, value, region, seq,
                   (row_number() OVER (PARTITION BY batch_id, entry_no ORDER BY pos) - 1)::INTEGER AS pos
            FROM f JOIN family_specs s ON s.namespace = f.namespace AND s.table_name = f.table_name
                                      AND s.family = f.family
            WHERE s.scope = 1 AND f.namespace <> 'hbase')
"""

REPLICATE_STREAM_SQL = SHIPPED_SQL + """
SELECT DISTINCT * FROM shipped
"""

STREAM_TO_SINK_SQL = FLAT_LOG_SQL + """
SELECT h.batch_id, h.entry_no, h.table_name, h.region, h.seq, count(f.pos)::INTEGER AS n_cells
FROM log_entries h LEFT JOIN f ON f.batch_id = h.batch_id AND f.entry_no = h.entry_no
GROUP BY h.batch_id, h.entry_no, h.table_name, h.region, h.seq
"""

CATCH_UP_REPLICA_SQL = SHIPPED_SQL + """,
allcells AS (SELECT namespace, table_name, row, family, qualifier, ts, type, value, seq, pos FROM table_cells
             UNION ALL SELECT namespace, table_name, row, family, qualifier, ts, type, value, seq, pos FROM shipped),
""" + visible_cells_ctes("allcells", "a") + """
SELECT namespace, table_name, row, family, qualifier, ts, value FROM an
"""

# Decodable topic records as flat cells: key and value are JSON, every cell complete, typed and base64.
CONSUME_STREAM_SQL = TOPIC_RECORDS_SQL + """,
x AS (SELECT table_name, region, seq, unnest(cells) AS c, unnest(range(len(cells))) AS pos FROM ok)
SELECT DISTINCT
       CASE WHEN strpos(table_name, ':') > 0 THEN split_part(table_name, ':', 1) ELSE 'default' END AS namespace,
       CASE WHEN strpos(table_name, ':') > 0 THEN table_name[strpos(table_name, ':') + 1:] ELSE table_name END
         AS table_name,
       encode(c."row") AS "row", c.family AS family, encode(c.qualifier) AS qualifier, c."timestamp" AS ts,
       c.type AS type, from_base64(c.value) AS value, region, seq, pos::INTEGER AS pos
FROM x
"""

# Shipped cells of routed tables, for entries whose rows and qualifiers are all UTF-8 text.
REPLICATE_VIA_TOPICS_SQL = FLAT_LOG_SQL + """,
s AS (SELECT f.*, (row_number() OVER (PARTITION BY batch_id, entry_no ORDER BY pos) - 1)::INTEGER AS rpos
      FROM f JOIN family_specs p ON p.namespace = f.namespace AND p.table_name = f.table_name AND p.family = f.family
      WHERE p.scope = 1 AND f.namespace <> 'hbase'),
t AS (SELECT batch_id, entry_no FROM s GROUP BY batch_id, entry_no
      HAVING bool_and(try(decode("row")) IS NOT NULL AND try(decode(qualifier)) IS NOT NULL))
SELECT DISTINCT s.namespace, s.table_name, s."row", s.family, s.qualifier, s.ts, s.type, s.value, s.region, s.seq,
       s.rpos AS pos
FROM s JOIN t USING (batch_id, entry_no)
WHERE s.table_full IN ('retail:basket', 'retail:price', 'fleet:telemetry', 'profile')
"""

# One JSON record per in-scope entry of a routed table whose rows and qualifiers are UTF-8.
PUBLISH_STREAM_SQL = FLAT_LOG_SQL + """,
s AS (SELECT f.* FROM f JOIN family_specs p ON p.namespace = f.namespace AND p.table_name = f.table_name
                                        AND p.family = f.family
      WHERE p.scope = 1 AND f.namespace <> 'hbase'),
e AS (SELECT batch_id, entry_no, any_value(table_full) AS table_name, any_value(region) AS region,
             any_value(seq) AS seq, any_value(write_time) AS write_time, any_value(cluster_ids) AS cluster_ids,
             any_value(replay) AS replay,
             list({'row': "row", 'family': family, 'qualifier': qualifier, 'ts': ts, 'type': type, 'value': value}
                  ORDER BY pos) AS cells
      FROM s GROUP BY batch_id, entry_no)
SELECT DISTINCT
       CASE table_name WHEN 'retail:basket' THEN 'basket' WHEN 'retail:price' THEN 'price'
                       WHEN 'fleet:telemetry' THEN 'telemetry' WHEN 'profile' THEN 'profile' END AS topic,
       region, seq,
       to_json({'clusterIds': cluster_ids, 'encodedRegionName': region, 'sequenceId': seq, 'tableName': table_name,
                'writeTime': write_time}) AS key,
       to_json({'cells': list_transform(cells, lambda c: {'family': c.family, 'qualifier': decode(c.qualifier),
                                                          'row': decode(c."row"), 'timestamp': c.ts, 'type': c.type,
                                                          'value': to_base64(c.value)}),
                'families': list_sort(list_distinct(list_transform(cells, lambda c: c.family))),
                'replay': replay}) AS value
FROM e
WHERE table_name IN ('retail:basket', 'retail:price', 'fleet:telemetry', 'profile')
  AND len(list_filter(cells, lambda c: try(decode(c."row")) IS NULL OR try(decode(c.qualifier)) IS NULL)) = 0
"""

# The first reason that keeps an entry back decides; cells are counted as the target stores them.
ACCOUNT_FOR_ENTRIES_SQL = FLAT_LOG_SQL + """,
s AS (SELECT f.*, row_number() OVER (PARTITION BY batch_id, entry_no ORDER BY pos) - 1 AS rpos
      FROM f JOIN family_specs p ON p.namespace = f.namespace AND p.table_name = f.table_name AND p.family = f.family
      WHERE p.scope = 1 AND f.namespace <> 'hbase'),
e AS (SELECT batch_id, entry_no, bool_and(try(decode("row")) IS NOT NULL AND try(decode(qualifier)) IS NOT NULL) AS is_text,
             list({'row': "row", 'family': family, 'qualifier': qualifier, 'ts': ts, 'type': type, 'value': value} ORDER BY pos) AS cells
      FROM s GROUP BY batch_id, entry_no),
fated AS (SELECT l.*, e.cells, CASE WHEN e.cells IS NULL THEN 'out_of_scope'
                                WHEN l.table_name NOT IN ('retail:basket', 'retail:price', 'fleet:telemetry', 'profile') THEN 'unrouted'
                                WHEN NOT is_text THEN 'not_text' ELSE 'routed' END AS fate
      FROM log_entries l LEFT JOIN e USING (batch_id, entry_no)),
r AS (SELECT table_name, count(*) AS published
      FROM (SELECT DISTINCT table_name, region, seq, write_time, cluster_ids, replay, cells FROM fated WHERE fate = 'routed') GROUP BY table_name),
stored AS (SELECT table_full AS table_name, count(*) AS cells
      FROM (SELECT DISTINCT table_full, region, seq, rpos, "row", family, qualifier, ts, type, value
            FROM s JOIN (SELECT batch_id, entry_no FROM fated WHERE fate = 'routed') USING (batch_id, entry_no)) GROUP BY table_full),
g AS (SELECT table_name, count(*) AS entries, count(*) FILTER (fate = 'out_of_scope') AS out_of_scope, count(*) FILTER (fate = 'unrouted') AS unrouted,
             count(*) FILTER (fate = 'not_text') AS not_text, count(*) FILTER (fate = 'routed') AS routed
      FROM fated GROUP BY table_name)
SELECT table_name, entries, out_of_scope, unrouted, not_text, routed - coalesce(published, 0) AS repeated, coalesce(published, 0) AS published,
       coalesce(published, 0) AS consumed, coalesce(stored.cells, 0) AS cells
FROM g LEFT JOIN r USING (table_name) LEFT JOIN stored USING (table_name)
"""

# What the group reads per partition; accepted records are those that decode.
RESUME_TOPIC_CONSUMER_SQL = TOPIC_RECORDS_SQL + """,
m AS (SELECT topic, partition, max(committed_offset) AS committed FROM topic_commits WHERE group_id = 'replica-apply' GROUP BY ALL),
g AS (SELECT topic, partition, "offset", len(cells) AS n FROM ok),
unread AS (SELECT t.topic, t.partition, t."offset", g.n FROM topic_records t LEFT JOIN m USING (topic, partition)
      LEFT JOIN g ON g.topic = t.topic AND g."partition" = t."partition" AND g."offset" = t."offset"
      WHERE m.committed IS NULL OR t."offset" >= m.committed),
c AS (SELECT topic, partition, max("offset") AS last, count(*) AS read, count(*) - count(n) AS rejected, coalesce(sum(n), 0) AS cells FROM unread GROUP BY ALL),
f AS (SELECT topic, partition, min("offset") AS first FROM topic_records GROUP BY ALL),
k AS (SELECT topic, partition, coalesce(m.committed, f.first) AS start_offset FROM f FULL JOIN m USING (topic, partition))
SELECT topic, partition, start_offset, coalesce(c.last + 1, start_offset)::BIGINT AS next_offset, coalesce(c.read, 0)::BIGINT AS read,
       coalesce(c.rejected, 0)::BIGINT AS rejected, coalesce(c.cells, 0)::BIGINT AS cells
FROM k LEFT JOIN c USING (topic, partition)
"""

# Both sides replayed over stored and shipped cells; the target only has the cells in a peer's scope.
MIGRATE_CLUSTER_SQL = SHIPPED_SQL + """,
cell AS (SELECT namespace, table_name, row, family, qualifier, ts, type, value, seq, pos FROM table_cells WHERE namespace <> 'hbase'),
source_cells AS (FROM cell UNION ALL SELECT namespace, table_name, row, family, qualifier, ts, type, value, seq, pos FROM f WHERE namespace <> 'hbase'),
target_cells AS (FROM cell UNION ALL SELECT namespace, table_name, row, family, qualifier, ts, type, value, seq, pos FROM shipped),
""" + ", ".join(visible_cells_ctes(*names) for names in (("cell", "k"), ("source_cells", "s"), ("target_cells", "t"))) + """,
j AS (SELECT coalesce(a.namespace, b.namespace) AS namespace, coalesce(a.table_name, b.table_name) AS table_name, coalesce(a.row, b.row) AS row,
             bool_and(a.row IS NOT NULL AND b.row IS NOT NULL) AS good
      FROM sn a FULL JOIN tn b ON a.namespace = b.namespace AND a.table_name = b.table_name AND a.row = b.row AND a.family = b.family
        AND a.qualifier = b.qualifier AND a.ts = b.ts AND a.value = b.value GROUP BY 1, 2, 3),
n AS (SELECT DISTINCT namespace, table_name FROM cell
      UNION SELECT CASE WHEN strpos(table_name, ':') > 0 THEN split_part(table_name, ':', 1) ELSE 'default' END AS ns,
                   CASE WHEN strpos(table_name, ':') > 0 THEN table_name[strpos(table_name, ':') + 1:] ELSE table_name END
            FROM log_entries WHERE NOT starts_with(table_name, 'hbase:')),
copied AS (SELECT namespace, table_name, count(DISTINCT row) AS n_copied FROM kn GROUP BY ALL),
g AS (SELECT namespace, table_name, count(*) FILTER (good) AS good, count(*) FILTER (NOT good) AS bad FROM j GROUP BY ALL)
SELECT n.namespace, n.table_name, coalesce(n_copied, 0)::BIGINT AS copied_rows, coalesce(good, 0)::BIGINT AS good_rows, coalesce(bad, 0)::BIGINT AS bad_rows
FROM n LEFT JOIN copied USING (namespace, table_name) LEFT JOIN g USING (namespace, table_name)
"""
