"""Publishing the shipped log to topics and consuming topics into the target, as streams.

Topics are kept as a folder of records in the usual topic shape (``topic,
partition, offset, key, value, timestamp``), one sub-folder per micro-batch,
so the same code can point at a real topic connector by swapping the writer
and the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import changelog as L
from cellar.operators import topics as T
from cellar.sources import store
from cellar.streaming import accounts as A
from cellar.streaming import replication as RS

TOPIC_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def publish_stream(spark: SparkSession, landing: str, families: DataFrame,
                   mapping: dict[str, str], topics: str, rejects: str, checkpoint: str, header_schema: str,
                   available_now: bool = True, files_per_trigger: int | None = None, receipts: str | None = None) -> RS.StreamJob:
    """Publish one JSON record per in-scope entry on its table's topic.

    With a folder for ``receipts``, every entry is accounted for there (see :mod:`cellar.streaming.accounts`).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        with RS.complete_headers(batch, batch_id, landing, RS.waiting_list(checkpoint)) as headers:
            entries = L.scoped_entries(headers, RS.micro_batch_cells(headers, landing), families).persist()
            records, bad = L.topic_records(entries, mapping, batch_id, keep=("batch_id", "entry_no") if receipts else ())
            records = records.persist() if receipts else records
            RS.write_batch(records.drop("batch_id", "entry_no"), topics, batch_id)
            RS.write_batch(bad, rejects, batch_id)
            if receipts:
                bad = spark.read.parquet(store.latest_version(spark, RS.batch_folder(rejects, batch_id)))
                RS.write_batch(A.publishing_receipts(headers, records, bad), receipts, batch_id)
                records.unpersist()
            entries.unpersist()
    return RS.StreamJob(RS.landed_stream(spark, landing, RS.HEADER_FILE, header_schema, files_per_trigger), handle,
                        checkpoint, "publish", available_now)


def read_published(spark: SparkSession, topics: str) -> DataFrame:
    """Published records as distinct ``topic, region, seq, key, value`` (key and value as text)."""
    records = RS.read_batches(spark, topics, TOPIC_SCHEMA)
    key = F.from_json(F.col("key").cast("string"), "encodedRegionName string, sequenceId bigint")
    return records.select("topic", key["encodedRegionName"].alias("region"), key["sequenceId"].alias("seq"),
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value")).distinct()


def consume_stream(spark: SparkSession, records_folder: str, target: str, rejects: str, checkpoint: str,
                   available_now: bool = True, name: str = "topic_records", recursive: bool = False,
                   files_per_trigger: int | None = None, receipts: str | None = None) -> RS.StreamJob:
    """Decode topic records into cells and append them to ``target``; undecodable records go to ``rejects``.

    Records are the files ``<name>*.parquet`` under ``records_folder``
    (searched recursively when asked, as for a folder written by
    ``publish_stream``).  The query's checkpoint holds the position reached in the topic files, so a
    restart resumes there; records read twice add nothing, as the target is
    read as a set.  With a folder for ``receipts``, consumed records and their cells are accounted for there.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("record_id", A.identity("topic", "key", "value")) if receipts else batch
        decoded = L.decode_records(batch, timed=False).persist()
        entries, bad = L.split_decoded(decoded, batch.columns)
        RS.write_batch(L.entry_cells(entries), target, batch_id)
        RS.write_batch(bad.drop("record_id"), rejects, batch_id)
        if receipts:
            RS.write_batch(A.consuming_receipts(entries), receipts, batch_id)
        decoded.unpersist()
    source = RS.landed_stream(spark, records_folder, name, TOPIC_SCHEMA, files_per_trigger, recursive=recursive)
    return RS.StreamJob(source, handle, checkpoint, "consume", available_now)


def read_topics(spark: SparkSession, source: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """All records at ``source``, stored in any format that Spark reads with the columns of a topic."""
    return spark.read.format(fmt).options(**(options or {})).load(source).select("topic", "partition", "offset", "key", "value", "timestamp")


def resume_consumer(records: DataFrame, positions: str, group: str, target: str, rejects: str) -> DataFrame:
    """Apply the records that ``group`` has not read to ``target``, then move its committed positions past them.

    ``positions`` is a stored table of committed positions of all groups (``group_id, topic, partition, committed_offset``).  Cells and rejects are
    stored first, and a new version of the positions last.  A run that dies before that is repeated from the old positions into the same
    folders, so nothing is lost and no cell is stored twice.  Returns what :func:`cellar.operators.topics.positions_after` reports.
    """
    spark = records.sparkSession
    run, commits = len(store.versions(spark, positions)), store.read_latest(spark, positions)
    entries, bad = L.entries_from_json(T.read_from_position(records, commits, group), timed=False)
    RS.write_batch(entries, f"{target}-entries", run)
    RS.write_batch(bad, rejects, run)
    entries, bad = (spark.read.parquet(store.latest_version(spark, RS.batch_folder(root, run))) for root in (f"{target}-entries", rejects))
    RS.write_batch(L.entry_cells(entries).distinct(), target, run)
    read = entries.select(*T.PARTITION_KEY, "offset", F.lit(0).alias("rejected"), F.size("cells").alias("cells")).union(
        bad.select(*T.PARTITION_KEY, "offset", F.lit(1), F.lit(0)))
    counts = read.groupBy(*T.PARTITION_KEY).agg(F.max("offset").alias("last_offset"), F.count("*").alias("read"),
                                                F.sum("rejected").alias("rejected"), F.sum("cells").alias("cells"))
    moved = T.positions_after(records, commits, group, counts).persist()
    others = commits.filter(~F.col("group_id").eqNullSafe(F.lit(group)))
    store.write_version(others.unionByName(moved.select(F.lit(group).alias("group_id"), *T.PARTITION_KEY, F.col("next_offset").alias("committed_offset"))),
                        positions, replace=True)
    return moved
