"""Accounts of log entries on their way through the topics to the target.

Whatever a stream handles gets a receipt: what happened, to which table, and an id that stays the same however often the thing is handled.
A stream of its own counts the distinct receipts and adds them to running totals.  It remembers receipts in Spark's state store, so other
micro-batches, restarts and repeated deliveries change no total.  Its state grows with the log: large logs need the RocksDB state store.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.sources import store
from cellar.streaming import replication as RS

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = "table_name string, what string, id binary"
TOTALS_SCHEMA = "table_name string, what string, n bigint"


def identity(*columns: str) -> Column:
    """A short id that is equal where all ``columns`` are."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def _receipt(what: str | Column, *columns: str) -> list[Column]:
    return [F.col("table_name"), (F.lit(what) if isinstance(what, str) else what).alias("what"), identity(*columns).alias("id")]


def publishing_receipts(headers: DataFrame, records: DataFrame, rejects: DataFrame) -> DataFrame:
    """Receipts of entries that reached the publisher, of those it turned away, and of the records it made of the others."""
    records = records.withColumn("table_name", F.get_json_object(F.col("key").cast("string"), "$.tableName"))
    entry = ["batch_id", "entry_no"]
    return (headers.select(*_receipt("entries", *entry)).union(rejects.select(*_receipt(F.col("reason"), *entry)))
            .union(records.select(*_receipt("routed", *entry))).union(records.select(*_receipt("published", "topic", "key", "value"))))


def consuming_receipts(entries: DataFrame) -> DataFrame:
    """Receipts of ``entries`` decoded from topic records, whose identity is in ``record_id``, and of their cells."""
    cells = entries.select("table_name", "region", "seq", F.posexplode("cells").alias("pos", "cell"))
    return (entries.select("table_name", F.lit("consumed").alias("what"), F.col("record_id").alias("id"))
            .union(cells.select(*_receipt("cells", "region", "seq", "pos", "cell"))))


def count_receipts(spark: SparkSession, receipts: str, totals: str, checkpoint: str, available_now: bool = True,
                   files_per_trigger: int | None = None) -> RS.StreamJob:
    """Count the distinct receipts that land under ``receipts``.

    Every micro-batch adds to its predecessor's totals and stores the sum under its own number, so one that runs again counts once.
    The totals so far are logged as the stream runs.
    """
    landed = RS.landed_stream(spark, receipts, "", RECEIPT_SCHEMA, files_per_trigger, recursive=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("table_name", "what").agg(F.count("*").alias("n"))
        before = store.latest_version(spark, RS.batch_folder(totals, batch_id - 1))
        if before is not None:
            counts = counts.union(spark.read.schema(TOTALS_SCHEMA).parquet(before))
        RS.write_batch(counts.groupBy("table_name", "what").agg(F.sum("n").alias("n")), totals, batch_id)
        so_far = spark.read.parquet(store.latest_version(spark, RS.batch_folder(totals, batch_id))).groupBy("what").agg(F.sum("n")).collect()
        log.info("totals after micro-batch %d: %s", batch_id, dict(sorted(map(tuple, so_far))))
    return RS.StreamJob(lambda: landed().dropDuplicates(["table_name", "what", "id"]), handle, checkpoint, "accounts", available_now)


def read_accounts(spark: SparkSession, totals: str) -> DataFrame:
    """What has become of each table's entries so far, one row per table name.

    ``entries`` is the sum of ``out_of_scope`` (no cells for a peer), ``unrouted`` (no topic), ``not_text`` (no JSON text), ``repeated`` (the same record
    as another entry's) and ``published``.  ``consumed`` counts the published records that were decoded, and ``cells`` the distinct cells they hold.
    """
    stored = [store.latest_version(spark, f"{totals}/{name}") for name in store.list_names(spark, totals) if name.startswith("batch=")]
    stored = [path for path in stored if path is not None]
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(stored[-1]) if stored else spark.createDataFrame([], TOTALS_SCHEMA)
    kinds = ["entries", "unrouted", "not_utf8", "routed", "published", "consumed", "cells"]
    sums = rows.groupBy("table_name").agg(*[F.coalesce(F.sum(F.when(F.col("what") == k, F.col("n"))), F.lit(0)).alias(k) for k in kinds])
    return sums.select("table_name", "entries", F.expr("entries - unrouted - not_utf8 - routed").alias("out_of_scope"), "unrouted",
                       F.col("not_utf8").alias("not_text"), F.expr("routed - published").alias("repeated"), "published", "consumed", "cells")
